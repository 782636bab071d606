"""Model the order lines as a star schema: a fact table, three dimensions and a date dimension.

Each surrogate key is a hash of the dimension row's values, so keys are deterministic across runs
and the fact table can compute them without a shuffle join. Across billions of rows a few hashes do
collide; those rows are assigned a different key, and only they require a lookup.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cleaning.derived import with_calendar
from tillbook.errors import VerificationError
from tillbook.functions.hashing import row_hash
from tillbook.operators.groups import null_safe_join
from tillbook.schema import ORDER_COLUMNS
from tillbook.sources.storage import materialize, save, save_all

DIMENSIONS = {
    "customer": ("customer_id", "customer_name", "segment"),
    "product": ("product_id", "product_name", "category", "sub_category"),
    "place": ("country", "region", "state", "city", "postal_code"),
}
KEYS = {name: f"{name}_key" for name in DIMENSIONS}


def export_star_schema(lines: DataFrame, output: str) -> dict[str, DataFrame]:
    """Overwrite the five tables under ``output``, verify their keys and return the saved tables."""
    dimensions = {name: _build_dimension(lines, name) for name in DIMENSIONS}
    tables = save_all({**dimensions, "calendar": _build_date_dimension(lines)}, output)
    fact_df = lines
    for name in DIMENSIONS:
        fact_df = _with_surrogate_key(fact_df, tables[name], name)
    tables["fact"] = save(fact_df, f"{output}/fact")
    verify_star_schema(tables)
    return tables


def denormalize_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to its dimensions, returning the original lines plus surrogate keys."""
    joined_df = tables["fact"]
    for name, key in KEYS.items():
        joined_df = joined_df.join(tables[name], key)
    return joined_df.select(*ORDER_COLUMNS, *KEYS.values())


def verify_star_schema(tables: Mapping[str, DataFrame]) -> None:
    """Raise ``VerificationError`` unless every surrogate key matches exactly one dimension row."""
    foreign_keys_df = tables["fact"].unpivot([], list(KEYS.values()), "column", "key")
    key_dfs = [foreign_keys_df.withColumn("rows", F.lit(0))] + [
        tables[name].select(F.lit(key), key, F.lit(1)) for name, key in KEYS.items()
    ]
    key_counts_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("column", "key")
        .agg(F.sum("rows").alias("rows"))
    )
    if violation := key_counts_df.filter(F.col("rows") != 1).first():
        raise VerificationError(
            f"{violation.column} {violation.key} has {violation.rows} dimension rows"
        )


def _build_dimension(lines: DataFrame, name: str) -> DataFrame:
    columns = DIMENSIONS[name]
    rank = F.row_number().over(Window.partitionBy("hash").orderBy(*columns))
    hashed_df = lines.select(*columns).distinct().withColumn("hash", row_hash(columns))
    surrogate_key = F.when(rank == 1, F.col("hash")).otherwise(F.xxhash64("hash", rank))
    return hashed_df.select(surrogate_key.alias(KEYS[name]), *columns)


def _with_surrogate_key(
    fact_df: DataFrame, dimension_df: DataFrame, name: str
) -> DataFrame:
    columns, key = DIMENSIONS[name], KEYS[name]
    hash_key = row_hash(columns)
    collisions_df = dimension_df.filter(F.col(key) != hash_key)
    if collisions_df.isEmpty():
        return fact_df.withColumn(key, hash_key).drop(*columns)
    joined_df = null_safe_join(
        fact_df, materialize(collisions_df, "displaced-keys"), columns, "left"
    )
    return joined_df.withColumn(key, F.coalesce(key, hash_key)).drop(*columns)


def _build_date_dimension(lines: DataFrame) -> DataFrame:
    dates_df = lines.agg(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    return with_calendar(dates_df.select(F.explode("days").alias("order_date")))
