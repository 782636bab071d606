"""Skew-resistant group operations that avoid shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_by``.

    Spark applies the rank limit both before and after the shuffle, so at most one row per group is
    shuffled from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming rows with the same key are exact duplicates."""
    return first_per_group(df, [key], key)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on grouping keys, treating null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row, like an unordered window.

    Each aggregation is ``(agg_func, value)``, where the function must be able to merge its own
    partial results: ``min``, ``max`` or ``sum``. Groups are salted by the ``spread_by`` columns,
    which should vary within a group, so the final merge handles only one row per group and salt.
    """
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return null_safe_join(salted, group_aggs, [*keys, "_salt"], "inner").drop("_salt")
