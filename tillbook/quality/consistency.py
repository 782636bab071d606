"""Consistency checks across order lines and against the lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.groups import deduplicate_by_key, with_group_aggregates
from tillbook.schema import ORDER_COLUMNS
from tillbook.sources.storage import materialize

# Attributes that should be functionally dependent on each entity's ID.
FIXED_ATTRIBUTES = {
    "order": (
        "order_date",
        "ship_date",
        "ship_mode",
        "customer_id",
        "country",
        "city",
        "state",
        "postal_code",
        "region",
    ),
    "customer": ("customer_name", "segment"),
    "product": ("product_name", "sub_category", "category"),
}


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return lines that match a line with a lower ``row_id`` on all other columns.

    A first pass over row hashes finds the few candidates, and only those are compared in full.
    """
    content_columns = [name for name in ORDER_COLUMNS if name != "row_id"]
    hashed_df = lines.withColumn("hash", F.xxhash64(*content_columns))
    hash_groups_df = hashed_df.groupBy("hash").agg(
        (F.min("row_id") < F.max("row_id")).alias("is_shared")
    )
    candidates_df = hashed_df.join(
        materialize(hash_groups_df.filter("is_shared"), "hashes"), "hash", "left_semi"
    )
    matched_df = with_group_aggregates(
        materialize(deduplicate_by_key(candidates_df, "row_id"), "suspects"),
        content_columns,
        spread_by=["row_id"],
        original_row_id=(F.min, "row_id"),
        copies=(F.sum, F.lit(1)),
    )
    duplicates_df = matched_df.filter(F.col("row_id") > F.col("original_row_id"))
    return duplicates_df.select(
        "row_id", "original_row_id", "copies", "order_id", "sales", "profit"
    )


def find_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Find orders, customers and products with conflicting values for a fixed attribute."""
    keys = ["entity", "entity_id"]
    entity_structs = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("entity_id"),
            F.array(*[F.col(name).cast("string") for name in attributes]).alias(
                "version"
            ),
        )
        for entity, attributes in FIXED_ATTRIBUTES.items()
    ]
    entities_df = lines.select(F.inline(F.array(*entity_structs))).dropna(
        subset="entity_id"
    )
    versions_df = entities_df.groupBy(*keys, "version").count()
    # Nearly all IDs have a single version. Filter them out before exploding to a row per attribute.
    version_stats_df = with_group_aggregates(
        versions_df,
        keys,
        ["version"],
        all_lines=(F.sum, "count"),
        most_lines=(F.max, "count"),
    )
    attribute_names = [
        F.when(F.col("entity") == entity, F.lit(list(attributes)))
        for entity, attributes in FIXED_ATTRIBUTES.items()
    ]
    exploded_attributes = F.explode(
        F.map_from_arrays(F.coalesce(*attribute_names), "version")
    )
    value_counts_df = (
        version_stats_df.filter(F.col("all_lines") > F.col("most_lines"))
        .select(*keys, "count", exploded_attributes.alias("attribute", "value"))
        .dropna(subset="value")
        .groupBy(*keys, "attribute", "value")
        .agg(F.sum("count").alias("count"))
    )
    return (
        value_counts_df.groupBy(*keys, "attribute")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("count").alias("lines"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias(
                "commonest_value"
            ),
            F.max("count").alias("commonest_lines"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def lookup_mismatches(
    lines: DataFrame,
    accounts: DataFrame,
    catalog: DataFrame,
    ship_modes: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Return one row per order line and lookup mismatch. Nulls are never reported.

    No broadcast hints are used. Spark broadcasts small lookup tables automatically; once
    ``accounts`` exceeds the threshold, adaptive query execution splits partitions skewed by a hot
    customer key. Deduplication runs last, when only the few mismatched rows remain.
    """

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, join_key: str, *columns: str
    ) -> DataFrame:
        prefixed_df = lookup_df.select(
            *[F.col(name).alias(f"listed_{name}") for name in (join_key, *columns)]
        )
        return df.join(
            prefixed_df, F.col(join_key) == F.col(f"listed_{join_key}"), "left"
        )

    joined_df = join_lookup(lines, accounts, "customer_id")
    joined_df = join_lookup(
        joined_df, catalog, "product_id", "category", "sub_category"
    )
    joined_df = join_lookup(joined_df, ship_modes, "ship_mode")
    joined_df = join_lookup(joined_df, territories, "state", "region")
    findings = F.array(
        _missing_reference_finding("unknown_customer", "customer_id"),
        _missing_reference_finding("unknown_product", "product_id"),
        _missing_reference_finding("unknown_ship_mode", "ship_mode"),
        _missing_reference_finding("unknown_state", "state"),
        _mismatch_finding("wrong_category", "category"),
        _mismatch_finding("wrong_sub_category", "sub_category"),
        _mismatch_finding("wrong_region", "region"),
    )
    return (
        joined_df.select("row_id", F.inline(findings)).dropna(subset="found").distinct()
    )


def _missing_reference_finding(problem: str, column_name: str) -> Column:
    return _finding(problem, column_name, F.isnull(f"listed_{column_name}"))


def _mismatch_finding(problem: str, column_name: str) -> Column:
    return _finding(
        problem, column_name, F.col(column_name) != F.col(f"listed_{column_name}")
    )


def _finding(problem: str, column_name: str, condition: Column) -> Column:
    return F.struct(
        F.lit(problem).alias("problem"),
        F.when(condition, F.col(column_name)).alias("found"),
        F.col(f"listed_{column_name}").alias("expected"),
    )
