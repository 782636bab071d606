"""Audit the cleaning of raw rows: count removed rows and report unparseable values."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning import rules
from tillbook.functions import notation
from tillbook.functions.exact import sum_or_zero
from tillbook.functions.line import profit_margin
from tillbook.quality.checks import CRITICAL_COLUMNS, is_out_of_range
from tillbook.schema import DATE_COLUMNS, NUMBER_COLUMNS


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate normalized rows and add each row's occurrence count as ``copies``."""
    normalized = rules.normalize_numbers(rules.parse_nulls_and_dates(raw))
    return normalized.groupBy(*raw.columns).agg(F.count("*").alias("copies"))


def row_count_aggregates(deduplicated: DataFrame) -> list[Column]:
    """Return aggregates over ``deduplicate_with_counts`` output that count raw rows by outcome."""
    is_complete = rules.is_complete(deduplicated)
    missing_date_counts = [
        sum_or_zero(f"if({name} IS NULL, copies, 0)").alias(f"missing_{name}")
        for name in DATE_COLUMNS
        if name in deduplicated.columns
    ]
    return [
        sum_or_zero("copies").alias("rows_loaded"),
        *missing_date_counts,
        sum_or_zero("copies - 1").alias("duplicates_removed"),
        F.count_if(~is_complete).alias("rows_dropped"),
        F.count_if(is_complete).alias("rows_saved"),
    ]


def null_count_aggregates(deduplicated: DataFrame) -> list[Column]:
    """Return aggregates over ``deduplicate_with_counts`` output that count nulls per column."""
    names = [name for name in deduplicated.columns if name != "copies"]
    return [F.expr(f"count_if(`{name}` IS NULL) AS `{name}`") for name in names]


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Count rows loaded, missing dates, removed as duplicates, dropped as incomplete and saved."""
    deduplicated = deduplicate_with_counts(raw)
    return deduplicated.agg(*row_count_aggregates(deduplicated)).unpivot(
        [], None, "metric", "value"
    )


def null_audit(raw: DataFrame) -> DataFrame:
    """Return nonzero null counts per column, after deduplication but before other row drops."""
    deduplicated = deduplicate_with_counts(raw)
    null_counts = deduplicated.agg(*null_count_aggregates(deduplicated)).unpivot(
        [], None, "column_name", "null_count"
    )
    return null_counts.filter(F.col("null_count") > 0)


def find_unparseable_values(raw: DataFrame) -> DataFrame:
    """Return each unparseable date or number string, with its row and distinct order counts."""
    unparseable_values = [
        F.when(_is_unparseable(name), F.col(name)).alias(name)
        for name in (*DATE_COLUMNS, *NUMBER_COLUMNS)
    ]
    return (
        raw.select(
            notation.null_if_missing("order_id").alias("order_id"), *unparseable_values
        )
        .unpivot("order_id", None, "column_name", "raw_value")
        .dropna(subset="raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def quarantine_reasons() -> dict[str, Column]:
    """Map quarantine reasons to raw-row predicates, in reporting order. None evaluates to null."""
    margin = profit_margin(rules.parse_column("profit"), rules.parse_column("sales"))
    return {
        "missing_critical": reduce(or_, map(notation.is_missing, CRITICAL_COLUMNS)),
        "bad_date": reduce(or_, map(_is_unparseable, DATE_COLUMNS)),
        "bad_number": reduce(or_, map(_is_unparseable, NUMBER_COLUMNS)),
        "margin_range": F.coalesce(is_out_of_range(margin), F.lit(False)),
    }


def split_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into typed valid rows and unmodified invalid rows with their ``reasons``."""
    reasons = quarantine_reasons()
    is_invalid = reduce(or_, reasons.values())
    reason_names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in reasons.items()]
    )
    accepted = rules.coerce_numbers(
        rules.parse_nulls_and_dates(raw.filter(~is_invalid))
    )
    return accepted, raw.filter(is_invalid).withColumn("reasons", reason_names)


def _is_unparseable(name: str) -> Column:
    return ~notation.is_missing(name) & rules.parse_column(name).isNull()
