"""The four data quality checks that a load must pass."""

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from tillbook.functions.exact import divide_exact
from tillbook.functions.line import profit_margin
from tillbook.schema import DERIVED_SCHEMA, TEXT, build_schema

# Every standard report groups by or sums one of these, so none may be null or empty.
CRITICAL_COLUMNS = (
    "order_id",
    "sales",
    "profit",
    "quantity",
    "category",
    "region",
    "segment",
)

# A margin outside +/-100%, plus a small tolerance, indicates a price or cost error.
MARGIN_LIMIT = Decimal("1.05")

# The derived columns that BI tools and saved SQL rely on.
REQUIRED_COLUMNS = (
    "profit_margin",
    "order_to_ship_days",
    "order_year",
    "order_month",
    "order_quarter",
    "order_month_name",
)

CHECK_RESULT_SCHEMA = build_schema(
    check_name=TEXT, passed=BooleanType(), violations=LongType(), detail=TEXT
)


class CheckResult(NamedTuple):
    """The result of one check, matching ``CHECK_RESULT_SCHEMA``."""

    check_name: str
    passed: bool
    violations: int
    detail: str


def blank_conditions(lines: DataFrame) -> dict[str, str]:
    """Return a null-or-empty SQL predicate for each critical column present in ``lines``."""
    dtypes = dict(lines.dtypes)
    return {
        name: (
            f"coalesce({name}, '') = ''"
            if dtypes[name] == "string"
            else f"{name} IS NULL"
        )
        for name in CRITICAL_COLUMNS
        if name in dtypes
    }


def is_out_of_range(margin: Column | str) -> Column:
    """Return whether the absolute margin is strictly greater than ``MARGIN_LIMIT``."""
    return F.abs(margin) > MARGIN_LIMIT


def blanks_by_column(lines: DataFrame) -> DataFrame:
    """Return the null-or-empty count and the affected revenue for each critical column."""
    check_exprs = [
        f"""struct('{name}' AS column_name,
                   count_if({is_blank}) AS violations,
                   count_if({is_blank}) = 0 AS passed,
                   coalesce(sum(sales) FILTER (WHERE {is_blank}), 0) AS revenue_affected)"""
        for name, is_blank in blank_conditions(lines).items()
    ]
    return lines.agg(F.array(*map(F.expr, check_exprs)).alias("findings")).select(
        F.inline("findings")
    )


def margin_range(lines: DataFrame) -> DataFrame:
    """Summarize profit margins in one row: count, violations, pass status, min, max and mean."""
    return lines.select(profit_margin().alias("margin")).agg(*_margin_aggregates())


def find_margin_violations(lines: DataFrame) -> DataFrame:
    """Return the lines whose ``profit_margin`` is out of range."""
    margins_df = lines.withColumn("profit_margin", profit_margin())
    return margins_df.filter(is_out_of_range("profit_margin"))


def check_row_count(extract_count: int, table_count: int) -> CheckResult:
    """Compare the extract and table row counts to detect dropped or duplicated rows."""
    detail = f"{extract_count:,} rows in the extract, {table_count:,} in the table"
    return _build_check_result("row_count", abs(extract_count - table_count), detail)


def check_required_columns(extract: DataFrame) -> CheckResult:
    """Check that the derived columns exist with their declared types. Only the schema is read."""
    dtypes = dict(extract.dtypes)
    errors = [
        f"{name} is {dtypes.get(name, 'missing')}"
        for name in REQUIRED_COLUMNS
        if dtypes.get(name) != DERIVED_SCHEMA[name].dataType.simpleString()
    ]
    return _build_check_result(
        "required_columns", len(errors), ", ".join(errors) or "all are there"
    )


def run_all(extract: DataFrame, table: DataFrame) -> list[CheckResult]:
    """Run all four checks in a single scan of the extract, without stopping at a failed check."""
    has_margin = "profit_margin" in extract.columns
    margin = (F.col("profit_margin") if has_margin else F.lit(None)).try_cast(
        "decimal(24,4)"
    )
    blank_counts = [
        f"count_if({is_blank}) AS {name}"
        for name, is_blank in blank_conditions(extract).items()
    ]
    metrics_df = extract.withColumn("margin", margin).agg(
        F.count("*").alias("rows"),
        F.struct(*map(F.expr, blank_counts)).alias("blanks"),
        F.struct(*_margin_aggregates()).alias("margins"),
    )
    metrics = metrics_df.first()
    return [
        _check_not_null(metrics.blanks.asDict()),
        _check_margin_range(metrics.margins),
        check_row_count(metrics.rows, table.count()),
        check_required_columns(extract),
    ]


def _margin_aggregates() -> list[Column]:
    violations = F.count_if(is_out_of_range("margin"))
    return [
        F.count("margin").alias("lines_checked"),
        violations.alias("violations"),
        (violations == 0).alias("passed"),
        F.min("margin").alias("min_margin"),
        F.max("margin").alias("max_margin"),
        divide_exact("sum(margin)", "count(margin)", 4, half_even=True).alias(
            "mean_margin"
        ),
    ]


def _check_not_null(blank_counts: Mapping[str, int]) -> CheckResult:
    detail = ", ".join(
        f"{count:,} blank in {name}" for name, count in blank_counts.items() if count
    )
    return _build_check_result(
        "not_null",
        sum(blank_counts.values()),
        detail or "no critical column has blanks",
    )


def _check_margin_range(stats: Row) -> CheckResult:
    detail = (
        f"{stats.violations:,} of {stats.lines_checked:,} margins beyond {MARGIN_LIMIT} either "
        f"way; from {stats.min_margin} to {stats.max_margin}, mean {stats.mean_margin}"
    )
    return _build_check_result("margin_range", stats.violations, detail)


def _build_check_result(name: str, violations: int, detail: str) -> CheckResult:
    return CheckResult(name, violations == 0, violations, detail)
