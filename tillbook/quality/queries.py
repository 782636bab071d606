"""Named queries that validate and profile the order lines in a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.derived import with_derived_columns
from tillbook.quality import checks, consistency, profile
from tillbook.sources.storage import run_folder, save
from tillbook.sources.tables import decimals_to_doubles, order_lines, read_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null-or-empty count and the affected revenue for each critical column."""
    return decimals_to_doubles(checks.blanks_by_column(order_lines(spark, data_dir)))


def check_margin_range(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that all profit margins are within range, and save the lines that fail."""
    output = output or run_folder(spark, "margin-check")
    lines = order_lines(spark, data_dir)
    save(checks.find_margin_violations(lines), f"{output}/offenders")
    return decimals_to_doubles(checks.margin_range(lines))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for sales, profit, discount, margin and shipping days."""
    return decimals_to_doubles(profile.summary_statistics(order_lines(spark, data_dir)))


def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ``summary_statistics`` measures using much cheaper approximate quartiles."""
    return profile.approximate_statistics(order_lines(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and postal codes that occur in about 0.5% or more of all lines."""
    return profile.find_skewed_keys(order_lines(spark, data_dir))


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose margin is an outlier for their sub-category and likely a data error."""
    return decimals_to_doubles(
        profile.find_margin_outliers(order_lines(spark, data_dir))
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the main and derived columns of the first five lines."""
    return decimals_to_doubles(
        profile.sample_rows(with_derived_columns(order_lines(spark, data_dir)))
    )


def reissued_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that are double-counted because they were redelivered with a different row ID."""
    return decimals_to_doubles(
        consistency.find_duplicate_lines(order_lines(spark, data_dir))
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes with conflicting values for the same order, customer or product."""
    return consistency.find_attribute_conflicts(order_lines(spark, data_dir))


def lookup_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order line values that are missing from or conflict with the four lookup tables."""
    return consistency.lookup_mismatches(
        order_lines(spark, data_dir),
        accounts=read_table(spark, data_dir, "customer_accounts"),
        catalog=read_table(spark, data_dir, "product_catalog"),
        ship_modes=read_table(spark, data_dir, "ship_modes"),
        territories=read_table(spark, data_dir, "territories"),
    )
