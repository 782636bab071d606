"""Named queries that read, clean and audit the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.cleaning import audit, derived, files, resends, rules
from tillbook.schema import DERIVED_COLUMNS, ORDER_COLUMNS
from tillbook.sources import deliveries
from tillbook.sources.storage import run_folder, save, scratch_folder
from tillbook.sources.tables import decimals_to_doubles, order_lines, read_table


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_order_lines")


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _select_id_and_derived_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "row_id", *[name for name in lines.columns if name not in ORDER_COLUMNS]
    )


def csv_scan_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage files in a landing directory and read them as strings, quarantining invalid files."""
    output = output or run_folder(spark, "raw-scan")
    landing_dir = scratch_folder(spark, "landing")
    deliveries.land_files(_read_export_files(spark, data_dir), landing_dir)
    manifest = deliveries.build_manifest(spark, landing_dir)
    file_id = deliveries.landed_file_id()
    rejected = deliveries.read_parts(files.rejected_files(manifest))
    save(rejected.withColumn("file_id", file_id), f"{output}/rejected")
    return files.parse_raw_lines(
        deliveries.read_parts(manifest).withColumn("file_id", file_id)
    )


def csv_encoding_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each delivered file's text as UTF-8 and return its encoding, size and checksum."""
    output = output or run_folder(spark, "utf8-texts")
    metadata_columns = ["file_id", "file_name", "encoding", "had_bom", "size_bytes"]
    decoded = deliveries.decode_files(_read_export_files(spark, data_dir)).withColumn(
        "size_bytes", F.octet_length("content").cast("bigint")
    )
    non_ascii = F.regexp_replace("text", r"\p{ASCII}+", "")
    return save(decoded.select(*metadata_columns, "text"), f"{output}/texts").select(
        *metadata_columns,
        F.length("text").cast("bigint").alias("characters"),
        F.length(non_ascii).cast("bigint").alias("non_ascii_characters"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its standard column name, flagging invalid or unknown names."""
    return files.describe_header_columns(
        deliveries.as_single_parts(_read_export_files(spark, data_dir))
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from its values."""
    return files.infer_column_types(
        deliveries.split_into_parts(_read_export_files(spark, data_dir))
    )


def clean_each_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean each delivered file independently, quarantining invalid files."""
    output = output or run_folder(spark, "separate-files")
    parts = deliveries.split_into_parts(_read_export_files(spark, data_dir))
    save(files.rejected_files(parts, files.MONEY_COLUMNS), f"{output}/rejected")
    return decimals_to_doubles(files.clean_per_file(parts))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's previously delivered records and identify their main origin file."""
    return resends.detect_resent_files(read_table(spark, data_dir, "file_deliveries"))


def clean_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to the raw rows."""
    return decimals_to_doubles(rules.clean(_read_raw_lines(spark, data_dir)))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with missing values set to null and dates parsed."""
    return rules.parse_nulls_and_dates(_read_raw_lines(spark, data_dir))


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows, ignoring differences in date and number formatting."""
    return rules.drop_exact_duplicates(
        rules.parse_nulls_and_dates(_read_raw_lines(spark, data_dir))
    )


def drop_null_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows that are missing an order id, sales, profit or quantity."""
    return rules.drop_incomplete(
        rules.nullify_missing_values(_read_raw_lines(spark, data_dir))
    )


def normalize_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with missing values set to null and postal codes normalized."""
    return rules.normalize_postal_codes(
        rules.nullify_missing_values(_read_raw_lines(spark, data_dir))
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with missing values set to null and numeric columns cast."""
    return decimals_to_doubles(
        rules.coerce_numbers(
            rules.nullify_missing_values(_read_raw_lines(spark, data_dir))
        )
    )


def derive_line_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seven derived columns for each order line."""
    lines = derived.with_derived_columns(order_lines(spark, data_dir))
    return lines.select("row_id", *DERIVED_COLUMNS)


def derive_profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit as a fraction of sales for each order line."""
    return _select_id_and_derived_columns(
        derived.with_profit_margin(order_lines(spark, data_dir))
    )


def derive_ship_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from order to shipment for each order line."""
    return _select_id_and_derived_columns(
        derived.with_ship_days(order_lines(spark, data_dir))
    )


def derive_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month, quarter and month label for each order line."""
    return _select_id_and_derived_columns(
        derived.with_calendar(order_lines(spark, data_dir))
    )


def derive_revenue_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per unit for each order line."""
    return _select_id_and_derived_columns(
        derived.with_revenue_per_unit(order_lines(spark, data_dir))
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the deduplicated raw rows."""
    return audit.null_audit(_read_raw_lines(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the effect of the cleaning rules on the raw rows."""
    return audit.cleaning_report(_read_raw_lines(spark, data_dir))


def unreadable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable raw dates and numbers so they can be fixed upstream."""
    return audit.find_unparseable_values(_read_raw_lines(spark, data_dir))
