"""Named queries that run a batch job on a directory of tables and return its stored output.

Each query writes under ``output``, which defaults to a new directory on shared storage.
"""

from collections.abc import Collection, Mapping
from decimal import Decimal
from pathlib import Path
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.cleaning.derived import with_derived_columns
from tillbook.cleaning.rules import clean
from tillbook.functions.exact import divide_exact
from tillbook.plans import etl, evolving, scripts, star, statements
from tillbook.plans.quarantine import quarantine_rows
from tillbook.quality import checks, profile
from tillbook.schema import DATE_COLUMNS, ORDER_LINE_SCHEMA, TEXT, build_schema
from tillbook.sources import deliveries, extracts, warehouse
from tillbook.sources.storage import run_folder, scratch_folder
from tillbook.sources.tables import (
    decimals_to_doubles,
    order_lines,
    read_table,
    create_local_dataframe,
)

DEEP_DISCOUNTS_SINCE_2021 = MappingProxyType(
    {"from_year": 2021, "min_discount": Decimal("0.2")}
)


def _resolve_paths(spark: SparkSession, output: str | None) -> etl.Paths:
    return etl.Paths(output or run_folder(spark, "warehouse"))


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_order_lines")


def _write_extract(spark: SparkSession, data_dir: str, output: str | None) -> etl.Paths:
    paths = _resolve_paths(spark, output)
    extracts.write_csv(
        with_derived_columns(order_lines(spark, data_dir)), paths.extract
    )
    return paths


def _load_and_read_table(
    spark: SparkSession, data_dir: str, paths: etl.Paths
) -> DataFrame:
    warehouse.replace_table(
        with_derived_columns(order_lines(spark, data_dir)), paths.table
    )
    return warehouse.read_warehouse(spark, paths.table)


def clean_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land and clean the delivered files, then write and return the extract."""
    paths = _resolve_paths(spark, output)
    landing_dir = scratch_folder(spark, "landing")
    deliveries.land_files(read_table(spark, data_dir, "export_files"), landing_dir)
    etl.clean_deliveries(spark, landing_dir, paths)
    etl.profile_extract(spark, paths)
    return decimals_to_doubles(extracts.read_extract(spark, paths.extract))


def load_cleaned_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the order lines as an extract, load and verify it, and return the table."""
    paths = _write_extract(spark, data_dir, output)
    etl.load_extract(spark, paths)
    return decimals_to_doubles(warehouse.read_warehouse(spark, paths.table))


def quality_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and load an order line extract, and return the four data quality check results."""
    paths = _write_extract(spark, data_dir, output)
    etl.load_extract(spark, paths)
    return create_local_dataframe(
        spark, etl.check_load(spark, paths), checks.CHECK_RESULT_SCHEMA
    )


def etl_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the raw rows as CSV, run the full refresh and return monthly aggregates."""
    paths = _resolve_paths(spark, output)
    landing_dir = f"{paths.home}/raw"
    extracts.write_raw_csv(_read_raw_lines(spark, data_dir), landing_dir)
    etl.refresh(spark, landing_dir, paths, own_export=True)
    avg_ship_days = divide_exact(
        "sum(order_to_ship_days)", "count(order_to_ship_days)", 1
    )
    by_month = warehouse.read_warehouse(spark, paths.table).groupBy(
        "order_year", "order_month"
    )
    return decimals_to_doubles(
        by_month.agg(
            F.count("*").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("sales").alias("revenue"),
            F.sum("profit").alias("profit"),
            F.sum("quantity").alias("units"),
            avg_ship_days.alias("avg_ship_days"),
            F.count_if(checks.is_out_of_range("profit_margin")).alias(
                "margin_violations"
            ),
        )
    )


def csv_sink_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the order lines as raw CSV and read them back, keeping dates as strings."""
    raw_dir = f"{_resolve_paths(spark, output).home}/raw"
    extracts.write_raw_csv(order_lines(spark, data_dir), raw_dir)
    dtypes = {
        field.name: field.dataType for field in ORDER_LINE_SCHEMA
    } | dict.fromkeys(DATE_COLUMNS, TEXT)
    return decimals_to_doubles(
        extracts.read_raw_csv(spark, raw_dir, build_schema(**dtypes))
    )


def csv_sink_cleaned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw rows, write them directly to the extract and return it."""
    extract_path = _resolve_paths(spark, output).extract
    cleaned_df = clean(_read_raw_lines(spark, data_dir))
    extracts.write_csv(with_derived_columns(cleaned_df), extract_path)
    return decimals_to_doubles(extracts.read_extract(spark, extract_path))


def csv_scan_cleaned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the order lines as an extract and read it back with its declared schema."""
    return decimals_to_doubles(
        extracts.read_extract(spark, _write_extract(spark, data_dir, output).extract)
    )


def table_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the warehouse table directly from the order lines and return it."""
    return decimals_to_doubles(
        _load_and_read_table(spark, data_dir, _resolve_paths(spark, output))
    )


def table_schema_report(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Report the schema and null counts of an existing Parquet ``table`` (default: order lines)."""
    table = table or f"{data_dir}/order_lines.parquet"
    columns = warehouse.describe_table(spark, table)
    null_counts_df = profile.filled_rows(
        warehouse.read_with_inferred_schema(spark, table)
    )
    schema_df = create_local_dataframe(
        spark, columns, warehouse.COLUMN_DESCRIPTION_SCHEMA
    )
    return schema_df.join(null_counts_df, "position").orderBy("position")


def check_row_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and load an order line extract, then reconcile the extract and table row counts."""
    paths = _write_extract(spark, data_dir, output)
    extract_df = extracts.read_extract(spark, paths.extract)
    warehouse.replace_table(extract_df, paths.table)
    table_df = warehouse.read_warehouse(spark, paths.table)
    result = checks.check_row_count(extract_df.count(), table_df.count())
    return create_local_dataframe(spark, [result], checks.CHECK_RESULT_SCHEMA)


def check_required_columns(
    spark: SparkSession,
    data_dir: str,
    extract: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Check that an existing CSV ``extract`` or Parquet ``table`` has the derived columns.

    Only the header or schema is read. Defaults to the source order lines, which do not have the
    derived columns until they are loaded.
    """
    if extract:
        df = extracts.read_extract_by_header(spark, extract)
    else:
        df = warehouse.read_with_inferred_schema(
            spark, table or f"{data_dir}/order_lines.parquet"
        )
    return create_local_dataframe(
        spark, [checks.check_required_columns(df)], checks.CHECK_RESULT_SCHEMA
    )


def table_sql_query(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    statement: str = statements.DISCOUNTED_SALES_BY_QUARTER,
    parameters: Mapping[str, object] = DEEP_DISCOUNTS_SINCE_2021,
) -> DataFrame:
    """Load the order lines and run a SQL query on them (default: deeply discounted sales)."""
    lines = _load_and_read_table(spark, data_dir, _resolve_paths(spark, output))
    return decimals_to_doubles(statements.run_statement(lines, statement, parameters))


def run_sql_script(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    script_file: str | None = None,
) -> DataFrame:
    """Load the order lines, run a SQL script (default: loss report) and unpivot its results."""
    paths = _resolve_paths(spark, output)
    script = scripts.LOSSES_BY_YEAR_AND_REGION
    if script_file:
        script = Path(script_file).read_text("utf-8-sig")
    lines = _load_and_read_table(spark, data_dir, paths)
    results = scripts.run_script(lines, script, f"{paths.home}/answers")
    return scripts.unpivot_results(spark, results)


def load_evolving_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered files, preserving any extra columns, and profile each column."""
    deliveries_df = read_table(spark, data_dir, "file_deliveries")
    table_df = evolving.load_with_extra_columns(
        deliveries_df, _resolve_paths(spark, output)
    )
    return evolving.profile_columns(table_df)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw rows as accepted or quarantined, and return the quarantined rows."""
    output = output or run_folder(spark, "quarantine")
    return quarantine_rows(_read_raw_lines(spark, data_dir), output)


def star_schema_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the order lines as a star schema and return the denormalized result."""
    output = output or run_folder(spark, "star")
    return decimals_to_doubles(
        star.denormalize_star_schema(
            star.export_star_schema(order_lines(spark, data_dir), output)
        )
    )
