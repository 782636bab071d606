"""Named queries that apply the line updates in a data directory to its order lines.

Queries that persist a line table store it under ``output`` and resume from it when rerun.
"""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.changes import file_loads, versions
from tillbook.schema import CLEANED_COLUMNS, ORDER_COLUMNS
from tillbook.sources.storage import run_folder, save
from tillbook.sources.tables import decimals_to_doubles, order_lines, read_table


class _SimulatedFailure(Exception):
    """Raised deliberately to test failure recovery."""


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "line_updates")


def etl_incremental_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally clean and upsert the delivered files into a keyed table, and return it."""
    source_files = read_table(spark, data_dir, "file_deliveries")
    table = file_loads.ingest_new_files(
        source_files, output or run_folder(spark, "file-loads")
    )
    lines = table.read().withColumnRenamed("source_update_id", "source_file_id")
    return decimals_to_doubles(
        lines.select(*CLEANED_COLUMNS, "source_file_id", "loaded_at")
    )


def line_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the full version history of the order lines."""
    output = output or run_folder(spark, "line-history")
    history = versions.build_version_history(
        order_lines(spark, data_dir), _read_updates(spark, data_dir)
    )
    return decimals_to_doubles(save(history, f"{output}/history"))


def restated_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals as of each load."""
    lines = order_lines(spark, data_dir)
    updates = _read_updates(spark, data_dir)
    return decimals_to_doubles(versions.compute_monthly_restatements(lines, updates))


def reconcile_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff of the table before and after all updates."""
    return decimals_to_doubles(
        versions.reconcile(order_lines(spark, data_dir), _read_updates(spark, data_dir))
    )
