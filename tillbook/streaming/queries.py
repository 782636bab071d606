"""Named queries that backfill a streaming job from a data directory and return its result.

Each job processes its full source table over several micro-batches, restarting after each one.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.storage import run_folder
from tillbook.sources.tables import decimals_to_doubles, order_lines, read_table
from tillbook.streaming.backfill import backfill
from tillbook.streaming.corrections import OrderTotals, UpsertLines
from tillbook.streaming.intake import CleanLines, IngestFiles
from tillbook.streaming.job import StreamJob
from tillbook.streaming.monitors import HourlyActivity, LiveDashboard, QualityMonitor


def _resolve_job_folders(spark: SparkSession, output: str | None) -> tuple[str, str]:
    job_dir = output or run_folder(spark, "stream")
    return f"{job_dir}/inbox", job_dir


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return decimals_to_doubles(
        backfill(job, read_table(job.spark, data_dir, job.source))
    )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream export files into a raw table and return each file's load status."""
    return _run_backfill(
        IngestFiles(spark, *_resolve_job_folders(spark, output)), data_dir
    )


def stream_clean_raw_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw rows through the cleaning rules and return the cleaned table."""
    return _run_backfill(
        CleanLines(spark, *_resolve_job_folders(spark, output)), data_dir
    )


def stream_upsert_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert streaming updates into the existing order lines and return the merged table."""
    job = UpsertLines(spark, *_resolve_job_folders(spark, output))
    job.table(first_lines=order_lines(spark, data_dir))
    return _run_backfill(job, data_dir)


def stream_order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute order totals from the update stream only and return all non-empty orders."""
    return _run_backfill(
        OrderTotals(spark, *_resolve_job_folders(spark, output)), data_dir
    )


def stream_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream order lines into the dashboard and return its four panels."""
    return _run_backfill(
        LiveDashboard(spark, *_resolve_job_folders(spark, output)), data_dir
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate streaming updates and return the latest counts per hour and region."""
    return _run_backfill(
        HourlyActivity(spark, *_resolve_job_folders(spark, output)), data_dir
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run null and margin checks on streaming updates and return the results per load date."""
    return _run_backfill(
        QualityMonitor(spark, *_resolve_job_folders(spark, output)), data_dir
    )
