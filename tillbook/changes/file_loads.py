"""Incrementally clean and upsert delivered CSV files into a line table, auditing record counts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillbook.changes.line_table import LineTable
from tillbook.cleaning import files
from tillbook.errors import VerificationError
from tillbook.functions import csv_text
from tillbook.functions.exact import sum_or_zero
from tillbook.reports import standard
from tillbook.schema import ORDER_COLUMNS, ORDER_LINE_SCHEMA, TEXT, build_schema
from tillbook.sources import deliveries, storage
from tillbook.sources.batch_log import BatchLog
from tillbook.sources.tables import create_local_dataframe

RECORD_OUTCOMES = ("duplicate", "dropped", "quarantined", "accepted")
FILE_AUDIT_SCHEMA = build_schema(
    file_id=LongType(),
    rejected_for=TEXT,
    records=LongType(),
    **dict.fromkeys(RECORD_OUTCOMES, LongType()),
)


def get_file_audit_log(spark: SparkSession, base_dir: str) -> BatchLog:
    """Return the log of record outcomes per file. A row in this log marks a file as ingested."""
    return BatchLog(spark, f"{base_dir}/files", FILE_AUDIT_SCHEMA)


def ingest_new_files(
    source_files: DataFrame, base_dir: str, days_per_load: int = 28
) -> LineTable:
    """Upsert files not yet ingested into the table under ``base_dir``, and return the table.

    For each row id, the line with the latest ``received_at`` is kept regardless of ingestion order,
    with ties broken by the highest ``file_id``. Lines whose id is null or repeated within their
    file are written to ``quarantine`` instead, and invalid files to ``rejected``. KPIs for the
    resulting table are saved as ``kpi_summary``. Safe to rerun after an interruption.

    Raises ``VerificationError`` unless each file's counts reconcile and each id has one row.
    """
    spark = source_files.sparkSession
    table = LineTable.open_or_create(
        f"{base_dir}/table", create_local_dataframe(spark, [], ORDER_LINE_SCHEMA)
    )
    period = F.floor(F.unix_date(F.to_date("received_at")) / days_per_load).alias(
        "period"
    )
    pending = source_files.select("file_id", period).join(
        get_file_audit_log(spark, base_dir).read(), "file_id", "left_anti"
    )
    pending = storage.materialize(pending, "waiting-files")
    for (period_id,) in sorted(pending.select("period").distinct().collect()):
        _load_batch(
            source_files.filter(period == period_id).join(
                pending, "file_id", "left_semi"
            ),
            table,
            base_dir,
        )
    table.compact()
    table.verify(table.expected_rows())
    storage.save(standard.kpi_summary(table.read()), f"{base_dir}/kpi_summary")
    return table


def _load_batch(source_files: DataFrame, table: LineTable, base_dir: str) -> None:
    """Load one batch of files. The audit log is written last, so a retry reuses the load id."""
    audit_log = get_file_audit_log(table.spark, base_dir)
    latest_batch = next(audit_log.newest_first(), None)
    load_id = audit_log.figures(latest_batch)["load"] + 1 if latest_batch else 1
    with storage.staging_folder(table.spark, "file-load") as staging_dir:
        parts = storage.save(
            deliveries.split_into_parts(source_files), f"{staging_dir}/parts"
        )
        records = _with_quarantine_reason(
            storage.save(files.deduplicate_per_file(parts), f"{staging_dir}/records")
        )
        saved = storage.save_all(
            {
                f"rejected/load={load_id}": files.rejected_files(
                    parts, files.MONEY_COLUMNS
                ),
                f"quarantine/load={load_id}": records.dropna(subset="reason").drop(
                    "is_complete"
                ),
            },
            base_dir,
        )
        accepted = records.filter("is_complete AND reason IS NULL")
        file_audit = _build_file_audit(
            parts, records, saved[f"quarantine/load={load_id}"]
        )
        file_audit = storage.save(file_audit, f"{staging_dir}/accounts")
        if mismatch := file_audit.filter(
            f"records != {' + '.join(RECORD_OUTCOMES)}"
        ).first():
            raise VerificationError(f"The records of a file do not add up: {mismatch}")

        updates = accepted.join(
            source_files.select("file_id", "received_at"), "file_id"
        ).select(
            F.col("file_id").alias("update_id"),
            F.to_date("received_at").alias("load_date"),
            F.col("received_at").alias("changed_at"),
            *ORDER_COLUMNS,
        )
        table.merge(updates, f"{load_id}-{uuid.uuid4().hex}")
        audit_log.append(load_id, file_audit, load=load_id)


def _with_quarantine_reason(records: DataFrame) -> DataFrame:
    """Add a ``reason`` for complete records whose row id is null or repeated within the file."""
    join_keys = ["file_id", "row_id"]
    duplicate_keys = (
        records.filter("is_complete").groupBy(join_keys).count().filter("count > 1")
    )
    reason = F.when(F.isnull("row_id"), "no row id").when(
        F.col("count") > 1, "repeated row id"
    )
    joined = records.join(duplicate_keys, join_keys, "left")
    return joined.withColumn("reason", F.when(F.col("is_complete"), reason)).drop(
        "count"
    )


def _build_file_audit(
    parts: DataFrame, records: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Build one ``FILE_AUDIT_SCHEMA`` row per file.

    The record total is counted from the raw text, independently of the outcome counts.
    """
    source_counts = files.with_header_validation(parts, files.MONEY_COLUMNS).select(
        "file_id",
        F.col("reason").alias("rejected_for"),
        F.when(F.isnull("reason"), F.size(csv_text.records(F.col("body")))).alias(
            "records"
        ),
    )
    cleaning_counts = records.selectExpr(
        "file_id",
        "copies - 1 AS duplicate",
        "int(NOT is_complete) AS dropped",
        "int(is_complete AND reason IS NULL) AS accepted",
    )
    quarantine_counts = quarantined.selectExpr("file_id", "1 AS quarantined")
    return (
        source_counts.unionByName(cleaning_counts, allowMissingColumns=True)
        .unionByName(quarantine_counts, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.max("rejected_for").alias("rejected_for"),
            *[sum_or_zero(name).alias(name) for name in ("records", *RECORD_OUTCOMES)],
        )
    )
