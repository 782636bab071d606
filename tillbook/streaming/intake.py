"""Streaming ingestion jobs: load files into a raw table and clean raw rows into order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BinaryType, LongType

from tillbook.cleaning import files, rules
from tillbook.cleaning.derived import with_derived_columns
from tillbook.functions.hashing import fingerprint
from tillbook.schema import (
    CLEANED_LINE_SCHEMA,
    ORDER_COLUMNS,
    RAW_LINE_SCHEMA,
    TEXT,
    build_schema,
)
from tillbook.sources import deliveries
from tillbook.sources.batch_log import BatchLog
from tillbook.streaming.job import StreamJob

_FILE_ID_SCHEMA = build_schema(file_id=LongType())
RAW_RECORD_SCHEMA = build_schema(_FILE_ID_SCHEMA, RAW_LINE_SCHEMA)
RECEIPT_SCHEMA = build_schema(
    _FILE_ID_SCHEMA, encoding=TEXT, reason=TEXT, rejected_content=BinaryType()
)


class IngestFiles(StreamJob):
    """Append records from incoming CSV files to a raw table, exactly once.

    Each file gets an audit record in ``receipts``. For a rejected file, it includes the rejection
    reason and the raw bytes.
    """

    source = "export_files"

    @property
    def raw_table(self) -> BatchLog:
        """Raw records from accepted files."""
        return BatchLog(self.spark, f"{self.home}/raw", RAW_RECORD_SCHEMA)

    @property
    def receipts(self) -> BatchLog:
        """Audit log with one row per received file."""
        return BatchLog(self.spark, f"{self.home}/receipts", RECEIPT_SCHEMA)

    def writer(self) -> DataStreamWriter:
        return self.arrivals().writeStream.foreachBatch(self._take_in)

    def result(self) -> DataFrame:
        """Return each file's load status and its record counts in the raw table."""
        records_df = self.raw_table.read()
        counts_df = records_df.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count_if(~rules.is_complete(records_df)).alias("incomplete_records"),
        )
        status = (
            F.when(F.isnull("reason"), "loaded").otherwise("rejected").alias("status")
        )
        file_status_df = self.receipts.read().select("file_id", status, "encoding")
        return file_status_df.join(counts_df, "file_id", "left").fillna(0)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.raw_table.append(
            batch_id, files.parse_raw_lines(deliveries.split_into_parts(batch_df))
        )
        validated_df = files.with_header_validation(
            deliveries.as_single_parts(batch_df, keep=["content"])
        )
        content = F.when(F.isnotnull("reason"), F.col("content"))
        receipts_df = validated_df.withColumn("rejected_content", content).select(
            *RECEIPT_SCHEMA.names
        )
        self.receipts.append(batch_id, receipts_df)


class CleanLines(StreamJob):
    """Clean incoming raw rows, deduplicate them across batches and append them to a table."""

    source = "raw_order_lines"

    @property
    def table(self) -> str:
        """Path to the table of cleaned lines."""
        return f"{self.home}/cleaned"

    def writer(self) -> DataStreamWriter:
        # Deduplication state never expires, so store row hashes instead of full rows.
        deduplicated_df = (
            rules.normalize_numbers(
                rules.drop_incomplete(rules.parse_nulls_and_dates(self.arrivals()))
            )
            .withColumn("fingerprint", fingerprint(ORDER_COLUMNS))
            .dropDuplicates(["fingerprint"])
            .drop("fingerprint")
        )
        cleaned_df = with_derived_columns(rules.normalize_types(deduplicated_df))
        return cleaned_df.writeStream.format("parquet").option("path", self.table)

    def result(self) -> DataFrame:
        return self.spark.read.schema(CLEANED_LINE_SCHEMA).parquet(self.table)
