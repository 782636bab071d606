"""Detect files containing previously delivered records, regardless of encoding or layout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cleaning import files
from tillbook.functions.exact import sum_or_zero
from tillbook.functions.hashing import fingerprint
from tillbook.operators.groups import with_group_aggregates
from tillbook.schema import ORDER_COLUMNS
from tillbook.sources import deliveries
from tillbook.sources.storage import materialize


def detect_resent_files(delivered_files: DataFrame) -> DataFrame:
    """Return each file's status, distinct and resent record counts, and main origin file.

    Records are compared on their order columns as strings; blank records are ignored. A record's
    origin is the first file containing it, by ``received_at`` and then ``file_id``. The main origin
    accounts for the most resent records, with ties going to the earlier file. Files are never
    compared pairwise, so the cost is linear in a record's copies even if most files contain it.
    """
    # Carry the timestamp through parsing. Spark greatly underestimates the size of the parsed
    # records, so joining them back to their files would broadcast them all.
    passthrough = ["received_at"]
    records = files.parse_raw_lines(
        deliveries.split_into_parts(delivered_files, keep=passthrough), keep=passthrough
    )
    fingerprints = (
        records.dropna(how="all", subset=list(ORDER_COLUMNS))
        .select("file_id", *passthrough, fingerprint(ORDER_COLUMNS).alias("record"))
        .distinct()
    )
    with_origin = with_group_aggregates(
        materialize(fingerprints, "records"),
        ["record"],
        spread_by=["file_id"],
        origin=(F.min, F.struct("received_at", "file_id")),
    )
    origin_counts = with_origin.groupBy("file_id", "origin").count()
    header_checks = files.with_header_validation(
        deliveries.as_single_parts(delivered_files)
    ).select("file_id", "reason")

    is_resent = F.col("origin.file_id") != F.col("file_id")
    origin_sort_key = F.when(is_resent, F.struct(-F.col("count"), "origin"))
    file_stats = (
        origin_counts.unionByName(header_checks, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.max("reason").alias("status"),
            sum_or_zero("count").alias("records"),
            sum_or_zero("if(origin.file_id != file_id, count, 0)").alias(
                "resent_records"
            ),
            F.count_if(is_resent).alias("origin_files"),
            F.min(origin_sort_key)["origin"]["file_id"].alias("main_origin_file_id"),
        )
    )
    return file_stats.withColumn(
        "status",
        F.when(F.isnotnull("status"), "rejected")
        .when(F.col("records") == 0, "empty")
        .when(F.col("resent_records") == 0, "new")
        .when(F.col("resent_records") == F.col("records"), "resent")
        .otherwise("partly_resent"),
    )
