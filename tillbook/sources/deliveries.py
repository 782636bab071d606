"""Read delivered CSV files as decoded *parts*, from a folder or a table of binary content.

A part is a chunk of complete records that one task can parse independently. It has the columns
``file_id``, ``part`` (zero-based), ``encoding``, ``header`` (the file's first record, empty if it
has none) and ``body``. Every file has a part 0; only large files have more.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillbook.errors import MissingInputError
from tillbook.functions import csv_text
from tillbook.functions.exact import sum_or_zero
from tillbook.schema import build_schema
from tillbook.sources import byte_ranges, storage

BLOCK_BYTES = 4 * 2**20
BYTES_PER_TASK = 128 * 2**20
RECORDS_PER_PART = 5_000


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file's ``content``, adding ``encoding``, ``had_bom`` and ``text`` columns."""
    content = F.col("content")
    decoded = files.withColumn(
        "encoding", csv_text.encoding_name(csv_text.is_utf8(content))
    )
    return decoded.withColumn(
        "text", csv_text.decode(content, F.col("encoding"))
    ).withColumns(
        {
            "had_bom": F.col("text").startswith(csv_text.BYTE_ORDER_MARK),
            "text": csv_text.strip_byte_order_mark(F.col("text")),
        }
    )


def as_single_parts(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each (``file_id``, ``content``) row to one part, retaining the ``keep`` columns."""
    # Use a generator to block predicate pushdown. With a plain projection, every downstream
    # filter on the header would decode the whole file again.
    header = F.explode(F.array(csv_text.first_record(F.col("text"))))
    return (
        decode_files(files)
        .withColumn("header", header)
        .withColumns(
            {"part": F.lit(0), "body": csv_text.after(F.col("text"), F.col("header"))}
        )
        .select("file_id", "part", "encoding", "header", "body", *keep)
    )


def split_into_parts(
    files: DataFrame, records_per_part: int = RECORDS_PER_PART, keep: Sequence[str] = ()
) -> DataFrame:
    """Split (``file_id``, ``content``) rows into parts and repartition to avoid file size skew.

    Each part retains its file's ``keep`` columns.
    """
    return _split_files(
        as_single_parts(files, keep), records_per_part, keep
    ).repartition("file_id", "part")


def build_manifest(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """List the parts of all files under ``folder`` with their ``start`` and ``end`` byte offsets.

    Files are processed the same way regardless of size. Each block is scanned for UTF-8 validity
    and quote state, and only that metadata is shuffled to find record boundaries. ``file_id`` is
    the file path. ``hidden`` flags files that Spark would skip due to a leading dot or underscore.
    """
    if not storage.exists(spark, folder):
        raise MissingInputError(f"There are no delivered files at {folder}")
    list_blocks = partial(
        byte_ranges.list_blocks, _to_arrow_uri(spark, folder), block_bytes
    )
    blocks = spark.range(0, 1, 1, 1).mapInArrow(list_blocks, byte_ranges.BLOCK_SCHEMA)
    block_metadata = _repartition_ranges(
        storage.materialize(blocks, "blocks")
    ).mapInArrow(
        partial(byte_ranges.describe_blocks, *csv_text.byte_patterns()),
        byte_ranges.BLOCK_METADATA_SCHEMA,
    )

    file_window = Window.partitionBy("file_id")
    offset_window = file_window.orderBy("start", "end")
    # A block resets the quote state if its final state does not depend on its initial state.
    # After the latest reset, each block that opens a quote toggles the state.
    toggle_count = F.count_if("opens_quote").over(offset_window)
    is_reset = F.col("opens_quote") == F.col("keeps_quote_open")
    base_count = F.last(
        F.when(is_reset, F.col("flips") - F.col("opens_quote").cast("int")), True
    )
    ends_in_quotes = (
        F.col("flips") - F.zeroifnull(base_count.over(offset_window))
    ) % 2 == 1
    record_start = F.when(F.lag("ends_inside").over(offset_window), F.col("resumes_at"))
    parts = (
        block_metadata.withColumn("flips", toggle_count)
        .withColumn("ends_inside", ends_in_quotes)
        .select(
            "file_id",
            csv_text.encoding_name(F.bool_and("is_utf8").over(file_window)).alias(
                "encoding"
            ),
            F.max("head").over(file_window).alias("head"),
            "hidden",
            record_start.otherwise(F.col("start")).alias("start"),
            F.max("end").over(file_window).alias("end"),
        )
        .dropna(subset="start")
        .select(
            "file_id",
            (F.row_number().over(offset_window) - 1).alias("part"),
            "encoding",
            csv_text.first_record(
                _decode_content("head", from_start=F.lit(True))
            ).alias("header"),
            "hidden",
            "start",
            F.coalesce(F.lead("start").over(offset_window), "end").alias("end"),
        )
    )
    return storage.materialize(parts, "manifest")


def read_parts(manifest: DataFrame) -> DataFrame:
    """Load the ``body`` of each ``build_manifest`` row. Each task reads its own byte ranges."""
    raw_parts = _repartition_ranges(manifest).mapInArrow(
        byte_ranges.with_content, build_schema(manifest.schema, content=BinaryType())
    )
    is_first, text = F.col("part") == 0, F.col("text")
    body = F.when(is_first, csv_text.after(text, F.col("header"))).otherwise(text)
    decoded = raw_parts.withColumn(
        "text", _decode_content("content", from_start=is_first)
    )
    return decoded.withColumn("body", body).drop("start", "end", "content", "text")


def land_files(files: DataFrame, folder: str) -> int:
    """Write each ``content`` unchanged to ``<folder>/<file_id>.csv`` and return the file count.

    Spark has no sink for raw bytes, so tasks write through Arrow file systems. Each file is written
    to a temporary path and renamed once complete, so task failures and retries are safe.
    """
    spark = files.sparkSession
    storage.make_folder(spark, folder)
    uri = _to_arrow_uri(spark, folder)
    resolve_uri = pyarrow.fs.FileSystem.from_uri

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_uri(uri)
        for batch in batches:
            for file_id, content in zip(*batch.columns, strict=True):
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{file_id}.csv")
            yield batch.select(["file_id"])

    return (
        files.select("file_id", "content")
        .mapInArrow(write_batches, "file_id bigint")
        .count()
    )


def landed_file_id() -> Column:
    """Extract the numeric ID from a ``file_id`` path written by ``land_files``."""
    return F.regexp_extract("file_id", r"/(-?\d+)\.csv\z", 1).try_cast("bigint")


def _split_files(
    files: DataFrame, records_per_part: int, keep: Sequence[str]
) -> DataFrame:
    chunks = csv_text.split_record_chunks(F.col("body"), records_per_part)
    indexed_chunks = F.posexplode_outer(chunks).alias("part", "body")
    parts = files.select("file_id", "encoding", "header", indexed_chunks, *keep)
    return parts.fillna({"part": 0, "body": ""})


def _decode_content(content_col: str, from_start: Column) -> Column:
    text = csv_text.decode(F.col(content_col), F.col("encoding"))
    return F.when(from_start, csv_text.strip_byte_order_mark(text)).otherwise(text)


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition materialized byte ranges to match the parallelism of an equal-sized file scan."""
    spark = ranges.sparkSession
    num_ranges, total_bytes = ranges.agg(
        F.count("*"), sum_or_zero("end - start")
    ).first()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
    )
    return ranges.repartition(max(1, min(num_ranges, num_tasks)))


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a URI that Arrow file systems accept."""
    return re.sub(r"^s3a:", "s3:", storage.qualify_path(spark, folder)).removeprefix(
        "file:"
    )
