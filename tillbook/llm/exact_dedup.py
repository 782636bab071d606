"""Exact deduplication using counting quotient filters, verified by comparing the full text.

Each partition counts the fingerprints of its texts in one filter per shard, and the filters of a
shard are merged. A text whose fingerprint occurs once is unique. Only the remaining candidates are
shuffled and compared, so a fingerprint collision costs time but never merges different texts.

Only identical texts are duplicates, and the document with the largest ``doc_id`` is kept.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.blocks import text_or_empty
from tillbook.llm.joins import broadcast_if_small, split_by_id
from tillbook.llm.quotient_filter import FILTER_COLUMNS, QuotientFilter
from tillbook.operators.groups import first_per_group, with_group_aggregates
from tillbook.sources.storage import materialize

FINGERPRINT_BITS = 60
FINGERPRINTS_PER_FILTER = 1 << 21


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Null and empty texts are equal. Repeated rows all count towards the group size, and are all
    ``kept`` if they have the largest id. A null id is smaller than any other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    digests = _compute_digests(texts)
    candidate_ids = _find_duplicate_candidates(digests)
    candidates, _ = split_by_id(texts, candidate_ids)
    _, unique_digests = split_by_id(digests, candidate_ids)
    verified = with_group_aggregates(
        candidates.withColumn("text_sha256", F.sha2("text", 256)),
        ["text_sha256", "text"],
        spread_by=["doc_id"],
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, F.lit(1)),
    )
    singletons = unique_digests.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (
        verified.drop("text")
        .unionByName(singletons)
        .select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per text, even if entire rows are repeated."""
    candidates, unique_docs = split_by_id(
        docs, _find_duplicate_candidates(_compute_digests(docs))
    )
    rows = candidates.select(
        F.struct("*").alias("document"), "doc_id", text_or_empty().alias("text")
    )
    return unique_docs.union(
        first_per_group(rows, ["text"], F.desc("doc_id")).select("document.*")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return materialize(docs.select("doc_id", digest), "digests", compression="zstd")


def _find_duplicate_candidates(digests: DataFrame) -> DataFrame:
    """Return the ids of documents whose fingerprint occurs more than once in the merged filters."""
    digest_prefix = F.conv(
        F.substring("text_sha256", 1, FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    fingerprints = digests.select(
        "doc_id", F.shiftleft(digest_prefix, 64 - FINGERPRINT_BITS).alias("fingerprint")
    )
    num_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # An odd shard count distributes fingerprints evenly even though their low bits are zero.
    shards = max(num_partitions, digests.count() // FINGERPRINTS_PER_FILTER) | 1
    schema = StructType.fromDDL(f"shard int, {FILTER_COLUMNS}")
    repeated = (
        fingerprints.select("fingerprint")
        .mapInArrow(
            partial(_build_partition_filters, shards, to_arrow_schema(schema)), schema
        )
        .groupBy("shard")
        .applyInArrow(_find_repeated_fingerprints, "fingerprint long")
    )
    repeated = broadcast_if_small(materialize(repeated, "repeated"))
    candidate_ids = fingerprints.join(repeated, "fingerprint", "left_semi").select(
        "doc_id"
    )
    return materialize(candidate_ids, "suspects")


def _build_partition_filters(
    shards: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one filter per shard for a partition, or for each chunk of a very large partition."""
    for fingerprints in _buffer_fingerprints(batches):
        shard_ids = fingerprints % shards
        order = np.argsort(shard_ids)
        distinct_shards, starts = np.unique(shard_ids[order], return_index=True)
        rows = [
            {"shard": int(shard), **QuotientFilter.of(group)._asdict()}
            for shard, group in zip(
                distinct_shards, np.split(fingerprints[order], starts[1:]), strict=True
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _buffer_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        size += len(batch)
        if size >= FINGERPRINTS_PER_FILTER:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _find_repeated_fingerprints(filters: pa.Table) -> pa.Table:
    partial_filters = (
        QuotientFilter(**row) for row in filters.drop_columns("shard").to_pylist()
    )
    fingerprints, counts = QuotientFilter.merged(partial_filters).items()
    return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})
