"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and
mapped to a Hilbert curve key. Documents are range-sorted by that key and concatenated into a single
token stream, which is split into sequences. Only the last sequence can be short, and the result
does not depend on partitioning. Texts are tokenized once, and the sort does not shuffle tokens.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.blocks import (
    BLOCK_ROWS,
    as_binary,
    from_binary,
    map_texts,
    select_texts,
)
from tillbook.llm.hilbert import hilbert_keys
from tillbook.llm.joins import broadcast_if_small
from tillbook.llm.tokenizing import BlockEncoder
from tillbook.llm.words import splitmix64
from tillbook.operators.ordered import range_partition, with_window_columns
from tillbook.sources.storage import materialize

HASHED_DIMENSIONS = 512
CURVE_DIMENSIONS = 5
CURVE_BITS = 12


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Split documents into segments that fill sequences of ``sequence_length`` tokens.

    ``end_id`` is appended to each document, so an empty document takes one token. Each segment has
    a ``doc_id``, its ``start`` in the document, its ``length``, the total ``doc_tokens``, its
    ``sequence_id`` and ``offset``, the document's ``curve_key``, its token ``ids``, and ``ids_crc32``,
    their checksum as little-endian 32-bit integers. Ties on the curve key are broken by id, and
    duplicate rows are packed once per occurrence. ``tokenizer_file`` is only needed on the driver.
    """
    encoder = BlockEncoder(Path(tokenizer_file).read_text("utf-8"))
    id_type = np.dtype("<u2" if max(encoder.highest_id, end_id) < 1 << 16 else "<u4")
    tokenized = map_texts(
        select_texts(docs),
        partial(_tokenise, encoder, end_id, id_type),
        "curve_key long, doc_tokens long, ids binary",
    )
    tokens = materialize(
        tokenized.withColumn("row", F.monotonically_increasing_id()),
        "tokens",
        compression="zstd",
    )

    sorted_docs = range_partition(
        tokens.drop("ids"), [], ["curve_key", "doc_id", "doc_tokens", "row"]
    )
    end_offsets = with_window_columns(
        sorted_docs, running={"doc_end": "doc_tokens"}
    ).select("row", "doc_end")
    token_stream = tokens.join(
        broadcast_if_small(materialize(end_offsets, "places")), "row"
    )

    doc_start = F.expr("doc_end - doc_tokens")
    doc_end = F.col("doc_end")
    sequence_ids = F.sequence(
        F.expr(f"(doc_end - doc_tokens) div {sequence_length}"),
        F.expr(f"(doc_end - 1) div {sequence_length}"),
    )
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start_in_doc = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    byte_offset, n_bytes = (
        (count * id_type.itemsize).cast("int") for count in (start_in_doc, length)
    )
    segments = token_stream.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start_in_doc.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        "curve_key",
        F.substring("ids", byte_offset + 1, n_bytes).alias("ids"),
    )
    schema = f"{segments.drop('ids').schema.toDDL()}, ids array<int>, ids_crc32 long"
    return segments.mapInArrow(partial(_unpack_ids, id_type), schema)


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Assemble the segments returned by ``pack`` into training sequences.

    Returns one row per ``sequence_id`` with ``input_ids``, ``n_tokens`` (excluding padding), and the
    ``doc_ids`` and ``offsets`` of its segments for attention masks. A short sequence is padded with
    ``pad_id`` unless its length is a power of two.
    """
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.array_repeat(F.lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("pieces.ids"), padding).alias("input_ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenise(
    encoder: BlockEncoder, end_id: int, id_type: np.dtype, texts: pa.Array
) -> dict:
    ids, offsets = encoder.encode(texts)
    terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
    return {
        "curve_key": _compute_hilbert_keys(ids, offsets),
        "doc_tokens": np.diff(offsets) + 1,
        "ids": as_binary(terminated_ids, offsets + np.arange(len(offsets))),
    }


def _compute_hilbert_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each text's Hilbert key. Sums are integer-valued, so the key is the same in any block."""
    n_texts = len(offsets) - 1
    feature_indices = np.repeat(
        np.arange(n_texts) * HASHED_DIMENSIONS, np.diff(offsets)
    )
    feature_indices += (
        splitmix64(np.arange(ids.max(initial=0) + 1)) % HASHED_DIMENSIONS
    ).astype(np.int16)[ids]
    counts = np.bincount(
        feature_indices, minlength=n_texts * HASHED_DIMENSIONS
    ).reshape(n_texts, -1)
    vectors = np.rint(16 * np.sqrt(counts))
    signs = 1 - 2.0 * (
        splitmix64(np.arange(HASHED_DIMENSIONS * CURVE_DIMENSIONS)) >> 63
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
    projected = vectors @ signs.reshape(HASHED_DIMENSIONS, CURVE_DIMENSIONS) / norms
    unit_cube_coords = (1 + projected / (1 + np.abs(projected))) / 2
    return hilbert_keys(unit_cube_coords * (1 << CURVE_BITS), CURVE_BITS)


def _unpack_ids(
    id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            ids = from_binary(block["ids"], id_type).astype("<i4")
            offsets = np.concatenate([[0], np.cumsum(block["length"])]).astype(np.int32)
            checksums = pa.array(
                map(zlib.crc32, np.split(ids, offsets[1:-1])), pa.int64()
            )
            yield (
                block.drop_columns("ids")
                .append_column("ids", pa.ListArray.from_arrays(offsets, ids))
                .append_column("ids_crc32", checksums)
            )
