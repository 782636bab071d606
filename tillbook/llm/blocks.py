"""Helpers for running NumPy code over documents in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 2048


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``passthrough_cols`` and a ``text`` that is valid UTF-8 and never null."""
    return docs.select(
        F.col("doc_id").cast("long"),
        *passthrough_cols,
        F.make_valid_utf8(text_or_empty()).alias("text")
    )


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``BLOCK_BYTES`` of text, never splitting a document."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"])
            .to_numpy()
            .clip(min=BLOCK_BYTES // BLOCK_ROWS)
        )
        block_ids = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths, strict=True):
            yield batch.slice(start, length)


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each block of texts, replacing ``text`` with the ``output_ddl`` columns."""
    passthrough_fields = [field for field in texts.schema if field.name != "text"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            values = {field.name: block[field.name] for field in passthrough_fields}
            yield pa.RecordBatch.from_pydict(
                {**values, **func(block["text"])}, arrow_schema
            )

    return texts.mapInArrow(process_partition, schema)


def as_binary(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Serialize each matrix row, or each array slice between consecutive ``bounds``, to bytes."""
    if bounds is None:
        bounds = np.arange(len(values) + 1) * values.shape[1]
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(binary_array: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Deserialize the output of ``as_binary`` into one flat array."""
    return np.frombuffer(b"".join(binary_array.to_numpy(zero_copy_only=False)), dtype)
