"""Count integer keys with Spark into sorted hash arrays that workers memory-map.

Rows are held in uint64 NumPy matrices: key columns, then counts. Each task pre-aggregates its rows
and emits one compressed sorted run per shard, so a hot key costs no more than a rare one.
The task that owns a shard merges the runs and writes a single ``HashArray`` file.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tillbook.llm.hash_arrays import HashArray, encode
from tillbook.llm.words import combine_hashes

RUN_COLUMNS = "name string, shard int, width int, run binary"
ROWS_PER_FLUSH = 1 << 20

_RUN_SCHEMA = pa.schema(
    {"name": pa.string(), "shard": pa.int32(), "width": pa.int32(), "run": pa.binary()}
)
_MAX_MAPPED_FILES = 20_000


def sum_by_key(rows: np.ndarray, keys: int = 1) -> np.ndarray:
    """Group rows by the first ``keys`` columns and sum the remaining columns."""
    hashes = combine_hashes(rows[:, :keys].T)
    order = np.argsort(hashes)
    starts = _find_group_starts(hashes[order])
    totals = rows.take(order[starts], axis=0)
    for column in range(keys, rows.shape[1]):
        totals[:, column] = np.add.reduceat(rows[order, column], starts)
    return totals


def sum_stream_by_key(
    chunks: Iterable[np.ndarray], keys: int = 1
) -> Iterator[np.ndarray]:
    """Apply ``sum_by_key`` to a stream of rows, buffering about ``ROWS_PER_FLUSH`` at a time."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= ROWS_PER_FLUSH:
            buffer = [np.concatenate(buffer)]
            yield sum_by_key(buffer.pop(), keys)
    if buffer:
        yield sum_by_key(np.concatenate(buffer), keys)


def decode_runs(runs: pa.Table) -> np.ndarray:
    """Decompress runs from a single table and concatenate their rows."""
    width = runs["width"][0].as_py()
    byte_planes = (
        np.frombuffer(zstandard.decompress(run), np.uint8).reshape(8 * width, -1)
        for run in runs["run"].to_pylist()
    )
    return np.concatenate(
        [np.ascontiguousarray(run.T).view("<u8") for run in byte_planes]
    )


class CountTables:
    """Count tables under a shared ``folder``, each hash-partitioned into ``num_shards`` files.

    ``widths`` gives the number of values per key of each table. The ``version`` is part of their
    folder names, so that the copies of different models do not collide on a worker.
    """

    def __init__(
        self, folder: str, version: str, num_shards: int, widths: Mapping[str, int]
    ):
        self.folder = folder
        self.edition = version
        self.shards = num_shards
        self._widths = widths
        self._mapped: dict[tuple[str, int], HashArray | None] = {}

    def location(self, name: str) -> str:
        """Return a table's folder, which must exist before the table is written."""
        return f"{self.folder}/{name}-{self.edition}"

    def runs(
        self, name: str, rows: np.ndarray, shard_keys: np.ndarray
    ) -> pa.RecordBatch:
        """Partition ``rows`` by ``shard_keys`` into one run per shard, with schema ``RUN_COLUMNS``.

        Each run is sorted and stored as byte planes, so small numbers compress well.
        """
        runs = []
        for shard, indices in self._by_shard(shard_keys, np.argsort(rows[:, 0])):
            byte_planes = (
                rows.take(indices, axis=0).astype("<u8", copy=False).view(np.uint8).T
            )
            run = zstandard.compress(np.ascontiguousarray(byte_planes), 1)
            runs.append(
                {"name": name, "shard": shard, "width": rows.shape[1], "run": run}
            )
        return pa.RecordBatch.from_pylist(runs, _RUN_SCHEMA)

    def write(
        self, name: str, shard: int, hashes: np.ndarray, values: np.ndarray
    ) -> None:
        """Write one shard atomically. The write is idempotent, so task retries are safe."""
        file_system, folder = self._file_system(name)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(encode(hashes, values))
        file_system.move(temp_path, f"{folder}/{shard}")

    def publish(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Distribute finished tables to each worker for memory-mapping, if stored remotely."""
        for name in () if self._is_mounted() else names:
            spark.sparkContext.addFile(
                quote(self.location(name), safe=":/@"), recursive=True
            )

    def values(self, name: str, shard: int) -> np.ndarray:
        """Return the values of every key in a shard."""
        array = self._open(name, shard)
        return array.values() if array else np.zeros((0, self._widths[name]), np.int64)

    def lookup(
        self, name: str, hashes: np.ndarray, shard_keys: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each hash's values, or zeros if absent. Pass ``shard_keys`` if sharded by them."""
        result = np.zeros((len(hashes), self._widths[name]), np.int64)
        for shard, indices in self._by_shard(
            hashes if shard_keys is None else shard_keys, hashes.argsort()
        ):
            if array := self._open(name, shard):
                is_present, rows = array.find(hashes[indices])
                result[indices[is_present]] = rows
        return result

    def _by_shard(
        self, shard_keys: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Group the indices of ``shard_keys`` by shard, preserving ``order`` within each shard."""
        shard_ids = (shard_keys % self.shards).astype(np.min_scalar_type(self.shards))
        order = order[np.argsort(shard_ids[order], kind="stable")]
        starts = _find_group_starts(shard_ids[order])
        return zip(
            shard_ids[order[starts]].tolist(), np.split(order, starts[1:]), strict=False
        )

    def _open(self, name: str, shard: int) -> HashArray | None:
        if (name, shard) not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_FILES:
                self._mapped.popitem()
            self._mapped[name, shard] = _memory_map_shard(
                self._local_folder(name), shard
            )
        return self._mapped[name, shard]

    def _is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    def _local_folder(self, name: str) -> str:
        if self._is_mounted():
            return self.location(name).removeprefix("file:")
        return SparkFiles.get(self.location(name).rpartition("/")[2])

    def _file_system(self, name: str) -> tuple[fs.FileSystem, str]:
        if self._is_mounted():
            return fs.LocalFileSystem(), self._local_folder(name)
        return fs.FileSystem.from_uri(self.location(name).replace("s3a://", "s3://", 1))


def _memory_map_shard(folder: str, shard: int) -> HashArray | None:
    """Memory-map a shard; return None if it is empty (no file). A missing folder is an error."""
    path = os.path.join(folder, str(shard))
    if os.path.isdir(folder) and not os.path.exists(path):
        return None
    with pa.memory_map(path) as mapped_file:
        return HashArray(mapped_file.read_buffer())


def _find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)
