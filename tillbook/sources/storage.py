"""Manage folders and intermediate results on the cluster's shared storage."""

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillbook.errors import TillbookError, UnsafeOutputError

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

# Data files, partition folders, markers, checksums and staging files left by an aborted write.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors must be able to access.

    If none is configured, only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return qualify_path(spark, folder)
    if not sc.master.startswith("local"):
        raise TillbookError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder for a job with no explicit output path."""
    folder = _unique_path(spark, label)
    log.info("Output goes to %s", folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder that is deleted on application exit."""
    folder = _unique_path(spark, label)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def staging_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a new staging folder that is deleted on success and kept for recovery on failure."""
    folder = _unique_path(spark, label, parent)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    yield folder
    file_system.delete(path, True)


def overwriting(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``folder`` contains only Spark output.

    Spark's overwrite mode empties any target folder, so a mistyped path could otherwise delete
    the delivered files or a home directory.
    """
    spark = rows.sparkSession
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        num_unexpected = len(_glob_status(spark, folder, "*")) - len(
            _glob_status(spark, folder, _SPARK_OUTPUT_GLOB)
        )
        if num_unexpected or file_system.getFileStatus(path).isFile():
            raise UnsafeOutputError(
                f"{folder} holds more than a job's output; not replacing it"
            )
    return rows.write.mode("overwrite")


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per output partition instead of sorting its rows first.

    A task falls back to sorting only if it writes more than ``MAX_OPEN_FILES`` partitions. An
    existing session value is preserved. The setting is never reverted: Spark reads it at both
    planning and execution time, so reverting it would break an in-flight write on another thread.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)


def tasks_read_few_files(spark: SparkSession) -> bool:
    """Return whether each task reads at most ``MAX_OPEN_FILES`` files, as it does by default."""
    conf = spark._jsparkSession.sessionState().conf()
    within_limit = (
        conf.filesMaxPartitionBytes() <= MAX_OPEN_FILES * conf.filesOpenCostInBytes()
    )
    return within_limit and conf.filesMaxPartitionNum().isEmpty()


def save(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    overwriting(rows, path).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Save independent tables to ``<folder>/<name>`` concurrently to keep the cluster busy."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(save), df, f"{folder}/{name}"
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def save_report(spark: SparkSession, folder: str, name: str, figures: object) -> None:
    """Log run metrics and write them to ``<folder>/reports/<name>.json``."""
    payload = json.dumps(figures, default=str, ensure_ascii=False)
    log.info("%s: %s", name, payload)
    _write_file(spark, f"{folder}/reports/{name}.json", f"{payload}\n".encode())


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` to shared storage so that several steps can reuse the result.

    The stored copy survives executor loss and truncates the lineage. It also gives the optimizer
    accurate size statistics, so a join broadcasts it only if it is actually small.
    """
    return save(rows, f"{scratch_folder(rows.sparkSession, label)}/rows", compression)


class IterationCheckpointer:
    """Checkpoints each iteration like ``materialize``, keeping only the latest result."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, which ``rows`` may read."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = scratch_folder(spark, self._label)
        checkpointed = save(rows, f"{self._folder}/rows")
        if previous_folder:
            file_system, path = _resolve_hadoop_path(spark, previous_folder)
            file_system.delete(path, True)
        return checkpointed


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def paths_overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two folders are the same or one contains the other."""
    outer, inner = sorted(
        (f"{qualify_path(spark, folder)}/" for folder in (one, other)), key=len
    )
    return inner.startswith(outer)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_json_atomic(
    spark: SparkSession, folder: str, name: str, note: object
) -> None:
    """Write a small JSON file atomically by renaming a temporary file."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    _write_file(spark, temp_path, json.dumps(note).encode())
    move(spark, temp_path, f"{folder}/{name}")


def mark(spark: SparkSession, folder: str, marker: str, note: object = None) -> None:
    """Write a commit marker. Output in ``folder`` is committed once ``marker`` exists."""
    write_json_atomic(spark, folder, marker, note)


def read_marker(spark: SparkSession, folder: str, marker: str) -> Any:
    """Read the JSON payload written by ``mark`` or ``write_json_atomic``."""
    file_system, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def list_marked_folders(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of the direct subfolders of ``parent`` that contain ``marker``."""
    statuses = _glob_status(spark, parent, f"*/{marker}")
    return sorted(status.getPath().toString().split("/")[-2] for status in statuses)


def count_files(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without transferring their paths out of the JVM."""
    return len(rows._jdf.inputFiles())


def count_files_in(spark: SparkSession, folder: str) -> int:
    """Count the data files directly in ``folder``, returning 0 if it does not exist."""
    return len(_glob_status(spark, folder, "part-*"))


def _unique_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    parent = parent or f"{shared_folder(spark)}/tillbook"
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    escaped_folder = re.sub(r"[][{}*?]", r"\\\g<0>", folder)
    file_system, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return file_system.globStatus(path) or []


def _write_file(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
