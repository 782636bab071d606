"""Base classes for streaming jobs: file source, checkpointing and exactly-once publishing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.schema import TABLE_SCHEMAS
from tillbook.sources.batch_log import BatchLog

# Unbounded state outgrows the heap, so default to the RocksDB state store unless the session
# configures another provider.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Stream files with the ``source`` table's schema from ``inbox`` and write under ``home``.

    No state is held in memory between runs. Any instance using the same directories resumes from
    the last checkpoint.
    """

    source: ClassVar[str]

    def __init__(
        self, spark: SparkSession, inbox: str, home: str, files_per_batch: int = 10_000
    ):
        self.spark = spark
        self.inbox = inbox
        self.home = home
        self.files_per_batch = files_per_batch

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return an unstarted stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame over the Parquet files in ``inbox``."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source]).options(
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
            # By default Spark ignores files more than a week older than the newest file seen.
            maxFileAge="36500d",
        )
        return reader.parquet(self.inbox)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", f"{self.home}/progress")
        with _override_state_settings(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()


class AggregatingJob(StreamJob):
    """Base class for streaming aggregations that publish under ``<home>/published``."""

    output_mode: ClassVar[str]

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming aggregation over the input."""

    def present(self, aggregated_df: DataFrame) -> DataFrame:
        """Format the aggregates for publishing. This step may aggregate further."""
        return aggregated_df

    @cached_property
    def published(self) -> BatchLog:
        """Output log with one batch of aggregates per input micro-batch."""
        return BatchLog(
            self.spark, f"{self.home}/published", self.present(self._figures).schema
        )

    def writer(self) -> DataStreamWriter:
        return self._figures.writeStream.outputMode(self.output_mode).foreachBatch(
            self._publish
        )

    @cached_property
    def _figures(self) -> DataFrame:
        return self.aggregate(self.arrivals())

    def _publish(self, aggregated_df: DataFrame, batch_id: int) -> None:
        if self.published.find(batch_id):
            # Don't republish a replayed batch, but still execute it so Spark rebuilds its state.
            aggregated_df.write.format("noop").mode("overwrite").save()
        else:
            self.published.append(batch_id, self.present(aggregated_df))


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults that the session has not set.

    A query copies the session config at startup, so it can be restored immediately afterwards.
    """
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
