"""Backfill a streaming job from an existing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources import storage
from tillbook.streaming.job import StreamJob

_DEALT = "_DEALT"


def backfill(job: StreamJob, table: DataFrame, num_batches: int = 3) -> DataFrame:
    """Deliver all of ``table`` to the job's inbox in batches and return the job's result.

    The job processes each batch and stops, then resumes from its checkpoint for the next one.
    An interrupted backfill is safe to rerun; no batch is delivered twice.
    """
    spark = job.spark
    staging_dir = f"{job.home}/backfill"
    if not storage.exists(spark, f"{staging_dir}/{_DEALT}"):
        batched = table.withColumn(
            "instalment", F.monotonically_increasing_id() % num_batches
        )
        storage.enable_concurrent_writers(batched.sparkSession)
        storage.overwriting(batched, staging_dir).partitionBy("instalment").parquet(
            staging_dir
        )
        storage.mark(spark, staging_dir, _DEALT, num_batches)
    storage.make_folder(spark, job.inbox)
    for batch_index in range(storage.read_marker(spark, staging_dir, _DEALT)):
        batch_path = f"{staging_dir}/instalment={batch_index}"
        if storage.exists(spark, batch_path):
            storage.move(spark, batch_path, f"{job.inbox}/backfill-{batch_index}")
        job.catch_up()
    return job.result()
