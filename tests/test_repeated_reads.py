"""Test incremental load read volume and that read optimizations preserve edge-case rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import lines, update, updates
from tillbook.schema import ORDER_COLUMNS
from tillbook.sources import storage

NUM_LINES = 40_000


def count_rows_read(spark, action):
    """Run ``action`` and return how many rows its stages read from files."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.fixture(scope="module")
def many_lines(spark, tmp_path_factory):
    """Save order lines with sequential IDs from 0 and dates alternating between 2020 and 2021."""
    ids_df = spark.range(0, NUM_LINES, 1, 2).withColumnRenamed("id", "row_id")
    lines_df = ids_df.crossJoin(F.broadcast(lines(spark, {}).drop("row_id")))
    dated_df = lines_df.withColumn(
        "order_date", F.expr("make_date(int(2020 + row_id % 2), 1, 5)")
    )
    return storage.save(
        dated_df.select(*ORDER_COLUMNS), str(tmp_path_factory.mktemp("lines"))
    )


@pytest.fixture
def odd_lines(spark):
    """Return lines with a duplicate row (ID 1), a reused ID (2), a null ID and null fields (3)."""
    return lines(
        spark,
        {"row_id": 1},
        {"row_id": 1},
        {"row_id": 2, "order_date": date(2017, 1, 1)},
        {"row_id": 2, "order_date": date(2018, 1, 1)},
        {"row_id": None, "order_date": date(2019, 1, 1)},
        {"row_id": 3, "order_date": None, "region": None, "sales": None},
        {"row_id": 4, "order_date": date(2020, 1, 1)},
    )


@pytest.mark.parametrize(
    ("setting", "value"),
    [("maxPartitionBytes", "1g"), ("openCostInBytes", "0"), ("maxPartitionNum", "2")],
)
def test_detects_settings_that_pack_many_files_per_task(spark, setting, value):
    session = spark.newSession()
    assert storage.tasks_read_few_files(session)
    session.conf.set(f"spark.sql.files.{setting}", value)
    assert not storage.tasks_read_few_files(session)
