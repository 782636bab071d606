"""Tests that jobs avoid shuffling, sorting or broadcasting large tables."""

import io
import re
from contextlib import redirect_stdout
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import column, lines, collect_tuples, update, updates, write_tables
from tillbook.changes import versions
from tillbook.cleaning.derived import with_derived_columns
from tillbook.cleaning.queries import resent_files
from tillbook.schema import ORDER_COLUMNS
from tillbook.sources import storage, warehouse
from tillbook.streaming.backfill import backfill
from tillbook.streaming.corrections import UpsertLines


def plan_of(rows):
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def spy_on_writes(monkeypatch, measure):
    """Return a list that collects ``measure(df)`` for each DataFrame written after this call."""
    original_overwriting = storage.overwriting
    measurements = []

    def overwriting_spy(rows, folder):
        measurements.append(measure(rows))
        return original_overwriting(rows, folder)

    monkeypatch.setattr(storage, "overwriting", overwriting_spy)
    return measurements


def test_delivered_file_records_are_not_broadcast(spark, tmp_path, monkeypatch):
    delivery = {
        "file_name": "a.csv",
        "received_at": datetime(2023, 1, 1),
        "content": b"City\nAshby\n",
    }
    data_dir = write_tables(
        tmp_path,
        file_deliveries=[delivery | {"file_id": file_id} for file_id in (1, 2)],
    )
    plans = spy_on_writes(monkeypatch, plan_of)
    assert sorted(column(resent_files(spark, data_dir), "status")) == ["new", "resent"]
    assert plans
    assert not any("Broadcast" in plan for plan in plans)


NUM_LINES = 40_000


@pytest.fixture(scope="module")
def many_lines(contrary_spark, tmp_path_factory):
    """Return stored order lines with IDs from 0 and dates alternating between 2020 and 2021."""
    ids_df = contrary_spark.range(0, NUM_LINES, 1, 2).withColumnRenamed("id", "row_id")
    lines_df = ids_df.crossJoin(F.broadcast(lines(contrary_spark, {}).drop("row_id")))
    dated_df = lines_df.withColumn(
        "order_date", F.expr("make_date(int(2020 + row_id % 2), 1, 5)")
    )
    return storage.save(
        dated_df.select(*ORDER_COLUMNS), str(tmp_path_factory.mktemp("lines"))
    )


def test_write_partitioned_by_year_does_not_sort(many_lines, tmp_path, monkeypatch):
    spark = many_lines.sparkSession
    lines_df = with_derived_columns(many_lines)
    original_conf = spark.conf.getAll
    original_parquet = DataFrameWriter.parquet
    plans = []
    spark.sql(
        f"CREATE TABLE by_year ({lines_df.schema.toDDL()}) USING parquet"
        f" PARTITIONED BY (order_year) LOCATION '{tmp_path}'"
    )

    def capture_plan_and_write(writer, path):
        """Record an equivalent INSERT's plan, as DataFrameWriter has no ``explain``, then write."""
        explain_df = spark.sql(
            "EXPLAIN INSERT INTO by_year BY NAME TABLE {rows}", rows=lines_df
        )
        plans.append(explain_df.first().plan)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    warehouse.replace_table(lines_df, str(tmp_path))
    spark.sql("DROP TABLE by_year")
    (plan,) = plans
    assert "WriteFiles" in plan
    assert "Sort [" not in plan
    year_counts_df = (
        warehouse.read_warehouse(spark, str(tmp_path)).groupBy("order_year").count()
    )
    assert sorted(collect_tuples(year_counts_df)) == [
        (2020, NUM_LINES / 2),
        (2021, NUM_LINES / 2),
    ]
    assert spark.conf.getAll == original_conf | {
        storage.OPEN_FILES_SETTING: str(storage.MAX_OPEN_FILES)
    }


# In a shuffle, an (ID, count) pair takes 24 bytes, while a full order line takes over 250.
ID_BYTES = 24


def shuffled_bytes(rows):
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""
    rows.collect()
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)"
    bytes_per_unit = {"B": 1, "KiB": 2**10, "MiB": 2**20}
    return sum(
        float(size) * bytes_per_unit[unit]
        for size, unit in re.findall(stage_pattern, plan_of(rows))
    )


@pytest.fixture
def few_updates(contrary_spark):
    """Return an update to line 7 and one insert, both with order dates in 2021."""
    updated_row = update(1, 9, 5, row_id=7, sales="1")
    inserted_row = update(2, 9, 5, row_id=NUM_LINES)
    return updates(contrary_spark, updated_row, inserted_row)


def test_reconcile_shuffles_only_updated_lines(many_lines, few_updates):
    diff_df = versions.reconcile(many_lines, few_updates)
    assert 0 < shuffled_bytes(diff_df) < NUM_LINES * ID_BYTES / 10
    expected = [(7, "changed", "sales", -99, 0), (NUM_LINES, "added", None, 100, 20)]
    assert sorted(collect_tuples(diff_df)) == expected


def test_streaming_upsert_shuffles_only_updated_lines(
    many_lines, few_updates, tmp_path, monkeypatch
):
    job = UpsertLines(many_lines.sparkSession, f"{tmp_path}/inbox", str(tmp_path))
    job.table(many_lines)
    shuffle_sizes = spy_on_writes(monkeypatch, shuffled_bytes)
    result_df = backfill(job, few_updates)
    assert (
        0 < sum(shuffle_sizes) + shuffled_bytes(result_df) < NUM_LINES * ID_BYTES / 10
    )
    assert collect_tuples(result_df.agg(F.count("*"), F.count("source_update_id"))) == [
        (NUM_LINES + 1, 2)
    ]
