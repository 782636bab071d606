"""Test that streams publish after each micro-batch and handle late data, restarts and replays."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    column,
    line,
    make_raw_line,
    collect_tuples,
    update,
    write_parquet,
)
from tillbook.sources import storage
from tillbook.streaming import queries
from tillbook.streaming.corrections import OrderTotals
from tillbook.streaming.intake import CleanLines, IngestFiles
from tillbook.streaming.job import STATE_SETTINGS
from tillbook.streaming.monitors import HourlyActivity, LiveDashboard, QualityMonitor


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any rows to an input file, then runs and returns a new job."""
    input_dir = tmp_path / "inbox"

    def run_job(job_class, *rows):
        if rows:
            write_parquet(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                job_class.source,
                list(rows),
            )
        job = job_class(spark, str(input_dir), str(tmp_path / "home"))
        job.catch_up()
        return job

    return run_job


@pytest.fixture
def crash_after_next_commit(monkeypatch):
    """Return a helper that fails a batch between its sink commit and Spark's checkpoint commit."""

    def inject_failure():
        original_mark = storage.mark

        def mark_and_fail(*args):
            monkeypatch.setattr(storage, "mark", original_mark)
            original_mark(*args)
            raise OSError("lost")

        monkeypatch.setattr(storage, "mark", mark_and_fail)
        return pytest.raises(StreamingQueryException, match="lost")

    return inject_failure


def test_deduplicates_differently_formatted_rows_across_runs(deliver):
    deliver(CleanLines, make_raw_line(sales="1.5"))
    job = deliver(
        CleanLines,
        make_raw_line(sales="1.50"),
        make_raw_line(row_id="2", order_date="?"),
    )
    assert sorted(column(job.result(), "row_id")) == [1, 2]


def test_dashboard_is_published_after_each_batch(deliver):
    def get_kpis(job):
        return collect_tuples(
            job.result().filter("panel = 'kpi'").select("lines", "revenue")
        )

    assert get_kpis(deliver(LiveDashboard, line(), line())) == [(1, 100)]
    assert get_kpis(deliver(LiveDashboard, line(), line(row_id=2))) == [(2, 200)]


def test_late_event_updates_hourly_window_despite_batch_replay(
    deliver, crash_after_next_commit
):
    deliver(HourlyActivity, update(1, 9, 2), update(2, 9, 8))
    with crash_after_next_commit():
        deliver(HourlyActivity, update(1, 9, 2), update(3, 10, 2))
    job = deliver(HourlyActivity, update(3, 10, 2), update(4, 30, 2))
    assert sorted(collect_tuples(job.result())) == [
        (datetime(2023, 1, 2), "North", 3, 2, 300),
        (datetime(2023, 1, 8), "North", 1, 0, 100),
    ]


def test_failed_check_does_not_stop_monitor(deliver):
    deliver(QualityMonitor, update(1, 9, 2, region="", segment=None))
    results_df = (
        deliver(QualityMonitor, update(2, 16, 2))
        .result()
        .filter("check_name = 'not_null'")
    )
    assert sorted(collect_tuples(results_df.select("violations", "passed"))) == [
        (0, True),
        (2, False),
    ]


def test_replayed_file_is_appended_exactly_once(deliver, crash_after_next_commit):
    input_files = [
        {"file_id": 1, "file_name": "a.csv", "content": b"Sales\n1\n2\n"},
        {"file_id": 2, "file_name": "a.csv", "content": b"%\n\xe9\n"},
    ]
    with crash_after_next_commit():
        deliver(IngestFiles, *input_files)
    job = deliver(IngestFiles)
    assert sorted(collect_tuples(job.result())) == [
        (1, "loaded", "utf-8", 2, 2),
        (2, "rejected", "latin-1", 0, 0),
    ]
    rejected_df = job.receipts.read().dropna().select("reason", "rejected_content")
    assert collect_tuples(rejected_df) == [("empty column name", b"%\n\xe9\n")]


def test_reassigned_line_updates_order_totals_and_timestamps(
    deliver, crash_after_next_commit
):
    deliver(
        OrderTotals,
        update(1, 9, 2, row_id=1, order_id="A"),
        update(2, 9, 5, row_id=2, order_id="A"),
        update(3, 9, 5, row_id=3, order_id="B"),
        update(4, 9, 5, row_id=4, order_id="quiet"),
    )
    with crash_after_next_commit():
        deliver(
            OrderTotals,
            update(5, 16, 6, row_id=2, order_id="C", profit="-50"),
            update(6, 16, 7, row_id=3, order_id="C"),
            update(7, 16, 1, row_id=4, order_id="outdated"),
        )
    job = deliver(OrderTotals)
    orders_df = job.result().select("order_id", "lines", "is_loss", "last_changed_at")
    assert sorted(collect_tuples(orders_df)) == [
        ("A", 1, False, datetime(2023, 1, 2)),
        ("C", 2, True, datetime(2023, 1, 7)),
        ("quiet", 1, False, datetime(2023, 1, 5)),
    ]
    assert sorted(column(job.published.last_batch(), "order_id")) == ["A", "B", "C"]


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run = sorted(
        collect_tuples(
            queries.stream_quality_monitor(spark, awkward_dir, str(tmp_path))
        )
    )
    second_run = sorted(
        collect_tuples(
            queries.stream_quality_monitor(spark, awkward_dir, str(tmp_path))
        )
    )
    assert second_run == first_run
    assert len(list(Path(tmp_path, "published").glob("batch-*"))) == 3
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
