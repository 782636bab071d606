"""Test that intermediate results use shared storage and batches are committed at most once."""

from types import SimpleNamespace

import pytest

from tests.support import column, lines
from tillbook.errors import TillbookError
from tillbook.sources import storage


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = storage.materialize(lines(spark, {}), "probe")
    shared_dir = storage.shared_folder(spark).partition(":")[2]
    assert [shared_dir in path for path in materialized_df.inputFiles()] == [True]


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillbookError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = storage.IterationCheckpointer("probe")
    first_df = checkpointer.store(lines(spark, {}))
    (first_file,) = first_df.inputFiles()
    assert checkpointer.store(first_df.union(first_df)).count() == 2
    assert not storage.exists(spark, first_file)
