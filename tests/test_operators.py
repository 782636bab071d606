"""Test that skew-safe operators match their single-task equivalents."""

import random
from datetime import date
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import assert_same_rows, column, collect_tuples
from tillbook.operators.components import connected_components
from tillbook.operators.groups import with_group_aggregates
from tillbook.operators.ordered import BOOKKEEPING, range_partition, with_window_columns
from tillbook.operators.quantiles import (
    discrete_percentile,
    interpolated_percentile,
    ranked_histogram,
)
from tillbook.schema import MONEY, TEXT, build_schema
from tillbook.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def skewed(contrary_spark):
    rng = random.Random(3)
    keys = ["hot"] * 600 + [None] * 250 + [f"k{rng.randrange(60)}" for _ in range(150)]
    rows = [
        (key, step, Decimal(rng.randrange(-200, 200)) / 4, rng.choice(["a", "b", None]))
        for key, step in zip(keys, rng.sample(range(1_000), 1_000), strict=True)
    ]
    schema = build_schema(key=TEXT, step=LongType(), value=MONEY, note=TEXT)
    return create_local_dataframe(contrary_spark, rows, schema)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("kept", ["true", "step < 100 OR step > 950"])
def test_range_partitioned_windows_match_native_windows(skewed, keys, kept):
    actual_df = with_window_columns(
        range_partition(skewed, keys, [F.desc("step")]).filter(kept),
        running={"so_far": "value"},
        total={"overall": "value"},
        previous={"before": "note"},
        following={"after": "note"},
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("step"))
    expected_df = skewed.filter(kept).select(
        "*",
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy(*keys)),
        F.lag("note").over(window),
        F.lead("note").over(window),
    )
    assert_same_rows(
        collect_tuples(actual_df.drop(*BOOKKEEPING)), collect_tuples(expected_df)
    )


def test_range_partition_splits_hot_key_with_tied_sort_values(skewed):
    hot_key_df = skewed.filter("key = 'hot'").repartition(8)
    partitioned_df = range_partition(hot_key_df, ["key"], [F.length("key")])
    assert max(column(partitioned_df.groupBy("_slice").count(), "count")) <= 375


def test_salted_group_aggregates_match_native_window(skewed):
    actual_df = with_group_aggregates(
        skewed, ["key"], ["step"], low=(F.min, "step"), sum=(F.sum, "value")
    )
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.min("step").over(window), F.sum("value").over(window)
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_percentiles_match_numpy(skewed):
    percentiles = [0, 10, 25, 50, 90, 100]
    actual_df = (
        ranked_histogram(skewed, ["key"])
        .groupBy("key")
        .agg(
            *map(interpolated_percentile, percentiles),
            *map(discrete_percentile, percentiles),
        )
    )
    rows = collect_tuples(skewed.select("key", "value"))
    assert actual_df.count() == len({key for key, _ in rows})
    for key, *actual in collect_tuples(actual_df):
        values = [float(value) for row_key, value in rows if row_key == key]
        expected = [
            *np.percentile(values, percentiles),
            *np.percentile(values, percentiles, method="inverted_cdf"),
        ]
        assert list(map(float, actual)) == pytest.approx(expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100, 140), 40)
    star = [(99, leaf) for leaf in range(50, 70)]
    edges = [*pairwise(chain), *star, (1, 2), (2, 3), (3, 1), (7, 7)]
    actual_df = connected_components(
        create_local_dataframe(spark, edges, build_schema(a=LongType(), b=LongType()))
    )
    expected = dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [99, *range(51, 70)], 50
    )
    assert sorted(collect_tuples(actual_df)) == sorted(
        (expected | {2: 1, 3: 1}).items()
    )
