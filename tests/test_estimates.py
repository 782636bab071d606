"""Tests that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import column, run_duckdb_query, collect_tuples
from tillbook.plain_sql import load_sql
from tillbook.quality.queries import approx_dominant_keys, approx_summary_statistics
from tillbook.reports import queries
from tillbook.sources.tables import order_lines


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(estimated, exact):
    """Assert that each row's two keys and line count match exactly, and other counts approximately."""
    estimated, exact = (
        {row[:3]: row[3:] for row in collect_tuples(rows)}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=3)
        assert list(map(bool, estimated[key])) == list(map(bool, counts))


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    reference_table = run_duckdb_query(data_dir, load_sql("plans/table_full_refresh"))
    summary_rows = collect_tuples(approx_summary_statistics(spark, data_dir))
    assert len(summary_rows) == 5
    for measure, count, min_value, *quartiles, max_value in summary_rows:
        values = reference_table[measure].drop_null().to_numpy()
        assert count == len(values)
        if not count:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values.min(), values.max())
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert quartile in values
            assert np.sum(values < quartile) <= (probability + 0.001) * count + 1
            assert np.sum(values <= quartile) >= (probability - 0.001) * count - 1


def test_dominant_keys_have_no_false_negatives_or_false_positives_beyond_tolerance(
    spark, data_dir
):
    table = run_duckdb_query(
        data_dir, "SELECT customer_id, product_id, postal_code FROM order_lines"
    )
    num_rows = table.num_rows
    exact_counts = Counter(
        (name, value)
        for name in table.column_names
        for value in table[name].drop_null().to_pylist()
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_dominant_keys(spark, data_dir))
    }
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.005 * num_rows
    }
    for key, (estimate, total_lines) in estimates.items():
        assert exact_counts[key] >= 0.004 * num_rows
        assert abs(estimate - exact_counts[key]) <= 0.001 * num_rows
        assert total_lines == num_rows
