"""Test ties, nulls and rounding in reports, using small inputs with hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    line,
    lines,
    collect_tuples,
    update,
    updates,
    write_tables,
)
from tillbook.changes import versions
from tillbook.customers import lifecycle, returns, value
from tillbook.quality import consistency
from tillbook.quality.queries import lookup_mismatches
from tillbook.reports import bridge, dashboard
from tillbook.schema import TABLE_SCHEMAS
from tillbook.sources.tables import decimals_to_doubles, create_local_dataframe


def rows(df):
    return collect_tuples(decimals_to_doubles(df))


def assert_rows(df, expected):
    assert_same_rows(rows(df), expected)


@pytest.fixture(scope="module")
def shop(spark):
    """One order in two regions that tie on profit, and a loss with null date, region and segment.

    The North region's margin and discount are both 0.125%. Total revenue is 16.50 and profit -0.50.
    """
    north = {"sales": "4", "profit": "0", "discount": "0.0025"}
    south = {
        "region": "South",
        "segment": "Home",
        "category": "Garden",
        "discount": None,
    }
    nulls = dict.fromkeys(
        ["order_date", "region", "segment", "sub_category", "customer_id"]
    )
    return lines(
        spark,
        north,
        north | {"profit": "0.01", "discount": "0", "ship_date": date(2021, 1, 7)},
        south
        | {
            "order_date": date(2022, 3, 1),
            "ship_date": None,
            "sales": "8",
            "profit": "0.01",
        },
        nulls
        | {"order_id": "O-2", "sales": "0.50", "profit": "-0.52", "discount": None},
    )


def test_dashboard_charts(shop):
    months = [(None, None, 0.5), ("2021-01", "Jan 2021", 8), ("2022-03", "Mar 2022", 8)]
    assert rows(dashboard.monthly_revenue(shop)) == months
    assert rows(dashboard.subcategory_profit(shop)) == [("Saws", 0.02), (None, -0.52)]
    assert rows(dashboard.segment_revenue(shop)) == [
        ("Home", 8),
        ("Trade", 8),
        (None, 0.5),
    ]


def test_build_all_panels_numbers_rows_and_distinguishes_null_keys_from_kpi_row(shop):
    assert_rows(
        dashboard.build_all_panels(shop),
        [
            ("kpi", None, None, 1, 16.5, -0.5, -3.03, 2.5),
            ("month", None, None, 1, 0.5, -0.52, None, None),
            ("month", "2021-01", "Jan 2021", 2, 8, 0.01, None, None),
            ("month", "2022-03", "Mar 2022", 3, 8, 0.01, None, None),
            ("sub_category", "Saws", None, 1, 16, 0.02, None, None),
            ("sub_category", None, None, 2, 0.5, -0.52, None, None),
            ("segment", "Home", None, 1, 8, 0.01, None, None),
            ("segment", "Trade", None, 2, 8, 0.01, None, None),
            ("segment", None, None, 3, 0.5, -0.52, None, None),
        ],
    )


@pytest.fixture(scope="module")
def buyers(spark):
    """A and B tie on revenue. A changes segment and reverts the same day. C has only returns."""
    march = {"order_date": date(2021, 3, 1), "order_id": "O-2", "sales": None}
    return lines(
        spark,
        {"customer_id": "A"},
        march | {"customer_id": "A", "segment": "Home"},
        march | {"customer_id": "A"},
        {"customer_id": "B"},
        {"customer_id": "C", "sales": "-40"},
        {"customer_id": None, "order_date": date(2022, 1, 1)},
    )


def test_equal_values_get_equal_scores(spark, buyers):
    accounts = create_local_dataframe(
        spark, [("B", "Bo Reed", "Home")], TABLE_SCHEMAS["customer_accounts"]
    )
    assert sorted(rows(value.value_scores(buyers, accounts))) == [
        ("A", None, 0, 2, 100, 60, 4, 4, 2),
        ("B", "Home", 55, 1, 100, 20, 1, 1, 2),
        ("C", None, 55, 1, -40, 20, 1, 1, 1),
    ]


def test_cumulative_share_exceeds_100_before_negative_revenue(buyers):
    assert sorted(rows(value.revenue_concentration(buyers))) == [
        ("A", 100, 1, 100, 62.5),
        ("B", 100, 2, 200, 125),
        ("C", -40, 3, 160, 100),
    ]


def test_retention_skips_inactive_months_and_preserves_null_sums(buyers):
    assert sorted(rows(lifecycle.cohort_retention(buyers))) == [
        (date(2021, 1, 1), 0, 3, 3, 100, 160),
        (date(2021, 1, 1), 2, 3, 1, 33.33, None),
    ]


def test_same_day_segment_revert_creates_new_version(buyers):
    assert sorted(
        rows(lifecycle.segment_history(buyers).filter("customer_id = 'A'"))
    ) == [
        ("A", 1, "Trade", date(2021, 1, 5), date(2021, 3, 1), 1, 100),
        ("A", 2, "Home", date(2021, 3, 1), date(2021, 3, 1), 1, None),
        ("A", 3, "Trade", date(2021, 3, 1), None, 1, None),
    ]


@pytest.fixture(scope="module")
def corrected(spark):
    """Line 1 changes and reverts at the same timestamp. Line 2's date is nulled. Line 3 is new."""
    return lines(spark, {}, {}, {"row_id": 2}), updates(
        spark,
        update(1, 9, 5, row_id=1, sales="70"),
        update(2, 16, 5, row_id=1),
        update(4, 9, 6, row_id=2, order_date=None, profit=None),
        update(3, 16, 4, row_id=2),
        update(5, 16, 7, row_id=3, sales=None),
    )


def test_history_keeps_zero_duration_versions_and_drops_noop_updates(corrected):
    history = versions.build_version_history(*corrected)
    assert sorted(
        rows(history.select("row_id", "version", "valid_to", "changed_columns"))
    ) == [
        (1, 1, datetime(2023, 1, 5), None),
        (1, 2, datetime(2023, 1, 5), "sales"),
        (1, 3, None, "sales"),
        (2, 1, datetime(2023, 1, 6), None),
        (2, 2, None, "order_date,profit"),
        (3, 1, None, None),
    ]


def test_reconcile_excludes_lines_with_no_net_change(corrected):
    assert sorted(rows(versions.reconcile(*corrected))) == [
        (2, "changed", "order_date,profit", 0, -20),
        (3, "added", None, 0, 20),
    ]


def test_restatements_ignore_late_arriving_stale_updates(corrected):
    assert_rows(
        versions.compute_monthly_restatements(*corrected),
        [
            (date(2023, 1, 9), "2021-01", 1, 70, 20, -130, -20),
            (date(2023, 1, 9), None, 1, 100, 0, 100, 0),
            (date(2023, 1, 16), "2021-01", 2, 100, 40, 30, 20),
            (date(2023, 1, 16), None, 1, 100, 0, 0, 0),
        ],
    )


def test_find_duplicate_lines_is_null_safe_and_ignores_repeated_row_ids(spark):
    null_city = {"city": None}
    df = lines(
        spark,
        null_city,
        null_city,
        null_city | {"row_id": 2},
        {"city": ""},
        null_city,
        {},
        {"row_id": 6},
    )
    assert sorted(rows(consistency.find_duplicate_lines(df))) == [
        (2, 1, 3, "O-1", 100, 20),
        (5, 1, 3, "O-1", 100, 20),
    ]


def test_conflicts_ignore_nulls_and_break_ties_by_lowest_value(spark):
    df = lines(spark, {"city": "ashby"}, {}, {"city": None, "segment": None})
    assert rows(consistency.find_attribute_conflicts(df)) == [
        ("order", "O-1", "city", 2, 2, "Ashby", 1)
    ]


def test_lookup_mismatches_ignore_nulls_and_are_case_sensitive(spark, tmp_path):
    invalid_line = line(
        customer_id=None, ship_mode="van", category=None, region="South"
    )
    data_dir = write_tables(
        tmp_path,
        order_lines=[invalid_line, invalid_line],
        product_catalog=[
            {"product_id": "P-1", "category": "Garden", "sub_category": "Saws"}
        ],
        ship_modes=[{"ship_mode": "Van"}],
        territories=[{"state": "Upland", "region": "North"}],
    )
    assert sorted(rows(lookup_mismatches(spark, data_dir))) == [
        (1, "unknown_ship_mode", "van", None),
        (1, "wrong_region", "South", "North"),
    ]


def test_return_matches_latest_prior_sale_by_date_and_row_id(spark):
    return_line = {"sales": "-50", "quantity": -1}
    later_return = return_line | {"order_date": date(2021, 1, 9)}
    duplicate = later_return | {"row_id": 5}
    null_product = later_return | {"product_id": None}
    df = lines(
        spark, return_line, {}, return_line, {}, later_return, duplicate, null_product
    )
    matched = returns.match_returns(df)
    actual = sorted(rows(matched.select("row_id", "sale_row_id", "days_to_return")))
    assert actual == [(1, None, None), (3, 2, 0), (5, 4, 4), (7, None, None)]
    assert rows(returns.return_rates(df, matched)) == [("Tools", "Saws", 100, 50)]


def test_revenue_bridge_effects_sum_to_revenue_change(spark):
    next_year = {"order_date": date(2022, 1, 5)}
    df = lines(
        spark,
        {},
        {"product_id": "P-2", "sales": "20"},
        next_year | {"sales": "330", "quantity": 6},
        next_year | {"sales": "-55", "quantity": -1},
    )
    (row,) = rows(bridge.revenue_bridge(df))
    assert row == ("Tools", "Saws", 2022, 120, 275, 30, 60, 120, -55)
