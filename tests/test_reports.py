"""Test reports on small inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.support import column, lines, collect_tuples
from tillbook.quality.profile import summary_statistics
from tillbook.reports import dashboard


def test_dashboard_labels(spark):
    def get_kpi_labels(*overrides):
        return collect_tuples(dashboard.kpis(lines(spark, *overrides)))[0][4:]

    assert get_kpi_labels({"sales": "1234.5", "profit": "-12.5"})[:3] == (
        "$1,234.50",
        "$-12.50",
        "-1.01%",
    )
    assert get_kpi_labels({"sales": "0.01", "profit": "0.5"}) == (
        "$0.01",
        "$0.50",
        "5000.00%",
        "3.0",
    )
    assert get_kpi_labels({"profit": "0", "ship_date": date(2021, 1, 5)})[1:] == (
        "$0",
        "0%",
        "0",
    )
    assert get_kpi_labels() == ("$0", "$0", "0%", "0")


def test_statistics_are_exact_when_amounts_exceed_fast_path_range(spark):
    large_amount = Decimal("9000000000000000.01")
    lines_df = lines(
        spark,
        *[
            {"sales": amount}
            for amount in (large_amount, -large_amount, "0.01", "0.02", None)
        ]
    )
    stats = summary_statistics(lines_df).filter("measure = 'sales'").first()
    assert (stats.value_count, stats.min_value, stats.max_value) == (
        4,
        -large_amount,
        large_amount,
    )
    assert (stats.mean, stats.median) == (Decimal("0.008"), Decimal("0.015"))
