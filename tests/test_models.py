"""Test that models beat baselines on holdout data, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    column,
    run_duckdb_query,
    line,
    lines,
    read_report,
    collect_tuples,
    write_tables,
)
from tillbook.models import clusters, forecast, losses, margin_fit, queries, recommend

FUTURE_ORDERS_FILTER = "order_date >= '2022-01-01'"


@pytest.fixture(scope="module")
def other_future_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case order lines, altering outcomes on or after the cutoff date."""
    rows = run_duckdb_query(awkward_dir, "FROM order_lines").to_pylist()
    for row in rows:
        if row["order_date"] and row["order_date"] >= queries.CUTOFF_DATE:
            row["sales"] = row["sales"] and row["sales"] * 2
            row["ship_date"] = row["order_date"] + timedelta(30)
            row |= {"profit": -1, "product_id": "new"}
    return write_tables(tmp_path_factory.mktemp("other-future"), order_lines=rows)


@pytest.mark.parametrize(
    ("query", "predictions"),
    [
        (queries.predict_loss_lines, ["row_id", "loss_probability"]),
        (queries.predict_ship_days, ["row_id", "predicted_days"]),
        (
            queries.forecast_monthly_revenue,
            [*forecast.SERIES_KEYS, "month_start", "forecast_revenue"],
        ),
        (
            queries.recommend_products,
            ["customer_id", "position", "product_id", "score"],
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, other_future_dir, query, predictions
):
    original_rows = collect_tuples(query(spark, awkward_dir).select(predictions))
    assert original_rows
    assert all(math.isfinite(row[-1]) and row[-1] >= 0 for row in original_rows)
    assert_same_rows(
        collect_tuples(query(spark, other_future_dir).select(predictions)),
        original_rows,
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.predict_loss_lines, 1),
        (queries.predict_ship_days, 1),
        (queries.forecast_monthly_revenue, 0),
        (queries.recommend_products, 0),
        (queries.cluster_customers, 0),
    ],
)
def test_models_handle_empty_training_set(spark, tmp_path, query, rows):
    holdout_rows = [
        line(order_date=date(2022, 6, 1), ship_date=date(2022, 6, 3), customer_id=None)
    ]
    result_df = query(spark, write_tables(tmp_path, order_lines=holdout_rows))
    assert len(result_df.dropna().collect()) == rows


def test_loss_model_beats_base_rate_baseline(spark, small_dir, tmp_path):
    scored_pdf = queries.predict_loss_lines(spark, small_dir, str(tmp_path)).toPandas()
    sales_sql = "FROM (SELECT DISTINCT * FROM order_lines) WHERE sales > 0 AND"
    ((base_rate,),) = collect_tuples(
        run_duckdb_query(
            small_dir,
            f"SELECT avg((profit < 0)::INT) {sales_sql} NOT {FUTURE_ORDERS_FILTER}",
        )
    )
    assert (
        len(scored_pdf)
        == run_duckdb_query(small_dir, f"{sales_sql} {FUTURE_ORDERS_FILTER}").num_rows
    )

    labeled_pdf = scored_pdf.dropna().astype(float)
    model_brier = np.mean((labeled_pdf.loss_probability - labeled_pdf.is_loss) ** 2)
    baseline_brier = np.mean((base_rate - labeled_pdf.is_loss) ** 2)
    assert model_brier <= 0.7 * baseline_brier
    assert list(read_report(tmp_path, "accuracy").values()) == pytest.approx(
        [model_brier, baseline_brier]
    )

    unlabeled_df = lines(spark, {"discount": "0"}, {"discount": "0.8"}).drop("profit")
    full_price_prob, discounted_prob = column(
        losses.score(unlabeled_df, f"{tmp_path}/model"), "loss_probability"
    )
    assert 0 < full_price_prob < discounted_prob < 1


def test_ship_days_model_beats_mean_baseline(spark, small_dir, tmp_path):
    labeled_pdf = (
        queries.predict_ship_days(spark, small_dir, str(tmp_path)).dropna().toPandas()
    )
    shipped_sql = "(SELECT DISTINCT * FROM order_lines) WHERE ship_date >= order_date"
    training_sql = f"{shipped_sql} AND NOT {FUTURE_ORDERS_FILTER}"
    ((mean_days,),) = collect_tuples(
        run_duckdb_query(
            small_dir, f"SELECT avg(ship_date - order_date) FROM {training_sql}"
        )
    )
    model_mae = np.mean(abs(labeled_pdf.predicted_days - labeled_pdf.actual_days))
    baseline_mae = np.mean(abs(mean_days - labeled_pdf.actual_days))
    assert model_mae <= 0.7 * baseline_mae
    assert list(read_report(tmp_path, "accuracy").values()) == pytest.approx(
        [model_mae, baseline_mae]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, tmp_path):
    forecast_df = queries.forecast_monthly_revenue(spark, medium_dir, str(tmp_path))
    actuals_sql = f"""
        SELECT region, category, make_date(2022, n, 1),
               coalesce(sum(sales) FILTER (month = make_date(2022, n, 1)), 0)::DOUBLE,
               coalesce(sum(sales) FILTER (month = make_date(2021, n, 1)), 0)::DOUBLE
        FROM (SELECT *, date_trunc('month', order_date) AS month FROM order_lines),
             range(1, 13) AS months(n)
        GROUP BY 1, 2, n HAVING bool_or(NOT {FUTURE_ORDERS_FILTER})"""
    assert_same_rows(
        collect_tuples(forecast_df.drop("forecast_revenue")),
        collect_tuples(run_duckdb_query(medium_dir, actuals_sql)),
    )

    forecast_pdf = forecast_df.toPandas()
    model_error = sum(abs(forecast_pdf.forecast_revenue - forecast_pdf.actual_revenue))
    baseline_error = sum(
        abs(forecast_pdf.last_year_revenue - forecast_pdf.actual_revenue)
    )
    assert model_error < baseline_error
    assert list(read_report(tmp_path, "accuracy").values()) == pytest.approx(
        [model_error, baseline_error]
    )


def test_forecast_extrapolates_trend_and_is_robust_to_outlier_month(spark):
    trend_rows = [
        {"order_date": date(2019 + n, month, 9), "sales": 100 * (n + 1)}
        for n in range(3)
        for month in range(1, 13)
    ]

    def run_forecast(*history):
        forecast_df = forecast.forecast_year(
            lines(spark, *history), queries.CUTOFF_DATE
        )
        return column(forecast_df, "forecast_revenue")

    assert run_forecast(*trend_rows) == pytest.approx([400] * 12)
    assert run_forecast(*trend_rows[-2:]) == pytest.approx([300] * 12)
    assert (
        max(run_forecast(*trend_rows, {"order_date": date(2020, 5, 5), "sales": 10**7}))
        < 800
    )


def test_forecast_uses_full_training_history(spark):
    def run_forecast(months, perturbed_month=None):
        rows = [
            {
                "order_date": date(n // 12, n % 12 + 1, 9),
                "sales": 150 if n == perturbed_month else 100,
            }
            for n in months
        ]
        forecast_df = forecast.forecast_year(lines(spark, *rows), queries.CUTOFF_DATE)
        return column(forecast_df.orderBy("month_start"), "forecast_revenue")

    flat_forecast = pytest.approx([100] * 12)
    long_history = range(2022 * 12 - 59, 2022 * 12)
    assert run_forecast(range(2016 * 12, 2019 * 12)) == flat_forecast
    for month in (long_history[0], long_history[20], long_history[-1]):
        assert run_forecast(long_history, perturbed_month=month) != flat_forecast


def test_product_cooccurrence_spans_full_purchase_history(spark):
    def make_purchases(customer, products):
        return [
            {
                "customer_id": customer,
                "product_id": product,
                "order_date": date(2019, 1, day),
            }
            for day, product in enumerate(products, start=1)
        ]

    long_history = [f"P-{n}" for n in range(28)]
    best_seller_rows = [
        row for n in range(5) for row in make_purchases(f"other {n}", ["best seller"])
    ]
    lines_df = lines(
        spark,
        *make_purchases("regular", long_history),
        *make_purchases("new", ["P-0"]),
        *best_seller_rows,
    )
    recommendations_df = recommend.recommend(lines_df, 27).where(
        "customer_id = 'new' AND position IS NOT NULL"
    )
    assert set(column(recommendations_df, "product_id")) == set(long_history[1:])


@pytest.mark.parametrize("data", ["tiny_dir", "medium_dir"])
def test_clusters_are_compact_and_centroids_are_saved(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    clustered_pdf = queries.cluster_customers(spark, data_dir, str(tmp_path)).toPandas()
    features = np.c_[
        np.log1p(clustered_pdf.orders),
        np.log1p(clustered_pdf.revenue.clip(0)),
        clustered_pdf.avg_discount,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clustered_pdf.cluster) == set(range(5))

    centroids = np.array(
        [features[clustered_pdf.cluster == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == clustered_pdf.cluster) >= 0.95
    assert ((features - centroids[clustered_pdf.cluster]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()
    saved_df = spark.read.parquet(f"{tmp_path}/centres").select("cluster", "customers")
    assert dict(collect_tuples(saved_df)) == Counter(clustered_pdf.cluster)


def test_identical_customers_share_a_cluster(spark):
    lines_df = lines(spark, *[{"customer_id": name, "sales": None} for name in "abc"])
    assert (
        len(
            set(
                column(
                    clusters.cluster(clusters.customer_behaviour(lines_df)), "cluster"
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_recommendations_exclude_purchases_fill_top_k_and_beat_popularity_baseline(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    purchases_sql = (
        f"SELECT customer_id, product_id, {FUTURE_ORDERS_FILTER} FROM order_lines"
    )
    for customer, product, is_holdout in collect_tuples(
        run_duckdb_query(data_dir, purchases_sql).drop_null()
    ):
        (holdout_purchases if is_holdout else train_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = defaultdict(list)
    recommendations_df = queries.recommend_products(spark, data_dir, str(tmp_path))
    for customer, *entry in sorted(collect_tuples(recommendations_df)):
        recs_by_customer[customer].append(entry)
    assert recs_by_customer.keys() <= train_purchases.keys()

    hits = {"model_hits": 0, "baseline_hits": 0}
    for customer, purchased in train_purchases.items():
        baseline = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ]
        positions, products, scores, hit_flags = (
            list(zip(*recs_by_customer[customer], strict=True)) or [()] * 4
        )
        assert list(positions) == list(range(1, len(baseline[:10]) + 1))
        assert len(set(products) & buyer_counts.keys() - purchased) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
        assert list(hit_flags) == [
            product in holdout_purchases[customer] for product in products
        ]
        hits["model_hits"] += sum(hit_flags)
        hits["baseline_hits"] += len(
            holdout_purchases[customer].intersection(baseline[:10])
        )
    assert read_report(tmp_path, "accuracy") == hits
    if len(train_purchases) >= 5_000:
        assert hits["model_hits"] > 1.2 * hits["baseline_hits"]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_margin_fit_matches_ordinary_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    regression_sql = """
        SELECT category, sub_category, count(*),
               regr_intercept(y, x), regr_slope(y, x), regr_r2(y, x)
        FROM (SELECT *, profit / sales AS y, discount AS x FROM order_lines)
        WHERE sales > 0 AND x IS NOT NULL AND abs(profit) <= 1.05 * sales
        GROUP BY ALL HAVING count(DISTINCT x) > 1"""
    actual_df = queries.discount_margin_fit(spark, data_dir).dropna(subset="slope")
    assert_same_rows(
        collect_tuples(actual_df.drop("break_even_discount")),
        collect_tuples(run_duckdb_query(data_dir, regression_sql)),
    )


def test_margin_fit_handles_degenerate_inputs(spark):
    cases = {
        "falling": [("0", "100", "20"), ("0.1", "100", "10")],
        "flat": [("0", "0.30", "0.10"), ("0.5", "2.10", "0.70")],
        "one discount": [("0.1", "100", "20"), ("0.1", "100", "10")],
    }
    overrides = [
        {"sub_category": name, "discount": discount, "sales": sales, "profit": profit}
        for name, rows in cases.items()
        for discount, sales, profit in rows
    ]
    assert_same_rows(
        collect_tuples(
            margin_fit.fit_discount_margin(lines(spark, *overrides)).drop(
                "category", "lines"
            )
        ),
        [
            ("falling", 0.2, -1.0, 1.0, 0.2),
            ("flat", 1 / 3, 0.0, None, None),
            ("one discount", None, None, None, None),
        ],
    )
