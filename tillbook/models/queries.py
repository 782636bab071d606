"""Named queries that train models on the order lines in a data directory.

Models and their evaluation metrics against the baseline are saved under ``output``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models import (
    clusters,
    forecast,
    lead_times,
    losses,
    margin_fit,
    recommend,
)
from tillbook.sources.storage import materialize, run_folder, save, save_report
from tillbook.sources.tables import decimals_to_doubles, order_lines

CUTOFF_DATE = date(2022, 1, 1)


def _split_by_date(lines: DataFrame, cut_off: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("order_date") < cut_off
    return lines.filter(is_before_cutoff), lines.filter(~is_before_cutoff)


def _materialize_distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate and materialize the lines for reuse in training, scoring and evaluation."""
    return materialize(
        lines.select("row_id", "order_date", *columns).distinct(), "lines"
    )


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sub-category's linear fit of margin on discount and its break-even discount."""
    return margin_fit.fit_discount_margin(order_lines(spark, data_dir))


def predict_loss_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Return the loss probability and actual outcome for each sale on or after the cutoff."""
    output = output or run_folder(spark, "loss-model")
    sales = order_lines(spark, data_dir).filter(F.col("sales") > 0)
    sales = _materialize_distinct_lines(
        sales, "category", "sub_category", "discount", "profit"
    )
    train_df, test_df = _split_by_date(sales, cut_off)
    losses.train(train_df, f"{output}/model")
    scored = losses.score(test_df, f"{output}/model")
    save_report(spark, output, "accuracy", losses.evaluate(scored, train_df))
    return scored.select("row_id", "loss_probability", losses.is_loss())


def predict_ship_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Return predicted and actual days to shipment for each line on or after the cutoff."""
    output = output or run_folder(spark, "lead-time-model")
    lines = _materialize_distinct_lines(
        order_lines(spark, data_dir), "ship_date", *lead_times.KEYS
    )
    train_df, test_df = _split_by_date(lines, cut_off)
    scored = lead_times.score(
        test_df, save(lead_times.train(train_df), f"{output}/model")
    )
    save_report(spark, output, "accuracy", lead_times.evaluate(scored, train_df))
    return scored.select("row_id", "predicted_days", lead_times.observed_lead_time())


def forecast_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Return forecast and actual revenue per region and category for one year from the cutoff."""
    output = output or run_folder(spark, "forecast")
    forecast_df = forecast.forecast_year(order_lines(spark, data_dir), cut_off)
    save_report(spark, output, "accuracy", forecast.evaluate(forecast_df))
    return decimals_to_doubles(forecast_df)


def cluster_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each customer's features and cluster (one of five), and save the centroids."""
    output = output or run_folder(spark, "clusters")
    clustered = clusters.cluster(
        clusters.customer_behaviour(order_lines(spark, data_dir))
    )
    save(clusters.describe_clusters(clustered), f"{output}/centres")
    return decimals_to_doubles(clustered)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: date = CUTOFF_DATE,
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` new products per customer as of the cutoff and flag later purchases."""
    output = output or run_folder(spark, "recommendations")
    train_df, test_df = _split_by_date(order_lines(spark, data_dir), cut_off)
    labelled = recommend.with_outcome(recommend.recommend(train_df, count), test_df)
    labelled = save(labelled, f"{output}/recommendations")
    save_report(spark, output, "accuracy", recommend.evaluate(labelled, count))
    return labelled.filter(F.col("position") <= count).select(
        "customer_id", "position", "product_id", "score", "bought_later"
    )
