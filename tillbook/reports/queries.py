"""Named reporting queries over the tables in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import (
    bridge,
    dashboard,
    products,
)
from tillbook.sources.extracts import write_csv
from tillbook.sources.storage import run_folder, save
from tillbook.sources.tables import decimals_to_doubles, order_lines, read_table


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's KPI cards with their display text."""
    return decimals_to_doubles(dashboard.kpis(order_lines(spark, data_dir)))


def dashboard_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month for the dashboard's line chart."""
    return decimals_to_doubles(dashboard.monthly_revenue(order_lines(spark, data_dir)))


def dashboard_subcategory_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by sub-category for the dashboard's bar chart."""
    return decimals_to_doubles(
        dashboard.subcategory_profit(order_lines(spark, data_dir))
    )


def dashboard_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by segment for the dashboard's donut chart."""
    return decimals_to_doubles(dashboard.segment_revenue(order_lines(spark, data_dir)))


def dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard panels as one long-format table, computed in a single scan."""
    return decimals_to_doubles(dashboard.build_all_panels(order_lines(spark, data_dir)))


def subcategory_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sub-categories by profit within each category and year."""
    return decimals_to_doubles(
        products.subcategory_rank_in_category(order_lines(spark, data_dir))
    )


def top_products_per_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable products for each region and year."""
    return decimals_to_doubles(
        products.top_products_per_region_year(order_lines(spark, data_dir))
    )


def high_revenue_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-revenue, loss-making products with product and category average discounts."""
    return decimals_to_doubles(
        products.high_revenue_loss_products(order_lines(spark, data_dir))
    )


def product_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit revenue statistics and a price index for each catalog product."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return decimals_to_doubles(
        products.product_unit_prices(order_lines(spark, data_dir), catalog)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly sub-category revenue changes into price, volume, mix and other effects."""
    return decimals_to_doubles(bridge.revenue_bridge(order_lines(spark, data_dir)))
