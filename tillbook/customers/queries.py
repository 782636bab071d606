"""Named customer analytics queries over the order lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.customers import baskets, lifecycle, returns, value
from tillbook.operators.groups import null_safe_join
from tillbook.schema import CATEGORY_KEYS
from tillbook.sources.storage import run_folder, save
from tillbook.sources.tables import decimals_to_doubles, order_lines, read_table


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and revenue (RFM) scores and current segment."""
    accounts = read_table(spark, data_dir, "customer_accounts")
    return decimals_to_doubles(
        value.value_scores(order_lines(spark, data_dir), accounts)
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of revenue across all customers."""
    return decimals_to_doubles(
        value.revenue_concentration(order_lines(spark, data_dir))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by cohort month and months since first order."""
    return decimals_to_doubles(lifecycle.cohort_retention(order_lines(spark, data_dir)))


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment history with effective date ranges."""
    return decimals_to_doubles(lifecycle.segment_history(order_lines(spark, data_dir)))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer id to a buyer, with the buyer's account count and total revenue."""
    return decimals_to_doubles(lifecycle.link_accounts(order_lines(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that occur in at least two orders, with their lift."""
    return baskets.find_product_pairs(order_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: itemsets with at least five orders and 0.1% support."""
    return baskets.find_frequent_itemsets(order_lines(spark, data_dir))


def returns_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match returns to their original sales and add sub-category return rates, saving both."""
    lines = order_lines(spark, data_dir)
    output = output or run_folder(spark, "returns")
    matched_returns = save(returns.match_returns(lines), f"{output}/returns")
    rates = save(returns.return_rates(lines, matched_returns), f"{output}/rates")
    return decimals_to_doubles(
        null_safe_join(matched_returns, rates, CATEGORY_KEYS, "inner")
    )
