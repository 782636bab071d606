"""Named queries that generate synthetic data from the lookup tables, scaled to their size."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.extracts import read_raw_csv
from tillbook.sources.storage import run_folder
from tillbook.sources.tables import decimals_to_doubles, read_table
from tillbook.synthetic import dimensions, orders

SEED = 42


def generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the product dimension from the sub-category terms."""
    return decimals_to_doubles(
        dimensions.products(read_table(spark, data_dir, "subcategory_terms"))
    )


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate as many synthetic customers as there are accounts, recombining their names."""
    accounts_df = read_table(spark, data_dir, "customer_accounts")
    return dimensions.customers(accounts_df, accounts_df.count(), seed)


def generate_order_lines(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate four years of typed order lines for the accounts, without writing CSV."""
    lookups = orders.Lookups.read(spark, data_dir)
    num_orders = orders.estimate_order_count(lookups.customer_accounts.count())
    return decimals_to_doubles(orders.generate_lines(lookups, num_orders, seed))


def generate_raw_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write four years of order lines for the accounts as raw CSV, and read them back."""
    raw_dir = f"{output or run_folder(spark, 'synthetic')}/raw"
    lookups = orders.Lookups.read(spark, data_dir)
    num_orders = orders.estimate_order_count(lookups.customer_accounts.count())
    orders.generate_raw_csv(lookups, num_orders, seed, raw_dir)
    return decimals_to_doubles(read_raw_csv(spark, raw_dir))
