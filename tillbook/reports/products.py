"""Profitability and unit price reports for products and sub-categories.

Order lines are aggregated per product before any window function is applied, so window sizes are
bounded by the number of products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.exact import percent, ratio
from tillbook.functions.line import order_year, revenue_per_unit
from tillbook.operators.quantiles import interpolated_percentile, ranked_histogram
from tillbook.operators.summary import summarize
from tillbook.reports.standard import most_profitable_first, totals
from tillbook.schema import CATEGORY_KEYS, PRODUCT_KEYS


def subcategory_rank_in_category(lines: DataFrame) -> DataFrame:
    """Rank sub-categories by profit per category and year, including the previous year's rank."""
    yearly = summarize(lines.dropna(subset="order_date"), order_year(), *CATEGORY_KEYS)
    category_year_window = Window.partitionBy("order_year", "category")
    ranked = yearly.withColumns(
        {
            "profit_rank": F.rank().over(
                category_year_window.orderBy(F.desc("profit"))
            ),
            "category_revenue": F.sum("revenue").over(category_year_window),
        }
    )
    prev_year_window = (
        Window.partitionBy(*CATEGORY_KEYS).orderBy("order_year").rangeBetween(-1, -1)
    )
    return ranked.select(
        "order_year",
        *CATEGORY_KEYS,
        "revenue",
        "profit",
        "profit_rank",
        F.max("profit_rank").over(prev_year_window).alias("previous_rank"),
        percent("revenue", "category_revenue").alias("revenue_share_pct"),
    )


def top_products_per_region_year(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most profitable products for each region and year."""
    keys = ("order_year", "region")
    products = summarize(
        lines.dropna(subset="order_date"), order_year(), "region", *PRODUCT_KEYS
    )
    rank_window = Window.partitionBy(*keys).orderBy(most_profitable_first(PRODUCT_KEYS))
    return (
        products.select(
            *keys, *PRODUCT_KEYS, *totals(), F.col("units").alias("units_sold")
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            *keys,
            "position",
            *PRODUCT_KEYS,
            "total_revenue",
            "total_profit",
            "units_sold",
        )
    )


def high_revenue_loss_products(lines: DataFrame) -> DataFrame:
    """Return loss-making products whose revenue exceeds their category's per-product average."""
    category_window = Window.partitionBy("category")
    products = summarize(lines, *PRODUCT_KEYS).withColumns(
        {
            "peers": F.count("revenue").over(category_window),
            "peer_revenue": F.sum("revenue").over(category_window),
            "peer_discounts": F.sum("discount_sum").over(category_window),
            "peer_lines": F.sum("discount_lines").over(category_window),
        }
    )
    above_avg_revenue = F.col("revenue") * F.col("peers") > F.col("peer_revenue")
    return products.filter(above_avg_revenue & (F.col("profit") < 0)).select(
        *PRODUCT_KEYS,
        "revenue",
        "profit",
        "profit_margin_pct",
        "avg_discount_pct",
        percent("peer_discounts", "peer_lines").alias("category_discount_pct"),
        "loss_lines",
    )


def product_unit_prices(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each product's unit revenue statistics and price index against its sub-category.

    Includes unsold catalog products; excludes returns and free goods. Order lines are aggregated to
    one row per product before the catalog join, so high-volume products cannot skew it.
    """
    sold = lines.filter((F.col("sales") > 0) & (F.col("quantity") > 0))
    price_histogram = ranked_histogram(
        sold.withColumn("value", revenue_per_unit()),
        ["product_id"],
        revenue="sales",
        units="quantity",
    )
    product_stats = price_histogram.groupBy("product_id").agg(
        F.sum("frequency").alias("lines"),
        F.min("value").alias("min_unit_revenue"),
        interpolated_percentile(50).alias("median_unit_revenue"),
        F.max("value").alias("max_unit_revenue"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
    )
    window = Window.partitionBy(*CATEGORY_KEYS)
    product_avg = ratio("revenue", "units")
    subcategory_avg = F.sum("revenue").over(window).cast("double") / F.sum(
        "units"
    ).over(window)
    return catalog.join(product_stats, "product_id", "left").select(
        "product_id",
        *CATEGORY_KEYS,
        F.zeroifnull("lines").alias("lines"),
        "min_unit_revenue",
        "median_unit_revenue",
        "max_unit_revenue",
        product_avg.alias("avg_unit_revenue"),
        (product_avg / subcategory_avg).alias("price_index"),
    )
