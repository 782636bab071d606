"""Match returns to their original sales and compute return rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.exact import ratio
from tillbook.operators.ordered import range_partition, with_window_columns
from tillbook.schema import CATEGORY_KEYS

_PURCHASE_KEYS = ["customer_id", "product_id"]
_IS_SALE = "sales > 0 AND quantity > 0"
_IS_RETURN = "sales < 0 AND quantity < 0"


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the latest prior sale for the same customer and product (as-of join).

    Events are ordered by date and row id, and a running count of sales gives each return the same
    join key as its sale. Range partitioning avoids sorting a customer's entire history in one task.
    Duplicate lines count once, and lines with a null customer, product or date are never matched.
    """
    event_columns = ["row_id", *_PURCHASE_KEYS, "order_date"]
    returns = (
        lines.filter(_IS_RETURN)
        .select(*event_columns, *CATEGORY_KEYS, "quantity", "sales")
        .distinct()
    )
    sales = (
        lines.filter(_IS_SALE)
        .select(event_columns)
        .join(returns, _PURCHASE_KEYS, "left_semi")
        .distinct()
    )
    events = sales.withColumn("is_sale", F.lit(1)).unionByName(
        returns.select(event_columns).withColumn("is_sale", F.lit(0))
    )
    numbered_events = with_window_columns(
        range_partition(events.dropna(), _PURCHASE_KEYS, ["order_date", "row_id"]),
        running={"sales_so_far": "is_sale"},
    )
    join_keys = [*_PURCHASE_KEYS, "sales_so_far"]
    sale_events = numbered_events.filter("is_sale = 1").selectExpr(
        *join_keys, "row_id AS sale_row_id", "order_date AS sold_on"
    )
    matches = (
        numbered_events.filter("is_sale = 0")
        .select("row_id", *join_keys)
        .join(sale_events, join_keys)
        .drop(*join_keys)
    )
    return returns.join(matches, "row_id", "left").select(
        "row_id",
        *CATEGORY_KEYS,
        (-F.col("quantity")).alias("returned_units"),
        (-F.col("sales")).alias("refund"),
        "sale_row_id",
        F.datediff("order_date", "sold_on").alias("days_to_return"),
    )


def return_rates(lines: DataFrame, matched_returns: DataFrame) -> DataFrame:
    """Compute total and matched return rates per sub-category, as a percentage of units sold."""
    sales = (
        lines.filter(_IS_SALE).select("row_id", *CATEGORY_KEYS, "quantity").distinct()
    )
    numerator_template = "100.0 * coalesce(sum(returned_units){}, 0)"
    matched_numerator = numerator_template.format(
        " FILTER (WHERE sale_row_id IS NOT NULL)"
    )
    return (
        sales.unionByName(matched_returns, allowMissingColumns=True)
        .groupBy(*CATEGORY_KEYS)
        .agg(
            ratio(numerator_template.format(""), "sum(quantity)").alias(
                "return_rate_pct"
            ),
            ratio(matched_numerator, "sum(quantity)").alias("matched_rate_pct"),
        )
    )
