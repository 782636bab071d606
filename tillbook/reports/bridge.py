"""Year-over-year revenue bridge (price-volume-mix analysis) by sub-category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.exact import ratio, sum_or_zero
from tillbook.functions.line import order_year
from tillbook.schema import CATEGORY_KEYS
from tillbook.sources.storage import materialize

_AMOUNTS = {
    "revenue": "sales",
    "priced": "if(sales > 0 AND quantity > 0, sales, 0)",
    "units": "if(sales > 0 AND quantity > 0, quantity, 0)",
}


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the year-over-year revenue change into four additive effects.

    The price effect is current-year units times each product's price change. The volume effect is
    the change in units times the prior-year average price. The mix effect is the residual change
    for lines with positive sales and quantity. ``other_effect`` is the change for all remaining
    lines, such as returns.
    """
    product_keys = [*CATEGORY_KEYS, "product_id"]
    yearly = lines.dropna(subset="order_date").groupBy(*product_keys, order_year())
    yearly = yearly.agg(
        *[sum_or_zero(expr).alias(name) for name, expr in _AMOUNTS.items()]
    )
    yearly = materialize(yearly, "product-years")
    min_year, max_year = yearly.agg(F.min("order_year"), F.max("order_year")).first()

    # Emit each product-year twice: as the current year and as the next year's baseline.
    yoy_df = (
        yearly.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(*product_keys, F.expr("order_year + ahead AS order_year"))
        .agg(
            *[
                F.sum(F.expr(f"if(ahead = 0, {name}, 0)")).alias(name)
                for name in _AMOUNTS
            ],
            *[
                F.sum(F.expr(f"if(ahead = 1, {name}, 0)")).alias(f"old_{name}")
                for name in _AMOUNTS
            ],
        )
        .filter(
            (F.col("order_year") > F.lit(min_year))
            & (F.col("order_year") <= F.lit(max_year))
        )
    )
    product_price_effect = F.col("priced") - F.col("units") * ratio(
        "old_priced", "old_units"
    )
    price_effect = F.zeroifnull(
        F.sum(product_price_effect.cast("decimal(28,11)"))
    ).cast("double")
    volume_effect = F.coalesce(
        F.expr("sum(units - old_units)") * ratio("sum(old_priced)", "sum(old_units)"),
        F.sum("priced").cast("double"),
    )
    priced_revenue_change = F.expr("double(sum(priced) - sum(old_priced))")
    effects = {
        "price_effect": price_effect,
        "volume_effect": volume_effect,
        "mix_effect": priced_revenue_change - price_effect - volume_effect,
        "other_effect": F.expr(
            "double(sum(revenue - priced) - sum(old_revenue - old_priced))"
        ),
    }
    return yoy_df.groupBy(*CATEGORY_KEYS, "order_year").agg(
        F.sum("old_revenue").alias("previous_revenue"),
        F.sum("revenue").alias("revenue"),
        *[(F.round(effect, 6) + 0.0).alias(name) for name, effect in effects.items()],
    )
