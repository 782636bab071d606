"""Linear regression of profit margin on discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.exact import ratio
from tillbook.quality.checks import MARGIN_LIMIT
from tillbook.schema import CATEGORY_KEYS

# An R-squared below this threshold is floating-point noise, so the slope is treated as zero.
_CORRELATION_EPSILON = 1e-24


def fit_discount_margin(lines: DataFrame) -> DataFrame:
    """Fit margin on discount by least squares per product group and find the break-even discount.

    Returned items and implausible margins are excluded. The coefficients are null with fewer than
    two distinct discounts, and the break-even discount is null unless the slope is negative.
    """
    valid_lines = lines.filter(
        (F.col("sales") > 0)
        & F.isnotnull("discount")
        & (F.abs("profit") <= F.col("sales") * MARGIN_LIMIT)
    )
    # Whole cents are exactly representable as doubles, so equal margins produce identical values.
    margin = ratio("profit * 100", "sales * 100")
    discount = F.col("discount")
    moments = (
        valid_lines.select(
            *CATEGORY_KEYS, margin.alias("y"), discount.cast("double").alias("x")
        )
        .groupBy(*CATEGORY_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.when(F.min("x") < F.max("x"), F.var_pop("x")).alias("var_x"),
            F.when(F.min("y") < F.max("y"), F.var_pop("y")).alias("var_y"),
            F.covar_pop("x", "y").alias("covariance"),
        )
    )
    r_squared = ratio("covariance * covariance", "var_x * var_y")
    covariance = F.when(
        r_squared > _CORRELATION_EPSILON, F.col("covariance")
    ).otherwise(0.0)
    slope = F.try_divide(covariance, "var_x")
    intercept = F.col("mean_y") - slope * F.col("mean_x")
    return moments.select(
        *CATEGORY_KEYS,
        "lines",
        intercept.alias("intercept"),
        slope.alias("slope"),
        r_squared.alias("r_squared"),
        F.when(slope < 0, F.try_divide(-intercept, slope)).alias("break_even_discount"),
    )
