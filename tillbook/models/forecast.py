"""Forecast next year's monthly revenue by region and category.

Individual series are too noisy for estimating trend and seasonality, so both are fitted on total
company revenue, which is then allocated top-down by each series' historical share. Both fits use
the full history, with higher weights for recent months and a pseudo-Huber loss to limit the
influence of outlier months.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.exact import sum_or_zero
from tillbook.functions.line import month_start
from tillbook.sources.storage import materialize

SERIES_KEYS = ("region", "category")
HALF_LIFE_MONTHS = 36
# The loss is quadratic for errors up to about this fraction of the fitted value, and linear beyond.
TYPICAL_ERROR = 0.1

_REWEIGHTING_ITERATIONS = 30
_ONE_CENT = 0.01


def forecast_year(lines: DataFrame, start: date) -> DataFrame:
    """Return forecast and actual revenue for twelve months from ``start``, per series with history.

    ``start`` must be the first day of a month. Lines on or after it never influence the forecast. A
    month with no lines company-wide is treated as missing data rather than zero sales.
    """
    if start.day != 1:
        raise ValueError(f"A forecast starts on the first of a month, not on {start}")
    offset = F.col("offset")
    months_from_start = (
        F.months_between(month_start(), F.lit(start)).cast("int").alias("offset")
    )
    monthly = lines.dropna(subset="order_date").groupBy(*SERIES_KEYS, months_from_start)
    monthly = materialize(monthly.agg(sum_or_zero("sales").alias("revenue")), "months")

    # Safe to collect: these rows and the per-series maps below have at most one entry per month.
    company_history = sorted(
        monthly.filter(offset < 0).groupBy("offset").sum("revenue").collect()
    )
    months, totals = np.array(company_history or [(-1, 0)], dtype=float).T
    fitted_totals, forecast_totals = _fit_trend_and_seasonality(
        months.astype(int), totals
    )
    series = (
        monthly.groupBy(*SERIES_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("offset", "revenue"))).alias(
                "revenues"
            )
        )
        .filter(F.array_min(F.map_keys("revenues")) < 0)
        .withColumn("share", _fit_series_share(months.astype(int), fitted_totals))
    )
    return series.select(
        "*", F.posexplode(F.lit(forecast_totals)).alias("offset", "company")
    ).select(
        *SERIES_KEYS,
        F.add_months(F.lit(start), offset).alias("month_start"),
        (F.col("share") * F.col("company")).alias("forecast_revenue"),
        _actual_revenue(offset).alias("actual_revenue"),
        _actual_revenue(offset - 12).alias("last_year_revenue"),
    )


def evaluate(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of a same-month-last-year baseline."""

    def sum_absolute_error(prediction_col: str) -> Column:
        return F.sum(F.abs(F.col(prediction_col) - F.col("actual_revenue"))).cast(
            "double"
        )

    errors = forecast.agg(
        sum_absolute_error("forecast_revenue").alias("model_error"),
        sum_absolute_error("last_year_revenue").alias("baseline_error"),
    )
    return errors.first().asDict()


def _actual_revenue(month_offset: Column) -> Column:
    return F.zeroifnull(F.try_element_at("revenues", month_offset.cast("int")))


def _fit_trend_and_seasonality(
    months: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a linear yearly trend and multiplicative monthly seasonality by alternating updates.

    Returns the fitted values for ``months`` and the twelve-month forecast, both clipped at zero.
    """
    years, month_of_year = np.divmod(months, 12)
    recency = 0.5 ** ((months[-1] - months) / HALF_LIFE_MONTHS)
    # With only one year of data, trend cannot be separated from seasonality.
    degree = int(len(set(month_of_year)) < len(months))
    seasonality = np.ones(12)
    fitted = np.full(len(months), np.median(totals))
    for _ in range(_REWEIGHTING_ITERATIONS):
        weights = recency / np.hypot(
            totals - fitted, TYPICAL_ERROR * np.abs(fitted) + _ONE_CENT
        )
        trend_basis = np.vander(years - years[-1], degree + 1)
        design_matrix = (
            trend_basis * (seasonality[month_of_year] * np.sqrt(weights))[:, None]
        )
        trend_coefs = np.linalg.lstsq(design_matrix, totals * np.sqrt(weights))[0]
        trend = trend_basis @ trend_coefs
        numerator = np.bincount(month_of_year, weights * trend * totals, 12)
        denominator = np.bincount(month_of_year, weights * trend * trend, 12)
        seasonality = np.divide(
            numerator, denominator, out=np.ones(12), where=denominator > 0
        )
        fitted = trend * seasonality[month_of_year]
    return fitted.clip(min=0), (np.polyval(trend_coefs, -years[-1]) * seasonality).clip(
        min=0
    )


def _fit_series_share(months: np.ndarray, fitted_totals: np.ndarray) -> Column:
    """Estimate a series' non-negative share of fitted company revenue by iterative reweighting."""
    recency = 0.5 ** ((months[-1] - months) / HALF_LIFE_MONTHS)
    history_arrays = {"month": months, "company": fitted_totals, "recency": recency}
    history = F.arrays_zip(
        *[F.lit(values).alias(name) for name, values in history_arrays.items()]
    )

    def update_share(share: Column, _: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            actual = _actual_revenue(entry["month"]).cast("double")
            fitted = share * entry["company"]
            weight = entry["recency"] / F.hypot(
                actual - fitted, TYPICAL_ERROR * fitted + _ONE_CENT
            )
            return F.array(acc[0] + weight * actual, acc[1] + weight * entry["company"])

        def compute_share(acc: Column) -> Column:
            return F.greatest(F.try_divide(acc[0], acc[1]), F.lit(0.0))

        return F.aggregate(history, F.lit([0.0, 0.0]), accumulate, compute_share)

    return F.aggregate(
        F.array_repeat(F.lit(0), _REWEIGHTING_ITERATIONS), F.lit(1.0), update_share
    )
