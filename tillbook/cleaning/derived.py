"""Seven derived columns, computed once at load time so reports do not recompute them.

Only sales and profit are required. Other steps are skipped if their input columns are missing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import line


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add margin, shipping days, the calendar fields and revenue per unit, in that order."""
    return (
        lines.transform(with_profit_margin)
        .transform(with_ship_days)
        .transform(with_calendar)
        .transform(with_revenue_per_unit)
    )


def with_profit_margin(lines: DataFrame) -> DataFrame:
    """Add ``profit_margin``, a fraction rounded to four decimal places."""
    return lines.withColumn("profit_margin", line.profit_margin().cast("double"))


def with_ship_days(lines: DataFrame) -> DataFrame:
    """Add ``order_to_ship_days``."""
    if not {"order_date", "ship_date"} <= set(lines.columns):
        return lines
    return lines.withColumn("order_to_ship_days", line.ship_days())


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add the year, month, quarter and month label of the order date."""
    if "order_date" not in lines.columns:
        return lines
    return lines.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
            "order_month_name": line.month_name("order_date"),
        }
    )


def with_revenue_per_unit(lines: DataFrame) -> DataFrame:
    """Add ``revenue_per_unit``, rounded to two decimal places."""
    if "quantity" not in lines.columns:
        return lines
    return lines.withColumn("revenue_per_unit", line.revenue_per_unit().cast("double"))
