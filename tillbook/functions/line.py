"""Columns derived from a single typed order line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.exact import divide_per_row


def profit_margin(
    profit: Column | str = "profit", sales: Column | str = "sales"
) -> Column:
    """Return profit / sales as a decimal, rounded half to even at 4 places; null on zero sales."""
    return divide_per_row(profit, sales, 4)


def revenue_per_unit() -> Column:
    """Return sales / quantity as a decimal, half to even at 2 places; null on zero quantity."""
    return divide_per_row("sales", "quantity", 2)


def ship_days() -> Column:
    """Return days from order to shipment; negative if the line shipped before it was ordered."""
    return F.datediff("ship_date", "order_date")


def order_year() -> Column:
    """Return the year of the order date, which is unrelated to the year in the order id."""
    return F.year("order_date").alias("order_year")


def month_start() -> Column:
    """Return the first day of the order month, a cheap grouping key that sorts chronologically."""
    return F.trunc("order_date", "month").alias("month_start")


def month_key(date_col: Column | str) -> Column:
    """Format a date as a sortable month key, like ``2021-01``."""
    return F.date_format(date_col, "yyyy-MM")


def month_name(date_col: Column | str) -> Column:
    """Format a date as an English month label for chart axes, like ``Jan 2021``."""
    return F.date_format(date_col, "MMM yyyy")
