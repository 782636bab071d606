"""Exact quantiles from a ranked histogram.

The built-in ``percentile`` keeps all distinct values of a group in one task's memory. This module
computes cumulative frequencies across range partitions, so a quantile becomes a regular aggregate.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import BOOKKEEPING, range_partition, with_window_columns


def ranked_histogram(
    df: DataFrame, keys: Sequence[str], **sums: Column | str
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct non-null ``value``.

    ``frequency`` is the value's row count and ``at_most`` its cumulative count within the group.
    ``group_size`` and ``group_sum`` are the count and sum of the group's values. ``sums`` adds
    extra totals per value, saving callers a second scan.
    """
    histogram = (
        df.groupBy(*keys, "value")
        .agg(
            F.count("value").alias("frequency"),
            *[F.sum(value).alias(name) for name, value in sums.items()],
        )
        .filter(F.col("frequency") > 0)
    )
    ranked = with_window_columns(
        range_partition(histogram, keys, ["value"]),
        running={"at_most": "frequency"},
        total={
            "group_size": "frequency",
            "group_sum": F.col("value") * F.col("frequency"),
        },
    )
    return ranked.drop(*BOOKKEEPING)


def discrete_percentile(pct: int) -> Column:
    """Return an aggregate for the smallest value with cumulative frequency of at least ``pct``%."""
    return _first_value_where(F.col("at_most") * 100 >= F.col("group_size") * pct)


def interpolated_percentile(pct: int) -> Column:
    """Return an aggregate that linearly interpolates the sorted values at ``pct/100 * (n - 1)``.

    For example, the first quartile of 1, 2, 3, 4 is 1.75. Decimal inputs give an exact decimal.
    """
    scaled_position = (F.col("group_size") - 1) * pct
    lower = _first_value_where(F.col("at_most") * 100 > scaled_position)
    upper = _first_value_where((F.col("at_most") - 1) * 100 >= scaled_position)
    fraction = F.max(scaled_position % 100).cast("decimal(2,0)") * Decimal("0.01")
    return lower + (upper - lower) * fraction


def _first_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))
