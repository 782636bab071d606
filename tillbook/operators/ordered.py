"""Ordered window functions over a whole table or groups that may be too large for one task.

A standard window sorts each group in a single task. This module range-partitions the rows instead,
splitting a large group into consecutive slices. The window is evaluated within each slice, and a
small table of carry values propagates state across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.storage import count_files, materialize

_GROUP, _SLICE, _PLACE = BOOKKEEPING = ("_group", "_slice", "_place")

ColumnMapping = Mapping[str, Column | str]


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` for ``with_window_columns`` and add the ``BOOKKEEPING`` columns.

    The result is materialized because partition boundaries are sampled and must stay fixed between
    reads. Rows that tie on ``order_by`` are ordered arbitrarily and may span partitions.
    """
    sort_key = [*keys, *order_by, "_source"]
    partitioned = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}
        )
        .withColumn(_GROUP, F.struct(*keys) if keys else F.lit(0))
        .drop("_source", *keys)
    )
    materialized = materialize(partitioned, "slices")
    annotated = materialized.withMetadata(_SLICE, {"slices": count_files(materialized)})
    return annotated.select(*[f"{_GROUP}.{key}" for key in keys], "*")


def with_window_columns(
    df: DataFrame,
    *,
    running: ColumnMapping | None = None,
    total: ColumnMapping | None = None,
    previous: ColumnMapping | None = None,
    following: ColumnMapping | None = None,
) -> DataFrame:
    """Add window columns to the output of ``range_partition``, which may have been filtered.

    Each keyword argument maps output column names to input values: ``running`` computes a
    cumulative sum including the current row, ``total`` a group sum, ``previous`` a lag and
    ``following`` a lead. Summed values must not be null.
    """
    partition_window = Window.partitionBy(_GROUP, _SLICE)
    row_window = partition_window.orderBy(_PLACE)
    slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    # Each column needs a per-slice aggregate, a cross-slice carry value and an output expression.
    slice_aggs, carry_exprs, output_exprs = {}, {}, {}
    for name, value in (running or {}).items():
        slice_aggs[name] = F.sum(value)
        carry_exprs[name] = F.sum(name).over(slice_window.rowsBetween(start, -1))
        running_sum = F.sum(value).over(
            row_window.rowsBetween(start, Window.currentRow)
        )
        output_exprs[name] = running_sum + F.zeroifnull(_carry_column_name(name))
    for name, value in (total or {}).items():
        slice_aggs[name] = F.sum(value)
        carry_exprs[name] = F.sum(name).over(slice_window.rowsBetween(start, end))
        output_exprs[name] = F.coalesce(
            _carry_column_name(name),
            F.sum(value).over(row_window.rowsBetween(start, end)),
        )
    for columns, offset_func, boundary_agg in (
        (previous, F.lag, F.max_by),
        (following, F.lead, F.min_by),
    ):
        for name, value in (columns or {}).items():
            slice_aggs[name] = boundary_agg(value, _PLACE)
            carry_exprs[name] = offset_func(name).over(slice_window)
            is_boundary = offset_func(_PLACE).over(row_window).isNull()
            output_exprs[name] = F.when(
                is_boundary, F.col(_carry_column_name(name))
            ).otherwise(offset_func(value).over(row_window))

    # Each partition boundary splits at most one group, so the carry table averages fewer than two
    # rows per slice. It need not be computed when all rows fit in one slice.
    carry = (
        df.groupBy(_GROUP, _SLICE)
        .agg(*[value.alias(name) for name, value in slice_aggs.items()])
        .select(
            _GROUP,
            _SLICE,
            F.count("*").over(slice_window.rowsBetween(start, end)).alias("_slices"),
            *[
                value.alias(_carry_column_name(name))
                for name, value in carry_exprs.items()
            ],
        )
        .filter(F.col("_slices") > 1)
    )
    if df.schema[_SLICE].metadata["slices"] <= 1:
        carry = carry.limit(0)
    joined = df.join(F.broadcast(carry), [_GROUP, _SLICE], "left")
    return joined.select(
        *df.columns, *[value.alias(name) for name, value in output_exprs.items()]
    )


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global, consecutive row number starting at 1, ordered by ``order_by``."""
    partitioned = range_partition(df, [], order_by)
    return with_window_columns(partitioned, running={name: F.lit(1)}).drop(*BOOKKEEPING)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
