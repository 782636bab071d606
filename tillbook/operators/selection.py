"""Exact quantiles for a few groups using bucket selection, without sorting or shuffling values.

Each pass counts values in a few thousand buckets, and the next splits only the buckets that contain
a target rank. Two passes are typical; the highest-precision decimals can take ten.
"""

from collections import defaultdict
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
# Initial buckets are log-scaled so that outliers do not force all other values into one bucket.
_BUCKETS_PER_LOG_UNIT = 64


class _Bucket(NamedTuple):
    group: int
    lowest: Decimal
    highest: Decimal
    rows: int


def select_percentiles(
    histogram: DataFrame, percentiles: Sequence[int]
) -> dict[tuple[int, int], Decimal]:
    """Return the value interpolated at sorted position ``pct/100 * (n - 1)`` per ``(group, pct)``.

    ``histogram`` must be materialized, with an integer ``group``, a decimal ``value`` and a
    ``frequency``.
    """
    log_bucket = F.floor(
        F.asinh(F.col("value").cast("double") * 100) * _BUCKETS_PER_LOG_UNIT
    )
    buckets_by_group = _collect_buckets(histogram, F.col("group"), log_bucket)
    positions = {
        (group, pct): divmod((sum(bucket.rows for bucket in buckets) - 1) * pct, 100)
        for group, buckets in buckets_by_group.items()
        for pct in percentiles
    }
    rank_locations = {
        (group, rank): _locate_rank(buckets_by_group[group], rank)
        for (group, _), (lower_rank, remainder) in positions.items()
        for rank in (lower_rank, lower_rank + bool(remainder))
    }
    while unresolved := sorted(
        {b for b, _ in rank_locations.values() if b.lowest < b.highest}
    ):
        sub_buckets = _split_buckets(histogram, unresolved)
        for target, (bucket, rank) in rank_locations.items():
            rank_locations[target] = _locate_rank(
                sub_buckets.get(bucket, [bucket]), rank
            )

    def interpolate(group: int, lower_rank: int, remainder: int) -> Decimal:
        low, high = (
            rank_locations[group, rank][0].lowest
            for rank in (lower_rank, lower_rank + bool(remainder))
        )
        return low + (high - low) * remainder / 100

    return {key: interpolate(key[0], *position) for key, position in positions.items()}


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the zero-based ``rank`` and the offset within that bucket."""
    for bucket in buckets:
        if rank < bucket.rows:
            return bucket, rank
        rank -= bucket.rows
    raise ValueError("The histogram changed between two passes")


def _split_buckets(
    histogram: DataFrame, buckets: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    when_clauses = " ".join(
        f"WHEN `group` = {group} AND value BETWEEN {lowest}BD AND {highest}BD THEN "
        f"array({index}, floor(double(value - ({lowest}BD)) / {highest - lowest}D * {BUCKETS}))"
        for index, (group, lowest, highest, _) in enumerate(buckets)
    )
    bucketed = histogram.withColumn("slot", F.expr(f"CASE {when_clauses} END"))
    sub_buckets = _collect_buckets(bucketed, F.col("slot")[0], F.col("slot")[1])
    return {bucket: sub_buckets[index] for index, bucket in enumerate(buckets)}


def _collect_buckets(
    histogram: DataFrame, parent_col: Column, bucket_col: Column
) -> dict[int, list[_Bucket]]:
    """Collect each parent's buckets to the driver, sorted in ascending order."""
    bucket_stats = histogram.groupBy(
        parent_col.alias("parent"), "group", bucket_col.alias("part")
    ).agg(F.min("value"), F.max("value"), F.sum("frequency"))
    buckets_by_parent = defaultdict(list)
    for parent_id, *fields in bucket_stats.drop("part").collect():
        buckets_by_parent[parent_id].append(_Bucket(*fields))
    return {
        parent_id: sorted(buckets) for parent_id, buckets in buckets_by_parent.items()
    }
