"""Joins that avoid shuffling documents by broadcasting the other side when it is small enough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.groups import null_safe_join

BROADCAST_BYTES = 32 << 20


def is_broadcastable(table: DataFrame) -> bool:
    """Check if a materialized table fits in ``BROADCAST_BYTES``. Struct fields must be numeric."""
    byte_lengths = [
        F.octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    struct_types = [
        field.dataType
        for field in table.schema
        if isinstance(field.dataType, StructType)
    ]
    num_slots = 3 + len(table.columns) + sum(1 + len(struct) for struct in struct_types)
    row_bytes = sum(map(F.zeroifnull, byte_lengths), F.lit(8 * num_slots))
    return table.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``is_broadcastable(table)``. Larger tables use a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def split_by_id(
    docs: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``key`` is in the materialized table ``ids``, and the rest."""
    lookup_ids = broadcast_if_small(ids.select(key)).alias("listed")
    rows = docs.alias("docs")
    condition = F.expr(f"docs.{key} <=> listed.{key}")
    return rows.join(lookup_ids, condition, "left_semi"), rows.join(
        lookup_ids, condition, "left_anti"
    )


def with_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str, small: bool
) -> DataFrame:
    """Left join ``rows``, which may be skewed on ``keys``, to a ``table`` unique on ``keys``.

    This is always a null-safe hash join. A table measured to be ``small`` is broadcast. Otherwise
    it is shuffled: rows are salted by ``spread_by``, and each lookup row is replicated for the
    salts that occur with its key.
    """
    if small:
        return null_safe_join(rows, F.broadcast(table), keys, "left")
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts))
    )
    salted_lookup = null_safe_join(
        salted_rows.select(*keys, "_salt").distinct(), table, keys, "inner"
    )
    return null_safe_join(
        salted_rows, salted_lookup.hint("shuffle_hash"), [*keys, "_salt"], "left"
    ).drop("_salt")
