"""Derive diffs, history and restatements from lines and updates, without a stored line table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.exact import sum_or_zero
from tillbook.functions.line import month_key, month_start
from tillbook.operators.groups import first_per_group, deduplicate_by_key
from tillbook.operators.key_filter import sift
from tillbook.operators.ordered import range_partition, with_window_columns
from tillbook.schema import ORDER_COLUMNS
from tillbook.sources.storage import materialize


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each row id."""
    return first_per_group(
        updates, ["row_id"], F.desc("changed_at"), F.desc("update_id")
    )


def reconcile(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return lines that are new or differ after all updates, with their sales and profit deltas."""
    candidates = sift(lines, updates, "row_id").candidates
    before = deduplicate_by_key(candidates, "row_id").select(
        "row_id", _line_struct().alias("before")
    )
    after = get_latest_updates(updates).select("row_id", _line_struct().alias("after"))

    def compute_delta(name: str) -> Column:
        delta = F.zeroifnull(f"after.{name}") - F.zeroifnull(f"before.{name}")
        return delta.alias(f"{name}_change")

    return (
        after.join(before.hint("merge"), "row_id", "left")
        .filter(~F.col("after").eqNullSafe(F.col("before")))
        .select(
            "row_id",
            F.when(F.isnull("before"), "added")
            .otherwise("changed")
            .alias("change_type"),
            _changed_columns("before", "after"),
            compute_delta("sales"),
            compute_delta("profit"),
        )
    )


def build_version_history(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every line, with validity periods and changed columns.

    Duplicates and no-op updates do not create versions. Most lines have no updates and bypass the
    sort and window computation.
    """
    updated_ids = materialize(
        updates.select(F.col("row_id").alias("updated_id")).distinct(), "ids"
    )
    has_update = F.col("row_id") == F.col("updated_id")
    originals = lines.join(updated_ids, has_update, "left_semi")
    change_log = originals.unionByName(updates, allowMissingColumns=True)
    partitioned = range_partition(
        change_log.select(
            "row_id", "changed_at", "update_id", _line_struct().alias("line")
        ),
        ["row_id"],
        ["changed_at", "update_id"],
    )
    with_previous = with_window_columns(partitioned, previous={"before": "line"})
    versions = with_window_columns(
        with_previous.filter(~F.col("line").eqNullSafe(F.col("before"))),
        running={"version": F.lit(1)},
        following={"valid_to": "changed_at"},
    ).select(
        "line.*",
        F.col("version").cast("int"),
        "update_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        _changed_columns("before", "line"),
    )
    unchanged = (
        deduplicate_by_key(lines, "row_id")
        .join(updated_ids, has_update, "left")
        .filter(F.isnull("updated_id"))
        .select(
            *ORDER_COLUMNS, F.lit(1).alias("version"), F.lit(True).alias("is_current")
        )
    )
    return versions.unionByName(unchanged, allowMissingColumns=True)


def compute_monthly_restatements(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return monthly line counts, revenue and profit as of each load, with that load's deltas.

    A load subtracts a line's old values from its old month and adds the new values to its new
    month. Running sums of these deltas give the totals without building a table snapshot per load.
    """
    deltas = _compute_deltas_per_load(lines, updates)
    # Each month needs a row for every load, even if that load did not affect it.
    load_dates = updates.agg(F.collect_set("load_date")).scalar()
    month_window = Window.partitionBy("month_start").orderBy("load_date")
    running_totals = deltas.withColumns(
        {
            "lines": F.sum("lines_change").over(month_window),
            "revenue": F.sum("revenue_change").over(month_window),
            "profit": F.sum("profit_change").over(month_window),
            "next_move": F.lead("load_date").over(month_window),
            "load_dates": load_dates,
        }
    ).withColumnRenamed("load_date", "moved_on")
    load_date = F.col("load_date")
    valid_from = F.col("moved_on")
    valid_to = F.col("next_move")

    def get_load_delta(name: str) -> Column:
        return F.zeroifnull(F.when(load_date == valid_from, F.col(name))).alias(name)

    return (
        running_totals.withColumn("load_date", F.explode("load_dates"))
        .filter(
            (valid_from.isNull() | (load_date >= valid_from))
            & (valid_to.isNull() | (load_date < valid_to))
        )
        .filter((F.col("lines") > 0) | (get_load_delta("lines_change") < 0))
        .select(
            "load_date",
            month_key("month_start").alias("month_key"),
            "lines",
            "revenue",
            "profit",
            get_load_delta("revenue_change"),
            get_load_delta("profit_change"),
        )
    )


def _compute_deltas_per_load(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the net change per month and load. Original lines count as a load with a null date."""
    version = F.struct("changed_at", "update_id", month_start(), "sales", "profit")
    latest_per_load = first_per_group(
        lines.unionByName(updates, allowMissingColumns=True),
        ["row_id", "load_date"],
        F.desc("changed_at"),
        F.desc("update_id"),
    )
    # Each line now has at most one row per load, regardless of how often it was updated.
    line_window = Window.partitionBy("row_id").orderBy("load_date")
    states = latest_per_load.withColumn(
        "new", F.max(version).over(line_window)
    ).withColumn("old", F.lag("new").over(line_window))
    sign = F.when(F.col("side") == "new", 1).otherwise(-1)
    return (
        states.unpivot("load_date", ["old", "new"], "side", "state")
        .dropna(subset="state")
        .withColumn("sign", sign)
        .groupBy("load_date", "state.month_start")
        .agg(
            F.sum("sign").alias("lines_change"),
            sum_or_zero("sign * state.sales").alias("revenue_change"),
            sum_or_zero("sign * state.profit").alias("profit_change"),
        )
    )


def _line_struct() -> Column:
    return F.expr(f"struct({', '.join(ORDER_COLUMNS)})")


def _changed_columns(before: str, after: str) -> Column:
    diff_exprs = [
        f"if({before}.{name} <=> {after}.{name}, NULL, '{name}')"
        for name in ORDER_COLUMNS
    ]
    changed_names = F.concat_ws(",", *map(F.expr, diff_exprs))
    return F.when(F.isnotnull(before), changed_names).alias("changed_columns")
