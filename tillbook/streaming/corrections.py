"""Streaming jobs that upsert new and corrected order lines into a line table per micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DecimalType, LongType, TimestampNTZType

from tillbook.changes.line_table import LineTable
from tillbook.functions.exact import sum_or_zero
from tillbook.schema import ORDER_COLUMNS, ORDER_LINE_SCHEMA, TEXT, build_schema
from tillbook.sources.batch_log import BatchLog
from tillbook.sources.storage import save, staging_folder
from tillbook.sources.tables import create_local_dataframe
from tillbook.streaming.job import StreamJob

ORDER_TOTAL_SCHEMA = build_schema(
    order_id=TEXT,
    lines=LongType(),
    units=LongType(),
    revenue=DecimalType(28, 2),
    profit=DecimalType(28, 2),
    is_loss=BooleanType(),
    last_changed_at=TimestampNTZType(),
)


class UpsertLines(StreamJob):
    """Upsert updates into a line table. Replayed batches and stale updates are no-ops."""

    source = "line_updates"
    by_order = False

    def table(self, first_lines: DataFrame | None = None) -> LineTable:
        """Open the target table, creating it from ``first_lines`` (or empty) on first use."""
        if first_lines is None:
            first_lines = create_local_dataframe(self.spark, [], ORDER_LINE_SCHEMA)
        return LineTable.open_or_create(
            f"{self.home}/table", first_lines, self.by_order
        )

    def writer(self) -> DataStreamWriter:
        return self.arrivals().writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self.table().read().select(*ORDER_COLUMNS, "source_update_id")

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table().merge(updates_df, batch_id)


class OrderTotals(UpsertLines):
    """Maintain per-order totals as lines are inserted, updated or moved between orders."""

    by_order = True

    @property
    def published(self) -> BatchLog:
        """Log of the order totals changed by each batch. An emptied order has ``lines`` = 0."""
        return BatchLog(self.spark, f"{self.home}/published", ORDER_TOTAL_SCHEMA)

    def result(self) -> DataFrame:
        return self.published.newest_rows(["order_id"]).filter(F.col("lines") > 0)

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        table = self.table()
        applied_df = table.merge(updates_df, batch_id, remember=["order_id"]).applied
        affected_order_id = F.explode(F.array("order_id", "previous.order_id")).alias(
            "order_id"
        )
        affected_orders_df = applied_df.select(affected_order_id).dropna().distinct()
        with staging_folder(self.spark, "changed-orders") as staging_dir:
            orders_df = save(affected_orders_df, staging_dir)
            self.published.append(
                batch_id, _recompute_order_totals(orders_df, table.of_orders(orders_df))
            )


def _recompute_order_totals(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Recompute totals in full, since max ``changed_at`` cannot be adjusted for a removed line."""
    return (
        lines_df.unionByName(orders_df, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.count("row_id").alias("lines"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("sales").alias("revenue"),
            sum_or_zero("profit").alias("profit"),
            (sum_or_zero("profit") < 0).alias("is_loss"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
