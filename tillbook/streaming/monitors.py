"""Streaming aggregations that publish updated metrics after every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.line import profit_margin
from tillbook.operators.summary import roll_up_levels, summarize
from tillbook.quality.checks import blank_conditions, is_out_of_range
from tillbook.reports import dashboard
from tillbook.streaming.job import AggregatingJob

# Loads run weekly, so an update delayed longer than this missed its scheduled load.
LATE_AFTER_DAYS = 7


class LiveDashboard(AggregatingJob):
    """Compute the four dashboard panels over streaming order lines, deduplicated by ``row_id``."""

    source = "order_lines"
    output_mode = "complete"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return summarize(stream_df.dropDuplicates(["row_id"]), *dashboard.panel_keys())

    def present(self, aggregated_df: DataFrame) -> DataFrame:
        panels_df = roll_up_levels(aggregated_df, dashboard.PANELS)
        metric_columns = (
            "lines",
            "revenue",
            "profit",
            "profit_margin_pct",
            "avg_ship_days",
        )
        return panels_df.select(*dashboard.panel_id_columns(), *metric_columns)

    def result(self) -> DataFrame:
        return self.published.last_batch()


class HourlyActivity(AggregatingJob):
    """Aggregate distinct updates by event-time hour and region. Late data revises its own hour."""

    source = "line_updates"
    output_mode = "update"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        # Truncating a TIMESTAMP_NTZ directly would convert it through the session time zone.
        midnight = F.col("changed_at").cast("date").cast("timestamp_ntz")
        hour_start = midnight + F.make_dt_interval(hours=F.hour("changed_at"))
        arrival_delay_days = F.datediff("load_date", F.col("changed_at").cast("date"))
        return (
            stream_df.dropDuplicates(["update_id"])
            .groupBy(hour_start.alias("hour_start"), "region")
            .agg(
                F.count("*").alias("updates"),
                F.count_if(arrival_delay_days > LATE_AFTER_DAYS).alias("late_updates"),
                F.sum("sales").alias("sales_touched"),
            )
        )

    def result(self) -> DataFrame:
        return self.published.newest_rows(["hour_start", "region"])


class QualityMonitor(AggregatingJob):
    """Run null and margin checks on updates per load date. Failures do not stop the stream."""

    source = "line_updates"
    output_mode = "complete"

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        blank_count_sql = " + ".join(
            f"int({cond})" for cond in blank_conditions(stream_df).values()
        )
        return (
            stream_df.groupBy("load_date")
            .agg(
                F.count("*").alias("rows_checked"),
                F.sum(F.expr(blank_count_sql)).alias("not_null"),
                F.count_if(is_out_of_range(profit_margin())).alias("margin_range"),
            )
            .unpivot(["load_date", "rows_checked"], None, "check_name", "violations")
            .select("load_date", "check_name", "rows_checked", "violations")
            .withColumn("passed", F.col("violations") == 0)
        )

    def result(self) -> DataFrame:
        return self.published.last_batch()
