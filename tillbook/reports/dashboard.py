"""Datasets for the web dashboard: four KPI cards and three charts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.line import month_key, month_name, month_start
from tillbook.operators.summary import summarize, summarize_levels
from tillbook.reports.standard import most_profitable_first, totals

PANELS = {
    "kpi": [],
    "month": ["month_start"],
    "sub_category": ["sub_category"],
    "segment": ["segment"],
}


def panel_keys() -> list[Column | str]:
    """Return the grouping keys of the base grain from which all four panels are rolled up."""
    return [month_start(), "sub_category", "segment"]


def panel_id_columns() -> list[Column]:
    """Return the two columns that identify a row in a summary over ``PANELS``."""
    item = F.coalesce(month_key("month_start"), "sub_category", "segment")
    return [F.col("level").alias("panel"), item.alias("item")]


def kpis(lines: DataFrame) -> DataFrame:
    """Return the four KPIs and their labels. Zero and null display as 0 with no decimals."""
    kpis_df = summarize(lines).select(*totals(), "profit_margin_pct", "avg_ship_days")
    return kpis_df.select(
        "*",
        _label("total_revenue", "#,##0.00", prefix="$"),
        _label("total_profit", "#,##0.00", prefix="$"),
        _label("profit_margin_pct", "0.00", suffix="%"),
        _label("avg_ship_days", "0.0"),
    )


def _label(
    column_name: str, pattern: str, prefix: str = "", suffix: str = ""
) -> Column:
    formatted = F.call_function("format_number", F.col(column_name), F.lit(pattern))
    display_value = F.when(F.col(column_name) != 0, formatted).otherwise("0")
    return F.concat(F.lit(prefix), display_value, F.lit(suffix)).alias(
        f"{column_name}_label"
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Return revenue per month for the line chart, in chronological order."""
    return (
        summarize(lines, month_start())
        .select(
            month_key("month_start").alias("month_key"),
            month_name("month_start").alias("display_month"),
            F.col("revenue").alias("monthly_revenue"),
        )
        .orderBy("month_key")
    )


def subcategory_profit(lines: DataFrame) -> DataFrame:
    """Return profit per sub-category name (across categories) for the bar chart, highest first."""
    return (
        summarize(lines, "sub_category")
        .select("sub_category", F.col("profit").alias("total_profit"))
        .orderBy(most_profitable_first(["sub_category"]))
    )


def segment_revenue(lines: DataFrame) -> DataFrame:
    """Return revenue per segment for the donut chart, highest first."""
    return (
        summarize(lines, "segment")
        .select("segment", F.col("revenue").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "segment")
    )


def build_all_panels(lines: DataFrame) -> DataFrame:
    """Build all four panels in a single scan, numbering the rows within each panel."""
    panels_df = summarize_levels(lines, panel_keys(), PANELS, even_if_empty="kpi")
    panel = F.col("panel")
    sort_metric = F.when(panel == "sub_category", F.col("profit")).when(
        panel == "segment", F.col("revenue")
    )
    panel_window = Window.partitionBy(panel).orderBy(sort_metric.desc(), "item")
    return panels_df.select("*", *panel_id_columns()).select(
        "panel",
        "item",
        month_name("month_start").alias("label"),
        F.row_number().over(panel_window).alias("position"),
        "revenue",
        "profit",
        F.when(panel == "kpi", F.col("profit_margin_pct")).alias("profit_margin_pct"),
        F.when(panel == "kpi", F.col("avg_ship_days")).alias("avg_ship_days"),
    )
