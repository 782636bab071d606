"""Customer value metrics: RFM scores and revenue concentration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.exact import percent, sum_or_zero
from tillbook.operators.ordered import range_partition, with_window_columns
from tillbook.operators.quantiles import discrete_percentile, ranked_histogram
from tillbook.sources.storage import materialize


def value_scores(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each customer with orders from 1 to 5 on recency, frequency and revenue.

    A score is 1 plus the number of quintile thresholds that the value strictly exceeds, so equal
    values get equal scores. Only twelve thresholds are needed, which avoids a global sort of the
    customers.
    """
    by_customer = lines.dropna(subset=["customer_id", "order_date"]).groupBy(
        "customer_id"
    )
    totals = by_customer.agg(
        F.unix_date(F.max("order_date")).alias("last_day"),
        F.count_distinct("order_id").alias("orders"),
        sum_or_zero("sales").alias("revenue"),
        sum_or_zero("profit").alias("profit"),
    )
    customers = materialize(totals, "customers")
    values = customers.unpivot(
        [], ["last_day", "orders", "revenue"], "measure", "value"
    )
    quintiles = (
        ranked_histogram(values, ["measure"])
        .groupBy("measure")
        .agg(*map(discrete_percentile, (20, 40, 60, 80)))
    )
    thresholds = {measure: cut_points for measure, *cut_points in quintiles.collect()}

    def score(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > threshold).cast("int")
                for threshold in thresholds.get(measure, [])
            ),
            F.lit(1),
        )

    latest_order_day = customers.agg(F.max("last_day")).scalar()
    return customers.join(accounts, "customer_id", "left").select(
        "customer_id",
        "segment",
        (latest_order_day - F.col("last_day")).alias("recency_days"),
        "orders",
        "revenue",
        "profit",
        score("last_day").alias("recency_score"),
        score("orders").alias("frequency_score"),
        score("revenue").alias("revenue_score"),
    )


def revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank customers by descending revenue and compute their cumulative revenue share."""
    customers = (
        lines.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(sum_or_zero("sales").alias("revenue"))
    )
    return with_window_columns(
        range_partition(customers, [], [F.desc("revenue"), "customer_id"]),
        running={"position": F.lit(1), "cumulative_revenue": "revenue"},
        total={"all_revenue": "revenue"},
    ).select(
        "customer_id",
        "revenue",
        "position",
        "cumulative_revenue",
        percent("cumulative_revenue", "all_revenue").alias("cumulative_share_pct"),
    )
