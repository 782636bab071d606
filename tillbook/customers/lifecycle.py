"""Customer lifecycle analysis: cohort retention, segment history and account linking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.exact import percent, sum_or_zero
from tillbook.functions.line import month_start
from tillbook.operators.components import connected_components
from tillbook.operators.groups import with_group_aggregates
from tillbook.operators.ordered import range_partition, with_window_columns
from tillbook.sources.storage import materialize


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    # Aggregate to one row per customer and month, so the month count bounds the window sizes.
    activity = (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start())
        .agg(F.sum("sales").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_age = (
        F.months_between("month_start", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.groupBy("cohort_month", cohort_age)
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_customers", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_customers",
            "active_customers",
            percent("active_customers", "cohort_customers").alias("retention_pct"),
            "revenue",
        )
    )


def segment_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version each time a customer's segment changes.

    A walk-in account may hold a large share of all lines, so range partitioning handles the skew.
    """
    valid_lines = lines.dropna(subset=["customer_id", "segment", "order_date"])
    partitioned = range_partition(
        valid_lines.select("customer_id", "order_date", "row_id", "segment", "sales"),
        ["customer_id"],
        ["order_date", "row_id"],
    )
    with_next = with_window_columns(
        partitioned, following={"next_segment": "segment", "next_date": "order_date"}
    )
    change_date = F.when(F.col("next_segment") != F.col("segment"), F.col("next_date"))
    is_run_end = change_date.isNotNull().cast("int")
    version = (F.col("runs_ended") - is_run_end + 1).alias("version")
    return (
        with_window_columns(with_next, running={"runs_ended": is_run_end})
        .groupBy("customer_id", version, "segment")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.max(change_date).alias("valid_to"),
            F.count("*").alias("lines"),
            F.sum("sales").alias("revenue"),
        )
    )


def link_accounts(lines: DataFrame) -> DataFrame:
    """Resolve each customer id to a ``buyer_id``, the lowest id among its linked accounts.

    Two ids are linked if they share a name and postal code, ignoring case and extra spaces in the
    name. Links are transitive. Each id is connected only to the lowest id with the same match key,
    so a hot key produces one edge per id instead of one per pair.
    """
    normalized_name = F.regexp_replace(
        F.trim(F.lower("customer_name")), " +", " "
    ).alias("name")
    by_identity = lines.dropna(subset="customer_id").groupBy(
        "customer_id", normalized_name, "postal_code"
    )
    identities = materialize(
        by_identity.agg(F.sum("sales").alias("revenue")), "sightings"
    )

    matchable = identities.filter((F.col("name") != "") & (F.col("postal_code") != ""))
    edges = with_group_aggregates(
        matchable,
        ["name", "postal_code"],
        ["customer_id"],
        lowest_id=(F.min, "customer_id"),
    )
    components = connected_components(edges.select("customer_id", "lowest_id"))
    accounts = (
        identities.groupBy("customer_id")
        .agg(sum_or_zero("revenue").alias("revenue"))
        .join(components, F.col("customer_id") == F.col("node"), "left")
        .withColumn("buyer_id", F.coalesce("root", "customer_id"))
    )
    return with_group_aggregates(
        accounts,
        ["buyer_id"],
        ["customer_id"],
        accounts=(F.sum, F.lit(1)),
        buyer_revenue=(F.sum, "revenue"),
    ).select("customer_id", "buyer_id", "accounts", "buyer_revenue")
