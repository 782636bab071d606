"""Predict shipping lead time as the median of similar historical order lines.

The median minimises absolute error and is robust to the few lines that are delayed for months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.line import ship_days
from tillbook.operators.groups import null_safe_join
from tillbook.operators.quantiles import discrete_percentile
from tillbook.operators.summary import expand_levels

KEYS = ("ship_mode", "region")
# Grouping levels from most to least specific, and the minimum sample size for each level's median.
LEVELS = {"route": KEYS, "mode": ("ship_mode",), "overall": ()}
MIN_LINES_BY_LEVEL = {"route": 30, "mode": 5, "overall": 1}


def observed_lead_time() -> Column:
    """Return days from order to shipment; null if unshipped or shipped before the order date."""
    return F.when(ship_days() >= 0, ship_days()).alias("actual_days")


def train(lines: DataFrame) -> DataFrame:
    """Build a lookup table of median ``days`` for each group that meets the minimum sample size."""
    histogram = lines.groupBy(*KEYS, observed_lead_time().alias("value")).count()
    min_lines = F.map_from_arrays(
        F.lit(list(MIN_LINES_BY_LEVEL)), F.lit(list(MIN_LINES_BY_LEVEL.values()))
    )
    # Window partitions stay small: each group has one row per distinct lead time in whole days.
    group_window = Window.partitionBy("level", *KEYS)
    return (
        expand_levels(histogram.dropna(subset="value"), LEVELS)
        .groupBy("level", *KEYS, "value")
        .agg(F.sum("count").alias("count"))
        .withColumn("at_most", F.sum("count").over(group_window.orderBy("value")))
        .withColumn("group_size", F.sum("count").over(group_window))
        .filter(F.col("group_size") >= min_lines[F.col("level")])
        .groupBy("level", *KEYS)
        .agg(discrete_percentile(50).alias("days"))
    )


def score(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_days`` from the most specific matching level, or 0 if no level matches."""
    scored = lines
    for level, keys in LEVELS.items():
        medians = model.filter(F.col("level") == level).select(
            *keys, F.col("days").alias(level)
        )
        if keys:
            scored = null_safe_join(scored, medians, keys, "left")
        else:
            scored = scored.withColumn(level, medians.scalar())
    predicted = F.coalesce(*LEVELS, F.lit(0)).cast("double")
    return scored.select(*lines.columns, predicted.alias("predicted_days"))


def evaluate(scored: DataFrame, training: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a training-mean baseline."""
    with_baseline = scored.withColumn(
        "baseline", training.agg(F.avg(observed_lead_time())).scalar()
    )
    errors = with_baseline.agg(
        F.avg(F.abs(F.col("predicted_days") - observed_lead_time())).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("baseline") - observed_lead_time())).alias("baseline_error"),
    )
    return errors.first().asDict()
