"""Profile the value distributions of order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.exact import divide_exact, ratio, sum_or_zero
from tillbook.functions.line import profit_margin, ship_days
from tillbook.operators.groups import null_safe_join
from tillbook.operators.quantiles import interpolated_percentile, ranked_histogram
from tillbook.operators.selection import select_percentiles
from tillbook.schema import CATEGORY_KEYS, quoted
from tillbook.sources.storage import materialize

QUARTILES = {"q1": 25, "median": 50, "q3": 75}
SAMPLE_COLUMNS = (
    "order_id",
    "category",
    "sales",
    "profit",
    "profit_margin",
    "order_to_ship_days",
    "order_year",
    "order_quarter",
)

# The relative rank error of an approximate quartile is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def _measures() -> dict[str, Column]:
    return {
        "sales": F.col("sales"),
        "profit": F.col("profit"),
        "discount": F.col("discount"),
        "profit_margin": profit_margin(),
        "order_to_ship_days": ship_days(),
    }


def _encode_decimal(group: int, name: str) -> Column:
    """Encode a value as a long-backed decimal for fast aggregation, or a wide one on overflow."""
    narrow = f"try_cast({name} AS decimal(18,4))"
    wide = f"if({narrow} IS NULL, cast({name} AS decimal(23,4)), NULL)"
    return F.expr(
        f"struct({group} AS `group`, {narrow} AS narrow, {wide} AS wide) AS {name}"
    )


def summary_statistics(lines: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, range and exact quartiles per measure.

    Statistics for all five measures come from one histogram, so the input is scanned once. Results
    are rounded half to even at 3 decimal places.
    """
    measures = _measures()
    histogram_df = materialize(
        lines.select(*[value.alias(name) for name, value in measures.items()])
        .select(*[_encode_decimal(group, name) for group, name in enumerate(measures)])
        .unpivot([], None, "name", "cell")
        .select("cell.*")
        .groupBy("group", "narrow", "wide")
        .agg(F.expr("count_if(isnotnull(narrow) OR isnotnull(wide)) AS frequency"))
        .filter("frequency > 0")
        .select("group", F.coalesce("wide", "narrow").alias("value"), "frequency"),
        "histogram",
    )
    quartiles = select_percentiles(histogram_df, list(QUARTILES.values()))

    def build_quartile_sql(pct: int) -> str:
        values = [quartiles.get((group, pct), "NULL") for group in range(len(measures))]
        literals = ", ".join(f"cast({value} AS decimal(25,6))" for value in values)
        return f"array({literals})[`group`]"

    # Center values on the median to avoid precision loss in the sum of squares.
    count = "sum(frequency)"
    deviation = f"double(value - {build_quartile_sql(50)})"
    mean_correction = f"pow(sum({deviation} * frequency), 2) / {count}"
    sum_of_squares = f"sum(pow({deviation}, 2) * frequency) - {mean_correction}"
    unrounded_stats = {
        "std": F.sqrt(ratio(sum_of_squares, f"{count} - 1")).cast("decimal(32,12)"),
        "min_value": F.min("value"),
        **{name: F.expr(build_quartile_sql(pct)) for name, pct in QUARTILES.items()},
        "max_value": F.max("value"),
    }
    all_groups_df = lines.sparkSession.range(0, len(measures), 1, 1).selectExpr(
        "int(id) AS `group`"
    )
    return (
        histogram_df.unionByName(all_groups_df, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            F.get(F.lit(list(measures)), "group").alias("measure"),
            sum_or_zero("frequency").alias("value_count"),
            divide_exact("sum(value * frequency)", count, 3, half_even=True).alias(
                "mean"
            ),
            *[F.bround(stat, 3).alias(name) for name, stat in unrounded_stats.items()],
        )
        .drop("group")
    )


def filled_rows(table: DataFrame) -> DataFrame:
    """Count the non-null and null rows in each column, keyed by its 1-based ``position``."""
    counts_df = table.agg(
        F.count("*").alias("rows"),
        F.array(*[F.count(quoted(name)) for name in table.columns]).alias("filled"),
    )
    return counts_df.select("rows", F.posexplode("filled")).selectExpr(
        "pos + 1 AS position", "col AS filled_rows", "rows - col AS null_rows"
    )


def approximate_statistics(lines: DataFrame) -> DataFrame:
    """Compute count, range and approximate quartiles per measure without shuffling the values."""
    measures = _measures()
    measures_df = lines.select(
        *[value.cast("double").alias(name) for name, value in measures.items()]
    )

    def build_stats(name: str) -> Column:
        quartiles = F.percentile_approx(
            name, [pct / 100 for pct in QUARTILES.values()], _ACCURACY
        )
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            *[
                quartiles[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ],
            F.max(name).alias("max_value"),
        )

    return measures_df.agg(F.array(*map(build_stats, measures)).alias("all")).select(
        F.inline("all")
    )


def find_skewed_keys(
    lines: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id", "postal_code"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find keys that occur in at least ``min_share`` of all lines and so skew joins and windows.

    Counts come from a fixed-size frequent-items sketch and are approximate. The reporting threshold
    is therefore 90% of ``min_share``, so that no key reaching ``min_share`` is missed.
    """
    threshold = 0.9 * min_share
    max_items_tracked = round(50 / min_share)
    # At most 1/threshold values can qualify, and null may occupy one more slot.
    top_k = F.expr(
        f"approx_top_k(value, {int(1 / threshold) + 2}, {max_items_tracked})"
    )
    return (
        lines.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.count("*").alias("total_lines"))
        .select(
            "column_name", F.inline("top").alias("value", "approx_lines"), "total_lines"
        )
        .filter(
            F.isnotnull("value")
            & (F.col("approx_lines") >= F.col("total_lines") * threshold)
        )
    )


def find_margin_outliers(lines: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find lines with a margin over ``iqr_multiplier`` IQRs outside their sub-category's Q1-Q3."""
    margins_df = lines.filter(F.isnotnull("profit") & (F.col("sales") != 0)).select(
        "row_id", *CATEGORY_KEYS, profit_margin().alias("value")
    )
    quartiles_df = (
        ranked_histogram(margins_df.distinct(), CATEGORY_KEYS)
        .groupBy(*CATEGORY_KEYS)
        .agg(
            interpolated_percentile(25).alias("q1"),
            interpolated_percentile(75).alias("q3"),
        )
    )
    margin = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    tolerance = (q3 - q1) * iqr_multiplier
    side = F.when(margin < q1 - tolerance, "low").when(margin > q3 + tolerance, "high")
    return (
        null_safe_join(
            margins_df, materialize(quartiles_df, "quartiles"), CATEGORY_KEYS, "inner"
        )
        .withColumn("side", side)
        .dropna(subset="side")
        .withColumnRenamed("value", "profit_margin")
        .distinct()
    )


def sample_rows(cleaned_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Preview the main columns of the ``num_rows`` lines with the lowest row IDs."""
    sample_df = cleaned_df.orderBy(F.asc_nulls_last("row_id"), *SAMPLE_COLUMNS).limit(
        num_rows
    )
    return sample_df.select(*SAMPLE_COLUMNS)
