"""Standard measures shared by all reports.

A summary contains its grouping keys and the columns below. The optimizer prunes any that a report
does not select, along with their input columns.

- Additive measures: ``lines``, ``loss_lines``, ``revenue``, ``profit``, ``units`` and the sums and
  counts used for the two averages. These can be rolled up to a coarser grain.
- Ratios of additive measures, rounded once: ``profit_margin_pct``, ``avg_discount_pct`` and
  ``avg_ship_days``. Averages are per line and unweighted.
- Optional exact distinct counts: ``orders`` and ``customers``. These are not additive across
  groups, because lines of the same order may differ on any attribute.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.exact import percent, divide_exact

# Per-line input expression for each additive measure. On empty input, counts are 0 and sums null.
COUNTS = {
    "lines": "1",
    "loss_lines": "int(profit < 0)",
    "discount_lines": "int(discount IS NOT NULL)",
    "ship_days_lines": "int(datediff(ship_date, order_date) IS NOT NULL)",
}
SUMS = {
    "revenue": "sales",
    "profit": "profit",
    "units": "quantity",
    "discount_sum": "discount",
    "ship_days_sum": "datediff(ship_date, order_date)",
}
DISTINCT_IDS = {"orders": "order_id", "customers": "customer_id"}

Key = Column | str
Levels = Mapping[str, Sequence[str]]


def summarize(lines: DataFrame, *keys: Key, distinct: Sequence[str] = ()) -> DataFrame:
    """Aggregate the measures by ``keys``, or into a single grand total row if there are none.

    Each distinct count is computed in a separate branch that shuffles only keys and ids. Using
    ``count_distinct`` alongside the sums would shuffle every partial sum once per id.
    """
    key_names = lines.select(*keys).columns
    inputs = _select_measure_inputs(lines, keys)
    for measure in distinct:
        ids = lines.select(*keys, F.col(DISTINCT_IDS[measure]).alias("id")).dropna(
            subset="id"
        )
        indicators = ids.distinct().select(*key_names, F.lit(1).alias(measure))
        inputs = inputs.unionByName(indicators, allowMissingColumns=True)
    return _with_ratios(_sum_measures(inputs, key_names, distinct))


def roll_up(summary: DataFrame, *keys: Key) -> DataFrame:
    """Roll up a summary to a coarser grain. Distinct counts are dropped."""
    return _with_ratios(_sum_measures(summary, keys))


def summarize_levels(
    lines: DataFrame,
    keys: Sequence[Key],
    levels: Levels,
    *,
    distinct: Sequence[str] = (),
    even_if_empty: str | None = None,
) -> DataFrame:
    """Aggregate the measures for several subsets of ``keys``, identified by a ``level`` column.

    ``levels`` maps each level's name to its keys; the other keys are null on its rows. The level
    named by ``even_if_empty`` produces a row even on empty input.

    Grouping sets would replicate every input line once per level. Pre-aggregating to the finest
    grain means that only the aggregated rows are replicated.
    """
    key_names = lines.select(*keys).columns
    partial_aggs = expand_levels(
        _sum_measures(_select_measure_inputs(lines, keys), key_names), levels
    )
    for measure in distinct:
        distinct_counts = _count_distinct_per_level(lines, keys, levels, measure)
        partial_aggs = partial_aggs.unionByName(
            distinct_counts, allowMissingColumns=True
        )
    if even_if_empty:
        placeholder = lines.sparkSession.range(0, 1, 1, 1).select(
            F.lit(even_if_empty).alias("level")
        )
        partial_aggs = partial_aggs.unionByName(placeholder, allowMissingColumns=True)
    return _with_ratios(_sum_measures(partial_aggs, ["level", *key_names], distinct))


def roll_up_levels(summary: DataFrame, levels: Levels) -> DataFrame:
    """Roll up a summary containing every level's keys to each level, like ``summarize_levels``."""
    return roll_up(expand_levels(summary, levels), "level", *_get_level_keys(levels))


def expand_levels(df: DataFrame, levels: Levels) -> DataFrame:
    """Replicate each row once per ``level``, setting keys that the level does not use to null."""

    def null_if_unused(key: str) -> Column:
        levels_with_key = [level for level, keys in levels.items() if key in keys]
        return F.expr(
            f"if(level IN ({_to_sql_string_list(levels_with_key)}), {key}, NULL)"
        )

    exploded = df.withColumn(
        "level", F.expr(f"explode(array({_to_sql_string_list(levels)}))")
    )
    return exploded.withColumns(
        {key: null_if_unused(key) for key in _get_level_keys(levels)}
    )


def _select_measure_inputs(lines: DataFrame, keys: Sequence[Key]) -> DataFrame:
    measure_cols = [
        F.expr(f"{expr} AS {name}") for name, expr in (COUNTS | SUMS).items()
    ]
    return lines.select(*keys, *measure_cols)


def _sum_measures(
    df: DataFrame, keys: Sequence[Key], distinct: Sequence[str] = ()
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*COUNTS, *distinct)
        ],
        *[F.expr(f"sum({name}) AS {name}") for name in SUMS],
    )


def _with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "profit_margin_pct": percent("profit", "revenue"),
            "avg_discount_pct": percent("discount_sum", "discount_lines"),
            "avg_ship_days": divide_exact("ship_days_sum", "ship_days_lines", 1),
        }
    )


def _to_sql_string_list(names: Iterable[str]) -> str:
    return ", ".join(f"'{name}'" for name in names)


def _get_level_keys(levels: Levels) -> list[str]:
    return list(dict.fromkeys(key for keys in levels.values() for key in keys))


def _count_distinct_per_level(
    lines: DataFrame, keys: Sequence[Key], levels: Levels, measure: str
) -> DataFrame:
    """Return partial counts in ``measure`` that sum to the distinct id count per level and group.

    An id's ``footprint`` is the set of finest-grain groups it occurs in. Its size is bounded by the
    report's row count, regardless of how many lines the id has. Ids with the same set contribute to
    the same counts, so each distinct set is expanded across the levels only once.
    """
    ids = lines.select(*keys, F.col(DISTINCT_IDS[measure]).alias("id")).dropna(
        subset="id"
    )
    group_set = F.sort_array(F.collect_set(F.struct(*_get_level_keys(levels))))
    group_set_counts = (
        ids.groupBy("id")
        .agg(group_set.alias("footprint"))
        .groupBy("footprint")
        .agg(F.count("*").alias(measure), F.min("id").alias("first_id"))
    )
    groups = group_set_counts.select("first_id", measure, F.inline("footprint"))
    return expand_levels(groups, levels).distinct().drop("first_id")
