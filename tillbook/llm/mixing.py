"""Mix sources to target weights using systematic sampling.

A document's expected number of copies is its source's sampling rate: target size over source size.
The cumulative sum of these expectations, shifted by one random offset per source, gives each
document an interval, and the document is emitted once per integer in that interval. Its copy count
is therefore the rate rounded down or up. Documents are sorted by size, which keeps each source's
sampled word count within one document of its target.

A single very long document can still dominate a source. Documents of at most average size, which
sort last, therefore have their rate adjusted to offset the rounding error of the longer ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.hashing import KeyedRandom
from tillbook.llm.blocks import text_or_empty
from tillbook.llm.joins import broadcast_if_small, is_broadcastable, with_lookup
from tillbook.llm.words import word_array
from tillbook.operators.groups import null_safe_join
from tillbook.operators.ordered import (
    range_partition,
    with_row_number,
    with_window_columns,
)
from tillbook.sources.storage import materialize

# Decimal sums are exact, so interval boundaries do not depend on partitioning.
_EXACT_DECIMAL_TYPE = "decimal(18,12)"
_DOCUMENT_KEYS = ("doc_id", "content_hash")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "place", [F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", F.get(F.lit([*map(float, cycle)]), cycle_index).alias("weight")
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, scale: float, max_copies: float
) -> DataFrame:
    """Add ``target``, each source's weighted share of ``scale`` times the total ``source_size``.

    Each source is capped at ``max_copies`` times its size, and the excess is redistributed by
    weight (water-filling). Sources saturate in order of capacity per weight, so the final words per
    weight is the maximum over all sources, each assuming that the preceding ones are saturated.
    """
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = null_safe_join(
        source_sizes, source_weights, ["source"], "left"
    ).withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "capacity": F.col("source_size") * float(max_copies),
        }
    )
    sources = materialize(weighted, "sources")
    budget = scale * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    running_totals = with_window_columns(
        range_partition(
            sources.filter("weight > 0"), [], [F.expr("capacity / weight"), "source"]
        ),
        running={"full": "capacity", "spent": "weight"},
        total={"all_weight": "weight"},
    )
    remaining_words = budget - (F.col("full") - F.col("capacity"))
    remaining_weight = F.col("all_weight") - F.col("spent") + F.col("weight")
    words_per_weight = running_totals.agg(
        F.zeroifnull(F.max(remaining_words / remaining_weight))
    ).first()[0]
    target = F.least("capacity", F.col("weight") * words_per_weight)
    return sources.select(*source_sizes.columns, target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample, deterministically for a given ``seed``.

    Returns one row per row of ``docs``: ``doc_id``, its ``size`` in words, ``source_size``, the
    source's ``target``, ``taken`` (sampled words), ``copies``, ``source`` and ``content_hash``.

    A null source is treated like any other. Sources without a positive weight and documents without
    words get zero copies. Duplicate rows (same id, source and text) all count toward the source
    size and get the same number of copies.
    """
    doc_sizes = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        _content_hash(),
        F.size(word_array(text_or_empty())).cast("long").alias("size"),
    )
    distinct_docs = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows")), "sizes"
    )
    word_count = F.col("size") * F.col("rows")
    source_sizes = distinct_docs.groupBy("source").agg(
        F.sum(word_count).alias("source_size"),
        (F.sum(word_count) / F.count("*")).alias("mean_size"),
    )
    targets = compute_source_targets(source_sizes, weights, scale, max_copies)

    rate = (
        F.when(word_count > 0, F.col("target") / F.col("source_size"))
        .otherwise(0)
        .cast(_EXACT_DECIMAL_TYPE)
    )
    with_target = with_lookup(
        distinct_docs, targets, ["source"], "doc_id", is_broadcastable(targets)
    )
    is_long = word_count > F.col("mean_size")
    with_rate = with_target.withColumns(
        {"words": word_count, "rate": rate, "is_long": is_long}
    )
    sort_keys = [F.desc("words"), F.xxhash64("doc_id", F.lit(seed)), *_DOCUMENT_KEYS]
    sorted_docs = range_partition(with_rate.drop("mean_size"), ["source"], sort_keys)
    sampled = _with_copies(_with_expected_copies(sorted_docs, seed), "expected", seed)
    return _replicate_rows(sampled, F.col("rows")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "source",
        "content_hash",
    )


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` as many times as ``plan_mix`` specified. Copies keep their id."""
    copy_counts = materialize(
        plan.filter("copies > 0").select(*_DOCUMENT_KEYS, "copies").distinct(), "mix"
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), "doc_id", _content_hash())
    sampled = null_safe_join(
        keyed_docs, broadcast_if_small(copy_counts), _DOCUMENT_KEYS, "inner"
    )
    return _replicate_rows(sampled, F.col("copies")).select("document.*")


def _with_expected_copies(sorted_docs: DataFrame, seed: int) -> DataFrame:
    """Add the ``expected`` number of copies, clamped between the floor and ceiling of ``rate``."""
    long_docs = _with_copies(sorted_docs.filter("is_long"), "rate", seed)
    residual_rate_sql = (
        "try_divide(max(target) - sum(copies * words), max(source_size) - sum(words))"
    )
    residual_rates = materialize(
        long_docs.groupBy("source").agg(F.expr(residual_rate_sql).alias("rate_left")),
        "rates",
    )
    adjusted_rate = F.expr(
        "least(greatest(coalesce(rate_left, rate), floor(rate)), ceil(rate))"
    )
    expected = F.when(F.col("is_long"), F.col("rate")).otherwise(
        adjusted_rate.cast(_EXACT_DECIMAL_TYPE)
    )
    with_rates = with_lookup(
        sorted_docs,
        residual_rates,
        ["source"],
        "doc_id",
        is_broadcastable(residual_rates),
    )
    return with_rates.withColumn("expected", expected)


def _with_copies(sorted_docs: DataFrame, expected_col: str, seed: int) -> DataFrame:
    """Add ``copies``, the number of integers in each row's interval of width ``expected_col``."""
    running_totals = with_window_columns(sorted_docs, running={"reached": expected_col})
    interval_end = F.col("reached") + KeyedRandom(seed, "source").uniform(
        "offset"
    ).cast(_EXACT_DECIMAL_TYPE)
    copies = F.floor(interval_end) - F.floor(interval_end - F.col(expected_col))
    return running_totals.withColumn("copies", copies.cast("long"))


def _content_hash() -> Column:
    return F.xxhash64("source", F.isnull("source"), text_or_empty()).alias(
        "content_hash"
    )


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), n_copies))).drop(
        "_copy"
    )
