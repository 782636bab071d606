"""Heuristic quality rules, kept as a ledger of measurements and failure bits.

Reading the texts is the expensive part, so it happens once: ``ledger`` evaluates every rule and
sets one bit per failure. Policies and ablations are then bit arithmetic on the ledger, which can be
stored and judged again when the policy changes. Only built-in functions are used, with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.blocks import text_or_empty
from tillbook.llm.words import WORD_PATTERN, word_array

# When each rule fails. Its bit is its place in this table, so new rules go at the end.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
}

_WINDOW_SIZE = 3
_POSITION_BITS = 32


def build_rule_mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects on any ``fatal`` rule, or on more than ``tolerated`` of the ``suspicious`` ones."""

    version: str
    fatal: tuple[str, ...]
    suspicious: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Whether a document with these failure bits stays."""
        suspicions = F.bit_count(failures.bitwiseAND(build_rule_mask(self.suspicious)))
        return (failures.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            suspicions <= self.tolerated
        )


MINIMAL = Policy("minimal-1", fatal=("too_short", "repetitive"))
STANDARD = Policy(
    "standard-1",
    fatal=(*MINIMAL.fatal, "symbols", "odd_word_length", "few_letters", "shouting"),
    suspicious=("repeated_lines", "trailing_off", "bullet_list"),
    tolerated=1,
)
STRICT = Policy("strict-1", fatal=(*STANDARD.fatal, *STANDARD.suspicious))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``, repeated or not: ``doc_id``, the measurements and the ``failures`` bits.

    Lines are split at line feeds and count only if they hold a word. ``n_dup_lines`` equal an
    earlier line, and ``n_repeat_words`` lie in a three-word window that the text has twice or more.
    A text without words measures 0 throughout and fails only ``too_short``.
    """
    return _evaluate_rules(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def apply_policy(entries: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the verdict ``kept`` to a ledger, with the version of the ``policy`` that gave it."""
    return entries.withColumns(
        {"kept": policy.keeps(F.col("failures")), "policy": F.lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, in one pass."""
    entries = _evaluate_rules(
        docs.select(F.struct("*").alias("document"), text_or_empty().alias("text"))
    )
    return entries.filter(policy.keeps(F.col("failures"))).select("document.*")


def compute_rule_ablations(
    entries: DataFrame, policies: Sequence[Policy] = (STANDARD,)
) -> DataFrame:
    """What each rule costs under each policy, from a ledger alone.

    Per ``policy`` and ``rule``: the documents that ``failed`` it, the documents and words that
    would be ``recovered`` without it, and ``always_with``, the bits that all who fail it share.
    """
    patterns = entries.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    bits = F.col("failures")
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            (bits.bitwiseAND(1 << bit) != 0).alias("fails"),
            (policy.keeps(bits.bitwiseAND(~(1 << bit))) & ~policy.keeps(bits)).alias(
                "decisive"
            ),
        )
        for policy in policies
        for bit, rule in enumerate(RULES)
    ]

    def total(condition: str, value: str) -> Column:
        return F.sum(F.when(F.col(condition), F.col(value)).otherwise(0))

    return (
        patterns.select("*", F.inline(F.array(*cases)))
        .groupBy("policy", "rule")
        .agg(
            total("fails", "documents").alias("failed"),
            total("decisive", "documents").alias("recovered"),
            total("decisive", "words").alias("recovered_words"),
            F.bit_and(F.when(F.col("fails"), bits)).alias("always_with"),
        )
    )


def _evaluate_rules(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by the measurements and the failure bits."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    split = _with_columns_evaluated_once(
        texts,
        words=word_array(text),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
    }
    measured = _with_columns_evaluated_once(
        split, **{name: count.cast("long") for name, count in counts.items()}
    )
    bits = [
        F.when(F.expr(test), 1 << bit).otherwise(0)
        for bit, test in enumerate(RULES.values())
    ]
    return measured.drop("text", "words", "lines").withColumn(
        "failures", sum(bits).cast("long")
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator, which the optimizer cannot copy into their uses."""
    fields = [value.alias(name) for name, value in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _words_in_repeated_windows(words: Column) -> Column:
    """Sorting hashes finds the few windows that may repeat; their words then settle it."""

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(_WINDOW_SIZE)]

    def hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), _POSITION_BITS) + start

    def words_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_SIZE)),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, more: total + more)

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_SIZE), hash_and_start
    )
    likely = _entries_with_duplicate_key(
        hashed, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    certain = _entries_with_duplicate_key(
        F.transform(likely, words_and_start), lambda entry: entry["words"]
    )
    count = _evaluate_once(F.sort_array(certain["start"]), covered)
    return F.when(F.size(words) > _WINDOW_SIZE, count).otherwise(0)


def _entries_with_duplicate_key(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose ``key``, the leading part of their sort order, occurs more than once."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(F.get(ordered, i - 1)))
            | (key(entry) == key(F.get(ordered, i + 1))),
        )

    return _evaluate_once(F.sort_array(entries), with_equal_neighbour)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once even if a lambda in ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]
