"""Tests for quality rules, policies and ablations, using synthetic texts that each fail one rule."""

import re

import pytest

from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    records,
)
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import quality_rules
from tillbook.llm.quality_rules import (
    MINIMAL,
    STANDARD,
    STRICT,
    compute_quality_metrics,
    build_rule_mask,
)

CLEAN_TEXT = generate_text(7, 120)
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(7, 49),
    "repetitive": " ".join(["buy it now"] * 30),
    "symbols": CLEAN_TEXT.replace("ba ", "ba## "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "-and-so-on-and-on "),
    "few_letters": f"{CLEAN_TEXT}\n{' '.join(map(str, range(1000, 1060)))}",
    "shouting": CLEAN_TEXT.upper(),
    "repeated_lines": CLEAN_TEXT.replace("\n", "\nshare\n"),
    "trailing_off": CLEAN_TEXT.replace("\n", "...\n"),
    "bullet_list": "- " + CLEAN_TEXT.replace("\n", "\n- "),
}
TEXT_FAILING_TWO_SUSPICIOUS_RULES = FAILING_TEXT_BY_RULE["bullet_list"].replace(
    "\n", "…\n"
)


@pytest.fixture(scope="module")
def entries(spark):
    table = compute_quality_metrics(
        documents(
            spark,
            [
                *FAILING_TEXT_BY_RULE.values(),
                TEXT_FAILING_TWO_SUSPICIOUS_RULES,
                CLEAN_TEXT,
            ],
        )
    ).toArrow()
    return spark.createDataFrame(table)


def test_each_rule_sets_its_own_bit(entries):
    expected = [build_rule_mask([rule]) for rule in FAILING_TEXT_BY_RULE] + [
        build_rule_mask(["trailing_off", "bullet_list"]),
        0,
    ]
    assert sorted(collect_tuples(entries.select("doc_id", "failures"))) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("policy", "kept"),
    [(MINIMAL, range(2, 11)), (STANDARD, [6, 7, 8, 10]), (STRICT, [10])],
)
def test_policies_apply_to_stored_metrics_without_source_text(entries, policy, kept):
    accepted_rows = records(quality_rules.apply_policy(entries, policy).where("kept"))
    assert sorted(row["doc_id"] for row in accepted_rows) == list(kept)
    assert {row["policy"] for row in accepted_rows} == {policy.version}


def test_ablation_recovers_documents_rejected_only_by_ablated_rule(entries):
    ablations_df = quality_rules.compute_rule_ablations(entries, [STANDARD, STRICT])
    actual = {row[:2]: row[2:] for row in collect_tuples(ablations_df)}
    assert actual["standard-1", "too_short"] == (
        1,
        1,
        49,
        build_rule_mask(["too_short"]),
    )
    assert actual["standard-1", "repeated_lines"] == (
        1,
        0,
        0,
        build_rule_mask(["repeated_lines"]),
    )
    assert actual["standard-1", "trailing_off"] == (
        2,
        1,
        130,
        build_rule_mask(["trailing_off"]),
    )
    assert actual["strict-1", "trailing_off"] == (
        2,
        1,
        120,
        build_rule_mask(["trailing_off"]),
    )


def test_words_in_overlapping_repeated_ngrams_are_counted_once(spark):
    expected = {
        None: 0,
        "a a a": 0,
        "a a a a": 4,
        "a b c x a b c": 6,
        "a b c d y z a b c d": 8,
        "ab c d a bc d": 0,
        "a b c A b c": 0,
    }
    metrics_by_id = index_by_doc_id(
        compute_quality_metrics(documents(spark, list(expected)))
    )
    assert [
        metrics_by_id[doc_id]["n_repeat_words"] for doc_id in sorted(metrics_by_id)
    ] == list(expected.values())
    assert metrics_by_id[0]["failures"] == build_rule_mask(["too_short"])


def test_filter_returns_full_rows_without_shuffle_or_python_udfs(spark, capsys):
    docs_df = make_docs_df(spark, make_edge_case_rows())
    filtered_df = quality_rules.filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(collect_tuples(filtered_df), collect_tuples(docs_df)[14:])
    filtered_df.explain()
    assert not re.search("Exchange|Python|Pandas|Arrow", capsys.readouterr().out)
