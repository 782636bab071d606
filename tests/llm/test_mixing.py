"""Test source mixing against reference targets that redistribute the excess of capped sources."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_rows,
    records,
    read_parquet_rows,
    split_into_words,
)
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import joins, mixing, queries


def compute_reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        shares = {
            s: remaining * weights[s] / uncapped_weight
            for s in sources
            if s not in capped
        }
        newly_capped = {s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]}
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("data", ["small_dir", "odd_corpus"])
def test_each_source_is_within_one_document_of_target(request, contrary_spark, data):
    data_dir = request.getfixturevalue(data)
    doc_sizes = [
        (row["doc_id"], row["source"], len(split_into_words(row["text"])))
        for row in read_parquet_rows(data_dir)
    ]
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    plan = records(queries.source_mix(contrary_spark, data_dir))
    assert_same_rows(
        [(row["doc_id"], row["source"], row["size"]) for row in plan], doc_sizes
    )

    for source, target in compute_reference_targets(source_sizes).items():
        source_rows = [row for row in plan if row["source"] == source]
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["source_size"] for row in source_rows} == {source_sizes[source]}
        tolerance = max(
            n * size for (_, s, size), n in Counter(doc_sizes).items() if s == source
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= tolerance
        for row in source_rows:
            expected = target / source_sizes[source] if row["size"] else 0
            assert abs(row["copies"] - expected) < 1
            assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]


def test_skewed_source_plan_is_independent_of_partitioning(
    spark, contrary_spark, monkeypatch
):
    rows = [(n, "a b c", "hot" if n % 4 else f"cold {n % 3}") for n in range(400)]
    weight_rows = [("hot", 1.0), ("cold 0", 1.0), ("cold 1", 0.0)]

    def collect_copy_counts(session):
        weights = session.createDataFrame(weight_rows, "source string, weight double")
        plan = mixing.plan_mix(
            make_docs_df(session, rows), weights, scale=0.5, max_copies=3
        )
        return sorted(collect_tuples(plan.select("source", "doc_id", "copies")))

    baseline = collect_copy_counts(spark)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert collect_copy_counts(contrary_spark) == baseline
    totals = defaultdict(int)
    for source, _, count in baseline:
        totals[source] += count
    assert totals == {"hot": 100, "cold 0": 100, "cold 1": 0, "cold 2": 0}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_short_documents_offset_long_document_rounding(
    contrary_spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    sources = [None, *"abcdefg"]
    rows = [
        (100 * index + n, "word " * (2 if n else 100), source)
        for index, source in enumerate(sources)
        for n in range(76)
    ]
    docs = make_docs_df(contrary_spark, rows)
    plan = records(
        mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1]), scale=1.5)
    )
    assert {row["copies"] for row in plan if row["size"] == 100} == {1, 2}
    assert {row["copies"] for row in plan} == {1, 2}
    for source in sources:
        assert (
            abs(sum(row["taken"] for row in plan if row["source"] == source) - 375) <= 2
        )


def test_mix_replicates_rows_according_to_plan(spark):
    docs = make_docs_df(spark, make_edge_case_rows())
    plan = queries.standard_mix(docs)
    expected_counts = Counter()
    for row in records(plan):
        expected_counts[row["doc_id"]] += row["copies"]
    mixed_df = mixing.mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert set(collect_tuples(mixed_df)) <= set(collect_tuples(docs))
    assert Counter(row[0] for row in collect_tuples(mixed_df)) == expected_counts
