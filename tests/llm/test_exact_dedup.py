"""Test that quotient filter counts are exact and only byte-identical texts are deduplicated."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, make_docs_df, make_edge_case_rows
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import exact_dedup, joins
from tillbook.llm.quotient_filter import QuotientFilter


@pytest.mark.parametrize("crowded", [0, 2**63, 2**64 - 200])
def test_merging_filters_of_different_sizes_is_lossless(crowded):
    rng = random.Random(crowded)
    pool = [rng.getrandbits(64) for _ in range(300)] + list(
        range(crowded, crowded + 200)
    )
    parts = [rng.choices(pool, k=size) for size in (0, 1, 7, 2000)] + [
        [pool[0]] * 70_000
    ]
    merged = QuotientFilter.merged(
        QuotientFilter.of(np.array(part, np.uint64)) for part in parts
    )
    fingerprints, counts = (column.tolist() for column in merged.items())
    expected = Counter(fingerprint for part in parts for fingerprint in part)
    assert list(zip(fingerprints, counts, strict=True)) == sorted(expected.items())


def test_groups_are_exact_with_hash_collisions_and_skew(contrary_spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FINGERPRINT_BITS", 8)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    texts = ["hot" if n % 3 == 0 else f"text {n}" for n in range(300)] + [
        "Hot",
        "hot ",
        "text 1",
    ]
    groups = exact_dedup.find_duplicate_groups(documents(contrary_spark, texts))
    max_ids = {text: n for n, text in enumerate(texts)}
    expected = [
        (n, max_ids[t], texts.count(t), max_ids[t] == n) for n, t in enumerate(texts)
    ]
    assert sorted(collect_tuples(groups.drop("text_sha256"))) == expected


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = make_docs_df(spark, make_edge_case_rows())
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduped_df),
        list({row[1] or "": row for row in collect_tuples(docs)}.values()),
    )
