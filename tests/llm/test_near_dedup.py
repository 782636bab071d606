"""Test near-duplicate components against a brute-force pairwise comparison of shingle sets.

The near duplicates are synthetic.
"""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    split_into_words,
)
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import joins, near_dedup, queries
from tillbook.llm.blocks import from_binary
from tillbook.llm.odd_sketches import Similarity, sketch_distances


def extract_shingles(text):
    words = split_into_words(text, lower=True)
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} - {()}


def brute_force_duplicate_groups(docs):
    shingles = {doc_id: set(map(hash, extract_shingles(text))) for doc_id, text in docs}
    component = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(
        [n for n in shingles if shingles[n] and n is not None], 2
    ):
        min_size, max_size = sorted([len(shingles[left]), len(shingles[right])])
        if 4 * min_size >= 3 * max_size and 7 * len(
            shingles[left] & shingles[right]
        ) >= 3 * (min_size + max_size):
            min_root, max_root = sorted([component[left], component[right]])
            component = {
                n: min_root if root == max_root else root
                for n, root in component.items()
            }
    return [(n, len(shingles[n]), component[n], component[n] == n) for n, _ in docs]


def make_numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


@pytest.mark.parametrize("data", ["small_dir", "odd_corpus"])
def test_groups_match_brute_force(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = brute_force_duplicate_groups(
        [(doc["doc_id"], doc["text"]) for doc in read_parquet_rows(data_dir)]
    )
    assert_same_rows(collect_tuples(queries.near_duplicates(spark, data_dir)), expected)


def test_handles_skewed_buckets_transitive_matches_and_threshold_boundary(
    contrary_spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_DOCUMENTS", 8)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(9)
    original = split_into_words(generate_text(9, 150))
    variants = [
        " ".join(f"edit{n}" if rng.random() < 0.025 else word for word in original)
        for n in range(200)
    ]
    chain = [make_numbered_words(10 * n, 10 * n + 100) for n in range(12)]
    at_threshold = [
        make_numbered_words(1000, 1104),
        make_numbered_words(1000, 1079).upper(),
    ]
    below_threshold = [make_numbered_words(2000, 2104), make_numbered_words(2000, 2078)]
    shared_prefix = [
        f"{make_numbered_words(3000, 3070)} {generate_text(n, 20)}" for n in range(60)
    ]
    texts = variants + chain + at_threshold + below_threshold + shared_prefix
    rng.shuffle(texts)

    expected = brute_force_duplicate_groups(list(enumerate(texts)))
    assert 70 < sum(is_canonical for *_, is_canonical in expected) < 200
    actual_df = near_dedup.find_near_duplicate_groups(documents(contrary_spark, texts))
    assert_same_rows(collect_tuples(actual_df), expected)


@pytest.mark.parametrize("jaccard", [0.4, 0.75, 0.9, 0.98])
def test_sketch_distances_estimate_jaccard_similarity(jaccard):
    similarity = Similarity()
    starts = range(0, 100_000, 1000)
    texts = [
        make_numbered_words(n, n + 4 + size)
        for n in starts
        for size in (200, round(200 * jaccard))
    ]
    sketches = from_binary(similarity.signatures(pa.array(texts))["sketch"], np.uint64)
    matrix = sketches.reshape(len(texts), -1).T
    distances = np.array(
        [sketch_distances(matrix, n, [n + 1])[0] for n in range(0, len(texts), 2)]
    )
    scale = similarity.sketch_bits / (4 * similarity.samples)
    estimates = 1 + scale * np.log1p(-2.0 * distances / similarity.sketch_bits)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.015)
    assert estimates.std() < 0.07 * (1 - jaccard) ** 0.5
    assert ((distances <= similarity.max_sketch_distance()) == (jaccard >= 0.75)).all()


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_docs_df(spark, make_edge_case_rows())
    canonical_ids = {
        n
        for n, *_, is_canonical in brute_force_duplicate_groups(
            [row[:2] for row in make_edge_case_rows()]
        )
        if is_canonical
    }
    deduped_df = near_dedup.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduped_df),
        [row for row in set(collect_tuples(docs)) if row[0] in canonical_ids],
    )
