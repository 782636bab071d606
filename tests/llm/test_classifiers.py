"""Test the toxicity and quality classifiers on held-out data, edge cases and against brute force.

The insults in the small examples are made-up words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    assign_fold,
    make_labels_df,
    make_edge_case_rows,
    generate_text,
    records,
    read_parquet_rows,
)
from tests.support import collect_tuples
from tillbook.llm import quality_votes, queries, toxicity
from tillbook.llm.training import sample_labelled_documents
from tillbook.llm.words import split_words

# Label -> (query, number of folds, held-out fold, decision threshold).
TASKS = {
    "toxic": (queries.toxicity_scores, 3, 1, 0.7),
    "quality": (queries.quality_scores, 5, 0, 0.3),
}


def collect_scores(scores_df):
    return [row["score"] for _, row in sorted(index_by_doc_id(scores_df).items())]


@pytest.mark.parametrize("label", TASKS)
def test_held_out_recall_is_high_for_both_classes(spark, medium_dir, label):
    query, num_folds, held_out_fold, threshold = TASKS[label]
    actual = index_by_doc_id(query(spark, medium_dir))
    assert actual.keys() == {doc["doc_id"] for doc in read_parquet_rows(medium_dir)}
    for doc_id, row in actual.items():
        assert row["held_out"] == (assign_fold(doc_id, num_folds) == held_out_fold)
        assert row["predicted"] == (row["score"] >= threshold)
    held_out = [
        row
        for row in read_parquet_rows(medium_dir, "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    for value in (0, 1):
        ids = [row["doc_id"] for row in held_out if row[label] == value]
        correct = [actual[doc_id]["predicted"] == value for doc_id in ids]
        assert np.mean(correct) >= (0.99 if len(correct) > len(held_out) / 2 else 0.9)


@pytest.mark.parametrize("label", TASKS)
def test_scores_edge_case_rows_without_label_leakage(
    spark, odd_corpus, tmp_path, label
):
    query, num_folds, held_out_fold, _ = TASKS[label]
    actual = records(query(spark, odd_corpus))
    assert len(actual) == len(make_edge_case_rows())
    assert all(0 <= row["score"] <= 1 for row in actual)

    labels = read_parquet_rows(odd_corpus, "labels")
    for row in labels:
        if assign_fold(row["doc_id"], num_folds) == held_out_fold:
            row[label] = int(not row[label])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{odd_corpus}/documents.parquet")
    flipped = index_by_doc_id(query(spark, str(tmp_path)))
    expected = [flipped[row["doc_id"]]["score"] for row in actual]
    assert [row["score"] for row in actual] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("classifier", [toxicity, quality_votes])
@pytest.mark.parametrize(
    ("labels", "lowest", "highest"), [([], 0.5, 0.5), ([1] * 8, 0.85, 1)]
)
def test_handles_empty_or_single_class_labels(
    spark, classifier, labels, lowest, highest
):
    docs = documents(spark, [*(generate_text(n, 40) for n in range(9)), None])
    scores = collect_scores(
        classifier.score(docs, classifier.fit(docs, make_labels_df(spark, labels)))
    )
    assert lowest <= min(scores) <= max(scores) <= highest


def test_training_sample_respects_limits_and_deduplicates(spark):
    docs = documents(
        spark, ["copy"] * 20 + [f"text {n:05}" for n in range(20)] + ["x" * 500]
    )
    labels = make_labels_df(spark, [1] * 38 + [None, 7, 0, 0])
    assert (
        sample_labelled_documents(
            docs, labels, max_documents=100, max_bytes=999
        ).count()
        == 20
    )
    assert (
        0
        < sample_labelled_documents(
            docs, labels, max_documents=5, max_bytes=999
        ).count()
        <= 5
    )
    assert (
        45
        < sum(
            len(text)
            for _, text in collect_tuples(
                sample_labelled_documents(docs, labels, 100, 55)
            )
        )
        <= 55
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    """Fit a model whose toxic texts contain the stem "grunk" and the bigram "soggy turnip"."""
    toxic = [
        f"{generate_text(n, 30)} grunk{n} soggy turnip {generate_text(-n, 30)}"
        for n in range(1, 31)
    ]
    non_toxic = [
        f"{generate_text(n, 30)} turnip soggy {generate_text(-n, 30)}"
        for n in range(100, 300)
    ]
    labels = make_labels_df(spark, [1] * len(toxic) + [0] * len(non_toxic))
    return toxicity.fit(documents(spark, toxic + non_toxic), labels)


def test_toxicity_generalizes_from_stems_and_depends_on_word_order(spark, insult_model):
    suffixes = ["", "GRUNKISH!!", "soggy turnip", "turnip soggy"]
    docs = documents(
        spark, [f"{generate_text(999, 20)} {suffix}" for suffix in suffixes]
    )
    is_toxic = [
        score > 0.7 for score in collect_scores(toxicity.score(docs, insult_model))
    ]
    assert is_toxic == [False, True, True, False]


@pytest.mark.parametrize("before", ["soggy", "ba", "unheard"])
def test_class_models_reserve_probability_mass_for_oov_words(insult_model, before):
    vocabulary = {
        *generate_text(0, 200_000).split(),
        "soggy",
        "turnip",
        *(f"grunk{n}" for n in range(1, 31)),
    }
    bigrams = split_words(pa.array([f"{before} {word}" for word in vocabulary]))
    totals = insult_model.word_chances(bigrams)[1::2].sum(axis=0)
    assert ((totals > 0.7) & (totals < 1)).all()


def test_calibration_is_robust_to_label_noise(insult_model):
    ratios = np.concatenate(
        [np.linspace(-0.03, -0.005, 300), np.linspace(0.02, 0.2, 30)]
    )
    labels = (ratios > 0).astype(int)
    noisy_labels = labels.copy()
    noisy_labels[[0, 50, 100, 150, -1]] ^= 1
    clean, noisy = (
        toxicity.calibrate_model(insult_model, ratios, targets)
        for targets in (labels, noisy_labels)
    )
    assert noisy.coefficients == pytest.approx(clean.coefficients, rel=0.1)


def test_blockwise_knn_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(quality_votes, "_COSINES_PER_BLOCK", 100)
    texts = [
        generate_text(n, 30).upper() if n % 4 == 0 else generate_text(n, 30)
        for n in range(60)
    ]
    docs = documents(spark, texts)
    model = quality_votes.fit(
        docs, make_labels_df(spark, [n % 3 % 2 for n in range(40)]), dimensions=8
    )
    vectors = quality_votes.embed(pa.array(texts), model.projection)
    expected = []
    for cosines in vectors @ model.vectors.T:
        nearest = np.argsort(cosines)[-5:]
        expected.append(
            np.average(model.labels[nearest], weights=cosines[nearest] ** 2)
        )
    actual = collect_scores(quality_votes.score(docs, model, neighbours=5, sharpness=2))
    assert actual == pytest.approx(expected, abs=1e-5)


def test_knn_includes_all_tied_neighbours(spark):
    docs = documents(spark, ["a b c d", "d c b a", "b a d c", "OTHER!"])
    model = quality_votes.fit(docs, make_labels_df(spark, [1, 0, 0, 1]))
    actual = collect_scores(quality_votes.score(docs, model, neighbours=1))
    assert actual == pytest.approx([1 / 3] * 3 + [1], abs=1e-5)
