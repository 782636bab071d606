"""Test language model scores against a pure-Python modified Kneser-Ney reference model."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    assign_fold,
    generate_text,
    records,
    read_parquet_rows,
    split_into_words,
)
from tillbook.errors import UnsafeOutputError
from tillbook.llm import count_tables, language_model, queries

END = None


def tokenize(text):
    return [*split_into_words(text, lower=True), END]


def extract_trigrams(text):
    padded = [END, END, *tokenize(text)]
    return zip(padded, padded[1:], padded[2:], strict=False)


class ReferenceModel:
    def __init__(self, texts):
        self.counts = {
            3: Counter(ngram for text in texts for ngram in extract_trigrams(text))
        }
        for order in (2, 1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
        self.discounts = {
            order: self.estimate(ngrams) for order, ngrams in self.counts.items()
        }
        self.totals = Counter()
        self.freed = defaultdict(float)
        for order, ngrams in self.counts.items():
            for ngram, count in ngrams.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[order][min(count, 3)]

    @staticmethod
    def estimate(ngrams):
        n = Counter(ngrams.values())
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.chance(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        history = ngram[:-1]
        if not self.totals[history]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[history] * lower_order_prob
        ) / self.totals[history]

    def score(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in extract_trigrams(text))


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(n, 100, vocabulary=60) for n in range(5)])
    outcomes = [word for (word,) in model.counts[1]] + ["unknown"]
    for history in [(END, END), ("ba", "de"), ("unknown", "ba"), ("ba", "unknown")]:
        assert sum(
            model.chance((*history, word)) for word in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize("data", ["tiny_dir", "odd_corpus"])
def test_sharded_scores_match_reference_model(request, spark, monkeypatch, data):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 60_000)
    data_dir = request.getfixturevalue(data)
    docs = read_parquet_rows(data_dir)
    train_texts = [
        d["text"]
        for d in docs
        if d["doc_id"] is not None and assign_fold(d["doc_id"], 10)
    ]
    reference = ReferenceModel(train_texts)
    token_counts = Counter(t for text in train_texts for t in tokenize(text))
    texts = {doc["doc_id"]: doc["text"] for doc in docs}

    actual = records(queries.language_model_scores(spark, data_dir))
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc["doc_id"] for doc in docs
    )
    for row in actual:
        tokens, total = tokenize(texts[row["doc_id"]]), token_counts.total() + 0.1 * (
            len(token_counts) + 1
        )
        expected_counts = (
            len(tokens),
            sum(token in token_counts for token in tokens),
            token_counts.total(),
        )
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == expected_counts
        unigram_score = sum(
            math.log10((token_counts[token] + 0.1) / total) for token in tokens
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-9)
        assert row["score"] == pytest.approx(
            reference.score(texts[row["doc_id"]]), rel=1e-9
        )


def test_outperforms_unigram_baseline_on_held_out_texts(spark, small_dir):
    held_out = records(
        queries.language_model_scores(spark, small_dir).filter("held_out")
    )
    assert {assign_fold(row["doc_id"], 10) for row in held_out} == {0}
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0


def test_saved_model_can_be_loaded_and_distributed_to_executors(
    spark, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "my model")
    texts = ["a b c", "a b d", "c b a", "new"]
    language_model.train(documents(spark, texts[:2]), model_dir)
    with pytest.raises(UnsafeOutputError):
        language_model.train(documents(spark, texts), model_dir)

    monkeypatch.setattr(count_tables.CountTables, "_is_mounted", lambda _: False)
    actual = index_by_doc_id(
        language_model.score(
            documents(spark, texts), language_model.load(spark, model_dir)
        )
    )
    expected = [ReferenceModel(texts[:2]).score(text) for text in texts]
    assert [actual[n]["score"] for n in range(4)] == pytest.approx(expected)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = language_model.train(documents(spark, []))
    (row,) = records(language_model.score(documents(spark, ["a b"]), model))
    assert (row["n_tokens"], row["n_known"], row["score"], row["perplexity"]) == (
        3,
        0,
        0,
        1,
    )
