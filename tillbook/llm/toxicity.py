"""Toxicity scoring with two class-conditional Kneser-Ney models that share backoff counts.

Both are bigram models that back off to unigrams and then to progressively shorter stems. As in
standard Kneser-Ney, each lower level uses continuation counts: the number of distinct entries in
the level above that back off to it.

If estimated independently, the models would differ mostly through sampling noise and the languages
and topics that happen to be labelled toxic. Counts are therefore pooled, discounted, and then split
between the classes. An entry uses its own class proportions only when the evidence is significant,
and otherwise inherits those of its backoff parent. A rare insult thus inherits from its stem, and
neutral words are equally likely under both models.

Logistic calibration converts a text's mean log-likelihood ratio per word into a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.blocks import split_into_blocks, map_texts, select_texts
from tillbook.llm.training import sample_labelled_documents
from tillbook.llm.words import (
    Words,
    hash_strings,
    combine_hashes,
    splitmix64,
    split_words,
)
from tillbook.sources.storage import materialize

STEM_LENGTHS = (5, 4, 3)
DISCOUNT = 0.75
# An entry is toxic if its odds exceed TOXIC_PRIOR_ODDS times the base odds, with at least
# EVIDENCE_THRESHOLD_NATS of evidence.
TOXIC_PRIOR_ODDS = 4
EVIDENCE_THRESHOLD_NATS = 5
LABEL_NOISE = 0.01

_NEWTON_STEPS = 200
_RIDGE = 0.05
_BRANCHING = 32.0
_START_TOKEN = " "
_CLASS_COUNT_COLUMNS = ("ordinary", "toxic")


class HashLookupTable(NamedTuple):
    """Numeric rows keyed by sorted hashes, with a trailing row of zeros for missing keys."""

    hashes: np.ndarray
    rows: np.ndarray
    totals: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if the hash is not found."""
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return self.rows.take(
            np.where(self.hashes[indices] == hashes, indices, -1), axis=0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Discounted per-class counts for bigrams (``pairs``) and for words and stems (``levels``).

    ``histories`` holds the bigram totals and the backoff mass for each context word.
    """

    pairs: HashLookupTable
    histories: HashLookupTable
    levels: list[HashLookupTable]
    scale: float = 1.0
    coefficients: tuple[float, float] = (0.0, 0.0)

    def word_chances(self, words: Words) -> np.ndarray:
        """Return P(word | previous word) for each word under the non-toxic and toxic models."""
        stems = [
            pc.utf8_slice_codeunits(words.vocabulary, 0, length)
            for length in STEM_LENGTHS
        ]
        keys = [hash_strings(strings) for strings in (words.vocabulary, *stems)]
        probs = _BRANCHING ** (1 - STEM_LENGTHS[-1])
        for level, hashes in zip(reversed(self.levels), reversed(keys), strict=True):
            backoff_mass = DISCOUNT * len(level.rows)
            counts = level.find(splitmix64(hashes)) + backoff_mass * probs / _BRANCHING
            probs = counts / (level.totals + backoff_mass)

        vocab_hashes = np.append(keys[0], hash_strings(pa.array([_START_TOKEN])))
        prev_codes = words.previous(words.codes, len(vocab_hashes) - 1)
        history = self.histories.find(splitmix64(vocab_hashes)).take(prev_codes, axis=0)
        totals = history[:, :2]
        backoff_mass = history[:, 2:].clip(min=DISCOUNT)
        counts = self.pairs.find(
            combine_hashes([vocab_hashes[prev_codes], vocab_hashes[words.codes]])
        )
        return (counts + backoff_mass * probs.take(words.codes, axis=0)) / (
            totals + backoff_mass
        )

    def score_texts(self, texts: pa.Array) -> dict:
        """Return each text's mean ``log_ratio`` per word and its calibrated ``score``."""
        words = _normalize_words(texts)
        nontoxic_probs, toxic_probs = self.word_chances(words).T
        log_ratios = words.sums(
            np.log(toxic_probs / nontoxic_probs)
        ) / words.lengths().clip(min=1)
        return {
            "score": _sigmoid(
                _calibration_features(log_ratios, self.scale) @ self.coefficients
            ),
            "log_ratio": log_ratios,
        }


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Fit a model on a sample from ``sample_labelled_documents``, where label 1 means toxic.

    ``max_bytes`` bounds the model size. If the sample has only one class, all texts get the same
    score, close to that label. If it is empty, all texts score 0.5.
    """
    sample = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    doc_bigrams = sample.mapInArrow(
        _extract_distinct_bigrams, "before string, word string, observed int"
    )
    agg_exprs = (F.count("*").alias("count"), F.avg("observed").alias("observed"))
    bigrams = materialize(
        doc_bigrams.groupBy("before", "word").agg(*agg_exprs), "word-pairs"
    )
    base_rate = bigrams.agg(
        (F.zeroifnull(F.sum("observed")) + 1) / (F.count("*") + 2)
    ).first()[0]

    level_counts = [materialize(bigrams.groupBy("word").agg(*agg_exprs), "words")]
    for length in STEM_LENGTHS:
        level_counts.append(
            level_counts[-1].groupBy(_stem(length).alias("word")).agg(*agg_exprs)
        )
    levels = [
        _split_counts_by_class(
            level_counts.pop().withColumn("inherited", F.lit(base_rate)), base_rate
        )
    ]
    for length in reversed(STEM_LENGTHS):
        levels.insert(
            0,
            _split_counts_by_class(
                _join_parent_shares(level_counts.pop(), _stem(length), levels[0]),
                base_rate,
            ),
        )

    # Bigrams seen in only one document are fully discounted and contribute only to backoff counts.
    repeated = _split_counts_by_class(
        _join_parent_shares(bigrams.filter("count > 1"), F.col("word"), levels[0]),
        base_rate,
    )
    singletons = bigrams.filter("count = 1").select(
        "before", F.lit(0.0), F.lit(0.0), F.lit(1.0)
    )
    histories = (
        repeated.select(
            "before", *_CLASS_COUNT_COLUMNS, F.lit(DISCOUNT).alias("reserve")
        )
        .union(singletons)
        .groupBy("before")
        .sum()
    )
    model = ToxicityModel(
        _collect_lookup_table(
            repeated.select("before", "word", *_CLASS_COUNT_COLUMNS), keys=2
        ),
        _collect_lookup_table(histories, keys=1),
        [
            _collect_lookup_table(level.select("word", *_CLASS_COUNT_COLUMNS), keys=1)
            for level in levels
        ],
    )
    scored = _score_documents(sample, model).select("log_ratio", "label").toArrow()
    return calibrate_model(
        model, scored["log_ratio"].to_numpy(), scored["label"].to_numpy()
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the raw ``log_ratio`` for each input row.

    Case and punctuation are ignored. A text with no words has a log ratio of 0.
    """
    return _score_documents(select_texts(docs), model)


def _score_documents(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    return map_texts(texts, model.score_texts, "score double, log_ratio double")


def _normalize_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    encoded = normalized.cast(pa.string()).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.codes], words.bounds
    )


def _extract_distinct_bigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct bigrams, so one repetitive text cannot inflate the counts."""
    for block in split_into_blocks(batches):
        words = _normalize_words(block["text"])
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([_START_TOKEN])])
        prev_codes = words.previous(words.codes, len(words.vocabulary))
        bigrams = pa.table(
            {"text": words.owners(), "before": prev_codes, "word": words.codes}
        )
        distinct_bigrams = bigrams.group_by(
            bigrams.column_names, use_threads=False
        ).aggregate([])
        for batch in distinct_bigrams.to_batches():
            decoded = {
                name: vocabulary.take(batch[name]) for name in ("before", "word")
            }
            yield pa.record_batch(
                {**decoded, "observed": block["label"].take(batch["text"])}
            )


def _stem(length: int) -> Column:
    return F.substring("word", 1, length)


def _join_parent_shares(
    entries: DataFrame, parent_key: Column, backoff_level: DataFrame
) -> DataFrame:
    shares = backoff_level.select(
        F.col("word").alias("parent"), F.col("share").alias("inherited")
    )
    return entries.withColumn("parent", parent_key).join(shares, "parent")


def _split_counts_by_class(entries: DataFrame, base_rate: float) -> DataFrame:
    """Estimate each entry's toxic ``share`` and split its discounted count between the classes."""
    count = F.col("count")
    observed = F.col("observed")
    inherited = F.col("inherited")

    def differs_significantly_from(share: Column) -> Column:
        class_probs = ((observed, share), (1 - observed, 1 - share))
        kl_divergence = sum(
            F.when(p > 0, p * F.log(p / q)).otherwise(0) for p, q in class_probs
        )
        return count * kl_divergence >= EVIDENCE_THRESHOLD_NATS

    threshold = F.lit(
        TOXIC_PRIOR_ODDS * base_rate / (TOXIC_PRIOR_ODDS * base_rate + 1 - base_rate)
    )
    smoothed_share = (count * observed + base_rate) / (count + 1)
    share = (
        F.when(
            (observed > threshold) & differs_significantly_from(threshold),
            smoothed_share,
        )
        .when((observed < inherited) & differs_significantly_from(inherited), base_rate)
        .otherwise(inherited)
    )
    class_counts = entries.withColumn("share", share).withColumns(
        {
            "ordinary": (count - DISCOUNT) * ((1 - F.col("share")) / (1 - base_rate)),
            "toxic": (count - DISCOUNT) * (F.col("share") / base_rate),
        }
    )
    return materialize(
        class_counts.drop("count", "observed", "inherited", "parent"), "class-counts"
    )


def _collect_lookup_table(entries: DataFrame, keys: int) -> HashLookupTable:
    """Collect ``entries`` into a lookup table keyed by the first ``keys`` string columns.

    The remaining columns are numeric values. The training sample bounds the collected size.
    """
    columns = [column.combine_chunks() for column in entries.toArrow().columns]
    hashes = combine_hashes(map(hash_strings, columns[:keys]))
    order = np.argsort(hashes)
    rows = np.stack([column.to_numpy()[order] for column in columns[keys:]], axis=1)
    return HashLookupTable(
        np.pad(hashes[order], (0, 1)), np.pad(rows, [(0, 1), (0, 0)]), rows.sum(axis=0)
    )


def calibrate_model(
    model: ToxicityModel, log_ratios: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Return ``model`` with a logistic calibration fitted to ``log_ratios`` and ``labels``.

    A fraction ``LABEL_NOISE`` of the labels is assumed to be wrong. Each Newton step targets the
    posterior probability that a text is toxic, given its label and the current fit, so a few
    harmless texts mislabelled as toxic do not flatten the curve. The ridge penalty allows
    convergence when the classes are separable.
    """
    scale = (
        float(np.median(np.abs(log_ratios[log_ratios != 0])))
        if log_ratios.any()
        else 1.0
    )
    features = _calibration_features(log_ratios, scale)
    label_evidence = np.where(labels == 1, 1, -1) * np.log(
        (1 - LABEL_NOISE) / LABEL_NOISE
    )
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        log_odds = features @ coefficients
        fitted = _sigmoid(log_odds)
        targets = _sigmoid(log_odds + label_evidence)
        hessian = features.T * (fitted * (1 - fitted)) @ features + _RIDGE * np.eye(2)
        gradient = features.T @ (targets - fitted) - _RIDGE * coefficients
        coefficients += np.linalg.solve(hessian, gradient)
    return replace(model, scale=scale, coefficients=tuple(coefficients))


def _calibration_features(log_ratios: np.ndarray, scale: float) -> np.ndarray:
    """Build the design matrix, damping ratios far beyond ``scale`` to limit outlier leverage."""
    return np.stack([np.ones(len(log_ratios)), np.arcsinh(log_ratios / scale)], axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
