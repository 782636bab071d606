"""Queries that run the text operators with production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` (doc_id, text, source and any extra columns) and, for
the two classifiers, ``labels.parquet`` (doc_id, quality, toxic). Models train on deterministic
folds of the document ids, and ``held_out`` flags the documents reserved for evaluation.
"""

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    exact_dedup,
    language_model,
    mixing,
    near_dedup,
    packing,
    pseudonyms,
    quality_rules,
    quality_votes,
    toxicity,
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_COPIES = 2
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
PSEUDONYM_KEY_SETTING = "spark.tillbook.pseudonyms.secret"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the word count with weights 5, 2, 1 and at most two copies per document."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_SCALE, MAX_COPIES)


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return packing.pack(docs, tokenizer_path, END_OF_DOCUMENT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return standard_mix(read_documents(spark, data_dir)).drop("content_hash")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and minimal and standard policy results."""
    metrics = quality_rules.apply_policy(
        quality_rules.compute_quality_metrics(read_documents(spark, data_dir))
    )
    results = metrics.withColumn(
        "base_failed", ~quality_rules.MINIMAL.keeps(F.col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document segment in the packed training sequences."""
    return standard_packing(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(3) == 1
    model = toxicity.fit(docs, _read_labels(spark, data_dir, "toxic").filter(~held_out))
    return _select_predictions(toxicity.score(docs, model), held_out, threshold=0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = quality_votes.fit(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(
        quality_votes.score(docs, model), held_out, threshold=0.3
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(10) == 0
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key configured in ``PSEUDONYM_KEY_SETTING``.

    If it is unset, the session gets a random key, so pseudonyms will not match across sessions.
    """
    if not spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        spark.conf.set(PSEUDONYM_KEY_SETTING, secrets.token_hex())
    key = spark.conf.get(PSEUDONYM_KEY_SETTING).encode()
    return pseudonyms.pseudonymise(read_documents(spark, data_dir), key)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.find_duplicate_groups(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return near_dedup.find_near_duplicate_groups(read_documents(spark, data_dir))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col(column).alias("label"))


def _select_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )
