"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) for perplexity scoring.

Spark counts every n-gram in the training texts, without pruning or sampling. The counts are stored
as sorted hash arrays that workers memory-map, so scoring needs no shuffle and no single process
holds the whole model. A text is tokenized into ASCII-lowercased words followed by one end token,
which also pads the history before the first word.

Count tables:

- ``vocabulary``: count and id per token. Frequent tokens get small ids, which compress well.
- ``triples``: count per trigram.
- ``pairs``: continuation count (number of distinct preceding words) and raw count per bigram.
- ``words``: continuation count per word, and the ``_successor_counts`` of the bigrams it starts.
- ``histories``: per bigram history, the ``_successor_counts`` of its repeated trigrams. Most
  trigrams are singletons, which are derived from the bigram count instead of being shuffled again.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import UnsafeOutputError
from tillbook.llm.blocks import split_into_blocks, map_texts, select_texts
from tillbook.llm.count_tables import (
    RUN_COLUMNS,
    CountTables,
    sum_by_key,
    sum_stream_by_key,
    decode_runs,
)
from tillbook.llm.words import (
    Words,
    hash_strings,
    combine_hashes,
    splitmix64,
    split_words,
)
from tillbook.sources import storage

TEXT_BYTES_PER_SHARD = 8 << 20
UNIGRAM_PSEUDOCOUNT = 0.1

_END_TOKEN = "\n"
_TABLE_WIDTHS = {"vocabulary": 2, "words": 5, "pairs": 2, "triples": 1, "histories": 4}
_NGRAM_ORDERS = ("words", "pairs", "triples")
_METADATA_FILE = "model.json"
# Fallback discounts for counts of 0, 1, 2 and 3+, used when there are too few n-grams to estimate.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class TrigramModel:
    """Storage location and summary statistics of a trained model.

    ``tallies`` holds, per order, the total count and the number of n-grams with a count of 1, 2,
    3, 4 and 5+. Orders below the highest use continuation counts.
    """

    folder: str
    edition: str
    shards: int
    tokens: int
    distinct_tokens: int
    tallies: list[list[int]]

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+ at the given n-gram ``order``."""
        n = self.tallies[order - 1]
        if all(n[1:5]):
            y = n[1] / (n[1] + 2 * n[2])
            estimated = [
                count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
            ]
            if min(estimated) > 0:
                return np.array([0.0, *estimated])
        return np.array(_DEFAULT_DISCOUNTS)


def train(docs: DataFrame, folder: str | None = None) -> TrigramModel:
    """Train on all texts in ``docs``, including duplicates, and save the model to a new ``folder``.

    Without a folder, the model is temporary and lasts until the application ends. Workers write
    with pyarrow, so the folder must be mounted on all of them or be on HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    if folder is not None and storage.exists(spark, folder):
        raise UnsafeOutputError(f"{folder} exists; a model needs a new folder")
    folder = storage.qualify_path(
        spark, folder or storage.scratch_folder(spark, "trigrams")
    )
    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 1))).first()[0]
    tables = CountTables(
        folder, uuid.uuid4().hex, 1 + total_bytes // TEXT_BYTES_PER_SHARD, _TABLE_WIDTHS
    )
    for name in _TABLE_WIDTHS:
        storage.make_folder(spark, tables.location(name))

    def apply_per_shard(
        runs: DataFrame, store_fn: Callable[[CountTables, pa.Table], pa.Table]
    ) -> DataFrame:
        grouped = runs.repartition(tables.shards, "name", "shard").groupBy(
            "name", "shard"
        )
        return grouped.applyInArrow(lambda group: store_fn(tables, group), RUN_COLUMNS)

    def write_and_publish(pending_writes: DataFrame, *table_names: str) -> None:
        pending_writes.write.format("noop").mode("overwrite").save()
        tables.publish(spark, table_names)

    vocabulary_runs = texts.mapInArrow(partial(_count_vocabulary, tables), RUN_COLUMNS)
    write_and_publish(apply_per_shard(vocabulary_runs, _store_vocabulary), "vocabulary")
    trigram_runs = texts.mapInArrow(partial(_count_trigrams, tables), RUN_COLUMNS)
    write_and_publish(
        apply_per_shard(apply_per_shard(trigram_runs, _store_trigrams), _store_sums),
        *_NGRAM_ORDERS,
        "histories",
    )

    vocabulary_stats, *ngram_stats = _compute_count_stats(spark, tables)
    n_tokens = vocabulary_stats[0]
    vocabulary_size = sum(vocabulary_stats[1:])
    model = TrigramModel(
        folder, tables.edition, tables.shards, n_tokens, vocabulary_size, ngram_stats
    )
    storage.mark(spark, folder, _METADATA_FILE, asdict(model))
    return model


def load(spark: SparkSession, folder: str) -> TrigramModel:
    """Load the model that ``train`` saved to ``folder``."""
    metadata = storage.read_marker(spark, folder, _METADATA_FILE)
    return TrigramModel(**metadata | {"folder": storage.qualify_path(spark, folder)})


def score(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (log10 probability) and ``perplexity`` for each row of ``docs``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``, a baseline
    score from an additively smoothed unigram model. An empty text consists of just the end token.
    Out-of-vocabulary words share one unknown token, so a model trained on no data scores every text 0.
    """
    tables = CountTables(model.folder, model.edition, model.shards, _TABLE_WIDTHS)
    tables.publish(docs.sparkSession, _TABLE_WIDTHS)
    scored = map_texts(
        select_texts(docs),
        partial(_score_block, model, tables),
        "n_tokens long, n_known long, unigram_score double, score double",
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts)).ending_with(_END_TOKEN)


def _build_trigram_ids(tokens: Words, ids: np.ndarray) -> list[np.ndarray]:
    """Return the ids at positions (i-1, i, i-2) for each token i, so its bigram is the key prefix."""
    ids = ids.astype(np.uint64)
    current = ids[tokens.codes]
    prev = tokens.previous(current, ids[-1])
    return [prev, current, tokens.previous(prev, ids[-1])]


def _stack_columns(*columns: np.ndarray | int) -> np.ndarray:
    return np.stack(
        np.broadcast_arrays(*columns), axis=1, dtype=np.uint64, casting="unsafe"
    )


def _successor_counts(counts: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's contribution to its history: its count and indicators for 1, 2 and 3+."""
    return [counts, counts == 1, counts == 2, counts > 2]


def _count_vocabulary(
    tables: CountTables, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    token_blocks = (_tokenize(block["text"]) for block in split_into_blocks(batches))
    partial_counts = (
        _stack_columns(hash_strings(tokens.vocabulary), np.bincount(tokens.codes))
        for tokens in token_blocks
    )
    for rows in sum_stream_by_key(partial_counts):
        yield tables.runs("vocabulary", rows, rows[:, 0])


def _store_vocabulary(tables: CountTables, runs: pa.Table) -> pa.Table:
    shard = runs["shard"][0].as_py()
    hashes, counts = sum_by_key(decode_runs(runs)).T
    order = np.lexsort((hashes, counts))[::-1]
    ids = shard + tables.shards * np.arange(1, len(order) + 1)
    tables.write("vocabulary", shard, hashes[order], _stack_columns(counts[order], ids))
    return runs.slice(0, 0)


def _count_trigrams(tables: CountTables, batches: Iterable) -> Iterator[pa.RecordBatch]:
    def build_trigram_rows(tokens: Words) -> np.ndarray:
        _, ids = tables.lookup("vocabulary", hash_strings(tokens.vocabulary)).T
        return _stack_columns(*_build_trigram_ids(tokens, ids), 1)

    partial_counts = (
        build_trigram_rows(_tokenize(block["text"]))
        for block in split_into_blocks(batches)
    )
    for rows in sum_stream_by_key(partial_counts, keys=3):
        yield tables.runs("triples", rows, combine_hashes(rows[:, :2].T))


def _store_trigrams(tables: CountTables, runs: pa.Table) -> pa.Table:
    """Write a shard's trigram and bigram counts, and return its partial history and word counts.

    Trigrams are sharded by their last two words, so bigram counts are also complete within a shard.
    """
    shard = runs["shard"][0].as_py()
    prev, current, prev2, counts = sum_by_key(decode_runs(runs), keys=3).T
    tables.write(
        "triples", shard, combine_hashes([prev, current, prev2]), _stack_columns(counts)
    )
    is_repeated = counts > 1
    history_stats = sum_by_key(
        _stack_columns(
            combine_hashes([prev2[is_repeated], prev[is_repeated]]),
            *_successor_counts(counts[is_repeated]),
        )
    )

    prev, current, continuation_counts, counts = sum_by_key(
        _stack_columns(prev, current, 1, counts), keys=2
    ).T
    tables.write(
        "pairs",
        shard,
        combine_hashes([prev, current]),
        _stack_columns(continuation_counts, counts),
    )
    word_continuations = _stack_columns(
        *np.unique(current, return_counts=True), 0, 0, 0, 0
    )
    word_stats = sum_by_key(
        np.concatenate(
            [
                word_continuations,
                _stack_columns(prev, 0, *_successor_counts(continuation_counts)),
            ]
        )
    )
    return pa.Table.from_batches(
        [
            tables.runs("histories", history_stats, history_stats[:, 0]),
            tables.runs("words", word_stats, word_stats[:, 0]),
        ]
    )


def _store_sums(tables: CountTables, runs: pa.Table) -> pa.Table:
    name = runs["name"][0].as_py()
    shard = runs["shard"][0].as_py()
    rows = sum_by_key(decode_runs(runs))
    tables.write(name, shard, splitmix64(rows[:, 0]), rows[:, 1:])
    return runs.slice(0, 0)


def _compute_count_stats(spark: SparkSession, tables: CountTables) -> list[list[int]]:
    """Compute totals and counts of counts for the vocabulary and each order from the stored shards."""
    table_names = ("vocabulary", *_NGRAM_ORDERS)

    def compute_shard_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for name in table_names:
                counts = tables.values(name, shard)[:, 0]
                stats = [
                    counts.sum(),
                    *np.bincount(counts.clip(max=5), minlength=6)[1:],
                ]
                yield pa.record_batch({"name": [name], "figures": [stats]})

    shard_stats = spark.range(tables.shards).mapInArrow(
        compute_shard_stats, "name string, figures array<long>"
    )
    sums = F.array(*[F.sum(F.col("figures")[i]) for i in range(6)])
    stats_by_table = dict(shard_stats.groupBy("name").agg(sums).collect())
    return [stats_by_table[name] for name in table_names]


def _interpolate_probabilities(
    counts: np.ndarray,
    successor_counts: np.ndarray,
    discounts: np.ndarray,
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with the lower order, backing off fully for unseen histories."""
    totals = successor_counts[..., 0]
    backoff_mass = successor_counts[..., 1:] @ discounts[1:]
    mass = counts - discounts[counts.clip(max=3)] + backoff_mass * lower_order_probs
    return np.where(totals > 0, mass / totals.clip(min=1), lower_order_probs)


def _score_block(model: TrigramModel, tables: CountTables, texts: pa.Array) -> dict:
    tokens, lookup = _tokenize(texts), tables.lookup
    counts, ids = lookup("vocabulary", hash_strings(tokens.vocabulary)).T
    word_stats = lookup("words", splitmix64(ids), ids)
    total, n1, n2, *n3_plus = model.tallies[0]
    unigram_stats = np.array([total, n1, n2, sum(n3_plus)])
    uniform_prob = 1 / (model.distinct_tokens + 1)
    probs = _interpolate_probabilities(
        word_stats[:, 0], unigram_stats, model.discounts(1), uniform_prob
    )[tokens.codes]

    trigram_ids = _build_trigram_ids(tokens, ids)
    bigram_keys = combine_hashes(trigram_ids[:2])
    continuation_counts, bigram_counts = lookup("pairs", bigram_keys).T
    successor_counts = word_stats[tokens.previous(tokens.codes, len(ids) - 1), 1:]
    probs = _interpolate_probabilities(
        continuation_counts, successor_counts, model.discounts(2), probs
    )

    # Every text is left-padded with two end tokens, so that history has the end token's count.
    history_keys = tokens.previous(
        bigram_keys, combine_hashes([ids[-1:].astype(np.uint64)] * 2)
    )
    history_counts = tokens.previous(bigram_counts, counts[-1])
    successor_counts = np.zeros((len(bigram_keys), 4), np.int64)
    is_repeated = history_counts > 1
    successor_counts[is_repeated] = lookup(
        "histories", splitmix64(history_keys[is_repeated]), history_keys[is_repeated]
    )
    successor_counts[:, 1] = history_counts - successor_counts[:, 0]
    successor_counts[:, 0] = history_counts
    trigram_counts = np.zeros(len(bigram_keys), np.int64)
    needs_lookup = (history_counts > 0) & (bigram_counts > 0)
    trigram_counts[needs_lookup] = lookup(
        "triples", combine_hashes(trigram_ids)[needs_lookup], bigram_keys[needs_lookup]
    )[:, 0]
    probs = _interpolate_probabilities(
        trigram_counts, successor_counts, model.discounts(3), probs
    )

    smoothed_total = model.tokens + UNIGRAM_PSEUDOCOUNT * (model.distinct_tokens + 1)
    unigram_log_probs = np.log10((counts + UNIGRAM_PSEUDOCOUNT) / smoothed_total)
    return {
        "n_tokens": tokens.lengths(),
        "n_known": tokens.sums(counts[tokens.codes] > 0).astype(np.int64),
        "unigram_score": tokens.sums(unigram_log_probs[tokens.codes]),
        "score": tokens.sums(np.log10(probs)),
    }
