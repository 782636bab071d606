"""Word tokenization, as a Spark expression and as NumPy arrays for a block of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """Split ``text`` into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


class Words(NamedTuple):
    """Flattened words of multiple texts, dictionary-encoded to process each distinct word once.

    Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners(), values, len(self.bounds) - 1).astype(
            np.float64
        )

    def previous(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag the per-word ``values`` by one, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.bounds[:-1][self.lengths() > 0]] = fill_value
        return shifted

    def ending_with(self, end_token: str) -> "Words":
        """Append ``end_token`` to every text and add it as the last vocabulary entry."""
        return Words(
            pa.concat_arrays(
                [self.vocabulary, pa.array([end_token], self.vocabulary.type)]
            ),
            np.insert(self.codes, self.bounds[1:], len(self.vocabulary)),
            self.bounds + np.arange(len(self.bounds)),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    cumulative_word_counts = np.concatenate([[0], np.cumsum(is_word)])
    encoded = tokens.values.filter(is_word).dictionary_encode()
    bounds = cumulative_word_counts[tokens.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine unsigned integer arrays element-wise into 64-bit hashes. Column order matters."""
    first, *rest = columns
    combined = splitmix64(first)
    for column in rest:
        combined = splitmix64(combined ^ column)
    return combined
