"""Shingling, MinHash LSH banding, and odd sketches of MinHash samples.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap per sample. Samples that
two documents share cancel in the XOR of their sketches, so its population count measures only
their symmetric difference. This makes a small sketch accurate when similarity is high.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillbook.llm.blocks import as_binary
from tillbook.llm.words import hash_strings, combine_hashes, splitmix64, split_words

SIGNATURE_COLUMNS = (
    "n_shingles long, n_bytes long, digest binary, buckets array<long>, sketch binary"
)

_SAFETY_DEVIATIONS = 5.5


@dataclass(frozen=True)
class Similarity:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    With the defaults, the LSH false negative rate is 1 in 200,000 for a pair at the threshold and
    1 in 20 million for a pair at 80%. Lower thresholds need more bands or fewer rows per band.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 4
    samples: int = 256
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The threshold must be from 1 to 100 percent")
        if self.bands * self.rows_per_band > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "Bands must fit into the samples, and a sketch into 64-bit words"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each ASCII-lowercased text as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` yields a single shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        # Windows are truncated at the start of a text, so a short text's last window covers all of it.
        window = [hash_strings(words.vocabulary)[words.codes]]
        for _ in range(self.shingle_words - 1):
            window.append(words.previous(window[-1], 0))
        shingle_hashes = combine_hashes(window)
        return [
            _sorted_unique(
                shingle_hashes[start:end][min(self.shingle_words, end - start) - 1 :]
            )
            for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True)
        ]

    def signatures(self, texts: pa.Array) -> dict:
        """Compute ``SIGNATURE_COLUMNS`` per text. Identical shingle sets share a 128-bit ``digest``."""
        shingle_sets = self.shingle_sets(texts)
        samples = self._minhash_samples(shingle_sets)
        bands = samples[:, : self.bands * self.rows_per_band].reshape(
            -1, self.rows_per_band
        )
        buckets = combine_hashes(bands.T).view(np.int64)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * self.bands, buckets
            ),
            "sketch": as_binary(self._odd_sketches(samples)),
        }

    def max_sketch_distance(self) -> int:
        """Return the sketch Hamming distance that only one in a million matching pairs exceeds."""
        jaccard_distance = 1 - self.percent / 100
        stddev = math.sqrt(self.samples * jaccard_distance * (1 - jaccard_distance))
        max_flips = 2 * (self.samples * jaccard_distance + _SAFETY_DEVIATIONS * stddev)
        return math.ceil(
            self.sketch_bits / 2 * -math.expm1(-2 * max_flips / self.sketch_bits)
        )

    def reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard similarity threshold."""
        return 100 * intersection_sizes >= self.percent * union_sizes

    def _minhash_samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the minimum hash per set and permutation, with the permutation id in the high bits."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
        permuted = np.empty_like(shingles)
        permutation_ids = np.arange(self.samples, dtype=np.uint64)
        min_hashes = np.zeros((self.samples, len(shingle_sets)), np.uint64)
        for row, multiplier in zip(
            min_hashes, splitmix64(permutation_ids).astype(np.uint32) | 1, strict=True
        ):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, permuted), starts
            )
        return np.ascontiguousarray(min_hashes.T | permutation_ids << 32)

    def _odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        bit_indices = (splitmix64(samples) % self.sketch_bits).astype(np.int64)
        bit_indices += np.arange(len(samples))[:, None] * self.sketch_bits
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(samples) * self.sketch_bits
        )
        return np.packbits(flip_counts.reshape(len(samples), -1) & 1, axis=1)


def sketch_distances(
    sketches: np.ndarray, index: int, other_indices: slice | np.ndarray
) -> np.ndarray:
    """Return Hamming distances from sketch ``index`` to ``other_indices``; each column is a sketch."""
    return np.bitwise_count(sketches[:, other_indices] ^ sketches[:, index, None]).sum(
        0, dtype=np.uint16
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
