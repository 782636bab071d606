"""Batch tokenisation with a per-task cache to avoid re-tokenising repeated words."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.blocks import as_binary, from_binary

MAX_CACHE_BYTES = 32 << 20
_CHUNKS_PER_RUN = 64
_RUNS_PER_CALL = 16


class BlockEncoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A plain byte-level tokenizer never merges a word with its trailing whitespace, so texts can be
    split there into chunks, most of which are cache hits. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunks = _splits_on_whitespace(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        if not self._by_chunks:
            ids = pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        chunks, first_chunk_indices = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            first_chunk_indices
        ].astype(np.int64)

    def _forget(self) -> None:
        self._known_chunks = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids of distinct ``chunks``, tokenising and storing any cache misses."""
        if self._known_chunks.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table from this batch's chunks only, so it fits in the CPU cache.
        matches = pc.index_in(self._known_chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_chunks) + np.arange(
            len(misses)
        )
        self._known_chunks = pa.concat_arrays([self._known_chunks, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, self._tokenise(misses)])
        return self._known_ids.take(cache_indices)

    def _tokenise(self, chunks: pa.Array) -> pa.Array:
        """Tokenise chunks in batches, recovering chunk boundaries from cumulative byte lengths."""
        runs = _merge_adjacent_chunks(chunks)
        id_batches = (
            self._ids(runs[start : start + _RUNS_PER_CALL])
            for start in range(0, len(runs), _RUNS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        chunk_ends = np.cumsum(pc.binary_length(chunks).to_numpy())
        end_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), chunk_ends, side="right"
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], end_offsets]).astype(np.int32), ids
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids


def _splits_on_whitespace(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_plain = all(
        all("!" <= character <= "~" for character in token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_are_plain
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends, returning the chunks and the chunk indices delimiting each text."""
    data, offsets = _get_bytes_and_offsets(texts)
    is_boundary = _word_end_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _merge_adjacent_chunks(chunks: pa.Array) -> list[str]:
    """Concatenate adjacent chunks wherever no token can span the boundary.

    This amortises the tokenizer's per-string overhead, which is about the cost of encoding a word.
    """
    data, offsets = _get_bytes_and_offsets(chunks)
    is_boundary = ~_word_end_mask(data)[offsets]
    is_boundary[::_CHUNKS_PER_RUN] = True
    return as_binary(data, offsets[is_boundary]).view(pa.string()).to_pylist()


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets delimiting each text."""
    data = from_binary(texts.cast(pa.large_binary()), np.uint8)
    return data, np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking each space or line feed that follows a word."""
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    follows_word = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[spaces[follows_word]] = True
    return is_end
