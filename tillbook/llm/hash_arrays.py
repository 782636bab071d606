"""Rows of counts keyed by sorted 64-bit hashes, in a format searchable without deserializing.

Each entry packs the leading bits of a hash with a row index. Few rows are distinct, so a false
positive occurs about once in a billion lookups. Adjacent entries share a prefix, so their leading
bytes are not stored: a directory holds the start offset of each prefix. In a large array a key then
takes just over six bytes, and a lookup touches two or three pages.
"""

import numpy as np
import pyarrow as pa

from tillbook.llm.words import combine_hashes

# At or above this key count, a second prefix byte saves more space than its larger directory uses.
_KEYS_FOR_LONG_PREFIX = 1 << 18


def encode(hashes: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize one or more distinct hashes and their rows of ``values`` for ``HashArray``."""
    row_indices = (
        pa.array(combine_hashes(values.T)).dictionary_encode().indices.to_numpy()
    )
    value_bytes = np.min_scalar_type(values.max()).itemsize
    rows = np.zeros((row_indices.max() + 1, values.shape[1]), f"<u{value_bytes}")
    rows[row_indices] = values
    row_bits = len(rows).bit_length()
    entries = np.sort(
        hashes >> row_bits << row_bits | row_indices.astype(np.uint64)
    ).astype("<u8", copy=False)

    prefix_bytes = 2 if len(entries) >= _KEYS_FOR_LONG_PREFIX else 1
    prefixes = (entries >> 64 - 8 * prefix_bytes).astype(np.int64)
    directory = np.searchsorted(prefixes, np.arange(256**prefix_bytes + 1)).astype(
        "<u4"
    )
    remainders = entries.view(np.uint8).reshape(-1, 8)[:, :-prefix_bytes]
    header = np.array([prefix_bytes, value_bytes, *rows.shape], "<u8")
    return b"".join(
        section.tobytes() for section in (header, directory, rows, remainders)
    )


class HashArray:
    """A zero-copy view of the output of ``encode``; ``content`` may be a memory map."""

    def __init__(self, content: bytes | pa.Buffer):
        header = np.frombuffer(content, "<u8", 4)
        prefix_bytes, value_bytes, *shape = header.tolist()
        self._directory = np.frombuffer(
            content, "<u4", 256**prefix_bytes + 1, header.nbytes
        )
        offset = header.nbytes + self._directory.nbytes
        self._rows = np.ndarray(shape, f"<u{value_bytes}", content, offset)
        # Overlapping uint64 values: the high bytes hold a remainder and the low bytes are ignored.
        offset += self._rows.nbytes - prefix_bytes
        size = int(self._directory[-1])
        stride = 8 - prefix_bytes
        self._remainders = np.ndarray(size, "<u8", content, offset, (stride,))
        self._prefix_bits = 8 * prefix_bytes
        self._row_bits = len(self._rows).bit_length()

    def values(self) -> np.ndarray:
        """Return the row of values for every key."""
        row_indices = self._remainders >> self._prefix_bits & (1 << self._row_bits) - 1
        return self._rows[row_indices].astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of which ``hashes`` are present, and the matching rows."""
        prefixes = (hashes >> 64 - self._prefix_bits).view(np.int64)
        starts = self._directory[prefixes].astype(np.int64)
        sizes = self._directory[1:][prefixes] - starts
        targets = hashes >> self._row_bits << self._row_bits + self._prefix_bits
        upper_bounds = targets | (1 << self._row_bits + self._prefix_bits) - 1

        # Vectorized binary search of each prefix bucket for the last entry within the upper bound.
        positions = np.minimum(starts, len(self._remainders) - 1)
        is_occupied = sizes > 0
        for _ in range(int(sizes.max(initial=1) - 1).bit_length()):
            half_sizes = sizes >> 1
            positions += half_sizes * (
                self._remainders[positions + half_sizes] <= upper_bounds
            )
            sizes -= half_sizes
        row_indices = (self._remainders[positions] ^ targets) >> self._prefix_bits
        is_present = is_occupied & (row_indices < len(self._rows))
        return is_present, self._rows[row_indices[is_present]]
