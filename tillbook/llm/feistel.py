"""A keyed permutation of any integer range, using a Feistel network with cycle walking."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = range(10)


@dataclass(frozen=True)
class Feistel:
    """A permutation determined by a secret ``key``. Set ``inverse`` to undo it."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer below ``domain_size``. Different tweaks give unrelated permutations.

        The network defines a secret cyclic order of the domain, and each value maps to its
        successor. No value is therefore its own pseudonym, unless the domain has only one value.
        """
        tweaked_key = (
            hashlib.sha256(self.key).digest() + f"{tweak}:{domain_size:x}:".encode()
        )
        position = _cycle_walk(tweaked_key, value, domain_size, _ROUNDS)
        next_position = (position + (-1 if self.inverse else 1)) % domain_size
        return _cycle_walk(tweaked_key, next_position, domain_size, _ROUNDS[::-1])

    def symbols(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a symbol sequence as one mixed-radix number, with an alphabet per position."""
        number = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(value)
        number = self.number(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]


def _cycle_walk(key: bytes, value: int, domain_size: int, rounds: range) -> int:
    """Apply the network over the next power-of-two domain until the value is back in range."""
    bits = max(2, (domain_size - 1).bit_length())
    widths = (bits // 2, bits - bits // 2)
    while True:
        halves = list(divmod(value, 1 << widths[1]))
        for round_index in rounds:
            side = round_index % 2
            round_hash = hashlib.shake_256(
                key + f"{round_index}:{halves[1 - side]:x}".encode()
            )
            halves[side] ^= int.from_bytes(round_hash.digest(bits // 8 + 1)) % (
                1 << widths[side]
            )
        value = halves[0] << widths[1] | halves[1]
        if value < domain_size:
            return value
