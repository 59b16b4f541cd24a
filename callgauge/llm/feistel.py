"""Keyed permutations of any finite range, using a Feistel network (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence

_ROUNDS = 10


class KeyedPermutation:
    """A permutation of a finite set that is deterministic per key and has no fixed points.

    The network orders the set into a secret cycle, and each element maps to its successor.
    ``backwards`` uses the predecessor instead, which inverts the mapping. Each ``tweak`` selects
    an independent cycle.
    """

    def __init__(self, key: bytes, backwards: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = -1 if backwards else 1

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the allowed integers below ``size``, which must include it."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.blake2b(f"{tweak}/{size}/".encode(), key=self._key)

        def round_function(round_number: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(b"%d/%d" % (round_number, half))
            return int.from_bytes(state.digest())

        left, right = divmod(value, modulus)
        for round_number in range(_ROUNDS):
            left, right = right, (left + round_function(round_number, right)) % modulus
        position = left * modulus + right
        # The network permutes range(modulus ** 2), so skip values outside the allowed set.
        while True:
            position = (position + self._step) % (modulus * modulus)
            left, right = divmod(position, modulus)
            for round_number in reversed(range(_ROUNDS)):
                left, right = (
                    right - round_function(round_number, left)
                ) % modulus, left
            if (candidate := left * modulus + right) < size and is_allowed(candidate):
                return candidate

    def choices(
        self, values: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``values`` as one mixed-radix number, with a separate alphabet per position."""
        rank = 0
        for value, alphabet in zip(values, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(rank, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
