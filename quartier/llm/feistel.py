"""Keyed permutation of any integer range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, field

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A family of permutations keyed by ``secret``. Set ``inverse`` to decrypt."""

    secret: bytes = field(repr=False)
    inverse: bool = False

    def __call__(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``. Each ``size`` and ``tweak`` pair selects its own permutation."""
        modulus = math.isqrt(size - 1) + 1
        half_bytes = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256()
        for part in (self.secret, tweak.encode(), size.to_bytes(2 * half_bytes)):
            keyed_hash.update(len(part).to_bytes(8) + part)

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(bytes([round_index]) + half.to_bytes(half_bytes))
            return int.from_bytes(state.digest(half_bytes + 8))

        # Cycle walking: the network's domain (modulus**2) can slightly exceed size, so repeat until back in range.
        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_index in reversed(range(_NUM_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(_NUM_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (value := left * modulus + right) < size:
                return value
