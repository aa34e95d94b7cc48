"""Keyed pseudorandom permutations over integer ranges of any size.

A balanced Feistel network with HMAC-SHA-256 as its round function permutes a domain whose size is
rounded up to a perfect square. Out-of-range results are re-encrypted until they are in range (cycle
walking), which keeps the mapping bijective (Black and Rogaway, "Ciphers with arbitrary finite
domains", 2002).
"""

from __future__ import annotations

import hashlib
import hmac
import math
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A family of permutations derived from ``key``. Set ``inverse`` to apply their inverses."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, size)``. Each ``tweak`` gives an independent mapping."""
        if not 0 <= value < size:
            raise ValueError("the number is outside the permuted range")
        modulus = math.isqrt(size - 1) + 1
        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_idx in reversed(range(_ROUNDS)):
                    left, right = (
                        right - self._noise(tweak, size, round_idx, left)
                    ) % modulus, left
            else:
                for round_idx in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + self._noise(tweak, size, round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size:
                return value

    def _noise(self, tweak: str, size: int, round_idx: int, half: int) -> int:
        """Compute the round function: a keyed pseudorandom integer much larger than either half."""
        seed = hmac.digest(
            self.key, f"{tweak}|{size:x}|{round_idx}|{half:x}".encode(), "sha256"
        )
        return int.from_bytes(
            hashlib.shake_128(seed).digest(size.bit_length() // 16 + 16), "big"
        )
