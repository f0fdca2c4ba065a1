"""A keyed permutation of the integers in ``[0, bound)`` for any bound, as in format-preserving encryption."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

_NUM_ROUNDS = 10


class FeistelCipher:
    """An alternating Feistel network with cycle walking (Black and Rogaway, 2002) and a keyed BLAKE2b round function.

    A number is encrypted, shifted by ``step`` and decrypted. With a step of 1 the permutation is a single
    secret cycle, so no number is its own pseudonym; a step of -1 gives the inverse permutation.
    """

    def __init__(self, secret: str, step: int = 1):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = hashlib.blake2b(secret.encode()).digest()
        self._step = step

    def permute(self, number: int, bound: int, tweak: str) -> int:
        """Map ``number`` to its permuted value in ``[0, bound)``. Each ``tweak`` selects a different permutation."""
        ciphertext = self._walk(number, bound, tweak, range(_NUM_ROUNDS), 1)
        return self._walk(
            (ciphertext + self._step) % bound,
            bound,
            tweak,
            range(_NUM_ROUNDS)[::-1],
            -1,
        )

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``symbols`` as a single mixed-radix number whose i-th digit comes from ``alphabets[i]``."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.permute(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, digit = divmod(number, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]

    def _walk(
        self, number: int, bound: int, tweak: str, rounds: range, sign: int
    ) -> int:
        modulus = math.isqrt(bound - 1) + 1
        while True:
            halves = list(divmod(number, modulus))
            for round_no in rounds:
                message = (
                    f"{tweak}|{bound}|{round_no}|{halves[1 - round_no % 2]}".encode()
                )
                mask = int.from_bytes(hashlib.blake2b(message, key=self._key).digest())
                halves[round_no % 2] = (halves[round_no % 2] + sign * mask) % modulus
            number = halves[0] * modulus + halves[1]
            if number < bound:
                return number
