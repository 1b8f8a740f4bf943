"""Keyed permutations of ``range(size)`` for any size, using a Feistel network with cycle walking."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation for each domain size and tweak. Set ``inverse`` to decrypt with the same key."""

    key: bytes
    inverse: bool = False

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] | None = None,
    ) -> int:
        """Permute ``value`` within the integers below ``domain_size`` that satisfy ``is_allowed``.

        ``value`` must itself belong to that set.
        """
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{domain_size:x}:".encode()
        )
        # The network permutes range(modulus**2). Cycle walking back into the domain keeps the mapping bijective.
        while True:
            value = self._on_square(value, modulus, keyed_hash)
            if value < domain_size and (is_allowed is None or is_allowed(value)):
                return value

    def digits(
        self, digits: Sequence[int], radices: Sequence[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number and return its digits in the same radices."""
        value = 0
        for digit, radix in zip(digits, radices, strict=True):
            value = value * radix + digit
        value = self.number(value, math.prod(radices), tweak)
        output_digits = []
        for radix in reversed(radices):
            value, digit = divmod(value, radix)
            output_digits.append(digit)
        return output_digits[::-1]

    def _on_square(self, value: int, modulus: int, keyed_hash) -> int:
        def round_function(round_idx: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_idx}:{half:x}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

        left, right = divmod(value, modulus)
        if self.inverse:
            for round_idx in reversed(range(_ROUNDS)):
                left, right = (right - round_function(round_idx, left)) % modulus, left
        else:
            for round_idx in range(_ROUNDS):
                left, right = right, (left + round_function(round_idx, right)) % modulus
        return left * modulus + right
