"""Column expressions for fuzzy hashing with the perfect binary Golay code."""

import json
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    from_json,
    lit,
    shiftleft,
    shiftright,
    transform,
)

WORD_BITS, INDEX_BITS = 23, 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_SEARCH_RADIUS = 4


def _compute_syndrome(word: int) -> int:
    while word.bit_length() > _CHECK_BITS:
        word ^= _GENERATOR << (word.bit_length() - _GENERATOR.bit_length())
    return word


def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to the XOR masks from a word's index bits to each codeword within the search radius."""
    corrections = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(_SEARCH_RADIUS + 1):
        for error_bits in combinations(range(WORD_BITS), weight):
            error_pattern = sum(1 << bit for bit in error_bits)
            corrections[_compute_syndrome(error_pattern)].append(
                error_pattern >> _CHECK_BITS
            )
    return corrections


def syndrome(word: Column) -> Column:
    """Compute the syndrome of an integer's lowest 23 bits."""
    result = lit(0)
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit
            for bit in range(WORD_BITS)
            if _compute_syndrome(1 << bit) >> check_bit & 1
        )
        result += shiftleft(bit_count(word.bitwiseAND(parity_mask)) % 2, check_bit)
    return result


def nearby_codewords(word: Column) -> Column:
    """Return the 12-bit indexes of the codewords within Hamming distance 4 of an integer's lowest 23 bits.

    There are always either one or six. Two words within distance 2 share at least one codeword: some word is within
    distance 1 of both, and because the code is perfect, that word is within distance 3 of a codeword.
    """
    corrections = from_json(
        lit(json.dumps(_build_correction_table())), "array<array<int>>"
    )
    index = shiftright(word, _CHECK_BITS).bitwiseAND(2**INDEX_BITS - 1)
    return transform(
        corrections[syndrome(word)], lambda correction: index.bitwiseXOR(correction)
    )
