"""Fuzzy hashing of 23-bit words with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

This is a perfect code: every word is within Hamming distance 3 of exactly one of its 4,096 codewords. Decoding a word
and its 23 neighbours yields either one or six codewords. Two words that differ in at most two bits share a neighbour,
and therefore share a codeword.
"""

import json
from functools import cache, reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    from_json,
    lit,
    shiftleft,
    shiftright,
    transform,
)

WORD_BITS, CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101

_SINGLE_BITS = [1 << bit for bit in range(WORD_BITS)]


def nearby_codewords(word: Column) -> Column:
    """Decode a word of up to 23 bits and its neighbours, and return the 12-bit indices of their codewords."""
    parities = (
        shiftleft(
            bit_count(word.bitwiseAND(_parity_mask(check_bit))).bitwiseAND(1), check_bit
        )
        for check_bit in range(CHECK_BITS)
    )
    corrections = from_json(lit(json.dumps(_index_corrections())), "array<array<long>>")
    data_bits = shiftright(word, CHECK_BITS)
    return transform(
        corrections[reduce(add, parities)], lambda mask: data_bits.bitwiseXOR(mask)
    )


def _syndrome(word: int) -> int:
    """Return the remainder of `word` divided by the generator polynomial, which is zero for a codeword."""
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (word.bit_length() - CHECK_BITS - 1)
    return word


def _parity_mask(check_bit: int) -> int:
    """Return the mask of word bits whose parity gives bit `check_bit` of the syndrome."""
    return sum(bit for bit in _SINGLE_BITS if _syndrome(bit) >> check_bit & 1)


@cache
def _index_corrections() -> list[list[int]]:
    """Return, for each syndrome, the XOR masks that map a word's upper 12 bits to its nearby codeword indices."""
    errors = {
        _syndrome(sum(bits)): sum(bits)
        for count in range(4)
        for bits in combinations(_SINGLE_BITS, count)
    }
    flips = [(flip, _syndrome(flip)) for flip in (0, *_SINGLE_BITS)]
    return [
        sorted(
            {
                (flip ^ errors[syndrome ^ flip_syndrome]) >> CHECK_BITS
                for flip, flip_syndrome in flips
            }
        )
        for syndrome in range(1 << CHECK_BITS)
    ]
