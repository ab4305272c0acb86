"""Letter weights, and letter sets encoded as BIGINT bitmasks."""

import operator
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, length, lit, nullifzero, when

# Letters in ascending order of weight: a-z map to 1-26 and A-Z map to 27-52.
LETTERS = string.ascii_lowercase + string.ascii_uppercase
_WEIGHTS = range(1, len(LETTERS) + 1)


def letter_weight(char: Column) -> Column:
    """Return the weight of a single ASCII letter, or null for any other string."""
    return when(length(char) == 1, nullifzero(F.position(char, lit(LETTERS))))


def letter_set(col_name: str) -> Column:
    """Encode a string column's letters as a bitmask, where bit ``w`` is the letter of weight ``w``.

    Bitmasks can be intersected with a bitwise AND and take eight bytes in a shuffle or state
    store, regardless of the string's length.
    """
    return expr(
        " | ".join(
            f"if(contains(`{col_name}`, '{letter}'), {1 << weight}L, 0L)"
            for weight, letter in zip(_WEIGHTS, LETTERS, strict=True)
        )
    )


def letter_set_weight(bitmask: Column) -> Column:
    """Sum the weights in a ``letter_set`` bitmask, using one popcount per bit of the weights."""
    bit_values = [1 << position for position in range(len(LETTERS).bit_length())]
    masks_by_bit = {bit: sum(1 << w for w in _WEIGHTS if w & bit) for bit in bit_values}
    terms = [
        bit_count(bitmask.bitwiseAND(mask)) * bit for bit, mask in masks_by_bit.items()
    ]
    return reduce(operator.add, terms)
