"""Symbol normalization and case-insensitive matching."""

import string
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import btrim, length, lit, translate

# Only the first two Unicode planes contain cased letters.
_CASED_LETTERS_END = 0x20000


def equals_ignoring_case(symbol: Column, literal: str) -> Column:
    """Check whether the entire symbol equals ``literal``, ignoring case per character."""
    escaped = "".join(f"\\x{{{ord(char):x}}}" for char in literal)
    return (length(symbol) == len(literal)) & symbol.rlike(rf"(?iu)\A{escaped}\z")


@cache
def _build_case_fold_table() -> tuple[str, str]:
    """Return the characters changed by case folding (upper, then lower) and their replacements."""
    fold_map = {}
    for char in map(chr, range(_CASED_LETTERS_END)):
        upper = char.upper() if len(char.upper()) == 1 else char
        if (lower := upper.lower()[0]) != char:
            fold_map[char] = lower
    return "".join(fold_map), "".join(fold_map.values())


def fold_case(symbol: Column) -> Column:
    """Build a case-insensitive join key using per-character case folding.

    ``upper`` would match a sharp s to "SS", and ``lower`` would not match the two lowercase sigmas.
    """
    return translate(symbol, *_build_case_fold_table())


def normalize_symbol(symbol: Column) -> Column:
    """Trim surrounding spaces and tabs, and uppercase ASCII letters."""
    return translate(
        btrim(symbol, lit(" \t")), string.ascii_lowercase, string.ascii_uppercase
    )
