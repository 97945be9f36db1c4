"""Words, lines and shingles of texts as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space separates words; every other character belongs to one.
SPACES = "\t\n\x0b\x0c\r "
SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text in order; none for null."""
    spaced = F.coalesce(text, F.lit(""))
    for space in SPACES[:-1]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def window_hashes(word_array: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` words, in order; empty for fewer words."""
    def combined(h: Column) -> Column:
        return F.when(F.size(h) < size, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)])))

    return let(F.transform(word_array, lambda w: F.xxhash64(w)), combined)


def shingles(word_array: Column, size: int) -> Column:
    """Distinct runs of ``size`` words, joined by one space; empty for fewer words."""
    def joined(w: Column) -> Column:
        return F.when(F.size(w) < size, F.array().cast("array<string>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.size(w) - (size - 1)), lambda i: F.array_join(F.slice(w, i, size), " ")))

    return F.array_distinct(let(word_array, joined))
