"""Column expressions on whole texts that the SQL-only operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """`body(value)` with `value` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACE), lambda w: w != "")


def shingles_of(words: Column, size: int) -> Column:
    """Hash of every `size` consecutive words, by start position; none in shorter texts."""
    return let(words, lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size))))).otherwise(F.array().cast("array<long>")))
