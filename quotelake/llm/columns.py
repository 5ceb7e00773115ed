"""Column expressions over the words of a text, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    other_capitals = text.rlike(r"[\p{Lu}\p{Lt}\x{2160}-\x{216F}\x{24B6}-\x{24CF}&&[^A-Z]]")
    return F.when(other_capitals, F.translate(text, _CAPITALS, _CAPITALS.lower())).otherwise(F.lower(text))


def words(text: Column, separators: str = r"[\x20\x09-\x0D]+") -> Column:
    """The words of a text between ``separators``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def runs(items: Column, length: int) -> Column:
    """A hash for each run of ``length`` consecutive entries of an array that has at least one."""
    return let(items, lambda a: F.transform(
        F.slice(a, 1, F.greatest(F.size(a) - (length - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(a, i + j) for j in range(1, length)])))
