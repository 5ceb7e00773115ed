"""Parsing of landing quote lines: ``Date,Open,High,Low,Close,AdjClose,Volume``.

Each helper maps raw text to a typed value, or NULL when the text does not
parse. Nothing here raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import PRICE

# Accepted text forms: an ISO calendar date, a plain decimal number (optional
# sign, digits with an optional fraction, no exponent) and a whole number.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty ones included."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """The field at a 0-based position, NULL when the line is shorter."""
    return F.get(fields, position)


def parse_date(text: Column) -> Column:
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_price(text: Column) -> Column:
    """A plain decimal number rounded half-up to 10 places, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(PRICE))


def parse_volume(text: Column) -> Column:
    return F.when(text.rlike(WHOLE_PATTERN), text.try_cast("bigint"))


def parses_as_date(text: Column) -> Column:
    return parse_date(text).isNotNull()


def parses_as_decimal(text: Column) -> Column:
    return parse_price(text).isNotNull()


def parses_as_whole(text: Column) -> Column:
    return parse_volume(text).isNotNull()
