"""Exact decimal and integer aggregates that do not depend on ANSI mode.

Every helper returns a Column built from built-in expressions, so it stays in
whole-stage code generation and keeps the partial/final aggregate split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import PRICE

_WIDE_INT = "decimal(20,0)"


def to_price(c: Column) -> Column:
    """Round half-up to 10 places as DECIMAL(38,10); NULL instead of an overflow error."""
    return c.try_cast(PRICE)


def exact_long_sum(c: Column) -> Column:
    """Sum of a bigint column as bigint: NULL when there is no value or the exact sum leaves bigint.

    Summing in DECIMAL makes the result independent of the order in which
    partial sums are combined, unlike a wrapping or erroring bigint sum.
    """
    return F.sum(c.cast(_WIDE_INT)).try_cast("bigint")


def exact_decimal_sum(c: Column) -> Column:
    """Exact sum of a bigint column as DECIMAL(38,0), never overflowing."""
    return F.sum(c.cast(_WIDE_INT)).cast("decimal(38,0)")


def truncated_mean(column_name: str) -> Column:
    """Mean of a bigint column truncated toward zero, computed exactly (sum div count)."""
    c = f"`{column_name}`"
    return F.expr(f"sum(cast({c} as {_WIDE_INT})) div count({c})")


def mean_price(c: Column) -> Column:
    """Unweighted mean of a DECIMAL(38,10) column, rounded half-up to 10 places in one step.

    Dividing the exact sum gives 10 places at once; ``avg`` would round to 14 first.
    """
    return to_price(F.try_divide(F.sum(c), F.count(c)))


def stddev_price(c: Column) -> Column:
    """Sample standard deviation (n-1) in double, rounded to 10 places; NULL below two values."""
    return to_price(F.stddev_samp(c.cast("double")))


def ratio_minus_one(num: Column, den: Column) -> Column:
    """``num / den - 1`` in double; NULL when either side is NULL or ``den`` is 0."""
    n, d = num.cast("double"), den.cast("double")
    return F.when(d != 0, n / d - F.lit(1.0))


# Composite ordering keys. A row's position within a (Date, Ticker) group is its
# feed sequence number; equal numbers are broken by load time. Packing both into
# one DECIMAL(38,0) keeps min_by/max_by on the hash aggregate path (a struct key
# would force a sort-based aggregate).
_SEQ_SCALE = 10 ** 16
_MICROS_SHIFT = 5 * 10 ** 15        # keeps load times from 1811 to 2286 inside [0, 1e16)
_MICROS_TOP = 10 ** 16 - 1


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, read as wall-clock time.

    Built from calendar fields so no session time zone (and no daylight-saving
    gap) is involved.
    """
    day = F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
    clock = (F.hour(ts).cast("bigint") * F.lit(3_600_000_000) + F.minute(ts).cast("bigint") * F.lit(60_000_000)
             + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint"))
    return day + clock


def latest_first_key(seq: Column, loaded_at: Column | None) -> Column:
    """Orders by ``seq`` ascending, then by load time descending (for min_by)."""
    base = seq.cast("decimal(38,0)") * F.lit(_SEQ_SCALE).cast("decimal(38,0)")
    if loaded_at is None:
        return base
    return base + (F.lit(_MICROS_TOP) - (epoch_micros(loaded_at) + F.lit(_MICROS_SHIFT)))


def latest_last_key(seq: Column, loaded_at: Column | None) -> Column:
    """Orders by ``seq`` ascending, then by load time ascending (for max_by)."""
    base = seq.cast("decimal(38,0)") * F.lit(_SEQ_SCALE).cast("decimal(38,0)")
    if loaded_at is None:
        return base
    return base + (epoch_micros(loaded_at) + F.lit(_MICROS_SHIFT))
