"""Time arithmetic on timestamps at microsecond precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_trunc(value: Column, divisor: int) -> Column:
    """Integer division of a long by a positive constant, truncated toward zero.

    ``%`` keeps the sign of the dividend, so ``value - value % d`` is the
    multiple of ``d`` nearest zero and the division below is exact.
    """
    d = F.lit(divisor)
    return ((value - value % d) / d).cast("long")


def millis_between(start, end) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero.

    The difference is taken in microseconds first, so two timestamps less
    than a millisecond apart give 0 whichever way round they are.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return div_trunc(micros, 1000)


def floor_seconds(ts, seconds: int = 1) -> Column:
    """Start of the epoch-aligned ``seconds``-wide interval holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
