"""Scalar column functions.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(ts) -> dict[str, Column]:
    """Calendar year, month (1-12) and day of month (1-31) of a wall-clock time.

    All three are null when the time is null.
    """
    ts = _col(ts)
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def cents(amount) -> Column:
    """A dollar amount with two decimals as an exact whole number of cents.

    Money is summed in cents so that totals do not depend on the order in which
    partial sums meet, which makes ties and reruns exact.  NaN maps to null.
    """
    amount = _col(amount)
    return F.when(F.isnan(amount), F.lit(None)).otherwise(
        F.round(amount * 100).cast("long")
    )


def dollars(cents_total) -> Column:
    """Cents back to dollars as a double."""
    return _col(cents_total).cast("double") / 100.0


def round_half_even_2(x) -> Column:
    """Round a double to 2 places the way a float dashboard does.

    Multiply by 100 in double arithmetic, round half to even, divide by 100,
    so 10.125 gives 10.12 and 1.015 gives 1.01 (their products with 100 fall
    just below the half).  ``F.round`` and ``F.bround`` round the decimal
    value instead and give 10.13 and 1.02.
    """
    return F.rint(_col(x) * 100.0) / 100.0


def format_grouped(x, places: int) -> Column:
    """Number as text with a point for decimals and spaces between thousands.

    ``26640.98`` with 2 places gives ``26 640.98``; ``5821`` with 0 gives
    ``5 821``.  ``format_number`` rounds the exact binary value half to even,
    and negatives keep a leading minus sign.
    """
    return F.translate(F.format_number(_col(x), places), ",", " ")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1e6


def duration_minutes(start, end) -> Column:
    """``end - start`` in minutes as a double."""
    return seconds_between(start, end) / 60.0


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_instant(ntz) -> Column:
    """A wall-clock (``timestamp_ntz``) time as the instant with the same UTC reading.

    Event-time watermarks and windows need ``timestamp`` values; mapping the
    wall-clock reading onto UTC keeps window boundaries on whole wall-clock
    hours whatever the session time zone is.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(ntz)))


def instant_wall_clock(ts) -> Column:
    """Inverse of :func:`wall_clock_instant`: the UTC reading as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())
