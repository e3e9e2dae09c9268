"""Scalar column expressions shared by the operators and jobs.

All helpers return ``Column`` expressions made of Spark built-ins, so they
stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of the payment feed's event clock: event time is this instant plus
# ``transaction_dt`` seconds, with no time zone.
EPOCH = "2026-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c) -> Column:
    """True when the value is neither NULL nor NaN (NaN only exists for floats)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def present_or_null(c) -> Column:
    """The value as double, with NaN turned into NULL so aggregates skip it."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalise_code(c) -> Column:
    """Trimmed, upper-cased code; NULL stays NULL."""
    return F.upper(strip_ws(c))


def event_time(dt_col="transaction_dt") -> Column:
    """Event instant (timestamp_ntz): the feed epoch plus ``dt_col`` seconds."""
    return F.expr(f"timestampadd(SECOND, {dt_col}, TIMESTAMP_NTZ'{EPOCH}')")


def event_hour(dt_col="transaction_dt") -> Column:
    """Event time rounded down to the hour, computed on integer seconds so it
    does not depend on the session time zone."""
    return F.expr(
        f"timestampadd(SECOND, floor({dt_col} / 3600) * 3600, TIMESTAMP_NTZ'{EPOCH}')"
    )


def event_date(dt_col="transaction_dt") -> Column:
    """Calendar date of the event time."""
    return F.date_add(F.lit(EPOCH[:10]).cast("date"), F.floor(F.col(dt_col) / 86400).cast("int"))


def hash_fraction(key, seed: int = 42) -> Column:
    """Repeatable pseudo-random number in [0, 1) derived from a key.

    It is the first 8 hex digits of ``md5('<seed>:<key>')`` read as an
    unsigned 32-bit integer and divided by 2^32.  Unlike ``randomSplit`` it
    does not change with partitioning or row order, and any engine with md5
    gives the same split.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0


def keyed_part(key, train_fraction: float = 0.6, seed: int = 42) -> Column:
    """'train' or 'test' for a key, by :func:`hash_fraction`."""
    return F.when(hash_fraction(key, seed) < train_fraction, F.lit("train")).otherwise(F.lit("test"))


def parse_decimal_text(c) -> Column:
    """Plain decimal text to double: optional surrounding white space, ASCII
    digits, optionally a dot and more digits.  Anything else gives NULL."""
    m = F.regexp_extract(_col(c), r"^\s*([0-9]+(\.[0-9]+)?)\s*$", 1)
    return F.when(_col(c).isNotNull() & (m != ""), m.cast("double"))
