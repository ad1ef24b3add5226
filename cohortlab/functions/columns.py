"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000.0


def utc_clock(ts: Column) -> Column:
    """A zoned timestamp as its UTC clock reading without zone (TIMESTAMP_NTZ).

    Computed from the instant itself, so the result does not depend on the
    session time zone (a plain cast to TIMESTAMP_NTZ would).
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(x, F.lit(None).cast("double"))


def has_number(x: Column) -> Column:
    """True when a double holds a real number (neither NULL nor NaN)."""
    return x.isNotNull() & ~F.isnan(x)


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from `start` to `end` (TIMESTAMP_NTZ, no zone rules)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, exact to the microsecond; NULL if either is NULL."""
    return micros_between(start, end) / F.lit(_MICROS_PER_HOUR)


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from `start` to `end`, rounded toward minus infinity.

    30 days 23:59 gives 30 and minus one hour gives -1; calendar-day
    boundaries play no part.
    """
    d = micros_between(start, end)
    day = F.lit(_MICROS_PER_DAY)
    return ((d - F.pmod(d, day)) / day).cast("bigint")


def code_text(code: Column) -> Column:
    """A concept code as plain decimal text (never '1.0E7' or '5.0')."""
    return code.cast("bigint").cast("string")


def feature_name(prefix: str, *codes: Column) -> Column:
    """'<prefix><code>[_<code>...]', e.g. feature_name('count_', c, v) -> 'count_8100001_45'."""
    parts: list[Column] = [F.lit(prefix), code_text(codes[0])]
    for c in codes[1:]:
        parts += [F.lit("_"), code_text(c)]
    return F.concat(*parts)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
