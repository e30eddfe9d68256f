"""Native column expressions for dirty numbers, epoch times and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamepulse.functions.text import strip_space

# A plain decimal number, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Positive or negative infinity in any case.
_INFINITY = r"(?i)^[+-]?(inf|infinity)$"


def lenient_double(text: Column) -> Column:
    """A trimmed decimal text as a double; anything else is null."""
    t = strip_space(text)
    return F.when(t.rlike(_DECIMAL), (t).try_cast("double"))


def lenient_int(text: Column) -> Column:
    """A dirty number truncated toward zero; empty, junk, NaN or overflow give 0."""
    return F.coalesce((lenient_double(text)).try_cast("int"), F.lit(0))


def is_infinite_text(text: Column) -> Column:
    """True when the trimmed text reads as positive or negative infinity."""
    return F.coalesce(strip_space(text).rlike(_INFINITY), F.lit(False))


def epoch_to_timestamp(text: Column) -> Column:
    """Fractional epoch seconds (text) to a UTC timestamp without zone; junk gives null.

    Built from a zone-free epoch plus a day-time interval, so the session time
    zone plays no part.
    """
    secs = lenient_double(text)
    ok = secs.isNotNull() & (F.abs(secs) < F.lit(253402300800.0))
    days = F.floor(secs / 86400).cast("int")
    rest = (secs - days.cast("double") * 86400).try_cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(ok, epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), rest))


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of longs, for a positive denominator."""
    n = num.cast("long")
    d = den.cast("long")
    whole = (n - F.pmod(n, d)).cast("decimal(38,0)")
    return (whole / d.cast("decimal(38,0)")).cast("long")


def exact_half_up(num: Column, den: Column) -> Column:
    """(num / den) rounded half away from zero to an integer, in exact long arithmetic."""
    n = num.cast("long")
    d = den.cast("long")
    q = floor_div(F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def traction_hundredths(viewer_sum: Column, viewer_n: Column, rating: Column, metacritic: Column) -> Column:
    """Traction score in hundredths, rounded half up, from exact integers.

    traction = (mean_viewers / 10000 + rating * 20 + metacritic) / 3 with the
    unrounded mean. With S the viewer sum, n = max(count, 1), R the rating in
    hundredths and m the Metacritic score, it equals N / D where
    N = S + n * (2000 * R + 10000 * m) and D = 300 * n.
    """
    n = F.greatest(F.coalesce(viewer_n, F.lit(0)).cast("long"), F.lit(1).cast("long"))
    s = F.coalesce(viewer_sum, F.lit(0)).cast("long")
    r = F.coalesce((rating * 100).cast("long"), F.lit(0).cast("long"))
    m = F.coalesce(metacritic.cast("long"), F.lit(0).cast("long"))
    num = s + n * (r * 2000 + m * 10000)
    return exact_half_up(num, n * 300)


def decimal_from_units(units: Column, scale: int, dtype: str) -> Column:
    """An integer count of 10**-scale units as a decimal of the given type."""
    return (units.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")).cast(dtype)
