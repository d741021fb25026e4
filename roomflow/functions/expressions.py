"""Column expressions shared by the operators.

Everything here builds JVM-side Catalyst expressions, so the operators that use
them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Occupancy bands: upper bound (inclusive) and label, in order.
BAND_EDGES = [(2, "0-2"), (10, "3-10"), (20, "11-20"), (35, "21-35")]
BAND_TOP = "36-45"
BAND_LABELS = ["0-2", "3-10", "11-20", "21-35", "36-45"]

# Label confidence: rank, training weight, margin factor, minimum margin, distance margin.
CONFIDENCE_RANK = {"low": 0, "medium": 1, "high": 2}
CONFIDENCE_WEIGHT = {"low": 0.35, "medium": 0.65, "high": 1.0}
MARGIN_FACTOR = {"low": 0.14, "medium": 0.10, "high": 0.08}
MARGIN_MIN = {"low": 3, "medium": 2, "high": 1}
DISTANCE_MARGIN = {"low": 4, "medium": 3, "high": 1}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim all leading and trailing white space (tabs and newlines too)."""
    return F.btrim(col(c), F.lit(" \t\n\x0b\f\r"))


def parse_decimal(c: str | Column) -> Column:
    """Trimmed text to double when it is a plain decimal number, else null.

    A bare cast would accept `72F` or `1d` as numbers and `nan` as NaN, so the
    cast is guarded by a strict pattern.
    """
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def clip(c: str | Column, lo: float | Column | None = None, hi: float | Column | None = None) -> Column:
    """Clamp to [lo, hi], keeping null as null (unlike greatest/least)."""
    c = col(c)
    out = c
    if lo is not None and hi is not None:
        out = F.when(c < lo, F.lit(lo) if not isinstance(lo, Column) else lo).when(
            c > hi, F.lit(hi) if not isinstance(hi, Column) else hi
        ).otherwise(c)
    elif lo is not None:
        out = F.when(c < lo, F.lit(lo) if not isinstance(lo, Column) else lo).otherwise(c)
    elif hi is not None:
        out = F.when(c > hi, F.lit(hi) if not isinstance(hi, Column) else hi).otherwise(c)
    return out


def to_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a naive (wall clock) timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col(ts))


def add_micros(ts: str | Column, m: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", col(m).cast("bigint"), col(ts))


def add_minutes(ts: str | Column, minutes: str | Column | float) -> Column:
    """Add a possibly fractional number of minutes, at microsecond precision."""
    m = minutes if isinstance(minutes, Column) else (F.col(minutes) if isinstance(minutes, str) else F.lit(minutes))
    return add_micros(ts, F.round(m * F.lit(60_000_000.0)))


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in minutes, as a double."""
    return F.timestamp_diff("MICROSECOND", col(earlier), col(later)) / F.lit(60_000_000.0)


def floor_to_bucket(ts: str | Column, origin: str | Column, width_minutes: str | Column | int) -> Column:
    """Left edge of the left-closed bucket of `width_minutes` holding ts, counted from origin."""
    w = width_minutes if isinstance(width_minutes, Column) else (
        F.col(width_minutes) if isinstance(width_minutes, str) else F.lit(width_minutes))
    width_us = w.cast("bigint") * F.lit(60_000_000)
    offset = F.timestamp_diff("MICROSECOND", col(origin), col(ts))
    return add_micros(origin, F.floor(offset / width_us) * width_us)


def midnight(ts: str | Column) -> Column:
    return F.date_trunc("DAY", col(ts)).cast("timestamp_ntz")


def weekday(ts: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(col(ts))


def minute_of_day(ts: str | Column) -> Column:
    return F.hour(col(ts)) * 60 + F.minute(col(ts))


def band(x: str | Column) -> Column:
    """Occupancy band label; null stays null."""
    x = col(x)
    out = F.when(x.isNull(), F.lit(None).cast("string"))
    for upper, label in BAND_EDGES:
        out = out.when(x <= upper, F.lit(label))
    return out.otherwise(F.lit(BAND_TOP))


def band_pos(b: str | Column) -> Column:
    """Position 0..4 of a band label; null for null or unknown labels."""
    arr = F.array(*[F.lit(v) for v in BAND_LABELS])
    p = F.array_position(arr, col(b)).cast("int")
    return F.when(p > 0, p - 1)


def confidence_rank(c: str | Column) -> Column:
    return F.create_map(*[x for k, v in CONFIDENCE_RANK.items() for x in (F.lit(k), F.lit(v))])[col(c)]


def lookup(mapping: dict, key: str | Column) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[col(key)]


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation aggregate that gives null, not an error, on a constant input."""
    a, b = col(a), col(b)
    sxy = F.regr_sxy(b, a)
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    den = F.sqrt(sxx * syy)
    return F.when((F.regr_count(b, a) >= 2) & (sxx > 0) & (syy > 0), clip(sxy / den, -1.0, 1.0))


def mean_non_null(*cols: Column) -> Column:
    """Mean of the non-null values among the given columns, null if none."""
    total = None
    count = None
    for c in cols:
        v = F.coalesce(c, F.lit(0.0))
        n = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.when(count > 0, total / count)
