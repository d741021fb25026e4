"""Range joins of time points against time intervals.

Spark has no interval-join strategy, and an equi-join on room alone makes a
hot room pair every row with every interval of that room in one task. Here
each interval is exploded into the fixed time bins it touches, points get
their bin, and the equi-join runs on (keys, bin) with the exact range
predicate applied on top. Work then grows with the points inside intervals,
not with points x intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.expressions import to_micros


def _bin_of(ts_col: F.Column, bin_us: int) -> F.Column:
    return F.floor(to_micros(ts_col) / F.lit(bin_us)).cast("bigint")


def range_join(points: DataFrame, intervals: DataFrame, keys: list[str], ts: str, start: str, end: str,
               bin_minutes: int = 60, include_start: bool = True, include_end: bool = True,
               how: str = "inner") -> DataFrame:
    """Pairs of point rows and interval rows with start <= ts <= end per key.

    Column names of the two sides must differ apart from `keys`. Ends are
    closed unless `include_start` / `include_end` say otherwise. With
    how="left" every interval is kept, with nulls when no point falls inside.
    """
    bin_us = bin_minutes * 60_000_000
    iv = intervals.withColumn("_bin", F.explode(F.sequence(
        _bin_of(F.col(start), bin_us), _bin_of(F.col(end), bin_us))))
    pt = points.withColumn("_bin", _bin_of(F.col(ts), bin_us))
    lo = (F.col(ts) >= F.col(start)) if include_start else (F.col(ts) > F.col(start))
    hi = (F.col(ts) <= F.col(end)) if include_end else (F.col(ts) < F.col(end))
    if how == "inner":
        return iv.join(pt, keys + ["_bin"]).where(lo & hi).drop("_bin")
    if how == "left":
        # Each interval keeps one row per matching point; intervals with no
        # match keep a single row of nulls.
        pt_cols = [c for c in points.columns if c not in keys]
        matched = iv.join(pt, keys + ["_bin"]).where(lo & hi).drop("_bin")
        unmatched = intervals.join(matched.select(*keys, start, end).distinct(), keys + [start, end], "left_anti")
        for c in pt_cols:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(points.schema[c].dataType))
        return matched.unionByName(unmatched)
    raise ValueError(f"unsupported join type {how}")


def overlap_join(left: DataFrame, right: DataFrame, keys: list[str], l_start: str, l_end: str, r_start: str,
                 r_end: str, bin_minutes: int = 1440, strict: bool = True) -> DataFrame:
    """Pairs of intervals that overlap (start_l < end_r and end_l > start_r when strict).

    Both sides are exploded into the time bins they touch and joined on
    (keys, bin). A pair is kept only in the bin holding the later of the two
    starts, so each overlapping pair appears exactly once without a distinct.
    """
    bin_us = bin_minutes * 60_000_000
    lb = left.withColumn("_bin", F.explode(F.sequence(_bin_of(F.col(l_start), bin_us),
                                                      _bin_of(F.col(l_end), bin_us))))
    rb = right.withColumn("_bin", F.explode(F.sequence(_bin_of(F.col(r_start), bin_us),
                                                       _bin_of(F.col(r_end), bin_us))))
    if strict:
        hit = (F.col(r_start) < F.col(l_end)) & (F.col(r_end) > F.col(l_start))
    else:
        hit = (F.col(r_start) <= F.col(l_end)) & (F.col(r_end) >= F.col(l_start))
    owner = _bin_of(F.greatest(F.col(l_start), F.col(r_start)), bin_us) == F.col("_bin")
    return lb.join(rb, keys + ["_bin"]).where(hit & owner).drop("_bin")
