"""Helpers shared by the models over hashed text: a bounded, repeatable sample of rows and filters row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` rows, chosen by a seeded hash of `key`; all of them if there are fewer.

    Rows with the same key share their fate, and the choice doesn't depend on partitions or order.
    """
    n = rows.count()
    return rows if n <= limit else rows.where(unit_hash(key) < limit / n)


def unit_hash(key: str, seed: int = 11) -> Column:
    """A number from 0 to 1 that is fixed for each value of `key`."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
