"""Allows or blocks URLs by a list of hosts and paths.

An entry covers its host, all subdomains, and every path that begins with its own. So a URL stands for a few canonical
keys, one for each suffix of its host and each listed length of path. A blocked Bloom filter of the listed keys, small
enough for every task, passes the keys that may be listed; a hash join with the list removes its false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from roomflow.session import ship_package

#: Filter bits for each listed key, and the most 64-bit blocks a filter may have (64 MB). A longer list has more false
#: hits for the join to remove.
BITS_PER_KEY = 16
MAX_BLOCKS = 1 << 23
_BITS_SET = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ://, with A-Z in lower case, and the path before ? or #; both empty without ://."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    before_query = F.regexp_extract(after, r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(before_query, r"(?s)^[^/]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.substring(before_query, F.length(host) + 1, F.length(before_query))


def filter_bits(key: Column, blocks: int) -> tuple[Column, Column]:
    """The filter block of a hashed key, and the bits it sets there."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.call_function("shiftrightunsigned", key, F.lit(6 * k)).bitwiseAND(63).cast("int")) for k in range(_BITS_SET)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return F.pmod(F.call_function("shiftrightunsigned", key, F.lit(6 * _BITS_SET)), F.lit(blocks)), mask


def build_filter(keys: DataFrame, key: str = "key") -> np.ndarray:
    """A blocked Bloom filter of hashed keys: 64-bit blocks, each key's bits within one. Its size is at most MAX_BLOCKS."""
    n = keys.count()
    blocks = min(MAX_BLOCKS, max(1, n * BITS_PER_KEY // 64))
    block, mask = filter_bits(F.col(key), blocks)
    rows = keys.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("mask")).toPandas()
    bits = np.zeros(blocks, np.int64)
    bits[rows["block"].to_numpy(np.int64)] = rows["mask"]
    return bits


def may_contain(spark, bits: np.ndarray):
    """A column function: whether a hashed key may be in the filter. Keys in the filter always are."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def look_up(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        filled = sent.value
        for key in keys:
            h = key.to_numpy(np.int64).view(np.uint64)
            mask = np.zeros(len(h), np.uint64)
            for k in range(_BITS_SET):
                mask |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
            block = ((h >> np.uint64(6 * _BITS_SET)) % np.uint64(len(filled))).astype(np.int64)
            yield pd.Series((filled[block].view(np.uint64) & mask) == mask)

    return look_up


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """The table's columns but `url`, with `host`, `path`, `rule` (the entry that decides, else null) and `verdict`.

    `listed` has a host, a path and a verdict for each entry; the longest fitting host and path decides, and of equal
    entries the smaller verdict. URLs that no entry fits get `otherwise`. Null URLs and such without :// have an empty
    host and path and fit nothing. Repeated URLs are judged once and all come back.
    """
    spark = pages.sparkSession
    entries = listed.where("host is not null and path is not null").groupBy(F.translate("host", _UPPER, _LOWER).alias("host"), "path").agg(F.min("verdict").alias("verdict"))
    rules = entries.select(F.concat("host", "path").alias("rule"), "verdict", F.xxhash64("host", "path").alias("key"), F.length("path").alias("path_length"))
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())
    bits = build_filter(rules)
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).drop(url)
    places = judged.where("host <> ''").select("host", "path").distinct()
    labels = F.split("host", r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)), lambda p: p.isNotNull())
    keys = (places.withColumn("suffix", F.explode(suffixes)).withColumn("start", F.explode(starts))
            .select("host", "path", F.concat("suffix", "start").alias("rule"), F.xxhash64("suffix", "start").alias("key")))
    hits = keys.where(may_contain(spark, bits)("key")).join(rules.select("rule", "verdict"), "rule")
    decided = hits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("by"))
    return judged.join(decided, ["host", "path"], "left").select(
        *(c for c in judged.columns if c not in ("host", "path")), "host", "path", F.col("by.rule").alias("rule"), F.coalesce("by.verdict", F.lit(otherwise)).alias("verdict"))
