"""Shuffles records into shards in two passes, without ever holding more than a bucket in memory.

The first pass scatters records by seeded hashes into buckets that fit in memory; the second shuffles each bucket by
Fisher-Yates and writes it. A record's shard depends on its key and the number of shards alone: of all shards it
belongs to the one whose hash with the key is largest. So one more shard takes records only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from roomflow.session import scratch_path

#: Bytes of text and overhead that a bucket holds on average.
BUCKET_BYTES = 16 << 20
SEED = 17
#: Buckets whose sizes are sent to every task; those of more are joined over a shuffle.
BROADCAST_BUCKETS = 1_000_000


def shard_of(key: Column, shards: int) -> Column:
    """The shard from 0 to shards - 1 whose hash with the key is the largest."""
    weights = F.array(*(F.xxhash64(F.lit(SEED), F.lit(shard), key) for shard in range(shards)))
    return (F.array_position(weights, F.array_max(weights)) - 1).cast("int")


def shuffled_shards(records: DataFrame, size: Column, shards: int = 16, key: str = "doc_id", path: str | None = None) -> DataFrame:
    """Write all records in random order, a folder for each shard, and return them as written.

    The result has `shard`, `slot` (the record's place in its shard, from 0 without gaps) and `record` with the
    original columns, whatever their names. `size` gives a record's bytes, null counting as none. Records with equal
    or null keys share a shard but are dealt over its buckets, so a frequent key makes no large bucket. Files go to
    `path`, by default a new folder below the shared checkpoint folder. An empty table gives no rows.
    """
    spark = records.sparkSession
    path = path or scratch_path(spark, "shards")
    total = records.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = 1 + total // (shards * BUCKET_BYTES)
    scattered = records.select(
        shard_of(F.col(key), shards).alias("shard"),
        F.pmod(F.xxhash64(F.lit(SEED + 1), F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket"), F.struct("*").alias("record"))
    shuffled = scattered.groupBy("shard", "bucket").agg(F.collect_list("record").alias("records")).select(
        "shard", "bucket", F.posexplode(F.shuffle("records", F.lit(SEED))).alias("place", "record"))
    shuffled.write.partitionBy("shard").parquet(path)
    written = spark.read.schema(shuffled.select("bucket", "place", "record", "shard").schema).parquet(path)
    counts = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    places = counts.select("shard", "bucket", before.alias("before"))
    if shards * buckets <= BROADCAST_BUCKETS:
        places = F.broadcast(places)
    return written.join(places, ["shard", "bucket"]).select(
        "shard", (F.col("before") + F.col("place")).alias("slot"), "record")
