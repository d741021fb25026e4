"""Streaming five-minute CO2, airflow and steady-state occupancy per room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.functions.expressions import clip, floor_to_bucket, midnight, parse_decimal

ALLOWANCE_HOURS = 48
#: Hours by which a later run may bring readings that arrived before those of the run before.
DISORDER_HOURS = 1
BUCKET_MINUTES = 5
#: A query with a single state, as here, may follow two watermarks where this is off.
TWO_WATERMARKS = "spark.sql.streaming.statefulOperator.allowMultiple"
POINTS = {"Zone CO2": "co2", "Discharge Air Flow": "flow"}
RESULT_COLUMNS = ["room_id", "bucket_start", "co2_ppm", "flow_cfm", "readings", "occ_est"]


def counted_readings(raw: DataFrame) -> DataFrame:
    """Parsed CO2 and airflow readings with their bucket, kept only if they arrived
    within the allowance after the bucket's end (a per-row rule, so arrival
    order does not matter)."""
    r = raw.where(F.col("date_time").isNotNull() & F.col("point_display_name").isin(list(POINTS)))
    r = r.select("room_id", F.col("date_time").cast("timestamp_ntz").alias("ts"),
                 F.col("point_display_name").alias("point"), parse_decimal("value").alias("reading"),
                 "device_name", "point_field", F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))
    r = r.withColumn("bucket_start", floor_to_bucket("ts", midnight("ts"), BUCKET_MINUTES))
    deadline = F.timestamp_add("MINUTE", F.lit(BUCKET_MINUTES + 60 * ALLOWANCE_HOURS), F.col("bucket_start"))
    return r.where(F.col("ingested_at") <= deadline)


def bucket_aggregate(counted: DataFrame) -> DataFrame:
    g = counted.groupBy("room_id", "bucket_start").agg(
        F.avg(F.when(F.col("point") == "Zone CO2", F.col("reading"))).alias("co2_ppm"),
        F.avg(F.when(F.col("point") == "Discharge Air Flow", F.col("reading"))).alias("flow_cfm"),
        F.count("reading").alias("readings"))
    return g.where(F.col("readings") > 0)


def with_estimate(g: DataFrame) -> DataFrame:
    est = clip(F.col("flow_cfm") * 0.471947 * F.greatest(F.col("co2_ppm") - 415.0, F.lit(0.0)) / 5000.0, 0.0, 45.0)
    return g.select("room_id", "bucket_start", "co2_ppm", "flow_cfm", "readings",
                    F.when(F.col("co2_ppm").isNotNull() & F.col("flow_cfm").isNotNull(), est).alias("occ_est"))


def batch_room_occupancy(raw: DataFrame) -> DataFrame:
    """The same result computed in one batch over every row (the stream's final state)."""
    c = counted_readings(raw).dropDuplicates(["room_id", "ts", "point", "reading", "device_name", "point_field"])
    return with_estimate(bucket_aggregate(c))


def stream_room_occupancy(spark: SparkSession, source: str, finished: str, checkpoint: str, schema,
                          available_now: bool = True):
    """Streaming job: one state per (room, bucket) holds its distinct readings; finished buckets go to a table.

    Arrival decides when a bucket closes: once a reading has arrived that is later than every arrival that could count
    for the bucket, by DISORDER_HOURS more, the bucket is written and freed from the state. So a reading dated far
    ahead of its arrival closes nothing. Files that lie in the source when a run starts are read as one batch, so
    their order doesn't matter; files of a later run hold later arrivals. `final_result` adds the buckets still open.
    """
    delay = f"{(ALLOWANCE_HOURS + DISORDER_HOURS) * 60 + BUCKET_MINUTES} minutes"
    c = counted_readings(spark.readStream.schema(schema).parquet(source)).where(F.col("reading").isNotNull())
    c = c.withColumn("_arrival", F.col("ingested_at").cast("timestamp")).withWatermark("_arrival", delay)
    # Spark closes a state by the slower of both watermarks, and that of the buckets alone would follow their dates.
    c = c.withColumn("_event", F.col("bucket_start").cast("timestamp")).withWatermark("_event", delay)
    distinct = F.collect_set(F.struct("ts", "point", "reading", "device_name", "point_field"))
    g = c.groupBy("room_id", "bucket_start", "_event").agg(distinct.alias("held"))
    values = lambda point: F.transform(F.filter("held", lambda r: r["point"] == point), lambda r: r["reading"])
    mean = lambda xs: F.when(F.size(xs) > 0, F.aggregate(xs, F.lit(0.0), lambda total, x: total + x) / F.size(xs))
    g = g.select("room_id", "bucket_start", mean(values("Zone CO2")).alias("co2_ppm"), mean(values("Discharge Air Flow")).alias("flow_cfm"),
                 F.size("held").cast("long").alias("readings"))
    w = with_estimate(g).writeStream.outputMode("append").format("parquet").option("path", finished).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    before = spark.conf.get(TWO_WATERMARKS)
    spark.conf.set(TWO_WATERMARKS, "false")
    try:
        return w.start()  # the query keeps the settings of its start
    finally:
        spark.conf.set(TWO_WATERMARKS, before)


def final_result(raw: DataFrame, finished: DataFrame) -> DataFrame:
    """The finished buckets and those still open, which are computed from the readings since the last finished one."""
    done = finished.agg(F.max("bucket_start")).first()[0]
    if done is None:
        return batch_room_occupancy(raw)
    still_open = batch_room_occupancy(raw.where(F.col("date_time") >= F.lit(done))).where(F.col("bucket_start") > F.lit(done))
    return finished.select(*RESULT_COLUMNS).unionByName(still_open.select(*RESULT_COLUMNS))
