"""How well ventilation and the CO2-based head count follow the class timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import clip, minute_of_day, pearson, weekday
from roomflow.operators.schedule import weekly_coverage

EMPTY_UP_TO = 2
BUCKET_MINUTES = 5


def empty_room_ventilation(air: DataFrame, timetable: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per air handler, weekday and hour: the air that empty rooms get, and the minutes in which all its rooms are empty.

    `air` has room_id, ts, flow_cfm and people_est per five-minute bucket; buckets without airflow are left out. A room
    is empty while at most two people are estimated and no class is on; without an estimate it doesn't count as empty.
    Rooms without an air handler form one group.
    """
    rows = air.where(F.col("flow_cfm").isNotNull()).withColumns({
        "day_of_week": weekday("ts"), "hour_of_day": F.hour("ts"), "minute": minute_of_day("ts")})
    classes = weekly_coverage(timetable).select("room_id", "day_of_week", "minute", F.lit(True).alias("in_class"))
    rows = rows.join(classes, ["room_id", "day_of_week", "minute"], "left").join(rooms.select("room_id", "air_handler"), "room_id", "left")
    empty = F.coalesce(F.col("people_est") <= EMPTY_UP_TO, F.lit(False)) & F.col("in_class").isNull()
    rows = rows.withColumns({"empty": empty, "air": F.col("flow_cfm") * BUCKET_MINUTES})

    hour = ["air_handler", "day_of_week", "hour_of_day"]
    by_room = rows.groupBy(*hour, "room_id").agg(
        F.count(F.lit(1)).alias("buckets"), F.count_if("empty").alias("empty_buckets"), F.sum("air").alias("air_ft3"),
        F.sum(F.when(F.col("empty"), F.col("air")).otherwise(0.0)).alias("empty_air_ft3")).withColumn("room_count", F.lit(1))
    by_start = rows.groupBy(*hour, "ts").agg(F.bool_and("empty").alias("idle")).where("idle").select(
        *hour, F.lit(BUCKET_MINUTES).alias("idle_minutes"))
    sums = ["room_count", "buckets", "empty_buckets", "air_ft3", "empty_air_ft3", "idle_minutes"]
    return by_room.drop("room_id").unionByName(by_start, allowMissingColumns=True).groupBy(*hour).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))


def response_lag(estimates: DataFrame, timetable: DataFrame, longest_minutes: int = 60, step_minutes: int = 5,
                 most_people: int = 45, capacity: int = 60) -> DataFrame:
    """Correlation of each room's estimated head count with the count that its timetable gave some minutes earlier.

    One row per room and lag. `is_best` marks the smallest lag with the room's highest correlation, to six places;
    where either side never changes, the correlation is null.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(longest_minutes), F.lit(step_minutes))).alias("lag_minutes")
    rows = estimates.where(F.col("people_est").isNotNull()).select("room_id", "ts", clip("people_est", 0.0, float(most_people)).alias("people"), lags)
    then = F.timestamp_add("MINUTE", -F.col("lag_minutes"), F.col("ts"))
    rows = rows.select("room_id", "lag_minutes", "people", weekday(then).alias("day_of_week"), minute_of_day(then).alias("minute"))
    enrolled = weekly_coverage(timetable).select("room_id", "day_of_week", "minute", F.least("enrolled_total", F.lit(capacity)).cast("double").alias("scheduled"))
    pairs = rows.join(enrolled, ["room_id", "day_of_week", "minute"], "left").withColumn("scheduled", F.coalesce("scheduled", F.lit(0.0)))
    varies = (F.min("people") < F.max("people")) & (F.min("scheduled") < F.max("scheduled"))
    found = pairs.groupBy("room_id", "lag_minutes").agg(
        F.count(F.lit(1)).alias("n_rows"), F.when(varies, pearson("people", "scheduled")).alias("correlation"))
    best = Window.partitionBy("room_id").orderBy(F.round("correlation", 6).desc_nulls_last(), "lag_minutes")
    return found.withColumn("is_best", F.col("correlation").isNotNull() & (F.row_number().over(best) == 1))
