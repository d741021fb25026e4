"""Audit of raw point history: what each sensor point of an export is worth before it is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import minutes_between, parse_decimal, strip
from roomflow.sources.tables import require_columns

LATE_AFTER_HOURS = 48
_SUMS = ["rows", "empty_values", "text_values", "late_rows"]


def point_quality(raw: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """One row per (room, point): unreadable times and values, repeats, conflicts, late rows and the longest silence.

    Rows without a time count only in `total_rows` and `bad_times`. `repeats` are rows beyond the distinct readings,
    `conflicts` are instants at which one device field reports two or more different numbers, and `longest_gap_min`
    lies between neighbouring times that have a number. Silences are first measured inside each day, so that no window
    holds a point's whole history.
    """
    require_columns(raw, ["room_id", "date_time", "point_display_name", "value", "ingested_at"], "point history")
    value, number = strip("value"), parse_decimal("value")
    blank = value.isNull() | (value == "") | (F.lower(value) == "nan")
    timed = F.col("date_time").isNotNull()
    arrival = F.timestamp_add("HOUR", F.lit(late_after_hours), F.col("ts"))
    point = ["room_id", "point"]
    rows = raw.select(
        "room_id", F.col("point_display_name").alias("point"), F.col("date_time").cast("timestamp_ntz").alias("ts"),
        *(F.when(timed, c).alias(n) for n, c in (("device_name", F.col("device_name")), ("point_field", F.col("point_field")), ("reading", number))),
        blank.alias("blank"), (~blank & number.isNull()).alias("text"), F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))
    readings = rows.groupBy(*point, "ts", "device_name", "point_field", "reading").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("blank").alias("empty_values"), F.count_if("text").alias("text_values"),
        F.count_if(F.col("ingested_at") > arrival).alias("late_rows"))
    fields = readings.groupBy(*point, "ts", "device_name", "point_field").agg(
        *(F.sum(c).alias(c) for c in _SUMS), F.count(F.lit(1)).alias("distinct"), F.count("reading").alias("numbers"))
    instants = fields.groupBy(*point, "ts").agg(
        *(F.sum(c).alias(c) for c in (*_SUMS, "distinct")), F.count_if(F.col("numbers") > 1).alias("conflicts"),
        F.when(F.max("numbers") > 0, F.col("ts")).alias("number_ts"))

    in_day = Window.partitionBy(*point, F.to_date("ts")).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    days = instants.withColumn("gap", minutes_between("number_ts", F.last("number_ts", ignorenulls=True).over(in_day))).groupBy(
        *point, F.to_date("ts").alias("day")).agg(
        *(F.sum(c).alias(c) for c in (*_SUMS, "distinct", "conflicts")), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("number_ts").alias("first_number"), F.max("number_ts").alias("last_number"), F.max("gap").alias("gap"))
    before = Window.partitionBy(*point).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("night", minutes_between("first_number", F.last("last_number", ignorenulls=True).over(before)))

    dated = F.col("day").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(dated, F.col(c))), F.lit(0))
    return days.groupBy(*point).agg(
        F.sum("rows").alias("total_rows"), F.coalesce(F.sum(F.when(~dated, F.col("rows"))), F.lit(0)).alias("bad_times"),
        total("empty_values").alias("empty_values"), total("text_values").alias("text_values"),
        (total("rows") - total("distinct")).alias("repeats"), total("conflicts").alias("conflicts"),
        total("late_rows").alias("late_rows"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.greatest(F.max("gap"), F.max("night")).alias("longest_gap_min"))
