"""Whole-building hourly energy: daily totals by period, moving average and profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import add_micros, to_micros

WORK_HOURS_PERIOD = (9, 17)    # weekday hours counted as "Working Hours", inclusive
WORK_HOURS_PROFILE = (6, 17)   # hours counted as work hours in the profile, every day


def clean_energy(hourly: DataFrame) -> DataFrame:
    """Exact repeated rows count once, null readings are ignored, and each row gets its hour."""
    h = hourly.dropDuplicates().where(F.col("kwh").isNotNull())
    return h.withColumn("hour_ts", add_micros(F.col("start_of_day").cast("timestamp_ntz"),
                                              F.col("hour_of_day").cast("bigint") * F.lit(3_600_000_000)))


def _weekend(ts: str) -> F.Column:
    return F.weekday(F.col(ts)) >= 5


def daily_energy_by_period(hourly: DataFrame) -> DataFrame:
    """kWh per meter, day and period (Weekend, Working Hours, Unoccupied Hours)."""
    h = clean_energy(hourly)
    hr = F.hour("hour_ts")
    period = (F.when(_weekend("hour_ts"), F.lit("Weekend"))
              .when(hr.between(*WORK_HOURS_PERIOD), F.lit("Working Hours"))
              .otherwise(F.lit("Unoccupied Hours")))
    return h.groupBy("meter_id", F.to_date("hour_ts").alias("day_date"), period.alias("period")).agg(
        F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("hours"))


def energy_moving_average(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing moving average over (h - 24 h, h], measured in time, per meter."""
    h = clean_energy(hourly).withColumn("_t", to_micros("hour_ts"))
    span = hours * 3_600_000_000
    w = Window.partitionBy("meter_id").orderBy("_t").rangeBetween(-(span - 1), 0)
    return h.select("meter_id", "hour_ts", "kwh", F.avg("kwh").over(w).alias("kwh_24h"),
                    F.count("kwh").over(w).alias("hours_in_window"))


def building_energy_report(hourly: DataFrame) -> DataFrame:
    """Per meter: span, hour count, peak hour, and mean load by work/off hours and weekday/weekend."""
    h = clean_energy(hourly)
    hr = F.hour("hour_ts")
    work = hr.between(*WORK_HOURS_PROFILE)
    wkend = _weekend("hour_ts")
    peak = F.min_by(F.struct(F.col("kwh").alias("k"), F.col("hour_ts").alias("t")),
                    F.struct((-F.col("kwh")).alias("k"), F.col("hour_ts").alias("t")))
    g = h.groupBy("meter_id").agg(
        F.min("building").alias("building"),
        F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour"),
        F.count(F.lit(1)).alias("hours"), peak.alias("_peak"),
        F.avg(F.when(work, F.col("kwh"))).alias("work_mean"),
        F.avg(F.when(~work, F.col("kwh"))).alias("off_mean"),
        F.avg(F.when(~wkend, F.col("kwh"))).alias("weekday_mean"),
        F.avg(F.when(wkend, F.col("kwh"))).alias("weekend_mean"))
    return g.select("meter_id", "building", "first_hour", "last_hour", "hours",
                    F.col("_peak.k").alias("peak_kwh"), F.col("_peak.t").alias("peak_hour"),
                    "work_mean", "off_mean", "weekday_mean", "weekend_mean")


ENERGY_EXPORT_SCHEMA = "hour_of_day int, start_of_day string, kwh double"
# A data line of the export: hour, ISO start of day, kWh.
ENERGY_LINE_PATTERN = r"^\s*\d{1,2}\s*,\s*\d{4}-\d{2}-\d{2}"


def read_energy_export(spark: SparkSession, path: str, meter_id: int | None = None, building: str | None = None) -> DataFrame:
    """Read a building energy CSV export whose header follows two filter lines.

    The export has two filter lines, a header `HOUR(...),START_OF_DAY(...),Sum
    of kwh...`, then one line per hour. Lines are read as text and data lines
    are told apart by pattern, so the file may be split across tasks without
    losing its header. Without `meter_id`, `path` is a folder with the exports
    of each meter in a folder of its own, named `meter_id=.../building=...`.
    """
    t = spark.read.text(path)
    data = t.where(F.col("value").rlike(ENERGY_LINE_PATTERN))
    meter, place = (F.col("meter_id"), F.col("building")) if meter_id is None else (F.lit(meter_id), F.lit(building))
    parsed = data.select(meter.cast("bigint").alias("meter_id"), place.cast("string").alias("building"),
                         F.from_csv(F.col("value"), ENERGY_EXPORT_SCHEMA).alias("r")).select("meter_id", "building", "r.*")
    day = F.to_timestamp_ntz(F.regexp_replace(F.trim(F.col("start_of_day")), "T", " "))
    return parsed.select("meter_id", "building", day.alias("start_of_day"), "hour_of_day", "kwh")
