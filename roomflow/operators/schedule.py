"""Class timetables: parsing, weekly coverage and dated class intervals.

Coverage joins use an explicit (room, weekday, minute-of-day) key: a weekly
schedule covers at most 7 x 1440 minutes per room, so the expanded side stays
bounded by the schedule, never by the sensor data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import add_micros, minute_of_day, strip, weekday

# Class time range token, e.g. 0800am-0850am (12am is hour 0, 12pm hour 12).
TIME_RANGE_PATTERN = r"^(\d{1,2})(\d{2})(am|pm)-(\d{1,2})(\d{2})(am|pm)$"
ENROLLMENT_PATTERN = r"^\d+/\d+$"
# Day letters: Monday, Tuesday, Wednesday, Thursday (R), Friday.
DAY_CODES = {"M": 0, "T": 1, "W": 2, "R": 3, "F": 4}
# Weekly schedule times H:MM or HH:MM.
CLOCK_PATTERN = r"^(\d{1,2}):(\d{2})$"

TIMETABLE_COLUMNS = ["line_id", "room_id", "course", "day_of_week", "start_minute", "end_minute", "enrolled",
                     "capacity"]


def _tokens(c: str | F.Column) -> F.Column:
    s = strip(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, r"\s+"))


def _clock_minutes(h: F.Column, m: F.Column, ampm: F.Column) -> F.Column:
    hour = h.cast("int") % 12 + F.when(ampm == "pm", F.lit(12)).otherwise(F.lit(0))
    return hour * 60 + m.cast("int")


def _ngrams(tokens: F.Column, n: int) -> F.Column:
    """All runs of n consecutive tokens, each joined by one space."""
    starts = F.sequence(F.lit(1), F.size(tokens) - F.lit(n - 1))
    return F.when(F.size(tokens) >= n, F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))
                  ).otherwise(F.array().cast("array<string>"))


def parse_timetable(lines: DataFrame, rooms: DataFrame) -> DataFrame:
    """Weekly class meetings per room from raw timetable lines.

    A line belongs to a room when the room name's tokens appear in it as
    consecutive whole tokens. Lines need five tokens and an enrolled/capacity
    token; a time range that does not parse (TBA) drops the line.
    """
    rn = rooms.select("room_id", F.array_join(_tokens("room_name"), " ").alias("room_key"),
                      F.size(_tokens("room_name")).alias("room_len"))
    lengths = sorted({r[0] for r in rn.select("room_len").distinct().collect() if r[0] and r[0] > 0})
    t = lines.select("line_id", _tokens("line").alias("tok"))
    t = t.where((F.size("tok") >= 5) & F.exists("tok", lambda x: x.rlike(ENROLLMENT_PATTERN)))
    grams = [_ngrams(F.col("tok"), n) for n in lengths]
    t = t.withColumn("gram", F.explode(F.array_distinct(F.flatten(F.array(*grams)))))
    t = t.join(rn.select("room_id", F.col("room_key").alias("gram")), "gram").drop("gram")
    enrol = F.get(F.filter("tok", lambda x: x.rlike(ENROLLMENT_PATTERN)), 0)
    tr = F.get(F.col("tok"), 3)
    t = t.select(
        "line_id", "room_id", F.concat_ws(" ", F.get(F.col("tok"), 0), F.get(F.col("tok"), 1)).alias("course"),
        F.when(tr.rlike(TIME_RANGE_PATTERN), _clock_minutes(
            F.regexp_extract(tr, TIME_RANGE_PATTERN, 1), F.regexp_extract(tr, TIME_RANGE_PATTERN, 2),
            F.regexp_extract(tr, TIME_RANGE_PATTERN, 3))).alias("start_minute"),
        F.when(tr.rlike(TIME_RANGE_PATTERN), _clock_minutes(
            F.regexp_extract(tr, TIME_RANGE_PATTERN, 4), F.regexp_extract(tr, TIME_RANGE_PATTERN, 5),
            F.regexp_extract(tr, TIME_RANGE_PATTERN, 6))).alias("end_minute"),
        F.split(enrol, "/")[0].cast("int").alias("enrolled"),
        F.split(enrol, "/")[1].cast("int").alias("capacity"),
        F.split(F.get(F.col("tok"), 4), "").alias("_days"))
    t = t.where(F.col("start_minute").isNotNull())
    day_map = F.create_map(*[x for k, v in DAY_CODES.items() for x in (F.lit(k), F.lit(v))])
    days = F.array_distinct(F.filter(F.transform("_days", lambda d: day_map[d]), lambda x: x.isNotNull()))
    return t.withColumn("day_of_week", F.explode(days)).select(*TIMETABLE_COLUMNS)


def expand_class_windows(timetable: DataFrame, range_start: str = "2026-01-05 00:00:00",
                         range_end: str = "2026-02-01 23:59:59") -> DataFrame:
    """Dated class intervals for every date in the range on the class's weekday."""
    lo = F.lit(range_start).cast("timestamp_ntz")
    hi = F.lit(range_end).cast("timestamp_ntz")
    d = timetable.withColumn("_date", F.explode(F.sequence(F.to_date(lo), F.to_date(hi))))
    d = d.where(F.weekday("_date") == F.col("day_of_week"))
    day = F.col("_date").cast("timestamp_ntz")
    d = d.select("line_id", "room_id",
                 add_micros(day, F.col("start_minute").cast("bigint") * F.lit(60_000_000)).alias("class_start"),
                 add_micros(day, F.col("end_minute").cast("bigint") * F.lit(60_000_000)).alias("class_end"),
                 "course", "enrolled")
    return d.where((F.col("class_end") >= lo) & (F.col("class_start") <= hi))


def class_blocks_for_day(timetable: DataFrame, day: str = "2026-01-14") -> DataFrame:
    """Dated class blocks of each room on one day, ranked by start time."""
    d = F.lit(day).cast("date")
    t = timetable.where(F.col("day_of_week") == F.weekday(d))
    base = d.cast("timestamp_ntz")
    t = t.select("room_id", "line_id", "course",
                 add_micros(base, F.col("start_minute").cast("bigint") * F.lit(60_000_000)).alias("block_start"),
                 add_micros(base, F.col("end_minute").cast("bigint") * F.lit(60_000_000)).alias("block_end"))
    w = Window.partitionBy("room_id").orderBy("block_start", "course", "line_id")
    return t.withColumn("rank_no", F.row_number().over(w).cast("int"))


def weekly_coverage(timetable: DataFrame) -> DataFrame:
    """Per (room, weekday, minute of day): enrollment, class count and courses in session."""
    x = timetable.where(F.col("end_minute") > F.col("start_minute")).select(
        "room_id", "day_of_week", "course", "enrolled", "start_minute",
        F.explode(F.sequence(F.col("start_minute"), F.col("end_minute") - 1)).alias("minute"))
    return x.groupBy("room_id", "day_of_week", "minute").agg(
        F.sum(F.coalesce(F.col("enrolled"), F.lit(0))).cast("bigint").alias("enrolled_total"),
        F.count(F.lit(1)).alias("class_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start_minute", "course"))),
                                 lambda s: s["course"]), ", ").alias("courses"))


def schedule_context(rows: DataFrame, timetable: DataFrame, capacity: int = 60, keep: tuple = ()) -> DataFrame:
    """Classes in session at each bucket, with enrollment, scheduled count and occupied flag, and the columns `keep` of the rows."""
    cov = weekly_coverage(timetable)
    r = rows.select("room_id", "ts", *keep, weekday("ts").alias("day_of_week"), minute_of_day("ts").alias("minute"))
    j = r.join(cov, ["room_id", "day_of_week", "minute"], "left")
    enrolled = F.coalesce("enrolled_total", F.lit(0).cast("bigint"))
    count = F.coalesce("class_count", F.lit(0).cast("bigint"))
    sched = F.least(enrolled, F.lit(capacity).cast("bigint"))
    return j.select(
        "room_id", "ts", *keep, enrolled.alias("enrolled_total"), count.alias("class_count"),
        F.coalesce("courses", F.lit("")).alias("courses"), (count > 0).alias("in_class"),
        sched.alias("scheduled_count"), (sched / F.lit(float(capacity))).alias("enrollment_ratio"),
        (sched > 0).alias("occupied"))


def occupancy_level() -> F.Column:
    """Low, medium or high occupancy from the enrollment ratio of a bucket's context."""
    return (F.when(F.col("class_count") == 0, F.lit("low"))
            .when(F.col("enrollment_ratio") >= 0.70, F.lit("high"))
            .when(F.col("enrollment_ratio") >= 0.30, F.lit("medium")).otherwise(F.lit("low")))


def schedule_labels(context: DataFrame) -> DataFrame:
    """Low / medium / high occupancy from the enrollment ratio, with the label's source."""
    src = F.when(F.col("class_count") == 0, F.lit("schedule_no_class")).otherwise(F.lit("schedule_enrollment"))
    return context.select("room_id", "ts", occupancy_level().alias("level"), src.alias("label_source"))


def _clock(c: str) -> F.Column:
    s = strip(c)
    h = F.regexp_extract(s, CLOCK_PATTERN, 1).cast("int")
    m = F.regexp_extract(s, CLOCK_PATTERN, 2).cast("int")
    return F.when(s.rlike(CLOCK_PATTERN) & (h <= 23) & (m <= 59), h * 60 + m)


def valid_room_schedule(room_schedule: DataFrame) -> DataFrame:
    s = room_schedule.select("room_id", "day_of_week", _clock("start_time").alias("start_minute"),
                             _clock("end_time").alias("end_minute"))
    return s.where(F.col("day_of_week").between(0, 6) & F.col("start_minute").isNotNull()
                   & F.col("end_minute").isNotNull() & (F.col("start_minute") < F.col("end_minute")))


def class_time_flag(rows: DataFrame, room_schedule: DataFrame) -> DataFrame:
    """1.0 inside a scheduled class, 0.0 outside, null for rooms without a usable schedule."""
    v = valid_room_schedule(room_schedule)
    covered = v.select("room_id", "day_of_week", F.explode(F.sequence(
        F.col("start_minute"), F.col("end_minute") - 1)).alias("minute")).distinct().withColumn(
        "_hit", F.lit(True))
    has = v.select("room_id").distinct().withColumn("_has", F.lit(True))
    r = rows.select("room_id", "ts", weekday("ts").alias("day_of_week"), minute_of_day("ts").alias("minute"))
    j = r.join(covered, ["room_id", "day_of_week", "minute"], "left").join(has, "room_id", "left")
    flag = F.when(F.col("_has").isNull(), F.lit(None).cast("double")).when(
        F.col("_hit"), F.lit(1.0)).otherwise(F.lit(0.0))
    return j.select("room_id", "ts", flag.alias("class_time"))
