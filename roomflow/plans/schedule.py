"""Jobs over class timetables and weekly room schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import schedule
from roomflow.plans.sensing import BUILD_SENSOR_FRAMES_SQL, RESAMPLE_MEAN_SQL, resample_mean, sensor_frames
from roomflow.sources.tables import read_table


_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"
_RANGE = r"^(\d{1,2})(\d{2})(am|pm)-(\d{1,2})(\d{2})(am|pm)$"


def _clock_sql(h: int, m: int, ampm: int) -> str:
    return (f"((CAST(regexp_extract(tr, '{_RANGE}', {h}) AS INTEGER) % 12) + CASE WHEN regexp_extract(tr, "
            f"'{_RANGE}', {ampm}) = 'pm' THEN 12 ELSE 0 END) * 60 + CAST(regexp_extract(tr, '{_RANGE}', {m}) AS INTEGER)")


# Weekly class meetings per room parsed from the raw timetable lines, as DuckDB SQL.
PARSE_TIMETABLE_SQL = rf"""
WITH l AS (
  SELECT line_id, CASE WHEN {_TRIM.format("line")} = '' THEN []::VARCHAR[]
                       ELSE string_split_regex({_TRIM.format("line")}, '\s+') END AS tok
  FROM timetable_lines),
k AS (SELECT * FROM l WHERE len(tok) >= 5 AND len(list_filter(tok, lambda x: regexp_matches(x, '^\d+/\d+$'))) > 0),
rm AS (SELECT room_id, array_to_string(string_split_regex({_TRIM.format("room_name")}, '\s+'), ' ') AS rn
       FROM rooms WHERE {_TRIM.format("room_name")} <> ''),
m AS (SELECT k.line_id, rm.room_id, k.tok FROM k JOIN rm
        ON contains(' ' || array_to_string(k.tok, ' ') || ' ', ' ' || rm.rn || ' ')),
p AS (SELECT line_id, room_id, tok[1] || ' ' || tok[2] AS course, tok[4] AS tr, tok[5] AS days,
             list_filter(tok, lambda x: regexp_matches(x, '^\d+/\d+$'))[1] AS enrol FROM m),
q AS (SELECT line_id, room_id, course, {_clock_sql(1, 2, 3)} AS start_minute, {_clock_sql(4, 5, 6)} AS end_minute,
             CAST(split_part(enrol, '/', 1) AS INTEGER) AS enrolled,
             CAST(split_part(enrol, '/', 2) AS INTEGER) AS capacity,
             list_distinct(list_filter(list_transform(string_split(days, ''), lambda c: CASE c WHEN 'M' THEN 0
               WHEN 'T' THEN 1 WHEN 'W' THEN 2 WHEN 'R' THEN 3 WHEN 'F' THEN 4 END), lambda x: x IS NOT NULL)) AS dl
      FROM p WHERE regexp_matches(tr, '{_RANGE}'))
SELECT line_id, room_id, course, CAST(unnest(dl) AS INTEGER) AS day_of_week, start_minute, end_minute, enrolled,
       capacity
FROM q
"""


# Dated class intervals over the default four weeks, as DuckDB SQL.
EXPAND_CLASS_WINDOWS_SQL = f"""
WITH t AS ({PARSE_TIMETABLE_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2026-01-05', DATE '2026-02-01', INTERVAL 1 DAY)) AS DATE) AS day),
w AS (SELECT t.line_id, t.room_id, CAST(d.day AS TIMESTAMP) + to_minutes(t.start_minute) AS class_start,
             CAST(d.day AS TIMESTAMP) + to_minutes(t.end_minute) AS class_end, t.course, t.enrolled
      FROM t JOIN d ON isodow(d.day) - 1 = t.day_of_week)
SELECT * FROM w
WHERE class_end >= TIMESTAMP '2026-01-05 00:00:00' AND class_start <= TIMESTAMP '2026-02-01 23:59:59'
"""

# Class blocks of each room on 2026-01-14, ranked by start, course and line.
CLASS_BLOCKS_FOR_DAY_SQL = f"""
WITH t AS ({PARSE_TIMETABLE_SQL}),
b AS (SELECT room_id, line_id, course, TIMESTAMP '2026-01-14 00:00:00' + to_minutes(start_minute) AS block_start,
             TIMESTAMP '2026-01-14 00:00:00' + to_minutes(end_minute) AS block_end
      FROM t WHERE day_of_week = isodow(DATE '2026-01-14') - 1)
SELECT *, CAST(row_number() OVER (PARTITION BY room_id ORDER BY block_start, course, line_id) AS INTEGER) AS rank_no
FROM b
"""


def context_sql(rows_sql: str, capacity: int = 60) -> str:
    """DuckDB SQL of the timetable context of every (room_id, ts) row of `rows_sql`."""
    return f"""
WITH g AS (SELECT room_id, ts FROM ({rows_sql})),
t AS ({PARSE_TIMETABLE_SQL}),
j AS (SELECT g.room_id, g.ts, t.enrolled, t.course, t.start_minute FROM g JOIN t
        ON g.room_id = t.room_id AND t.day_of_week = isodow(g.ts) - 1
       AND t.start_minute <= hour(g.ts) * 60 + minute(g.ts) AND hour(g.ts) * 60 + minute(g.ts) < t.end_minute),
a AS (SELECT room_id, ts, SUM(COALESCE(enrolled, 0)) AS enrolled_total, COUNT(*) AS class_count,
             string_agg(course, ', ' ORDER BY start_minute, course) AS courses
      FROM j GROUP BY room_id, ts),
c AS (SELECT g.room_id, g.ts, CAST(COALESCE(a.enrolled_total, 0) AS BIGINT) AS enrolled_total,
             CAST(COALESCE(a.class_count, 0) AS BIGINT) AS class_count, COALESCE(a.courses, '') AS courses
      FROM g LEFT JOIN a ON g.room_id = a.room_id AND g.ts = a.ts)
SELECT room_id, ts, enrolled_total, class_count, courses, class_count > 0 AS in_class,
       LEAST(enrolled_total, {capacity}) AS scheduled_count,
       LEAST(enrolled_total, {capacity}) / {float(capacity)} AS enrollment_ratio,
       LEAST(enrolled_total, {capacity}) > 0 AS occupied
FROM c
"""


# Timetable context of every five-minute bucket (capacity 60), as DuckDB SQL.
SCHEDULE_CONTEXT_SQL = context_sql(RESAMPLE_MEAN_SQL)

# Low / medium / high label of every five-minute bucket from the enrollment ratio.
SCHEDULE_LABELS_SQL = f"""
WITH c AS ({SCHEDULE_CONTEXT_SQL})
SELECT room_id, ts,
       CASE WHEN class_count = 0 THEN 'low' WHEN enrollment_ratio >= 0.70 THEN 'high'
            WHEN enrollment_ratio >= 0.30 THEN 'medium' ELSE 'low' END AS level,
       CASE WHEN class_count = 0 THEN 'schedule_no_class' ELSE 'schedule_enrollment' END AS label_source
FROM c
"""


def _clock_of(c: str) -> str:
    t = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    h = rf"CAST(regexp_extract({t}, '^(\d{{1,2}}):(\d{{2}})$', 1) AS INTEGER)"
    m = rf"CAST(regexp_extract({t}, '^(\d{{1,2}}):(\d{{2}})$', 2) AS INTEGER)"
    return rf"CASE WHEN regexp_matches({t}, '^(\d{{1,2}}):(\d{{2}})$') AND {h} <= 23 AND {m} <= 59 THEN {h} * 60 + {m} END"


def _class_time_sql() -> str:
    return f"""
WITH f AS ({BUILD_SENSOR_FRAMES_SQL}),
s AS (SELECT room_id, day_of_week, {_clock_of("start_time")} AS sm, {_clock_of("end_time")} AS em FROM room_schedule),
v AS (SELECT * FROM s WHERE day_of_week BETWEEN 0 AND 6 AND sm IS NOT NULL AND em IS NOT NULL AND sm < em),
has AS (SELECT DISTINCT room_id FROM v),
hit AS (SELECT DISTINCT f.room_id, f.ts FROM f JOIN v ON f.room_id = v.room_id AND v.day_of_week = isodow(f.ts) - 1
          AND v.sm <= hour(f.ts) * 60 + minute(f.ts) AND hour(f.ts) * 60 + minute(f.ts) < v.em)
SELECT f.room_id, f.ts,
       CASE WHEN has.room_id IS NULL THEN NULL WHEN hit.ts IS NOT NULL THEN 1.0 ELSE 0.0 END AS class_time
FROM f LEFT JOIN has ON f.room_id = has.room_id LEFT JOIN hit ON f.room_id = hit.room_id AND f.ts = hit.ts
"""


# Weekly-schedule class flag of every sensor-frame bucket, as DuckDB SQL.
CLASS_TIME_FLAG_SQL = _class_time_sql()


def timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.parse_timetable(read_table(spark, data_dir, "timetable_lines"),
                                    read_table(spark, data_dir, "rooms"))


def parse_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly class meetings per room parsed from raw timetable lines."""
    return timetable(spark, data_dir)


def class_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.expand_class_windows(timetable(spark, data_dir))


def expand_class_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated class intervals over the data's four weeks."""
    return class_windows(spark, data_dir)


def class_blocks_for_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class blocks of each room on one chosen day, ranked by start."""
    return schedule.class_blocks_for_day(timetable(spark, data_dir))


def context(spark: SparkSession, data_dir: str, width_minutes: int = 5) -> DataFrame:
    return schedule.schedule_context(resample_mean(spark, data_dir, width_minutes), timetable(spark, data_dir))


def schedule_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timetable context of every 5-minute bucket."""
    return context(spark, data_dir)


def schedule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / medium / high label per bucket from the enrollment ratio."""
    return schedule.schedule_labels(context(spark, data_dir))


def class_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-time flag of every sensor-frame bucket from the weekly room schedule."""
    return schedule.class_time_flag(sensor_frames(spark, data_dir), read_table(spark, data_dir, "room_schedule"))
