"""Jobs that compare airflow and estimated head counts with the class timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import physics, ventilation
from roomflow.plans.estimates import ACH_OCCUPANCY_SQL, ach_occupancy
from roomflow.plans.schedule import PARSE_TIMETABLE_SQL, timetable
from roomflow.plans.sensing import FUSE_SOURCES_SQL, fused_series
from roomflow.session import materialize
from roomflow.sources.tables import read_table

# Air to empty rooms per air handler, weekday and hour, as DuckDB SQL.
EMPTY_ROOM_VENTILATION_SQL = f"""
WITH t AS ({PARSE_TIMETABLE_SQL}),
b AS (SELECT r.air_handler, f.room_id, f.ts, f.flow_cfm, CAST(isodow(f.ts) - 1 AS INTEGER) AS day_of_week,
             CAST(hour(f.ts) AS INTEGER) AS hour_of_day,
             COALESCE(e.people_est <= 2, false) AND NOT EXISTS (
               SELECT 1 FROM t WHERE t.room_id = f.room_id AND t.day_of_week = isodow(f.ts) - 1
                 AND hour(f.ts) * 60 + minute(f.ts) >= t.start_minute AND hour(f.ts) * 60 + minute(f.ts) < t.end_minute) AS is_empty
      FROM ({FUSE_SOURCES_SQL}) f JOIN ({ACH_OCCUPANCY_SQL}) e USING (room_id, ts) LEFT JOIN rooms r ON r.room_id = f.room_id
      WHERE f.flow_cfm IS NOT NULL),
s AS (SELECT *, bool_and(is_empty) OVER (PARTITION BY air_handler, ts) AS idle FROM b)
SELECT air_handler, day_of_week, hour_of_day, COUNT(DISTINCT room_id) AS room_count, COUNT(*) AS buckets,
       COUNT(*) FILTER (WHERE is_empty) AS empty_buckets, SUM(flow_cfm * 5) AS air_ft3,
       COALESCE(SUM(flow_cfm * 5) FILTER (WHERE is_empty), 0) AS empty_air_ft3, 5 * COUNT(DISTINCT ts) FILTER (WHERE idle) AS idle_minutes
FROM s GROUP BY ALL
"""

# Correlation of the estimated with the scheduled head count at each lag, as DuckDB SQL.
SCHEDULE_RESPONSE_LAG_SQL = f"""
WITH t AS ({PARSE_TIMETABLE_SQL}),
p AS (SELECT room_id, LEAST(GREATEST(people_est, 0), 45) AS people, CAST(lag AS INTEGER) AS lag_minutes, ts - to_minutes(lag) AS moment
      FROM ({ACH_OCCUPANCY_SQL}), generate_series(0, 60, 5) g(lag) WHERE people_est IS NOT NULL),
m AS (SELECT DISTINCT room_id, isodow(moment) - 1 AS dow, hour(moment) * 60 + minute(moment) AS minute FROM p),
c AS (SELECT m.room_id, m.dow, m.minute, LEAST(SUM(enrolled), 60) AS scheduled
      FROM m JOIN t ON t.room_id = m.room_id AND t.day_of_week = m.dow AND m.minute >= t.start_minute AND m.minute < t.end_minute
      GROUP BY ALL),
j AS (SELECT p.*, COALESCE(c.scheduled, 0) AS scheduled FROM p LEFT JOIN c
        ON c.room_id = p.room_id AND c.dow = isodow(moment) - 1 AND c.minute = hour(moment) * 60 + minute(moment)),
k AS (SELECT room_id, lag_minutes, COUNT(*) AS n_rows,
             CASE WHEN MIN(people) < MAX(people) AND MIN(scheduled) < MAX(scheduled) THEN corr(people, scheduled) END AS correlation
      FROM j GROUP BY ALL)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
         PARTITION BY room_id ORDER BY round(correlation, 6) DESC NULLS LAST, lag_minutes) = 1 AS is_best
FROM k
"""


def empty_room_ventilation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much air goes to empty rooms, per air handler, weekday and hour."""
    fused, rooms = materialize(fused_series(spark, data_dir)), read_table(spark, data_dir, "rooms")
    air = fused.select("room_id", "ts", "flow_cfm").join(physics.ach_occupancy(fused, rooms), ["room_id", "ts"])
    return ventilation.empty_room_ventilation(air, timetable(spark, data_dir), rooms)


def schedule_response_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each room's estimated head count trails its timetable, up to an hour."""
    return ventilation.response_lag(ach_occupancy(spark, data_dir), timetable(spark, data_dir))
