"""Jobs that turn raw point history into clean readings and regular sensor series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import point_quality, readings, timeseries
from roomflow.session import reuse, scratch_path
from roomflow.sources.tables import read_table


# Clean readings as DuckDB SQL: readable times, strictly numeric values, repeats once.
INGEST_POINT_HISTORY_SQL = r"""
WITH t AS (
  SELECT room_id, CAST(date_time AS TIMESTAMP) AS ts, point_display_name AS point,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v, unit, device_name, point_field
  FROM point_history WHERE date_time IS NOT NULL)
SELECT room_id, ts, point,
       CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(v AS DOUBLE) END AS reading,
       MIN(unit) AS unit, device_name, point_field
FROM t GROUP BY room_id, ts, point, reading, device_name, point_field
"""


_GRID_SIGNALS = [("Zone CO2", "co2_ppm"), ("Discharge Air Flow", "flow_cfm"), ("Zone Air Humid", "humidity_pct"),
                 ("Zone Temp", "temp_f"), ("VOC", "voc")]
_GRID_COLUMNS = [c for _, c in _GRID_SIGNALS]


def resample_sql(width_minutes: int) -> str:
    """DuckDB SQL of the dense midnight-aligned grid of bucket means at one width."""
    step = width_minutes * 60_000_000
    cases = " ".join(f"WHEN '{p}' THEN '{c}'" for p, c in _GRID_SIGNALS)
    pivots = ", ".join(f"AVG(v) FILTER (WHERE signal = '{c}') AS {c}" for c in _GRID_COLUMNS)
    return f"""
WITH r AS ({INGEST_POINT_HISTORY_SQL}),
s AS (SELECT room_id, ts, CASE point {cases} END AS signal, reading FROM r
      WHERE point IN ({", ".join(f"'{p}'" for p, _ in _GRID_SIGNALS)})),
inst AS (SELECT room_id, ts, signal, AVG(reading) AS v FROM s GROUP BY room_id, ts, signal),
b AS (SELECT room_id, date_trunc('day', MIN(ts)) AS d0, MAX(ts) AS t1 FROM inst GROUP BY room_id),
g AS (SELECT room_id, unnest(generate_series(d0, d0 + to_microseconds(
        CAST(floor(date_diff('microsecond', d0, t1) / {step}) AS BIGINT) * {step}), INTERVAL {width_minutes} MINUTE)) AS ts
      FROM b),
m AS (SELECT inst.room_id, b.d0 + to_microseconds(CAST(floor(date_diff('microsecond', b.d0, inst.ts) / {step})
        AS BIGINT) * {step}) AS ts, {pivots}
      FROM inst JOIN b USING (room_id) GROUP BY ALL)
SELECT g.room_id, g.ts, {", ".join(f"m.{c}" for c in _GRID_COLUMNS)}
FROM g LEFT JOIN m ON g.room_id = m.room_id AND g.ts = m.ts
"""


# Dense five-minute grid of bucket means per room.
RESAMPLE_MEAN_SQL = resample_sql(5)

# Five-minute grid with each signal carried forward, leading gaps taking the first value.
FILL_GAPS_SQL = f"""
WITH g AS ({RESAMPLE_MEAN_SQL})
SELECT room_id, ts, {", ".join(
    f"COALESCE(LAST_VALUE({c} IGNORE NULLS) OVER (PARTITION BY room_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING "
    f"AND CURRENT ROW), FIRST_VALUE({c} IGNORE NULLS) OVER (PARTITION BY room_id ORDER BY ts ROWS BETWEEN UNBOUNDED "
    f"PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}" for c in _GRID_COLUMNS)}
FROM g
"""


def _interpolate_sql() -> str:
    cols = []
    for c in _GRID_COLUMNS:
        t = f"CASE WHEN {c} IS NOT NULL THEN epoch_us(ts) END"
        prev_w = "OVER (PARTITION BY room_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        next_w = "OVER (PARTITION BY room_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
        cols.append(f"LAST_VALUE({t} IGNORE NULLS) {prev_w} AS t0_{c}, LAST_VALUE({c} IGNORE NULLS) {prev_w} AS v0_{c}, "
                    f"FIRST_VALUE({t} IGNORE NULLS) {next_w} AS t1_{c}, FIRST_VALUE({c} IGNORE NULLS) {next_w} AS v1_{c}")
    outs = [f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN t0_{c} IS NULL THEN NULL WHEN t1_{c} IS NULL THEN v0_{c} "
            f"ELSE v0_{c} + (v1_{c} - v0_{c}) * (epoch_us(ts) - t0_{c}) / (t1_{c} - t0_{c}) END AS {c}"
            for c in _GRID_COLUMNS]
    return f"""
WITH g AS ({resample_sql(1)}),
n AS (SELECT room_id, ts, {", ".join(_GRID_COLUMNS)}, {", ".join(cols)} FROM g)
SELECT room_id, ts, {", ".join(outs)} FROM n
"""


# One-minute grid with gaps filled by linear interpolation in time.
INTERPOLATE_TIME_SQL = _interpolate_sql()


_SIDES = [("FPB-", [("Zone CO2", "fpb_co2"), ("Discharge Air Flow", "flow_cfm"), ("Zone Air Humid", "fpb_humidity"),
                     ("Zone Temp", "fpb_temp")]),
          ("IAQ-", [("CO2", "iaq_co2"), ("VOC", "voc"), ("Humidity", "iaq_humidity"), ("Temperature", "iaq_temp")])]
_SIDE_COLUMNS = [c for _, pts in _SIDES for _, c in pts]

# Fan-box and air-quality series side by side on five-minute midnight-aligned buckets.
ALIGN_SERIES_SQL = f"""
WITH r AS ({INGEST_POINT_HISTORY_SQL}),
s AS (SELECT room_id, ts, reading, CASE {" ".join(
    f"WHEN starts_with(device_name, '{pre}') AND point = '{p}' THEN '{c}'" for pre, pts in _SIDES for p, c in pts)}
      END AS signal FROM r),
inst AS (SELECT room_id, ts, signal, AVG(reading) AS v FROM s WHERE signal IS NOT NULL GROUP BY ALL),
b AS (SELECT room_id, date_trunc('day', ts) + to_microseconds(CAST(floor(date_diff('microsecond',
        date_trunc('day', ts), ts) / 300000000) AS BIGINT) * 300000000) AS ts, signal, v FROM inst)
SELECT room_id, ts, {", ".join(f"AVG(v) FILTER (WHERE signal = '{c}') AS {c}" for c in _SIDE_COLUMNS)}
FROM b GROUP BY room_id, ts
"""

# One CO2, humidity and temperature value per bucket from both devices.
FUSE_SOURCES_SQL = f"""
WITH a AS ({ALIGN_SERIES_SQL})
SELECT room_id, ts,
       CASE WHEN fpb_co2 IS NULL THEN iaq_co2 WHEN iaq_co2 IS NULL THEN fpb_co2 ELSE (fpb_co2 + iaq_co2) / 2 END
         AS co2_ppm,
       flow_cfm,
       CASE WHEN fpb_humidity IS NULL THEN iaq_humidity WHEN iaq_humidity IS NULL THEN fpb_humidity
            ELSE (fpb_humidity + iaq_humidity) / 2 END AS humidity_pct,
       CASE WHEN fpb_temp IS NULL THEN iaq_temp WHEN iaq_temp IS NULL THEN fpb_temp ELSE (fpb_temp + iaq_temp) / 2 END
         AS temp_f,
       voc
FROM a
"""


# The four fan-box points in the default week, without device metadata.
SLICE_POINTS_SQL = f"""
WITH r AS ({INGEST_POINT_HISTORY_SQL})
SELECT room_id, ts, point, reading FROM r
WHERE point IN ('Zone CO2', 'Discharge Air Flow', 'Zone Air Humid', 'Zone Temp')
  AND ts BETWEEN TIMESTAMP '2026-01-12 00:00:00' AND TIMESTAMP '2026-01-18 23:59:59'
"""


_FRAME_SIGNALS = [("Zone CO2", "co2_ppm"), ("Discharge Air Flow", "flow_cfm"), ("Zone Air Humid", "humidity_pct"),
                  ("Zone Temp", "temp_f")]


def _clip_sql(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 45 THEN 45.0 ELSE {x} END"


def _frames_sql() -> str:
    sig = [c for _, c in _FRAME_SIGNALS]
    has = ", ".join(f"bool_or(signal = '{c}') AS has_{c}" for c in sig)
    complete = " AND ".join(f"(NOT has_{c} OR {c} IS NOT NULL)" for c in sig)
    w = "OVER (PARTITION BY room_id ORDER BY ts)"
    return f"""
WITH r AS ({INGEST_POINT_HISTORY_SQL}),
s AS (SELECT room_id, ts, CASE point {" ".join(f"WHEN '{p}' THEN '{c}'" for p, c in _FRAME_SIGNALS)} END AS signal,
             reading FROM r WHERE point IN ({", ".join(f"'{p}'" for p, _ in _FRAME_SIGNALS)})),
inst AS (SELECT room_id, ts, signal, AVG(reading) AS v FROM s GROUP BY room_id, ts, signal),
gaps AS (SELECT room_id, MAX(date_diff('microsecond', prev, ts)) AS gap_us
         FROM (SELECT room_id, ts, lag(ts) OVER (PARTITION BY room_id, signal ORDER BY ts) AS prev FROM inst)
         GROUP BY room_id),
info AS (SELECT room_id, MIN(ts) AS origin, {has} FROM inst GROUP BY room_id),
wd AS (SELECT info.*, CAST(GREATEST(5, COALESCE(CAST(ceil(gap_us / 60000000.0) AS INTEGER), 5)) AS INTEGER)
              AS bucket_minutes FROM info LEFT JOIN gaps USING (room_id)),
b AS (SELECT inst.room_id, wd.bucket_minutes,
             wd.origin + to_microseconds(CAST(floor(date_diff('microsecond', wd.origin, inst.ts)
               / (wd.bucket_minutes * 60000000.0)) AS BIGINT) * wd.bucket_minutes * 60000000) AS ts,
             inst.signal, inst.v
      FROM inst JOIN wd USING (room_id)),
p AS (SELECT room_id, ts, bucket_minutes, {", ".join(f"AVG(v) FILTER (WHERE signal = '{c}') AS {c}" for c in sig)}
      FROM b GROUP BY room_id, ts, bucket_minutes),
k AS (SELECT p.* FROM p JOIN wd USING (room_id) WHERE {complete}),
e AS (SELECT *, flow_cfm * 0.471947 AS flow_lps,
             CASE WHEN co2_ppm IS NOT NULL THEN GREATEST(co2_ppm - 415.0, 0.0) END AS delta_co2_ppm FROM k),
f AS (SELECT *, {_clip_sql("flow_lps * delta_co2_ppm / 5000.0")} AS occ_physics_est FROM e),
g AS (SELECT *, {_clip_sql(f"AVG(occ_physics_est) OVER (PARTITION BY room_id ORDER BY ts ROWS BETWEEN 2 PRECEDING "
                            f"AND CURRENT ROW)")} AS occ_physics_est_smooth,
             co2_ppm - lag(co2_ppm) {w} AS co2_slope_ppm,
             flow_cfm / NULLIF(lag(flow_cfm) {w}, 0) - 1.0 AS flow_pct_change,
             temp_f - lag(temp_f) {w} AS temp_delta_f,
             humidity_pct - lag(humidity_pct) {w} AS humidity_delta_pct
      FROM f)
SELECT room_id, ts, bucket_minutes, co2_ppm, flow_cfm, humidity_pct, temp_f, flow_lps, delta_co2_ppm,
       occ_physics_est, occ_physics_est_smooth, co2_slope_ppm, flow_pct_change, temp_delta_f, humidity_delta_pct,
       (co2_slope_ppm IS NULL OR abs(co2_slope_ppm) <= 25) AND (flow_pct_change IS NULL OR abs(flow_pct_change) <= 0.12)
       AND (temp_delta_f IS NULL OR abs(temp_delta_f) <= 1) AND (humidity_delta_pct IS NULL
       OR abs(humidity_delta_pct) <= 3) AS sensor_stable
FROM g
"""


# Complete per-room sensor series with the steady-state estimate and stability, as DuckDB SQL.
BUILD_SENSOR_FRAMES_SQL = _frames_sql()


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.ingest_point_history(read_table(spark, data_dir, "point_history"))


def ingest_point_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean long table of readings: parsed values, unreadable times set aside, repeats removed.

    Writes three tables below `out` (by default a new folder beside the checkpoints): `readings` by reading date,
    `quarantine` with the rows whose time can't be read, and `quarantine_counts` per source file.
    """
    raw, out = read_table(spark, data_dir, "point_history"), out or scratch_path(spark, "point-history")
    readings.write_clean_readings(readings.ingest_point_history(raw), f"{out}/readings")
    readings.quarantined_point_history(raw).write.parquet(f"{out}/quarantine")
    readings.quarantine_counts(raw).write.parquet(f"{out}/quarantine_counts")
    return spark.read.parquet(f"{out}/readings").select(*readings.READING_COLUMNS)


def slice_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four fan-box points in the default week, without device metadata."""
    return readings.slice_points(clean_readings(spark, data_dir))


SENSOR_FRAME_COLUMNS = [
    "room_id", "ts", "bucket_minutes", "co2_ppm", "flow_cfm", "humidity_pct", "temp_f", "flow_lps",
    "delta_co2_ppm", "occ_physics_est", "occ_physics_est_smooth", "co2_slope_ppm", "flow_pct_change",
    "temp_delta_f", "humidity_delta_pct", "sensor_stable"]


def sensor_frames(spark: SparkSession, data_dir: str, outdoor_co2_ppm: float = 415.0) -> DataFrame:
    """Sensor frames written once to the checkpoint folder, for jobs that read them repeatedly."""
    return reuse(spark, ("sensor_frames", data_dir, outdoor_co2_ppm), lambda: timeseries.build_sensor_frames(
        clean_readings(spark, data_dir), outdoor_co2_ppm=outdoor_co2_ppm))


def build_sensor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete regular series per room with the steady-state occupancy estimate and stability."""
    return timeseries.build_sensor_frames(clean_readings(spark, data_dir)).select(*SENSOR_FRAME_COLUMNS)


def resample_mean(spark: SparkSession, data_dir: str, width_minutes: int = 5) -> DataFrame:
    """Dense midnight-aligned grid of bucket means, empty buckets as null rows."""
    return timeseries.resample_mean(clean_readings(spark, data_dir), width_minutes)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 5-minute grid with every gap forward filled (leading gaps back filled)."""
    return timeseries.fill_gaps(resample_mean(spark, data_dir))


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute grid, linearly interpolated in time, written once for repeated reads."""
    return reuse(spark, ("minute_series", data_dir),
                 lambda: timeseries.interpolate_time(resample_mean(spark, data_dir, 1)))


def interpolate_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute grid filled by linear interpolation in time."""
    return timeseries.interpolate_time(resample_mean(spark, data_dir, 1))


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan-box and air-quality series of each room side by side on 5-minute buckets."""
    return timeseries.align_series(clean_readings(spark, data_dir))


def fused_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.fuse_sources(align_series(spark, data_dir))


def fuse_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CO2, humidity and temperature value per bucket from both devices."""
    return fused_series(spark, data_dir)


# What each raw sensor point is worth, as DuckDB SQL.
POINT_QUALITY_REPORT_SQL = r"""
WITH t AS (SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM point_history),
p AS (SELECT room_id, point_display_name AS point, date_time AS ts, device_name, point_field, ingested_at,
             v IS NULL OR v = '' OR lower(v) = 'nan' AS blank,
             CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(v AS DOUBLE) END AS reading
      FROM t),
d AS (SELECT room_id, point, COUNT(*) AS n FROM (
        SELECT DISTINCT room_id, point, ts, reading, device_name, point_field FROM p WHERE ts IS NOT NULL) GROUP BY ALL),
c AS (SELECT room_id, point, COUNT(*) AS n FROM (
        SELECT room_id, point FROM p WHERE ts IS NOT NULL GROUP BY room_id, point, ts, device_name, point_field
        HAVING COUNT(DISTINCT reading) > 1) GROUP BY ALL),
g AS (SELECT room_id, point, MAX(gap) AS gap FROM (
        SELECT room_id, point, date_diff('microsecond', lag(ts) OVER (PARTITION BY room_id, point ORDER BY ts), ts) / 60000000.0 AS gap
        FROM (SELECT DISTINCT room_id, point, ts FROM p WHERE ts IS NOT NULL AND reading IS NOT NULL)) GROUP BY ALL)
SELECT p.room_id, p.point, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE ts IS NULL) AS bad_times,
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND blank) AS empty_values,
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND NOT blank AND reading IS NULL) AS text_values,
       COUNT(ts) - COALESCE(ANY_VALUE(d.n), 0) AS repeats, COALESCE(ANY_VALUE(c.n), 0) AS conflicts,
       COUNT(*) FILTER (WHERE ingested_at > ts + INTERVAL 48 HOUR) AS late_rows,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts, ANY_VALUE(g.gap) AS longest_gap_min
FROM p LEFT JOIN d ON d.room_id IS NOT DISTINCT FROM p.room_id AND d.point IS NOT DISTINCT FROM p.point
       LEFT JOIN c ON c.room_id IS NOT DISTINCT FROM p.room_id AND c.point IS NOT DISTINCT FROM p.point
       LEFT JOIN g ON g.room_id IS NOT DISTINCT FROM p.room_id AND g.point IS NOT DISTINCT FROM p.point
GROUP BY p.room_id, p.point
"""


def point_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sensor point's unreadable times and values, repeats, conflicts, late rows and longest silence."""
    return point_quality.point_quality(read_table(spark, data_dir, "point_history"))
