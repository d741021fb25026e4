"""Diagnostic jobs: anchor comparisons, correlations, distributions and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import diagnostics, features, physics, schedule
from roomflow.plans.anchors import anchors, nearest_samples
from roomflow.plans.estimates import ACH_OCCUPANCY_SQL, BLENDED_OCCUPANCY_SQL, series_and_estimates
from roomflow.plans.features import anomaly_feature_bank, training_frame
from roomflow.plans.schedule import PARSE_TIMETABLE_SQL, SCHEDULE_CONTEXT_SQL, SCHEDULE_LABELS_SQL, timetable
from roomflow.plans.sensing import (
    FUSE_SOURCES_SQL, RESAMPLE_MEAN_SQL, clean_readings, fused_series, resample_mean, resample_sql, sensor_frames,
)
from roomflow.plans.validation import best_anchor_table
from roomflow.session import materialize

SIGNALS = ["co2_ppm", "flow_cfm", "humidity_pct", "temp_f", "voc", "people_est", "people_blended"]


def anchor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-count range against the recomputed estimate at the nearest bucket and in the window."""
    return diagnostics.anchor_comparison(anchors(spark, data_dir), nearest_samples(spark, data_dir),
                                         sensor_frames(spark, data_dir))


def physics_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per head count: baseline and model misses, readings and the estimate's peak ahead."""
    return diagnostics.physics_bias(anchors(spark, data_dir), best_anchor_table(spark, data_dir),
                                    nearest_samples(spark, data_dir), sensor_frames(spark, data_dir))


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers per room."""
    return diagnostics.findings_summary(best_anchor_table(spark, data_dir), anchors(spark, data_dir))


def signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bucket's signals and occupancy estimates."""
    fused, scaled, ach = series_and_estimates(spark, data_dir)
    blended = physics.blended_occupancy(scaled, ach)
    return fused.join(ach.select("room_id", "ts", "people_est"), ["room_id", "ts"], "left").join(
        blended.select("room_id", "ts", "people_blended"), ["room_id", "ts"], "left")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of each room's signals and estimates."""
    return diagnostics.correlation_matrix(signal_table(spark, data_dir), SIGNALS)


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, moments, extremes and percentiles of each room's signals."""
    return diagnostics.distribution_summary(materialize(signal_table(spark, data_dir)), SIGNALS)


def approx_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of every raw point per room, in one pass."""
    return diagnostics.approx_distribution_summary(clean_readings(spark, data_dir))


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve features most correlated with the pseudo-label per room, with their matrix."""
    t = training_frame(spark, data_dir)
    return diagnostics.top_correlated_features(t, features.candidate_features(t))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each room's schedule-labelled training data."""
    grid = resample_mean(spark, data_dir)
    tt = timetable(spark, data_dir)
    ctx = schedule.schedule_context(grid, tt)
    return diagnostics.dataset_profile(ctx, schedule.schedule_labels(ctx), fused_series(spark, data_dir), tt)


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by how far anomalous minutes depart from normal ones."""
    bank = diagnostics.co2_change_flags(anomaly_feature_bank(spark, data_dir))
    cols = [c for c in features.ANOMALY_BASE + features.ANOMALY_VIBRATION]
    return diagnostics.anomaly_drivers(bank, cols)


_SUMMARY_SIGNALS = ["co2_ppm", "flow_cfm", "humidity_pct", "temp_f", "voc", "people_est", "people_blended"]


def _signals_sql() -> str:
    return f"""
SELECT f.room_id, f.ts, f.co2_ppm, f.flow_cfm, f.humidity_pct, f.temp_f, f.voc, a.people_est, b.people_blended
FROM ({FUSE_SOURCES_SQL}) f JOIN ({ACH_OCCUPANCY_SQL}) a USING (room_id, ts)
     JOIN ({BLENDED_OCCUPANCY_SQL}) b USING (room_id, ts)
"""


# Per room and signal: count, mean, deviation, extremes, percentiles and non-null share, as DuckDB SQL.
DISTRIBUTION_SUMMARY_SQL = f"""
WITH j AS ({_signals_sql()}),
u AS ({" UNION ALL ".join(f"SELECT room_id, '{c}' AS signal_name, {c} AS v FROM j" for c in _SUMMARY_SIGNALS)})
SELECT room_id, signal_name, COUNT(v) AS n_values, AVG(v) AS mean, stddev_samp(v) AS std, MIN(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       quantile_cont(v, 0.90) AS p90, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99,
       MAX(v) AS max_value, CAST(COUNT(v) AS DOUBLE) / COUNT(*) AS non_null_share
FROM u GROUP BY room_id, signal_name
"""

# Pearson correlation of every ordered pair of signals per room, on pairwise-complete rows, as DuckDB SQL.
CORRELATION_MATRIX_SQL = f"""
WITH j AS ({_signals_sql()}),
u AS ({" UNION ALL ".join(f"SELECT room_id, '{a}' AS a, '{b}' AS b, {a} AS x, {b} AS y FROM j"
                          for a in _SUMMARY_SIGNALS for b in _SUMMARY_SIGNALS)})
SELECT room_id, a, b, COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 THEN corr(y, x) END AS pearson_r
FROM u GROUP BY room_id, a, b
"""


def _peaks_sql() -> str:
    far = "abs(date_diff('microsecond', {a}.ts, pk.ts)) >= 5400000000"
    order = "row_number() OVER (PARTITION BY pk.room_id ORDER BY pk.est DESC, pk.ts)"
    return f"""
WITH b AS (SELECT room_id, ts, co2_ppm, flow_cfm,
                  flow_cfm * 60.0 * 0.0283168 * GREATEST(co2_ppm - 420.0, 0.0) / 18000.0 AS est
           FROM ({RESAMPLE_MEAN_SQL}) WHERE co2_ppm IS NOT NULL AND flow_cfm IS NOT NULL),
days AS (SELECT room_id, CAST(ts AS DATE) AS day, COUNT(*) AS c FROM b GROUP BY room_id, day),
busy AS (SELECT room_id, day FROM (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY c DESC, day) AS rn
                                   FROM days) WHERE rn = 1),
k AS (SELECT b.* FROM b JOIN busy ON b.room_id = busy.room_id AND CAST(b.ts AS DATE) = busy.day
      WHERE hour(b.ts) BETWEEN 7 AND 18),
pk AS (SELECT * FROM (SELECT *, lag(est) OVER w AS pv, lead(est) OVER w AS nx FROM k
                      WINDOW w AS (PARTITION BY room_id ORDER BY ts))
       WHERE pv IS NOT NULL AND nx IS NOT NULL AND est >= pv AND est >= nx),
p1 AS (SELECT * FROM (SELECT pk.*, {order} AS rn FROM pk) WHERE rn = 1),
p2 AS (SELECT * FROM (SELECT pk.*, {order} AS rn FROM pk JOIN p1 ON pk.room_id = p1.room_id
                      WHERE {far.format(a="p1")}) WHERE rn = 1),
p3 AS (SELECT * FROM (SELECT pk.*, {order} AS rn FROM pk JOIN p1 ON pk.room_id = p1.room_id
                      JOIN p2 ON pk.room_id = p2.room_id WHERE {far.format(a="p1")} AND {far.format(a="p2")})
       WHERE rn = 1),
sel AS (SELECT room_id, ts, co2_ppm, flow_cfm, est FROM p1 UNION ALL SELECT room_id, ts, co2_ppm, flow_cfm, est FROM p2
        UNION ALL SELECT room_id, ts, co2_ppm, flow_cfm, est FROM p3),
sn AS (SELECT *, 'S' || CAST(row_number() OVER (PARTITION BY room_id ORDER BY ts) AS VARCHAR) AS snapshot FROM sel),
sd AS (SELECT sn.room_id, sn.snapshot, stddev_samp(k.est) AS est_std FROM sn JOIN k ON sn.room_id = k.room_id
         AND k.ts BETWEEN sn.ts - INTERVAL 10 MINUTE AND sn.ts + INTERVAL 10 MINUTE GROUP BY sn.room_id, sn.snapshot)
SELECT sn.room_id, sn.snapshot, sn.ts, sn.co2_ppm, sn.flow_cfm, sn.est, sd.est_std
FROM sn LEFT JOIN sd ON sn.room_id = sd.room_id AND sn.snapshot = sd.snapshot
"""


# Up to three spaced daytime peaks on each room's busiest day, as DuckDB SQL.
DAILY_PEAK_SNAPSHOTS_SQL = _peaks_sql()


def _profile_sql() -> str:
    return f"""
WITH c AS ({SCHEDULE_CONTEXT_SQL}),
l AS ({SCHEDULE_LABELS_SQL}),
f AS ({FUSE_SOURCES_SQL}),
t AS ({PARSE_TIMETABLE_SQL}),
j AS (SELECT c.room_id, c.ts, c.in_class, c.occupied, l.level, f.co2_ppm, f.flow_cfm
      FROM c LEFT JOIN l ON c.room_id = l.room_id AND c.ts = l.ts
             LEFT JOIN f ON c.room_id = f.room_id AND c.ts = f.ts),
g AS (SELECT room_id, COUNT(*) AS n_rows, MIN(ts) AS start_ts, MAX(ts) AS end_ts,
             AVG(CASE WHEN in_class THEN 1.0 ELSE 0.0 END) AS in_class_share,
             median(co2_ppm) AS co2_median, median(flow_cfm) AS flow_median,
             AVG(CASE WHEN occupied THEN 1.0 ELSE 0.0 END) AS occupied_rate FROM j GROUP BY room_id),
lc AS (SELECT room_id, MAP(list(level), list(n)) AS level_counts
       FROM (SELECT room_id, level, COUNT(*) AS n FROM j WHERE level IS NOT NULL GROUP BY ALL) GROUP BY room_id),
cs AS (SELECT room_id, COUNT(DISTINCT course) AS courses FROM t GROUP BY room_id)
SELECT g.room_id, n_rows, start_ts, end_ts, in_class_share, COALESCE(cs.courses, 0) AS courses, co2_median,
       flow_median, COALESCE(lc.level_counts, MAP([]::VARCHAR[], []::BIGINT[])) AS level_counts, occupied_rate
FROM g LEFT JOIN cs ON g.room_id = cs.room_id LEFT JOIN lc ON g.room_id = lc.room_id
"""


# Per-room profile of the schedule-labelled data, as DuckDB SQL.
DATASET_PROFILE_SQL = _profile_sql()


def _zone_sql() -> str:
    return f"""
WITH g AS ({resample_sql(15)}),
k AS (SELECT * FROM g WHERE co2_ppm IS NOT NULL OR flow_cfm IS NOT NULL OR humidity_pct IS NOT NULL
                         OR temp_f IS NOT NULL OR voc IS NOT NULL)
SELECT room_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS intervals,
       AVG(co2_ppm) AS co2_mean, MIN(co2_ppm) AS co2_min, MAX(co2_ppm) AS co2_max,
       AVG(temp_f) AS temp_mean, MIN(temp_f) AS temp_min, MAX(temp_f) AS temp_max,
       AVG(humidity_pct) AS humidity_mean, MIN(humidity_pct) AS humidity_min, MAX(humidity_pct) AS humidity_max,
       AVG(flow_cfm) AS flow_mean, MIN(flow_cfm) AS flow_min, MAX(flow_cfm) AS flow_max,
       AVG(co2_ppm) FILTER (WHERE hour(ts) BETWEEN 6 AND 17) AS co2_work_mean,
       AVG(co2_ppm) FILTER (WHERE hour(ts) NOT BETWEEN 6 AND 17) AS co2_off_mean,
       100.0 * COUNT(*) FILTER (WHERE co2_ppm > 800) / NULLIF(COUNT(co2_ppm), 0) AS pct_co2_800,
       100.0 * COUNT(*) FILTER (WHERE co2_ppm > 1000) / NULLIF(COUNT(co2_ppm), 0) AS pct_co2_1000
FROM k GROUP BY room_id
"""


# Per-room profile over fifteen-minute buckets with any reading, as DuckDB SQL.
ZONE_PROFILE_SQL = _zone_sql()


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-room profile over 15-minute intervals."""
    return diagnostics.zone_profile(resample_mean(spark, data_dir, 15))


def daily_peak_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three spaced daytime peaks on each room's busiest day."""
    return diagnostics.daily_peak_snapshots(resample_mean(spark, data_dir))
