"""Jobs that estimate occupancy from CO2 physics and air-quality indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import physics
from roomflow.operators.timeseries import interpolate_time
from roomflow.plans.anchors import nearest_samples
from roomflow.plans.sensing import FUSE_SOURCES_SQL, INTERPOLATE_TIME_SQL, fused_series, resample_mean
from roomflow.plans.vibration import waveform_rms
from roomflow.session import materialize
from roomflow.sources.tables import read_table


def _ach_sql() -> str:
    return f"""
WITH f AS ({FUSE_SOURCES_SQL}),
r AS (SELECT room_id, CASE WHEN floor_area_ft2 IS NULL OR ceiling_height_ft IS NULL THEN 22500.0
                           ELSE floor_area_ft2 * ceiling_height_ft END AS ft3 FROM rooms),
j AS (SELECT f.room_id, f.ts, f.co2_ppm, f.flow_cfm, COALESCE(r.ft3, 22500.0) AS ft3 FROM f LEFT JOIN r USING (room_id)),
k AS (SELECT room_id, ts, COALESCE(flow_cfm * 60.0 / ft3, 4.0) AS ach,
             ft3 * 0.0283168 * CASE WHEN co2_ppm IS NOT NULL THEN GREATEST(co2_ppm - 420.0, 0.0) END * 1e-6 / 0.018
               AS per
      FROM j)
SELECT room_id, ts, ach, ach * per AS people_est, 4.0 * per AS people_fixed FROM k
"""


# People per five-minute bucket from CO2 rise and air changes, as DuckDB SQL.
ACH_OCCUPANCY_SQL = _ach_sql()


def _unit_clip(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 1 THEN 1.0 ELSE {x} END"


def _robust_sql() -> str:
    sig = [("co2_ppm", "co2_n"), ("voc", "voc_n"), ("humidity_pct", "humidity_n"), ("temp_f", "temp_n")]
    qs = ", ".join(f"quantile_cont({c}, 0.05) AS lo_{c}, quantile_cont({c}, 0.95) AS hi_{c}" for c, _ in sig)
    outs = []
    for c, o in sig:
        outs.append(f"CASE WHEN lo_{c} IS NULL OR hi_{c} IS NULL OR hi_{c} <= lo_{c} THEN 0.0 WHEN {c} IS NULL THEN NULL "
                    f"ELSE {_unit_clip(f'({c} - lo_{c}) / (hi_{c} - lo_{c})')} END AS {o}")
    return f"""
WITH f AS ({FUSE_SOURCES_SQL}),
q AS (SELECT room_id, {qs} FROM f GROUP BY room_id)
SELECT f.room_id, f.ts, {", ".join(outs)} FROM f LEFT JOIN q USING (room_id)
"""


# CO2, VOC, humidity and temperature scaled to 0..1 between each room's 5th and 95th percentiles.
ROBUST_MINMAX_SQL = _robust_sql()


def _blended_sql() -> str:
    return f"""
WITH r AS ({ROBUST_MINMAX_SQL}),
a AS ({ACH_OCCUPANCY_SQL}),
p AS (SELECT room_id, quantile_cont(people_est, 0.95) AS p95 FROM a GROUP BY room_id),
j AS (SELECT r.room_id, r.ts, a.people_est,
             0.45 * COALESCE(r.co2_n, 0) + 0.30 * COALESCE(r.voc_n, 0) + 0.15 * COALESCE(r.humidity_n, 0)
               + 0.10 * COALESCE(r.temp_n, 0) AS aq_index
      FROM r JOIN a ON r.room_id = a.room_id AND r.ts = a.ts),
b AS (SELECT j.*, 0.7 * COALESCE(people_est, 0) + 0.3 * COALESCE(aq_index * p.p95, 0) AS blend
      FROM j LEFT JOIN p USING (room_id))
SELECT room_id, ts, aq_index,
       AVG(blend) OVER (PARTITION BY room_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS people_blended
FROM b
"""




def _range_clip(x: str) -> str:
    """dC/dt clipped to -0.5..0.5 ppm/s, null kept (DuckDB's GREATEST and LEAST skip nulls)."""
    return f"CASE WHEN {x} < -0.5 THEN -0.5 WHEN {x} > 0.5 THEN 0.5 ELSE {x} END"


def _transient_sql() -> str:
    w = "OVER (PARTITION BY room_id ORDER BY ts)"
    return f"""
WITH m AS ({INTERPOLATE_TIME_SQL}),
v AS (SELECT room_id, COALESCE(floor_area_ft2, 1403.0) * COALESCE(ceiling_height_ft, 13.0) * 28.3168 AS vol
      FROM rooms),
c AS (SELECT room_id, ts, flow_cfm,
             AVG(co2_ppm) OVER (PARTITION BY room_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS co2_smooth
      FROM m),
d AS (SELECT *, CASE WHEN lead(ts) {w} IS NOT NULL AND lag(ts) {w} IS NOT NULL
                     THEN (lead(co2_smooth) {w} - lag(co2_smooth) {w}) / 120.0
                     WHEN lead(ts) {w} IS NOT NULL THEN (lead(co2_smooth) {w} - co2_smooth) / 60.0
                     WHEN lag(ts) {w} IS NOT NULL THEN (co2_smooth - lag(co2_smooth) {w}) / 60.0 END AS dcdt
      FROM c),
e AS (SELECT d.*, COALESCE(v.vol, 1403.0 * 13.0 * 28.3168) AS vol,
             flow_cfm * 0.47194745 * (co2_smooth - 423.0) AS supply
      FROM d LEFT JOIN v USING (room_id))
SELECT room_id, ts, co2_smooth, dcdt,
       CASE WHEN supply / 1e6 / 0.005 < 0 THEN 0.0 ELSE supply / 1e6 / 0.005 END AS n_steady,
       CASE WHEN (vol * {_range_clip("dcdt")} + supply) / 1e6 / 0.005 < 0 THEN 0.0
            ELSE (vol * {_range_clip("dcdt")} + supply) / 1e6 / 0.005 END AS n_dynamic
FROM e
"""


# Air-change estimate blended with the scaled air-quality index and smoothed over three buckets.
BLENDED_OCCUPANCY_SQL = _blended_sql()

# Steady-state and transient CO2 mass balance per minute, as DuckDB SQL.
TRANSIENT_OCCUPANCY_SQL = _transient_sql()


def _intensity_sql() -> str:
    scale = {"people_est": "people_n", "people_blended": "blended_n"}
    outs = ", ".join(
        f"CASE WHEN lo_{c} IS NULL OR hi_{c} IS NULL OR hi_{c} <= lo_{c} THEN 0.0 WHEN {c} IS NULL THEN NULL "
        f"ELSE {_unit_clip(f'({c} - lo_{c}) / (hi_{c} - lo_{c})')} END AS {o}" for c, o in scale.items())
    qs = ", ".join(f"quantile_cont({c}, 0.05) AS lo_{c}, quantile_cont({c}, 0.95) AS hi_{c}" for c in scale)
    return f"""
WITH r AS ({ROBUST_MINMAX_SQL}),
e AS (SELECT a.room_id, a.ts, a.people_est, b.people_blended
      FROM ({ACH_OCCUPANCY_SQL}) a JOIN ({BLENDED_OCCUPANCY_SQL}) b USING (room_id, ts)),
q AS (SELECT room_id, {qs} FROM e GROUP BY room_id),
n AS (SELECT e.room_id, e.ts, {outs} FROM e LEFT JOIN q USING (room_id))
SELECT r.room_id, r.ts, 0.35 * r.co2_n + 0.25 * r.voc_n + 0.25 * n.people_n + 0.15 * n.blended_n AS intensity
FROM r JOIN n USING (room_id, ts)
"""


# Weighted sensor intensity per five-minute bucket, as DuckDB SQL.
SENSOR_INTENSITY_SQL = _intensity_sql()





def ach_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per bucket from CO2 rise and air changes, with a 4 ACH fallback."""
    return physics.ach_occupancy(fused_series(spark, data_dir), read_table(spark, data_dir, "rooms"))


def robust_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2, VOC, humidity and temperature scaled to 0..1 between their 5th and 95th percentiles."""
    return physics.robust_minmax(materialize(fused_series(spark, data_dir)), physics.SIGNAL_SCALES)


def series_and_estimates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The fused series, its scaled signals and the air-change estimate, all from one written copy of the series."""
    fused = materialize(fused_series(spark, data_dir))
    return (fused, physics.robust_minmax(fused, physics.SIGNAL_SCALES),
            materialize(physics.ach_occupancy(fused, read_table(spark, data_dir, "rooms"))))


def blended_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-change estimate blended with a scaled air-quality index, smoothed over three buckets."""
    return physics.blended_occupancy(*series_and_estimates(spark, data_dir)[1:])


def sensor_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted sensor intensity score per bucket."""
    _, scaled, ach = series_and_estimates(spark, data_dir)
    return physics.sensor_intensity(scaled, ach, physics.blended_occupancy(scaled, ach))


def transient_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steady and transient CO2 mass-balance estimates per minute.

    Only the two signals that they need are interpolated, in the same pass by room.
    """
    minutes = interpolate_time(resample_mean(spark, data_dir, 1), ["co2_ppm", "flow_cfm"])
    return physics.transient_occupancy(minutes, read_table(spark, data_dir, "rooms"))


def gated_hybrid_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vibration- and CO2-gated blend of steady and transient estimates, median smoothed."""
    return physics.gated_hybrid_occupancy(transient_occupancy(spark, data_dir), waveform_rms(spark, data_dir))


def outdoor_co2_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steady-state estimate at each head count for outdoor CO2 of 400, 415 and 430 ppm."""
    return physics.outdoor_co2_sensitivity(nearest_samples(spark, data_dir))


def estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed, measured-airflow and blended estimators compared per room."""
    _, scaled, ach = series_and_estimates(spark, data_dir)
    return physics.estimator_comparison(ach, physics.blended_occupancy(scaled, ach))
