"""Jobs that build model features from sensor frames and one-minute series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import features, schedule
from roomflow.operators.models import LABEL_COLUMNS
from roomflow.plans.anchors import labeled_frames
from roomflow.plans.sensing import BUILD_SENSOR_FRAMES_SQL, INTERPOLATE_TIME_SQL, minute_series, sensor_frames
from roomflow.plans.vibration import WAVEFORM_RMS_SQL, waveform_rms
from roomflow.session import reuse
from roomflow.sources.tables import read_table


def _behavior_sql() -> str:
    sig = {"co2_ppm": "co2", "flow_cfm": "air_flow", "temp_f": "temperature", "humidity_pct": "humidity"}
    w = "PARTITION BY room_id ORDER BY ts"
    cols = []
    for n in sig.values():
        for size in (5, 15, 30, 60):
            frame = f"OVER ({w} ROWS BETWEEN {size - 1} PRECEDING AND CURRENT ROW)"
            full = f"COUNT({n}) {frame} = {size}"
            cols.append(f"CASE WHEN {full} THEN AVG({n}) {frame} END AS {n}_roll{size}_mean")
            cols.append(f"CASE WHEN {full} THEN stddev_samp({n}) {frame} END AS {n}_roll{size}_std")
    for n in sig.values():
        frame = f"OVER ({w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
        cols.append(f"CASE WHEN COUNT({n}) {frame} = 30 THEN MAX({n}) {frame} - MIN({n}) {frame} END AS {n}_range30")
        cols.append(f"{n} - lag({n}) OVER ({w}) AS {n}_diff")
        cols.append(f"lag({n}, 5) OVER ({w}) AS {n}_lag5")
        cols.append(f"lag({n}, 15) OVER ({w}) AS {n}_lag15")
    names = [c.rsplit(" AS ", 1)[1] for c in cols]
    every = list(sig.values()) + names + ["co2_acceleration", "airflow_ratio"]
    return f"""
WITH m AS (SELECT room_id, ts, {", ".join(f"{c} AS {n}" for c, n in sig.items())} FROM ({INTERPOLATE_TIME_SQL})),
b AS (SELECT room_id, ts, {", ".join(sig.values())}, {", ".join(cols)} FROM m),
c AS (SELECT *, co2_diff - lag(co2_diff) OVER ({w}) AS co2_acceleration,
             CASE WHEN air_flow_roll30_mean = 0 THEN NULL ELSE air_flow / air_flow_roll30_mean END AS airflow_ratio
      FROM b)
SELECT room_id, ts, {", ".join(every)} FROM c WHERE {" AND ".join(f"{c} IS NOT NULL" for c in every)}
"""


# The 54 one-minute behavioural features per room, rows with any missing feature dropped, as DuckDB SQL.
BEHAVIOR_FEATURE_BANK_SQL = _behavior_sql()


def _anomaly_sql() -> str:
    w = "PARTITION BY room_id ORDER BY ts"
    f5 = f"OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"
    base = ["co2", "air_flow", "temperature", "humidity", "co2_rolling_mean", "co2_rolling_std", "temp_rolling_std",
            "airflow_rolling_mean", "co2_diff", "airflow_diff", "humidity_diff"]
    vib = ["vibration_mean", "vibration_std", "vibration_max", "vibration_diff"]
    return f"""
WITH m AS (SELECT room_id, ts, co2_ppm AS co2, flow_cfm AS air_flow, temp_f AS temperature, humidity_pct AS humidity
           FROM ({INTERPOLATE_TIME_SQL})),
rms AS ({WAVEFORM_RMS_SQL}),
r AS (SELECT room_id, minute_ts AS ts, [AVG(c8_1_rms), AVG(c13_1_rms), AVG(c8_7_rms), AVG(c13_7_rms)] AS ch
      FROM rms GROUP BY room_id, minute_ts),
v AS (SELECT room_id, ts, list_filter(ch, lambda x: x IS NOT NULL) AS vals FROM r),
vm AS (SELECT room_id, ts, CASE WHEN len(vals) > 0 THEN list_avg(vals) END AS vibration_mean,
              CASE WHEN len(vals) >= 2 THEN list_stddev_samp(vals) END AS vibration_std,
              list_max(vals) AS vibration_max FROM v),
hv AS (SELECT DISTINCT room_id FROM rms),
j AS (SELECT m.*, vm.vibration_mean, vm.vibration_std, vm.vibration_max, hv.room_id IS NOT NULL AS has_vib
      FROM m LEFT JOIN vm ON m.room_id = vm.room_id AND m.ts = vm.ts LEFT JOIN hv ON m.room_id = hv.room_id),
k AS (SELECT room_id, ts, co2, air_flow, temperature, humidity,
             CASE WHEN COUNT(co2) {f5} = 5 THEN AVG(co2) {f5} END AS co2_rolling_mean,
             CASE WHEN COUNT(co2) {f5} = 5 THEN stddev_samp(co2) {f5} END AS co2_rolling_std,
             CASE WHEN COUNT(temperature) {f5} = 5 THEN stddev_samp(temperature) {f5} END AS temp_rolling_std,
             CASE WHEN COUNT(air_flow) {f5} = 5 THEN AVG(air_flow) {f5} END AS airflow_rolling_mean,
             co2 - lag(co2) OVER ({w}) AS co2_diff, air_flow - lag(air_flow) OVER ({w}) AS airflow_diff,
             humidity - lag(humidity) OVER ({w}) AS humidity_diff,
             vibration_mean, vibration_std, vibration_max,
             vibration_mean - lag(vibration_mean) OVER ({w}) AS vibration_diff, has_vib
      FROM j)
SELECT room_id, ts, {", ".join(base + vib)} FROM k
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in base)}
  AND (NOT has_vib OR ({" AND ".join(f"{c} IS NOT NULL" for c in vib)}))
"""


# Short-window sensor and vibration features per minute, as DuckDB SQL.
ANOMALY_FEATURE_BANK_SQL = _anomaly_sql()


def _drivers_sql() -> str:
    names = ["co2", "air_flow", "temperature", "humidity", "co2_rolling_mean", "co2_rolling_std", "temp_rolling_std",
             "airflow_rolling_mean", "co2_diff", "airflow_diff", "humidity_diff", "vibration_mean", "vibration_std",
             "vibration_max", "vibration_diff"]
    return f"""
WITH b AS ({ANOMALY_FEATURE_BANK_SQL}),
q AS (SELECT room_id, quantile_cont(abs(co2_diff), 0.95) AS p FROM b GROUP BY room_id),
f AS (SELECT b.*, COALESCE(abs(b.co2_diff) >= q.p, false) AS flag FROM b LEFT JOIN q USING (room_id)),
u AS ({" UNION ALL ".join(f"SELECT room_id, flag, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM f" for c in names)}),
g AS (SELECT room_id, feature, AVG(v) FILTER (WHERE flag) AS anomaly_mean, AVG(v) FILTER (WHERE NOT flag) AS normal_mean,
             stddev_samp(v) FILTER (WHERE NOT flag) AS normal_std FROM u GROUP BY room_id, feature),
s AS (SELECT *, CASE WHEN normal_std <> 0 THEN (anomaly_mean - normal_mean) / normal_std END AS score FROM g)
SELECT room_id, feature, anomaly_mean, normal_mean, normal_std, score,
       CAST(row_number() OVER (PARTITION BY room_id ORDER BY abs(score) DESC NULLS LAST, feature) AS INTEGER) AS rank_no
FROM s
"""


# Features ranked by how far their mean on flagged minutes departs from normal minutes, as DuckDB SQL.
ANOMALY_DRIVERS_SQL = _drivers_sql()


# Hour, weekday, weekend flag and cyclic time of day of every sensor bucket, as DuckDB SQL.
CALENDAR_FEATURES_SQL = f"""
SELECT room_id, ts, CAST(hour(ts) AS DOUBLE) AS hour_of_day, CAST(isodow(ts) - 1 AS DOUBLE) AS day_of_week,
       CASE WHEN isodow(ts) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
       sin(2 * pi() * (hour(ts) + minute(ts) / 60.0) / 24.0) AS hour_sin,
       cos(2 * pi() * (hour(ts) + minute(ts) / 60.0) / 24.0) AS hour_cos
FROM ({BUILD_SENSOR_FRAMES_SQL})
"""


def _temporal_sql(columns) -> str:
    """Features of the ten signals; `columns` gives those of one signal."""
    every = [c for s in features.TEMPORAL_SIGNALS for c in columns(s)]
    return f"""
WITH f AS (SELECT *, CAST(NULL AS DOUBLE) AS voc, flow_cfm AS incoming_air_cfm,
                  row_number() OVER (PARTITION BY room_id ORDER BY ts) * bucket_minutes AS minutes
           FROM ({BUILD_SENSOR_FRAMES_SQL}))
SELECT room_id, ts, {", ".join(every)} FROM f
"""


def _rows_sql(minutes: int) -> str:
    return f"CAST(greatest(round_even({minutes}.0 / bucket_minutes, 0), 1) AS INTEGER)"


def _change_sql(s: str) -> list[str]:
    prev = f"lag({s}) OVER (PARTITION BY room_id ORDER BY ts)"
    return [f"{s} - {prev} AS {s}_delta_5m", f"CASE WHEN {prev} <> 0 THEN {s} / {prev} - 1 END AS {s}_pct_change_5m"]


def _lag_sql(s: str) -> list[str]:
    return [f"lag({s}, {_rows_sql(m)}) OVER (PARTITION BY room_id ORDER BY ts) AS {s}_lag_{m}m" for m in features.LAG_MINUTES]


def _slope_sql(s: str) -> list[str]:
    frames = {m: f"OVER (PARTITION BY room_id ORDER BY ts ROWS BETWEEN {_rows_sql(m)} - 1 PRECEDING AND CURRENT ROW)"
              for m in features.ROLLING_MINUTES}
    return [f"CASE WHEN count({s}) {w} >= 2 THEN regr_slope({s}, minutes) {w} END AS {s}_slope_{m}m" for m, w in frames.items()]


# One-bucket differences and relative changes, lagged copies, and slopes per minute of the ten signals, as DuckDB SQL.
CHANGE_FEATURES_SQL = _temporal_sql(_change_sql)
LAG_FEATURES_SQL = _temporal_sql(_lag_sql)
ROLLING_SLOPE_SQL = _temporal_sql(_slope_sql)


def change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bucket differences and relative changes of the ten signals."""
    f = features.temporal_features(sensor_frames(spark, data_dir), parts=("change",))
    return f.select("room_id", "ts", *[c for c in f.columns if c.endswith("_delta_5m") or c.endswith("_pct_change_5m")])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged copies of the ten signals, in buckets of each room's width."""
    f = features.temporal_features(sensor_frames(spark, data_dir), parts=("lag",))
    return f.select("room_id", "ts", *features.lag_feature_names())


def rolling_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing least-squares slopes per minute of the ten signals."""
    f = features.temporal_features(sensor_frames(spark, data_dir), parts=("rolling",), rolling_kinds=("slope",))
    return f.select("room_id", "ts", *features.rolling_feature_names(kinds=("slope",)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday, weekend flag and cyclic time of day per bucket."""
    return sensor_frames(spark, data_dir).select("room_id", "ts", *features.calendar_columns())


def temporal_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = sensor_frames(spark, data_dir)
    flag = schedule.class_time_flag(frames, read_table(spark, data_dir, "room_schedule"))
    return features.temporal_feature_bank(frames, flag)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal feature bank with the chosen pseudo-labels, written once since
    feature selection, imputation, scaling and fitting all read it."""
    def build():
        # labels and class times join the narrow frames, before these get their many features
        frames = sensor_frames(spark, data_dir)
        lab = labeled_frames(spark, data_dir).select("room_id", "ts", *LABEL_COLUMNS)
        flag = schedule.class_time_flag(frames, read_table(spark, data_dir, "room_schedule"))
        joined = frames.join(lab, ["room_id", "ts"], "left").join(
            flag.select("room_id", "ts", F.col("class_time").alias("is_class_time")), ["room_id", "ts"], "left")
        bank = features.temporal_features(joined.withColumn("has_pseudo_label", F.coalesce("has_pseudo_label", F.lit(False))))
        last = ["is_class_time", *LABEL_COLUMNS]
        return bank.select(*[c for c in bank.columns if c not in last], *last)
    return reuse(spark, ("training_frame", data_dir), build)


def feature_names(frame: DataFrame) -> list[str]:
    return features.candidate_features(frame)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and candidate feature: usable flag and labelled non-null count."""
    t = training_frame(spark, data_dir)
    return features.select_features(t, feature_names(t))


def filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = training_frame(spark, data_dir)
    cands = feature_names(t)
    return features.median_impute(features.long_features(t, cands), features.select_features(t, cands))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable features with nulls filled by the room's labelled-row median (long format)."""
    return filled_features(spark, data_dir).select("room_id", "ts", "feature", "filled_value", "imputed")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize(filled_features(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable features centred and scaled by their labelled-row mean and population std."""
    return standardized_features(spark, data_dir).select("room_id", "ts", "feature", "z")


def behavior_feature_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-four one-minute behavioural features per room."""
    return features.behavior_feature_bank(minute_series(spark, data_dir))


def anomaly_feature_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-window sensor and vibration features per minute."""
    return features.anomaly_feature_bank(minute_series(spark, data_dir), waveform_rms(spark, data_dir))
