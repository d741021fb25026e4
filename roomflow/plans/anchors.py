"""Jobs that turn sparse head counts into per-bucket occupancy labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import labels
from roomflow.plans.sensing import BUILD_SENSOR_FRAMES_SQL, sensor_frames
from roomflow.session import reuse, scratch_path, written
from roomflow.sources.tables import read_table


# Validated head counts with their defaults, as DuckDB SQL over the head-count table.
NORMALIZE_ANCHORS_SQL = r"""
WITH a AS (
  SELECT room_id, CAST(anchor_time AS TIMESTAMP) AS anchor_time,
         CASE WHEN count < 0 THEN 0.0 WHEN count > 45 THEN 45.0 ELSE CAST(count AS DOUBLE) END AS count,
         COALESCE(door_closed_minutes, 0.0) AS door_closed_minutes,
         COALESCE(window_before_min, CASE WHEN door_closed_minutes > 0 THEN door_closed_minutes / 2 ELSE 5.0 END)
           AS window_before_min,
         COALESCE(window_after_min, CASE WHEN door_closed_minutes > 0 THEN door_closed_minutes / 2 ELSE 5.0 END)
           AS window_after_min,
         occ_low AS low0, occ_high AS high0,
         lower(regexp_replace(confidence, '^\s+|\s+$', '', 'g')) AS c0, reason AS r0
  FROM head_counts WHERE anchor_time IS NOT NULL AND count IS NOT NULL),
b AS (
  SELECT *, CASE WHEN c0 IN ('low', 'medium', 'high') THEN c0
                 WHEN door_closed_minutes >= 15 THEN 'high' ELSE 'medium' END AS confidence,
         CASE WHEN r0 IS NULL OR regexp_replace(r0, '^\s+|\s+$', '', 'g') = ''
              THEN CASE WHEN door_closed_minutes > 0 THEN 'direct count with stable door-closed window'
                        ELSE 'direct count only' END
              ELSE r0 END AS reason
  FROM a),
c AS (
  SELECT *, GREATEST(CASE confidence WHEN 'low' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END,
                     ceil(count * CASE confidence WHEN 'low' THEN 0.14 WHEN 'medium' THEN 0.10 ELSE 0.08 END))
              AS margin
  FROM b),
d AS (
  SELECT *, LEAST(LEAST(GREATEST(COALESCE(low0, count - margin), 0.0), 45.0), count) AS occ_low,
         GREATEST(LEAST(GREATEST(COALESCE(high0, count + margin), 0.0), 45.0), count) AS occ_high
  FROM c)
SELECT room_id,
       'A' || CAST(row_number() OVER (PARTITION BY room_id ORDER BY anchor_time NULLS FIRST, count NULLS FIRST,
         confidence NULLS FIRST, window_before_min NULLS FIRST, window_after_min NULLS FIRST, occ_low NULLS FIRST,
         occ_high NULLS FIRST, reason NULLS FIRST) AS VARCHAR) AS anchor_id,
       anchor_time, count, occ_low, occ_high, window_before_min, window_after_min, door_closed_minutes, confidence,
       reason,
       anchor_time - to_microseconds(CAST(round(window_before_min * 60000000.0) AS BIGINT)) AS window_start,
       anchor_time + to_microseconds(CAST(round(window_after_min * 60000000.0) AS BIGINT)) AS window_end,
       CAST(round_even(GREATEST(abs(count - occ_low), abs(occ_high - count)), 0) AS INTEGER) AS base_margin
FROM d
"""


def _clip_sql(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN 0.0 WHEN {x} > 45 THEN 45.0 ELSE {x} END"


# Window labels of every sensor bucket inside a head count's window, as DuckDB SQL.
ANCHOR_WINDOW_LABELS_SQL = f"""
WITH f AS ({BUILD_SENSOR_FRAMES_SQL}),
a AS ({NORMALIZE_ANCHORS_SQL}),
j AS (SELECT f.room_id, f.ts, f.sensor_stable, a.anchor_id, a.anchor_time, a.confidence, a.count, a.base_margin,
             GREATEST(a.window_before_min, a.window_after_min, 1.0) AS span,
             abs(date_diff('microsecond', a.anchor_time, f.ts)) / 60000000.0 AS minutes
      FROM f JOIN a ON f.room_id = a.room_id AND f.ts BETWEEN a.window_start AND a.window_end),
m AS (SELECT *, base_margin + ceil(minutes / span * CASE confidence WHEN 'low' THEN 4 WHEN 'medium' THEN 3 ELSE 1 END)
               + CASE WHEN sensor_stable = false THEN 1 ELSE 0 END AS margin FROM j)
SELECT room_id, ts, anchor_id, confidence, {_clip_sql("floor(count - margin)")} AS label_low,
       {_clip_sql("count")} AS label_mid, {_clip_sql("ceil(count + margin)")} AS label_high,
       'anchor' AS source, anchor_id AS source_anchor_ids
FROM m
"""

# Labels interpolated across short gaps between consecutive same-day head counts, as DuckDB SQL.
INTERPOLATED_LABELS_SQL = f"""
WITH f AS ({BUILD_SENSOR_FRAMES_SQL}),
a AS ({NORMALIZE_ANCHORS_SQL}),
o AS (SELECT *, lead(anchor_id) OVER w AS right_id, lead(anchor_time) OVER w AS right_time,
             lead(count) OVER w AS right_count, lead(base_margin) OVER w AS right_margin,
             lead(window_start) OVER w AS gap_end
      FROM a WINDOW w AS (PARTITION BY room_id ORDER BY anchor_time, CAST(substr(anchor_id, 2) AS INTEGER))),
pr AS (SELECT room_id, anchor_id AS left_id, anchor_time AS left_time, count AS left_count, base_margin AS left_margin,
              window_end AS gap_start, right_id, right_count, right_margin, gap_end,
              date_diff('microsecond', window_end, gap_end) / 60000000.0 AS gap
       FROM o WHERE right_id IS NOT NULL AND CAST(anchor_time AS DATE) = CAST(right_time AS DATE)),
p AS (SELECT * FROM pr WHERE gap > 0 AND gap <= 120),
j AS (SELECT f.room_id, f.ts, f.sensor_stable, f.co2_slope_ppm, p.*  EXCLUDE (room_id),
             date_diff('microsecond', p.gap_start, f.ts) / 60000000.0 / p.gap AS pp
      FROM f JOIN p ON f.room_id = p.room_id AND f.ts > p.gap_start AND f.ts < p.gap_end),
md AS (SELECT room_id, left_id, right_id, median(co2_slope_ppm) AS med FROM j GROUP BY ALL),
k AS (SELECT j.*, md.med, left_count + pp * (right_count - left_count) AS mid,
             GREATEST(left_margin, right_margin) + ceil(gap / 30.0) + ceil(2.0 * (1.0 - abs(2.0 * pp - 1.0)))
               + CASE WHEN sensor_stable = false THEN 1 ELSE 0 END AS margin
      FROM j JOIN md USING (room_id, left_id, right_id))
SELECT room_id, ts, left_id || ',' || right_id AS source_anchor_ids,
       CASE WHEN gap <= 60 AND med IS NOT NULL AND (abs(right_count - left_count) <= 1
                 OR sign(right_count - left_count) = sign(med)) THEN 'medium' ELSE 'low' END AS confidence,
       {_clip_sql("floor(mid - margin)")} AS label_low, round_even({_clip_sql("mid")}, 1) AS label_mid,
       {_clip_sql("ceil(mid + margin)")} AS label_high, 'interpolated' AS source
FROM k
"""


def _pseudo_sql() -> str:
    aw = ANCHOR_WINDOW_LABELS_SQL
    return f"""
WITH f AS ({BUILD_SENSOR_FRAMES_SQL}),
a AS ({NORMALIZE_ANCHORS_SQL}),
aw AS ({aw}),
il AS ({INTERPOLATED_LABELS_SQL}),
c AS (SELECT aw.room_id, aw.ts, aw.source_anchor_ids, aw.confidence, aw.label_low, aw.label_mid, aw.label_high,
             aw.source, a.anchor_time AS first_time
      FROM aw JOIN a ON aw.room_id = a.room_id AND aw.anchor_id = a.anchor_id
      UNION ALL
      SELECT il.room_id, il.ts, il.source_anchor_ids, il.confidence, il.label_low, il.label_mid, il.label_high,
             il.source, a.anchor_time AS first_time
      FROM il JOIN a ON il.room_id = a.room_id AND split_part(il.source_anchor_ids, ',', 1) = a.anchor_id),
r AS (SELECT *, row_number() OVER (PARTITION BY room_id, ts ORDER BY
               CASE confidence WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END DESC,
               CASE source WHEN 'anchor' THEN 0 ELSE 1 END, label_high - label_low, first_time,
               source_anchor_ids) AS rn FROM c),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT f.room_id, f.ts, f.occ_physics_est_smooth, f.sensor_stable, w.label_mid IS NOT NULL AS has_pseudo_label,
       w.label_low, w.label_mid, w.label_high, w.confidence,
       CASE w.confidence WHEN 'low' THEN 0.35 WHEN 'medium' THEN 0.65 WHEN 'high' THEN 1.0 END AS label_weight,
       CASE WHEN w.label_mid IS NULL THEN NULL WHEN w.label_mid <= 2 THEN '0-2' WHEN w.label_mid <= 10 THEN '3-10'
            WHEN w.label_mid <= 20 THEN '11-20' WHEN w.label_mid <= 35 THEN '21-35' ELSE '36-45' END AS label_band,
       w.source, w.source_anchor_ids
FROM f LEFT JOIN w ON f.room_id = w.room_id AND f.ts = w.ts
"""


# One chosen label per sensor bucket, with weight and band, as DuckDB SQL.
PSEUDO_LABELS_SQL = _pseudo_sql()


def _band_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} <= 2 THEN '0-2' WHEN {x} <= 10 THEN '3-10' "
            f"WHEN {x} <= 20 THEN '11-20' WHEN {x} <= 35 THEN '21-35' ELSE '36-45' END")


def _band_pos_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} <= 2 THEN 0 WHEN {x} <= 10 THEN 1 "
            f"WHEN {x} <= 20 THEN 2 WHEN {x} <= 35 THEN 3 ELSE 4 END")


# Band of the smoothed estimate per bucket and its distance to the raw estimate's band, as DuckDB SQL.
OCCUPANCY_BANDS_SQL = f"""
WITH f AS ({BUILD_SENSOR_FRAMES_SQL})
SELECT room_id, ts, {_band_sql("occ_physics_est_smooth")} AS band,
       CAST({_band_pos_sql("occ_physics_est_smooth")} AS INTEGER) AS band_pos,
       CAST(abs({_band_pos_sql("occ_physics_est_smooth")} - {_band_pos_sql("occ_physics_est")}) AS INTEGER)
         AS band_distance
FROM f
"""

# Per head count, the bucket in its window nearest to the count time (earlier on ties), as DuckDB SQL.
NEAREST_SAMPLE_SQL = f"""
WITH f AS ({BUILD_SENSOR_FRAMES_SQL}),
a AS ({NORMALIZE_ANCHORS_SQL}),
j AS (SELECT a.room_id, a.anchor_id, a.anchor_time, f.ts, f.co2_ppm, f.flow_cfm, f.occ_physics_est_smooth,
             row_number() OVER (PARTITION BY a.room_id, a.anchor_id
                                ORDER BY abs(date_diff('microsecond', a.anchor_time, f.ts)), f.ts) AS rn
      FROM a JOIN f ON a.room_id = f.room_id AND f.ts BETWEEN a.window_start AND a.window_end),
n AS (SELECT * FROM j WHERE rn = 1)
SELECT a.room_id, a.anchor_id, n.ts AS nearest_ts,
       date_diff('microsecond', a.anchor_time, n.ts) / 60000000.0 AS offset_min,
       n.co2_ppm, n.flow_cfm, n.occ_physics_est_smooth,
       CASE WHEN n.ts IS NULL THEN 'no_samples' ELSE 'ok' END AS status
FROM a LEFT JOIN n ON a.room_id = n.room_id AND a.anchor_id = n.anchor_id
"""


# Steady-state estimate at each head count's nearest bucket for outdoor CO2 of 400, 415 and 430 ppm.
OUTDOOR_CO2_SENSITIVITY_SQL = f"""
WITH n AS ({NEAREST_SAMPLE_SQL}),
x AS (SELECT n.room_id, n.anchor_id, o.outdoor_ppm, n.co2_ppm, n.flow_cfm,
             n.flow_cfm * 0.471947 * CASE WHEN n.co2_ppm - o.outdoor_ppm < 0 THEN 0.0 ELSE n.co2_ppm - o.outdoor_ppm END
               / 5000.0 AS raw
      FROM n, (VALUES (400.0), (415.0), (430.0)) o(outdoor_ppm) WHERE n.status = 'ok')
SELECT room_id, anchor_id, outdoor_ppm, co2_ppm, flow_cfm, {_clip_sql("raw")} AS est FROM x
"""

# Each head count's range against the physics estimate at its nearest bucket and across its window.
ANCHOR_COMPARISON_SQL = f"""
WITH a AS ({NORMALIZE_ANCHORS_SQL}),
f AS ({BUILD_SENSOR_FRAMES_SQL}),
n AS ({NEAREST_SAMPLE_SQL}),
ne AS (SELECT n.room_id, n.anchor_id, f.occ_physics_est AS nearest_est, n.status
       FROM n LEFT JOIN f ON n.room_id = f.room_id AND n.nearest_ts = f.ts),
w AS (SELECT a.room_id, a.anchor_id, AVG(f.occ_physics_est) AS window_mean, stddev_samp(f.occ_physics_est) AS window_std
      FROM a JOIN f ON a.room_id = f.room_id AND f.ts BETWEEN a.window_start AND a.window_end
      GROUP BY a.room_id, a.anchor_id)
SELECT a.room_id, a.anchor_id, a.count, a.occ_low, a.occ_high, ne.nearest_est, w.window_mean, w.window_std,
       a.occ_low <= ne.nearest_est AND ne.nearest_est <= a.occ_high AS in_range, ne.status
FROM a LEFT JOIN ne ON a.room_id = ne.room_id AND a.anchor_id = ne.anchor_id
       LEFT JOIN w ON a.room_id = w.room_id AND a.anchor_id = w.anchor_id
"""


# Sorted set of source anchors behind each labelled bucket, as DuckDB SQL.
LABEL_PROVENANCE_SQL = f"""
WITH l AS (SELECT room_id, ts, source_anchor_ids FROM ({PSEUDO_LABELS_SQL}) WHERE has_pseudo_label),
s AS (SELECT room_id, ts, list_sort(list_distinct(list_filter(list_transform(string_split(source_anchor_ids, ','),
        lambda x: trim(x)), lambda x: x <> ''))) AS anchor_ids FROM l)
SELECT room_id, ts, anchor_ids, CAST(len(anchor_ids) AS INTEGER) AS n_anchors FROM s
"""

# Per-room label coverage: rows, labelled rows, anchors in the data's span and the label mix, as DuckDB SQL.
LABEL_COVERAGE_SQL = f"""
WITH l AS ({PSEUDO_LABELS_SQL}),
a AS ({NORMALIZE_ANCHORS_SQL}),
base AS (SELECT room_id, COUNT(*) AS sensor_rows, COUNT(*) FILTER (WHERE has_pseudo_label) AS labeled_rows,
                MIN(ts) AS start_ts, MAX(ts) AS end_ts FROM l GROUP BY room_id),
an AS (SELECT a.room_id, COUNT(*) AS anchors,
              COUNT(*) FILTER (WHERE a.window_start <= b.end_ts AND a.window_end >= b.start_ts) AS anchors_in_span
       FROM a JOIN base b ON a.room_id = b.room_id GROUP BY a.room_id),
cc AS (SELECT room_id, confidence AS k, COUNT(*) AS n FROM l WHERE has_pseudo_label GROUP BY ALL),
sc AS (SELECT room_id, source AS k, COUNT(*) AS n FROM l WHERE has_pseudo_label GROUP BY ALL),
bc AS (SELECT room_id, MAP(list(k), list(n)) AS by_confidence FROM cc GROUP BY room_id),
bs AS (SELECT room_id, MAP(list(k), list(n)) AS by_source FROM sc GROUP BY room_id)
SELECT base.room_id, sensor_rows, labeled_rows, round_even(labeled_rows * 100.0 / sensor_rows, 2) AS coverage_pct,
       COALESCE(an.anchors, 0) AS anchors, COALESCE(an.anchors_in_span, 0) AS anchors_in_span, start_ts, end_ts,
       COALESCE(bc.by_confidence, MAP([]::VARCHAR[], []::BIGINT[])) AS by_confidence,
       COALESCE(bs.by_source, MAP([]::VARCHAR[], []::BIGINT[])) AS by_source
FROM base LEFT JOIN an ON base.room_id = an.room_id LEFT JOIN bc ON base.room_id = bc.room_id
     LEFT JOIN bs ON base.room_id = bs.room_id
"""


def anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reuse(spark, ("anchors", data_dir),
                 lambda: labels.normalize_anchors(read_table(spark, data_dir, "head_counts")))


def normalize_anchors(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Validated head counts with defaults filled and per-room ids in time order.

    Writes to `report` (by default a new folder beside the checkpoints) how many rows of each room are valid, so that a
    room without any shows there.
    """
    head_counts = read_table(spark, data_dir, "head_counts")
    labels.anchor_validation_report(head_counts).write.parquet(report or scratch_path(spark, "head-count-report"))
    return labels.normalize_anchors(head_counts)


def anchor_window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every bucket inside a head count's window."""
    return labels.anchor_window_labels(sensor_frames(spark, data_dir), anchors(spark, data_dir))


def interpolated_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels interpolated across short gaps between same-day head counts."""
    return labels.interpolated_labels(sensor_frames(spark, data_dir), anchors(spark, data_dir))


def labeled_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled frame written once, since validation reads it many times."""
    return reuse(spark, ("labeled_frames", data_dir),
                 lambda: labels.pseudo_labels(sensor_frames(spark, data_dir), anchors(spark, data_dir)))


def pseudo_labels(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every sensor bucket with its chosen label, weight and band.

    Writes the tables `anchors`, `candidates` and `labeled_frames` below `out`, by default a new folder beside the
    checkpoints.
    """
    out = out or scratch_path(spark, "pseudo-labels")
    anchors(spark, data_dir).write.parquet(f"{out}/anchors")
    by_count, between = anchor_window_labels(spark, data_dir), interpolated_labels(spark, data_dir)
    by_count.unionByName(between, allowMissingColumns=True).write.parquet(f"{out}/candidates")
    return written(labeled_frames(spark, data_dir), f"{out}/labeled_frames")


def anchor_pseudo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled frame joined with its room's coverage summary."""
    lab = labeled_frames(spark, data_dir)
    cov = labels.label_coverage(lab, anchors(spark, data_dir)).select(
        "room_id", "coverage_pct", "labeled_rows", "anchors")
    return lab.join(cov, "room_id", "left")


def occupancy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of the smoothed estimate per bucket, and its distance to the raw estimate's band."""
    return labels.occupancy_bands(sensor_frames(spark, data_dir))


def label_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted set of source anchors per labelled bucket."""
    return labels.label_provenance(labeled_frames(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-room label coverage summary."""
    return labels.label_coverage(labeled_frames(spark, data_dir), anchors(spark, data_dir))


def nearest_samples(spark: SparkSession, data_dir: str, outdoor_co2_ppm: float = 415.0) -> DataFrame:
    return labels.nearest_sample(sensor_frames(spark, data_dir, outdoor_co2_ppm), anchors(spark, data_dir))


def nearest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per head count, the nearest bucket in its window (earlier on ties)."""
    return nearest_samples(spark, data_dir).select(
        "room_id", "anchor_id", "nearest_ts", "offset_min", "co2_ppm", "flow_cfm", "occ_physics_est_smooth",
        "status")
