"""Jobs that score a sensor-intensity occupancy predictor against the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import metrics, schedule
from roomflow.plans.estimates import SENSOR_INTENSITY_SQL, sensor_intensity
from roomflow.plans.schedule import context_sql, timetable


def _scored_sql() -> str:
    return f"""
WITH i AS (SELECT * FROM ({SENSOR_INTENSITY_SQL}) WHERE intensity IS NOT NULL),
c AS ({context_sql("SELECT room_id, ts FROM i")})
SELECT i.room_id, i.ts, i.intensity AS score, c.occupied,
       CASE WHEN c.class_count = 0 THEN 'low' WHEN c.enrollment_ratio >= 0.70 THEN 'high'
            WHEN c.enrollment_ratio >= 0.30 THEN 'medium' ELSE 'low' END AS true_level,
       CASE WHEN i.intensity >= 0.70 THEN 'high' WHEN i.intensity >= 0.30 THEN 'medium' ELSE 'low' END AS pred_level
FROM i JOIN c ON i.room_id = c.room_id AND i.ts = c.ts
"""


_SCORED_SQL = _scored_sql()
_LEVELS = "(VALUES ('low'), ('medium'), ('high'))"

# True against predicted occupancy level counts per room, all nine cells, as DuckDB SQL.
CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_SCORED_SQL}),
cells AS (SELECT r.room_id, t.lv AS true_level, p.lv AS pred_level
          FROM (SELECT DISTINCT room_id FROM s) r, {_LEVELS} t(lv), {_LEVELS} p(lv))
SELECT cells.room_id, cells.true_level, cells.pred_level,
       COUNT(s.room_id) AS n_rows
FROM cells LEFT JOIN s ON cells.room_id = s.room_id AND cells.true_level = s.true_level
                      AND cells.pred_level = s.pred_level
GROUP BY cells.room_id, cells.true_level, cells.pred_level
"""

# Per-class precision, recall and F1 with accuracy and macro and weighted averages, as DuckDB SQL.
CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({_SCORED_SQL}),
k AS (SELECT r.room_id, l.lv AS label_class,
             (SELECT COUNT(*) FROM s WHERE s.room_id = r.room_id AND s.true_level = l.lv AND s.pred_level = l.lv) AS tp,
             (SELECT COUNT(*) FROM s WHERE s.room_id = r.room_id AND s.pred_level = l.lv) AS pp,
             (SELECT COUNT(*) FROM s WHERE s.room_id = r.room_id AND s.true_level = l.lv) AS support
      FROM (SELECT DISTINCT room_id FROM s) r, {_LEVELS} l(lv)),
m AS (SELECT room_id, label_class, support,
             CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision_score,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM k),
c AS (SELECT *, CASE WHEN precision_score + recall = 0 THEN 0.0
                     ELSE 2 * precision_score * recall / (precision_score + recall) END AS f1 FROM m),
tot AS (SELECT room_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE true_level = pred_level) AS hit FROM s GROUP BY room_id)
SELECT room_id, label_class, precision_score, recall, f1, support FROM c
UNION ALL
SELECT room_id, 'accuracy', NULL, NULL, hit / n, n FROM tot
UNION ALL
SELECT room_id, 'macro_avg', AVG(precision_score), AVG(recall), AVG(f1), SUM(support) FROM c GROUP BY room_id
UNION ALL
SELECT room_id, 'weighted_avg', SUM(precision_score * support) / SUM(support), SUM(recall * support) / SUM(support),
       SUM(f1 * support) / SUM(support), SUM(support) FROM c GROUP BY room_id
"""

# F1 of the occupied prediction at 17 thresholds, first best marked, as DuckDB SQL.
THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({_SCORED_SQL}),
t AS (SELECT CAST(round(0.10 + 0.05 * i, 2) AS DOUBLE) AS threshold FROM range(17) r(i)),
g AS (SELECT s.room_id, t.threshold, COUNT(*) FILTER (WHERE s.score > t.threshold AND s.occupied) AS tp,
             COUNT(*) FILTER (WHERE s.score > t.threshold) AS pp, COUNT(*) FILTER (WHERE s.occupied) AS tt
      FROM s, t GROUP BY s.room_id, t.threshold),
m AS (SELECT room_id, threshold, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision_score,
             CASE WHEN tt = 0 THEN 0.0 ELSE tp / tt END AS recall FROM g),
f AS (SELECT *, CASE WHEN precision_score + recall = 0 THEN 0.0
                     ELSE 2 * precision_score * recall / (precision_score + recall) END AS f1 FROM m)
SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY f1 DESC, threshold) = 1 AS is_best FROM f
"""

# ROC and precision-recall points per distinct score with AUC and average precision, as DuckDB SQL.
ROC_PR_CURVES_SQL = f"""
WITH s AS ({_SCORED_SQL}),
d AS (SELECT room_id, score AS threshold, COUNT(*) FILTER (WHERE occupied) AS pos,
             COUNT(*) FILTER (WHERE NOT occupied) AS neg FROM s GROUP BY room_id, score),
c AS (SELECT room_id, threshold,
             SUM(pos) OVER (PARTITION BY room_id ORDER BY threshold DESC) AS tp,
             SUM(neg) OVER (PARTITION BY room_id ORDER BY threshold DESC) AS fp,
             SUM(pos) OVER (PARTITION BY room_id) AS p, SUM(neg) OVER (PARTITION BY room_id) AS n FROM d),
r AS (SELECT room_id, threshold, tp / NULLIF(p, 0) AS tpr, fp / NULLIF(n, 0) AS fpr, tp / (tp + fp) AS precision_score,
             tp / NULLIF(p, 0) AS recall, p, n FROM c),
a AS (SELECT *, (fpr - COALESCE(lag(fpr) OVER w, 0)) * (tpr + COALESCE(lag(tpr) OVER w, 0)) / 2 AS area,
             (recall - COALESCE(lag(recall) OVER w, 0)) * precision_score AS ap
      FROM r WINDOW w AS (PARTITION BY room_id ORDER BY threshold DESC))
SELECT room_id, threshold, tpr, fpr, precision_score, recall,
       CASE WHEN p > 0 AND n > 0 THEN SUM(area) OVER (PARTITION BY room_id) END AS auc,
       CASE WHEN p > 0 AND n > 0 THEN SUM(ap) OVER (PARTITION BY room_id) END AS average_precision
FROM a
"""


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intensity rows with timetable truth: occupied flag and level, and the predicted level."""
    inten = sensor_intensity(spark, data_dir).where(F.col("intensity").isNotNull())
    ctx = schedule.schedule_context(inten, timetable(spark, data_dir))
    lv = schedule.schedule_labels(ctx)
    return inten.join(ctx.select("room_id", "ts", "occupied"), ["room_id", "ts"]).join(
        lv.select("room_id", "ts", F.col("level").alias("true_level")), ["room_id", "ts"]).select(
        "room_id", "ts", F.col("intensity").alias("score"), "occupied", "true_level",
        metrics.level_of_score("intensity").alias("pred_level"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of predicted occupancy levels per room."""
    return metrics.classification_report(scored_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted occupancy level counts per room."""
    return metrics.confusion_matrix(scored_rows(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the occupied prediction at 17 thresholds per room."""
    return metrics.threshold_sweep(scored_rows(spark, data_dir))


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall curve tables per room."""
    return metrics.roc_pr_curves(scored_rows(spark, data_dir))
