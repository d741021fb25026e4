"""Jobs that reduce floor vibration recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.operators import vibration
from roomflow.operators.intervals import overlap_join
from roomflow.plans.schedule import class_windows
from roomflow.sources.tables import read_table


_CHANNELS = ["c8_1", "c13_1", "c8_7", "c13_7"]
_START = r"(\d{1,2})-(\d{1,2})-(\d{4})[_ ](\d{1,2})(\d{2})(am|pm)"


def _mean_present(cols: list[str]) -> str:
    """SQL mean of the non-null expressions, null when all are null."""
    num = " + ".join(f"COALESCE({c}, 0)" for c in cols)
    den = " + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END" for c in cols)
    return f"CASE WHEN {den} > 0 THEN ({num}) / ({den}) END"


# Per recording and 60-second window: count, mean |x|, RMS and peak-to-peak per channel.
WAVEFORM_WINDOW_SUMMARY_SQL = f"""
WITH s AS (SELECT *, CAST(floor(time_s / 60) AS BIGINT) AS window_no FROM vibration_samples
           WHERE time_s IS NOT NULL),
g AS (SELECT recording_id, window_no, window_no * 60.0 AS window_start_s, COUNT(*) AS n,
             {", ".join(f"SUM(abs({c}_v)) / COUNT(*) AS {c}_mean_abs, sqrt(SUM({c}_v * {c}_v) / COUNT(*)) AS {c}_rms, "
                        f"MAX({c}_v) - MIN({c}_v) AS {c}_p2p" for c in _CHANNELS)}
      FROM s GROUP BY recording_id, window_no)
SELECT *, {_mean_present([f"{c}_mean_abs" for c in _CHANNELS])} AS mean_abs_all,
       {_mean_present([f"{c}_rms" for c in _CHANNELS])} AS rms_all,
       {_mean_present([f"{c}_p2p" for c in _CHANNELS])} AS p2p_all
FROM g
"""

# RMS per channel and clock minute; sample time = start in the file name + sample_idx x 100 us.
WAVEFORM_RMS_SQL = rf"""
WITH r AS (
  SELECT recording_id, room_id, lower(file_name) AS fn FROM vibration_recordings),
st AS (
  SELECT recording_id, room_id,
         CASE WHEN regexp_matches(fn, '{_START}') THEN make_timestamp(
           CAST(regexp_extract(fn, '{_START}', 3) AS INTEGER), CAST(regexp_extract(fn, '{_START}', 1) AS INTEGER),
           CAST(regexp_extract(fn, '{_START}', 2) AS INTEGER),
           CAST(regexp_extract(fn, '{_START}', 4) AS INTEGER) % 12
             + CASE WHEN regexp_extract(fn, '{_START}', 6) = 'pm' THEN 12 ELSE 0 END,
           CAST(regexp_extract(fn, '{_START}', 5) AS INTEGER), 0) END AS rec_start
  FROM r)
SELECT s.recording_id, st.room_id,
       date_trunc('minute', st.rec_start + to_microseconds(s.sample_idx * 100)) AS minute_ts,
       COUNT(*) AS samples,
       {", ".join(f"sqrt(AVG({c}_v * {c}_v)) AS {c}_rms" for c in _CHANNELS)}
FROM vibration_samples s JOIN st USING (recording_id)
GROUP BY s.recording_id, st.room_id, minute_ts
"""


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vibration_samples")


def _recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vibration_recordings")


def waveform_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMS per channel and clock minute of each recording."""
    return vibration.waveform_rms(_samples(spark, data_dir), _recordings(spark, data_dir))


def waveform_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute window summary of each recording."""
    return vibration.waveform_window_summary(_samples(spark, data_dir))


def activity_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return vibration.vibration_activity_index(_samples(spark, data_dir), _recordings(spark, data_dir))


def vibration_activity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-second block activity index per recording."""
    return activity_blocks(spark, data_dir).drop("room_id")


def chunk_class_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hour chunks of each recording matched to overlapping classes of its room."""
    chunks = vibration.recording_chunks(activity_blocks(spark, data_dir))
    classes = class_windows(spark, data_dir).select("room_id", "line_id", "class_start", "class_end", "course")
    matched = overlap_join(chunks, classes, ["room_id"], "chunk_start", "chunk_end", "class_start", "class_end")
    matched = matched.select(
        "recording_id", "chunk", "chunk_start", "chunk_end", "line_id", "class_start", "course",
        F.greatest("class_start", "chunk_start").alias("overlap_start"),
        F.least("class_end", "chunk_end").alias("overlap_end"))
    unmatched = chunks.join(matched.select("recording_id", "chunk").distinct(), ["recording_id", "chunk"],
                            "left_anti").select(
        "recording_id", "chunk", "chunk_start", "chunk_end", F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("timestamp_ntz").alias("class_start"), F.lit(None).cast("string").alias("course"),
        F.lit(None).cast("timestamp_ntz").alias("overlap_start"),
        F.lit(None).cast("timestamp_ntz").alias("overlap_end"))
    return matched.unionByName(unmatched)
