"""Floor-vibration aggregation: from 10 kHz samples to per-minute, per-window
and per-half-second summaries and an activity index.

Raw samples are only ever aggregated (partial then final hash aggregation);
windows run on the 5,000:1 reduced block series, never on samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import add_micros, mean_non_null
from roomflow.operators.timeseries import MICROS_PER_MINUTE

CHANNELS = ["c8_1", "c13_1", "c8_7", "c13_7"]
BLOCK_SAMPLES = 5000
ROLLING_BLOCKS = 20
CHUNK_SECONDS = 1800

# Start clock in the file name: month-day-year, then h:mm am/pm, separated by "_" or " ".
START_PATTERN = r"(\d{1,2})-(\d{1,2})-(\d{4})[_ ](\d{1,2})(\d{2})(am|pm)"


def recording_start(file_name: str | F.Column) -> F.Column:
    """Start time encoded in a recording's file name, e.g. `vib_1-14-2026_745am-746am.csv`."""
    fn = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)

    def g(i):
        return F.regexp_extract(fn, START_PATTERN, i)

    hour12 = g(4).cast("int") % 12
    hour = F.when(g(6) == "pm", hour12 + 12).otherwise(hour12)
    ok = fn.rlike(START_PATTERN)
    return F.when(ok, F.make_timestamp_ntz(g(3).cast("int"), g(1).cast("int"), g(2).cast("int"), hour,
                                           g(5).cast("int"), F.lit(0)))


def recordings_with_start(recordings: DataFrame) -> DataFrame:
    return recordings.select("recording_id", "room_id", "sample_rate_hz",
                             recording_start("file_name").alias("rec_start"))


def waveform_rms(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """RMS per channel and clock minute of each recording (nulls skipped).

    Recordings start on a whole minute, so samples are summed by minute since the start before recordings are joined.
    """
    minutes = samples.groupBy("recording_id", F.floor(F.col("sample_idx") * 100 / MICROS_PER_MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.sum(F.col(f"{c}_v") * F.col(f"{c}_v")).alias(f"_sq_{c}") for c in CHANNELS],
        *[F.count(f"{c}_v").alias(f"_n_{c}") for c in CHANNELS])
    at = add_micros("rec_start", F.col("minute") * F.lit(MICROS_PER_MINUTE)).alias("minute_ts")
    return minutes.join(recordings_with_start(recordings), "recording_id").groupBy("recording_id", "room_id", at).agg(
        F.sum("samples").alias("samples"),
        *[F.sqrt(F.try_divide(F.sum(f"_sq_{c}"), F.sum(f"_n_{c}"))).alias(f"{c}_rms") for c in CHANNELS])


def waveform_window_summary(samples: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per recording and window: count, mean |x|, RMS and peak-to-peak per channel.

    Channel sums divide by the window's row count, as the chunked original
    does, even when a channel has nulls.
    """
    s = samples.where(F.col("time_s").isNotNull()).withColumn(
        "window_no", F.floor(F.col("time_s") / window_seconds).cast("bigint"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CHANNELS:
        x = F.col(f"{c}_v")
        aggs += [F.sum(F.abs(x)).alias(f"_sa_{c}"), F.sum(x * x).alias(f"_sq_{c}"),
                 (F.max(x) - F.min(x)).alias(f"{c}_p2p")]
    g = s.groupBy("recording_id", "window_no").agg(*aggs)
    cols = ["recording_id", "window_no", (F.col("window_no") * float(window_seconds)).alias("window_start_s"), "n"]
    for c in CHANNELS:
        cols += [(F.col(f"_sa_{c}") / F.col("n")).alias(f"{c}_mean_abs"),
                 F.sqrt(F.col(f"_sq_{c}") / F.col("n")).alias(f"{c}_rms"), F.col(f"{c}_p2p")]
    g = g.select(*cols)
    return g.select("*",
                    mean_non_null(*[F.col(f"{c}_mean_abs") for c in CHANNELS]).alias("mean_abs_all"),
                    mean_non_null(*[F.col(f"{c}_rms") for c in CHANNELS]).alias("rms_all"),
                    mean_non_null(*[F.col(f"{c}_p2p") for c in CHANNELS]).alias("p2p_all"))


def block_means(samples: DataFrame, block_samples: int = BLOCK_SAMPLES) -> DataFrame:
    """Mean per channel of each block of `block_samples` samples (0.5 s at 10 kHz)."""
    return samples.groupBy("recording_id", (F.col("sample_idx") / block_samples).cast("bigint").alias("block")).agg(
        *[F.avg(f"{c}_v").alias(c) for c in CHANNELS])


def vibration_activity_index(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """Half-second block means, rolling 10 s energy, z-scored per recording, averaged over channels."""
    b = block_means(samples)
    w = Window.partitionBy("recording_id").orderBy("block").rowsBetween(-(ROLLING_BLOCKS - 1), 0)
    feats = []
    for c in CHANNELS:
        feats.append(F.sqrt(F.avg(F.col(c) * F.col(c)).over(w)).alias(f"{c}_rms"))
        feats.append(F.coalesce(F.stddev_samp(c).over(w), F.lit(0.0)).alias(f"{c}_std"))
    b = b.select("recording_id", "block", *feats)
    whole = Window.partitionBy("recording_id")
    z = {}
    for c in CHANNELS:
        for k in ("rms", "std"):
            x = F.col(f"{c}_{k}")
            sd = F.stddev_pop(x).over(whole)
            z[(c, k)] = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((x - F.avg(x).over(whole)) / sd)
    b = b.select("recording_id", "block", *[z[(c, k)].alias(f"_z_{c}_{k}") for c in CHANNELS for k in ("rms", "std")])
    # a channel that has been dead for a whole window has no energy, and so no activity
    chan = [(F.col(f"_z_{c}_rms") + F.col(f"_z_{c}_std")) / 2 for c in CHANNELS]
    rec = recordings_with_start(recordings).select("recording_id", "room_id", "rec_start")
    b = b.join(rec, "recording_id", "left")
    return b.select(
        "recording_id", "block",
        add_micros("rec_start", F.col("block") * F.lit(500_000)).alias("block_start"),
        F.floor(F.col("block") * 0.5 / CHUNK_SECONDS).cast("int").alias("chunk"),
        mean_non_null(*chan).alias("activity_index"),
        "room_id")


def recording_chunks(activity: DataFrame) -> DataFrame:
    """Half-hour chunks: first block start to last block start + 0.5 s."""
    return activity.groupBy("recording_id", "room_id", "chunk").agg(
        F.min("block_start").alias("chunk_start"),
        add_micros(F.max("block_start"), F.lit(500_000)).alias("chunk_end"))
