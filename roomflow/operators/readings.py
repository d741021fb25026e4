"""Clean long-format point readings from raw point-history exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.expressions import parse_decimal
from roomflow.sources.tables import require_columns

READING_COLUMNS = ["room_id", "ts", "point", "reading", "unit", "device_name", "point_field"]
DEDUPE_KEY = ["room_id", "ts", "point", "reading", "device_name", "point_field"]


def ingest_point_history(raw: DataFrame, time_col: str = "date_time", point_col: str = "point_display_name",
                         value_col: str = "value") -> DataFrame:
    """Coerce times and values, drop unreadable times and remove repeated readings.

    A value that is not a plain decimal number after trimming (`nan`, blank,
    `72F`, error text) becomes a null reading; implausible numbers are kept.
    Repeats are removed on (room, time, point, reading, device, field) with
    null equal to null, so the same reading re-sent in a later file counts once
    while two different values at one instant both survive. The removal is an
    aggregate, so each task drops its own repeats before the shuffle.
    """
    require_columns(raw, [time_col, point_col, value_col], "point history")
    cols = raw.columns
    out = raw.where(F.col(time_col).isNotNull()).select(
        F.col("room_id").cast("bigint").alias("room_id"),
        F.col(time_col).cast("timestamp_ntz").alias("ts"),
        F.col(point_col).alias("point"),
        parse_decimal(value_col).alias("reading"),
        (F.col("unit") if "unit" in cols else F.lit(None).cast("string")).alias("unit"),
        (F.col("device_name") if "device_name" in cols else F.lit(None).cast("string")).alias("device_name"),
        (F.col("point_field") if "point_field" in cols else F.lit(None).cast("string")).alias("point_field"),
    )
    return out.groupBy(*DEDUPE_KEY).agg(F.min("unit").alias("unit")).select(*READING_COLUMNS)


def quarantined_point_history(raw: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Rows set aside because their time could not be read."""
    return raw.where(F.col(time_col).isNull())


def quarantine_counts(raw: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Per source file: rows read and rows quarantined for an unreadable time."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(time_col).isNull()).alias("rows_quarantined"),
    )


def write_clean_readings(clean: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write clean readings partitioned by reading date, so date filters prune files.

    Rebalancing gives each date few files, and splits the dates that are too large for one task.
    """
    (clean.withColumn("reading_date", F.to_date("ts"))
     .hint("rebalance", F.col("reading_date"))
     .write.mode(mode).partitionBy("reading_date").parquet(path))


def slice_points(clean: DataFrame, points=("Zone CO2", "Discharge Air Flow", "Zone Air Humid", "Zone Temp"),
                 from_ts: str = "2026-01-12 00:00:00", to_ts: str = "2026-01-18 23:59:59") -> DataFrame:
    """Chosen points inside a closed time range, without device metadata."""
    lo = F.lit(from_ts).cast("timestamp_ntz")
    hi = F.lit(to_ts).cast("timestamp_ntz")
    return clean.where(F.col("point").isin(list(points)) & (F.col("ts") >= lo) & (F.col("ts") <= hi)).select(
        "room_id", "ts", "point", "reading")
