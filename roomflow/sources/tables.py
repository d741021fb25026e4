"""Parquet telemetry tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "rooms", "point_history", "device_export", "head_counts", "timetable_lines",
    "room_schedule", "vibration_recordings", "vibration_samples", "energy_hourly",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail early, naming the missing columns, before any work is planned."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(sorted(missing))}")
