"""Streaming jobs run to completion over the tables, returning their final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.session import scratch_path
from roomflow.sources.tables import read_table
from roomflow.streaming import occupancy


def stream_room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point history read as a stream; final five-minute CO2, airflow and occupancy per room."""
    readings = read_table(spark, data_dir, "point_history")
    finished = scratch_path(spark, "room-occupancy")
    source = f"{data_dir.rstrip('/')}/point_history.parque[t]"  # a pattern, since a stream takes no path of a single file
    q = occupancy.stream_room_occupancy(spark, source, finished,
                                        scratch_path(spark, "room-occupancy-ckpt"), readings.schema)
    q.awaitTermination()
    return occupancy.final_result(readings, spark.read.parquet(finished))
