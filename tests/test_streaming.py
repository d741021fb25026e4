"""Streams over files in any order and in several runs end as the batch result."""

import os

from pyspark.sql import functions as F
from roomflow.plans import streams
from roomflow.sources.tables import read_table
from roomflow.streaming import measurements, occupancy


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_readings_in_files_out_of_order_and_a_second_run(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "point_history")
    source, finished = str(tmp_path / "readings"), str(tmp_path / "finished")
    half = raw.selectExpr("percentile_approx(unix_micros(cast(ingested_at as timestamp)), 0.5)").first()[0]
    arrived = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    for run in (raw.where(arrived <= half), raw.where(arrived > half)):
        for first in (False, True):  # the later half of each run's readings is written first
            middle = run.select(arrived.alias("a")).selectExpr("percentile_approx(a, 0.5)").first()[0]
            run.where((arrived <= middle) == F.lit(first)).coalesce(1).write.mode("append").parquet(source)
        occupancy.stream_room_occupancy(spark, source, finished, str(tmp_path / "ckpt"), raw.schema).awaitTermination()
    got = occupancy.final_result(raw, spark.read.parquet(finished))
    assert os.listdir(finished) and rows(got) == rows(occupancy.batch_room_occupancy(raw))


def test_table_of_one_file_and_of_a_folder(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "point_history")
    raw.repartition(3).write.parquet(str(tmp_path / "point_history.parquet"))
    expected = rows(occupancy.batch_room_occupancy(raw))
    assert rows(streams.stream_room_occupancy(spark, small_dir)) == expected
    assert rows(streams.stream_room_occupancy(spark, str(tmp_path))) == expected


def test_a_reading_dated_a_year_ahead_closes_no_bucket(spark, tmp_path):
    # Made-up readings: the first run holds one whose clock is a year ahead of its arrival.
    source, finished = str(tmp_path / "readings"), str(tmp_path / "finished")
    columns = "room_id long, date_time string, point_display_name string, value string, device_name string, point_field string, ingested_at string"
    runs = [
        [(1, "2026-01-05 08:01", "Zone CO2", "600", None, "value", "2026-01-05 08:02"), (1, "2027-01-05 08:01", "Zone CO2", "900", None, "value", "2026-01-05 08:02")],
        [(1, "2026-01-05 08:03", "Zone CO2", "800", None, "value", "2026-01-05 09:00"), (1, "2026-01-05 08:03", "Zone CO2", "800", None, "value", "2026-01-05 09:01")],
        [(1, "2026-01-09 08:01", "Discharge Air Flow", "100", "a", "value", "2026-01-09 08:02")],
    ]
    for run in runs:
        table = spark.createDataFrame(run, columns)
        table = table.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("date_time", "ingested_at")})
        table.coalesce(1).write.mode("append").parquet(source)
        occupancy.stream_room_occupancy(spark, source, finished, str(tmp_path / "ckpt"), table.schema).awaitTermination()
    closed = spark.read.parquet(finished)
    assert [(str(r.bucket_start), r.co2_ppm, r.readings) for r in closed.collect()] == [("2026-01-05 08:00:00", 700.0, 2)]
    raw = spark.read.parquet(source)
    assert rows(occupancy.final_result(raw, closed)) == rows(occupancy.batch_room_occupancy(raw))
