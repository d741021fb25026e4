import datetime

import pytest

from roomflow.operators import readings
from roomflow.plans import sensing
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ingest_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(sensing.ingest_point_history(spark, d), sensing.INGEST_POINT_HISTORY_SQL, d)


def test_ingest_values_and_repeats(spark):
    t = datetime.datetime(2026, 1, 5, 8, 0)
    rows = [
        (1, t, "Zone CO2", " 512.5 ", "ppm", "FPB-1", "present_value"),
        (1, t, "Zone CO2", "512.5", "ppm", "FPB-1", "present_value"),      # same reading again
        (1, t, "Zone CO2", "600", "ppm", "FPB-1", "present_value"),        # second value, same instant
        (1, t, "Zone Temp", "72F", "F", "FPB-1", "present_value"),         # text, not a number
        (1, t, "Zone Temp", "nan", "F", "FPB-1", "present_value"),
        (1, t, "Zone Air Humid", "", "%", "FPB-1", "present_value"),
        (1, t, "Damper Position", "-1", "%", "FPB-1", "present_value"),    # implausible but kept
        (1, None, "Zone CO2", "500", "ppm", "FPB-1", "present_value"),     # unreadable time
        (2, t, "Zone CO2", "1e3", "ppm", "FPB-2", "reliability"),
    ]
    raw = spark.createDataFrame(rows, "room_id bigint, date_time timestamp_ntz, point_display_name string, "
                                      "value string, unit string, device_name string, point_field string")
    got = sorted((r.room_id, r.point, r.reading) for r in readings.ingest_point_history(raw).collect())
    assert got == sorted([(1, "Zone CO2", 512.5), (1, "Zone CO2", 600.0), (1, "Zone Temp", None),
                          (1, "Zone Air Humid", None), (1, "Damper Position", -1.0), (2, "Zone CO2", 1000.0)],
                         key=str)


def test_ingest_requires_columns(spark):
    raw = spark.createDataFrame([(1, "x")], "room_id bigint, value string")
    with pytest.raises(ValueError):
        readings.ingest_point_history(raw)


@pytest.mark.parametrize("job,sql", [
    (sensing.resample_mean, sensing.RESAMPLE_MEAN_SQL),
    (sensing.fill_gaps, sensing.FILL_GAPS_SQL),
    (sensing.interpolate_time, sensing.INTERPOLATE_TIME_SQL),
    (sensing.align_series, sensing.ALIGN_SERIES_SQL),
    (sensing.fuse_sources, sensing.FUSE_SOURCES_SQL),
    (sensing.slice_points, sensing.SLICE_POINTS_SQL),
    (sensing.build_sensor_frames, sensing.BUILD_SENSOR_FRAMES_SQL),
], ids=["resample_mean", "fill_gaps", "interpolate_time", "align_series", "fuse_sources", "slice_points",
        "build_sensor_frames"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_series_match_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)
