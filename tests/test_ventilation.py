import datetime

import pytest

from roomflow.operators.point_quality import point_quality
from roomflow.operators.ventilation import empty_room_ventilation, response_lag
from roomflow.plans import sensing, ventilation
from tests.oracle import assert_same

MONDAY = datetime.datetime(2026, 1, 5, 8, 0)
TIMETABLE = "line_id bigint, room_id bigint, course string, day_of_week int, start_minute int, end_minute int, enrolled int, capacity int"


def at(minutes):
    return MONDAY + datetime.timedelta(minutes=minutes)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(sensing.point_quality_report(spark, d), sensing.POINT_QUALITY_REPORT_SQL, d)
    assert_same(ventilation.empty_room_ventilation(spark, d), ventilation.EMPTY_ROOM_VENTILATION_SQL, d)
    assert_same(ventilation.schedule_response_lag(spark, d), ventilation.SCHEDULE_RESPONSE_LAG_SQL, d)


def test_point_quality_counts(spark):
    late = at(0) + datetime.timedelta(hours=49)
    rows = [
        (1, at(0), "CO2", "400", "D", "v", at(1)),
        (1, at(0), "CO2", " 400 ", "D", "v", late),                     # the same reading again, late
        (1, at(0), "CO2", "410", "D", "v", at(1)),                      # conflicts with the first
        (1, at(10), "CO2", "NaN", "D", "v", at(11)),
        (1, at(20), "CO2", "72F", "D", "v", at(21)),
        (1, at(60 * 24), "CO2", "500", "D", None, at(60 * 24)),         # a day without a number before it
        (1, at(60 * 24 + 5), "CO2", "500", "D", None, None),
        (1, None, "CO2", "500", "D", "v", at(1)),
        (1, None, "Only bad times", "1", "D", "v", at(1)),
    ]
    raw = spark.createDataFrame(rows, "room_id bigint, date_time timestamp_ntz, point_display_name string, value string, "
                                      "device_name string, point_field string, ingested_at timestamp_ntz")
    got = {r.point: tuple(r)[2:] for r in point_quality(raw).collect()}
    assert got["CO2"] == (8, 1, 1, 1, 1, 1, 1, at(0), at(60 * 24 + 5), 1440.0)
    assert got["Only bad times"] == (1, 1, 0, 0, 0, 0, 0, None, None, None)
    assert point_quality(raw.limit(0)).count() == 0


def test_air_to_empty_rooms(spark):
    air = [(1, at(0), 100.0, 1.0), (1, at(5), 100.0, 1.0), (2, at(0), 50.0, 2.0), (2, at(5), 50.0, 9.0),
           (1, at(10), 10.0, None), (2, at(10), None, 0.0), (3, at(0), 7.0, 0.0)]
    classes = [(1, 1, "A", 0, 485, 490, 10, 20)]                        # room 1, Monday 8:05-8:10
    got = {r.air_handler: tuple(r)[1:] for r in empty_room_ventilation(
        spark.createDataFrame(air, "room_id bigint, ts timestamp_ntz, flow_cfm double, people_est double"),
        spark.createDataFrame(classes, TIMETABLE),
        spark.createDataFrame([(1, "AHU"), (2, "AHU")], "room_id bigint, air_handler string")).collect()}
    assert got["AHU"] == (0, 8, 2, 5, 2, 1550.0, 750.0, 5)
    assert got[None] == (0, 8, 1, 1, 1, 35.0, 35.0, 5)


def test_response_lag_finds_the_delay(spark):
    classes = [(1, 1, "A", 0, 500, 550, 30, 40)]                        # 8:20-9:10
    people = [(1, at(m), 50.0 if 35 <= m < 85 else 0.0) for m in range(0, 240, 5)] + [(2, at(0), 3.0), (3, at(0), None)]
    got = response_lag(spark.createDataFrame(people, "room_id bigint, ts timestamp_ntz, people_est double"),
                       spark.createDataFrame(classes, TIMETABLE)).collect()
    assert [(r.room_id, r.lag_minutes, round(r.correlation, 9)) for r in got if r.is_best] == [(1, 15, 1.0)]
    assert sorted({(r.room_id, r.n_rows) for r in got}) == [(1, 48), (2, 1)]
    assert len(got) == 26 and all(r.correlation is None for r in got if r.room_id == 2)


def test_response_lag_of_a_constant_side_is_null(spark):
    classes = [(1, 1, "A", 0, 500, 550, 30, 40)]                        # 8:20-9:10
    people = [(1, at(m), 7.0) for m in range(0, 60, 5)] + [(2, at(m), float(m)) for m in range(0, 60, 5)]
    got = response_lag(spark.createDataFrame(people, "room_id bigint, ts timestamp_ntz, people_est double"),
                       spark.createDataFrame(classes, TIMETABLE)).collect()
    assert len(got) == 26 and all(r.correlation is None and not r.is_best and r.n_rows == 12 for r in got)
