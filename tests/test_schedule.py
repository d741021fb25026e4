import pytest

from roomflow.operators import schedule as ops
from roomflow.plans import schedule
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (schedule.parse_timetable, schedule.PARSE_TIMETABLE_SQL),
    (schedule.expand_class_windows, schedule.EXPAND_CLASS_WINDOWS_SQL),
    (schedule.class_blocks_for_day, schedule.CLASS_BLOCKS_FOR_DAY_SQL),
    (schedule.schedule_context, schedule.SCHEDULE_CONTEXT_SQL),
    (schedule.schedule_labels, schedule.SCHEDULE_LABELS_SQL),
    (schedule.class_time_flag, schedule.CLASS_TIME_FLAG_SQL),
], ids=["parse_timetable", "expand_class_windows", "class_blocks_for_day", "schedule_context", "schedule_labels",
        "class_time_flag"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_timetable_jobs_match_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_parse_timetable_lines(spark):
    # made-up timetable lines for the test
    lines = spark.createDataFrame([
        (1, "f", 1, "COURSE  SEC  TIME  DAYS  ROOM  ENR"),
        (2, "f", 2, "MATH 1010 001 0800am-0850am MWF ARLO 100 42/60"),
        (3, "f", 3, "HIST 2000 002 TBA TR ARLO 100 10/30"),
        (4, "f", 4, "CHEM 1000 001 1200pm-0115pm TR ARLO 100 0/40\t"),
        (5, "f", 5, "BIOL 1000 001 0900am-0950am MW NOPE 999 12/40"),
        (6, "f", 6, ""),
    ], "line_id bigint, source_file string, line_no int, line string")
    rooms = spark.createDataFrame([(7, "ARLO 100", "ARLO")], "room_id bigint, room_name string, building string")
    got = sorted(tuple(r) for r in ops.parse_timetable(lines, rooms).collect())
    assert got == sorted([
        (2, 7, "MATH 1010", 0, 480, 530, 42, 60), (2, 7, "MATH 1010", 2, 480, 530, 42, 60),
        (2, 7, "MATH 1010", 4, 480, 530, 42, 60),
        (4, 7, "CHEM 1000", 1, 720, 795, 0, 40), (4, 7, "CHEM 1000", 3, 720, 795, 0, 40)])
