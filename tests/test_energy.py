import pytest

from roomflow.plans import energy
from roomflow.sources.tables import read_table
from tests.oracle import assert_same


def energy_profile(spark, data_dir):
    return energy.energy.building_energy_report(read_table(spark, data_dir, "energy_hourly"))


CASES = [
    (energy.daily_energy_by_period, energy.DAILY_ENERGY_BY_PERIOD_SQL),
    (energy.energy_moving_average, energy.ENERGY_MOVING_AVERAGE_SQL),
    (energy_profile, energy.BUILDING_ENERGY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_energy_matches_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_energy_export_reader(spark, tmp_path):
    p = tmp_path / "export.csv"
    p.write_text("Filter: building A\nFilter: January\nHOUR(ts),START_OF_DAY(ts),Sum of kwh\n"
                 "0,2026-01-05T00:00:00,1.5\n1,2026-01-05T00:00:00,2.0\n", encoding="utf-8")
    rows = energy.energy.read_energy_export(spark, str(p), meter_id=7, building="A").orderBy("hour_of_day").collect()
    assert [(r.meter_id, r.hour_of_day, r.kwh) for r in rows] == [(7, 0, 1.5), (7, 1, 2.0)]


def test_energy_report_reads_a_folder_per_meter(spark, tmp_path):
    for meter, building in ((7, "A"), (8, "B")):
        folder = tmp_path / "exports" / f"meter_id={meter}" / f"building={building}"
        folder.mkdir(parents=True)
        (folder / "export.csv").write_text(f"Filter: {building}\nFilter: January\nHOUR(ts),START_OF_DAY(ts),Sum of kwh\n"
                                           f"10,2026-01-05T00:00:00,{meter}\n11,2026-01-05T00:00:00,\n", encoding="utf-8")
    report = energy.building_energy_report(spark, str(tmp_path / "exports"), str(tmp_path / "daily"))
    assert sorted((r.meter_id, r.building, r.hours, r.peak_kwh) for r in report.collect()) == [(7, "A", 1, 7.0), (8, "B", 1, 8.0)]
    daily = spark.read.parquet(str(tmp_path / "daily")).collect()
    assert sorted((r.meter_id, r.period, r.kwh) for r in daily) == [(7, "Working Hours", 7.0), (8, "Working Hours", 8.0)]
