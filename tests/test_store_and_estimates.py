import pytest

from roomflow.plans import diagnostics, estimates, store
from tests.oracle import assert_same

CASES = [(store.read_wide_series, store.READ_WIDE_SERIES_SQL),
         (store.load_device_exports, store.LOAD_DEVICE_EXPORTS_SQL),
         (estimates.ach_occupancy, estimates.ACH_OCCUPANCY_SQL),
         (diagnostics.zone_profile, diagnostics.ZONE_PROFILE_SQL),
         (estimates.robust_minmax, estimates.ROBUST_MINMAX_SQL),
         (estimates.blended_occupancy, estimates.BLENDED_OCCUPANCY_SQL),
         (estimates.transient_occupancy, estimates.TRANSIENT_OCCUPANCY_SQL),
         (diagnostics.distribution_summary, diagnostics.DISTRIBUTION_SUMMARY_SQL),
         (diagnostics.correlation_matrix, diagnostics.CORRELATION_MATRIX_SQL),
         (estimates.sensor_intensity, estimates.SENSOR_INTENSITY_SQL),
         (store.measurement_lookup, store.MEASUREMENT_LOOKUP_SQL),
         (diagnostics.daily_peak_snapshots, diagnostics.DAILY_PEAK_SNAPSHOTS_SQL),
         (diagnostics.dataset_profile, diagnostics.DATASET_PROFILE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["read_wide_series", "load_device_exports", "ach_occupancy",
                                                "zone_profile", "robust_minmax", "blended_occupancy",
                                                "transient_occupancy", "distribution_summary",
                                                "correlation_matrix", "sensor_intensity", "measurement_lookup",
                                                "daily_peak_snapshots", "dataset_profile"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_mass_balance_interpolates_only_its_own_signals(spark, small_dir, capsys):
    estimates.transient_occupancy(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "flow_cfm" in plan and "voc" not in plan and "humidity_pct" not in plan
