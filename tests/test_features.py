import datetime

import numpy as np
import pytest

from roomflow.operators import features as F
from roomflow.plans import diagnostics, features
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_behavior_bank_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(features.behavior_feature_bank(spark, d), features.BEHAVIOR_FEATURE_BANK_SQL, d, rel=1e-6)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_anomaly_bank_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(features.anomaly_feature_bank(spark, d), features.ANOMALY_FEATURE_BANK_SQL, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_anomaly_drivers_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(diagnostics.anomaly_drivers(spark, d), features.ANOMALY_DRIVERS_SQL, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_calendar_features_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(features.calendar_features(spark, d), features.CALENDAR_FEATURES_SQL, d)


@pytest.mark.parametrize("job, sql", [
    (features.change_features, features.CHANGE_FEATURES_SQL), (features.lag_features, features.LAG_FEATURES_SQL),
    (features.rolling_slope, features.ROLLING_SLOPE_SQL)], ids=["change", "lag", "slope"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_temporal_features_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_windows_hold_the_rows_of_each_rooms_own_bucket_width(spark):
    """Rooms with buckets of 1, 5 and 45 minutes, compared with NumPy over slices of rows."""
    start, rng = datetime.datetime(2024, 1, 1), np.random.default_rng(3)
    values = {width: [None if i == 4 else float(v) for i, v in enumerate(rng.normal(600, 50, 40))] for width in (1, 5, 45)}
    rows = [(w, start + datetime.timedelta(minutes=w * i), w, v) for w, vs in values.items() for i, v in enumerate(vs)]
    frames = spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, bucket_minutes int, co2_ppm double")
    for other in F.TEMPORAL_SIGNALS:
        if other not in ("co2_ppm", "voc", "incoming_air_cfm"):
            frames = frames.withColumn(other, frames.co2_ppm)
    for r in F.temporal_features(frames, parts=("lag", "rolling")).collect():
        width, series = r.room_id, values[r.room_id]
        i = int((r.ts - start).total_seconds() / 60 / width)
        for m in F.LAG_MINUTES:
            back = i - max(round(m / width), 1)
            assert r[f"co2_ppm_lag_{m}m"] == (series[back] if back >= 0 else None)
        for m in F.ROLLING_MINUTES:
            first = max(i - max(round(m / width), 1) + 1, 0)
            x, y = zip(*[(k * width, v) for k, v in enumerate(series) if first <= k <= i and v is not None] or [((), ())])
            mean, std, slope = (r[f"co2_ppm_{k}_{m}m"] for k in ("roll_mean", "roll_std", "slope"))
            assert mean == (pytest.approx(np.mean(y)) if np.size(y) else None)
            assert std == (pytest.approx(np.std(y, ddof=1)) if np.size(y) > 1 else None)
            assert slope == (pytest.approx(np.polyfit(x, y, 1)[0], abs=1e-9) if np.size(y) > 1 else None)


def test_rolling_statistics_of_a_constant_stretch_after_large_values(spark):
    """Windows are merged from shorter ones; what lay before a window leaves no trace in it."""
    start = datetime.datetime(2024, 1, 1)
    series = [1e7 * (i % 3) for i in range(70)] + [0.1] * 70
    rows = [(1, start + datetime.timedelta(minutes=i), v, v, v, v) for i, v in enumerate(series)]
    minute = spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, co2_ppm double, flow_cfm double, temp_f double, humidity_pct double")
    last = F.behavior_feature_bank(minute).orderBy("ts").collect()
    assert len(last) == 140 - 59
    for size in (5, 15, 30, 60):
        assert last[-1][f"co2_roll{size}_mean"] == pytest.approx(0.1)
        assert last[-1][f"co2_roll{size}_std"] == pytest.approx(0, abs=1e-12)
        assert last[0][f"co2_roll{size}_std"] == pytest.approx(np.std(series[60 - size:60], ddof=1))
    assert last[-1].co2_range30 == 0 and last[0].co2_range30 == 2e7


def test_imputed_and_standardized_by_labelled_rows(spark):
    """Only labelled rows give the median, mean and deviation; a feature without labelled values is left out."""
    start = datetime.datetime(2024, 1, 1)
    co2, labelled = [1.0, 2.0, 4.0, 9.0, None, None, 50.0], [True, True, True, True, True, False, False]
    rows = [(1, start + datetime.timedelta(minutes=i), flag, v, None if flag else 3.0, 6.0) for i, (v, flag) in enumerate(zip(co2, labelled))]
    frame = spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, has_pseudo_label boolean, co2 double, late double, even double")
    usable = F.select_features(frame, ["co2", "late", "even"])
    assert {r.feature: (r.usable, r.non_null) for r in usable.collect()} == {"co2": (True, 4), "late": (False, 0), "even": (True, 5)}
    filled = F.median_impute(F.long_features(frame, ["co2", "late", "even"]), usable)
    found = {f: [(r.filled_value, r.imputed) for r in filled.where(filled.feature == f).orderBy("ts").collect()] for f in ("co2", "late", "even")}
    assert found == {"co2": [(3.0 if v is None else v, v is None) for v in co2], "late": [], "even": [(6.0, False)] * 7}
    z = {f: [r.z for r in F.standardize(filled).where(filled.feature == f).orderBy("ts").collect()] for f in ("co2", "even")}
    train = [1.0, 2.0, 4.0, 9.0, 3.0]
    assert z["co2"] == pytest.approx([(v - np.mean(train)) / np.std(train) for v in [*train, 3.0, 50.0]])
    assert z["even"] == [0.0] * 7


def test_kept_columns_neither_drop_rows_nor_change(spark):
    start = datetime.datetime(2024, 1, 1)
    rows = [(1, start + datetime.timedelta(minutes=i), 1.0 * i, 2.0, 3.0, 4.0, None if i % 2 else f"m{i}") for i in range(62)]
    minute = spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, co2_ppm double, flow_cfm double, temp_f double, humidity_pct double, label string")
    assert [r.label for r in F.behavior_feature_bank(minute, keep=("label",)).orderBy("ts").collect()] == [None, "m60", None]
