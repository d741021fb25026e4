"""Estimates, their comparison and their findings on small inputs with answers worked out by hand."""

import datetime

import pytest

from roomflow.operators import physics

START = datetime.datetime(2026, 1, 5, 9)


def at(minutes: int) -> datetime.datetime:
    return START + datetime.timedelta(minutes=minutes)


def test_hybrid_follows_the_transient_estimate_when_vibration_or_co2_rises(spark):
    rows = [(1, at(0), 0.00, 4.0, 30.0), (1, at(1), 0.25, 4.0, 10.0), (1, at(2), 0.00, 8.0, 30.0), (1, at(3), -0.50, 8.0, 20.0),
            (1, at(4), 0.00, None, None), (2, at(0), 0.04, 2.0, 40.0)]
    transient = spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, dcdt double, n_steady double, n_dynamic double")
    shaken = spark.createDataFrame([(1, at(3), 0.0015), (1, at(3), 0.001), (2, at(0), 0.0014)], "room_id long, minute_ts timestamp_ntz, c8_1_rms double")
    # before smoothing room 1 has 4, 7 (half of each), 8, 20 (spike: all transient), none
    found = {(r.room_id, r.ts): r.n_hybrid for r in physics.gated_hybrid_occupancy(transient, shaken).collect()}
    assert found == {(1, at(0)): 6, (1, at(1)): 7, (1, at(2)): 8, (1, at(3)): 14, (1, at(4)): None, (2, at(0)): 2}
    calm = {r.ts: r.n_hybrid for r in physics.gated_hybrid_occupancy(transient.where("room_id = 1"), None).collect()}
    assert calm[at(3)] == 8


def test_estimators_compared(spark):
    ach = spark.createDataFrame([(1, at(0), 10.0, 5.0), (1, at(5), 40.0, 31.0), (1, at(10), None, None), (2, at(0), 0.0, 1.0)],
                                "room_id long, ts timestamp_ntz, people_fixed double, people_est double")
    blended = spark.createDataFrame([(1, at(0), 20.0), (1, at(5), 20.0), (1, at(10), 20.0), (2, at(0), 3.0)],
                                    "room_id long, ts timestamp_ntz, people_blended double")
    found = {(r.room_id, r.estimator): r for r in physics.estimator_comparison(ach, blended).collect()}
    one = found[1, "fixed"]
    assert (one["mean"], one["std"], one["max_value"], one["above_30"], one["reduction_pct"]) == (25.0, pytest.approx(450 ** 0.5), 40.0, 1, 0.0)
    assert one["p99"] == pytest.approx(39.7)
    assert found[1, "measured"]["reduction_pct"] == pytest.approx(28.0) and found[1, "blended"]["reduction_pct"] == pytest.approx(20.0)
    assert found[2, "measured"]["reduction_pct"] is None and found[2, "fixed"]["reduction_pct"] == 0.0
