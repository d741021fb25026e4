import datetime

import numpy as np
import pytest

from roomflow.operators import learners, models
from roomflow.plans import anchors, workflow


def test_fold_scaling_uses_training_rows_only():
    nan = np.nan
    s = workflow.fold_scaling(np.array([[1.0, nan, 5.0], [3.0, nan, 5.0], [nan, nan, 5.0]]))
    assert s["med"][0] == 2.0 and np.isnan(s["med"][1])
    assert (s["mu"][0], s["mu"][2], s["sd"][2]) == (2.0, 5.0, 1.0)
    assert s["sd"][0] == pytest.approx(np.sqrt(2 / 3))


def test_sampled_rows_keep_small_groups_whole(spark):
    rows = spark.range(12_000).selectExpr("if(id < 10000, 1L, 2L) AS room_id", "timestamp_ntz'2026-01-05' + make_interval(0, 0, 0, 0, 0, id) AS ts")
    sizes = {r.room_id: r["count"] for r in models.sampled_rows(rows, ["room_id"], 2_000).groupBy("room_id").count().collect()}
    assert sizes[2] == 2_000 and 1_800 < sizes[1] < 2_200


def test_fold_models_train_on_the_rows_of_their_fold(spark):
    """Two head counts that share some rows, against a direct ridge fit of each fold."""
    draw, start = np.random.default_rng(4), datetime.datetime(2026, 1, 5)
    x, noise = draw.normal(size=(30, 3)), draw.normal(size=30)
    x[5, 1] = np.nan
    rows = [(1, start + datetime.timedelta(minutes=5 * i), [float(v) for v in x[i]], float(10 + 3 * x[i, 0] + noise[i]), ["3-10", "11-20"][i % 2], 1.0 + i % 3, 4.0)
            for i in range(30)]
    design = spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, z array<double>, label_mid double, label_band string, label_weight double, "
                                   "occ_physics_est_smooth double").repartition(5)
    folds = {"a": range(0, 20), "b": range(12, 30), "c": range(2)}
    training = spark.createDataFrame([(1, a, rows[i][1]) for a, own in folds.items() for i in own], "room_id long, anchor_id string, ts timestamp_ntz")
    found = {(r.anchor_id, r.model): r for r in workflow.fold_models(design, training).collect()}
    assert set(found) == {(a, m) for a in folds for m in [*workflow.REGRESSORS, *workflow.BAND_MODELS]}
    assert all(r.n_train == len(folds[a]) and r.status == ("skipped" if a == "c" else "ok") for (a, _), r in found.items())
    for a in ("a", "b"):
        own = list(folds[a])
        s = workflow.fold_scaling(x[own])
        z = (np.where(np.isnan(x[own]), s["med"], x[own]) - s["mu"]) / s["sd"]
        intercept, slopes = learners.ridge_fit(z, np.array([rows[i][3] - 4.0 for i in own]), np.array([rows[i][5] for i in own]), 2.0)
        m = learners.from_bytes(found[a, "ridge"].model_blob)
        assert np.allclose(m["intercept"], intercept) and np.allclose(m["coef"], slopes)
