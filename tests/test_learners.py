import numpy as np
import pandas as pd

from roomflow.operators import learners, models


def _data(n=300, d=5, seed=0):
    g = np.random.default_rng(seed)
    x = g.normal(size=(n, d))
    y = 3 * x[:, 0] - 2 * (x[:, 1] > 0) + g.normal(scale=0.1, size=n)
    return x, y, g.uniform(0.5, 1.5, n)


def test_ridge_matches_closed_form():
    x, y, w = _data()
    b, beta = learners.ridge_fit(x, y, w, 2.0)
    xa = np.hstack([np.ones((len(y), 1)), x])
    pen = np.diag([0.0] + [2.0] * x.shape[1])
    want = np.linalg.solve(xa.T @ (w[:, None] * xa) + pen, xa.T @ (w * y))
    assert np.allclose(np.r_[b, beta], want, atol=1e-10)


def test_softmax_gradient_vanishes_at_optimum():
    x, _, w = _data()
    y = np.digitize(x[:, 0], [-0.5, 0.5])
    coef, icpt = learners.softmax_fit(x, y, w, 3, l2=1.0)
    p = learners.softmax_predict(x, coef, icpt)
    grad = x.T @ (w[:, None] * (p - np.eye(3)[y])) + coef
    assert np.abs(grad).max() < 1e-6
    assert np.abs((w[:, None] * (p - np.eye(3)[y])).sum(axis=0)).max() < 1e-6


def test_trees_beat_a_constant_on_a_planted_signal():
    x, y, w = _data()
    const = np.mean((y - np.average(y, weights=w)) ** 2)
    f = learners.forest_fit(x, y[:, None], w, 50, 6, 2, learners.rng(42, "t"))
    assert np.mean((learners.forest_predict(f, x)[:, 0] - y) ** 2) < 0.2 * const
    b = learners.boost_fit(x, y, w, 200, 0.05, 2, 2, "squared")
    assert np.mean((learners.boost_raw(b, x)[:, 0] - y) ** 2) < 0.2 * const


def test_min_leaf_is_respected():
    x, y, w = _data(n=40)
    t = learners.grow_tree(learners.apply_bins(x, learners.bin_edges(x)),
                           np.array([len(e) + 1 for e in learners.bin_edges(x)]), y[:, None], w, 6, 5)
    leaves = learners.tree_leaves(t, learners.apply_bins(x, learners.bin_edges(x)))
    assert np.bincount(leaves).max() >= 5
    assert all(c >= 5 for c in np.bincount(leaves) if c > 0)


def test_model_round_trip_keeps_predictions():
    x, y, w = _data()
    m = learners.boost_fit(x, (y > 0).astype(float), w, 30, 0.1, 3, 2, "logistic", gen=learners.rng(1),
                           subsample=0.8, colsample=0.8, pos_weight=2.0)
    again = learners.from_bytes(learners.to_bytes(m))
    assert np.allclose(learners.boost_raw(m, x), learners.boost_raw(again, x))


def test_isolation_forest_finds_planted_outliers():
    g = np.random.default_rng(3)
    x = np.vstack([g.normal(size=(300, 3)), g.normal(loc=8, size=(5, 3))])
    gen = learners.rng(7)
    samples = [x[gen.choice(len(x), 256, replace=False)] for _ in range(100)]
    s = learners.isolation_scores(learners.isolation_forest_fit(samples, gen), x)
    assert set(np.argsort(-s)[:5]) == {300, 301, 302, 303, 304}


def test_seeded_generator_depends_only_on_keys():
    a = learners.rng(42, "room", 7).integers(0, 1000, 5)
    b = learners.rng(42, "room", 7).integers(0, 1000, 5)
    c = learners.rng(42, "room", 8).integers(0, 1000, 5)
    assert (a == b).all() and not (a == c).all()


def test_staged_boosting_equals_a_shorter_run():
    x, y, w = _data()
    yb = (y > 0).astype(float)
    long = learners.boost_fit(x, yb, w, 40, 0.1, 3, 2, "logistic", gen=learners.rng(5), subsample=0.8, colsample=0.8)
    short = learners.boost_fit(x, yb, w, 20, 0.1, 3, 2, "logistic", gen=learners.rng(5), subsample=0.8, colsample=0.8)
    assert np.allclose(learners.boost_raw(long, x, stages=20), learners.boost_raw(short, x))


def test_saved_forests_are_small_and_predict_alike():
    x, y, w = _data()
    m = learners.forest_fit(x, y[:, None], w, 20, 8, 2, learners.rng(1))
    saved = learners.to_bytes(m)
    nodes = len(m["t_feature"])
    assert len(saved) < 24 * nodes                                      # six numbers of eight bytes each before
    wide = {k: v.astype(np.int64) if v.dtype.kind == "i" else v for k, v in m.items()}
    assert np.array_equal(learners.forest_predict(learners.from_bytes(saved), x), learners.forest_predict(wide, x))


def test_trees_do_not_depend_on_the_order_of_rows():
    """Many splits of small nodes are equally good. Targets and weights are eighths, whose sums are exact in any order."""
    x, y, w = _data(n=400, d=6)
    y, w = np.round(8 * y) / 8, np.ceil(8 * w) / 8
    edges = learners.bin_edges(x)
    b, nbins, order = learners.apply_bins(x, edges), np.array([len(e) + 1 for e in edges]), np.random.default_rng(1).permutation(400)
    a = learners.grow_tree(b, nbins, y[:, None], w, 7, 1)
    c = learners.grow_tree(b[order], nbins, y[order, None], w[order], 7, 1)
    assert all(np.array_equal(a[k], c[k]) for k in ("feature", "threshold", "left", "right"))


def test_every_split_is_the_best_one():
    """Each split is compared with all splits of its node's rows."""
    x, y, w = _data(n=3000, d=4)
    edges = learners.bin_edges(x)
    b = learners.apply_bins(x, edges)
    t = learners.grow_tree(b, np.array([len(e) + 1 for e in edges]), y[:, None], w, 4, 3)
    score = lambda rows: (w[rows] @ y[rows]) ** 2 / w[rows].sum()
    at = {0: np.arange(3000)}
    for i in np.flatnonzero(t["feature"] >= 0):
        rows = at[i]
        splits = [(rows[b[rows, j] <= k], rows[b[rows, j] > k]) for j in range(4) for k in range(32)]
        best = max(score(p) + score(q) - score(rows) for p, q in splits if min(len(p), len(q)) >= 3)
        assert np.isclose(t["gain"][i], best)
        goes_left = b[rows, t["feature"][i]] <= t["threshold"][i]
        at[t["left"][i]], at[t["right"][i]] = rows[goes_left], rows[~goes_left]


def test_predictions_with_one_replaced_feature():
    x, y, _ = _data(n=200, d=4)
    donors = np.random.default_rng(2).normal(size=(200, 3, 4))
    for depth in (6, 9):                                                # up to 64 leaves, and more
        m = learners.forest_fit(x, np.eye(2)[(y > 0).astype(int)], np.ones(200), 10, depth, 1, learners.rng(3), 2)
        found = learners.forest_predict_replaced(m, x, donors)
        for j in range(4):
            for r in range(3):
                own = x.copy()
                own[:, j] = donors[:, r, j]
                assert np.array_equal(found[j, r], learners.forest_predict(m, own))


def test_models_fitted_together_equal_those_fitted_alone(monkeypatch):
    gen, frames = np.random.default_rng(5), []
    for n, d, bands in ((40, 6, 3), (25, 9, 2), (31, 6, 1), (2, 6, 2)):
        frames.append(pd.DataFrame({
            "room_id": 7, "z": list(gen.normal(size=(n, d)).round(1)), "label_mid": gen.integers(0, 9, n).astype(float), "label_weight": gen.choice([0.5, 1.0], n),
            "occ_physics_est_smooth": 2.0, "label_band": np.array(["0-2", "3-10", "11-20"])[np.arange(n) % bands], "band_weight": 1.0}))
    grown, grow = [], learners.grow_trees
    monkeypatch.setattr(learners, "grow_trees", lambda *a, **b: grown.append(1) or grow(*a, **b))
    for fit in (models.forest_residual_fitter(20), models.boosted_residual_fitter(20), models.forest_band_fitter(20), models.boosted_band_fitter(20),
                models.ridge_fitter(), models.logistic_band_fitter()):
        grown.clear()
        together, calls = fit.many(frames), len(grown)
        alone = [fit(pdf) for pdf in frames]
        assert calls <= 20
        assert [status for status, _ in together] == ["ok", "ok", "ok", "skipped"]
        for (_, a), (_, b) in zip(together[:3], alone):
            assert a.keys() == b.keys()
            assert all(np.array_equal(a[k], b[k]) for k in a)
