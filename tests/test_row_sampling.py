"""Isolation trees draw from all rows of a room, and permutation importance shuffles over all of them."""

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roomflow.operators import classifiers as C
from roomflow.operators import models

START = datetime(2026, 1, 5)


def minutes(spark, n, room=1, vector=lambda k: [float(k)], step=1):
    rows = [(room, START + timedelta(minutes=step * k), vector(k)) for k in range(n)]
    return spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, z array<double>").repartition(3)


def test_each_tree_draws_evenly_from_every_row(spark):
    rows = minutes(spark, 4000).unionByName(minutes(spark, 30, room=2))
    drawn = C.tree_samples(rows, n_trees=40, sample_size=100).collect()
    sizes = Counter((r.room_id, r.tree) for r in drawn)
    assert sizes == {**{(1, t): 100 for t in range(40)}, **{(2, t): 30 for t in range(40)}}
    assert len({(r.tree, r.ts) for r in drawn if r.room_id == 1}) == 4000
    late = sum(r.z[0] >= 2000 for r in drawn if r.room_id == 1)
    assert 1700 < late < 2300


def test_donors_are_all_rows_of_the_room_once(spark):
    rows = minutes(spark, 50, step=600).unionByName(minutes(spark, 1, room=2))
    found = C.with_donors(rows, repeats=3).collect()
    for repeat in range(3):
        own = [(r.z[0], r.donors[repeat][0]) for r in found if r.room_id == 1]
        assert sorted(d for _, d in own) == [float(k) for k in range(50)] and all(z != d for z, d in own)
    assert [r.donors for r in found if r.room_id == 2] == [[[0.0]] * 3]


def test_a_feature_that_changes_between_weeks_matters(spark):
    # Occupied in every second week, which only the first feature tells.
    rows = minutes(spark, 400, vector=lambda k: [float(k // 100 % 2), float(k % 7)], step=101).withColumn("label", (F.col("z")[0] == 1).cast("string"))
    fitted = models.fit_by_group(rows, ["room_id"], C.forest_classifier(["false", "true"], "label", n_trees=20, max_depth=2, min_leaf=1, name="weeks"), ["ts", "label", "z"])
    shuffled = C.with_donors(rows, repeats=4)
    counts = models.score_by_room_week(shuffled, fitted, C.permutation_scores(["week", "noise"], "label", "true"), C.PERMUTATION_SCHEMA, ["ts", "label", "z", "donors"])
    found = {r.feature: r for r in C.permutation_importance(counts).collect()}
    # The forest tells the label by the first feature alone, so after a shuffle it predicts the donor's label.
    f1 = []
    for repeat in range(4):
        pairs = Counter((r.z[0], r.donors[repeat][0]) for r in shuffled.collect())
        f1.append(2 * pairs[1, 1] / (2 * pairs[1, 1] + pairs[0, 1] + pairs[1, 0]))
    assert abs(found["week"].importance_mean - (1 - sum(f1) / 4)) < 1e-9 and found["week"].rank_no == 1
    assert found["week"].importance_mean > 0.3 and found["noise"].importance_mean == 0


def test_only_drawn_rows_are_shuffled(spark):
    drawn = models.sampled_rows(minutes(spark, 300).unionByName(minutes(spark, 5, room=2)), ["room_id"], 50)
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    sizes = Counter(r.room_id for r in drawn.collect())
    assert 25 < sizes[1] < 80 and sizes[2] == 5
