import pytest

from roomflow.operators import validation as operators
from roomflow.session import forget_written


def test_rows_to_validate_need_no_copy_of_training_rows(spark):
    """Head counts and labels made up for this test: no label cites count a, the last one cites an unknown count."""
    counts = spark.sql("SELECT 1L AS room_id, id AS anchor_id, timestamp_ntz'2026-01-05 08:00:00' + make_dt_interval(0, n) AS anchor_time FROM VALUES ('a', 0), ('b', 1), ('c', 2) t(id, n)")
    labels = spark.sql("SELECT 1L AS room_id, n AS ts, ids AS source_anchor_ids, true AS has_pseudo_label FROM VALUES (1, 'b'), (2, 'b,c'), (3, 'c'), (4, 'x') t(n, ids)")
    folds = operators.forward_chaining_folds(labels, counts)
    assert sorted(map(tuple, folds.select("fold_anchor_id", "ts", "role").collect())) == [("c", 1, "train"), ("c", 2, "validate"), ("c", 3, "validate")]
    plan = folds.where("role = 'validate'")._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan
