import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roomflow.operators import classifiers, learners, models


def _rows(spark):
    # made-up rows: two rooms, two folds, 20 days of hourly points, y = 2x + room
    pdf = pd.DataFrame([
        {"room_id": r, "fold": f, "ts": pd.Timestamp("2026-01-05") + pd.Timedelta(hours=h),
         "x": float(h % 7), "y": 2.0 * (h % 7) + r}
        for r in (1, 2) for f in (1, 2) for h in range(0, 480)])
    df = spark.createDataFrame(pdf).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    return df.withColumn("z", F.array("x")).withColumn("room_id", F.col("room_id").cast("bigint")).withColumn(
        "fold", F.col("fold").cast("int"))


def test_fit_and_score_by_room_and_fold(spark):
    rows = _rows(spark)

    def fit(pdf):
        x = models.matrix(pdf)
        b, beta = learners.ridge_fit(x, pdf["y"].to_numpy(), np.ones(len(pdf)), 1e-9)
        return "ok", {"used": np.array([0]), "intercept": np.array([b]), "coef": beta}

    fitted = models.fit_by_group(rows, ["room_id", "fold"], fit, ["ts", "z", "y"])
    assert fitted.count() == 4

    def score(pdf, found):
        assert len(found) == 1
        m = learners.from_bytes(found[0]["model"])
        x = models.matrix(pdf)
        return pd.DataFrame({"room_id": pdf["room_id"], "fold": pdf["fold"], "ts": pdf["ts"],
                             "pred": m["intercept"][0] + x[:, 0] * m["coef"][0], "y": pdf["y"]})

    out = models.score_by_room_week(rows, fitted, score, "room_id bigint, fold int, ts timestamp_ntz, pred double, "
                                    "y double", ["ts", "z", "y"], keys=("room_id", "fold")).toPandas()
    assert len(out) == rows.count()
    assert not out.duplicated(["room_id", "fold", "ts"]).any()
    assert np.allclose(out["pred"], out["y"], atol=1e-6)


def test_rows_without_a_model_are_scored_as_skipped(spark):
    rows = _rows(spark).where("fold = 1").select("room_id", "ts", "z", F.lit(None).cast("double").alias(
        "occ_physics_est_smooth"))
    empty = spark.createDataFrame([], models.MODEL_SCHEMA)
    out = models.score_by_room_week(rows, empty, models.residual_output, models.RESIDUAL_SCHEMA,
                                    ["ts", "z", "occ_physics_est_smooth"]).toPandas()
    assert len(out) == rows.count() and (out["status"] == "skipped").all()


def test_flag_top_share(spark):
    df = spark.range(100).select(F.lit(1).cast("bigint").alias("room_id"), F.col("id").cast("double")
                                 .alias("anomaly_score"))
    flagged = classifiers.flag_top_share(df, 0.05).where("is_anomaly").toPandas()
    assert sorted(flagged["anomaly_score"]) == [95.0, 96.0, 97.0, 98.0, 99.0]
