"""Anchor-based validation: fold tables, weighted metrics, per-anchor scores,
leaderboards and model choice.

Predictions are a long table (room_id, model, ts, pred, est, band, confidence),
so any number of models is scored by the same grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import band, band_pos, clip
from roomflow.operators.intervals import range_join
from roomflow.operators.labels import anchor_id_set
from roomflow.operators.physics import steady_estimate

BASELINE_MODEL = "outdoor_415"


def physics_predictions(frames: DataFrame, outdoor_levels=(400.0, 415.0, 430.0), max_occupancy: float = 45.0
                        ) -> DataFrame:
    """Baseline-style models: the smoothed steady-state estimate recomputed for each outdoor CO2.

    One long table keyed by (room, model, ts); the smoothing window is
    partitioned by (room, model), so the models are computed side by side.
    """
    levels = F.array(*[F.struct(F.lit(f"outdoor_{int(v)}").alias("model"), F.lit(float(v)).alias("o"))
                       for v in outdoor_levels])
    x = frames.select("room_id", "ts", "co2_ppm", "flow_cfm", F.explode(levels).alias("_m")).select(
        "room_id", F.col("_m.model").alias("model"), "ts",
        steady_estimate(F.col("co2_ppm"), F.col("flow_cfm"), F.col("_m.o"), hi=max_occupancy).alias("est"))
    w = F.avg("est").over(Window.partitionBy("room_id", "model").orderBy("ts").rowsBetween(-2, 0))
    x = x.withColumn("pred", clip(w, 0.0, max_occupancy))
    b = band("pred")
    conf = F.lit(1.0) - F.abs(band_pos(b) - band_pos(band("est"))) / 4.0
    return x.select("room_id", "model", "ts", "pred", "est", b.alias("band"), conf.alias("confidence"))


def anchor_ranks(anchors: DataFrame) -> DataFrame:
    w = Window.partitionBy("room_id").orderBy("anchor_time", "anchor_id")
    return anchors.select("room_id", "anchor_id", "anchor_time", F.row_number().over(w).alias("rank"))


def forward_chaining_folds(labeled: DataFrame, anchors: DataFrame) -> DataFrame:
    """Fold per anchor of rank k >= 2: train on rows citing only earlier anchors,
    validate on rows citing anchor k. Empty folds are omitted."""
    ranks = anchor_ranks(anchors)
    rows = labeled.where(F.col("has_pseudo_label")).select("room_id", "ts", anchor_id_set("source_anchor_ids")
                                                           .alias("anchor_ids"))
    cited = rows.select("room_id", "ts", F.explode("anchor_ids").alias("anchor_id"))
    cited = cited.join(ranks.select("room_id", "anchor_id", "rank"), ["room_id", "anchor_id"], "left")
    per_row = cited.groupBy("room_id", "ts").agg(F.max("rank").alias("max_rank"),
                                                 F.count(F.when(F.col("rank").isNull(), 1)).alias("_unknown"))
    k_room = ranks.groupBy("room_id").agg(F.max("rank").alias("k"))
    start = F.greatest(F.col("max_rank") + 1, F.lit(2))
    later = F.when(start <= F.col("k"), F.sequence(start, F.col("k"))).otherwise(F.array().cast("array<int>"))
    train = per_row.where(F.col("_unknown") == 0).join(k_room, "room_id").select(
        "room_id", "ts", F.explode(later).alias("rank"))
    train = train.where(F.col("rank") >= 2).join(ranks.select("room_id", "rank", "anchor_id"), ["room_id", "rank"])
    train = train.select("room_id", F.col("anchor_id").alias("fold_anchor_id"), "ts", F.lit("train").alias("role"))
    val = cited.where(F.col("rank") >= 2).select("room_id", F.col("anchor_id").alias("fold_anchor_id"), "ts",
                                                 F.lit("validate").alias("role"))
    # a fold has rows to train on if its rank is above the room's lowest; this takes no copy of a row for each later fold
    lowest = per_row.where(F.col("_unknown") == 0).groupBy("room_id").agg(F.min("max_rank").alias("lowest"))
    trained = ranks.join(lowest, "room_id").where((F.col("rank") >= 2) & (F.col("rank") > F.col("lowest"))).select(
        "room_id", F.col("anchor_id").alias("fold_anchor_id")).distinct()
    ok = trained.join(val.select("room_id", "fold_anchor_id").distinct(), ["room_id", "fold_anchor_id"])
    return train.unionByName(val).join(ok, ["room_id", "fold_anchor_id"])


def leave_one_anchor_out_folds(labeled: DataFrame, anchors: DataFrame) -> DataFrame:
    """Fold per anchor: train on labelled rows not citing it, evaluate on every
    bucket inside its window."""
    rows = labeled.where(F.col("has_pseudo_label")).select(
        "room_id", "ts", anchor_id_set("source_anchor_ids").alias("anchor_ids"))
    an = anchors.select("room_id", "anchor_id", "window_start", "window_end")
    train = rows.join(an.select("room_id", "anchor_id"), "room_id").where(
        ~F.array_contains("anchor_ids", F.col("anchor_id"))).select(
        "room_id", "anchor_id", "ts", F.lit("train").alias("role"))
    ev = range_join(labeled.select("room_id", "ts"), an, ["room_id"], "ts", "window_start", "window_end").select(
        "room_id", "anchor_id", "ts", F.lit("evaluate").alias("role"))
    return train.unionByName(ev)


def _weights(c: str = "label_weight") -> F.Column:
    return F.coalesce(F.col(c), F.lit(1.0))


def _prediction_keys(preds: DataFrame) -> list[str]:
    """Predictions of models trained for one fold count in that fold only."""
    return ["room_id", "ts", *(c for c in ("fold_anchor_id",) if c in preds.columns)]


def weighted_regression_metrics(preds: DataFrame, folds: DataFrame, labeled: DataFrame) -> DataFrame:
    """Weighted MAE, RMSE and bias per (room, model, fold) over validation rows."""
    val = folds.where(F.col("role") == "validate").select("room_id", "fold_anchor_id", "ts").join(
        labeled.select("room_id", "ts", "label_mid", "label_weight"), ["room_id", "ts"])
    keys = _prediction_keys(preds)
    j = val.join(preds.select(*keys, "model", "pred"), keys)
    ok = F.col("label_mid").isNotNull() & F.col("pred").isNotNull()
    e = F.col("pred") - F.col("label_mid")
    w = F.when(ok, _weights())
    g = j.groupBy("room_id", "model", "fold_anchor_id").agg(
        F.count_if(ok).alias("n_rows"), F.sum(w).alias("_sw"), F.sum(w * F.abs(e)).alias("_sa"),
        F.sum(w * e * e).alias("_ss"), F.sum(w * e).alias("_se"))
    has = F.col("n_rows") > 0
    return g.select("room_id", "model", "fold_anchor_id", "n_rows",
                    F.when(has, F.col("_sa") / F.col("_sw")).alias("mae"),
                    F.when(has, F.sqrt(F.col("_ss") / F.col("_sw"))).alias("rmse"),
                    F.when(has, F.col("_se") / F.col("_sw")).alias("bias"),
                    F.when(has, F.lit("ok")).otherwise(F.lit("no_valid_rows")).alias("status"))


def weighted_band_metrics(preds: DataFrame, folds: DataFrame, labeled: DataFrame) -> DataFrame:
    """Weighted band accuracy and distance, and plain mean confidence, per (room, model, fold)."""
    val = folds.where(F.col("role") == "validate").select("room_id", "fold_anchor_id", "ts").join(
        labeled.select("room_id", "ts", "label_band", "label_weight"), ["room_id", "ts"])
    keys = _prediction_keys(preds)
    j = val.join(preds.select(*keys, "model", "band", "confidence"), keys)
    ok = F.col("label_band").isNotNull() & F.col("band").isNotNull()
    w = F.when(ok, _weights())
    dist = F.abs(band_pos("band") - band_pos("label_band"))
    g = j.groupBy("room_id", "model", "fold_anchor_id").agg(
        F.count_if(ok).alias("n_rows"), F.sum(w).alias("_sw"),
        F.sum(w * F.when(F.col("band") == F.col("label_band"), 1.0).otherwise(0.0)).alias("_sc"),
        F.sum(w * dist).alias("_sd"), F.avg(F.when(ok, F.col("confidence"))).alias("_mc"))
    has = F.col("n_rows") > 0
    return g.select("room_id", "model", "fold_anchor_id", "n_rows",
                    F.when(has, F.col("_sc") / F.col("_sw")).alias("accuracy"),
                    F.when(has, F.col("_sd") / F.col("_sw")).alias("mean_distance"),
                    F.when(has, F.col("_mc")).alias("mean_confidence"),
                    F.when(has, F.lit("ok")).otherwise(F.lit("no_valid_rows")).alias("status"))


def _anchor_model_window(preds: DataFrame, anchors: DataFrame) -> DataFrame:
    """Prediction rows inside each anchor's window. Fold predictions (with an
    `anchor_id` column, from a model trained without that anchor) are matched to
    their own anchor only."""
    an = anchors.select("room_id", "anchor_id", "anchor_time", "window_start", "window_end")
    if "anchor_id" in preds.columns:
        return preds.join(an, ["room_id", "anchor_id"]).where(
            (F.col("ts") >= F.col("window_start")) & (F.col("ts") <= F.col("window_end")))
    return range_join(preds, an, ["room_id"], "ts", "window_start", "window_end")


def _pred_columns(preds: DataFrame, *cols: str) -> list[str]:
    fold = ["anchor_id"] if "anchor_id" in preds.columns else []
    return ["room_id", "model", *fold, "ts", *cols]


def _nearest_pick(j: DataFrame, payload: list[str]) -> F.Column:
    dist = F.abs(F.timestamp_diff("MICROSECOND", F.col("anchor_time"), F.col("ts")))
    return F.min_by(F.struct(*payload), F.struct(dist.alias("d"), F.col("ts").alias("t")))


def _model_anchor_grid(preds: DataFrame, anchors: DataFrame) -> DataFrame:
    models = preds.select("room_id", "model").distinct()
    return anchors.join(models, "room_id")


def anchor_regression_scores(preds: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per (room, model, anchor): prediction at the nearest bucket, window mean and median,
    errors and whether the count range holds it."""
    j = _anchor_model_window(preds.select(*_pred_columns(preds, "pred")), anchors)
    g = j.groupBy("room_id", "model", "anchor_id").agg(
        _nearest_pick(j, ["pred"]).alias("_n"), F.avg("pred").alias("window_mean"),
        F.median("pred").alias("window_median"))
    grid = _model_anchor_grid(preds, anchors).select("room_id", "model", "anchor_id", "count", "occ_low", "occ_high")
    out = grid.join(g, ["room_id", "model", "anchor_id"], "left")
    nearest = F.col("_n.pred")
    err = nearest - F.col("count")
    return out.select(
        "room_id", "model", "anchor_id", "count", nearest.alias("nearest_pred"), "window_mean", "window_median",
        err.alias("error"), F.abs(err).alias("abs_error"),
        ((F.col("occ_low") <= nearest) & (nearest <= F.col("occ_high"))).alias("within_range"),
        F.lit(None).cast("double").alias("interval_low"), F.lit(None).cast("double").alias("interval_high"),
        F.lit(None).cast("boolean").alias("interval_contains"),
        F.when(F.col("_n").isNull(), F.lit("no_samples")).otherwise(F.lit("ok")).alias("status"))


def anchor_band_scores(preds: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per (room, model, anchor): band at the nearest bucket, window mode, correctness,
    band distance and confidence."""
    j = _anchor_model_window(preds.select(*_pred_columns(preds, "band", "confidence")), anchors)
    g = j.groupBy("room_id", "model", "anchor_id").agg(_nearest_pick(j, ["band", "confidence"]).alias("_n"))
    modes = (j.where(F.col("band").isNotNull()).groupBy("room_id", "model", "anchor_id", "band").count()
             .groupBy("room_id", "model", "anchor_id").agg(
                 F.min_by("band", F.struct((-F.col("count")).alias("c"), F.col("band").alias("b"))).alias(
                     "window_mode")))
    grid = _model_anchor_grid(preds, anchors).select("room_id", "model", "anchor_id", "count")
    out = grid.join(g, ["room_id", "model", "anchor_id"], "left").join(modes, ["room_id", "model", "anchor_id"],
                                                                        "left")
    tb = band("count")
    nb = F.col("_n.band")
    ok = F.col("_n").isNotNull()
    return out.select(
        "room_id", "model", "anchor_id", tb.alias("true_band"), nb.alias("nearest_band"),
        F.when(ok, F.col("window_mode")).alias("window_mode"),
        F.when(ok, nb == tb).alias("correct"),
        F.when(ok, F.abs(band_pos(nb) - band_pos(tb))).cast("int").alias("distance"),
        F.col("_n.confidence").alias("nearest_confidence"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_samples")).alias("status"))


def regression_leaderboard(scores: DataFrame, fold_metrics: DataFrame) -> DataFrame:
    """Per (room, model): anchor-window error summary plus forward-chaining fold means, ranked."""
    has = F.col("error").isNotNull()
    a = scores.groupBy("room_id", "model").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(F.when(has, F.col("abs_error"))).alias("mae"),
        F.sqrt(F.avg(F.when(has, F.col("error") * F.col("error")))).alias("rmse"),
        F.avg(F.when(has, F.when(F.col("within_range"), 1.0).otherwise(0.0))).alias("within_rate"),
        F.avg(F.when(has, F.col("error"))).alias("bias"))
    f = fold_metrics.where(F.col("status") == "ok").groupBy("room_id", "model").agg(
        F.count(F.lit(1)).alias("folds"), F.avg("mae").alias("fold_mae"), F.avg("rmse").alias("fold_rmse"))
    out = a.join(f, ["room_id", "model"], "left").withColumn("folds", F.coalesce("folds", F.lit(0).cast("bigint")))
    w = Window.partitionBy("room_id").orderBy(F.col("mae").asc_nulls_last(), F.col("rmse").asc_nulls_last(),
                                              F.col("model"))
    return out.select("room_id", "model", "windows", "mae", "rmse", "within_rate", "bias", "folds", "fold_mae",
                      "fold_rmse", F.row_number().over(w).cast("int").alias("rank_no"))


def band_leaderboard(scores: DataFrame, fold_metrics: DataFrame) -> DataFrame:
    """Per (room, model): anchor band accuracy and distance plus fold means, ranked."""
    ok = F.col("status") == "ok"
    a = scores.groupBy("room_id", "model").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(F.when(ok, F.when(F.col("correct"), 1.0).otherwise(0.0))).alias("accuracy"),
        F.avg(F.when(ok, F.col("distance").cast("double"))).alias("mean_distance"),
        F.avg(F.when(ok, F.col("nearest_confidence"))).alias("mean_confidence"))
    f = fold_metrics.where(F.col("status") == "ok").groupBy("room_id", "model").agg(
        F.count(F.lit(1)).alias("folds"), F.avg("accuracy").alias("fold_accuracy"),
        F.avg("mean_distance").alias("fold_distance"))
    out = a.join(f, ["room_id", "model"], "left").withColumn("folds", F.coalesce("folds", F.lit(0).cast("bigint")))
    w = Window.partitionBy("room_id").orderBy(F.col("accuracy").desc_nulls_last(),
                                              F.col("mean_distance").asc_nulls_last(), F.col("model"))
    return out.select("room_id", "model", "windows", "accuracy", "mean_distance", "mean_confidence", "folds",
                      "fold_accuracy", "fold_distance", F.row_number().over(w).cast("int").alias("rank_no"))


def best_models(reg_board: DataFrame, band_board: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Best non-baseline regressor and band predictor per room."""
    wr = Window.partitionBy("room_id").orderBy(F.col("mae").asc_nulls_last(), F.col("rmse").asc_nulls_last(),
                                               F.col("within_rate").desc_nulls_last(), F.col("model"))
    wb = Window.partitionBy("room_id").orderBy(F.col("accuracy").desc_nulls_last(),
                                               F.col("mean_distance").asc_nulls_last(),
                                               F.col("mean_confidence").desc_nulls_last(), F.col("model"))
    r = reg_board.where(F.col("model") != baseline).withColumn("_r", F.row_number().over(wr)).where("_r = 1")
    b = band_board.where(F.col("model") != baseline).withColumn("_r", F.row_number().over(wb)).where("_r = 1")
    return r.select("room_id", F.lit("regression").alias("task"), "model").unionByName(
        b.select("room_id", F.lit("bands").alias("task"), "model"))


def best_anchor_table(anchors: DataFrame, reg_scores: DataFrame, band_scores: DataFrame, best: DataFrame,
                      baseline: str = BASELINE_MODEL) -> DataFrame:
    """Best regressor, baseline and best band predictor side by side per anchor."""
    br = best.where(F.col("task") == "regression").select("room_id", F.col("model").alias("best_model"))
    bb = best.where(F.col("task") == "bands").select("room_id", F.col("model").alias("band_model"))
    a = anchors.select("room_id", "anchor_id", "count").join(br, "room_id", "left").join(bb, "room_id", "left")
    rs = reg_scores.select("room_id", "anchor_id", "model", "nearest_pred", "error")
    a = a.join(rs.select("room_id", "anchor_id", F.col("model").alias("best_model"),
                         F.col("nearest_pred").alias("best_pred"), F.col("error").alias("best_error")),
               ["room_id", "anchor_id", "best_model"], "left")
    a = a.join(rs.where(F.col("model") == baseline).select(
        "room_id", "anchor_id", F.col("nearest_pred").alias("baseline_pred"), F.col("error").alias("baseline_error")),
        ["room_id", "anchor_id"], "left")
    bs = band_scores.select("room_id", "anchor_id", F.col("model").alias("band_model"),
                            F.col("nearest_band").alias("band_pred"), F.col("correct").alias("band_correct"))
    a = a.join(bs, ["room_id", "anchor_id", "band_model"], "left")
    return a.select("room_id", "anchor_id", "count", "best_model", "best_pred", "best_error", "baseline_pred",
                    "baseline_error", "band_model", "band_pred", "band_correct")
