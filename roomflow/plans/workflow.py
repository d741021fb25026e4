"""The anchor workflow as one job: sensor frames, pseudo-labels, features, seven
occupancy models validated by leaving one head count out, and a leaderboard
that names each room's best regressor and band predictor. The winners are then
fitted on all labelled rows and applied to every bucket, with intervals.

The seven models are the physics baseline, ridge, forest and boosted residual
regressors, and logistic, forest and boosted band classifiers. Every trained
model is fitted once per (room, held-out anchor) on the labelled rows that do
not cite that anchor, and scored on the buckets inside the anchor's window,
so no fold ever sees its own head count: medians, scaling and class weights come
from the fold's training rows as well.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.functions.expressions import band
from roomflow.operators import models as M
from roomflow.operators import splits, validation
from roomflow.plans.anchors import anchors, labeled_frames
from roomflow.plans.diagnostics import findings_summary, physics_bias
from roomflow.plans.features import feature_names, training_frame
from roomflow.plans.models import candidates, design
from roomflow.plans.splits import draws
from roomflow.plans.validation import predictions, weighted_band_metrics, weighted_regression_metrics
from roomflow.plans.sensing import sensor_frames
from roomflow.session import materialize, reuse, scratch_path, ship_package

REGRESSORS = {"ridge": M.ridge_fitter(), "forest": M.forest_residual_fitter(), "boosted": M.boosted_residual_fitter()}
BAND_MODELS = {"logistic_bands": M.logistic_band_fitter(), "forest_bands": M.forest_band_fitter(),
               "boosted_bands": M.boosted_band_fitter()}
FOLD_COLUMNS = ["ts", "z", "label_mid", "label_band", "label_weight", "occ_physics_est_smooth"]
FOLD_SCHEMA = "room_id bigint, anchor_id string, model string, ts timestamp_ntz, pred double, band string, " \
              "confidence double"


def raw_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training frame with its features as they are, in the array `z`."""
    frame = training_frame(spark, data_dir)
    own = ["room_id", "ts", "occ_physics_est_smooth", *M.LABEL_COLUMNS]
    return frame.select(*own, F.array(*(F.col(c).cast("double") for c in feature_names(frame))).alias("z"))


def fold_scaling(x: np.ndarray) -> dict:
    """Median, mean and deviation of each feature over a fold's training rows; NaN for features without a value."""
    med = np.full(x.shape[1], np.nan)
    some = ~np.isnan(x).all(axis=0)
    med[some] = np.nanmedian(x[:, some], axis=0)
    filled = np.where(np.isnan(x), med, x)
    varies = np.ptp(filled, axis=0) > 0
    return {"med": med, "mu": np.where(varies, filled.mean(axis=0), filled[0]), "sd": np.where(varies, filled.std(axis=0), 1.0)}


def scaled(pdf: pd.DataFrame, s: dict) -> pd.DataFrame:
    x = M.matrix(pdf)
    return pdf.assign(z=list((np.where(np.isnan(x), s["med"], x) - s["mu"]) / s["sd"]))


def fold_models(rows: DataFrame, training: DataFrame, parts: int = 16) -> DataFrame:
    """One model row per (room, held-out anchor, model), from rows whose `z` holds features as they are.

    `training` names the rows (room_id, ts) that each `anchor_id` trains on. A room's fits are dealt to `parts` groups, and
    a row goes to each group once with the list of its folds. So it travels `parts` times, however many head counts the room has.
    """
    kinds = {**REGRESSORS, **BAND_MODELS}
    schema = (f"room_id bigint, anchor_id {dict(training.dtypes)['anchor_id']}, model string, status string, n_train bigint, "
              "model_blob binary")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, out = pdf.sort_values("ts", ignore_index=True), []
        row, anchor = np.repeat(np.arange(len(pdf)), pdf["folds"].map(len)), np.concatenate(pdf["folds"].to_list())
        folds, part = np.unique(anchor), int(pdf["part"].iloc[0])
        for i, kind in enumerate(kinds):
            # neighbours in the list of all fits share a part: models of one kind are fitted faster together
            dealt = folds[(i * len(folds) + np.arange(len(folds))) * parts // (len(kinds) * len(folds)) == part]
            frames, scalings = [], []
            for a in dealt:
                own = pdf.iloc[row[anchor == a]]
                scalings.append(fold_scaling(M.matrix(own)))
                sizes = own["label_band"].map(own["label_band"].value_counts())
                frames.append(scaled(own, scalings[-1]).assign(band_weight=len(own) / (own["label_band"].nunique() * sizes)))
            for a, own, scaling, (status, m) in zip(dealt, frames, scalings, kinds[kind].many(frames)):
                out.append({"room_id": own["room_id"].iloc[0], "anchor_id": a, "model": kind, "status": status, "n_train": len(own),
                            "model_blob": M.learners.to_bytes({**m, **scaling}) if m else None})
        return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    ship_package(rows.sparkSession)
    folds = training.groupBy("room_id", "ts").agg(F.collect_set("anchor_id").alias("folds"))
    dealt = rows.join(folds, ["room_id", "ts"]).select(
        "room_id", "folds", *FOLD_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    slots = 4 * rows.sparkSession.sparkContext.defaultParallelism
    return dealt.repartition(slots, "room_id", "part").groupBy("room_id", "part").applyInPandas(run, schema)


def fold_predictions(evaluate: DataFrame, fitted: DataFrame) -> DataFrame:
    """Each held-out anchor's window rows scored by every model of that fold."""

    def run(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) == 0:
            return pd.DataFrame(columns=[c.split()[0] for c in FOLD_SCHEMA.split(", ")])
        for rec in found.to_dict("records"):
            one = {"status": rec["status"], "model": rec["model_blob"]}
            ready = scaled(rows, M.learners.from_bytes(one["model"])) if one["status"] == "ok" else rows
            if rec["model"] in REGRESSORS:
                r = M.residual_output(ready, [one])
                out.append(pd.DataFrame({"room_id": r["room_id"], "anchor_id": rows["anchor_id"].to_numpy(),
                                         "model": rec["model"], "ts": r["ts"], "pred": r["pred"],
                                         "band": None, "confidence": np.nan}))
            else:
                b = M.band_output(ready, [one])
                out.append(pd.DataFrame({"room_id": b["room_id"], "anchor_id": rows["anchor_id"].to_numpy(),
                                         "model": rec["model"], "ts": b["ts"], "pred": np.nan,
                                         "band": b["band"], "confidence": b["confidence"]}))
        if not out:
            return pd.DataFrame(columns=[c.split()[0] for c in FOLD_SCHEMA.split(", ")])
        return pd.concat(out, ignore_index=True)

    ship_package(evaluate.sparkSession)
    ev = evaluate.select("room_id", "anchor_id", "ts", "z", "occ_physics_est_smooth")
    return ev.groupBy("room_id", "anchor_id").cogroup(fitted.groupBy("room_id", "anchor_id")).applyInPandas(
        run, FOLD_SCHEMA)


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the six trained models inside each head count's window, made without that head count."""
    def build():
        folds = validation.leave_one_anchor_out_folds(labeled_frames(spark, data_dir), anchors(spark, data_dir))
        d = raw_design(spark, data_dir)
        part = lambda role: folds.where(F.col("role") == role).select("room_id", "anchor_id", "ts")
        fitted = materialize(fold_models(M.training_rows(d), part("train")))
        return fold_predictions(d.join(part("evaluate"), ["room_id", "ts"]), fitted)
    return reuse(spark, ("held_out_predictions", data_dir), build)


def leaderboards(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The regressors and the band predictors of every room, ranked by the head counts they had not seen."""
    preds, an = held_out_predictions(spark, data_dir), anchors(spark, data_dir)
    reg_preds = preds.where(F.col("model").isin(list(REGRESSORS))).withColumn("band", band("pred"))
    band_preds = preds.where(F.col("model").isin(list(BAND_MODELS)))

    base = predictions(spark, data_dir).where(F.col("model") == validation.BASELINE_MODEL)
    reg_scores = validation.anchor_regression_scores(base, an).unionByName(
        validation.anchor_regression_scores(reg_preds, an))
    band_scores = validation.anchor_band_scores(base, an).unionByName(
        validation.anchor_band_scores(band_preds, an))
    reg_board = validation.regression_leaderboard(reg_scores, weighted_regression_metrics(spark, data_dir))
    band_board = validation.band_leaderboard(band_scores, weighted_band_metrics(spark, data_dir))
    return reg_board, band_board


def chosen_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's best trained regressor and band predictor."""
    return reuse(spark, ("chosen_models", data_dir), lambda: validation.best_models(*leaderboards(spark, data_dir)))


WINNER_SCHEMA = "room_id bigint, ts timestamp_ntz, regressor string, pred double, band_model string, band string, band_confidence double"


def refit_winners(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Fit each room's best models on all its labelled rows and write them to a new path, a row for each model."""
    chosen = chosen_models(spark, data_dir).select("room_id", F.col("model").alias("kind"))
    rows = M.balanced_weight_column(M.training_rows(design(spark, data_dir))).join(chosen, "room_id")
    fit = lambda pdf: {**REGRESSORS, **BAND_MODELS}[pdf["kind"].iloc[0]](pdf)
    return M.save_models(M.fit_by_group(rows, ["room_id", "kind"], fit, [*FOLD_COLUMNS, "band_weight"]), path)


def winner_output(pdf: pd.DataFrame, found: list) -> pd.DataFrame:
    """Occupancy and band of each row by the room's best regressor and band predictor."""
    by_task = [[m for m in found if m["kind"] in names] for names in (REGRESSORS, BAND_MODELS)]
    name = lambda models: models[0]["kind"] if models else None
    count, bands = M.residual_output(pdf, by_task[0]), M.band_output(pdf, by_task[1])
    return count[["room_id", "ts"]].assign(
        regressor=name(by_task[0]), pred=count["pred"], band_model=name(by_task[1]), band=bands["band"], band_confidence=bands["confidence"])


def bootstrap_intervals(spark: SparkSession, data_dir: str, replicates: int = 150, parts: int = 16) -> DataFrame:
    """Each room's best regressor refitted per bootstrap replicate of its head counts; per-bucket prediction percentiles."""
    samples = splits.anchor_bootstrap_samples(labeled_frames(spark, data_dir), draws(spark, data_dir, replicates))
    drawn = samples.groupBy("room_id", "ts", F.pmod("replicate", F.lit(parts)).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("replicate", "multiplicity"))).alias("_d")).select(
        "room_id", "ts", "part", F.col("_d.replicate").alias("replicates"), F.col("_d.multiplicity").alias("draws"))
    chosen = chosen_models(spark, data_dir).where(F.col("task") == "regression").select("room_id", F.col("model").alias("kind"))
    train = M.training_rows(design(spark, data_dir)).join(drawn, ["room_id", "ts"]).join(chosen, "room_id")
    fitted = M.save_models(M.fit_replicates(train, REGRESSORS), scratch_path(spark, "models-bootstrap"))
    return M.score_by_room_week(design(spark, data_dir), fitted, M.bootstrap_output(), M.BOOTSTRAP_SCHEMA, ["ts", "z", "occ_physics_est_smooth"])


def room_manifest(spark: SparkSession, data_dir: str, best: DataFrame, parameters: dict) -> DataFrame:
    """For each room with head counts: its best models, its numbers of features, labelled rows and head counts, and the parameters."""
    by_task = lambda task: F.max(F.when(F.col("task") == task, F.col("model")))
    models = best.groupBy("room_id").agg(by_task("regression").alias("best_regressor"), by_task("bands").alias("best_band_model"))
    labelled = labeled_frames(spark, data_dir).where("has_pseudo_label").groupBy("room_id").agg(F.count(F.lit(1)).alias("labelled_rows"))
    counts = anchors(spark, data_dir).groupBy("room_id").agg(F.count(F.lit(1)).alias("head_counts"))
    given = F.create_map(*(F.lit(str(x)) for pair in parameters.items() for x in pair))
    return counts.join(models, "room_id", "left").join(labelled, "room_id", "left").na.fill(0, ["labelled_rows"]).select(
        "room_id", "best_regressor", "best_band_model", F.lit(len(candidates(spark, data_dir))).alias("features"), "labelled_rows", "head_counts",
        given.alias("parameters"))


def occupancy_model_run(spark: SparkSession, data_dir: str, out: str | None = None, replicates: int = 150) -> DataFrame:
    """Leaderboard of the seven models per room, validated by leaving one head count out.

    Writes to the new folder `out`, by default below the checkpoint folder: the leaderboard; `models`, the winners fitted on
    all labelled rows; `predictions` of the winners for every bucket, with intervals; `importance` of their features;
    `physics_bias`; `findings`; and a `manifest` of each room as JSON.
    """
    out = out or scratch_path(spark, "occupancy-models")
    reg_board, band_board = leaderboards(spark, data_dir)
    best = chosen_models(spark, data_dir).withColumn("is_best", F.lit(True))
    r = reg_board.select("room_id", F.lit("regression").alias("task"), "model", "windows", "mae", "rmse",
                         "within_rate", F.lit(None).cast("double").alias("accuracy"),
                         F.lit(None).cast("double").alias("mean_distance"), "rank_no")
    b = band_board.select("room_id", F.lit("bands").alias("task"), "model", "windows",
                          F.lit(None).cast("double").alias("mae"), F.lit(None).cast("double").alias("rmse"),
                          F.lit(None).cast("double").alias("within_rate"), "accuracy", "mean_distance", "rank_no")
    board = r.unionByName(b).join(best, ["room_id", "task", "model"], "left").withColumn(
        "is_best", F.coalesce("is_best", F.lit(False)))
    board.write.parquet(f"{out}/leaderboard")

    models = refit_winners(spark, data_dir, f"{out}/models")
    scored = M.score_by_room_week(design(spark, data_dir), models, winner_output, WINNER_SCHEMA, ["ts", "z", "occ_physics_est_smooth"])
    intervals = bootstrap_intervals(spark, data_dir, replicates).withColumnRenamed("confidence", "interval_confidence")
    scored.join(intervals, ["room_id", "ts"], "left").write.parquet(f"{out}/predictions")
    names = candidates(spark, data_dir)
    linear = M.ridge_coefficients(models.where("kind = 'ridge'"), names).select("room_id", F.lit("ridge").alias("kind"), "feature", F.abs("coefficient").alias("importance"))
    others = [M.model_importance(models.where(F.col("kind") == kind), names).withColumn("kind", F.lit(kind)) for kind in [*REGRESSORS, *BAND_MODELS] if kind != "ridge"]
    reduce(DataFrame.unionByName, others, linear).write.parquet(f"{out}/importance")
    physics_bias(spark, data_dir).write.parquet(f"{out}/physics_bias")
    findings_summary(spark, data_dir).write.parquet(f"{out}/findings")
    room_manifest(spark, data_dir, best, {"replicates": replicates, "outdoor_co2_ppm": 415}).write.json(f"{out}/manifest")
    return spark.read.parquet(f"{out}/leaderboard")


#: Models by the names of the jobs that fit them on all labelled rows.
JOB_NAMES = {"ridge": "ridge_residual", "forest": "forest_residual", "boosted": "boosted_residual", **{name: name for name in BAND_MODELS}}


def forward_chaining_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six trained models and the physics baseline, scored on each head count after training on earlier ones only.

    Trained models with fewer than three training rows or no usable feature have the status `skipped`.
    """
    lab = labeled_frames(spark, data_dir)
    folds = materialize(validation.forward_chaining_folds(lab, anchors(spark, data_dir)))
    part = lambda role: folds.where(F.col("role") == role).select("room_id", "ts", F.col("fold_anchor_id").alias("anchor_id"))
    rows = raw_design(spark, data_dir)
    fitted = materialize(fold_models(rows, part("train")))
    preds = fold_predictions(rows.join(part("validate"), ["room_id", "ts"]), fitted).withColumnRenamed("anchor_id", "fold_anchor_id")
    estimate = F.col("occ_physics_est_smooth")
    baseline = sensor_frames(spark, data_dir).join(folds.where(F.col("role") == "validate"), ["room_id", "ts"]).select(
        "room_id", "fold_anchor_id", F.lit("physics_baseline").alias("model"), "ts", estimate.alias("pred"), band(estimate).alias("band"),
        F.lit(None).cast("double").alias("confidence"))
    preds = materialize(preds.unionByName(baseline))

    by_task = []
    for task, names, score in (("regression", REGRESSORS, validation.weighted_regression_metrics), ("bands", BAND_MODELS, validation.weighted_band_metrics)):
        some = preds.where(F.col("model").isin([*names, "physics_baseline"]))
        by_task.append(score(some, folds, lab).withColumn("task", F.lit(task)))
    scores = by_task[0].unionByName(by_task[1], allowMissingColumns=True)
    sizes = folds.where(F.col("role") == "validate").groupBy("room_id", "fold_anchor_id").agg(F.count(F.lit(1)).alias("n_validate"))
    skipped = fitted.where(F.col("status") != "ok").select("room_id", F.col("anchor_id").alias("fold_anchor_id"), "model", F.lit(True).alias("skipped"))
    scores = scores.join(skipped, ["room_id", "fold_anchor_id", "model"], "left").join(sizes, ["room_id", "fold_anchor_id"])
    names = F.create_map(*(F.lit(x) for pair in JOB_NAMES.items() for x in pair))
    return scores.select(
        "room_id", "fold_anchor_id", "task", F.coalesce(names[F.col("model")], F.col("model")).alias("model"),
        F.when(F.col("skipped"), F.col("n_validate")).otherwise(F.col("n_rows")).alias("n_rows"),
        "mae", "rmse", "bias", "accuracy", "mean_distance", "mean_confidence",
        F.when(F.col("skipped"), F.lit("skipped")).otherwise(F.col("status")).alias("status"))
