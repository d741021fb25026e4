"""Per-room models on Spark: design matrices, grouped fits, saved model tables
and grouped scoring.

Training rows are grouped by room (and bootstrap replicate where there is
one) and fitted with `applyInPandas`; each group holds one room's labelled
rows. A fitted model is one row (keys, status, row count, serialized arrays),
so a model table is written as Parquet and read back for scoring. Scoring
groups a room's rows by week and `cogroup`s them with that room's model, so
no task ever holds a room's whole history and the model is copied once per
room-week, not once per row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomflow.functions.expressions import BAND_LABELS, band_pos
from roomflow.operators import learners
from roomflow.session import ship_package

MODEL_SCHEMA = "room_id bigint, status string, n_train bigint, model binary"
LABEL_COLUMNS = ["has_pseudo_label", "label_low", "label_mid", "label_high", "label_weight", "label_band",
                 "confidence", "source", "source_anchor_ids"]


# ---------------------------------------------------------------- design matrix

def feature_stats(frame: DataFrame, candidates: list[str], labeled: F.Column) -> DataFrame:
    """Per room, over the labelled rows and for each candidate in order: non-null
    count, exact median, and mean and population std of the median-filled values.

    The candidates are exploded to (room, index, value) rows and aggregated once,
    so the plan stays small however many candidates there are. One row per room
    with a `_st` array of structs indexed like `candidates`.
    """
    lab = frame.where(labeled).select(
        "room_id", F.posexplode(F.array(*[F.col(c).cast("double") for c in candidates])).alias("i", "v"))
    med = lab.groupBy("room_id", "i").agg(F.count("v").alias("n"), F.median("v").alias("med"))
    filled = lab.join(med, ["room_id", "i"]).withColumn("f", F.coalesce("v", "med"))
    mom = filled.groupBy("room_id", "i", "n", "med").agg(F.avg("f").alias("mu"), F.stddev_pop("f").alias("sd"))
    return mom.groupBy("room_id").agg(F.array_sort(F.collect_list(F.struct("i", "n", "med", "mu", "sd"))).alias("_st"))


def standardized_design(frame: DataFrame, candidates: list[str], labeled: F.Column,
                        keep_also=("occ_physics_est_smooth",)) -> DataFrame:
    """The frame with `z`: per candidate, the median-filled value centred and scaled by
    its room's labelled-row mean and population std (std 0 counts as 1); null for a
    feature with no labelled value in the room, so it is unusable there."""
    stats = feature_stats(frame, candidates, labeled)
    keep = [c for c in frame.columns if c not in candidates or c in keep_also]
    j = frame.select(*keep, F.array(*[F.col(c).cast("double") for c in candidates]).alias("_x")).join(
        F.broadcast(stats), "room_id", "left")

    def z(x, i):
        st = F.get(F.col("_st"), i)
        sd = F.when((st["sd"] == 0) | st["sd"].isNull(), F.lit(1.0)).otherwise(st["sd"])
        return F.when(st["n"] > 0, (F.coalesce(x, st["med"]) - st["mu"]) / sd)

    return j.select(*keep, F.transform("_x", z).alias("z"))


def matrix(pdf: pd.DataFrame, column: str = "z") -> np.ndarray:
    if len(pdf) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=float) for v in pdf[column]])


def usable_columns(z: np.ndarray) -> np.ndarray:
    """Indices of features with a value on every training row."""
    if z.size == 0:
        return np.zeros(0, dtype=np.int64)
    return np.where(~np.isnan(z).any(axis=0))[0]


# ---------------------------------------------------------------- fitting and scoring

def sampled_rows(rows: DataFrame, keys: list[str], max_rows: int, seed: int = 42) -> DataFrame:
    """About `max_rows` rows of each group, drawn by a seeded hash of room and time; smaller groups stay whole.

    The sizes, one row per group, go to the rows, so only drawn rows are ever shuffled."""
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    share = F.pmod(F.xxhash64(F.lit(seed), F.col("room_id"), F.col("ts")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(sizes), keys).where(share * F.col("_size") < max_rows).drop("_size")


def fit_by_group(train: DataFrame, keys: list[str], fit: Callable[[pd.DataFrame], tuple[str, dict | None]],
                 columns: list[str]) -> DataFrame:
    """One model row per group: `fit(pdf)` returns (status, model arrays or None). Rows come sorted by `ts`, so a fit's random
    draws don't depend on how Spark delivers them."""
    key_schema = ", ".join(f"{k} {dict(train.dtypes)[k]}" for k in keys)
    schema = f"{key_schema}, status string, n_train bigint, model binary"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        status, model = fit(pdf.sort_values("ts", ignore_index=True))
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(status=status, n_train=len(pdf), model=learners.to_bytes(model) if model else None)
        return pd.DataFrame([row])

    ship_package(train.sparkSession)
    # fits take long on few rows: a fixed number of partitions keeps adaptive execution from merging them into few tasks
    slots = 4 * train.sparkSession.sparkContext.defaultParallelism
    return train.select(*keys, *columns).repartition(slots, *keys).groupBy(*keys).applyInPandas(run, schema)


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Write a model table to a new path and continue from the written copy.

    An existing path is an error, never replaced.
    """
    models.write.parquet(path)
    return models.sparkSession.read.parquet(path)


def score_by_room_week(rows: DataFrame, models: DataFrame, score: Callable[[pd.DataFrame, list], pd.DataFrame],
                       schema: str, columns: list[str], keys=("room_id",)) -> DataFrame:
    """Score every row with the model row(s) of its keys (the room, or the room and a fold).

    Rows are grouped by (keys, week) and cogrouped with the keys' model rows,
    which are copied to each week present; the list of weeks goes to the models,
    which are far larger. `score(pdf, models)` gets one
    week of rows and the list of model-row dicts, empty when there is none.
    """
    keys = list(keys)
    r = rows.select(*keys, *[c for c in columns if c not in keys]).withColumn(
        "_block", F.date_trunc("WEEK", "ts").cast("timestamp_ntz"))
    blocks = r.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_block").alias("_week")).distinct()
    cond = None
    for k in keys:
        c = models[k] == blocks[f"_k_{k}"]
        cond = c if cond is None else cond & c
    m = models.join(F.broadcast(blocks), cond).drop(*[f"_k_{k}" for k in keys]).withColumnRenamed("_week", "_block")

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0:
            return pd.DataFrame({c: [] for c in [s.split()[0] for s in schema.split(", ")]})
        found = [] if len(right) == 0 else right.to_dict("records")
        return score(left.drop(columns=["_block"]), found)

    ship_package(rows.sparkSession)
    return r.groupBy(*keys, "_block").cogroup(m.groupBy(*keys, "_block")).applyInPandas(run, schema)


# ---------------------------------------------------------------- the anchor-label models

def training_rows(design: DataFrame) -> DataFrame:
    return design.where(F.col("has_pseudo_label"))


def _weights(pdf: pd.DataFrame) -> np.ndarray:
    return pdf["label_weight"].astype(float).fillna(1.0).to_numpy()


def _residual_target(pdf: pd.DataFrame) -> np.ndarray:
    est = pdf["occ_physics_est_smooth"].astype(float).fillna(0.0).to_numpy()
    return pdf["label_mid"].astype(float).to_numpy() - est


class Fitter:
    """Fits a model to a frame of training rows: the status and the model's arrays, or None if skipped.

    `many` fits an independent model to each of several frames, with the same results. `fit_all` gets the frames that can be
    fitted, some at a time, with their features and the numbers of those used; trees of several models grow faster together.
    """

    def __init__(self, fit_all: Callable[[list[pd.DataFrame], list[np.ndarray], list[np.ndarray]], list[dict]], min_rows: int = 3):
        self.fit_all, self.min_rows = fit_all, min_rows

    def __call__(self, pdf: pd.DataFrame) -> tuple[str, dict | None]:
        return self.many([pdf])[0]

    def many(self, frames: list[pd.DataFrame]) -> list[tuple[str, dict | None]]:
        out, some, rows = [("skipped", None)] * len(frames), [], 0

        def fit():
            for (i, *_), model in zip(some, self.fit_all(*(list(x) for x in zip(*(x[1:] for x in some))))):
                out[i] = "ok", model

        for i, pdf in enumerate(frames):
            z = matrix(pdf)
            used = usable_columns(z)
            if len(pdf) < self.min_rows or len(used) == 0:
                continue
            if some and rows + len(pdf) > learners.ROWS_TOGETHER:
                fit()
                some, rows = [], 0
            some.append((i, pdf, z[:, used], used))
            rows += len(pdf)
        if some:
            fit()
        return out


RESIDUAL_COLUMNS = ["ts", "z", "label_mid", "label_weight", "occ_physics_est_smooth"]
BAND_COLUMNS = ["ts", "z", "label_band", "label_weight", "band_weight"]


def ridge_fitter(alpha: float = 2.0, min_rows: int = 3, weight_col: str | None = None):
    """Weighted ridge on the residual label_mid - physics estimate, standardized features."""

    def fit(pdf, z, used):
        w = _weights(pdf)
        if weight_col:
            w = w * pdf[weight_col].astype(float).to_numpy()
        b, beta = learners.ridge_fit(z, _residual_target(pdf), w, alpha)
        return {"kind": np.array("ridge"), "used": used, "intercept": np.array([b]), "coef": beta}

    return Fitter(lambda *rows: [fit(*own) for own in zip(*rows)], min_rows)


def forest_residual_fitter(n_trees: int = 300, max_depth: int = 6, min_leaf: int = 2, seed: int = 42,
                           min_rows: int = 3):
    def fit(frames, zs, used):
        gens = [learners.rng(seed, "forest_residual", int(pdf["room_id"].iloc[0])) for pdf in frames]
        found = learners.forest_fits(zs, [_residual_target(pdf)[:, None] for pdf in frames], [_weights(pdf) for pdf in frames], n_trees,
                                     max_depth, min_leaf, gens)
        return [{"kind": np.array("forest"), "used": u, **m} for u, m in zip(used, found)]

    return Fitter(fit, min_rows)


def boosted_residual_fitter(n_stages: int = 200, learning_rate: float = 0.05, max_depth: int = 2,
                            min_leaf: int = 2, min_rows: int = 3):
    def fit(frames, zs, used):
        found = learners.boost_fits(zs, [_residual_target(pdf) for pdf in frames], [_weights(pdf) for pdf in frames], n_stages,
                                    learning_rate, max_depth, min_leaf, "squared")
        return [{"kind": np.array("boost"), "used": u, **m} for u, m in zip(used, found)]

    return Fitter(fit, min_rows)


def residuals(m: dict, z: np.ndarray) -> np.ndarray:
    """What a fitted regressor adds to the physics estimate of each row."""
    z = z[:, m["used"]]
    kind = str(m["kind"])
    if kind == "ridge":
        return m["intercept"][0] + z @ m["coef"]
    return (learners.forest_predict if kind == "forest" else learners.boost_raw)(m, z)[:, 0]


def residual_output(pdf: pd.DataFrame, models: list, lo: float = 0.0, hi: float = 45.0) -> pd.DataFrame:
    """residual_pred from the room's model; pred = clip(estimate (null = 0) + residual, lo, hi)."""
    est = pdf["occ_physics_est_smooth"].astype(float).fillna(0.0).to_numpy()
    out = pd.DataFrame({"room_id": pdf["room_id"].to_numpy(), "ts": pdf["ts"].to_numpy()})
    row = models[0] if models else None
    if row is None or row["status"] != "ok":
        out["residual_pred"] = np.nan
        out["pred"] = np.nan
        out["status"] = "skipped"
        return out
    r = residuals(learners.from_bytes(row["model"]), matrix(pdf))
    out["residual_pred"] = r
    out["pred"] = np.clip(est + r, lo, hi)
    out["status"] = "ok"
    return out


RESIDUAL_SCHEMA = "room_id bigint, ts timestamp_ntz, residual_pred double, pred double, status string"
BAND_SCHEMA = "room_id bigint, ts timestamp_ntz, band string, confidence double, status string"


def balanced_weight_column(labeled: DataFrame, label: str = "label_band", keys=("room_id",)) -> DataFrame:
    """Balanced class weight n / (k * n_class) of each labelled row's class, per room."""
    counts = labeled.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = counts.groupBy(*keys).agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    bw = counts.join(tot, list(keys)).select(*keys, label, (F.col("_n") / (F.col("_k") * F.col("_nc")))
                                             .alias("band_weight"))
    return labeled.join(bw, [*keys, label], "left")


def _band_index(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    present = sorted(set(pdf["label_band"]), key=BAND_LABELS.index)
    pos = {b: i for i, b in enumerate(present)}
    return np.array(present), np.array([pos[b] for b in pdf["label_band"]])


def logistic_band_fitter(l2: float = 1.0, min_rows: int = 3):
    """Weighted, class-balanced multinomial logistic model over the bands present."""

    def fit(zs, bands, weights, frames):
        out = []
        for z, (present, y), w, pdf in zip(zs, bands, weights, frames):
            varies = np.ptp(z, axis=0) > 0
            coef, icpt = learners.softmax_fit(z * varies, y, w * pdf["band_weight"].astype(float).to_numpy(), len(present), l2)
            out.append({"coef": coef, "icpt": icpt})
        return out

    return Fitter(lambda frames, zs, used: _band_fits(frames, zs, used, "softmax", fit), min_rows)


def _band_fits(frames: list, zs: list, used: list, kind: str, fit: Callable[[list, list, list, list], list[dict]]) -> list[dict]:
    """Band models of several frames: `fit` gets the features, bands, weights and rows of those with more than one band."""
    found = [_band_index(pdf) for pdf in frames]
    out = [{"kind": np.array("constant"), "used": u, "bands": present} for u, (present, _) in zip(used, found)]
    several = [i for i, (present, _) in enumerate(found) if len(present) > 1]
    if several:
        fitted = fit([zs[i] for i in several], [found[i] for i in several], [_weights(frames[i]) for i in several], [frames[i] for i in several])
        for i, m in zip(several, fitted):
            out[i] |= {"kind": np.array(kind), **m}
    return out


def forest_band_fitter(n_trees: int = 300, max_depth: int = 6, min_leaf: int = 2, seed: int = 42,
                       min_rows: int = 3):
    """Random forest on bands, classes balanced within each bootstrap draw, sqrt(d) features per split."""

    def fit(zs, bands, weights, frames):
        gens = [learners.rng(seed, "forest_bands", int(pdf["room_id"].iloc[0])) for pdf in frames]
        return learners.forest_fits(zs, [np.eye(len(present))[y] for present, y in bands], weights, n_trees, max_depth, min_leaf, gens,
                                    [max(1, int(np.sqrt(z.shape[1]))) for z in zs], balance_classes=True)

    return Fitter(lambda frames, zs, used: _band_fits(frames, zs, used, "forest", fit), min_rows)


def boosted_band_fitter(n_stages: int = 200, learning_rate: float = 0.05, max_depth: int = 2, min_leaf: int = 2,
                        min_rows: int = 3):
    def fit(zs, bands, weights, frames):
        return learners.boost_fits(zs, [y for _, y in bands], weights, n_stages, learning_rate, max_depth, min_leaf, "softmax",
                                   [len(present) for present, _ in bands])

    return Fitter(lambda frames, zs, used: _band_fits(frames, zs, used, "boost", fit), min_rows)


def band_output(pdf: pd.DataFrame, models: list) -> pd.DataFrame:
    """Band of largest probability and that probability, per row."""
    out = pd.DataFrame({"room_id": pdf["room_id"].to_numpy(), "ts": pdf["ts"].to_numpy()})
    row = models[0] if models else None
    if row is None or row["status"] != "ok":
        out["band"] = None
        out["confidence"] = np.nan
        out["status"] = "skipped"
        return out
    m = learners.from_bytes(row["model"])
    bands = m["bands"]
    kind = str(m["kind"])
    if kind == "constant":
        p = np.ones((len(pdf), 1))
    else:
        z = matrix(pdf)[:, m["used"]]
        if kind == "softmax":
            p = learners.softmax_predict(z, m["coef"], m["icpt"])
        elif kind == "forest":
            p = learners.forest_predict(m, z)
        else:
            f = learners.boost_raw(m, z)
            p = np.exp(f - f.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
    i = p.argmax(axis=1)
    out["band"] = bands[i]
    out["confidence"] = p[np.arange(len(pdf)), i]
    out["status"] = "ok"
    return out


def ridge_coefficients(models: DataFrame, candidates: list[str]) -> DataFrame:
    """(room_id, feature, coefficient) of fitted ridge models, features by name."""
    names = candidates

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.to_dict("records"):
            if rec["status"] != "ok" or rec["model"] is None:
                continue
            m = learners.from_bytes(rec["model"])
            for j, b in zip(m["used"], m["coef"]):
                out.append({"room_id": rec["room_id"], "feature": names[int(j)], "coefficient": float(b)})
        return pd.DataFrame(out, columns=["room_id", "feature", "coefficient"])

    ship_package(models.sparkSession)
    return models.mapInPandas(lambda it: (run(p) for p in it), "room_id bigint, feature string, coefficient double")


def model_importance(models: DataFrame, candidates: list[str]) -> DataFrame:
    """(room_id, feature, importance) of fitted tree and logistic models, for every feature that they could use.

    For trees it is the feature's share of what all splits gain; for logistic models the mean size of its coefficients
    over the bands. Skipped models, and models of a single band, have no rows.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for rec in pdf.to_dict("records"):
            m = learners.from_bytes(rec["model"]) if rec["status"] == "ok" else {"kind": "skipped"}
            kind = str(m["kind"])
            if kind == "softmax":
                size = np.abs(m["coef"]).mean(axis=1)
            elif kind in ("forest", "boost"):
                inner = m["t_feature"] >= 0
                size = np.bincount(m["t_feature"][inner], m["t_gain"][inner], minlength=len(m["used"]))
                size = size / (size.sum() or 1.0)
            else:
                continue
            out += [{"room_id": rec["room_id"], "feature": candidates[int(j)], "importance": float(s)} for j, s in zip(m["used"], size)]
        return pd.DataFrame(out, columns=["room_id", "feature", "importance"])

    ship_package(models.sparkSession)
    return models.mapInPandas(lambda it: (run(p) for p in it), "room_id bigint, feature string, importance double")


BOOTSTRAP_SCHEMA = ("room_id bigint, ts timestamp_ntz, pred_p10 double, pred_p50 double, pred_p90 double, "
                    "interval_width double, confidence double, n_models int")


def fit_replicates(train: DataFrame, fitters: dict, groups: int = 16) -> DataFrame:
    """One model row per (room, replicate), each fitted with labels weighted by how often the replicate drew them.

    Rows have the room's `kind` of model, and for each `part` of the replicates the arrays `replicates` and `draws`. So
    a labelled row travels once for each of a few parts, not once for each replicate.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        fit, out = fitters[pdf["kind"].iloc[0]], []
        row = np.repeat(np.arange(len(pdf)), pdf["draws"].map(len))
        replicate, draws = np.concatenate(pdf["replicates"].to_list()), np.concatenate(pdf["draws"].to_list())
        every, frames = np.unique(replicate), []
        for r in every:
            own = pdf.iloc[row[replicate == r]]
            frames.append(own.assign(label_weight=_weights(own) * draws[replicate == r]))
        for r, own, (status, model) in zip(every, frames, fit.many(frames)):
            out.append({"room_id": pdf["room_id"].iloc[0], "replicate": int(r), "status": status, "n_train": len(own),
                        "model": learners.to_bytes(model) if model else None})
        return pd.DataFrame(out)

    ship_package(train.sparkSession)
    slots = 4 * train.sparkSession.sparkContext.defaultParallelism
    rows = train.select("room_id", "part", "kind", "replicates", "draws", *RESIDUAL_COLUMNS)
    return rows.repartition(slots, "room_id", "part").groupBy("room_id", "part").applyInPandas(
        run, "room_id bigint, replicate int, status string, n_train bigint, model binary")


def bootstrap_output(lo: float = 0.0, hi: float = 45.0):
    """Per row, the 10th, 50th and 90th percentile of the replicate models' clipped
    predictions, the interval width and confidence 1 - width / (hi - lo)."""

    def score(pdf: pd.DataFrame, found: list) -> pd.DataFrame:
        est = pdf["occ_physics_est_smooth"].astype(float).fillna(0.0).to_numpy()
        out = pd.DataFrame({"room_id": pdf["room_id"].to_numpy(), "ts": pdf["ts"].to_numpy()})
        preds = []
        z_all = matrix(pdf)
        for row in found:
            if row["status"] != "ok" or row["model"] is None:
                continue
            preds.append(np.clip(est + residuals(learners.from_bytes(row["model"]), z_all), lo, hi))
        if not preds:
            for c in ("pred_p10", "pred_p50", "pred_p90", "interval_width", "confidence"):
                out[c] = np.nan
            out["n_models"] = 0
            return out
        p = np.vstack(preds)
        out["pred_p10"] = np.percentile(p, 10, axis=0)
        out["pred_p50"] = np.median(p, axis=0)
        out["pred_p90"] = np.percentile(p, 90, axis=0)
        out["interval_width"] = out["pred_p90"] - out["pred_p10"]
        out["confidence"] = 1.0 - np.clip(out["interval_width"] / max(hi - lo, 1.0), 0.0, 1.0)
        out["n_models"] = len(preds)
        return out

    return score
