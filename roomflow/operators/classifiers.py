"""Per-room classifiers on one-minute features, and isolation-forest anomaly scores.

Rows are one room's one-minute feature rows; labels come from the timetable.
Each room is fitted in its own group (a room's minutes are bounded by the
span of time covered, about half a million a year, whatever the raw data
volume) and scored by room-week with `cogroup`, so scoring never holds a
room's history in one task. Test metrics are Spark aggregates over the scored
rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.operators import learners, models
from roomflow.operators.quantiles import exact_quantiles

# Sensor inputs of the occupied forest: levels and short-window dynamics, no CO2 level.
OCCUPIED_SENSOR_FEATURES = ["air_flow", "temperature", "humidity", "co2_rolling_std", "co2_diff",
                            "temp_rolling_std", "airflow_rolling_mean", "airflow_diff", "humidity_diff"]
VIBRATION_FEATURES = ["vibration_mean", "vibration_std", "vibration_max", "vibration_diff"]
SCHEDULE_FEATURES = ["scheduled_count", "enrollment_ratio", "class_count"]
LEVELS = ["low", "medium", "high"]


def with_vector(rows: DataFrame, features: list[str], name: str = "z") -> DataFrame:
    """Features as one array column; a feature absent from the frame is null."""
    cols = [F.col(c).cast("double") if c in rows.columns else F.lit(None).cast("double") for c in features]
    return rows.withColumn(name, F.array(*cols))


def _x(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    x = models.matrix(pdf)
    return x, models.usable_columns(x)


def forest_classifier(classes: list, label: str, n_trees: int = 300, max_depth: int = 6, min_leaf: int = 3,
                      balance: bool = True, seed: int = 42, name: str = "forest"):
    """Random forest over the usable features, sqrt(d) features per split, classes
    balanced within each bootstrap draw."""

    def fit(pdf: pd.DataFrame):
        x, used = _x(pdf)
        y = pdf[label].map({c: i for i, c in enumerate(classes)}).to_numpy()
        if len(pdf) < 2 or len(used) == 0 or len(np.unique(y)) < 2:
            return "skipped", None
        gen = learners.rng(seed, name, int(pdf["room_id"].iloc[0]))
        mf = max(1, int(np.sqrt(len(used))))
        m = learners.forest_fit(x[:, used], np.eye(len(classes))[y], np.ones(len(pdf)), n_trees, max_depth,
                                min_leaf, gen, mf, balance_classes=balance)
        return "ok", {"kind": np.array("forest"), "used": used, **m}

    return fit


def boosted_binary(label: str, n_stages: int = 300, learning_rate: float = 0.05, max_depth: int = 4,
                   min_leaf: int = 5, subsample: float = 0.9, colsample: float = 0.8, seed: int = 42):
    """Binary boosted trees with row and column subsampling; positives weighted by empty / occupied rows."""

    def fit(pdf: pd.DataFrame):
        x, used = _x(pdf)
        y = pdf[label].astype(float).to_numpy()
        if len(pdf) < 2 or len(used) == 0 or len(np.unique(y)) < 2:
            return "skipped", None
        pos_weight = float((y == 0).sum() / max(int((y == 1).sum()), 1))
        gen = learners.rng(seed, "boosted", int(pdf["room_id"].iloc[0]))
        m = learners.boost_fit(x[:, used], y, np.ones(len(pdf)), n_stages, learning_rate, max_depth, min_leaf,
                               "logistic", gen=gen, subsample=subsample, colsample=colsample,
                               pos_weight=pos_weight)
        return "ok", {"kind": np.array("boost"), "used": used, **m}

    return fit


def class_scores(classes: list, extra: list[str] = ()):
    """Score rows with the room's classifier: predicted class, its probability, and
    the probability of the last class (the positive class of a binary model)."""

    def score(pdf: pd.DataFrame, found: list) -> pd.DataFrame:
        out = pd.DataFrame({"room_id": pdf["room_id"].to_numpy(), "ts": pdf["ts"].to_numpy()})
        for c in extra:
            out[c] = pdf[c].to_numpy()
        row = found[0] if found else None
        if row is None or row["status"] != "ok":
            out["predicted"] = None
            out["probability"] = np.nan
            out["positive_score"] = np.nan
            out["status"] = "skipped"
            return out
        m = learners.from_bytes(row["model"])
        x = models.matrix(pdf)[:, m["used"]]
        if str(m["kind"]) == "forest":
            p = learners.forest_predict(m, x)
        else:
            p1 = 1.0 / (1.0 + np.exp(-learners.boost_raw(m, x)[:, 0]))
            p = np.column_stack([1 - p1, p1])
        i = p.argmax(axis=1)
        out["predicted"] = [str(classes[j]) for j in i]
        out["probability"] = p[np.arange(len(pdf)), i]
        out["positive_score"] = p[:, -1]
        out["status"] = "ok"
        return out

    return score


def scores_schema(extra: dict) -> str:
    cols = ["room_id bigint", "ts timestamp_ntz", *[f"{k} {v}" for k, v in extra.items()],
            "predicted string", "probability double", "positive_score double", "status string"]
    return ", ".join(cols)


def binary_metrics(scored: DataFrame, truth: str, positive: str, keys=("room_id",)) -> DataFrame:
    """Accuracy, precision, recall and F1 of the positive class per key."""
    t = F.col(truth).cast("string") == F.lit(positive)
    p = F.col("predicted") == F.lit(positive)
    g = scored.where(F.col("status") == "ok").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"),
        F.count_if(t & ~p).alias("fn"), F.count_if(~t & ~p).alias("tn"))
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    f1 = F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    return g.select(*keys, "n_test", ((F.col("tp") + F.col("tn")) / F.col("n_test")).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall"), F.coalesce(f1, F.lit(0.0)).alias("f1"))


def multiclass_metrics(scored: DataFrame, truth: str, classes: list, keys=("room_id",)) -> DataFrame:
    """Accuracy and macro F1 over the classes present in truth or prediction, per key."""
    per = []
    for c in classes:
        t = F.col(truth) == F.lit(c)
        p = F.col("predicted") == F.lit(c)
        per += [F.count_if(t & p).alias(f"tp_{c}"), F.count_if(~t & p).alias(f"fp_{c}"),
                F.count_if(t & ~p).alias(f"fn_{c}")]
    g = scored.where(F.col("status") == "ok").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col(truth) == F.col("predicted")).alias("_hit"), *per)
    f1s, present = [], []
    for c in classes:
        tp, fp, fn = F.col(f"tp_{c}"), F.col(f"fp_{c}"), F.col(f"fn_{c}")
        seen = (tp + fp + fn) > 0
        f1s.append(F.when(seen, F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))).otherwise(0.0))
        present.append(F.when(seen, F.lit(1)).otherwise(F.lit(0)))
    macro = F.try_divide(sum(f1s[1:], f1s[0]), sum(present[1:], present[0]))
    return g.select(*keys, "n_test", (F.col("_hit") / F.col("n_test")).alias("accuracy"), macro.alias("macro_f1"))


# ---------------------------------------------------------------- isolation forest

def standardize_by_room(rows: DataFrame, features: list[str]) -> DataFrame:
    """z = (x - room mean) / room population std (std 0 counts as 1), as an array column `z`."""
    stats = rows.groupBy("room_id").agg(*[F.avg(c).alias(f"_mu{i}") for i, c in enumerate(features)],
                                        *[F.stddev_pop(c).alias(f"_sd{i}") for i, c in enumerate(features)])
    j = rows.join(stats, "room_id", "left")
    zs = []
    for i, c in enumerate(features):
        sd = F.when((F.col(f"_sd{i}") == 0) | F.col(f"_sd{i}").isNull(), F.lit(1.0)).otherwise(F.col(f"_sd{i}"))
        zs.append((F.col(c).cast("double") - F.col(f"_mu{i}")) / sd)
    return j.select(*rows.columns, F.array(*zs).alias("z"))


def tree_samples(rows: DataFrame, n_trees: int = 200, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """For each room and tree the `sample_size` rows with the smallest seeded hashes, as (room_id, ts, z, tree).

    Every row of a room can be drawn. A hash below twice the expected limit lets a row try for a tree, so a room adds
    about twice its samples to the ranking, however many rows it has.
    """
    sizes = rows.groupBy("room_id").agg(F.count(F.lit(1)).alias("_n"))
    chance = lambda tree: F.pmod(F.xxhash64(F.lit(seed), tree, F.col("room_id"), F.col("ts")), F.lit(1 << 40)) / float(1 << 40)
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: chance(tree) * F.col("_n") < 2 * sample_size)
    tried = rows.join(sizes, "room_id").select("room_id", "ts", "z", F.explode(trees).alias("tree"))
    order = Window.partitionBy("room_id", "tree").orderBy(chance(F.col("tree")), "ts")
    return tried.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= sample_size).drop("_rank")


def isolation_fitter(seed: int = 42):
    """Fits one isolation tree on the rows of each `tree` of a room."""
    def fit(pdf: pd.DataFrame):
        x, used = _x(pdf)
        if len(pdf) < 2 or len(used) == 0:
            return "skipped", None
        order = np.lexsort((pdf["ts"], pdf["tree"]))
        _, first = np.unique(pdf["tree"].to_numpy()[order], return_index=True)
        samples = np.split(x[:, used][order], first[1:])
        gen = learners.rng(seed, "isolation", int(pdf["room_id"].iloc[0]))
        return "ok", {"kind": np.array("isolation"), "used": used, **learners.isolation_forest_fit(samples, gen)}

    return fit


def isolation_score(features: list[str]):
    def score(pdf: pd.DataFrame, found: list) -> pd.DataFrame:
        out = pd.DataFrame({"room_id": pdf["room_id"].to_numpy(), "ts": pdf["ts"].to_numpy()})
        row = found[0] if found else None
        x = models.matrix(pdf)
        if row is None or row["status"] != "ok":
            out["anomaly_score"] = np.nan
            out["top_feature"] = None
            return out
        m = learners.from_bytes(row["model"])
        x = x[:, m["used"]]
        out["anomaly_score"] = learners.isolation_scores(m, x)
        out["top_feature"] = [features[int(m["used"][j])] for j in np.abs(x).argmax(axis=1)]
        return out

    return score


ANOMALY_SCHEMA = "room_id bigint, ts timestamp_ntz, anomaly_score double, top_feature string"


def flag_top_share(scored: DataFrame, share: float = 0.05) -> DataFrame:
    """is_anomaly for rows at or above the room's (1 - share) score quantile."""
    q = exact_quantiles(scored, ["room_id"], "anomaly_score", [1.0 - share]).select("room_id", F.col("quantiles")[0].alias("_q"))
    return scored.join(q, "room_id", "left").withColumn(
        "is_anomaly", F.coalesce(F.col("anomaly_score") >= F.col("_q"), F.lit(False))).drop("_q")


def with_donors(rows: DataFrame, repeats: int = 10, seed: int = 42) -> DataFrame:
    """The rows with `donors`: for each repeat the vector `z` of another row of the same room, each row's used once.

    A repeat puts a room's rows in the order of a seeded hash and gives each the next one's vector, the last one the
    first one's, so values are shuffled over all of a room's rows.
    """
    donors = []
    for r in range(repeats):
        order = Window.partitionBy("room_id").orderBy(F.xxhash64(F.lit(seed), F.lit(r), F.col("ts")), "ts")
        donors.append(F.coalesce(F.lead("z").over(order), F.first("z").over(order)))
    return rows.withColumn("donors", F.array(*donors))


def permutation_scores(features: list[str], truth: str, positive: str):
    """Per room-week block: confusion counts of the positive class with each feature taken from the rows' donors,
    per repeat; repeat 0 is the unshuffled baseline."""

    def score(pdf: pd.DataFrame, found: list) -> pd.DataFrame:
        cols = ["room_id", "feature", "repeat", "tp", "fp", "fn"]
        row = found[0] if found else None
        if row is None or row["status"] != "ok" or len(pdf) == 0:
            return pd.DataFrame(columns=cols)
        m = learners.from_bytes(row["model"])
        x = models.matrix(pdf)[:, m["used"]]
        y = (pdf[truth].astype(str) == positive).to_numpy()
        room = int(pdf["room_id"].iloc[0])
        donors = np.array([np.stack(d) for d in pdf["donors"]], dtype=float)[:, :, m["used"]]
        out = []

        def counts(p):
            pred = p.argmax(axis=1) == 1
            return int((pred & y).sum()), int((pred & ~y).sum()), int((~pred & y).sum())

        out.append((room, "", 0, *counts(learners.forest_predict(m, x))))
        for f, replaced in zip(m["used"], learners.forest_predict_replaced(m, x, donors)):
            out += [(room, features[int(f)], r + 1, *counts(p)) for r, p in enumerate(replaced)]
        return pd.DataFrame(out, columns=cols)

    return score


PERMUTATION_SCHEMA = "room_id bigint, feature string, repeat int, tp bigint, fp bigint, fn bigint"


def permutation_importance(block_counts: DataFrame, top: int = 20) -> DataFrame:
    """Mean and std of the F1 drop per feature over the repeats, top features per room."""
    g = block_counts.groupBy("room_id", "feature", "repeat").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    f1 = F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    g = g.withColumn("f1", f1)
    base = g.where(F.col("repeat") == 0).select("room_id", F.col("f1").alias("base_f1"))
    drops = g.where(F.col("repeat") > 0).join(base, "room_id").withColumn("drop", F.col("base_f1") - F.col("f1"))
    agg = drops.groupBy("room_id", "feature").agg(F.avg("drop").alias("importance_mean"),
                                                  F.stddev_pop("drop").alias("importance_std"),
                                                  F.max("base_f1").alias("base_f1"))
    w = Window.partitionBy("room_id").orderBy(F.col("importance_mean").desc(), F.col("feature"))
    return agg.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= top)


def split_counts(fitted: DataFrame, features: list[str], keys=("room_id",)) -> DataFrame:
    """How often each feature splits a node across a key's tree models."""
    names = list(features)
    keys = list(keys)

    def run(it):
        for pdf in it:
            out = []
            for rec in pdf.to_dict("records"):
                if rec["status"] != "ok" or rec["model"] is None:
                    continue
                m = learners.from_bytes(rec["model"])
                f = m["t_feature"]
                for j, n in zip(*np.unique(f[f >= 0], return_counts=True)):
                    out.append({**{k: rec[k] for k in keys}, "feature": names[int(m["used"][j])],
                                "splits": int(n)})
            yield pd.DataFrame(out, columns=[*keys, "feature", "splits"])

    dtypes = dict(fitted.dtypes)
    schema = ", ".join([*[f"{k} {dtypes[k]}" for k in keys], "feature string", "splits bigint"])
    models.ship_package(fitted.sparkSession)
    return fitted.mapInPandas(run, schema)
