"""Classification metrics as grouped aggregates: reports, confusion matrices,
threshold sweeps and ROC / precision-recall tables, per room."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = ["low", "medium", "high"]


def level_of_score(score: str = "score") -> F.Column:
    return (F.when(F.col(score) >= 0.70, F.lit("high")).when(F.col(score) >= 0.30, F.lit("medium"))
            .otherwise(F.lit("low")))


def _div(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def confusion_matrix(scored: DataFrame, truth: str = "true_level", pred: str = "pred_level", labels=LEVELS,
                     keys=("room_id",)) -> DataFrame:
    """Counts per (true, predicted) label, zero cells included, for keys with rows."""
    counts = scored.groupBy(*keys, F.col(truth).alias("true_level"), F.col(pred).alias("pred_level")).count()
    grid = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(p).alias("p")) for t in labels for p in labels])
    cells = scored.select(*keys).distinct().select(*keys, F.explode(grid).alias("_c")).select(
        *keys, F.col("_c.t").alias("true_level"), F.col("_c.p").alias("pred_level"))
    return cells.join(counts, [*keys, "true_level", "pred_level"], "left").select(
        *keys, "true_level", "pred_level", F.coalesce("count", F.lit(0).cast("bigint")).alias("n_rows"))


def classification_report(scored: DataFrame, truth: str = "true_level", pred: str = "pred_level", labels=LEVELS,
                          keys=("room_id",)) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted averages."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(F.col(truth) == F.col(pred)).alias("_correct")]
    for c in labels:
        aggs += [F.count_if((F.col(truth) == c) & (F.col(pred) == c)).alias(f"_tp_{c}"),
                 F.count_if(F.col(pred) == c).alias(f"_pp_{c}"), F.count_if(F.col(truth) == c).alias(f"_t_{c}")]
    g = scored.groupBy(*keys).agg(*aggs)
    rows = []
    for c in labels:
        p = _div(F.col(f"_tp_{c}"), F.col(f"_pp_{c}"))
        r = _div(F.col(f"_tp_{c}"), F.col(f"_t_{c}"))
        rows.append(F.struct(F.lit(c).alias("label_class"), p.alias("precision_score"), r.alias("recall"),
                             _div(2 * p * r, p + r).alias("f1"), F.col(f"_t_{c}").alias("support")))
    g = g.select(*keys, "_n", "_correct", F.array(*rows).alias("_cls"))

    def mean_of(field):
        return F.aggregate("_cls", F.lit(0.0), lambda a, s: a + s[field]) / len(labels)

    def wmean_of(field):
        return _div(F.aggregate("_cls", F.lit(0.0), lambda a, s: a + s[field] * s["support"]), F.col("_n"))

    extra = F.array(
        F.struct(F.lit("accuracy").alias("label_class"), F.lit(None).cast("double").alias("precision_score"),
                 F.lit(None).cast("double").alias("recall"), _div(F.col("_correct"), F.col("_n")).alias("f1"),
                 F.col("_n").alias("support")),
        F.struct(F.lit("macro_avg").alias("label_class"), mean_of("precision_score").alias("precision_score"),
                 mean_of("recall").alias("recall"), mean_of("f1").alias("f1"), F.col("_n").alias("support")),
        F.struct(F.lit("weighted_avg").alias("label_class"), wmean_of("precision_score").alias("precision_score"),
                 wmean_of("recall").alias("recall"), wmean_of("f1").alias("f1"), F.col("_n").alias("support")))
    return g.select(*keys, F.explode(F.concat("_cls", extra)).alias("_r")).select(*keys, "_r.*")


def threshold_sweep(scored: DataFrame, score: str = "score", truth: str = "occupied", keys=("room_id",),
                    thresholds=None) -> DataFrame:
    """Precision, recall and F1 of `score > t` at each threshold; the first best F1 is marked."""
    thresholds = thresholds or [round(0.10 + 0.05 * i, 2) for i in range(17)]
    t = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    x = scored.select(*keys, score, truth, t)
    pos = F.col(score) > F.col("threshold")
    g = x.groupBy(*keys, "threshold").agg(
        F.count_if(pos & F.col(truth)).alias("_tp"), F.count_if(pos).alias("_pp"),
        F.count_if(F.col(truth)).alias("_t"))
    p = _div(F.col("_tp"), F.col("_pp"))
    r = _div(F.col("_tp"), F.col("_t"))
    g = g.select(*keys, "threshold", p.alias("precision_score"), r.alias("recall"))
    g = g.withColumn("f1", _div(2 * F.col("precision_score") * F.col("recall"),
                                F.col("precision_score") + F.col("recall")))
    w = Window.partitionBy(*keys).orderBy(F.col("f1").desc(), F.col("threshold"))
    return g.withColumn("is_best", F.row_number().over(w) == 1)


def roc_pr_curves(scored: DataFrame, score: str = "score", truth: str = "occupied", keys=("room_id",)) -> DataFrame:
    """ROC and precision-recall points per distinct score, with AUC and average precision.

    Scores are first counted per distinct value (one shuffle, partial
    aggregation), then running sums over descending scores give the curves.
    """
    per = scored.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(truth)).alias("_pos"), F.count_if(~F.col(truth)).alias("_neg"))
    w = Window.partitionBy(*keys).orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    per = per.select(*keys, "threshold", F.sum("_pos").over(w).alias("_tp"), F.sum("_neg").over(w).alias("_fp"),
                     F.sum("_pos").over(whole).alias("_P"), F.sum("_neg").over(whole).alias("_N"))
    tpr = F.try_divide(F.col("_tp"), F.col("_P"))
    fpr = F.try_divide(F.col("_fp"), F.col("_N"))
    per = per.select(*keys, "threshold", tpr.alias("tpr"), fpr.alias("fpr"),
                     (F.col("_tp") / (F.col("_tp") + F.col("_fp"))).alias("precision_score"),
                     tpr.alias("recall"), "_P", "_N")
    o = Window.partitionBy(*keys).orderBy(F.col("threshold").desc())
    prev_t = F.coalesce(F.lag("tpr").over(o), F.lit(0.0))
    prev_f = F.coalesce(F.lag("fpr").over(o), F.lit(0.0))
    prev_r = F.coalesce(F.lag("recall").over(o), F.lit(0.0))
    per = per.withColumn("_area", (F.col("fpr") - prev_f) * (F.col("tpr") + prev_t) / 2.0).withColumn(
        "_ap", (F.col("recall") - prev_r) * F.col("precision_score"))
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    return per.select(*keys, "threshold", "tpr", "fpr", "precision_score", "recall",
                      F.when(both, F.sum("_area").over(whole)).alias("auc"),
                      F.when(both, F.sum("_ap").over(whole)).alias("average_precision"))
