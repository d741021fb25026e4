"""Publishes the results of the head-count workflow as comma-separated text, for people without Spark."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from roomflow.plans import anchors, diagnostics, features, models, validation
from roomflow.plans.workflow import room_manifest
from roomflow.session import files_in, scratch_path

TABLES = {
    "temporal_feature_bank": features.temporal_bank,
    "predict_occupancy": models.predict_occupancy,
    "pseudo_labels": lambda spark, data_dir: anchors.labeled_frames(spark, data_dir).where("has_pseudo_label"),
    "anchor_window_labels": anchors.anchor_window_labels,
    "interpolated_labels": anchors.interpolated_labels,
    "normalize_anchors": anchors.anchors,
    "label_coverage": anchors.label_coverage,
    "select_features": features.select_features,
    "weighted_regression_metrics": validation.weighted_regression_metrics,
    "weighted_band_metrics": validation.weighted_band_metrics,
    "anchor_regression_scores": validation.anchor_regression_scores,
    "anchor_band_scores": validation.anchor_band_scores,
    "regression_leaderboard": validation.regression_leaderboard,
    "band_leaderboard": validation.band_leaderboard,
    "best_anchor_table": validation.best_anchor_table,
    "model_importance": models.model_importance,
    "physics_bias": diagnostics.physics_bias,
}
#: So that quotes, line breaks and outer spaces come back as they were; an empty field is null, a quoted one empty text.
FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}
#: What the reader puts in for an empty field; it must differ from empty text.
NULL_MARK = "\0"


def write_text(table: DataFrame, path: str) -> DataFrame:
    """Write a table as comma-separated text to a new folder and return it as read back; nested columns become JSON."""
    nested = {f.name: F.to_json(f.name) for f in table.schema if isinstance(f.dataType, (ArrayType, MapType, StructType))}
    flat = table.withColumns(nested) if nested else table
    flat.write.options(**FORMAT).csv(path)
    return table.sparkSession.read.schema(flat.schema).options(**FORMAT, multiLine=True, nullValue=NULL_MARK).csv(path)


def publications(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Numbers of the publications below a folder, oldest first, and whether each is complete."""
    names = [name for name, *_ in files_in(spark, path)]
    found = lambda rest: {int(m[1]) for name in names if (m := re.search(rf"/publication-(\d+)/{rest}", name))}
    complete = found("manifest/_SUCCESS$")
    return [(n, n in complete) for n in sorted(found(""))]


def publish_result_tables(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the workflow's seventeen result tables and a manifest, and count each table's rows per room.

    Every call makes a new folder `publication-N` below `path`. The highest one with a manifest counts and replaces
    those before it, so readers never meet a half-written publication. The manifest has the parameters, each room's
    best models, and its numbers of features, labelled rows and head counts.
    """
    path = path or scratch_path(spark, "published")
    out = f"{path}/publication-{1 + max((n for n, _ in publications(spark, path)), default=0)}"
    counts = [
        write_text(build(spark, data_dir), f"{out}/{name}").groupBy(F.lit(name).alias("table_name"), "room_id").agg(F.count(F.lit(1)).alias("row_count"))
        for name, build in TABLES.items()]
    parameters = {"outdoor_co2_ppm": 415, "min_occupancy": 0, "max_occupancy": 45}
    write_text(room_manifest(spark, data_dir, validation.best_models(spark, data_dir), parameters), f"{out}/manifest")
    return reduce(DataFrame.unionByName, counts)
