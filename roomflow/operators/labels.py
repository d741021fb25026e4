"""Weak occupancy labels from sparse manual head counts ("anchors").

A head count labels the sensor buckets inside its time window with a range
that widens with distance from the count and with sensor instability; short
gaps between same-day counts are labelled by interpolation. One label per
bucket is then chosen by confidence, source and range width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import (
    CONFIDENCE_RANK, CONFIDENCE_WEIGHT, DISTANCE_MARGIN, MARGIN_FACTOR, MARGIN_MIN,
    add_minutes, band, band_pos, clip, lookup, minutes_between, strip,
)
from roomflow.operators.intervals import range_join
from roomflow.sources.tables import require_columns

REASON_DOORS = "direct count with stable door-closed window"
REASON_PLAIN = "direct count only"

ANCHOR_COLUMNS = ["room_id", "anchor_id", "anchor_time", "count", "occ_low", "occ_high", "window_before_min",
                  "window_after_min", "door_closed_minutes", "confidence", "reason", "window_start",
                  "window_end", "base_margin"]


def _opt(df: DataFrame, name: str, dtype: str) -> F.Column:
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def normalize_anchors(head_counts: DataFrame, min_occupancy: float = 0.0, max_occupancy: float = 45.0) -> DataFrame:
    """Validate head counts and fill their defaults; ids A1, A2, ... per room in time order.

    Rows without a time or count are dropped. Counts and bounds are clipped to
    the occupancy limits, missing bounds come from the confidence's margin
    rule, and `base_margin` is the larger side of the range rounded half-even.
    """
    require_columns(head_counts, ["anchor_time", "count"], "head counts")
    hc = head_counts.where(F.col("anchor_time").isNotNull() & F.col("count").isNotNull())
    count = clip(F.col("count").cast("double"), min_occupancy, max_occupancy)
    door = F.coalesce(_opt(head_counts, "door_closed_minutes", "double"), F.lit(0.0))
    half = F.when(F.col("door_closed_minutes") > 0, F.col("door_closed_minutes") / 2.0).otherwise(F.lit(5.0))
    a = hc.select(
        F.col("room_id").cast("bigint").alias("room_id"),
        F.col("anchor_time").cast("timestamp_ntz").alias("anchor_time"),
        count.alias("count"),
        door.alias("door_closed_minutes"),
        _opt(head_counts, "window_before_min", "double").alias("window_before_min"),
        _opt(head_counts, "window_after_min", "double").alias("window_after_min"),
        _opt(head_counts, "occ_low", "double").alias("occ_low"),
        _opt(head_counts, "occ_high", "double").alias("occ_high"),
        F.lower(strip(_opt(head_counts, "confidence", "string"))).alias("confidence"),
        _opt(head_counts, "reason", "string").alias("reason"),
    )
    a = a.withColumn("window_before_min", F.coalesce("window_before_min", half)).withColumn(
        "window_after_min", F.coalesce("window_after_min", half))
    a = a.withColumn("confidence", F.when(F.col("confidence").isin(list(CONFIDENCE_RANK)), F.col("confidence"))
                     .when(F.col("door_closed_minutes") >= 15, F.lit("high")).otherwise(F.lit("medium")))
    a = a.withColumn("reason", F.when(F.col("reason").isNull() | (strip("reason") == ""), F.when(
        F.col("door_closed_minutes") > 0, F.lit(REASON_DOORS)).otherwise(F.lit(REASON_PLAIN)))
        .otherwise(F.col("reason")))
    margin = F.greatest(lookup(MARGIN_MIN, "confidence").cast("double"),
                        F.ceil(F.col("count") * lookup(MARGIN_FACTOR, "confidence")).cast("double"))
    low = clip(F.coalesce(F.col("occ_low"), F.col("count") - margin), min_occupancy, max_occupancy)
    high = clip(F.coalesce(F.col("occ_high"), F.col("count") + margin), min_occupancy, max_occupancy)
    a = a.withColumn("occ_low", F.least(low, F.col("count"))).withColumn("occ_high", F.greatest(high, F.col("count")))
    a = a.withColumn("base_margin", F.bround(F.greatest(
        F.abs(F.col("count") - F.col("occ_low")), F.abs(F.col("occ_high") - F.col("count")))).cast("int"))
    a = a.withColumn("window_start", add_minutes("anchor_time", -F.col("window_before_min"))).withColumn(
        "window_end", add_minutes("anchor_time", F.col("window_after_min")))
    # Equal times take consecutive ids; the remaining columns only make the order repeatable.
    w = Window.partitionBy("room_id").orderBy("anchor_time", "count", "confidence", "window_before_min",
                                              "window_after_min", "occ_low", "occ_high", "reason")
    a = a.withColumn("anchor_id", F.concat(F.lit("A"), F.row_number().over(w).cast("string")))
    return a.select(*ANCHOR_COLUMNS)


def anchor_validation_report(head_counts: DataFrame) -> DataFrame:
    """Per room: rows read, valid rows and a status, so that a room whose rows
    are all invalid is reported instead of failing the whole job."""
    valid = F.col("anchor_time").isNotNull() & F.col("count").isNotNull()
    return head_counts.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid_rows")
    ).withColumn("status", F.when(F.col("valid_rows") > 0, F.lit("ok")).otherwise(F.lit("no_valid_anchors")))


def _unstable(c: str = "sensor_stable") -> F.Column:
    return F.when(F.col(c) == F.lit(False), F.lit(1)).otherwise(F.lit(0))


def anchor_window_candidates(frames: DataFrame, anchors: DataFrame, min_occupancy: float = 0.0,
                             max_occupancy: float = 45.0) -> DataFrame:
    """Anchor labels with the anchor time kept for tie-breaking."""
    fr = frames.select("room_id", "ts", "sensor_stable")
    an = anchors.select("room_id", "anchor_id", "anchor_time", "count", "confidence", "base_margin",
                        "window_before_min", "window_after_min", "window_start", "window_end")
    j = range_join(fr, an, ["room_id"], "ts", "window_start", "window_end")
    span = F.greatest(F.col("window_before_min"), F.col("window_after_min"), F.lit(1.0))
    minutes = F.abs(minutes_between("ts", "anchor_time"))
    margin = (F.col("base_margin") + F.ceil(minutes / span * lookup(DISTANCE_MARGIN, "confidence"))
              + _unstable()).cast("double")
    return j.select(
        "room_id", "ts", "anchor_id", "confidence",
        clip(F.floor(F.col("count") - margin).cast("double"), min_occupancy, max_occupancy).alias("label_low"),
        clip(F.col("count"), min_occupancy, max_occupancy).alias("label_mid"),
        clip(F.ceil(F.col("count") + margin).cast("double"), min_occupancy, max_occupancy).alias("label_high"),
        F.lit("anchor").alias("source"),
        F.col("anchor_id").alias("source_anchor_ids"),
        F.col("anchor_time").alias("first_anchor_time"),
    )


def anchor_window_labels(frames: DataFrame, anchors: DataFrame, min_occupancy: float = 0.0,
                         max_occupancy: float = 45.0) -> DataFrame:
    """Each sensor bucket inside an anchor's closed window, labelled by that anchor."""
    return anchor_window_candidates(frames, anchors, min_occupancy, max_occupancy).drop("first_anchor_time")


def anchor_pairs(anchors: DataFrame, max_gap_min: float = 120.0) -> DataFrame:
    """Consecutive same-day anchors of a room whose windows leave a gap in (0, max] minutes."""
    num = F.substring(F.col("anchor_id"), 2, 12).cast("int")
    w = Window.partitionBy("room_id").orderBy("anchor_time", num)
    a = anchors.select("room_id", "anchor_id", "anchor_time", "count", "base_margin", "window_start",
                       "window_end")
    nxt = {c: F.lead(c).over(w) for c in ["anchor_id", "anchor_time", "count", "base_margin", "window_start"]}
    p = a.select(
        "room_id", F.col("anchor_id").alias("left_id"), F.col("anchor_time").alias("left_time"),
        F.col("count").alias("left_count"), F.col("base_margin").alias("left_margin"),
        F.col("window_end").alias("gap_start"),
        nxt["anchor_id"].alias("right_id"), nxt["anchor_time"].alias("right_time"),
        nxt["count"].alias("right_count"), nxt["base_margin"].alias("right_margin"),
        nxt["window_start"].alias("gap_end"))
    p = p.where(F.col("right_id").isNotNull() & (F.to_date("left_time") == F.to_date("right_time")))
    p = p.withColumn("gap", minutes_between("gap_end", "gap_start"))
    return p.where((F.col("gap") > 0) & (F.col("gap") <= max_gap_min))


def interpolated_candidates(frames: DataFrame, anchors: DataFrame, max_gap_min: float = 120.0,
                            min_occupancy: float = 0.0, max_occupancy: float = 45.0) -> DataFrame:
    """Interpolated labels with the left anchor's time kept for tie-breaking."""
    pairs = anchor_pairs(anchors, max_gap_min)
    fr = frames.select("room_id", "ts", "sensor_stable", "co2_slope_ppm")
    j = range_join(fr, pairs, ["room_id"], "ts", "gap_start", "gap_end", include_start=False, include_end=False)
    med = j.groupBy("room_id", "left_id", "right_id").agg(F.median("co2_slope_ppm").alias("_med"))
    j = j.join(med, ["room_id", "left_id", "right_id"])
    p = minutes_between("ts", "gap_start") / F.col("gap")
    j = j.withColumn("_p", p)
    dcount = F.col("right_count") - F.col("left_count")
    mid = F.col("left_count") + F.col("_p") * dcount
    margin = (F.greatest("left_margin", "right_margin") + F.ceil(F.col("gap") / 30.0)
              + F.ceil(2.0 * (1.0 - F.abs(2.0 * F.col("_p") - 1.0))) + _unstable()).cast("double")
    medium = ((F.col("gap") <= 60) & F.col("_med").isNotNull()
              & ((F.abs(dcount) <= 1) | (F.signum(dcount) == F.signum(F.col("_med")))))
    return j.select(
        "room_id", "ts",
        F.concat_ws(",", "left_id", "right_id").alias("source_anchor_ids"),
        F.when(medium, F.lit("medium")).otherwise(F.lit("low")).alias("confidence"),
        clip(F.floor(mid - margin).cast("double"), min_occupancy, max_occupancy).alias("label_low"),
        F.bround(clip(mid, min_occupancy, max_occupancy), 1).alias("label_mid"),
        clip(F.ceil(mid + margin).cast("double"), min_occupancy, max_occupancy).alias("label_high"),
        F.lit("interpolated").alias("source"),
        F.col("left_time").alias("first_anchor_time"),
    )


def interpolated_labels(frames: DataFrame, anchors: DataFrame, max_gap_min: float = 120.0,
                        min_occupancy: float = 0.0, max_occupancy: float = 45.0) -> DataFrame:
    """Buckets strictly inside short gaps between same-day anchors, by linear interpolation."""
    return interpolated_candidates(frames, anchors, max_gap_min, min_occupancy, max_occupancy).drop(
        "first_anchor_time")


CANDIDATE_COLUMNS = ["room_id", "ts", "source_anchor_ids", "confidence", "label_low", "label_mid", "label_high",
                     "source", "first_anchor_time"]


def label_candidates(frames: DataFrame, anchors: DataFrame, max_gap_min: float = 120.0,
                     min_occupancy: float = 0.0, max_occupancy: float = 45.0) -> DataFrame:
    a = anchor_window_candidates(frames, anchors, min_occupancy, max_occupancy).select(*CANDIDATE_COLUMNS)
    i = interpolated_candidates(frames, anchors, max_gap_min, min_occupancy, max_occupancy).select(
        *CANDIDATE_COLUMNS)
    return a.unionByName(i)


PSEUDO_LABEL_COLUMNS = ["room_id", "ts", "occ_physics_est_smooth", "sensor_stable", "has_pseudo_label",
                        "label_low", "label_mid", "label_high", "confidence", "label_weight", "label_band",
                        "source", "source_anchor_ids"]


def choose_labels(candidates: DataFrame) -> DataFrame:
    """One label per (room, ts): highest confidence, then anchor over interpolated,
    then the narrowest range, then the earliest first source anchor.

    Done as a grouped `min_by`, which aggregates partially before the shuffle.
    """
    order = F.struct(
        (-lookup(CONFIDENCE_RANK, "confidence")).alias("c"),
        F.when(F.col("source") == "anchor", F.lit(0)).otherwise(F.lit(1)).alias("s"),
        (F.col("label_high") - F.col("label_low")).alias("w"),
        F.col("first_anchor_time").alias("t"),
        F.col("source_anchor_ids").alias("i"),
    )
    payload = F.struct("label_low", "label_mid", "label_high", "confidence", "source", "source_anchor_ids")
    return candidates.groupBy("room_id", "ts").agg(F.min_by(payload, order).alias("_w")).select(
        "room_id", "ts", "_w.*")


def pseudo_labels(frames: DataFrame, anchors: DataFrame, max_gap_min: float = 120.0,
                  min_occupancy: float = 0.0, max_occupancy: float = 45.0,
                  candidates: DataFrame | None = None) -> DataFrame:
    """Every sensor bucket with its chosen label (or nulls), weight and band."""
    if candidates is None:
        candidates = label_candidates(frames, anchors, max_gap_min, min_occupancy, max_occupancy)
    best = choose_labels(candidates)
    out = frames.select("room_id", "ts", "occ_physics_est_smooth", "sensor_stable").join(
        best, ["room_id", "ts"], "left")
    out = out.withColumn("has_pseudo_label", F.col("label_mid").isNotNull())
    out = out.withColumn("label_weight", lookup(CONFIDENCE_WEIGHT, "confidence"))
    out = out.withColumn("label_band", band("label_mid"))
    return out.select(*PSEUDO_LABEL_COLUMNS)


def occupancy_bands(frames: DataFrame) -> DataFrame:
    """Band of the smoothed estimate and its distance to the band of the raw estimate."""
    b = band("occ_physics_est_smooth")
    return frames.select(
        "room_id", "ts", b.alias("band"), band_pos(b).alias("band_pos"),
        F.abs(band_pos(b) - band_pos(band("occ_physics_est"))).cast("int").alias("band_distance"))


def anchor_id_set(c: str | F.Column) -> F.Column:
    """Comma-separated ids to a trimmed, distinct, string-sorted array without blanks."""
    parts = F.transform(F.split(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")), ","), lambda x: strip(x))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda x: x != "")))


def label_provenance(labeled: DataFrame) -> DataFrame:
    """The set of source anchors behind each labelled bucket."""
    ids = anchor_id_set("source_anchor_ids")
    return labeled.where(F.col("has_pseudo_label")).select(
        "room_id", "ts", ids.alias("anchor_ids"), F.size(ids).cast("int").alias("n_anchors"))


def anchors_behind_labels(labeled: DataFrame) -> DataFrame:
    """Distinct anchors that any labelled bucket of the room cites."""
    return label_provenance(labeled).select("room_id", F.explode("anchor_ids").alias("anchor_id")).distinct()


def _count_map(labeled: DataFrame, key: str) -> DataFrame:
    return (labeled.where(F.col("has_pseudo_label")).groupBy("room_id", key).count()
            .groupBy("room_id").agg(F.map_from_entries(F.collect_list(F.struct(key, "count"))).alias(f"by_{key}")))


def label_coverage(labeled: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per room: buckets, labelled buckets, coverage, anchors in the data's span and label mix."""
    base = labeled.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("sensor_rows"),
        F.count_if(F.col("has_pseudo_label")).alias("labeled_rows"),
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    an = anchors.select("room_id", "window_start", "window_end").join(
        base.select("room_id", "start_ts", "end_ts"), "room_id")
    an = an.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("anchors"),
        F.count_if((F.col("window_start") <= F.col("end_ts")) & (F.col("window_end") >= F.col("start_ts")))
        .alias("anchors_in_span"))
    empty = F.create_map().cast("map<string,bigint>")
    out = (base.join(an, "room_id", "left")
           .join(_count_map(labeled, "confidence"), "room_id", "left")
           .join(_count_map(labeled, "source"), "room_id", "left"))
    return out.select(
        "room_id", "sensor_rows", "labeled_rows",
        F.bround(F.col("labeled_rows") * 100.0 / F.col("sensor_rows"), 2).alias("coverage_pct"),
        F.coalesce("anchors", F.lit(0).cast("bigint")).alias("anchors"),
        F.coalesce("anchors_in_span", F.lit(0).cast("bigint")).alias("anchors_in_span"),
        "start_ts", "end_ts",
        F.coalesce("by_confidence", empty).alias("by_confidence"),
        F.coalesce("by_source", empty).alias("by_source"))


def window_rows(frames: DataFrame, anchors: DataFrame, columns: list[str]) -> DataFrame:
    """Sensor rows inside each anchor's closed window, with anchor columns."""
    an = anchors.select("room_id", "anchor_id", "anchor_time", "window_start", "window_end")
    return range_join(frames.select("room_id", "ts", *columns), an, ["room_id"], "ts", "window_start", "window_end")


def nearest_sample(frames: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per anchor, the bucket in its window nearest to the count time (earlier on ties)."""
    j = window_rows(frames, anchors, ["co2_ppm", "flow_cfm", "occ_physics_est", "occ_physics_est_smooth"])
    dist = F.abs(F.timestamp_diff("MICROSECOND", F.col("anchor_time"), F.col("ts")))
    best = j.groupBy("room_id", "anchor_id").agg(F.min_by(
        F.struct(F.col("ts").alias("nearest_ts"), "co2_ppm", "flow_cfm", "occ_physics_est",
                 "occ_physics_est_smooth"),
        F.struct(dist.alias("d"), F.col("ts").alias("t"))).alias("_b"))
    out = anchors.select("room_id", "anchor_id", "anchor_time").join(best, ["room_id", "anchor_id"], "left")
    return out.select(
        "room_id", "anchor_id", F.col("_b.nearest_ts").alias("nearest_ts"),
        minutes_between(F.col("_b.nearest_ts"), F.col("anchor_time")).alias("offset_min"),
        F.col("_b.co2_ppm").alias("co2_ppm"), F.col("_b.flow_cfm").alias("flow_cfm"),
        F.col("_b.occ_physics_est").alias("occ_physics_est"),
        F.col("_b.occ_physics_est_smooth").alias("occ_physics_est_smooth"),
        F.when(F.col("_b").isNull(), F.lit("no_samples")).otherwise(F.lit("ok")).alias("status"))
