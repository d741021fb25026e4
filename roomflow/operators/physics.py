"""Occupancy estimators from CO2 mass balance, air changes and air-quality indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import clip
from roomflow.operators.quantiles import exact_quantiles

FT3_TO_M3 = 0.0283168
DEFAULT_ROOM_FT3 = 50.0 * 30.0 * 15.0  # 50 x 30 x 15 ft room when dimensions are unknown
FALLBACK_ACH = 4.0
BLEND_OUTDOOR_PPM = 420.0
BLEND_GENERATION_M3H = 0.018

# Transient mass balance: outdoor CO2, generation (L/s per person), cfm to L/s, litres per ft3.
TRANSIENT_OUTDOOR_PPM = 423.0
TRANSIENT_GENERATION_LPS = 0.005
TRANSIENT_CFM_TO_LPS = 0.47194745
LITRES_PER_FT3 = 28.3168
TRANSIENT_DEFAULT_AREA_FT2 = 1403.0
TRANSIENT_DEFAULT_HEIGHT_FT = 13.0

# Air-quality index weights over robustly scaled signals.
AQ_INDEX_WEIGHTS = {"co2_n": 0.45, "voc_n": 0.30, "humidity_n": 0.15, "temp_n": 0.10}
INTENSITY_WEIGHTS = {"co2_n": 0.35, "voc_n": 0.25, "people_n": 0.25, "blended_n": 0.15}

# Gate between steady and transient estimates: vibration RMS (V) and CO2 rise (ppm/s).
VIBRATION_SPIKE_V = 0.0014
CO2_RISE_PPM_S = 0.05


def nonneg(c: F.Column) -> F.Column:
    """max(c, 0) that keeps null as null."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))


def room_volumes(rooms: DataFrame) -> DataFrame:
    ft3 = F.when(F.col("floor_area_ft2").isNotNull() & F.col("ceiling_height_ft").isNotNull(),
                 F.col("floor_area_ft2") * F.col("ceiling_height_ft")).otherwise(F.lit(DEFAULT_ROOM_FT3))
    return rooms.select("room_id", ft3.alias("ft3"))


def ach_occupancy(fused: DataFrame, rooms: DataFrame) -> DataFrame:
    """People from CO2 rise and air changes per hour, with a fixed 4 ACH fallback.

    ach = flow x 60 / room ft3, or 4 when airflow is missing; people =
    ach x m3 x (CO2 - 420) x 1e-6 / 0.018. `people_fixed` always uses 4 ACH.
    """
    f = fused.join(room_volumes(rooms), "room_id", "left").withColumn(
        "ft3", F.coalesce("ft3", F.lit(DEFAULT_ROOM_FT3)))
    m3 = F.col("ft3") * F.lit(FT3_TO_M3)
    rise = F.when(F.col("co2_ppm").isNotNull(), F.greatest(F.col("co2_ppm") - F.lit(BLEND_OUTDOOR_PPM), F.lit(0.0)))
    ach = F.coalesce(F.col("flow_cfm") * 60.0 / F.col("ft3"), F.lit(FALLBACK_ACH))
    per = m3 * rise * F.lit(1e-6) / F.lit(BLEND_GENERATION_M3H)
    return f.select("room_id", "ts", ach.alias("ach"), (ach * per).alias("people_est"),
                    (F.lit(FALLBACK_ACH) * per).alias("people_fixed"))


def robust_bounds(df: DataFrame, columns: list[str], keys=("room_id",)) -> DataFrame:
    """Per key and column, exact 5th and 95th percentiles of the non-null values, as `_q_<column>`."""
    long = df.select(*keys, *[F.col(c).cast("double") for c in columns]).unpivot(list(keys), columns, "_column", "_value")
    found = exact_quantiles(long, [*keys, "_column"], "_value", [0.05, 0.95])
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("_column") == c, F.col("quantiles"))).alias(f"_q_{c}") for c in columns])


def robust_scaled(c: str, q: str) -> F.Column:
    lo, hi = F.col(q)[0], F.col(q)[1]
    ok = lo.isNotNull() & hi.isNotNull() & (hi > lo)
    return F.when(~ok | F.col(q).isNull(), F.lit(0.0)).otherwise(clip((F.col(c) - lo) / (hi - lo), 0.0, 1.0))


def robust_minmax(df: DataFrame, columns: dict[str, str], keys=("room_id",)) -> DataFrame:
    """Scale each column to 0..1 between its 5th and 95th percentile per key.

    `columns` maps input column to output name. When the range is empty or
    unknown every row of that key gets 0, null rows included.
    """
    b = robust_bounds(df, list(columns), keys)
    j = df.join(b, list(keys), "left")
    return j.select(*keys, "ts", *[robust_scaled(c, f"_q_{c}").alias(o) for c, o in columns.items()])


SIGNAL_SCALES = {"co2_ppm": "co2_n", "voc": "voc_n", "humidity_pct": "humidity_n", "temp_f": "temp_n"}


def blended_occupancy(scaled: DataFrame, ach: DataFrame) -> DataFrame:
    """0.7 x air-change estimate + 0.3 x air-quality index scaled to the estimate's p95,
    averaged over the current and two previous buckets."""
    j = scaled.join(ach.select("room_id", "ts", "people_est"), ["room_id", "ts"])
    index = None
    for c, wgt in AQ_INDEX_WEIGHTS.items():
        term = F.lit(wgt) * F.coalesce(F.col(c), F.lit(0.0))
        index = term if index is None else index + term
    p95 = exact_quantiles(ach, ["room_id"], "people_est", [0.95]).select("room_id", F.col("quantiles")[0].alias("_p95"))
    j = j.withColumn("aq_index", index).join(p95, "room_id", "left")
    scaled_idx = F.col("aq_index") * F.col("_p95")
    blend = 0.7 * F.coalesce(F.col("people_est"), F.lit(0.0)) + 0.3 * F.coalesce(scaled_idx, F.lit(0.0))
    w = Window.partitionBy("room_id").orderBy("ts").rowsBetween(-2, 0)
    return j.withColumn("_blend", blend).select(
        "room_id", "ts", "aq_index", F.avg("_blend").over(w).alias("people_blended"))


def sensor_intensity(scaled: DataFrame, ach: DataFrame, blended: DataFrame) -> DataFrame:
    """Weighted sum of scaled CO2, VOC, air-change and blended estimates; null if any is null."""
    est = ach.select("room_id", "ts", "people_est").join(
        blended.select("room_id", "ts", "people_blended"), ["room_id", "ts"])
    est_n = robust_minmax(est, {"people_est": "people_n", "people_blended": "blended_n"})
    j = scaled.join(est_n, ["room_id", "ts"])
    total = None
    for c, wgt in INTENSITY_WEIGHTS.items():
        term = F.lit(wgt) * F.col(c)
        total = term if total is None else total + term
    return j.select("room_id", "ts", total.alias("intensity"))


def transient_occupancy(minute: DataFrame, rooms: DataFrame) -> DataFrame:
    """Steady-state and transient (accumulating) CO2 mass balance per minute.

    C is the centred 5-row mean of CO2 and dC/dt its central difference in
    ppm per second, one-sided at the ends of a room's series.
    """
    w = Window.partitionBy("room_id").orderBy("ts")
    vol = rooms.select("room_id", (F.coalesce("floor_area_ft2", F.lit(TRANSIENT_DEFAULT_AREA_FT2))
                                   * F.coalesce("ceiling_height_ft", F.lit(TRANSIENT_DEFAULT_HEIGHT_FT))
                                   * F.lit(LITRES_PER_FT3)).alias("_v"))
    s = minute.select("room_id", "ts", "co2_ppm", "flow_cfm").withColumn(
        "co2_smooth", F.avg("co2_ppm").over(w.rowsBetween(-2, 2)))
    nxt, prv = F.lead("co2_smooth").over(w), F.lag("co2_smooth").over(w)
    has_n, has_p = F.lead("ts").over(w).isNotNull(), F.lag("ts").over(w).isNotNull()
    dcdt = (F.when(has_n & has_p, (nxt - prv) / 120.0)
            .when(has_n, (nxt - F.col("co2_smooth")) / 60.0)
            .when(has_p, (F.col("co2_smooth") - prv) / 60.0))
    s = s.withColumn("dcdt", dcdt).join(vol, "room_id", "left").withColumn(
        "_v", F.coalesce("_v", F.lit(TRANSIENT_DEFAULT_AREA_FT2 * TRANSIENT_DEFAULT_HEIGHT_FT * LITRES_PER_FT3)))
    q = F.col("flow_cfm") * F.lit(TRANSIENT_CFM_TO_LPS)
    supply = q * (F.col("co2_smooth") - F.lit(TRANSIENT_OUTDOOR_PPM))
    n_steady = nonneg(supply / 1e6 / TRANSIENT_GENERATION_LPS)
    n_dyn = nonneg((F.col("_v") * clip("dcdt", -0.5, 0.5) + supply) / 1e6 / TRANSIENT_GENERATION_LPS)
    return s.select("room_id", "ts", "co2_smooth", "dcdt", n_steady.alias("n_steady"), n_dyn.alias("n_dynamic"))


def gated_hybrid_occupancy(transient: DataFrame, vibration_minutes: DataFrame | None) -> DataFrame:
    """Transient estimate when floor vibration spikes or CO2 rises, else steady;
    then a centred 3-row median, floored at 0 and rounded half-even."""
    t = transient
    if vibration_minutes is not None:
        vib = vibration_minutes.groupBy("room_id", F.col("minute_ts").alias("ts")).agg(
            F.max("c8_1_rms").alias("_vib"))
        t = t.join(vib, ["room_id", "ts"], "left")
    else:
        t = t.withColumn("_vib", F.lit(None).cast("double"))
    gate = (F.coalesce(F.col("_vib") > VIBRATION_SPIKE_V, F.lit(False))
            | F.coalesce(F.col("dcdt") > CO2_RISE_PPM_S, F.lit(False)))
    wt = F.least(F.lit(1.0), F.abs(F.col("dcdt")) / 0.5)
    n = F.when(gate, wt * F.col("n_dynamic") + (1 - wt) * F.col("n_steady")).otherwise(F.col("n_steady"))
    t = t.withColumn("_n", nonneg(n))
    w = Window.partitionBy("room_id").orderBy("ts").rowsBetween(-1, 1)
    med = F.percentile(F.col("_n"), 0.5).over(w)
    return t.select("room_id", "ts", F.when(F.col("n_steady").isNotNull(),
                                            F.bround(nonneg(med), 0).cast("bigint")).alias("n_hybrid"))


def steady_estimate(co2: F.Column, flow: F.Column, outdoor_ppm: F.Column | float, cfm_to_lps: float = 0.471947,
                    generation_lps: float = 0.005, lo: float = 0.0, hi: float = 45.0) -> F.Column:
    o = outdoor_ppm if isinstance(outdoor_ppm, F.Column) else F.lit(outdoor_ppm)
    delta = F.when(co2.isNotNull(), F.greatest(co2 - o, F.lit(0.0)))
    return clip(flow * F.lit(cfm_to_lps) * delta / F.lit(1e6 * generation_lps), lo, hi)


def outdoor_co2_sensitivity(nearest: DataFrame, outdoor_levels=(400.0, 415.0, 430.0)) -> DataFrame:
    """Unsmoothed steady-state estimate at each head count for several outdoor CO2 levels."""
    ok = nearest.where(F.col("status") == "ok")
    levels = F.array(*[F.lit(float(v)) for v in outdoor_levels])
    x = ok.select("room_id", "anchor_id", "co2_ppm", "flow_cfm", F.explode(levels).alias("outdoor_ppm"))
    return x.select("room_id", "anchor_id", "outdoor_ppm", "co2_ppm", "flow_cfm",
                    steady_estimate(F.col("co2_ppm"), F.col("flow_cfm"), F.col("outdoor_ppm")).alias("est"))


def estimator_comparison(ach: DataFrame, blended: DataFrame) -> DataFrame:
    """Mean, spread, tail, peak and busy intervals of the three estimators per room."""
    j = ach.select("room_id", "ts", "people_fixed", "people_est").join(
        blended.select("room_id", "ts", "people_blended"), ["room_id", "ts"])
    long = j.select("room_id", F.explode(F.array(
        F.struct(F.lit("fixed").alias("estimator"), F.col("people_fixed").alias("v")),
        F.struct(F.lit("measured").alias("estimator"), F.col("people_est").alias("v")),
        F.struct(F.lit("blended").alias("estimator"), F.col("people_blended").alias("v")),
    )).alias("e")).select("room_id", "e.estimator", "e.v")
    s = long.groupBy("room_id", "estimator").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.percentile("v", 0.99).alias("p99"),
        F.max("v").alias("max_value"), F.count_if(F.col("v") > 30).alias("above_30"))
    fixed = s.where(F.col("estimator") == "fixed").select("room_id", F.col("mean").alias("_fixed"))
    s = s.join(fixed, "room_id", "left")
    red = F.when(F.col("estimator") == "fixed", F.lit(0.0)).otherwise(
        F.try_divide(100.0 * (F.col("_fixed") - F.col("mean")), F.col("_fixed")))
    return s.select("room_id", "estimator", "mean", "std", "p99", "max_value", "above_30",
                    red.alias("reduction_pct"))
