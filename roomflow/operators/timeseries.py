"""Regular, aligned time series from irregular long-format readings.

All operators are keyed by `room_id`. Aggregations run first (partial, then
final), so windows only ever see bucketed series, never raw readings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomflow.functions.expressions import (
    add_micros, clip, floor_to_bucket, midnight, mean_non_null, to_micros,
)
from roomflow.session import materialize

# Fan-powered box points used for the occupancy frame, and their column names.
FPB_SIGNALS = {
    "Zone CO2": "co2_ppm",
    "Discharge Air Flow": "flow_cfm",
    "Zone Air Humid": "humidity_pct",
    "Zone Temp": "temp_f",
}
# Points on the dense resampling grid: the fan-box points plus the air-quality VOC.
GRID_SIGNALS = {**FPB_SIGNALS, "VOC": "voc"}
GRID_COLUMNS = ["co2_ppm", "flow_cfm", "humidity_pct", "temp_f", "voc"]

# Device sides for alignment: device-name prefix, then point -> column.
FPB_SIDE = ("FPB-", {"Zone CO2": "fpb_co2", "Discharge Air Flow": "flow_cfm",
                     "Zone Air Humid": "fpb_humidity", "Zone Temp": "fpb_temp"})
IAQ_SIDE = ("IAQ-", {"CO2": "iaq_co2", "VOC": "voc", "Humidity": "iaq_humidity",
                     "Temperature": "iaq_temp"})

# Stability limits on row-to-row changes: CO2 ppm, relative flow, deg F, humidity points.
STABILITY_LIMITS = {"co2_slope_ppm": 25.0, "flow_pct_change": 0.12, "temp_delta_f": 1.0,
                    "humidity_delta_pct": 3.0}

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1440


def _signal_of(point_col: str, mapping: dict) -> F.Column:
    out = None
    for point, name in mapping.items():
        cond = F.col(point_col) == point
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def max_gap_minutes(df: DataFrame, keys: list[str], ts: str = "ts", distinct: bool = True) -> DataFrame:
    """Largest gap, in minutes, between consecutive distinct times per key.

    Gaps inside a day come from a window over (key, day); gaps that cross
    midnight come from the per-day first and last times. A hot key therefore
    never forces one task to sort its whole history. Keys with fewer than two
    distinct times get no row. Pass distinct=False when (keys, ts) is already
    unique.
    """
    d = df.select(*keys, ts)
    if distinct:
        d = d.distinct()
    d = d.withColumn("_day", F.to_date(ts))
    w_day = Window.partitionBy(*keys, "_day").orderBy(ts)
    within = (d.withColumn("_gap", F.timestamp_diff("MICROSECOND", F.lag(ts).over(w_day), F.col(ts)))
              .groupBy(*keys).agg(F.max("_gap").alias("_gap")))
    daily = d.groupBy(*keys, "_day").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w_days = Window.partitionBy(*keys).orderBy("_day")
    across = (daily.withColumn("_gap", F.timestamp_diff("MICROSECOND", F.lag("_last").over(w_days), F.col("_first")))
              .groupBy(*keys).agg(F.max("_gap").alias("_gap")))
    return (within.unionByName(across).groupBy(*keys).agg(F.max("_gap").alias("_gap"))
            .where(F.col("_gap").isNotNull())
            .select(*keys, (F.col("_gap") / F.lit(float(MICROS_PER_MINUTE))).alias("max_gap_min")))


def instant_means(readings: DataFrame, signal_col: str = "signal") -> DataFrame:
    """Mean reading per (room, instant, signal), nulls skipped; null when none."""
    return readings.groupBy("room_id", "ts", signal_col).agg(F.avg("reading").alias("v"))


def _pivot_means(inst: DataFrame, keys: list[str], columns: list[str], signal_col: str = "signal") -> DataFrame:
    return inst.groupBy(*keys).agg(
        *[F.avg(F.when(F.col(signal_col) == c, F.col("v"))).alias(c) for c in columns])


def build_sensor_frames(clean: DataFrame, requested_minutes: int = 5, outdoor_co2_ppm: float = 415.0,
                        co2_generation_lps: float = 0.005, cfm_to_lps: float = 0.471947,
                        min_occupancy: float = 0.0, max_occupancy: float = 45.0) -> DataFrame:
    """One complete, regular sensor series per room with the steady-state estimate.

    The bucket width of a room is max(requested, ceil(largest gap between
    distinct times of any required point)); buckets start at the room's first
    reading of a mapped point. Only buckets where every point the room has is
    present are kept. `occ_physics_est` is the CO2 mass balance
    flow x (CO2 - outdoor) / generation, clipped to the occupancy limits, and
    `sensor_stable` says that no signal jumped since the previous kept bucket.
    """
    mapped = (clean.where(F.col("point").isin(list(FPB_SIGNALS)))
              .select("room_id", "ts", "reading", _signal_of("point", FPB_SIGNALS).alias("signal")))
    cols = list(FPB_SIGNALS.values())
    # Every branch below reads the per-instant means, written once to the
    # checkpoint folder, so the raw readings are scanned and shuffled once.
    inst_all = materialize(instant_means(mapped))
    gaps = max_gap_minutes(inst_all, ["room_id", "signal"], distinct=False).groupBy("room_id").agg(
        F.max("max_gap_min").alias("max_gap_min"))
    info = (inst_all.groupBy("room_id").agg(
        F.min("ts").alias("origin"),
        *[F.max(F.when(F.col("signal") == c, F.lit(True)).otherwise(F.lit(False))).alias(f"has_{c}") for c in cols])
        .join(gaps, "room_id", "left")
        .withColumn("bucket_minutes", F.greatest(
            F.lit(int(requested_minutes)),
            F.coalesce(F.ceil(F.col("max_gap_min")).cast("int"), F.lit(int(requested_minutes)))).cast("int"))
        .drop("max_gap_min"))
    inst = inst_all.join(info.select("room_id", "origin", "bucket_minutes"), "room_id")
    inst = inst.withColumn("bucket", floor_to_bucket("ts", "origin", "bucket_minutes"))
    wide = _pivot_means(inst, ["room_id", "bucket", "bucket_minutes"], cols).withColumnRenamed("bucket", "ts")
    wide = wide.join(info.drop("origin", "bucket_minutes"), "room_id")
    complete = None
    for c in cols:
        cond = ~F.col(f"has_{c}") | F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    wide = wide.where(complete)
    return add_physics(wide, outdoor_co2_ppm, co2_generation_lps, cfm_to_lps, min_occupancy, max_occupancy)


def add_physics(frame: DataFrame, outdoor_co2_ppm: float = 415.0, co2_generation_lps: float = 0.005,
                cfm_to_lps: float = 0.471947, min_occupancy: float = 0.0, max_occupancy: float = 45.0) -> DataFrame:
    """Steady-state CO2 estimate, its trailing 3-bucket mean and the stability flag."""
    w = Window.partitionBy("room_id").orderBy("ts")
    flow_lps = F.col("flow_cfm") * F.lit(cfm_to_lps)
    delta = F.greatest(F.col("co2_ppm") - F.lit(outdoor_co2_ppm), F.lit(0.0))
    delta = F.when(F.col("co2_ppm").isNotNull(), delta)
    est = clip(flow_lps * delta / F.lit(1e6 * co2_generation_lps), min_occupancy, max_occupancy)
    out = frame.select(
        "room_id", "ts", "bucket_minutes", "co2_ppm", "flow_cfm", "humidity_pct", "temp_f",
        flow_lps.alias("flow_lps"), delta.alias("delta_co2_ppm"), est.alias("occ_physics_est"))

    def prev(c):
        return F.lag(c).over(w)

    out = out.select(
        "*",
        clip(F.avg("occ_physics_est").over(w.rowsBetween(-2, 0)), min_occupancy, max_occupancy)
        .alias("occ_physics_est_smooth"),
        (F.col("co2_ppm") - prev("co2_ppm")).alias("co2_slope_ppm"),
        (F.try_divide(F.col("flow_cfm"), prev("flow_cfm")) - F.lit(1.0)).alias("flow_pct_change"),
        (F.col("temp_f") - prev("temp_f")).alias("temp_delta_f"),
        (F.col("humidity_pct") - prev("humidity_pct")).alias("humidity_delta_pct"),
    )
    stable = None
    for c, limit in STABILITY_LIMITS.items():
        cond = F.col(c).isNull() | (F.abs(F.col(c)) <= F.lit(limit))
        stable = cond if stable is None else stable & cond
    return out.withColumn("sensor_stable", stable)


def dense_grid(bounds: DataFrame, width_minutes: int) -> DataFrame:
    """Every bucket from `first_day` (a midnight) to `last_bucket`, per room.

    Days are exploded first and buckets within each day second, so no single
    `sequence` array grows with the length of the history.
    """
    per_day = 1440 // width_minutes if 1440 % width_minutes == 0 else None
    days = bounds.select("room_id", "last_bucket", F.explode(F.sequence(
        F.to_date("first_day"), F.to_date("last_bucket"))).alias("day"))
    if per_day is not None:
        slots = F.sequence(F.lit(0), F.lit(per_day - 1))
        grid = days.select("room_id", "last_bucket", F.col("day").cast("timestamp_ntz").alias("d"),
                           F.explode(slots).alias("k"))
        grid = grid.select("room_id", "last_bucket", add_micros(
            "d", F.col("k").cast("bigint") * F.lit(width_minutes * MICROS_PER_MINUTE)).alias("ts"))
        return grid.where(F.col("ts") <= F.col("last_bucket")).select("room_id", "ts")
    # Widths that do not divide a day: count buckets from the room's first midnight.
    span = bounds.select("room_id", "first_day", "last_bucket", F.explode(F.sequence(
        F.lit(0), (F.timestamp_diff("MINUTE", F.col("first_day"), F.col("last_bucket")) / width_minutes)
        .cast("int"))).alias("k"))
    return span.select("room_id", add_micros("first_day", F.col("k").cast("bigint") * F.lit(
        width_minutes * MICROS_PER_MINUTE)).alias("ts"))


def resample_mean(clean: DataFrame, width_minutes: int = 5, signals: dict | None = None) -> DataFrame:
    """Dense grid of per-bucket signal means per room; empty buckets are null rows.

    The grid runs from midnight of the room's first reading day to the bucket
    of its last reading. A bucket's value is the mean of per-instant means.
    """
    signals = signals or GRID_SIGNALS
    cols = list(dict.fromkeys(signals.values()))
    sel = (clean.where(F.col("point").isin(list(signals)))
           .select("room_id", "ts", "reading", _signal_of("point", signals).alias("signal")))
    # Every bucket consists of whole cells counted from each day's midnight. So readings shrink to cells before the room's
    # first day is known, and bounds and means both read these few rows.
    cell = _midnight_bucket("ts", math.gcd(width_minutes, MINUTES_PER_DAY))
    cells = materialize(instant_means(sel).groupBy("room_id", "signal", cell.alias("cell")).agg(
        F.min("ts").alias("t0"), F.max("ts").alias("t1"), F.sum("v").alias("total"), F.count("v").alias("n")))
    bounds = cells.groupBy("room_id").agg(F.min("t0").alias("t0"), F.max("t1").alias("t1"))
    bounds = bounds.select("room_id", midnight("t0").alias("first_day"),
                           floor_to_bucket("t1", midnight("t0"), width_minutes).alias("last_bucket"))
    own = lambda column, c: F.sum(F.when(F.col("signal") == c, F.col(column)))
    means = cells.join(bounds.select("room_id", "first_day"), "room_id").groupBy(
        "room_id", floor_to_bucket("cell", "first_day", width_minutes).alias("ts")).agg(
        *[F.try_divide(own("total", c), own("n", c)).alias(c) for c in cols])
    grid = dense_grid(bounds, width_minutes)
    return grid.join(means, ["room_id", "ts"], "left").select("room_id", "ts", *cols)


def fill_gaps(frame: DataFrame, columns=None) -> DataFrame:
    """Carry each signal's last value forward; leading gaps take the first value."""
    columns = columns or GRID_COLUMNS
    w = Window.partitionBy("room_id").orderBy("ts")
    grow = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("room_id")
    out = []
    for c in columns:
        first_val = F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ts"))).over(whole)
        out.append(F.coalesce(F.last(c, ignorenulls=True).over(grow), first_val).alias(c))
    return frame.select("room_id", "ts", *out)


def interpolate_time(frame: DataFrame, columns=None) -> DataFrame:
    """Linear interpolation in time between the neighbouring non-null values.

    Leading gaps stay null; trailing gaps take the last value. The next value
    is found with a descending window so no frame ends at unbounded following.
    Times and values of neighbours are plain columns: structs would take far
    more memory in the second sort.
    """
    columns = columns or GRID_COLUMNS
    t = to_micros("ts")
    asc = Window.partitionBy("room_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = Window.partitionBy("room_id").orderBy(F.col("ts").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    staged = frame.select("room_id", "ts", *columns, t.alias("_t"))
    prevs, nexts = [], []
    for c in columns:
        for kind, v in (("t", F.when(F.col(c).isNotNull(), F.col("_t"))), ("v", F.col(c))):
            prevs.append(F.last(v, ignorenulls=True).over(asc).alias(f"_p{kind}_{c}"))
            nexts.append(F.last(v, ignorenulls=True).over(desc).alias(f"_n{kind}_{c}"))
    staged = staged.select("*", *prevs).select("*", *nexts)
    out = []
    for c in columns:
        p, n, p_t, n_t = (F.col(f"_{kind}_{c}") for kind in ("pv", "nv", "pt", "nt"))
        interp = p + (n - p) * (F.col("_t") - p_t) / (n_t - p_t)
        out.append(F.when(F.col(c).isNotNull(), F.col(c))
                   .when(p.isNull(), F.lit(None).cast("double"))
                   .when(n.isNull(), p)
                   .otherwise(interp).alias(c))
    return staged.select("room_id", "ts", *out)


def _midnight_bucket(ts: str, width_minutes: int) -> F.Column:
    return floor_to_bucket(ts, midnight(ts), width_minutes)


def align_series(clean: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Fan-box and air-quality series side by side on midnight-aligned buckets.

    Equivalent to a full outer join of the two per-side bucket tables, done as
    one aggregation: a side contributes a bucket when it has any reading of its
    points there, and the other side's columns are null.
    """
    sides = []
    for prefix, mapping in (FPB_SIDE, IAQ_SIDE):
        sides.append(F.col("device_name").startswith(prefix) & F.col("point").isin(list(mapping)))
    col_name = None
    for (prefix, mapping), cond in zip((FPB_SIDE, IAQ_SIDE), sides):
        for point, name in mapping.items():
            c = cond & (F.col("point") == point)
            col_name = F.when(c, F.lit(name)) if col_name is None else col_name.when(c, F.lit(name))
    cols = list(FPB_SIDE[1].values()) + list(IAQ_SIDE[1].values())
    sel = clean.select("room_id", "ts", "reading", col_name.alias("signal")).where(F.col("signal").isNotNull())
    inst = instant_means(sel).withColumn("ts", _midnight_bucket("ts", width_minutes))
    return _pivot_means(inst, ["room_id", "ts"], cols).select("room_id", "ts", *cols)


def fuse_sources(aligned: DataFrame) -> DataFrame:
    """One CO2, humidity and temperature value per bucket: the mean of those present."""
    return aligned.select(
        "room_id", "ts",
        mean_non_null(F.col("fpb_co2"), F.col("iaq_co2")).alias("co2_ppm"),
        F.col("flow_cfm"),
        mean_non_null(F.col("fpb_humidity"), F.col("iaq_humidity")).alias("humidity_pct"),
        mean_non_null(F.col("fpb_temp"), F.col("iaq_temp")).alias("temp_f"),
        F.col("voc"),
    )
