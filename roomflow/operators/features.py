"""Temporal, behavioural and anomaly feature banks over regular sensor series.

All frames count rows, never time, and look only at the current and earlier
rows of a room. Where the number of rows depends on a room's bucket width,
rows are ordered by a position scaled so that one fixed range holds that many
rows in every room. Long windows are merged from shorter ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomflow.functions.expressions import mean_non_null
from roomflow.operators.quantiles import exact_quantiles

TEMPORAL_SIGNALS = ["co2_ppm", "voc", "temp_f", "humidity_pct", "flow_cfm", "occ_physics_est",
                    "occ_physics_est_smooth", "delta_co2_ppm", "flow_lps", "incoming_air_cfm"]
LAG_MINUTES = (5, 10, 15, 20, 30)
ROLLING_MINUTES = (10, 15, 30)
INTERACTIONS = {"co2_flow_interaction": ("co2_ppm", "flow_cfm"),
                "humidity_temp_interaction": ("humidity_pct", "temp_f"),
                "voc_flow_interaction": ("voc", "flow_cfm")}
CALENDAR_COLUMNS = ["hour_of_day", "day_of_week", "is_weekend", "hour_sin", "hour_cos"]


def conform_sensor_frame(frames: DataFrame) -> DataFrame:
    """Add the optional VOC signal as null and the incoming-air alias of flow."""
    out = frames
    if "voc" not in out.columns:
        out = out.withColumn("voc", F.lit(None).cast("double"))
    if "incoming_air_cfm" not in out.columns:
        out = out.withColumn("incoming_air_cfm", F.col("flow_cfm"))
    return out


def steps(minutes: int, width: F.Column) -> F.Column:
    """max(round-half-even(minutes / width), 1) rows."""
    return F.greatest(F.bround(F.lit(float(minutes)) / width, 0).cast("int"), F.lit(1))


def _w():
    return Window.partitionBy("room_id").orderBy("ts")


def change_columns(signals=TEMPORAL_SIGNALS) -> list[F.Column]:
    out = []
    for s in signals:
        prev = F.lag(s).over(_w())
        out.append((F.col(s) - prev).alias(f"{s}_delta_5m"))
        out.append((F.try_divide(F.col(s), prev) - F.lit(1.0)).alias(f"{s}_pct_change_5m"))
    return out


#: Length of every scaled window: a multiple of each number of rows that up to 30 minutes can hold.
SPAN = math.lcm(*range(1, 31))


def _scaled(minutes: int) -> WindowSpec:
    """A room's rows by time, at a distance such that steps(minutes) of them cover SPAN."""
    per_row = F.expr(f"{SPAN}L div _steps_{minutes}")
    return Window.partitionBy("room_id").orderBy(F.col("_row") * per_row)


def calendar_columns(ts: str = "ts") -> list[F.Column]:
    f = F.hour(ts) + F.minute(ts) / 60.0
    return [F.hour(ts).cast("double").alias("hour_of_day"), F.weekday(ts).cast("double").alias("day_of_week"),
            F.when(F.weekday(ts) >= 5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("is_weekend"),
            F.sin(2 * math.pi * f / 24.0).alias("hour_sin"), F.cos(2 * math.pi * f / 24.0).alias("hour_cos")]


def lag_feature_names(signals=TEMPORAL_SIGNALS, lags=LAG_MINUTES) -> list[str]:
    return [f"{s}_lag_{m}m" for s in signals for m in lags]


def rolling_feature_names(signals=TEMPORAL_SIGNALS, rolling=ROLLING_MINUTES, kinds=("roll_mean", "roll_std", "slope")):
    return [f"{s}_{k}_{m}m" for s in signals for m in rolling for k in kinds]


def temporal_features(frames: DataFrame, lags=LAG_MINUTES, rolling=ROLLING_MINUTES,
                      parts=("change", "lag", "rolling", "interaction", "calendar"),
                      rolling_kinds=("roll_mean", "roll_std", "slope")) -> DataFrame:
    """Past-looking features of the ten signals, per room in time order.

    Lags and windows may span up to 30 minutes; rooms may have any bucket width of a minute or more. Lags before a
    room's first row are null, and windows there use the rows they have. Nulls are skipped; means need one value,
    standard deviations and slopes two.
    """
    f = conform_sensor_frame(frames)
    width = F.col("bucket_minutes")
    used = sorted({*(lags if "lag" in parts else ()), *(rolling if "rolling" in parts else ())})
    own = f.columns
    f = f.select("*", F.row_number().over(_w()).cast("bigint").alias("_row"),
                 *[steps(m, width).alias(f"_steps_{m}") for m in used])
    cols = change_columns() if "change" in parts else []
    for s in TEMPORAL_SIGNALS if "lag" in parts else []:
        cols += [F.max(s).over(_scaled(m).rangeBetween(-SPAN, -SPAN)).alias(f"{s}_lag_{m}m") for m in lags]
    minutes = F.col("_row") * width.cast("double")
    for s in TEMPORAL_SIGNALS if "rolling" in parts else []:
        kinds = {"roll_mean": F.avg(s), "roll_std": F.stddev_samp(s), "slope": F.regr_slope(F.col(s), minutes)}
        for m in rolling:
            last = _scaled(m).rangeBetween(1 - SPAN, Window.currentRow)
            cols += [kinds[k].over(last).alias(f"{s}_{k}_{m}m") for k in kinds if k in rolling_kinds]
    if "interaction" in parts:
        cols += [(F.col(a) * F.col(b)).alias(n) for n, (a, b) in INTERACTIONS.items()]
    if "calendar" in parts:
        cols += calendar_columns()
    return f.select(*own, *cols)


def temporal_feature_bank(frames: DataFrame, class_flag: DataFrame | None) -> DataFrame:
    """Sensor frame plus all temporal features and the class-time flag."""
    bank = temporal_features(frames)
    if class_flag is None:
        return bank.withColumn("is_class_time", F.lit(None).cast("double"))
    flag = class_flag.select("room_id", "ts", F.col("class_time").alias("is_class_time"))
    return bank.join(flag, ["room_id", "ts"], "left")


# Behavioural (one-minute) features: source column -> short name.
BEHAVIOR_SIGNALS = {"co2_ppm": "co2", "flow_cfm": "air_flow", "temp_f": "temperature", "humidity_pct": "humidity"}
#: Rows of each rolling window, with the shorter windows side by side that make it up.
BEHAVIOR_WINDOWS = {5: None, 15: (5, 3), 30: (15, 2), 60: (30, 2)}


#: Rows of a room whose wide features are computed together, few enough to stay in memory, and rows before them that
#: their longest window reaches.
BLOCK_ROWS, ROWS_BEFORE = 3_600, 60


def in_blocks(rows: DataFrame) -> DataFrame:
    """The rows with `_block`, a stretch of their room's series, and `_own`.

    A block begins with copies of the last rows before it, which aren't its `_own`. So windows see all that they reach,
    and no task has to hold the wide features of a whole room.
    """
    at = rows.select("*", (F.row_number().over(_w()) - 1).alias("_at"))
    block = F.floor(F.col("_at") / BLOCK_ROWS)
    near_end = F.col("_at") % BLOCK_ROWS >= BLOCK_ROWS - ROWS_BEFORE
    blocks = F.when(near_end, F.array(block, block + 1)).otherwise(F.array(block))
    return at.select("*", F.posexplode(blocks).alias("_copy", "_block")).select("*", (F.col("_copy") == 0).alias("_own")).drop("_at", "_copy")


def _merged(name: str, part: int, times: int, w: WindowSpec) -> dict[str, F.Column]:
    """Mean, squared deviations, maximum and minimum of `times` full windows of `part` rows that follow each other.

    Null unless all of them are full. Deviations are merged through the means, so no digits are lost to large sums.
    """
    def at(kind: str) -> list[F.Column]:
        return [F.lag(f"_{name}_{kind}{part}", i * part).over(w) if i else F.col(f"_{name}_{kind}{part}") for i in range(times)]

    means = at("mean")
    mean = sum(means[1:], means[0]) / times
    between = [(m - mean) * (m - mean) * part for m in means]
    parts = at("dev") + between
    full = mean.isNotNull()
    return {"mean": mean, "dev": sum(parts[1:], parts[0]), "max": F.when(full, F.greatest(*at("max"))),
            "min": F.when(full, F.least(*at("min")))}


def behavior_feature_bank(minute: DataFrame, keep: tuple = ()) -> DataFrame:
    """Full-window rolling statistics, ranges, differences, lags, CO2 acceleration and
    airflow ratio on the one-minute series; rows with any missing feature are dropped.

    The columns `keep` of the series stay as they are. So labels can join the narrow series, not the wide features."""
    w = Window.partitionBy("room_id", "_block").orderBy("ts")
    names = list(BEHAVIOR_SIGNALS.values())
    m = in_blocks(minute.select("room_id", "ts", *[F.col(c).alias(n) for c, n in BEHAVIOR_SIGNALS.items()], *keep))
    for size, made_of in BEHAVIOR_WINDOWS.items():
        fr = w.rowsBetween(1 - size, 0)
        cols = []
        for n in names:
            if made_of:
                stats = _merged(n, *made_of, w)
            else:
                full = F.count(n).over(fr) == size
                stats = {"mean": F.avg(n).over(fr), "dev": F.var_pop(n).over(fr) * size, "max": F.max(n).over(fr), "min": F.min(n).over(fr)}
                stats = {k: F.when(full, c) for k, c in stats.items()}
            cols += [c.alias(f"_{n}_{k}{size}") for k, c in stats.items()]
        m = m.select("*", *cols)
    cols = []
    for n in names:
        for size in BEHAVIOR_WINDOWS:
            cols.append(F.col(f"_{n}_mean{size}").alias(f"{n}_roll{size}_mean"))
            cols.append(F.sqrt(F.col(f"_{n}_dev{size}") / (size - 1)).alias(f"{n}_roll{size}_std"))
    for n in names:
        cols.append((F.col(f"_{n}_max30") - F.col(f"_{n}_min30")).alias(f"{n}_range30"))
        cols.append((F.col(n) - F.lag(n).over(w)).alias(f"{n}_diff"))
        cols.append(F.lag(n, 5).over(w).alias(f"{n}_lag5"))
        cols.append(F.lag(n, 15).over(w).alias(f"{n}_lag15"))
    b = m.select("room_id", "_block", "_own", "ts", *names, *cols, *keep)
    b = b.select("*", (F.col("co2_diff") - F.lag("co2_diff").over(w)).alias("co2_acceleration"),
                 F.try_divide(F.col("air_flow"), F.col("air_flow_roll30_mean")).alias("airflow_ratio"))
    b = b.where("_own").drop("_own", "_block")
    return b.dropna(subset=[c for c in b.columns if c not in ("room_id", "ts", *keep)])


def vibration_by_minute(rms: DataFrame) -> DataFrame:
    """Per room and minute: mean, sample std and max across the four channel RMS values."""
    chans = ["c8_1_rms", "c13_1_rms", "c8_7_rms", "c13_7_rms"]
    per = rms.groupBy("room_id", F.col("minute_ts").alias("ts")).agg(*[F.avg(c).alias(c) for c in chans])
    vals = F.array_compact(F.array(*[F.col(c) for c in chans]))
    n = F.size(vals)
    mean = F.when(n > 0, F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / n)
    per = per.withColumn("_vals", vals).withColumn("vibration_mean", mean)
    ss = F.aggregate(F.col("_vals"), F.lit(0.0), lambda a, x: a + (x - F.col("vibration_mean")) * (
        x - F.col("vibration_mean")))
    return per.select("room_id", "ts", "vibration_mean",
                      F.when(F.size("_vals") >= 2, F.sqrt(ss / (F.size("_vals") - 1))).alias("vibration_std"),
                      F.array_max("_vals").alias("vibration_max"))


ANOMALY_BASE = ["co2", "air_flow", "temperature", "humidity", "co2_rolling_mean", "co2_rolling_std",
                "temp_rolling_std", "airflow_rolling_mean", "co2_diff", "airflow_diff", "humidity_diff"]
ANOMALY_VIBRATION = ["vibration_mean", "vibration_std", "vibration_max", "vibration_diff"]


def anomaly_feature_bank(minute: DataFrame, rms: DataFrame | None) -> DataFrame:
    """Short-window sensor features per minute, with vibration features where recorded."""
    w = _w()
    fr = w.rowsBetween(-4, 0)
    m = minute.select("room_id", "ts", *[F.col(c).alias(n) for c, n in BEHAVIOR_SIGNALS.items()])

    def full(c):
        return F.count(c).over(fr) == 5

    m = m.select("*",
                 F.when(full("co2"), F.avg("co2").over(fr)).alias("co2_rolling_mean"),
                 F.when(full("co2"), F.stddev_samp("co2").over(fr)).alias("co2_rolling_std"),
                 F.when(full("temperature"), F.stddev_samp("temperature").over(fr)).alias("temp_rolling_std"),
                 F.when(full("air_flow"), F.avg("air_flow").over(fr)).alias("airflow_rolling_mean"),
                 (F.col("co2") - F.lag("co2").over(w)).alias("co2_diff"),
                 (F.col("air_flow") - F.lag("air_flow").over(w)).alias("airflow_diff"),
                 (F.col("humidity") - F.lag("humidity").over(w)).alias("humidity_diff"))
    if rms is None:
        vib = None
    else:
        vib = vibration_by_minute(rms)
    if vib is None:
        for c in ANOMALY_VIBRATION:
            m = m.withColumn(c, F.lit(None).cast("double"))
        m = m.withColumn("_has_vib", F.lit(False))
    else:
        rooms_with = vib.select("room_id").distinct().withColumn("_has_vib", F.lit(True))
        m = m.join(vib, ["room_id", "ts"], "left").join(rooms_with, "room_id", "left")
        m = m.withColumn("_has_vib", F.coalesce("_has_vib", F.lit(False)))
        m = m.withColumn("vibration_diff", F.col("vibration_mean") - F.lag("vibration_mean").over(w))
    keep = None
    for c in ANOMALY_BASE:
        cond = F.col(c).isNotNull()
        keep = cond if keep is None else keep & cond
    vib_ok = None
    for c in ANOMALY_VIBRATION:
        cond = F.col(c).isNotNull()
        vib_ok = cond if vib_ok is None else vib_ok & cond
    m = m.where(keep & (~F.col("_has_vib") | vib_ok))
    return m.select("room_id", "ts", *ANOMALY_BASE[:4], *ANOMALY_BASE[4:], *ANOMALY_VIBRATION)


# Columns that are labels, label bookkeeping or predictions, never model inputs; nor is the bucket width, which is the
# same in all rows of a room and so tells the room's model nothing.
NON_FEATURE_COLUMNS = {
    "room_id", "bucket_minutes", "label_low", "label_mid", "label_high", "label_weight", "has_pseudo_label",
    "sensor_stable", "confidence_rank", "interval_width", "source_priority", "residual", "residual_pred",
    "pred", "pred_rounded", "band_pos", "target", "weight",
}


def candidate_features(df: DataFrame) -> list[str]:
    """Numeric and boolean columns that may feed a model."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint", "boolean")
    return [f.name for f in df.schema.fields
            if f.dataType.simpleString() in numeric and f.name not in NON_FEATURE_COLUMNS]


def select_features(training_frame: DataFrame, candidates: list[str]) -> DataFrame:
    """Per room and candidate: non-null count over labelled rows and whether it is usable.

    Only labelled rows are exploded to (room, index, value) rows and counted in
    one narrow aggregate, so the plan stays small however many candidates there
    are; every room gets a row per candidate.
    """
    lab = F.col("has_pseudo_label") == F.lit(True)
    names = F.array(*[F.lit(c) for c in candidates])
    values = F.array(*[F.col(c).cast("double") for c in candidates])
    counts = training_frame.where(lab).select("room_id", F.posexplode(values).alias("_i", "_x")).groupBy(
        "room_id", "_i").agg(F.count("_x").alias("_n"))
    grid = training_frame.select("room_id").distinct().select("room_id", F.posexplode(names).alias("_i", "feature"))
    g = grid.join(counts, ["room_id", "_i"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    return g.select("room_id", "feature", (F.col("_n") > 0).alias("usable"), F.col("_n").cast("bigint").alias("non_null"))


def long_features(training_frame: DataFrame, candidates: list[str]) -> DataFrame:
    """(room, ts, feature, value, has_pseudo_label) rows of the frame."""
    f = training_frame.select("room_id", "ts", "has_pseudo_label", *[F.col(c).cast("double") for c in candidates])
    return f.unpivot(["room_id", "ts", "has_pseudo_label"], candidates, "feature", "value")


def median_impute(long: DataFrame, usable: DataFrame) -> DataFrame:
    """Fill each usable feature's nulls with the room's exact median over labelled rows."""
    # one row per room and feature: sent to the values, which are far more
    u = F.broadcast(usable.where(F.col("usable")).select("room_id", "feature"))
    lf = long.join(u, ["room_id", "feature"])
    med = exact_quantiles(lf.where(F.col("has_pseudo_label")), ["room_id", "feature"], "value", [0.5]).select(
        "room_id", "feature", F.col("quantiles")[0].alias("_med"))
    j = lf.join(F.broadcast(med), ["room_id", "feature"], "left")
    return j.select("room_id", "ts", "feature", "has_pseudo_label",
                    F.coalesce(F.col("value"), F.col("_med")).alias("filled_value"),
                    (F.col("value").isNull() & F.col("_med").isNotNull()).alias("imputed"))


def standardize(filled: DataFrame) -> DataFrame:
    """z = (x - training mean) / training population std (1 when the std is 0)."""
    stats = filled.where(F.col("has_pseudo_label")).groupBy("room_id", "feature").agg(
        F.avg("filled_value").alias("_mu"), F.stddev_pop("filled_value").alias("_sd"))
    j = filled.join(F.broadcast(stats), ["room_id", "feature"], "left")
    sd = F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(1.0)).otherwise(F.col("_sd"))
    return j.select("room_id", "ts", "feature", "has_pseudo_label", ((F.col("filled_value") - F.col("_mu")) / sd)
                    .alias("z"))


def mean_of(*cols: str) -> F.Column:
    return mean_non_null(*[F.col(c) for c in cols])
