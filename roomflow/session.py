"""Spark session settings for the jobs."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "roomflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass the cluster's master and size shuffle partitions to the
    data; adaptive execution coalesces small partitions and splits skewed ones.
    """
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    Where the setting is unset, a local run gets a fresh local folder, and a
    run on a cluster fails: its executors need storage that they share.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="roomflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{os.getpid()}-{next(_counter)}"


def written(df, path: str):
    """Write a table to a new path, as Parquet, and continue from the written copy."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _count():
    i = 0
    while True:
        i += 1
        yield i


_counter = _count()


_written: dict = {}


def reuse(spark: SparkSession, key: tuple, build):
    """The written copy of an intermediate table, built and checkpointed once per session and state of its inputs.

    Jobs that read the same intermediate several times (sensor frames,
    labels, predictions) share one checkpointed copy instead of replanning
    and recomputing it for every reader. Folders named in `key` count with
    the files they hold, so new data gives a new copy.
    """
    tables = _written.setdefault(id(spark), {})
    key = (*key, *(files_in(spark, part) for part in key if isinstance(part, str) and "/" in part))
    if key not in tables:
        tables[key] = materialize(build())
    return tables[key]


def files_in(spark: SparkSession, folder: str) -> tuple:
    """Name, size and time of change of every file below a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ()
    listed, found = fs.listFiles(path, True), []
    while listed.hasNext():
        f = listed.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


def forget_written(spark: SparkSession) -> None:
    """Drop this session's shared intermediates, so the next job rebuilds them."""
    _written.pop(id(spark), None)


def materialize(df):
    """Write `df` to the shared checkpoint folder and continue from the written copy.

    Used for intermediate tables that several later stages read (sensor
    frames, labels, predictions): it cuts the lineage, so a lost executor
    recomputes from the checkpoint and the later plans stay small.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_shipped: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as `--py-files` would.

    Jobs that run Python on executors (grouped fits and scoring) call this;
    it zips the package once per session and adds it with `addPyFile`. Where
    the package is installed on every node this is harmless.
    """
    key = id(spark)
    if key in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="roomflow-pkg-")
    target = os.path.join(folder, "roomflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("roomflow", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    _shipped.add(key)
