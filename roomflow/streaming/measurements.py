"""Streaming upsert of device export files into the measurement store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators.store import MeasurementStore


def stream_measurement_upsert(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                              schema, files_per_batch: int = 1, available_now: bool = True):
    """Apply arriving export files to the store, one micro-batch at a time.

    Each batch skips the files that the store has applied, merges the rows of
    the others by key (last write wins on source_file, file_row), and writes a
    new store version together with the list of applied files. An export may
    be split over several files. The checkpoint lets a restarted query resume
    after the last finished batch; a batch replayed after a crash finds its
    files in the list, or, if the crash came before its version was complete,
    is merged as if it were new.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir).select("*", "_metadata.file_path"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        store = MeasurementStore(spark, store_root)
        rows = batch.join(store.applied_files().withColumnRenamed("file", "file_path"), "file_path", "left_anti")
        if not rows.isEmpty():
            # a file is often a single split, and parsing it takes longer than dealing its rows to all cores
            slots = spark.sparkContext.defaultParallelism
            store.load(rows.drop("file_path").repartition(slots), files=rows.select(rows.file_path.alias("file")).distinct())

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def final_measurements(spark: SparkSession, store_root: str) -> DataFrame:
    return MeasurementStore(spark, store_root).measurements()
