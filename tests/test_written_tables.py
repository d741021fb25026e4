from roomflow.plans import anchors, sensing
from roomflow.sources.tables import read_table


def test_ingest_writes_readings_and_sets_bad_times_aside(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    clean, raw = sensing.ingest_point_history(spark, small_dir, out), read_table(spark, small_dir, "point_history")
    assert spark.read.parquet(f"{out}/readings").where("reading_date = date(ts)").count() == clean.count() > 0
    bad = raw.where("date_time IS NULL").count()
    assert spark.read.parquet(f"{out}/quarantine").count() == bad > 0
    counts = spark.read.parquet(f"{out}/quarantine_counts").groupBy().sum("rows_read", "rows_quarantined").first()
    assert tuple(counts) == (raw.count(), bad)


def test_rooms_without_a_valid_head_count_are_reported(spark, tmp_path):
    tables, report = str(tmp_path / "tables"), str(tmp_path / "report")
    rows = [(1, "2026-01-05 10:00:00", 5.0), (2, None, 5.0), (2, "2026-01-05 10:00:00", None)]
    extra = ["door_closed_minutes", "window_before_min", "window_after_min", "occ_low", "occ_high"]
    frame = spark.createDataFrame(rows, "room_id bigint, anchor_time string, count double")
    frame.selectExpr("room_id", "cast(anchor_time AS timestamp_ntz) AS anchor_time", "count", *(f"cast(NULL AS double) AS {c}" for c in extra),
                     "cast(NULL AS string) AS confidence", "cast(NULL AS string) AS reason").write.parquet(f"{tables}/head_counts.parquet")
    assert [r.room_id for r in anchors.normalize_anchors(spark, tables, report).collect()] == [1]
    assert sorted(tuple(r) for r in spark.read.parquet(report).collect()) == [(1, 1, 1, "ok"), (2, 2, 0, "no_valid_anchors")]


def test_pseudo_labels_write_their_three_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "labels")
    labelled = anchors.pseudo_labels(spark, small_dir, out).where("has_pseudo_label")
    candidates = spark.read.parquet(f"{out}/candidates").select("room_id", "ts").distinct()
    assert labelled.count() == candidates.count() > 0
    assert spark.read.parquet(f"{out}/anchors").count() == anchors.anchors(spark, small_dir).count()
