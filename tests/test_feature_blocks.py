from datetime import datetime, timedelta

from roomflow.operators import features


def test_behaviour_features_do_not_depend_on_blocks(spark, monkeypatch):
    """A made-up room of 400 minutes, computed in one block and in blocks that are hardly longer than the longest window."""
    rows = [(1, datetime(2026, 1, 5) + timedelta(minutes=k), 400.0 + k * k % 97, 100.0 + k % 13, 70.0 + k % 7, 30.0 + k % 11) for k in range(400)]
    minute = spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, co2_ppm double, flow_cfm double, temp_f double, humidity_pct double")
    found = []
    for size in (1000, 70):
        monkeypatch.setattr(features, "BLOCK_ROWS", size)
        found.append(sorted(features.behavior_feature_bank(minute).collect()))
    assert len(found[0]) == 341 and found[0] == found[1]


def test_filling_features_moves_no_values(spark, capsys):
    """Medians and the list of usable features go to the values, also where Spark wouldn't send small tables by itself."""
    frame = spark.createDataFrame([(1, datetime(2026, 1, 5, k), k < 3, float(k) if k != 1 else None) for k in range(5)],
                                  "room_id long, ts timestamp_ntz, has_pseudo_label boolean, a double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filled = features.median_impute(features.long_features(frame, ["a"]), features.select_features(frame, ["a"]))
        filled.explain()
        values = [r.filled_value for r in filled.orderBy("ts").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    top = capsys.readouterr().out.split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in top and "SortMergeJoin" not in top
    assert values == [0.0, 1.0, 2.0, 3.0, 4.0]
