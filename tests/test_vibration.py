import pandas as pd
import pytest

from roomflow.plans import vibration
from tests.oracle import assert_same

CASES = [(vibration.waveform_rms, vibration.WAVEFORM_RMS_SQL),
         (vibration.waveform_window_summary, vibration.WAVEFORM_WINDOW_SUMMARY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["waveform_rms", "waveform_window_summary"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_vibration_matches_sql(spark, request, job, sql, which):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_activity_index_has_one_row_per_block(spark, small_dir):
    a = vibration.vibration_activity_index(spark, small_dir).toPandas()
    assert not a.duplicated(["recording_id", "block"]).any()
    assert (a["chunk"] == (a["block"] * 0.5 // 1800)).all()


def test_dead_channel_has_no_activity(spark):
    """One made-up recording whose first channel dies after 5 of 40 blocks: from block 24 its window is empty."""
    from roomflow.operators import vibration as ops

    samples = spark.range(40 * 5000).selectExpr(
        "1L AS recording_id", "id AS sample_idx", "IF(id < 25000, 1.0 + (id div 5000) % 2, null) AS c8_1_v",
        "1.0 + (id div 5000) % 3 AS c13_1_v", "0.0D AS c8_7_v", "0.0D AS c13_7_v")
    alive = samples.withColumn("c8_1_v", samples.c8_7_v)
    recordings = spark.createDataFrame([(1, 2, "vib_1-14-2026_745am-746am.csv", 10000)], "recording_id long, room_id long, file_name string, sample_rate_hz int")
    got, other = ({r.block: r.activity_index for r in ops.vibration_activity_index(s, recordings).collect()} for s in (samples, alive))
    # the flat channels count as 0; without the dead one, three channels share what four shared before
    assert all(abs(got[b] - other[b] * 4 / 3) < 1e-9 for b in range(24, 40))


def test_chunks_meet_the_classes_of_their_room(spark, small_dir):
    """Every pair of chunk and class compared one by one."""
    from roomflow.plans.schedule import class_windows

    blocks = vibration.activity_blocks(spark, small_dir).toPandas()
    classes = class_windows(spark, small_dir).toPandas()
    half = pd.Timedelta(milliseconds=500)
    want = set()
    for (recording, chunk), rows in blocks.groupby(["recording_id", "chunk"]):
        start, end = rows["block_start"].min(), rows["block_start"].max() + half
        met = [c for c in classes[classes["room_id"] == rows["room_id"].iloc[0]].itertuples() if c.class_start < end and c.class_end > start]
        want |= {(recording, chunk, start, end, c.line_id, max(start, c.class_start), min(end, c.class_end)) for c in met} or {(recording, chunk, start, end, None, None, None)}
    rows = vibration.chunk_class_overlap(spark, small_dir).collect()
    assert {(r.recording_id, r.chunk, r.chunk_start, r.chunk_end, r.line_id, r.overlap_start, r.overlap_end) for r in rows} == want
    assert len(rows) == len(want) > 0
