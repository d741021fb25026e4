from pyspark.sql import functions as F

from roomflow.llm import shards
from tests.llm import rows


def test_every_record_once_in_gapless_random_order(spark, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_BYTES", 2000)
    texts = [rows.sentence(5, k) for k in range(600)] + rows.texts()
    docs = rows.documents(spark, texts)
    out = shards.shuffled_shards(docs, F.octet_length("text"), 4).collect()
    assert sorted(r.record.doc_id for r in out) == list(range(len(texts)))
    assert all(r.record.text == texts[r.record.doc_id] and r.record.spans is None for r in out)
    for shard in range(4):
        own = sorted((r for r in out if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own))) and len(own) > 100
        ids = [r.record.doc_id for r in own]
        rising = sum(a < b for a, b in zip(ids, ids[1:]))
        assert 0.3 < rising / len(ids) < 0.7


def test_one_more_shard_takes_records_only_into_itself(spark):
    ids = spark.range(4000).select("id", shards.shard_of(F.col("id"), 16).alias("old"), shards.shard_of(F.col("id"), 17).alias("new"))
    moved = ids.where("old <> new")
    assert {r.new for r in moved.select("new").distinct().collect()} == {16}
    assert 150 < moved.count() < 330


def test_repeated_and_null_keys_and_no_rows(spark):
    docs = rows.documents(spark).withColumn("doc_id", F.when(F.col("doc_id") > 4, F.lit(9)))
    out = shards.shuffled_shards(docs, F.lit(None), 3)
    assert out.count() == docs.count() and out.groupBy("record.doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert shards.shuffled_shards(docs.limit(0), F.lit(1), 3).count() == 0
