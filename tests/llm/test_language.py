import os

from pyspark.sql import functions as F

from roomflow.llm import language
from tests.llm import rows


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = language.train(docs.where(~held_out))
    guessed = language.predict(docs.where(held_out), model).join(docs, "doc_id")
    right, n = guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97
    assert guessed.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts(spark):
    docs = rows.documents(spark, ["the house", "das Haus", None, "", "12 !?", "漢字", "é"])
    model = language.train(docs.withColumn("lang", F.when(F.col("doc_id") == 0, "en").when(F.col("doc_id") == 1, "de")))
    got = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert [got[k].lang_pred for k in range(5)] == ["en", "de", "und", "und", "und"]
    assert got[5].lang_pred != "und" and got[6].lang_pred != "und"
    unknown = language.predict(docs, language.train(docs)).collect()
    assert {r.lang_pred for r in unknown} == {"und"} and language.predict(docs.limit(0), model).count() == 0
