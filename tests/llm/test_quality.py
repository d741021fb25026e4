import os

import numpy as np
from pyspark.sql import functions as F

from roomflow.llm import quality
from tests.llm import rows


def test_grades_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    ratings = labels.select("doc_id", quality.grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    model = quality.train(docs, ratings.where("doc_id % 4 <> 0"))
    graded = quality.grade_documents(docs, model).join(ratings.where("doc_id % 4 = 0"), "doc_id")
    kept = {r.grade: r.kept for r in graded.groupBy("grade").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[2] > 0.98 and kept[1] < 0.25 and kept[0] < 0.25


def test_odd_rows_and_unrated_tables(spark):
    docs = rows.documents(spark)
    ratings = spark.createDataFrame([(0, 2), (1, 2), (13, 1), (14, 0), (5, None), (99, 1), (0, 2)], "doc_id long, grade int")
    model = quality.train(docs, ratings)
    assert np.all(np.diff(model.thresholds) >= 0)
    assert quality.grade_documents(docs, model).where("top_grade_chance between 0 and 1").count() == docs.count()
    assert quality.keep_good(docs, model, keep_from=0.0).schema == docs.schema
    assert quality.keep_good(docs.limit(0), model).count() == 0
    even = quality.train(docs, ratings.limit(0))
    assert {(r.top_grade_chance, r.keep) for r in quality.grade_documents(docs, even).collect()} == {(0.5, True)}
    assert quality.keep_good(docs, even).count() == docs.count()
