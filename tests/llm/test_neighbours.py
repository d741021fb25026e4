import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roomflow.llm import neighbours


def by_hand(ids, vectors, query, k):
    gap = vectors - vectors[list(ids).index(query)]
    distance = np.sqrt((gap * gap).sum(axis=1))
    order = [j for j in np.lexsort((ids, distance)) if ids[j] != query][:k]
    return [(int(ids[j]), float(distance[j])) for j in order]


def searched(table, asks, k=10):
    out = {}
    for r in neighbours.nearest_neighbours(table, asks, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_recall_against_brute_force(spark, data_root, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 50)
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = table.where(neighbours.usable(F.col("embedding"))).orderBy("vec_id").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    got = searched(table, F.col("vec_id") % 10 == 0)
    assert set(got) == {i for i in ids if i % 10 == 0}
    right = [len({v for v, _ in by_hand(ids, vectors, q, 10)} & {v for v, _ in got[q]}) for q in got]
    assert np.mean(right) / 10 > 0.9
    assert all(np.isclose(s, np.linalg.norm(vectors[list(ids).index(q)] - vectors[list(ids).index(v)])) for q in list(got)[:5] for v, s in got[q])


def recall(table, asks):
    """The share of the ten nearest that a search finds, by comparison with all vectors."""
    rows = table.orderBy("vec_id").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    got = searched(table, asks)
    return np.mean([len({v for v, _ in by_hand(ids, vectors, q, 10)} & {v for v, _ in got[q]}) for q in got]) / 10


def test_every_list_in_reach_is_scanned(spark, data_root, monkeypatch):
    """Vectors that point everywhere alike have neighbours in more lists than a few dozen."""
    monkeypatch.setattr(neighbours, "LIST_SIZE", 16)
    monkeypatch.setattr(neighbours, "LEAST_TIMES_K", 1)
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet")).where(neighbours.usable(F.col("embedding")))
    assert recall(table, F.col("vec_id") % 20 == 0) > 0.99


def test_recall_where_few_lists_are_scanned(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 40)
    monkeypatch.setattr(neighbours, "LEAST_TIMES_K", 1)
    vectors = np.random.default_rng(3).normal(size=(20_000, 4))
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    graph, reach = neighbours.fit_graph(table, 10, "vec_id", "embedding")
    asked = table.where("vec_id % 400 = 0").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    sizes = np.full(len(graph.centres), 40)
    found = neighbours.in_reach(asked, graph, reach, sizes, 10, neighbours.shared_out(sizes, 100))
    scanned = found.agg(F.sum(F.size("lists"))).first()[0] / asked.count()
    assert scanned < 0.05 * len(graph.centres)
    assert recall(table, F.col("vec_id") % 400 == 0) > 0.9


def test_recall_on_many_vectors_that_point_everywhere(spark):
    vectors = np.random.default_rng(8).normal(size=(50_000, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(50_000), "embedding": list(vectors)})).repartition(8)
    assert recall(table, F.col("vec_id") % 500 == 0) > 0.95


def test_lists_are_shared_out_whole_or_in_parts():
    first, parts = neighbours.shared_out(np.array([4, 5, 30, 3, 3, 9]), 10)
    assert (first.tolist(), parts.tolist()) == ([0, 0, 1, 5, 5, 6], [1, 1, 4, 1, 1, 1])


def test_many_equal_vectors(spark):
    rows = [(k, [1.0, 2.0]) for k in range(500)] + [(500 + k, [1.0, 3.0 + k]) for k in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = searched(table, F.col("vec_id").isin(0, 3, 499, 500))
    assert [v for v, _ in got[0]] == list(range(1, 11)) and [v for v, _ in got[3]] == [0, 1, 2, *range(4, 11)]
    assert got[499] == [(k, 0.0) for k in range(10)] and got[500] == [(k, 1.0) for k in range(10)]


def test_odd_vectors_ties_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "HELD_VALUES", 14)
    good = [(k, [1.0, float(k % 3)]) for k in range(30)]
    odd = [(40, None), (41, [0.0, 0.0]), (42, [1.0, None]), (43, [float("nan"), 1.0]), (44, [float("inf"), 1.0]), (45, []), (46, [1.0]), (None, [1.0, 1.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>").withColumn("list", F.lit("kept"))
    ids, vectors = np.arange(30), np.array([v for _, v in good])
    got = searched(table, F.col("vec_id") % 5 == 0)
    assert got == {q: by_hand(ids, vectors, q, 10) for q in range(0, 30, 5)}
    few = searched(table.where("vec_id < 4"), F.lit(True))
    assert {q: len(n) for q, n in few.items()} == {k: 3 for k in range(4)}
    assert searched(table.limit(0), F.lit(True)) == {} and searched(table.where("vec_id = 40"), F.lit(True)) == {}
