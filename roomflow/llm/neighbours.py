"""Finds the nearest vectors through balanced posting lists.

A bounded sample gives cluster centres of equal weight. Every vector goes to the list of its nearest centre, and also
to those of other centres that are nearly as near, so that neighbours across a border share a list. An
in-memory graph of the centres finds a vector's lists. A query is compared with every centre, and scans all lists whose
distance is within a ratio of the nearest one's; the sample tells which ratio finds nearly all neighbours. A task holds
several lists, or a part of a long one, compares them with their queries by matrix products, and passes on
each query's nearest vectors only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from roomflow.llm.centroid_graph import CentroidGraph, balanced_centres, squared_distances
from roomflow.llm.hashed_model import bounded_sample
from roomflow.session import materialize, ship_package

#: Vectors that centres are fitted on, and vectors to a list before the sample's bound makes lists longer.
SAMPLE_ROWS = 50_000
LIST_SIZE = 400
#: A vector joins at most so many lists, and only those nearer than this many times its nearest centre.
COPIES = 4
BORDER = 1.15
#: Share of the sample's true neighbours that must lie in lists within reach, and sampled queries that measure it.
RECALL = 0.995
MEASURED_QUERIES = 500
#: A query scans lists that hold at least so many times k vectors, also where these lie beyond its reach.
LEAST_TIMES_K = 50
#: Vector components that a task holds, and distances that it computes at once.
HELD_VALUES = 6_000_000
HELD_DISTANCES = 2_000_000


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, all components finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_graph(vectors: DataFrame, k: int, id: str = "id", vector: str = "vector") -> tuple[CentroidGraph, float]:
    """Centres of a sample of at most about SAMPLE_ROWS vectors, so their number is bounded too, and a query's reach."""
    n = vectors.count()
    sample = bounded_sample(vectors, id, SAMPLE_ROWS).select(vector).toPandas()[vector]
    rows = np.stack(sample.to_numpy()).astype(np.float64) if len(sample) else np.zeros((0, 1))
    graph = CentroidGraph(balanced_centres(rows, max(16, LIST_SIZE * len(rows) // max(n, 1))))
    return graph, measured_reach(graph, rows, k)


def measured_reach(graph: CentroidGraph, rows: np.ndarray, k: int) -> float:
    """The distance ratio within which sampled queries find RECALL of their k nearest sampled vectors.

    A larger table holds nearer neighbours, which share lists more often, so its recall is no lower.
    """
    if len(rows) < 2:
        return 1.0
    asked = np.unique(np.linspace(0, len(rows) - 1, min(len(rows), MEASURED_QUERIES)).astype(np.int64))
    needed = []
    for part in np.array_split(asked, max(1, len(asked) * len(rows) // HELD_DISTANCES)):
        gaps = squared_distances(rows[part], rows)
        gaps[np.arange(len(part)), part] = np.inf
        near = np.argpartition(gaps, min(k, len(rows) - 1) - 1, axis=1)[:, : min(k, len(rows) - 1)]
        lists, own = graph.nearest(rows[near.ravel()], COPIES)
        to_centres = np.repeat(squared_distances(rows[part], graph.centres), near.shape[1], axis=0)
        to_lists = np.where(own <= BORDER**2 * own[:, :1], np.take_along_axis(to_centres, lists, 1), np.inf)
        needed.append(np.sqrt(to_lists.min(1) / np.maximum(to_centres.min(1), 1e-300)))
    return float(np.quantile(np.concatenate(needed), RECALL, method="higher"))


def in_lists(vectors: DataFrame, graph: CentroidGraph) -> DataFrame:
    """Each row once for every list that holds it, with the list's number as `list`: the nearest and others nearly as near."""

    def nearest(graph: CentroidGraph, rows: np.ndarray) -> tuple[np.ndarray, dict]:
        lists, gaps = graph.nearest(rows, COPIES)
        row, place = np.nonzero(gaps <= BORDER**2 * gaps[:, :1])
        return row, {"list": pa.array(lists[row, place])}

    return _dealt(vectors, graph, nearest, "list long", 10_000)


def shared_out(sizes: np.ndarray, held: int) -> tuple[np.ndarray, np.ndarray]:
    """The first task of each list and the number of its tasks, so that a task has about `held` rows at most.

    Lists that are neighbours share a task; a longer list has several tasks of its own.
    """
    first, parts = np.zeros(len(sizes), np.int64), 1 + sizes // held
    task, filled = 0, 0
    for n, size in enumerate(sizes):
        if filled and filled + size > held:
            task, filled = task + 1, 0
        first[n], filled = task, filled + size
        if parts[n] > 1:
            task, filled = task + int(parts[n]), 0
    return first, parts


def in_reach(queries: DataFrame, graph: CentroidGraph, reach: float, sizes: np.ndarray, least: int, tasks: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each query once for every task that it asks, with the task's number and the `lists` that it scans there.

    These are all lists within reach, and the next ones until the lists before hold `least` vectors.
    """

    def reached(sent: tuple, rows: np.ndarray) -> tuple[np.ndarray, dict]:
        centres, held, first, parts = sent
        gaps = squared_distances(rows, centres)
        lists = np.argsort(gaps, axis=1, kind="stable")
        gaps = np.take_along_axis(gaps, lists, 1)
        row, place = np.nonzero((gaps <= reach**2 * gaps[:, :1] * (1 + 1e-9)) | (np.cumsum(held[lists], axis=1) - held[lists] < least))
        chosen = lists[row, place]
        n = parts[chosen]
        task = np.repeat(first[chosen], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        row, chosen = np.repeat(row, n), np.repeat(chosen, n)
        order = np.lexsort((task, row))
        row, chosen, task = row[order], chosen[order], task[order]
        new = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(task) != 0))[: len(row)])
        return row[new], {"task": pa.array(task[new]), "lists": pa.ListArray.from_arrays(pa.array(np.append(new, len(row)), pa.int32()), pa.array(chosen))}

    return _dealt(queries, (graph.centres, sizes, *tasks), reached, "task long, lists array<long>", max(1, HELD_DISTANCES // max(len(graph.centres), 1)))


def _dealt(vectors: DataFrame, model: object, choose: Callable, added: str, rows: int) -> DataFrame:
    """The table with a row for each choice that `choose` makes for the model and a slice of at most `rows` vectors."""
    ship_package(vectors.sparkSession)
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, rows) for k in range(0, whole.num_rows, rows)):
                row, columns = choose(sent.value, _matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), *columns.values()], names=[*batch.schema.names, *columns])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(deal, f"{fields}, {added}")


def scan(k: int):
    """Compares the queries of a task with the vectors of its lists: each query's k nearest, ties to the smaller id.

    Matrix products find the nearest ones and all that could be as near; these are then measured exactly.
    """

    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return result(*(np.zeros(0, np.int64),) * 3)
        queries, vectors = (t.combine_chunks().to_batches()[0] for t in (queries, vectors.sort_by([("list", "ascending"), ("id", "ascending")])))
        asked, rows = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
        query_ids, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
        lists = vectors.column("list").to_numpy()
        wanted = queries.column("lists").flatten().to_numpy()
        asking = np.repeat(np.arange(len(asked)), queries.column("lists").value_lengths().to_numpy())
        unsure = 1e-12 * ((asked * asked).sum(1).max() + (rows * rows).sum(1).max())
        found = []
        for n in np.unique(lists):
            low, high = np.searchsorted(lists, [n, n + 1])
            own = asking[wanted == n]
            for part in np.array_split(own, 1 + len(own) * int(high - low) // HELD_DISTANCES):
                gaps = squared_distances(asked[part], rows[low:high])
                if high - low > k + 1:
                    query, row = np.nonzero(gaps <= np.partition(gaps, k, axis=1)[:, k : k + 1] + unsure)
                else:
                    query, row = np.nonzero(gaps >= 0)
                found.append((part[query], low + row))
        query, row = map(np.concatenate, zip(*found))
        other = query_ids[query] != ids[row]
        query, row = query[other], row[other]
        distance = np.zeros(len(query))
        for at in range(0, len(query), 50_000):
            gap = asked[query[at : at + 50_000]] - rows[row[at : at + 50_000]]
            distance[at : at + 50_000] = np.sqrt((gap * gap).sum(axis=1))
        order = np.lexsort((ids[row], distance, query))
        query, near, distance = query[order], ids[row][order], distance[order]
        new = np.append(True, (np.diff(query) != 0) | (np.diff(near) != 0))[: len(query)]  # a vector can be in several lists
        query, near, distance = query[new], near[new], distance[new]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return result(query_ids[query[best]], near[best], distance[best])

    def result(query: np.ndarray, near: np.ndarray, distance: np.ndarray) -> pa.Table:
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(near, pa.int64()), "distance": pa.array(distance, pa.float64())})

    return nearest


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row its k nearest other rows: `query_id`, `rank` from 1, the neighbour's id, and `score`.

    The score is the Euclidean distance in double precision; equal distances go to the smaller id. Vectors that are
    null, zero or have null or non-finite components take no part, neither do those whose length differs from the
    most frequent one, nor rows without an id. Of rows with equal ids one takes part. Other columns are ignored; an
    empty table gives no rows.
    """
    spark = table.sparkSession
    rows = table.where(F.col(id).isNotNull() & usable(F.col(vector))).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths.width if widths else 1
    rows = materialize(rows.where(F.size("vector") == width).dropDuplicates(["id"]))
    # Of equal vectors only those with the k + 1 smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id"))
    candidates = materialize(rows.select("id", "vector", copy.alias("copy")).where(F.col("copy") <= k + 1).drop("copy"))
    graph, reach = fit_graph(candidates, k)
    ship_package(spark)
    if not len(graph.centres):
        return spark.createDataFrame([], f"query_id long, rank int, `{id}` long, score double")
    index = materialize(in_lists(candidates, graph))
    sizes = np.zeros(len(graph.centres), np.int64)
    for row in index.groupBy("list").count().collect():  # one row for each centre at most
        sizes[row[0]] = row[1]
    spread = -(-int(sizes.sum()) // int(spark.conf.get("spark.sql.shuffle.partitions")))
    first, parts = shared_out(sizes, max(1, min(HELD_VALUES // width, max(spread, LIST_SIZE))))
    lists = F.broadcast(spark.createDataFrame(list(zip(range(len(sizes)), first.tolist(), parts.tolist())), "list long, first long, parts long"))
    held = index.join(lists, "list").withColumn("task", F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).drop("first", "parts")
    asked = in_reach(rows.where("asks").select("id", "vector"), graph, reach, sizes, LEAST_TIMES_K * k, (first, parts))
    found = asked.groupBy("task").cogroup(held.groupBy("task")).applyInArrow(scan(k), "query_id long, id long, distance double")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return (found.groupBy("query_id", "id").agg(F.min("distance").alias("distance")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), F.col("distance").alias("score")))
