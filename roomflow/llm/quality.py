"""Grades documents with an ordinal cumulative-link regression over hashed text.

One weight vector is shared by all grades, and ordered thresholds cut its score into grades: the chance that a text
has grade k or more is the logistic function of (score - threshold k). The model is fitted on a bounded sample of
rated documents; every document is then graded where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from roomflow.llm.hashed_model import bounded_sample
from roomflow.llm.text_arrays import mix, runs, span_hashes, text_slices
from roomflow.session import ship_package

BUCKETS = 1 << 18
#: Rated documents that the model is fitted on.
SAMPLE_ROWS = 20_000
#: A document is kept if the chance of the top grade is at least this.
KEEP_FROM = 0.6
STEPS = 150
PENALTY = 2e-4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: 0 white space, 1 letters and other characters beyond ASCII, 2 digits, 3 signs.
_KIND = np.full(256, 3, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1
_KIND[48:58] = 2
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True


def features(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each text: bucket numbers, values, and where each text's features begin and end.

    A text has a feature for each distinct lower-cased word and run of signs, and one each for its share of distinct
    words, capitals and signs, in tenths.
    """
    lower, kind = _LOWER[data], _KIND[data]
    letters, signs = runs(kind == 1, offsets), runs(kind == 3, offsets)
    texts, keys = [], []
    totals = []
    for salt, (starts, ends) in enumerate((letters, signs)):
        text = np.searchsorted(offsets, starts, "right") - 1
        texts.append(text)
        keys.append(mix(span_hashes(lower, starts, ends) + np.uint64(salt)))
        totals.append(np.bincount(text, minlength=len(offsets) - 1))
    text, key = np.concatenate(texts), np.concatenate(keys) % np.uint64(buckets)
    pairs, counts = np.unique(text.astype(np.uint64) * np.uint64(buckets) + key, return_counts=True)
    text, key = (pairs // np.uint64(buckets)).astype(np.int64), pairs % np.uint64(buckets)
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    whole = np.maximum(totals[0] + totals[1], 1)
    capitals = np.add.reduceat(np.append(_UPPER[data], False).astype(np.int64), offsets[:-1]) * (np.diff(offsets) > 0)
    shares = [np.bincount(text, minlength=n) / whole, capitals / size, totals[1] / whole]
    tenths = [mix(np.minimum(10 * s, 9).astype(np.uint64) + np.uint64(100 * (k + 1))) % np.uint64(buckets) for k, s in enumerate(shares)]
    text = np.concatenate([text, *[np.arange(n)] * 3])
    key = np.concatenate([key, *tenths]).astype(np.int64)
    value = np.concatenate([1 + np.log(counts), np.full(3 * n, 3.0)])
    order = np.argsort(text, kind="stable")
    return key[order], value[order], np.searchsorted(text[order], np.arange(n + 1))


@dataclass
class GradeModel:
    """Shared weights and rising thresholds; grades run from 0 to the number of thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, key: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text, the chance of each grade from 1 up or a better one."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[key] * value)])
        return 1 / (1 + np.exp(-np.clip(np.diff(total[bounds])[:, None] - self.thresholds, -30, 30)))


def fit_grades(key: np.ndarray, value: np.ndarray, bounds: np.ndarray, grade: np.ndarray, buckets: int = BUCKETS) -> GradeModel:
    """Maximum likelihood with a squared penalty on the weights, by Adam steps over all given texts."""
    top = int(grade.max()) if len(grade) else 1
    row = np.repeat(np.arange(len(grade)), np.diff(bounds))
    share = np.array([np.clip((grade >= k).mean(), 0.01, 0.99) if len(grade) else 0.5 for k in range(1, top + 1)])
    weights, thresholds = np.zeros(buckets), -np.log(share / (1 - share))
    slow, fast = np.zeros(buckets + top), np.zeros(buckets + top)
    n = max(len(grade), 1)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, weights[key] * value, minlength=len(grade))
        at_least = np.column_stack([np.ones(len(grade)), 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30))), np.zeros(len(grade))])
        upper, lower = (np.take_along_axis(at_least, grade[:, None] + k, 1)[:, 0] for k in (0, 1))
        # The derivative of log(upper - lower) by the score is 1 - upper - lower.
        slope = (1 - upper - lower) / n
        by_weight = PENALTY * weights - np.bincount(key, slope[row] * value, minlength=buckets)
        chance = np.maximum(upper - lower, 1e-9)
        by_threshold = np.array([
            (np.where(grade == k, upper * (1 - upper), 0) - np.where(grade == k - 1, lower * (1 - lower), 0)) @ (1 / chance) / n
            for k in range(1, top + 1)])
        change = np.concatenate([by_weight, by_threshold])
        slow, fast = 0.9 * slow + 0.1 * change, 0.99 * fast + 0.01 * change**2
        move = 0.05 * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)
        weights = weights - move[:buckets]
        thresholds = np.maximum.accumulate(thresholds - move[buckets:])
    return GradeModel(weights.astype(np.float32), thresholds)


def train(documents: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text", grade: str = "grade",
          sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit the grades 0, 1, ... of `ratings` on the texts of the documents they name.

    At most about `sample_rows` rated documents take part, chosen by a hash of their ids; one task fits the model.
    Ratings without a grade or a document are left out, repeated ones count each time, and null texts count as empty.
    Without any rating every document gets an even chance.
    """
    ship_package(documents.sparkSession)
    rated = ratings.where(F.col(grade) >= 0).select(F.col(doc_id).alias("id"), F.col(grade).cast("int").alias("grade"))
    chosen = F.broadcast(bounded_sample(rated, "id", sample_rows))  # bounded by sample_rows
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id").select("text", "grade")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                key, value, bounds = features(data, offsets)
                parts = [[x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])] for x in (key.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([batch.column("grade").slice(first, end - first), *(pa.array(p, pa.binary()) for p in parts)],
                                                 names=["grade", "key", "value"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades, keys, values = [], [], []
        for batch in batches:
            grades += batch.column("grade").to_pylist()
            keys += [np.frombuffer(x.as_py(), np.int32) for x in batch.column("key")]
            values += [np.frombuffer(x.as_py(), np.float32) for x in batch.column("value")]
        bounds = np.cumsum([0] + [len(x) for x in keys])
        model = fit_grades(np.concatenate([np.zeros(0, np.int32), *keys]), np.concatenate([np.zeros(0, np.float32), *values]), bounds, np.array(grades, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.thresholds.tobytes()])], names=["weights", "thresholds"])

    fitted = rows.mapInArrow(describe, "grade int, key binary, value binary").repartition(1).mapInArrow(fit, "weights binary, thresholds binary").first()
    if fitted is None:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(1))
    return GradeModel(np.frombuffer(fitted.weights, np.float32), np.frombuffer(fitted.thresholds))


def _bar(model: GradeModel, keep_from: float) -> float:
    """The chance that a document needs: none where the model has learnt nothing."""
    return keep_from if model.weights.any() else 0.0


def _chances(model: GradeModel, column: pa.Array) -> np.ndarray:
    """For every text of a column, the chance of each grade from 1 up or a better one."""
    found = [model.tails(*features(data, offsets)) for _, _, data, offsets in text_slices(column)]
    return np.concatenate([np.zeros((0, len(model.thresholds))), *found])


def grade_documents(documents: DataFrame, model: GradeModel, doc_id: str = "doc_id", text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: its id, `expected_grade`, `top_grade_chance` and `keep`, true if that chance reaches keep_from.

    Null texts count as empty; repeated rows are graded each time; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    keep_from = _bar(model, keep_from)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = _chances(sent.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= keep_from)],
                                             names=["id", "expected_grade", "top_grade_chance", "keep"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(grade, f"id {kind}, expected_grade double, top_grade_chance double, keep boolean").withColumnRenamed("id", doc_id)


def keep_good(documents: DataFrame, model: GradeModel, text: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose chance of the top grade reaches keep_from, all columns as they were.

    Null texts are judged as empty ones and repeated rows alike. A model without ratings keeps every document.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    column, keep_from = documents.columns.index(text), _bar(model, keep_from)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_chances(sent.value, batch.column(column))[:, -1] >= keep_from))

    return documents.mapInArrow(keep, documents.schema)


def grade_of(quality: Column, toxic: Column) -> Column:
    """Grades from two flags: 0 toxic, 1 of low quality, 2 good; null where neither flag is known."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)
