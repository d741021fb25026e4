"""Guesses the language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roomflow.llm.hashed_model import bounded_sample
from roomflow.llm.text_arrays import text_slices
from roomflow.session import ship_package

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)
#: Documents that the counts are taken from.
SAMPLE_ROWS = 50_000
UNKNOWN = "und"
_STEP = np.uint32(0x9E3779B1)


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points, with A-Z in lower case, and where each text begins and ends among them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points + np.uint32(32) * ((points >= 65) & (points <= 90)), begins[offsets]


def ngrams(points: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the bucket of the n-gram at every place, and where each text's whole n-grams end."""
    for n in LENGTHS:
        h = np.full(max(len(points) - n + 1, 0), n, np.uint32)
        for k in range(n):
            h = (h ^ points[k : k + len(h)]) * _STEP
        yield h >> np.uint32(32 - BUCKETS.bit_length() + 1), np.maximum(bounds[1:] - n + 1, bounds[:-1])


@dataclass
class LanguageModel:
    """Log-probabilities by n-gram length, language and bucket, and the languages' log-shares."""

    languages: list[str]
    grams: np.ndarray
    shares: np.ndarray

    def guess(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Each text's likeliest language and its probability; texts without a letter are of unknown language."""
        n = len(offsets) - 1
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n)
        points, bounds = characters(data, offsets)
        score = np.repeat(self.shares[:, None], n, axis=1)
        for length, (bucket, ends) in enumerate(ngrams(points, bounds)):
            total = np.zeros(len(bucket) + 1)
            for k in range(len(self.languages)):
                np.cumsum(self.grams[length, k][bucket], out=total[1:])
                score[k] += total[np.minimum(ends, len(bucket))] - total[np.minimum(bounds[:-1], len(bucket))]
        best = score.argmax(axis=0)
        chance = 1 / np.exp(np.maximum(score - score.max(axis=0), -700)).sum(axis=0)
        plain = np.concatenate([[0], np.cumsum((points >= 97) & (points <= 122))])
        lettered = plain[bounds[1:]] > plain[bounds[:-1]]
        for t in np.flatnonzero(~lettered):
            lettered[t] = any(chr(c).isalpha() for c in points[bounds[t] : bounds[t + 1]])
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)], np.where(lettered, chance, 0.0)


def train(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Count the n-grams of each language over about `sample_rows` documents, chosen by a hash of `key`.

    Rows without text or language are left out; repeated rows count each time. No rows give a model that knows no
    language. The model's size depends on the number of languages alone.
    """
    ship_package(documents.sparkSession)
    known = documents.where(F.col(language).isNotNull())
    chosen = bounded_sample(known, key, sample_rows).where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("language"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("language").to_numpy(zero_copy_only=False)
            for name in set(names):
                own = batch.filter(pa.array(names == name)).column("text")
                total = totals.setdefault(name, np.zeros((len(LENGTHS) + 1, BUCKETS), np.int64))
                total[-1, 0] += len(own)
                for _, _, data, offsets in text_slices(own):
                    points, bounds = characters(data, offsets)
                    for length, (bucket, ends) in enumerate(ngrams(points, bounds)):
                        inside = np.zeros(len(bucket) + 1, np.int64)
                        np.add.at(inside, np.minimum(bounds[:-1], len(bucket)), 1)
                        np.add.at(inside, np.minimum(ends, len(bucket)), -1)
                        total[length] += np.bincount(bucket[np.cumsum(inside[:-1]) > 0], minlength=BUCKETS)
        for name, total in totals.items():
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(place)), pa.array(place), pa.array(total.ravel()[place])], names=["language", "place", "n"])

    rows = chosen.mapInArrow(count, "language string, place long, n long").groupBy("language", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(rows.language))
    counts = np.zeros((len(languages), (len(LENGTHS) + 1) * BUCKETS))
    counts[np.searchsorted(languages, rows.language) if len(rows) else [], rows.place.astype(int)] = rows.n
    counts = counts.reshape(len(languages), len(LENGTHS) + 1, BUCKETS)
    grams = counts[:, :-1] + 0.5
    shares = counts[:, -1, 0]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=2, keepdims=True)).transpose(1, 0, 2).astype(np.float32), np.log(shares / max(shares.sum(), 1)))


def predict(documents: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `lang_pred` and `score`, the probability of that language.

    Null texts and texts without a letter get "und" and 0. Repeated rows come back each time; other columns are
    ignored.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                names, score = sent.value.guess(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, end - first), pa.array(names), pa.array(score)], names=["id", "lang_pred", "score"])

    return source.mapInArrow(guess, f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", doc_id)
