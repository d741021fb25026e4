"""Groups the spelling variants of a corpus: each word with the more frequent words that are one edit away.

The vocabulary's acceptor is composed with a one-edit transducer and with the acceptor again, and the accepted pairs are
enumerated part by part. An edit changes one stretch of a few letters, so the words that are equal outside a stretch
make up one part: they start from the same state, and only their stretches are put into acceptors. A part is thus limited by the
letters there are, not by the size of the vocabulary, and no task needs all words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from roomflow.llm.word_acceptors import one_edit_apart
from roomflow.session import materialize, ship_package

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form is at least so many times as frequent.
TIMES = 2
#: Letters to a stretch, and stretches to a word; longer words have longer stretches.
STRETCH = 4
MOST_STRETCHES = 16
#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000


def word_counts(documents: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """How often each run of letters stands in the texts: `word`, with A-Z lower-cased, and `n`."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = re.compile(letters)
        held: Counter = Counter()
        for batch in batches:
            for content in batch.column("text"):
                held.update(run.findall((content.as_py() or b"").lower().decode()))
                if len(held) >= HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    source = documents.select(F.col(text).cast("binary").alias("text"))
    return source.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def stretches(words: DataFrame) -> DataFrame:
    """Each word once for every part that holds it: `part`, `stretch`, `extra`, `first`, word and n.

    A word meets words of its own length and those with one letter more; among the latter `extra` is 1. `first` tells
    the stretch at the beginning of the words.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("extra")).withColumn("size", length - F.col("extra"))
    number = F.least(F.greatest(F.ceil(F.col("size") / STRETCH), F.lit(2)), F.lit(MOST_STRETCHES)).cast("int")
    cut = sized.where("size > 0").withColumn("number", number).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("number") - 1)))
    bound = lambda k: F.floor(k * F.col("size") / F.col("number")).cast("int")
    cut = cut.withColumns({"from": bound(F.col("k")), "to": bound(F.col("k") + 1) + F.col("extra")})
    word = F.col("word")
    before, after = word.substr(F.lit(1), F.col("from")), word.substr(F.col("to") + 1, length)
    return cut.select(F.concat_ws(" ", "size", "k", before, after).alias("part"), word.substr(F.col("from") + 1, F.col("to") - F.col("from")).alias("stretch"),
                      "extra", (F.col("k") == 0).alias("first"), "word", "n")


def nearest_words(words: DataFrame) -> DataFrame:
    """For each word of a table (word, n) with near words: their number `n_near`, and `best`, the most frequent of them.

    Near words differ by one inserted, deleted or replaced letter. Of equally frequent ones the best is the smallest.
    """
    ship_package(words.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for _, members in groupby(rows(batches), key=lambda row: row[0]):
            members = list(members)
            if len(members) > 1:
                found += near_in_part(members)
            if len(found) > 50_000:
                yield table(found)
                found = []
        yield table(found)

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["word", "n_near", "best_n", "best"])

    met = stretches(words).select("part", "stretch", "extra", "first", "word", "n").repartition("part").sortWithinPartitions("part")
    near = met.mapInArrow(compose, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", F.struct(F.col("best.word"), (-F.col("best.n")).alias("n")).alias("best"))


def near_in_part(members: list[tuple]) -> list[tuple]:
    """Of the words of one part, those with near words: word, their number, and the count and spelling of the best."""
    lists: tuple[dict, dict] = ({}, {})
    for _, stretch, extra, first, word, n in members:
        lists[extra][stretch] = (word, n)
    near: dict[str, list] = {}
    for x, y in one_edit_apart(*lists):
        longer = len(y) > len(x)
        if longer and not first and y[1:] == x:
            continue  # the letter can as well end the stretch before, which has this pair too
        pair = lists[0][x], lists[longer][y]
        for (word, _), (other, n) in (pair, pair[::-1]):
            near.setdefault(word, []).append((-n, other))
    return [(word, len(others), -min(others)[0], min(others)[1]) for word, others in near.items()]


def with_roots(forms: DataFrame) -> DataFrame:
    """A table of word and form with `root`, the last word that a word's forms lead to.

    Every round doubles the way that is covered. Forms grow ever more frequent, so the way ends soon.
    """
    roots = materialize(forms.withColumn("root", F.col("form")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(roots.join(onward, "root", "left").select("word", "form", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near and form_n.

    Words have at least min_letters letters and stand in the texts at least min_count times (n). A word's form is its most
    frequent near word if that is at least `times` as frequent, and its root the last word that forms lead to: the word itself
    where it has none. n_near counts near words. Null and empty texts have no words; repeated rows count each time;
    other columns are ignored; an empty table gives no rows.
    """
    words = materialize(word_counts(documents, text).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    near = nearest_words(words)
    fits: Column = F.col("best.n") >= times * F.col("n")
    judged = materialize(words.join(near, "word", "left").select(
        "word", F.when(fits, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.n")).alias("form_n")))
    roots = with_roots(judged.where(F.col("form").isNotNull()).select("word", "form")).drop("form")
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
