"""Word sequences that occur together more often than their parts, from a weighted de Bruijn graph.

The graph's nodes are runs of three words and its edges runs of four, weighted by how often they occur. Every word of a
text adds exactly one row: the edge that starts there or, where its piece of text ends sooner, the shorter run to that
end. So the count of a shorter run is the flow out of it, summed over the next word, plus the ends of pieces; the
same sum, taken once more, leads down to single words and to the number of all words. A phrase whose occurrences nearly all
go on along one edge is no end of its own: the path is compacted, and the longer phrase stands for it.

Most edges are too rare to matter. A first pass counts runs by hash and marks the frequent ones in a filter of fixed
size; a run that isn't marked counts as if its piece ended before it got rare, which changes no frequent count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from roomflow.llm.word_runs import words_of
from roomflow.session import scratch_path, ship_package, written

LONGEST = 4
MIN_COUNT = 30
#: A phrase is dropped if a longer one has at least so many in 100 of its occurrences.
COMPACT_FROM = 80
#: Bytes of text whose runs a task counts together.
BLOCK_BYTES = 16 << 20
#: Leading bits of a hash that name its bit in the filter, and those that name the range it is counted in.
FILTER_BITS = 28
RANGE_BITS = 10
#: Bits of a hash that are counted; fewer take less room, and those that share them only pass the filter together.
COUNTED_BITS = 44


def _packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers as compressed differences, low bytes first."""
    return pa.compress(np.diff(numbers, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def frequent_runs(documents: DataFrame, text: str = "text", min_count: int = MIN_COUNT) -> np.ndarray:
    """A filter of 2**FILTER_BITS bits that marks every run of 2 to LONGEST words found at least min_count times.

    Other runs pass only where they share a bit with a marked one. The larger the corpus, the more do.
    """
    ship_package(documents.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), BLOCK_BYTES):
                found = np.sort(np.concatenate([h for _, _, h in words.hashes(LONGEST)]) >> np.uint64(64 - COUNTED_BITS))
                own, first = np.unique(found >> np.uint64(COUNTED_BITS - RANGE_BITS), return_index=True)
                parts = np.split(found, first[1:]) if len(own) else []
                yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), pa.array([len(x) for x in parts], pa.int32()), pa.array(map(_packed, parts), pa.binary())],
                                                 names=["range", "n", "hashes"])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for number, parts in groupby(rows, key=lambda row: row[0]):
            found, often = np.unique(np.concatenate([_unpacked(hashes, n) for _, n, hashes in parts]), return_counts=True)
            bits = np.zeros(1 << (FILTER_BITS - RANGE_BITS), bool)
            bits[(found[often >= min_count] >> np.uint64(COUNTED_BITS - FILTER_BITS)) & np.uint64(len(bits) - 1)] = True
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([pa.compress(np.packbits(bits).tobytes(), "zstd", asbytes=True)])], names=["range", "bits"])

    ranges = documents.select(F.col(text).alias("text")).mapInArrow(hashed, "range int, n int, hashes binary").repartition("range").sortWithinPartitions("range")
    size = 1 << (FILTER_BITS - RANGE_BITS - 3)
    marks = np.zeros((1 << RANGE_BITS, size), np.uint8)
    for row in ranges.mapInArrow(marked, "range int, bits binary").toLocalIterator():  # 2**FILTER_BITS bits in all
        marks[row.range] = np.frombuffer(pa.decompress(row.bits, size, "zstd", asbytes=True), np.uint8)
    return marks.ravel()


def edges(documents: DataFrame, marks: np.ndarray, group: str = "lang", text: str = "text") -> DataFrame:
    """How often each run of words starts in each group, counted by block: `group`, `phrase`, `n`.

    Runs have LONGEST words, or end with their piece or before they get too rare to be marked. A-Z are lower-cased. Texts
    are cut into pieces at .,;:!? and line ends, and pieces into words at blanks and tabs.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(marks)
    source = documents.select(F.col(group).cast("string").alias("group"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("group")
            for name in names.unique():
                own = batch.column("text").filter(pc.equal(names, name)) if name.is_valid else batch.column("text").filter(names.is_null())
                for words in words_of(own, BLOCK_BYTES):
                    size = np.minimum(words.left, 1)
                    for n, at, hashes in words.hashes(LONGEST):
                        bit = hashes >> np.uint64(64 - FILTER_BITS)
                        on = (sent.value[bit >> np.uint64(3)] >> (7 - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
                        size[at[on & (size[at] == n - 1)]] = n
                    for phrases, often in words.counts(size):
                        yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(often), pa.string()), phrases, pa.array(often)], names=["group", "phrase", "n"])

    return source.mapInArrow(count, "group string, phrase string, n long")


def _size(phrase: str = "phrase") -> Column:
    """Words in a phrase; the empty phrase has none."""
    return F.when(F.col(phrase) == "", 0).otherwise(F.regexp_count(phrase, F.lit(" ")) + 1)


def _part(size: int | Column) -> Column:
    """The first `size` words of a phrase, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.lit(size))


def _passed_down(counted: DataFrame, size: int, min_count: int) -> DataFrame:
    """The counts of runs of `size` words as flow of the runs one word shorter; the frequent ones stay as well."""
    row = lambda phrase: F.struct(phrase.alias("phrase"), F.col("n").alias("n"))
    here = F.array(row(F.col("phrase")))
    down = F.array(row(_part(size - 1)))
    flows = F.when(_size() != size, here).when(F.col("n") >= min_count, F.concat(here, down)).otherwise(down)
    return counted.select("group", F.explode(flows).alias("flow")).select("group", "flow.*")


def frequent_phrases(runs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """From the edges, the count of every run of up to LONGEST words that occurs at least min_count times.

    The empty phrase has the number of all words of its group.
    """
    # The edges of a node meet in one partition, so that both are summed by one shuffle.
    node = _part(LONGEST - 1)
    met = runs.withColumn("node", node).repartition("group", "node")
    both = F.when(F.col("phrase") != F.col("node"), F.array("phrase", "node")).otherwise(F.array("phrase"))
    met = met.select("group", "node", F.explode(both).alias("phrase"), "n").groupBy("group", "node", "phrase").agg(F.sum("n").alias("n"))
    counted = met.where((_size() != LONGEST) | (F.col("n") >= min_count)).drop("node")
    for size in range(LONGEST - 1, 0, -1):
        counted = _passed_down(counted, size, min_count).groupBy("group", "phrase").agg(F.sum("n").alias("n"))
    return counted


def compacted(phrases: DataFrame, share: int = COMPACT_FROM) -> DataFrame:
    """The phrases without those that nearly always go on along one edge, forwards or backwards.

    Only phrases one word longer need a look: one that is longer still takes a phrase in between along.
    """
    longer = phrases.where(_size() > 2)
    parts = F.array(_part(_size() - 1), _part(1 - _size()))
    onward = longer.select("group", "n", F.explode(parts).alias("phrase")).groupBy("group", "phrase").agg(F.max("n").alias("onward"))
    kept = phrases.join(onward, ["group", "phrase"], "left")
    return kept.where(F.col("onward").isNull() | (100 * F.col("onward") < share * F.col("n"))).drop("onward")


def scored(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """The candidates with `l` and `r`, the counts of both parts at the cut where they hold together least, and `score`.

    The score is 2,000,000 times a phrase's count over the sum of its parts' counts, rounded down.
    """
    cuts = candidates.select("group", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), _size() - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part(F.col("k")), "right": _part(F.col("k") - _size())})
    part = lambda side, count: phrases.select("group", F.col("phrase").alias(side), F.col("n").alias(count))
    cuts = cuts.join(part("left", "l"), ["group", "left"]).join(part("right", "r"), ["group", "right"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")  # may pass 64 bits on the way
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("group", "phrase", "a").agg(weakest).select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, top: int, group: str = "lang", text: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """The `top` phrases of 2 to LONGEST words of each group: group, rank, phrase, a, l, r, n, score.

    `a` is the phrase's count, `l` and `r` those of its parts at the weakest cut, and `n` the number of words in the group. Rank
    follows score, then count, then spelling. A null group is called `und`. Null texts have no words; repeated rows
    count each time; other columns are ignored; without frequent phrases there are no rows.
    """
    named = documents.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    phrases = written(frequent_phrases(edges(named, frequent_runs(named, "text", min_count), "group"), min_count), scratch_path(documents.sparkSession, "phrases"))
    found = scored(compacted(phrases.where(_size() > 1)), phrases)
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = phrases.where(F.col("phrase") == "").select("group", "n")
    return best.join(words, "group").select(F.col("group").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")
