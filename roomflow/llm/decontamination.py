"""Finds benchmark passages in training documents with suffix arrays over the training words.

Each task turns a slice of documents into a word-level suffix array and looks every benchmark suffix up in it by
binary search. A suffix enters the array only if its first two words (its first, where an item has a single word)
also stand together in the benchmark: the others can't match. Nothing is shuffled; the benchmark travels to the
documents in blocks of bounded size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from roomflow.llm.text_arrays import runs, span_hashes, sums_by_text, text_slices
from roomflow.session import scratch_path, ship_package, written

#: Words to a window; an item of fewer words is one window.
WINDOW = 10
#: Bytes of benchmark text sent to the tasks at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 16 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters, digits and every byte of a non-ASCII character belong to words.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of some texts, and where each text's words begin and end among them."""
    data = _LOWER[data]
    starts, ends = runs(_IN_WORD[data], offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


class BenchmarkIndex:
    """The benchmark's words as small numbers, and its windows as sorted keys with the places they come from."""

    def __init__(self, item_ids: list, texts: list, window: int = WINDOW):
        self.window, self.item_ids = window, item_ids
        column = pa.array([t or "" for t in texts], pa.string())
        hashes, bounds = [np.zeros(0, np.uint64)], [0]
        for _, _, data, offsets in text_slices(column):
            words, at = words_of(data, offsets)
            bounds += list(at[1:] + bounds[-1])
            hashes.append(words)
        codes, bounds = np.concatenate(hashes), np.asarray(bounds)
        self.vocabulary = np.unique(codes)
        ids = (np.searchsorted(self.vocabulary, codes) + 1).astype(np.uint32)
        lengths = np.diff(bounds)
        ends = np.repeat(bounds[1:], lengths)
        place = np.arange(len(ids))
        first = ends - place >= np.minimum(window, np.repeat(lengths, lengths))
        self.place = place[first]
        self.item = np.repeat(np.arange(len(lengths)), lengths)[first]
        self.offset = self.place - bounds[self.item]
        self.length = np.minimum(window, lengths[self.item])
        self.keys = suffix_keys(ids, ends, self.place, window)
        pairs = ends - place > 1
        self.pairs = np.unique(pair_codes(ids)[pairs[:-1]]) if len(ids) > 1 else np.zeros(0, np.uint64)
        self.singles = np.unique(ids[np.repeat(lengths, lengths) == 1])
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.vocabulary & np.uint64(len(self.seen) - 1)] = True


def pair_codes(ids: np.ndarray) -> np.ndarray:
    """One number for each word and its successor."""
    return (ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:].astype(np.uint64)


def suffix_keys(ids: np.ndarray, ends: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """The first `window` words of each suffix as one sortable key; zero stands past the end of a text."""
    at = places[:, None] + np.arange(window)
    inside = at < ends[places][:, None]
    rows = np.where(inside, ids[np.minimum(at, len(ids) - 1)], 0) if len(places) else np.zeros((0, window))
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * window}").ravel()


def search(index: BenchmarkIndex, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the documents' words and the benchmark windows (by number) that stand there."""
    none = np.zeros(0, np.int64)
    if not len(words) or not len(index.place):
        return none, none
    ids = np.zeros(len(words), np.uint32)
    known = np.flatnonzero(index.seen[words & np.uint64(len(index.seen) - 1)])
    at = np.minimum(np.searchsorted(index.vocabulary, words[known]), len(index.vocabulary) - 1)
    same = index.vocabulary[at] == words[known]
    known = known[same]
    ids[known] = at[same] + 1
    if not len(known):
        return none, none
    ends = np.repeat(bounds[1:], np.diff(bounds))
    chosen = np.zeros(len(words), bool)
    if len(index.pairs):
        two = known[(known + 1 < ends[known])]
        codes = (ids[two].astype(np.uint64) << np.uint64(32)) | ids[two + 1].astype(np.uint64)
        where = np.minimum(np.searchsorted(index.pairs, codes), len(index.pairs) - 1)
        chosen[two[index.pairs[where] == codes]] = True
    if len(index.singles):
        chosen[known[np.isin(ids[known], index.singles)]] = True
    suffixes = np.flatnonzero(chosen)
    keys = suffix_keys(ids, ends, suffixes, index.window)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    low = np.searchsorted(keys, index.keys, "left")
    high = np.searchsorted(keys, index.keys, "right")
    for k in np.flatnonzero(index.length < index.window):
        past = bytearray(index.keys[k].ljust(4 * index.window, b"\0"))
        past[4 * index.length[k] :] = b"\xff" * (4 * (index.window - index.length[k]))
        high[k] = np.searchsorted(keys, np.array([bytes(past)], keys.dtype), "right")[0]
    counts = high - low
    windows = np.repeat(np.arange(len(counts)), counts)
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return suffixes[np.repeat(low, counts) + steps], windows


def longest(index: BenchmarkIndex, places: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Joins windows that follow each other in both texts: item, place in the item, place in the words, length."""
    item, offset, size = index.item[windows], index.offset[windows], index.length[windows]
    order = np.lexsort((places, places - offset, item))
    item, offset, size, places = item[order], offset[order], size[order], places[order]
    new = np.ones(len(places), bool)
    new[1:] = (item[1:] != item[:-1]) | (np.diff(places - offset) != 0) | (np.diff(places) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places)) - 1
    return item[first], offset[first], places[first], places[last] + size[last] - places[first]


def judge(index: BenchmarkIndex, column: pa.Array, with_matches: bool = True) -> Iterator[tuple]:
    """Words, hit words and longest matches of every text of a column, in order, slice by slice."""
    for _, _, data, offsets in text_slices(column):
        words, bounds = words_of(data, offsets)
        places, windows = search(index, words, bounds)
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, places, 1)
        np.add.at(change, places + index.length[windows], -1)
        hits = sums_by_text((np.cumsum(change[:-1]) > 0).astype(np.int64), bounds)
        matches: list[list] = [[] for _ in range(len(offsets) - 1)] if with_matches else []
        if with_matches and len(places):
            item, offset, start, length = longest(index, places, windows)
            text = np.searchsorted(bounds, start, "right") - 1
            for t, i, o, s, n in zip(*(x.tolist() for x in (text, item, offset, start - bounds[text], length))):
                matches[t].append({"item_id": index.item_ids[i], "start": s, "n_words": n, "item_start": o})
        yield np.diff(bounds), hits, matches


def block_count(benchmark: DataFrame, text: str) -> int:
    """In how many blocks of about BLOCK_BYTES the benchmark is searched."""
    return 1 + (benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BLOCK_BYTES


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[BenchmarkIndex]:
    """The benchmark's blocks one after the other, each small enough to send to every task."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    blocks = block_count(items, "text")
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        rows = block.collect()
        yield BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows], window)


MATCHES = "array<struct<start: long, n_words: long, item_id: string, item_start: long>>"


def find_matches(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its id, n_words, n_hit and `matches`, the longest verbatim runs shared with each item.

    A match has its start in the document, its length, the item's id and its start in the item, all in words. n_hit
    counts words inside any window that also stands in the benchmark. Null and empty texts have no words and no
    match; items without words are never found; repeated rows of either table count each time; an empty benchmark
    hits nothing. Other columns of either table are ignored. A benchmark beyond one block is searched in several
    passes over a written copy of the documents, whose numbered rows join the results.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    indexes = benchmark_blocks(benchmark, item_id, item_text, window)
    if block_count(benchmark, item_text) == 1:
        return _one_pass(source, next(indexes)).withColumnRenamed("id", doc_id)
    fresh = lambda: scratch_path(documents.sparkSession, "benchmark-matches")
    numbered = written(source.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id"), "text"), fresh())
    together = functools.reduce(DataFrame.unionByName, (written(_one_pass(numbered, index), fresh()) for index in indexes))
    covered = F.expr("""aggregate(matches, named_struct('end', 0L, 'n', 0L),
        (a, m) -> named_struct('end', greatest(a.end, m.start + m.n_words),
                               'n', a.n + greatest(0L, m.start + m.n_words - greatest(a.end, m.start))), a -> a.n)""")
    return (
        together.groupBy("id")
        .agg(F.first("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"))
        .select(F.col("id.id").alias(doc_id), "n_words", covered.alias("n_hit"), "matches")
    )


def _one_pass(source: DataFrame, index: BenchmarkIndex) -> DataFrame:
    sent = source.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64()), ("item_id", pa.string()), ("item_start", pa.int64())]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n_words, hits, matches in judge(sent.value, batch.column("text")):
                ids = batch.column("id").slice(at, len(n_words))
                at += len(n_words)
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words, pa.int64()), pa.array(hits, pa.int64()), pa.array(matches, kind)],
                                                 names=["id", "n_words", "n_hit", "matches"])

    return source.mapInArrow(match, f"id {source.schema['id'].dataType.simpleString()}, n_words long, n_hit long, matches {MATCHES}")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, all columns as they were.

    Null and empty texts stay. Each row is judged by its own text, so repeated ids do no harm.
    """
    ship_package(documents.sparkSession)
    for index in benchmark_blocks(benchmark, item_id, item_text, window):
        documents = _without(documents, index, text)
    return documents


def _without(documents: DataFrame, index: BenchmarkIndex, text: str) -> DataFrame:
    sent = documents.sparkSession.sparkContext.broadcast(index)
    column = documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [h for _, h, _ in judge(sent.value, batch.column(column), with_matches=False)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, np.int64), *hits]) == 0))

    return documents.mapInArrow(keep, documents.schema)
