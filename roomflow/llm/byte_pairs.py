"""Byte-level BPE over a whole corpus: each distinct word is encoded once, wherever it stands.

Documents are cut into words in blocks, and the blocks are written once. A block keeps its words' positions as numbers into
its own list of distinct words, most frequent first; only these lists travel. They meet by word, so that a word of many
blocks is encoded once, and its token ids return to the blocks, where the documents are put together by position.
Decoding looks tokens up in the table of token bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from roomflow.llm.text_arrays import span_hashes, text_slices
from roomflow.llm.word_splits import SPLIT_PATTERN, word_starts
from roomflow.session import scratch_path, ship_package

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 150_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as compressed bytes, low bytes first, since high ones are mostly zero."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) if len(numbers) else b""


def _unpack(packed: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint32)
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pack_words(words: pa.Array) -> tuple[bytes, bytes]:
    """The number of bytes of each word, and all their bytes, both compressed."""
    spelling, ends = _spelled(words)
    return _pack(np.diff(ends)), pa.compress(spelling.tobytes(), "zstd", asbytes=True) if len(spelling) else b""


def _unpack_words(n: int, lengths: bytes, spelling: bytes) -> pa.Array:
    sizes = _unpack(lengths, n)
    total = int(sizes.sum())
    return _listed(pa.decompress(spelling, total, "zstd", asbytes=True) if total else b"", sizes)


def _in_buckets(rows: DataFrame, column: str, buckets: int) -> DataFrame:
    """A written copy of the rows, dealt by a column, so that a join on it needn't move them again."""
    name = f"word_blocks_{uuid4().hex}"
    # What is in the rows is compressed already.
    rows.write.bucketBy(buckets, column).option("compression", "uncompressed").option("path", scratch_path(rows.sparkSession, "word-blocks")).saveAsTable(name)
    table = rows.sparkSession.table(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")  # forgets the name; the files of a table with a path of its own stay
    return table


def _listed(spelling: bytes, sizes: np.ndarray) -> pa.Array:
    """Words from their bytes, one after the other, and the number of bytes of each."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(spelling))


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a list of words, and where each word ends among them, from 0 on."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = words.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8))[ends[0] : ends[-1]], ends - ends[0]


def _block(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Of some texts: the number of words in each, each word's place in the list, and the list of distinct words."""
    sizes, words = [], []
    for _, _, data, offsets in text_slices(column):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        bounds = np.searchsorted(begins, offsets)
        starts = word_starts(points, bounds)
        sizes.append(np.diff(np.searchsorted(starts, bounds)))
        words.append(_listed(data, np.diff(np.append(begins[starts], len(data)))))
    found = pa.chunked_array(words, pa.string()).combine_chunks().dictionary_encode()
    numbers, distinct = found.indices.to_numpy(), found.dictionary
    order = np.argsort(-np.bincount(numbers, minlength=len(distinct)), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    return np.concatenate(sizes), rank[numbers], distinct.take(pa.array(order))


def _record(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def encode(documents: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and `token_ids`, as the vocabulary encodes the text without special tokens.

    `ranks` must belong to a vocabulary whose texts are split by SPLIT_PATTERN. Null and empty texts have
    no tokens; repeated rows come back each time; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = spark.sparkContext.broadcast(ranks)
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for first, end, _, _ in text_slices(batch.column("text"), BLOCK_BYTES):
                sizes, places, words = _block(batch.column("text").slice(first, end - first))
                lengths, spelling = _pack_words(words)
                ids = batch.column("id").slice(first, end - first)
                yield _record({
                    "block": pa.array([next(number)]), "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), "sizes": pa.array([sizes], pa.list_(pa.int32())),
                    "places": pa.array([_pack(places)]), "n": pa.array([len(words)], pa.int32()), "lengths": pa.array([lengths]), "words": pa.array([spelling])})
                del places, words, lengths, spelling
                pa.default_memory_pool().release_unused()  # a waiting worker would keep it

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, n, lengths, spelling in (row for batch in batches for row in zip(*batch.columns)):
            words = _unpack_words(n.as_py(), lengths.as_py(), spelling.as_py())
            hashes = [span_hashes(data, ends[:-1], ends[1:]) for _, _, data, ends in text_slices(words)]
            part = (np.concatenate([np.zeros(0, np.uint64), *hashes]) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            own, first = np.unique(part[order], return_index=True)
            bounds = np.append(first, len(part))
            steps = [_pack(np.diff(order[a:b], prepend=0)) for a, b in zip(bounds[:-1], bounds[1:])]
            packed = [_pack_words(words.take(pa.array(order[a:b]))) for a, b in zip(bounds[:-1], bounds[1:])]
            yield _record({"block": pa.array([block.as_py()] * len(own), pa.int64()), "part": pa.array(own, pa.int32()), "steps": pa.array(steps, pa.binary()),
                           "n": pa.array(np.diff(bounds), pa.int32()), "lengths": pa.array([x for x, _ in packed], pa.binary()), "words": pa.array([x for _, x in packed], pa.binary())})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        encoder = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens={})
        for batch in batches:
            sizes, tokens = [], []
            for packed in zip(*(batch.column(c).to_pylist() for c in ("n", "lengths", "words"))):
                found = []
                for word in _unpack_words(*packed).to_pylist():
                    if word not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[word] = array("I", encoder.encode_ordinary(word)).tobytes()
                    found.append(known[word])
                sizes.append(np.fromiter(map(len, found), np.uint32, len(found)) // np.uint32(4))
                tokens.append(np.frombuffer(b"".join(found), np.uint32))
            yield _record({
                "block": batch.column("block"), "steps": batch.column("steps"), "n_words": pa.array([len(x) for x in sizes], pa.int32()), "n_tokens": pa.array([len(x) for x in tokens], pa.int32()),
                "sizes": pa.array(map(_pack, sizes), pa.binary()), "tokens": pa.array(map(_pack, tokens), pa.binary())})

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                listed = batch.column("lists")[k].as_py() or []
                own = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(_unpack(x["steps"], x["n_words"]), dtype=np.int64) for x in listed)])
                lengths = np.concatenate([np.zeros(0, np.int64), *(_unpack(x["sizes"], x["n_words"]) for x in listed)]).astype(np.int64)
                tokens = np.concatenate([np.zeros(0, np.uint32), *(_unpack(x["tokens"], x["n_tokens"]) for x in listed)]).astype(np.int32)
                sizes, begins = np.empty_like(lengths), np.empty_like(lengths)
                sizes[own], begins[own] = lengths, np.cumsum(lengths) - lengths
                pa.default_memory_pool().release_unused()
                ids, per_text = batch.column("ids")[k].values, np.array(batch.column("sizes")[k].as_py(), np.int64)
                places = _unpack(batch.column("places")[k].as_py(), int(per_text.sum()))
                ends = np.concatenate([[0], np.cumsum(per_text)])
                at = 0
                while at < len(ids):  # some texts at a time, since a word has several tokens
                    to = max(at + 1, int(np.searchsorted(ends, ends[at] + (1 << 18), "right")) - 1)
                    words = places[ends[at] : ends[to]]
                    n = sizes[words]
                    total = np.concatenate([[0], np.cumsum(n)])
                    flat = tokens[np.repeat(begins[words] - total[:-1], n) + np.arange(total[-1])]
                    offsets = pa.array(total[ends[at : to + 1] - ends[at]], pa.int32())
                    yield _record({"id": ids.slice(at, to - at), "token_ids": pa.ListArray.from_arrays(offsets, pa.array(flat))})
                    at = to

    # Two scans of the documents could give two orders; one written copy of the blocks serves both ways.
    blocks = _in_buckets(source.mapInArrow(cut, f"block long, ids array<{kind}>, sizes array<int>, places binary, n int, lengths binary, words binary"), "block", parts)
    encoded = (
        blocks.select("block", "n", "lengths", "words").mapInArrow(deal, "block long, part int, steps binary, n int, lengths binary, words binary").repartition(parts, "part")
        .drop("part").mapInArrow(encode_words, "block long, steps binary, n_words int, n_tokens int, sizes binary, tokens binary")
        .groupBy("block").agg(F.collect_list(F.struct("steps", "n_words", "n_tokens", "sizes", "tokens")).alias("lists"))
    )
    return blocks.select("block", "ids", "sizes", "places").join(encoded, "block", "left").select("ids", "sizes", "places", "lists").mapInArrow(
        assemble, f"id {kind}, token_ids array<int>").withColumnRenamed("id", doc_id)


def decode(encoded: DataFrame, ranks: dict[bytes, int], token_ids: str = "token_ids") -> DataFrame:
    """The table with `decoded`, the bytes that its token ids stand for; an unknown id fails.

    The table of token bytes is no larger than the vocabulary and goes to every task. Null ids give no bytes; a column
    `decoded` is replaced.
    """
    encoded = encoded.drop("decoded")
    table = [b""] * (1 + max(ranks.values(), default=0))
    for token, rank in ranks.items():
        table[rank] = token
    sent = encoded.sparkSession.sparkContext.broadcast(table)
    column = encoded.columns.index(token_ids)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = sent.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids.values.to_numpy().tolist() if ids.is_valid else ())) for ids in batch.column(column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(look_up, encoded.withColumn("decoded", F.lit(b"")).schema)
