"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within the radius agree on at least one of radius + 1 groups of bits, so each shard holds the
fingerprints that agree on one such group, and a BK-tree per shard finds the links. Shards that grow too large are
dealt anew by more bits, by the same rule, so no link is lost. Only links to the first member of a shard's groups
leave a task, and the links of all shards join to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from roomflow.llm.bk_trees import BKForest
from roomflow.llm.components import connected_components
from roomflow.session import materialize, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Fingerprints in one tree before its shard is dealt by more bits, and how often that can happen.
TREE_SIZE = 20_000
REFINEMENTS = 2
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split at ASCII white space after lower-casing A-Z, and repeated shingles count each time. A text of
    fewer words than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[k : k + _HASHES_AT_ONCE].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n).view(np.uint64)[0])


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's id and `fingerprint` as a signed 64-bit number. Null texts count as empty."""
    ship_package(documents.sparkSession)
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(digest, f"id {kind}, fingerprint long").withColumnRenamed("id", doc_id)


def bit_groups(bits: list[int], parts: int) -> list[list[int]]:
    """The bits in `parts` groups of nearly equal size."""
    return [[int(b) for b in part] for part in np.array_split(bits, parts)]


def _signed(bits: list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def shards(found: DataFrame, max_bits: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Every distinct fingerprint in max_bits + 1 shards or more, so that near ones share at least one shard."""
    settled = None
    rows = found.select("fingerprint", F.lit(0).alias("group"))
    known: list[list[int]] = [[]]
    for level in range(REFINEMENTS + 1):
        finer, masks = [], []
        for shared in known:
            rest = [b for b in range(64) if b not in shared]
            finer += [shared + part for part in bit_groups(rest, max_bits + 1)]
        masks = F.array(*(F.lit(_signed(x)).cast("long") for x in finer))
        rows = rows.select("fingerprint", F.explode(F.sequence(F.col("group") * (max_bits + 1), F.col("group") * (max_bits + 1) + max_bits)).alias("group"))
        rows = rows.select("fingerprint", "group", F.col("fingerprint").bitwiseAND(F.get(masks, "group")).alias("shared"))
        if level < REFINEMENTS:
            large = rows.groupBy("group", "shared").count().where(F.col("count") > tree_size).drop("count")
            small = rows.join(large, ["group", "shared"], "left_anti")
            rows = rows.join(large, ["group", "shared"], "left_semi")
        else:
            small = rows
        small = small.select("fingerprint", F.xxhash64(F.lit(level), "group", "shared").alias("shard"))
        settled = small if settled is None else settled.unionByName(small)
        known = finer
    return settled


def links(sharded: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprint pairs (a, b) that connect, within each shard, all fingerprints within max_bits of each other.

    Every linked fingerprint is tied to the first of its group, so a group of n gives n - 1 rows, not all pairs.
    """
    ship_package(sharded.sparkSession)

    def tree_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, shard = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            shard = np.concatenate([shard, batch.column("shard").to_numpy()])
            whole = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            if whole:
                yield tied(prints[:whole], shard[:whole])
                prints, shard = prints[whole:], shard[whole:]
        yield tied(prints, shard)

    def tied(prints: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
        first = BKForest(prints, shard).components(max_bits)
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (linked, first[linked])], names=["a", "b"])

    return (sharded.repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInArrow(tree_links, "a long, b long"))


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, `fingerprint` (16 hex digits) and `component_id`.

    Documents link if their fingerprints differ in at most `max_bits` bits; component_id is the smallest id that a
    document reaches over links, itself included. Documents without words have fingerprint 0 and link like any
    other. Repeated rows come back each time; other columns are ignored; an empty table gives no rows.
    """
    found = materialize(fingerprints(documents, doc_id, text, shingle_words).toDF("id", "fingerprint"))
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(links(shards(distinct, max_bits), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        found.join(grouped.join(least, "root").select("fingerprint", "component_id"), "fingerprint")
        .select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
    )


def keep_first(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
               max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those near an earlier one: of each component, the row with the smallest id stays.

    Rows are told apart by id and text: equal rows stay together, and of different texts with one id each is judged by
    itself. A row without an id comes before all others. All columns are as they were.
    """
    row = F.xxhash64(F.col(doc_id), F.col(text))
    named = documents.select(F.struct(F.col(doc_id).alias("id"), row.alias("row")).alias("id"), F.col(text).alias("text"))
    judged = near_duplicates(named, "id", "text", shingle_words, max_bits)
    dropped = judged.where(F.col("id") > F.col("component_id")).select(F.col("id.row").alias("_row"))
    return documents.withColumn("_row", row).join(dropped, "_row", "left_anti").select(documents.columns)
