import re

import numpy as np
import xxhash

from roomflow.llm import simhash
from roomflow.llm.bk_trees import BKForest
from tests.llm import rows


def by_hand(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if bin(prints[a] ^ prints[b]).count("1") <= bits:
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def test_fingerprints_and_components(spark):
    texts = rows.texts()
    got = {r.doc_id: r for r in simhash.near_duplicates(rows.documents(spark)).collect()}
    prints = [by_hand(t) for t in texts]
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[k].component_id for k in range(len(texts))] == components(prints, 2)


def test_trees_find_every_link_in_dense_groups():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 6, np.uint64)
    prints = np.unique([c ^ (np.uint64(1) << a) ^ (np.uint64(1) << b) for c in centres for a, b in draw.integers(0, 64, (60, 2)).astype(np.uint64)])
    for bits in (0, 1, 2, 3):
        assert BKForest(prints, np.zeros(len(prints), np.int64)).components(bits).tolist() == components(prints.tolist(), bits)


def test_large_shards_are_dealt_again_without_losing_links(spark, monkeypatch):
    draw = np.random.default_rng(4)
    prints = sorted({int(draw.integers(0, 8)) << 20 ^ 1 << int(a) ^ 1 << int(b) for a, b in draw.integers(0, 62, (300, 2))})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    sharded = simhash.shards(table, 2, tree_size=20)
    found = simhash.connected_components(simhash.links(sharded, 2)).collect()
    root = {r.node: r.root for r in found}
    assert [prints.index(root.get(p, p)) for p in prints] == components(prints, 2)


def test_first_of_each_group_stays(spark):
    docs = rows.documents(spark)
    kept = simhash.keep_first(docs)
    assert kept.schema == docs.schema
    roots = components([by_hand(t) for t in rows.texts()], 2)
    assert {r.doc_id for r in kept.collect()} == set(roots)
    assert simhash.keep_first(docs.limit(0)).count() == 0


def test_a_repeated_id_takes_no_other_text_along(spark):
    first, other = rows.sentence(40, 1), rows.sentence(40, 2)
    table = spark.createDataFrame([(1, first), (2, first), (2, other), (2, other), (None, rows.sentence(40, 3)), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text == other) for r in simhash.keep_first(table).collect()) == [(0, False), (1, False), (2, True), (2, True), (3, False)]
