"""The text jobs over whole tables: ids, counts and digests against plain Python, and the pipeline that chains them.

All texts are made up for the tests; no address, card or number in them is real.
"""

import hashlib
import zlib
from collections import Counter

import pytest
import tiktoken

import corpus_pipeline
from roomflow.llm import queries
from roomflow.llm.word_splits import SPLIT_PATTERN
from tests.llm import rows, test_decontamination, test_personal_data, test_simhash

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS = [(1, " ".join(rows.texts()[5].split()[3:30])), (10, rows.texts()[6]), (9, rows.texts()[6]), (2, None), (3, "two, WORDS")]


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def write_tables(spark, folder, texts, ratings=()):
    documents = [(k, t, "xx", "made", None if t is None else len(t)) for k, t in enumerate(texts)]
    tables = {"documents": (documents, DOCUMENTS), "benchmark": (ITEMS, "item_id long, text string"),
              "labels": (list(ratings), "doc_id long, quality int, toxic int")}
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    return rows.texts() + test_personal_data.TEXTS


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), texts)


def by_id(table, n):
    found = table.collect()
    assert sorted(r.doc_id for r in found) == list(range(n))
    return [r for r in sorted(found, key=lambda r: r.doc_id)]


def test_personal_data_spans(spark, folder, texts):
    for r, text in zip(by_id(queries.personal_data_spans(spark, folder), len(texts)), texts):
        spans = list(test_personal_data.by_hand(text))
        count = Counter(kind for kind, _, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(count[k] for k in ("email", "ip", "card", "phone"))
        written = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert r.base_sha256 == digest(written) and r.spans.startswith(written)


def test_near_duplicate_components(spark, folder, texts):
    prints = [test_simhash.by_hand(t) for t in texts]
    found = by_id(queries.near_duplicate_components(spark, folder), len(texts))
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in found] == test_simhash.components(prints, 2)


def test_benchmark_overlap(spark, folder, texts):
    for r, text in zip(by_id(queries.benchmark_overlap(spark, folder), len(texts)), texts):
        n_words, n_hit, items = test_decontamination.by_hand(text, ITEMS)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(items), n_hit > 0)
        assert r.items_sha256 == digest(",".join(sorted(items)))


def token_rows(texts):
    encoder = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=queries.vocabulary(), special_tokens={})
    for text in texts:
        ids = encoder.encode_ordinary(text or "")
        yield len(ids), digest(" ".join(map(str, ids))), digest((text or "").encode())


def test_document_tokens(spark, folder, texts):
    found = by_id(queries.document_tokens(spark, folder), len(texts))
    assert [(r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found] == list(token_rows(texts))


def test_document_shards(spark, folder, texts):
    found = by_id(queries.document_shards(spark, folder), len(texts))
    for r, text in zip(found, texts):
        data = (text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 16)
    for shard, n in Counter(r.shard for r in found).items():
        assert 0 <= shard < 16 and sorted(r.slot for r in found if r.shard == shard) == list(range(n))


def test_pipeline_on_unrated_documents(spark, tmp_path):
    """Without ratings nothing is rejected for its grade; copies, leaks and personal data still go."""
    plain = [rows.sentence(60, k) for k in range(300, 312)]
    texts = plain + [plain[0], f"{plain[1]} {ITEMS[0][1]}", f"{plain[2]} box@mail.example {plain[3]}", None, None, ""]
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256)
             for r in corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts)).collect()}
    assert set(found) == {*range(12), 14, 15}
    clean = [*plain, f"{plain[2]} <email> {plain[3]}", None]
    assert [found[k] for k in sorted(found)] == list(token_rows(clean))


def test_pipeline_drops_poor_and_toxic_documents(spark, tmp_path):
    """Poor and toxic texts use words of their own, and half of them are rated."""
    good = [rows.sentence(60, k) for k in range(400, 440)]
    bad = [" ".join(f"{w}zzq" for w in rows.sentence(60, k).split()) for k in range(500, 540)]
    ratings = [(k, 1, 0) for k in range(0, 40, 2)] + [(k, 0, k % 4 // 2) for k in range(40, 80, 2)]
    found = corpus_pipeline.run(spark, write_tables(spark, tmp_path, good + bad, ratings)).collect()
    assert {r.doc_id for r in found} == set(range(40))


def test_pipeline_on_an_empty_table(spark, tmp_path):
    found = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert found.count() == 0 and {"doc_id", "n_tokens", "ids_sha256", "decoded_sha256"} <= set(found.columns)
