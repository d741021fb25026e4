import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from roomflow.llm import byte_pairs
from roomflow.llm.text_arrays import span_hashes
from roomflow.llm.word_splits import SPLIT_PATTERN, word_starts
from tests.llm import rows


def test_words_split_as_by_the_pattern():
    draw = random.Random(1)
    texts = ["".join(draw.choice("  \n\t '’strevlmd12½é漢!?_") for _ in range(draw.randint(0, 30))) for _ in range(4000)]
    texts += ["'", "'s", "x's 's 'she we're'll", " ' s", "''s", "\n's", "  ", "a \n'll"]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0] + [len(t) for t in texts])
    starts = word_starts(points, bounds)
    expected = np.concatenate([[b + m.start() for m in regex.finditer(SPLIT_PATTERN, t)] for b, t in zip(bounds, texts)])
    assert starts.tolist() == expected.astype(int).tolist()


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def check(spark, texts, ranks):
    encoder = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(rows.documents(spark, texts), ranks), ranks).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert got[k].token_ids == encoder.encode_ordinary(text or ""), k
        assert bytes(got[k].decoded) == (text or "").encode()


def test_same_ids_as_the_tokenizer_and_exact_round_trip(spark, ranks):
    check(spark, rows.texts() + ["<|endoftext|> it's", "a\u0000b", "  tail  "], ranks)


def test_small_blocks_and_short_memory_give_the_same(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 300)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 5)
    check(spark, rows.texts()[:18], ranks)


def test_words_are_told_apart_by_spelling(spark, ranks):
    """These two words have equal polynomial hashes modulo 2**64, whatever the odd base."""
    word = "".join("ab"[bin(k).count("1") % 2] for k in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    hashes = span_hashes(np.frombuffer((word + other).encode(), np.uint8), np.array([0, 2048]), np.array([2048, 4096]))
    assert hashes[0] == hashes[1]
    check(spark, [word, other, f"{other} {word}"], ranks)


def test_rows_that_come_in_another_order_each_time(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 600)
    docs = rows.documents(spark, [rows.sentence(20, k) for k in range(60)]).select("doc_id", "text")

    def shuffled(frames):
        for frame in frames:
            yield frame.sample(frac=1)  # without a seed: every scan has an order of its own

    moving = docs.coalesce(1).mapInPandas(shuffled, docs.schema)
    got = {r.doc_id: bytes(r.decoded).decode() for r in byte_pairs.decode(byte_pairs.encode(moving, ranks), ranks).collect()}
    assert got == {r.doc_id: r.text for r in docs.collect()}


def test_empty_table(spark, ranks):
    assert byte_pairs.encode(rows.documents(spark, []), ranks).count() == 0
