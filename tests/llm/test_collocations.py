"""Collocations against counts of every run of words."""

import random
import re
from collections import Counter

import pytest

from roomflow.llm import collocations
from tests.llm.rows import documents


def expected(rows, top, least):
    by_group = {}
    for group, text in rows:
        counts, words = by_group.setdefault(group or "und", (Counter(), []))
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            own = [w for w in re.split(r"[ \t]", piece) if w]
            words += own
            counts.update(tuple(own[k : k + size]) for size in (1, 2, 3, 4) for k in range(len(own) - size + 1))
    out = []
    for group, (counts, words) in by_group.items():
        found = []
        frequent = {p: n for p, n in counts.items() if len(p) > 1 and n >= least}
        for phrase, a in frequent.items():
            longer = [n for p, n in frequent.items() if len(p) > len(phrase) and any(p[k : k + len(phrase)] == phrase for k in range(len(p)))]
            if any(100 * n >= 80 * a for n in longer):
                continue
            score, _, l, r = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(group, rank, p.decode(), -a, l, r, len(words), -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, bits", [(200, 11), (16 << 20, 28)])
def test_equals_counting_every_run(spark, monkeypatch, block, bits):
    """Also in small blocks, and with a filter so small that rare runs pass it."""
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    monkeypatch.setattr(collocations, "RANGE_BITS", min(10, bits - 3))
    draw = random.Random(3)
    words = ["New", "york", "city", "hall", "É", "é", "x y", "a|b", "the", "of", "漢字"]
    rows = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(40))) for _ in range(60)]
    rows += [("en", "new york city hall stands"), ("en", None), ("fr", ""), ("xx", "once only"), (None, "...")] + [("en", "salt lake city")] * 9 + [("de", "ja " * 400)]
    table = spark.createDataFrame([(g, t, 1, "kept") for g, t in rows], "lang string, text string, n int, phrase string").repartition(3)
    for top, least in ((1000, 4), (3, 6)):
        assert sorted(map(tuple, collocations.collocations(table, top, min_count=least).collect())) == expected(rows, top, least)


def test_odd_and_empty_tables(spark):
    assert collocations.collocations(documents(spark), 10).select("lang", "phrase").collect() == [("und", "word word word word")]
    assert collocations.collocations(documents(spark).limit(0), 10).count() == 0


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([("g", "a b", 6 * 10**15), ("g", "a", 7 * 10**15), ("g", "b", 8 * 10**15)], "group string, phrase string, n long")
    row = collocations.scored(counts.where("phrase = 'a b'"), counts).first()
    assert row.score == 2_000_000 * 6 // 15
