"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

from roomflow.llm import spelling
from roomflow.llm.word_acceptors import Acceptors, one_edit_apart
from tests.llm.rows import documents


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts, min_letters=5, min_count=3):
    lowered = ("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    form, rows = {}, []
    others = {w: sorted((-counts[o], o) for o in counts if near(w, o)) for w in counts}
    for w, found in others.items():
        if found and -found[0][0] >= 2 * counts[w]:
            form[w] = found[0][1]
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(others[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choice("abÉ") for _ in range(draw.choice([4, 5, 6, 7, 8, 9, 13]))) for _ in range(250)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "abababab", "babababa", "ababababa", "a" * 90, "a" * 91, "a" * 45 + "b" + "a" * 45}
    texts = [" ".join([w] * int(3 * 2 ** draw.uniform(-1, 6))) for w in sorted(words)]
    texts += ["Straße straße STRAßE strasse", "co-operate cóoperate x×y÷zz x×y÷zz x×y÷zz", None, "", "1 2 3"]
    found = spelling.spelling_variants(spark.createDataFrame([(t, 1, "kept") for t in texts], "text string, n int, word string").repartition(4))
    assert sorted(map(tuple, found.collect())) == expected(texts)


def test_words_passed_on_early_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    table = documents(spark)
    rows = [r.text for r in table.collect()]
    assert sorted(map(tuple, spelling.spelling_variants(table).collect())) == expected(rows)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_chains_of_forms_end_at_the_last(spark):
    links = [(f"w{k}", f"w{k + 1}") for k in range(21)] + [("x", "w7")]
    assert {r.root for r in spelling.with_roots(spark.createDataFrame(links, "word string, form string")).collect()} == {"w21"}


def test_acceptors_are_minimal_and_pairs_complete():
    states = Acceptors()
    states.add(["taps", "tops", "tap", "top"])
    assert len(states.arcs) == 5
    draw = random.Random(1)
    for _ in range(50):
        shorter = {"".join(draw.choice("abc") for _ in range(4)) for _ in range(12)}
        longer = {"".join(draw.choice("abc") for _ in range(5)) for _ in range(12)}
        pairs = {(a, b) for a in shorter for b in shorter if a < b and near(a, b)} | {(a, b) for a in shorter for b in longer if near(a, b)}
        assert one_edit_apart(shorter, longer) == pairs
