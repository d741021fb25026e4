"""The rule ledger against a plain count over each text."""

import re
from collections import Counter

import pytest

from roomflow.llm import quality_rules, queries
from tests.llm.rows import documents, sentence, texts

EXTRA = ["a b c d e f a b c d e g a b c d e", "x y z\nx y z\n \nx y z \n", "1 2 3 & < > | # * é ! 4", "one two three four five " * 3,
         "a\tb\x0bc\x0cd\re\x1cf a b c d e\x1cf", "the end", " lead and trail ", sentence(30, 5) + "\n" + sentence(30, 5)]


def measures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    counts = Counter(windows)
    hit = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_letterless": sum(not any(c.isalpha() for c in w) for w in words), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(hit)}


def test_measurements_and_bits(spark):
    rows = texts() + EXTRA
    found = {r.doc_id: r.asDict() for r in quality_rules.ledger(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for k, text in enumerate(rows):
        expected = measures(text)
        assert {name: found[k][name] for name in expected} == expected, text
        few = expected["n_words"] < 10
        assert (found[k]["failed"] & 1 == 1) == few
        assert (found[k]["failed"] & 2 == 2) == (100 * expected["n_repeat_words"] > 20 * expected["n_words"])


def test_policies_and_ablations_read_only_bits(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,), (5,), (32,)], "failed long")
    assert entries.where(quality_rules.passes(1)).count() == 3
    assert entries.where(quality_rules.passes(2)).count() == 1
    by_rule = {r.rule: (r.fails, r.fails_alone) for r in quality_rules.ablations(entries, 1).collect()}
    assert by_rule == {"few_words": (4, 3), "repeated_words": (1, 0)}
    assert {r.rule: r.fails for r in quality_rules.ablations(entries, 2).collect()}["many_symbols"] == 2


def test_kept_documents_keep_their_columns(spark):
    table = documents(spark)
    kept = quality_rules.keep_passing(table, quality_rules.ledger(table))
    assert kept.columns == table.columns
    plain = {r.doc_id for r in table.collect() if r.text and 10 <= len(r.text.split()) < 1000}
    assert {r.doc_id for r in kept.collect()} == plain
    assert quality_rules.ledger(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_over_tables(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    found = queries.document_rules(spark, f"{data_root}/{folder}").collect()
    assert sorted((str(r.doc_id), r.n_words) for r in found) == sorted((str(r.doc_id), measures(r.text)["n_words"]) for r in table.collect())
    assert not any(r.kept and r.base_failed for r in found)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
