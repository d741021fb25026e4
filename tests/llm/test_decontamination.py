import re

from roomflow.llm import decontamination
from tests.llm import rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(10, len(w))
        windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
        for k in range(len(own) - size + 1):
            if windows and tuple(own[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(item_id))
    return len(own), len(hit), found


def benchmark(spark):
    plain = rows.texts()
    items = [(1, " ".join(plain[5].split()[3:30])), (2, plain[6]), (3, "two, WORDS"), (4, "one"), (5, None), (6, "?!"), (7, plain[6]), (8, rows.sentence(30, 99)), (9, "word " * 12)]
    return items, spark.createDataFrame(items, "item_id long, text string")


def check(spark, texts, items, table):
    got = {r.doc_id: r for r in decontamination.find_matches(rows.documents(spark, texts), table).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert (got[k].n_words, got[k].n_hit, {m.item_id for m in got[k].matches}) == by_hand(text, items), k


def test_same_hits_as_comparing_every_window(spark):
    items, table = benchmark(spark)
    plain = rows.texts()
    more = [t for t in plain if t is None or len(t) < 9000] + [plain[7] + " " + plain[5], "x " + plain[6] + " y " + plain[6], plain[8] + " one two words"]
    check(spark, more, items, table)


def test_a_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    items, table = benchmark(spark)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    check(spark, rows.texts()[:16], items, table)


def test_longest_match_spans_all_its_windows(spark):
    passage = rows.sentence(25, 5)
    table = spark.createDataFrame([("a", "start " + passage)], "item_id string, text string")
    (row,) = decontamination.find_matches(rows.documents(spark, ["lead in " + passage + " end"]), table).collect()
    assert [m.asDict() for m in row.matches] == [{"start": 2, "n_words": len(words(passage)), "item_id": "a", "item_start": 1}]


def test_removes_only_contaminated_rows_and_keeps_columns(spark):
    items, table = benchmark(spark)
    docs = rows.documents(spark)
    kept = decontamination.remove_contaminated(docs, table)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {k for k, t in enumerate(rows.texts()) if not (t and len(t) > 9000) and not by_hand(t, items)[1]}


def test_empty_tables(spark):
    _, table = benchmark(spark)
    docs = rows.documents(spark)
    assert decontamination.find_matches(docs.limit(0), table).count() == 0
    assert decontamination.find_matches(docs, table.limit(0)).selectExpr("sum(n_hit)").first()[0] == 0
    assert decontamination.remove_contaminated(docs, table.limit(0)).count() == docs.count()
