import re

from roomflow.llm import personal_data
from tests.llm import rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Made up for the tests; no address, card or number is real.
TEXTS = [
    "write to a@b.com_x@y.org, .@-.c or a@b@c.d e@f", "1.2.3.4.5.6.7.8 and 256.1.1.1.1 0255.01.1.1 99999999999999999999.1.1.1",
    "4111 1111 1111 1111 4111111111111111 4111-1111-1111-1111-1 4111  111111111111", "4111 1111 1111 1111 +1 (743) 555-3824 +123 +12345678901234567 ++1 2345678.",
    "漢字 é@é.fr né.e@ex-am.ple.com 𝒳 +49 30 1234567", None, "", "7" * 5000, "a" * 5000 + "@", "1 " * 3000,
]


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_hand(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255, "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


def test_values_by_pattern(spark):
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(rows.documents(spark, TEXTS)).collect()}
    assert got == {k: list(by_hand(t)) for k, t in enumerate(TEXTS)}
    assert personal_data.personal_data(rows.documents(spark, [])).count() == 0


def test_words_that_give_a_value_away_go(spark):
    """A made-up nickname stands beside one made-up address only; common words stand everywhere."""
    texts = [f"{rows.sentence(4, k)} please ask grumblefoot at box@mail.example about {rows.sentence(4, k + 50)}" for k in range(5)]
    texts += [f"please ask about {rows.sentence(9, k + 200)}" for k in range(200)]
    docs = rows.documents(spark, texts)
    words = {s.value for r in personal_data.personal_data(docs).collect() for s in r.spans if s.kind == "word"}
    assert words == {"grumblefoot"}
    clean = personal_data.sanitised(docs)
    assert clean.schema.names == docs.schema.names
    got = {r.doc_id: r.text for r in clean.collect()}
    assert got[0] == texts[0].replace("grumblefoot", "").replace("box@mail.example", "<email>")
    assert all(got[k] == texts[k] for k in range(5, 205))


def test_words_that_give_a_value_away_go_everywhere(spark):
    """The made-up nickname also stands far from the made-up address, and in a document without it."""
    texts = [f"Grumblefoot {rows.sentence(60, k)} please ask grumblefoot at box@mail.example about {rows.sentence(4, k + 50)}" for k in range(5)]
    texts += [f"please ask about {rows.sentence(9, k + 200)}" for k in range(400)] + ["please ask (grumblefoot) about grumblefoots"]
    got = {r.doc_id: r.text for r in personal_data.sanitised(rows.documents(spark, texts)).collect()}
    assert not any("grumblefoot" in got[k].lower() for k in range(5))
    assert got[405] == "please ask () about grumblefoots"


def test_blocks_repeated_word_for_word_count_by_document(spark):
    """A made-up contact block is the same in five documents; another one only in copies of one whole document."""
    block = "please ask about " * 5 + "{} at {}@mail.example " + "please ask about " * 5
    texts = [f"{rows.sentence(20, k)} {block.format('grumblefoot', 'box')} {rows.sentence(20, k + 50)}" for k in range(5)]
    texts += [f"{rows.sentence(20, 99)} {block.format('tumbletoe', 'post')}"] * 5
    texts += [f"please ask about {rows.sentence(9, k + 200)}" for k in range(200)]
    words = {s.value for r in personal_data.personal_data(rows.documents(spark, texts)).collect() for s in r.spans if s.kind == "word"}
    assert words == {"grumblefoot"}


def test_overlapping_values_are_replaced_once(spark):
    (row,) = personal_data.sanitised(rows.documents(spark, ["call +4111 1111 1111 111 now a@b.cd"])).collect()
    assert row.text == "call <phone> now <email>"
