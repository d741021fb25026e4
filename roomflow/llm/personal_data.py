"""Finds personal data and the words that give it away, and takes both out of texts.

E-mail and IP addresses, card and phone numbers are found by pattern. A word near such a value can reveal it as well:
where the corpus shows that a word stands almost only beside one value, reading the word tells most of what the value
would. The share of a value's information that a word discloses is their pointwise mutual information over the
value's own information content, both from document counts over the whole corpus:

    disclosure = log2(both * all / (value * word)) / log2(all / value)

Words that disclose much are replaced by a general term, and those that disclose nearly everything are removed,
wherever they stand in the corpus.
Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roomflow.session import materialize

#: Patterns by kind, in the order of output. Lookbehinds and possessive repeats only save time: every match is the
#: leftmost one of [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, of four numbers with dots between, of a number
#: of 16 to 19 digits with single blanks or hyphens between, and of a plus sign with digits and ().- after it.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_TO_255 = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: Characters on each side of a value in which words count as near.
NEAR = 60
#: Different texts in which a word must stand near a value before its counts mean anything.
SUPPORT = 3
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
#: Words sent to every task to be found in texts; more are joined over a shuffle.
BROADCAST_WORDS = 500_000
#: One document in so many is looked through first, to find the frequent words.
FIRST_LOOK = 16
_WORD = r"\p{L}{3,}+"
_SPAN = "struct<kind: string, start: int, end: int, value: string, before: string, after: string>"


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is such a value."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(_TO_255),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def located(text: Column, pieces: Column, matches: Column) -> Column:
    """The matches of a pattern with their places in the text; `pieces` is the text split by the same pattern.

    Places count code points from 0, ends exclusive. `before` and `after` are the characters beside a match, cut at
    other matches, and one more than NEAR where there are more.
    """
    parts = F.transform(matches, lambda m, i: F.struct(F.get(pieces, i).alias("left"), m.alias("value"), F.get(pieces, i + 1).alias("right")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["left"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.right(part["left"], F.lit(NEAR + 1)).alias("before"), F.left(part["right"], F.lit(NEAR + 1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    none = F.array().cast("array<struct<start: int, end: int, value: string, before: string, after: string>>")
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])


def valid_spans(kind: str, places: Column) -> Column:
    """The located matches that are values of the kind, with the kind's name."""
    valid = F.filter(places, lambda s: is_valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), *(s[c].alias(c) for c in ("start", "end", "value", "before", "after"))))


def pattern_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """The table with `spans`: personal data found by pattern, by kind and place. Null texts have none."""
    none = F.array().cast("array<string>")
    hints = {"email": "@", "phone": "+", "ip": ".", "card": ""}
    content = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumns({
        f"_{kind}": F.when(F.contains(content, F.lit(hints[kind])), F.regexp_extract_all(content, F.lit(pattern), F.lit(0))).otherwise(none)
        for kind, pattern in PATTERNS.items()})
    spans = []
    for kind, pattern in PATTERNS.items():
        places = F.when(F.size(f"_{kind}") > 0, located(content, F.split(content, pattern, -1), F.col(f"_{kind}")))
        spans.append(F.coalesce(valid_spans(kind, places), F.array().cast(f"array<{_SPAN}>")))
    return found.withColumn("spans", F.concat(*spans)).drop(*(f"_{kind}" for kind in PATTERNS))


def nearby_words(found: DataFrame) -> DataFrame:
    """A row for each whole word near each value: row, value (with its kind), word, and the text's hash."""
    one = found.where(F.size("spans") > 0).select("row", "text_hash", F.col("spans").alias("all"), F.explode("spans").alias("s"))
    whole = lambda side, cut: F.when(F.length(side) > NEAR, F.regexp_replace(side, cut, "")).otherwise(F.col(side))
    before, after = whole("s.before", r"^\p{L}+"), whole("s.after", r"\p{L}+$")
    sides = F.array(
        F.struct(before.alias("text"), (F.col("s.start") - F.length(before)).alias("from")),
        F.struct(after.alias("text"), F.col("s.end").alias("from")))
    side = one.select("row", "text_hash", "all", F.concat_ws(":", "s.kind", F.lower("s.value")).alias("value"), F.explode(sides).alias("side"))
    text = F.col("side.text")
    words = side.withColumn("word", F.explode(located(text, F.split(text, _WORD, -1), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))))
    start, end = F.col("side.from") + F.col("word.start"), F.col("side.from") + F.col("word.end")
    return (
        words.select("row", "text_hash", "all", "value", F.lower("word.value").alias("word"), start.alias("start"), end.alias("end"))
        .where(~F.exists("all", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))).drop("all", "start", "end")
    )


def disclosure(with_both: Column, with_value: Column, with_word: Column, total: int) -> Column:
    """The share of a value's information that a word gives, from numbers of documents."""
    everything = F.lit(float(max(total, 1)))
    return F.log2(F.least(with_both, with_word) * everything / (with_value * with_word)) / F.log2(everything / with_value)


def sent_if_few(rows: DataFrame, n_words: int) -> DataFrame:
    """The rows, to be sent to every task if they hold at most BROADCAST_WORDS words."""
    return F.broadcast(rows) if n_words <= BROADCAST_WORDS else rows


def count_words(documents: DataFrame, words: DataFrame, text: str) -> DataFrame:
    """In how many documents each of the words stands, as `n`."""
    own = documents.select(F.explode(F.array_distinct(F.split(F.lower(F.col(text)), r"[^\p{L}]+"))).alias("word"))
    return own.join(sent_if_few(words, words.count()), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))


def disclosing_words(near: DataFrame, documents: DataFrame, text: str = "text", support: int = SUPPORT, least: float = GENERALISE_FROM) -> DataFrame:
    """Pairs of value and word with `disclosure`, the share of the value's information that the word gives.

    The more documents have a word, the less it discloses. So words that are too frequent already near values, or in
    every FIRST_LOOK-th document, need not be counted over the whole corpus. Copies of a whole text count as one towards
    `support`.
    """
    total = documents.count()
    with_value = near.select("value", "row").distinct().groupBy("value").agg(F.count("*").alias("with_value")).where(F.col("with_value") < total)
    near_values = near.select("word", "row").distinct().groupBy("word").agg(F.count("*").alias("with_word"))
    pairs = near.select("value", "word", "row", "text_hash").distinct().groupBy("value", "word", "text_hash").agg(F.count("*").alias("rows"))
    pairs = pairs.groupBy("value", "word").agg(F.count("*").alias("texts"), F.sum("rows").alias("with_both")).where(F.col("texts") >= support)
    found = disclosure(F.col("with_both"), F.col("with_value"), F.col("with_word"), total)
    pairs = materialize(pairs.join(with_value, "value").join(near_values, "word").where(found >= least))
    for some in (documents.where(F.pmod("row", F.lit(FIRST_LOOK)) == 0), documents):
        counted = count_words(some, pairs.select("word").distinct(), text)
        pairs = pairs.join(counted, "word", "left").withColumn("with_word", F.greatest("with_word", "n")).drop("n")
        pairs = materialize(pairs.where(found >= least))
    return pairs.select("value", "word", found.alias("disclosure"))


def places_of(telling: DataFrame, documents: DataFrame, text: str = "text") -> DataFrame:
    """Every place where a disclosing word stands in any text: row, and `words` with start, end, word and disclosure."""
    telling = telling.groupBy("word").agg(F.max("disclosure").alias("disclosure"))
    written = F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(_WORD), F.lit(0)))
    own = documents.select("row", F.explode(written).alias("written")).withColumn("word", F.lower("written"))
    own = own.join(sent_if_few(telling, telling.count()), "word").groupBy("row").agg(F.map_from_entries(F.collect_set(F.struct("written", "disclosure"))).alias("own"))
    own = materialize(own)
    texts = documents.join(sent_if_few(own, own.agg(F.sum(F.size("own"))).first()[0] or 0), "row")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys("own"), "|"), F.lit(r")(?!\p{L})"))
    places = located(F.col(text), F.split(F.col(text), pattern, -1), F.regexp_extract_all(F.col(text), pattern, F.lit(0)))
    words = F.transform(places, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("word"), F.col("own")[s["value"]].alias("disclosure")))
    return texts.select("row", words.alias("words")).groupBy("row").agg(F.first("words").alias("words"))


def personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `row` (a hash of id and text), and `spans`: kind, start, end, value, disclosure.

    Kinds are email, ip, card and phone, in this order and by place, then `word` for every word that discloses
    a value, also far from it or in other documents. Null texts have no spans; equal rows get equal spans; other columns are ignored.
    """
    source = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row"))
    found = materialize(pattern_spans(source).select("id", "row", F.xxhash64("text").alias("text_hash"), "spans"))
    near = materialize(nearby_words(found))
    extra = places_of(materialize(disclosing_words(near, source)), source)
    as_span = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.lit(1.0).alias("disclosure"))
    as_word = lambda s: F.struct(F.lit("word").alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["word"].alias("value"), s["disclosure"].alias("disclosure"))
    apart = F.filter("words", lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"])))
    words = F.coalesce(F.transform(apart, as_word), F.array().cast("array<struct<kind: string, start: int, end: int, value: string, disclosure: double>>"))
    return found.join(extra, "row", "left").select(F.col("id").alias(doc_id), "row", F.concat(F.transform("spans", as_span), words).alias("spans"))


def sanitised(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", remove_from: float = REMOVE_FROM) -> DataFrame:
    """The documents with personal data taken out of their texts, all other columns as they were.

    Values become their kind in angle brackets, disclosing words become <word>, and words that disclose at least
    `remove_from` of a value go altogether. Spans that overlap are replaced as one.
    """
    spans = personal_data(documents, doc_id, text).where(F.size("spans") > 0).groupBy("row").agg(F.first("spans").alias("spans"))
    marks = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.when((s["kind"] == "word") & (s["disclosure"] >= remove_from), "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">"))).alias("by"))))
    content, size = F.col(f"_all.{text}"), F.length(F.col(f"_all.{text}"))

    def step(done: Column, mark: Column) -> Column:
        fresh = mark["start"] >= done["at"]
        kept = F.substring(content, done["at"] + 1, F.greatest(mark["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], mark["end"]).alias("at"),
                        F.when(fresh, F.concat(done["text"], F.array(kept, mark["by"]))).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("text"))
    clean = F.aggregate("_marks", start, step, lambda done: F.concat(F.array_join(done["text"], ""), F.substring(content, done["at"] + 1, size)))
    rows = documents.select(F.struct("*").alias("_all"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row"))
    joined = rows.join(spans.select("row", marks.alias("_marks")), "row", "left")
    return joined.select(*(F.when(F.col("_marks").isNull(), content).otherwise(clean).alias(c) if c == text else F.col(f"_all.`{c}`") for c in documents.columns))
