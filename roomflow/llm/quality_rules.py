"""Rules that tell running text from junk, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document, and its outcome is one bit of the column `failed`. A policy is a versioned set
of rules, so applying one, comparing two, or asking what a rule costs only reads bits and never the texts again.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roomflow.session import materialize

#: Words to a window; windows found twice or more in a text are repeated.
WINDOW = 5
SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\x0c\r"
_WORD_WITHOUT_LETTER = r"(?<![^ \t-\r])[^ \t-\r\p{L}]++(?![^ \t-\r])"

#: The failing condition of each rule over the measurements. A rule's place is its bit: add new ones at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "words_without_letters": "5 * n_letterless > n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 12 * n_words",
}
#: Rules of each version of the policy. Versions are never changed, so that a stored verdict can be explained later.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES),
}


def _row(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def measured(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `row` (a hash of id and text), and its measurements.

    n_words counts runs of characters other than ASCII blanks, word_chars the code points in them, n_symbols those of
    SYMBOLS, n_letterless the words without a letter, n_lines the lines that hold a word, n_dup_lines those equal to
    an earlier one, and n_repeat_words the words inside repeated windows.
    """
    rows = documents.select(F.col(doc_id).alias("id"), _row(doc_id, text).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    spaced = F.translate("_text", _BLANKS, " " * len(_BLANKS))
    rows = rows.select(
        "*", F.array_remove(F.split(spaced, " "), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.length(F.translate(line, _BLANKS, "")) > 0).alias("_lines"))
    last = F.size("_words") - WINDOW
    window = lambda i: F.slice("_words", i + 1, WINDOW)
    over_windows = lambda make: F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), make))
    rows = rows.withColumn("_hashes", over_windows(lambda i: F.xxhash64(window(i))))
    # Most texts have no two windows of one hash, so only the others sort their windows by spelling.
    spelled = over_windows(lambda i: F.struct(F.array_join(window(i), " ").alias("words"), i.alias("at")))
    rows = rows.withColumn("_sorted", F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.array_sort(spelled)))
    beside = lambda w, k: F.coalesce(F.get("_sorted", k)["words"] == w["words"], F.lit(False))
    twice = F.filter("_sorted", lambda w, k: beside(w, k - 1) | beside(w, k + 1))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda w: w["at"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, at: F.struct((at + WINDOW).alias("end"), (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n")), lambda done: done["n"])
    return rows.select(
        F.col("id").alias(doc_id), "row", F.size("_words").cast("long").alias("n_words"), F.length(F.translate("_text", _BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(_WORD_WITHOUT_LETTER)).cast("long").alias("n_letterless"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def bits(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def with_failures(rows: DataFrame) -> DataFrame:
    """The measurements with `failed`, which has the bit of every rule that the row fails."""
    failed = sum((F.when(F.expr(condition), 1 << k).otherwise(0) for k, condition in enumerate(RULES.values())), F.lit(0))
    return rows.withColumn("failed", failed.cast("long"))


def ledger(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `row`, the measurements, and the failure bits.

    The ledger is written once, so filters on it read bits and don't measure texts again. A null text counts as empty
    and fails for its few words. Repeated rows come back each time; other columns are ignored; an empty table gives
    no rows.
    """
    return materialize(with_failures(measured(documents, doc_id, text)))


def passes(version: int = max(POLICIES), failed: str = "failed") -> Column:
    """Whether a row of the ledger fails no rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(bits(POLICIES[version]))) == 0


def keep_passing(documents: DataFrame, entries: DataFrame, version: int = max(POLICIES), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of a ledger that pass a policy, all columns as they were."""
    failing = entries.where(~passes(version)).select(F.col("row").alias("_row"))
    return documents.withColumn("_row", _row(doc_id, text)).join(failing, "_row", "left_anti").select(documents.columns)


def ablations(entries: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """What each rule of a policy does to a ledger: rows that fail it, and rows that would pass without it.

    The ledger is counted once by its failure bits, which gives at most one row for each combination of rules.
    """
    rules = POLICIES[version]
    counted = entries.groupBy(F.col("failed").bitwiseAND(F.lit(bits(rules))).alias("failed")).count()
    each = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(bits((rule,))).cast("long").alias("bit")) for rule in rules))).alias("r")
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    bit = F.col("r.bit")
    return counted.select("failed", "count", each).groupBy(F.col("r.rule").alias("rule")).agg(
        total(F.col("failed").bitwiseAND(bit) != 0).alias("fails"), total(F.col("failed") == bit).alias("fails_alone"))
