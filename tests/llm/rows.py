"""Small documents for the tests, made up for them: odd, repeated and plain texts in an invented vocabulary."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, spans string, component_id int"


def sentence(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ba", "re", "tion", "É", "mo", "Sü", "li")) for _ in range(draw.randint(1, 3))) for _ in range(words))


def texts() -> list[str | None]:
    plain = [sentence(40, k) for k in range(12)]
    odd = [None, "", " \t\n", "one", "two words", "!!! ???", "٣ 漢字 ﬁ İ\u0000x", "a" * 5000, ("word " * 30_000).strip()]
    return plain + odd + [plain[0]] * 3 + [plain[1] + " tail", plain[2].upper(), plain[3] + "\n" + plain[4]]


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    """Documents with extra columns whose names the operators use for their own results."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(k, t, None, f"src{k % 3}", None, "kept", None, 7) for k, t in enumerate(rows)], SCHEMA).repartition(3)
