"""The text operators applied to the tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.

Each job takes the session and the folder that holds the tables, runs one operator over a whole table and returns its
result as ids, counts, scores and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roomflow.llm import byte_pairs, collocations, decontamination, language, neighbours, personal_data, quality, quality_rules, shards, simhash, url_filter
from roomflow.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the byte-level vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or words that give it away: counts by kind, all spans, and a digest."""
    found = personal_data.personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind) for kind in (*personal_data.PATTERNS, "word")),
        _sha256(written(F.filter("spans", lambda s: s["kind"] != "word"))).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def grade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rated documents with one grade each: 0 toxic, 1 of low quality, 2 good."""
    labels = read_table(spark, data_dir, "labels")
    return labels.select("doc_id", quality.grade_of(F.col("quality"), F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade, its chance of the top grade, and whether it is good enough to keep."""
    documents = read_table(spark, data_dir, "documents")
    return quality.grade_documents(documents, quality.train(documents, grade_ratings(spark, data_dir)))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a benchmark passage, and which items they come from."""
    found = decontamination.find_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), _sha256(F.array_join(items, ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"))


def token_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Each document's number of tokens, a digest of their ids, and one of the bytes that the ids decode to."""
    decoded = byte_pairs.decode(byte_pairs.encode(documents, ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    return token_digests(read_table(spark, data_dir, "documents"), vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's guessed language; a third of the documents is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    documents = read_table(spark, data_dir, "documents")
    model = language.train(documents.where(~held_out))
    return language.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: Hosts and paths whose pages are allowed or blocked; the longest that fits a URL decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule; URLs off the list are allowed."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), listed)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 16 shards: each one's shard, place, size and checksum, and its shard if there were 17."""
    documents = read_table(spark, data_dir, "documents")
    placed = shards.shuffled_shards(documents, F.octet_length("text") + 1, 16)
    doc_id, text = F.col("record.doc_id"), F.coalesce("record.text", F.lit(""))
    return placed.select(
        doc_id.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), shards.shard_of(doc_id, 17).alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements, whether the two basic rules reject it, and whether it passes the newest policy."""
    found = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (~quality_rules.passes(1)).alias("base_failed"), quality_rules.passes().alias("kept"), "failed")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most."""
    found = collocations.collocations(read_table(spark, data_dir, "documents"), 2000)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
