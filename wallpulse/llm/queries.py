"""Corpus jobs over the tables of a data root; each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination,
    near_duplicates,
    packing,
    page_text,
    quality_rules,
    repeated_text,
    secrets,
    token_counts,
    token_records,
    toxicity,
    url_rules,
    whitening,
)
from .storage import new_folder
from .tokenizer import tokenizer_file

END_ID = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def record_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as a token record, and report each from the files read back."""
    path = new_folder(spark, "token-records")
    token_records.write_records(table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    token_records.write_index(spark, path)
    return token_records.read_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of 4,096 tokens filled with related documents."""
    return packing.pack_documents(
        table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID, 4096, with_ids=False
    )


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    return token_counts.token_counts(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), words=3, percent=85)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """The rule ledger of all documents, with the verdict of the latest policy."""
    ledger = quality_rules.rule_ledger(table(spark, root, "documents"))
    base = ~quality_rules.passes(quality_rules.BASE)
    latest = quality_rules.POLICIES[max(quality_rules.POLICIES)]
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        (~base & quality_rules.passes(latest)).alias("kept"), "n_lines", "n_exclamations", "failures",
    )


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how much of them it is."""
    found = decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and random strings in every document, with their places."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in secrets.KINDS])
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["a"].cast("string"), s["b"].cast("string"))), ","
    )
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


#: The site's rules for pages: host, path and action.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """The rule that decides on each page's address, and its verdict."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, action string")
    return url_rules.judge_urls(table(spark, root, "pages"), rules).drop("url")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    scored = toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"), threshold=0.3)
    return scored.select("doc_id", "held_out", "score", "predicted")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text."""
    return page_text.extract_text(table(spark, root, "pages"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding on the four directions of greatest variance, a row per direction."""
    rows = whitening.whiten(table(spark, root, "embeddings"), "embedding", components=4)
    entries = F.arrays_zip("whitened", "explained")
    return rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(entries).alias("at", "e")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "e.whitened", "e.explained", "identity_error",
    )


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    found = repeated_text.repeated_spans(table(spark, root, "documents"), 50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
    )
