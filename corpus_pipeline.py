"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns the documents it keeps, in the columns
they came in; the last one returns the packed sequences, a row per piece of a document.
``run`` writes every stage's result before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wallpulse.llm.decontamination import without_passages
from wallpulse.llm.near_duplicates import deduplicated
from wallpulse.llm.packing import pack_documents
from wallpulse.llm.quality_rules import POLICIES, accepted
from wallpulse.llm.queries import END_ID, table
from wallpulse.llm.secrets import redact
from wallpulse.llm.storage import new_folder, written
from wallpulse.llm.tokenizer import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail a rule of the latest quality policy."""
    return accepted(docs, POLICIES[max(POLICIES)])


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return deduplicated(docs, words=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return without_passages(docs, table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and random strings in the texts by a mark."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Fill sequences of 4,096 tokens with related documents."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID, 4096)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data root."""
    folder, docs = new_folder(spark, "corpus"), table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, root), folder, f"stage-{k}")
    return docs
