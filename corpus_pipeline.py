"""From raw documents to token ids: the stages of a training corpus in order.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
stored and read again for the next stage. All stages but the last return
documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import tokens
from ledgerscope.llm.decontamination import drop_leaks
from ledgerscope.llm.jobs import SOURCE_WEIGHTS, read_table, tokenizer_definition
from ledgerscope.llm.mixing import in_mixed_order, mix_sources
from ledgerscope.llm.quality import keep_good_documents
from ledgerscope.llm.simhash import drop_near_duplicates
from ledgerscope.sources.tables import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, that of smallest id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold an item of the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, source_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Puts the documents in an order that mixes the sources by their weights."""
    return in_mixed_order(mix_sources(docs, SOURCE_WEIGHTS))


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Stores the token ids in the order in which the documents are stored.

    Returns where each document lies: ``doc_id, start, n_tokens, ids_crc32``.
    """
    stored = docs.select("doc_id", "text", F.struct(
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("file"),
        F.col("_metadata.row_index").alias("row")).alias("stored_at"))
    blocks = tokens.token_blocks(stored, tokenizer_definition(), order="stored_at")
    return tokens.stored_documents(materialize(blocks, "token-blocks"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token ids", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
