"""The operators applied to the tables of a source folder.

Every job takes ``(spark, source_dir)`` and returns one row per document, page
or finding. Tables are ``<source_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import tokens
from ledgerscope.llm.decontamination import find_leaks
from ledgerscope.llm.main_text import main_texts
from ledgerscope.llm.mixing import mix_sources
from ledgerscope.llm.periodic_runs import find_periodic_runs
from ledgerscope.llm.personal_data import find_personal_data
from ledgerscope.llm.quality import quality_measures
from ledgerscope.llm.secret_scan import find_secrets
from ledgerscope.llm.simhash import near_duplicate_groups
from ledgerscope.llm.url_filter import judge_urls
from ledgerscope.sources.tables import materialize

TOKENIZER = "byte_bpe_50k.json"

# Hosts and paths to leave out of a corpus, and exceptions from them.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Blocks of documents that each source gives to a cycle: the large crawl gets
# twice the share of a curated source.
SOURCE_WEIGHTS = {"src0": 2, **{f"src{i}": 1 for i in range(1, 20)}}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, source_dir, "pages")
    # The URL travels with the id, so that no join has to bring them together.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return main_texts(keyed, "page").select("page.*", "text", F.length("text").cast("long").alias("n_chars"))


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and the evidence."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document.

    ``spans`` lists ``kind:start:end``, ``scores`` their scores in the same
    order; ``base_sha256`` identifies the spans of the four counted kinds.
    """
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", *_span_columns(("email", "ip", "card", "phone")), F.col("spans.score").alias("scores"))


def _span_columns(counted: tuple[str, ...]) -> list[Column]:
    """How many spans each of the ``counted`` kinds has, the digest of these spans, and all."""
    def number(kind):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(
            spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    base = F.filter("spans", lambda span: span["kind"].isin(*counted))
    return [*map(number, counted), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")]


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and spans of credentials in every document; ``spans`` lists ``kind:start:end``.

    ``base_sha256`` identifies the spans of the three counted kinds."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", *_span_columns(("assign", "access", "hex")))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document when sources are mixed to ``SOURCE_WEIGHTS``."""
    mixed = mix_sources(read_table(spark, source_dir, "documents").select("doc_id", "source"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "source", "mixed_block", "mixed_place")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether ``URL_RULES`` allow every page: ``page_id, host, path, rule, verdict``."""
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer's file, by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def token_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the token ids of all documents and reads back where each one lies."""
    blocks = tokens.token_blocks(read_table(spark, source_dir, "documents"), tokenizer_definition())
    return tokens.stored_documents(materialize(blocks, "token-blocks"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    return quality_measures(read_table(spark, source_dir, "documents"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Where each document repeats itself with a fixed period.

    ``start, length, period, exponent_milli`` describe the run with the most
    periods, ``exponent_milli`` being a thousand times their number.
    ``runs_sha256`` and ``collapsed_sha256`` identify all runs and the text with
    one period of each left."""
    found = find_periodic_runs(docs)
    most = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("order"), run["start"].alias("start"),
        run["period"].alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
