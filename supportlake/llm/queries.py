"""The corpus operators over the tables of a folder, with their usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.llm import (
    credentials, decontamination, hosts, identifiers, merkle, mixing, packing, quality, simhash, toxicity, warc,
)
from supportlake.llm.common import held_out, labelled_sample
from supportlake.workspace import read_table

SAMPLE_ROWS = 8000
EXCERPT_CHARS = 16_384
RULES = (
    hosts.Rule("allow", "org", "/"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = (3, 1, 2)


def _sample(spark: SparkSession, tables_dir: str, label: str) -> list[tuple[str, int]]:
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return labelled_sample(docs, labels, label, SAMPLE_ROWS, EXCERPT_CHARS)


def train_quality(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    return quality.train(_sample(spark, tables_dir, "quality"))


def train_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train(_sample(spark, tables_dir, "toxic"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, from a model trained on labelled ones that are not held out."""
    scored = quality.score_documents(read_table(spark, tables_dir, "documents"), train_quality(spark, tables_dir))
    return scored.withColumn("held_out", held_out(F.col("doc_id")))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal identifiers in every document."""
    return identifiers.identifier_report(read_table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page, by rule or by the trust in its host."""
    return hosts.judge_pages(read_table(spark, tables_dir, "pages"), RULES)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, from a model trained on labelled ones that are not held out."""
    scored = toxicity.score_documents(read_table(spark, tables_dir, "documents"), train_toxicity(spark, tables_dir))
    return scored.withColumn("held_out", held_out(F.col("doc_id")))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.secret_report(read_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents"), packing.default_tokenizer())


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark."""
    tables = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.contamination_report(*tables)


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return merkle.edit_report(read_table(spark, tables_dir, "documents"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of half as many words again as all documents have."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
