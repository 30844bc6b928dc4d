"""Data-quality queries over the export, the drained batch and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlake.operators import contract, quality
from supportlake.workspace import fresh_dir, read_table


def expect_not_null_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nulls in each ticket column of the raw export, one check per column."""
    return quality.not_null_report(read_table(spark, sf_dir, "tweet_export"))


def expect_unique_silver_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of silver whose tweet_id is repeated (every row of a group counts)."""
    return quality.unique_report(read_table(spark, sf_dir, "silver_tickets"))


def expect_text_length_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver texts outside 5 to 5,000 code points."""
    return quality.length_report(read_table(spark, sf_dir, "silver_tickets"))


def silver_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six-check suite over the kept silver table."""
    return quality.validate_suite(read_table(spark, sf_dir, "silver_tickets"))


def validate_ticket_quality(spark: SparkSession, sf_dir: str, on_failure: str = "report") -> DataFrame:
    """The six-check suite over the drained batch of valid tickets, stored as a table."""
    batch = contract.enforce_contract(read_table(spark, sf_dir, "topic_messages"))
    path = fresh_dir(spark, "quality_report")
    quality.validate_suite(batch).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    if on_failure == "raise" and not report.where("not success").isEmpty():
        raise ValueError("the ticket quality suite failed")
    return report


def duplicate_ticket_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver tweet_ids on two or more rows, with distinct texts and authors."""
    return quality.duplicate_groups(read_table(spark, sf_dir, "silver_tickets"))


def text_length_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver rows whose text breaks the length bounds, and which bound."""
    return quality.length_outliers(read_table(spark, sf_dir, "silver_tickets"))
