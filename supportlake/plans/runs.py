"""Reports over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supportlake.operators import runlog
from supportlake.workspace import read_table


def run_status_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per run: job, start, end, final state, duration, rows written."""
    return runlog.run_status(read_table(spark, sf_dir, "run_events"))


def job_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per job: completed, failed and unfinished runs and the last success."""
    return runlog.job_summary(run_status_per_run(spark, sf_dir))


def dataset_lineage_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which job read which dataset to write which, from successful runs."""
    return runlog.lineage_edges(read_table(spark, sf_dir, "run_events"))
