"""Bronze, silver and gold zone queries, merges and the audited refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlake.operators import contract, tables
from supportlake.operators.chunking import chunk_tickets
from supportlake.operators.runlog import RunRecorder
from supportlake.plans.jobs import refresh_zones
from supportlake.schemas import TICKET_FIELDS, TICKET_SCHEMA
from supportlake.sources import csv_files, zones
from supportlake.sources.segments import Segments
from supportlake.workspace import fresh_dir, read_table, table_path

BATCH_KEEP = ("partition", "offset", "timestamp")


def _batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The drained batch: valid tickets with their message position and time."""
    return contract.enforce_contract(read_table(spark, sf_dir, "topic_messages"), keep=BATCH_KEEP)


def _silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "silver_tickets").select(*TICKET_FIELDS)


def _adopted_silver(spark: SparkSession, sf_dir: str, zone_dir: str) -> Segments:
    """Silver of new zones that starts from the stored table, without a copy of it."""
    silver = Segments(spark, f"{zone_dir}/silver")
    silver.adopt(tickets=table_path(sf_dir, "silver_tickets"))
    return silver


def overwrite_bronze_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace bronze with the drained batch, unchanged, and read it back."""
    return zones.overwrite_zone(_batch(spark, sf_dir).select(*TICKET_FIELDS), fresh_dir(spark, "bronze"))


def create_empty_silver_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A zero-row silver zone with the ticket schema."""
    like = _silver(spark, sf_dir).select(*[F.col(f.name).cast(f.dataType) for f in TICKET_SCHEMA.fields])
    return zones.create_empty_zone(like, fresh_dir(spark, "silver"))


def merge_latest_into_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver after upserting the latest version of each drained ticket; only these tickets are written."""
    silver = _adopted_silver(spark, sf_dir, fresh_dir(spark, "zones"))
    change = silver.change()
    change.replace(change.write("tickets", contract.latest_tickets(_batch(spark, sf_dir)).select(*TICKET_FIELDS)))
    return silver.read("tickets").select(*TICKET_FIELDS)


def full_refresh_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver recreated empty, then the whole batch merged in."""
    zone = fresh_dir(spark, "silver")
    empty = zones.create_empty_zone(_silver(spark, sf_dir), zone)
    return zones.overwrite_zone(tables.merge_upsert(empty, _batch(spark, sf_dir).select(*TICKET_FIELDS)), zone)


def merge_change_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows inserted, updated, replaced and kept by the silver merge."""
    src = contract.latest_tickets(_batch(spark, sf_dir))
    return tables.merge_change_summary(_silver(spark, sf_dir), src.select("tweet_id"))


def author_ticket_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gold table over silver, written to the gold zone."""
    return zones.overwrite_zone(tables.author_counts(_silver(spark, sf_dir)), fresh_dir(spark, "gold"))


def top_authors(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k authors with most silver tickets."""
    return tables.top_authors(tables.author_counts(_silver(spark, sf_dir)), k)


def refresh_medallion_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze from the batch, silver merged, gold rebuilt; returns gold."""
    zone_dir = fresh_dir(spark, "zones")
    _adopted_silver(spark, sf_dir, zone_dir)
    return refresh_zones(spark, _batch(spark, sf_dir), _silver(spark, sf_dir), zone_dir).gold


def silver_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver as a headed CSV folder, read back with the ticket schema."""
    path = fresh_dir(spark, "silver_csv")
    csv_files.write_csv(_silver(spark, sf_dir), path)
    return csv_files.read_csv(spark, path, TICKET_SCHEMA)


def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows produced by each ingest and indexing stage."""
    export = read_table(spark, sf_dir, "tweet_export")
    checked = contract.check_messages(read_table(spark, sf_dir, "topic_messages"))
    every = F.lit(True)
    return (
        tables.stage_counts(export, {"exported": every, "published": contract.is_publishable()})
        .unionByName(tables.stage_counts(
            checked, {"consumed": every, "validated": F.col("valid"), "rejected": ~F.col("valid")}))
        .unionByName(tables.stage_counts(chunk_tickets(_silver(spark, sf_dir)), {"chunked": every}))
    )


def audited_zone_refresh(spark: SparkSession, sf_dir: str, run_id: str | None = None,
                         job_namespace: str = "supportlake", job_name: str = "refresh_medallion_zones",
                         input_dataset: tuple[str, str] = ("topic", "customer_tickets"),
                         output_dataset: tuple[str, str] = ("zones", "silver"),
                         producer: str = "supportlake", schema_url: str = "supportlake/run-event/1",
                         clock=None, log_dir: str | None = None) -> DataFrame:
    """Run the zone refresh between START and COMPLETE (or FAIL) events; return them.

    Events are appended as new files of the run log in ``log_dir``; existing files are never rewritten. Without a
    folder, the log starts as a copy of the table ``run_events``.
    """
    if log_dir is None:
        log_dir = fresh_dir(spark, "run_log")
        read_table(spark, sf_dir, "run_events").write.parquet(log_dir)
    kwargs = {"clock": clock} if clock else {}
    rec = RunRecorder(spark, log_dir, job_namespace, job_name, [input_dataset], [output_dataset],
                      producer, schema_url, run_id, **kwargs)
    zone_dir = fresh_dir(spark, "zones")
    _adopted_silver(spark, sf_dir, zone_dir)

    def job() -> int:
        result = refresh_zones(spark, _batch(spark, sf_dir), _silver(spark, sf_dir), zone_dir)
        return result.gold.agg(F.sum("count")).first()[0] or 0  # as many as silver has rows, without reading it again

    rec.run(job)
    return rec.events()
