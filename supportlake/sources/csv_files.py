"""Headed CSV folders that round-trip free text exactly.

Quoted newlines, doubled quotes, outer spaces, leading zeros and non-ASCII
survive a write and a read. Nulls and empty strings stay apart: an empty
string is written as ``""`` and a null as nothing; the reader maps the
unquoted empty field to null through a sentinel null token and keeps the
quoted one as an empty string. (A field whose whole value equals the
sentinel, two control characters, would read back as null.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NULL_TOKEN = "\u0000\u0001"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",  # a header that differs from the schema is an error
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a headed CSV folder, replacing what was there."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, **extra) -> DataFrame:
    """Read a headed CSV folder (or file glob) with a declared schema, which its header must match."""
    return spark.read.schema(schema).options(**READ_OPTIONS).options(**extra).csv(path)


def scan_csv_tree(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every ``*.csv`` file at any depth under ``root``, with its file path.

    Files of other kinds are skipped. A tree without any CSV file is an
    error, not an empty table.
    """
    df = read_csv(spark, root, schema, recursiveFileLookup="true", pathGlobFilter="*.csv")
    if not df.inputFiles():
        raise FileNotFoundError(f"no CSV file under {root}")
    return df.select("*", F.col("_metadata.file_path").alias("file_path"))


def follow_csv_tree(spark: SparkSession, root: str, schema: StructType, table: str, checkpoint: str) -> DataFrame:
    """Append the ``*.csv`` files that have come under ``root`` since the last call to a Parquet ``table``; returns it.

    The checkpoint remembers which files were read, so none is read or appended twice.
    """
    new = spark.readStream.schema(schema).options(**READ_OPTIONS).options(
        recursiveFileLookup="true", pathGlobFilter="*.csv").csv(root)
    rows = new.select("*", F.col("_metadata.file_path").alias("file_path"))
    query = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table)
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(table)
