"""Bronze, silver and gold zones kept as folders of Parquet (or another format).

Zones are versioned: each write goes to a new ``v<number>`` folder and
readers take the highest committed one, so a job never overwrites the table
it is reading, and a replayed write simply rewrites the same version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"


def overwrite_zone(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace the zone's content with ``df`` and return the zone read back.

    The new content is written beside the old one, which readers see until the write has finished, or for good if it
    fails.
    """
    versions = committed_versions(df.sparkSession, path)
    return write_version(df, path, versions[-1] + 1 if versions else 1, fmt)


def create_empty_zone(like: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """A zero-row zone with ``like``'s columns and types, in place of any previous content."""
    return overwrite_zone(like.limit(0), path, fmt)


def scan_zone(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """A zone's current content; a folder without versions is read as it is."""
    versions = committed_versions(spark, path)
    return spark.read.format(fmt).load(version_path(path, versions[-1]) if versions else path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = _fs(spark, path)
    return fs.exists(root)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's files and folders; none if it doesn't exist."""
    fs, root, _ = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, file, jvm = _fs(spark, path)
    stream = fs.open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which others see whole or not at all; an existing one is an error."""
    fs, file, jvm = _fs(spark, path)
    part = jvm.org.apache.hadoop.fs.Path(file.getParent(), f".{uuid.uuid4().hex}")
    stream = fs.create(part, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(file) or not fs.rename(part, file):
        raise FileExistsError(path)


def committed_versions(spark: SparkSession, zone: str) -> list[int]:
    """Versions of a zone whose write finished (they hold a _SUCCESS marker)."""
    fs, root, jvm = _fs(spark, zone)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(zone: str, version: int) -> str:
    return f"{zone.rstrip('/')}/v{version:010d}"


def read_version(spark: SparkSession, zone: str, version: int | None = None,
                 fmt: str = DEFAULT_FORMAT) -> DataFrame | None:
    """The given (default: latest committed) version, or None if there is none."""
    versions = committed_versions(spark, zone)
    if version is None:
        if not versions:
            return None
        version = versions[-1]
    elif version not in versions:
        return None
    return spark.read.format(fmt).load(version_path(zone, version))


def write_version(df: DataFrame, zone: str, version: int, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write one version of a zone (idempotent: a replay rewrites the same folder)."""
    path = version_path(zone, version)
    df.write.format(fmt).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).load(path)
