"""Where jobs keep the tables, checkpoints and stream state they write.

Everything lives under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared, durable folder. Only a local session that has no such
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure RDD checkpoints use it too."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; point it at a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="supportlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/supportlake/{label}/{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder and read it back, so that later steps never recompute it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read one of the source tables kept as ``<name>.parquet`` in ``sf_dir``."""
    return spark.read.parquet(table_path(sf_dir, name))
