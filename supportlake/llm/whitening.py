"""Whiten embeddings: turn them to uncorrelated components of equal variance.

Vectors are whole numbers, such as quantised embeddings, so equal ones can be grouped. Each distinct vector enters the
covariance once, weighted by its number of copies (or by one), is whitened once, and is then joined back to its rows.
Offsets from the mean are kept as exact whole numbers, ``n * x - sum``, until they are multiplied, so a large common
offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import saved
from supportlake.operators.joins import join_by_key

COMPONENTS = 32
LEAST_VARIANCE = 1e-12  # of the largest; components below have no variance but rounding errors
WHITENED = "key string, copies bigint, weight bigint, deviation decimal(38,0), whitened array<double>"
WHITENED_NAMES = ["key", "copies", "weight", "deviation", "whitened"]


@dataclass
class Whitening:
    """``rows`` has ``vec_id``, ``deviation`` and ``whitened``; ``explained`` is each component's part of all variance."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector and all its entries are neither null nor infinite nor NaN."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _offsets(values: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * values - sums``, exact for whole numbers: as Python's where 64 bits are too few."""
    if values.dtype.kind == "i" and max(int(values.max()), -int(values.min())) * n >= 2**62:
        values = values.astype(object)
    return values * n - sums


def _squares(offsets: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row."""
    if offsets.dtype != object and max(int(offsets.max()), -int(offsets.min())) ** 2 * offsets.shape[1] < 2**63:
        return pa.array((offsets**2).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(int(o) ** 2 for o in row)) for row in offsets.tolist()], pa.decimal128(38, 0))


def _sums(distinct: DataFrame, column: str) -> np.ndarray:
    """The weighted sum of each dimension, exact for whole numbers."""
    entries = distinct.select("weight", F.posexplode(column).alias("dimension", "entry"))
    rows = entries.groupBy("dimension").agg(F.sum(F.col("weight") * F.col("entry")).alias("total")).collect()
    return np.array([r["total"] for r in sorted(rows)])


def _covariance(distinct: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of the weighted vectors, centred before they are multiplied."""
    size = len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (_offsets(_matrix(batch.column(column)), n, sums) / n).astype(float)
            total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.record_batch({"dimension": pa.array(range(size), pa.int32()), "products": pa.array(total.tolist())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dimension": rows["dimension"][:1], "products": [np.sum(np.stack(rows["products"]), axis=0)]})

    parts = distinct.select("weight", column).mapInArrow(products, "dimension int, products array<double>")
    rows = parts.groupBy("dimension").applyInPandas(add, parts.schema).collect()
    return np.array([r["products"] for r in sorted(rows)]) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = True) -> Whitening:
    """Whiten the column ``vector``, arrays of whole numbers of one length, along its first principal components.

    With ``weigh_copies`` every row counts for mean and covariance, else every distinct vector. ``deviation`` is the sum
    over all dimensions of ``(n * x - sum)²``. Components without variance are 0 everywhere and stay out of
    ``identity_error``, the largest difference between the whitened vectors' covariance and the identity matrix.
    Rows without a vector are left out, as are empty vectors; vectors of several lengths are an error. Repeated rows stay.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    key = F.md5(F.concat_ws(",", F.col("vector").cast("array<string>"))).alias("key")
    keyed = vectors.where(F.size("vector") > 0).select("vec_id", "vector", key)
    weight = F.count(F.lit(1)) if weigh_copies else F.lit(1).cast("long")
    counted = keyed.groupBy("key", "vector").agg(F.count(F.lit(1)).alias("copies"), weight.alias("weight"))
    distinct = saved(counted, "distinct-vectors")
    n, shortest, longest = distinct.agg(F.sum("weight"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if n is None:
        rows = spark.createDataFrame([], "vec_id bigint, deviation decimal(38,0), whitened array<double>")
        return Whitening(rows, 0, [], 0.0)
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries")

    sums = _sums(distinct, "vector")
    variances, axes = np.linalg.eigh(_covariance(distinct, "vector", n, sums))
    variances, axes = variances[::-1].clip(0), axes[:, ::-1]
    varied = variances[:components] > LEAST_VARIANCE * variances[0]
    scaled = np.where(varied, axes[:, :components] / np.sqrt(np.where(varied, variances[:components], 1)), 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = _offsets(_matrix(batch.column("vector")), n, sums)
            whitened = pa.array(list((offsets / n).astype(float) @ scaled), pa.list_(pa.float64()))
            columns = [batch.column(name) for name in ("key", "copies", "weight")]
            yield pa.record_batch([*columns, _squares(offsets), whitened], WHITENED_NAMES)

    projected = saved(distinct.mapInArrow(project, WHITENED), "whitened-vectors")
    covariance = _covariance(projected, "whitened", n, _sums(projected, "whitened"))
    error = np.abs(covariance - np.eye(len(varied)))[varied][:, varied].max(initial=0)
    rows = join_by_key(saved(keyed.select("vec_id", "key"), "vector-keys"), projected, "key", "copies")
    explained = variances[:components] / (variances.sum() or 1)
    return Whitening(rows.select("vec_id", "deviation", "whitened"), n, explained.tolist(), float(error))
