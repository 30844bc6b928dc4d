"""Small helpers that the corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.workspace import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, so that later steps never recompute it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once for each row, however often later expressions refer to them.

    Without the one-row generator, Spark copies an expression to each place that uses it, even into a lambda.
    """
    made = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.explode(F.array(made)).alias("_made")).select(*df.columns, "_made.*")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents kept for testing; a null id is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, excerpt: int
) -> list[tuple[str, int]]:
    """At most ``rows`` labelled texts outside the held-out fifth, each cut to ``excerpt`` characters.

    The labels are drawn first, by the hash of their id, so only a table of bounded size is broadcast and the
    documents are not shuffled. Equal excerpts count once.
    """
    drawn = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"))
        .where(~held_out(F.col("_id")) & F.col("_label").isin(0, 1))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(rows)
    )
    texts = (
        docs.select(F.col("doc_id").alias("_id"), F.substring("text", 1, excerpt).alias("_text"))
        .join(F.broadcast(drawn), "_id")
        .where(F.length("_text") > 0)
        .select("_text", "_label")
    )
    return sorted({(r["_text"], r["_label"]) for r in texts.toLocalIterator()})


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 100) -> np.ndarray:
    """Weights of a logistic regression by damped Newton steps; the first weight is the intercept."""
    a = np.column_stack([np.ones(len(x)), x])

    def loss(w: np.ndarray) -> float:
        z = a @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + ridge * w @ w / 2)

    w = np.zeros(a.shape[1])
    for _ in range(steps):
        p = logistic(x, w)
        hessian = (a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, a.T @ (y - p) - ridge * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(w[0] + x @ w[1:], -30, 30)))


def fit_monotone(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of a non-decreasing calibration curve through 0/1 labels, for ``np.interp``.

    Rows with equal values form a pool, and neighbouring pools are joined until their label rates rise with ``x``. Each
    pool counts half a positive and half a negative more than it has, so that no probability is 0 or 1.
    """
    pools: list[list[float]] = []  # positives, rows, lowest x, highest x
    values, place = np.unique(x, return_inverse=True)
    positives, counts = np.bincount(place, y, len(values)), np.bincount(place, minlength=len(values))
    for value, positive, count in zip(values.tolist(), positives.tolist(), counts.tolist(), strict=True):
        pools.append([positive, count, value, value])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            hits, rows, _, highest = pools.pop()
            pools[-1] = [pools[-1][0] + hits, pools[-1][1] + rows, pools[-1][2], highest]
    edges = np.array([edge for _, _, lowest, highest in pools for edge in (lowest, highest)])
    rates = np.array([(hits + 0.5) / (rows + 1) for hits, rows, _, _ in pools])
    return edges, np.repeat(np.maximum.accumulate(rates), 2)
