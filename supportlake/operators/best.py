"""The best documents of many questions, found in one pass over the documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Found documents wait in at most this many pieces, since small arrays take far more memory than what they hold.
MOST_WAITING = 50_000


class Best:
    """The k best documents so far of each question, by rounded score, then lower id.

    Scores come in blocks. One comparison drops those below a question's k-th best; the others wait and are merged many
    at a time. Memory grows with the questions, not with the documents.
    """

    def __init__(self, questions: int, k: int, decimals: int):
        self.k, self.decimals = k, decimals
        self.scores = np.full((questions, k), -np.inf)
        self.ids = np.full((questions, k), np.iinfo(np.int64).max)
        # A lower score can't be among the k best. A score of minus infinity never is.
        self.floor = np.full(questions, np.finfo(np.float64).min)
        self._margin = 0.51 * 10.0 ** -decimals
        self._waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._count = 0

    def offer(self, questions: slice | np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``scores`` of the documents ``ids`` (rows) for some ``questions`` (columns)."""
        width = scores.shape[1]
        found = np.flatnonzero(scores >= self.floor[questions])
        if len(found) > self.k * width and len(ids) > self.k:
            least = np.partition(scores, -self.k, axis=0)[-self.k] - 2 * self._margin
            found = np.flatnonzero(scores >= np.maximum(least, self.floor[questions]))
        if not len(found):
            return
        row, column = np.divmod(found, width)
        question = column + questions.start if isinstance(questions, slice) else questions[column]
        score, number = scores.ravel()[found], ids[row]
        better = self.is_better(question, score, number)
        if not better.any():
            return
        self.add(question[better], score[better], number[better])

    def is_better(self, question: np.ndarray, score: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Whether documents come before the question's k-th best of those merged so far."""
        rounded, last = np.round(score, self.decimals), np.round(self.scores[question, -1], self.decimals)
        return (rounded > last) | ((rounded == last) & (number < self.ids[question, -1]))

    def add(self, question: np.ndarray, score: np.ndarray, number: np.ndarray) -> None:
        """Take in single scores: the question, the score and the document's id of each."""
        self._waiting.append((question, score, number))
        self._count += len(score)
        if self._count >= self.scores.size or len(self._waiting) >= MOST_WAITING:
            self.settle()

    def settle(self) -> None:
        """Merge what waits, so that ``floor`` takes it into account."""
        if not self._waiting:
            return
        question, score, number = (np.concatenate(part) for part in zip(*self._waiting))
        self._waiting, self._count = [], 0
        touched = np.unique(question)
        question = np.concatenate([question, np.repeat(touched, self.k)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        number = np.concatenate([number, self.ids[touched].ravel()])
        order = np.lexsort((number, -np.round(score, self.decimals), question))
        question, score, number = question[order], score[order], number[order]
        first = np.searchsorted(question, touched)[:, None] + np.arange(self.k)
        self.scores[touched], self.ids[touched] = score[first], number[first]
        last = np.round(self.scores[touched, -1], self.decimals) - self._margin
        self.floor[touched] = np.maximum(last, np.finfo(np.float64).min)

    def batch(self, q_ids: np.ndarray, names: list[str]) -> pa.RecordBatch:
        """(question, document, score) of all that were found."""
        self.settle()
        found = self.scores > -np.inf
        columns = [np.broadcast_to(q_ids[:, None], found.shape)[found], self.ids[found], self.scores[found]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def spread(documents: DataFrame, key: str) -> DataFrame:
    """Deal documents out evenly over all cores.

    The number of partitions is stated: a little input makes a lot of work here, so adaptive execution must not merge
    them. Each partition returns k rows for a question, so there are only as many as keep the cores busy.
    """
    return documents.repartition(2 * documents.sparkSession.sparkContext.defaultParallelism, key)


def ranked(candidates: DataFrame, k: int, qkey: str, key: str, decimals: int) -> DataFrame:
    """The k best of each question's candidates with their rank; ties at ``decimals`` go by id.

    The rounded score is a column of its own: as part of the sort order it would be rounded for each comparison.
    """
    best = Window.partitionBy(qkey).orderBy(F.col("_rounded").desc(), F.col(key).asc())
    rounded = candidates.withColumn("_rounded", F.round("score", decimals))
    return rounded.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        qkey, F.col("rank").cast("int"), key, "score")
