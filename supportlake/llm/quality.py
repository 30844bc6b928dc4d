"""Text quality from compression: a text that compresses better with good examples than with bad ones is good.

Two raw-content zstandard dictionaries hold labelled texts, one good and one bad. A text is compressed in
windows with each, and the difference of the two sizes, divided by the text's length, is calibrated to a
probability on labelled texts that are in neither dictionary. The overall compression ratio takes part in the
calibration, since a text that only repeats itself shrinks alike with any dictionary.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import fit_logistic, fit_monotone, logistic

DICTIONARY_BYTES = 1 << 18
WINDOW_BYTES = 1 << 11
EXCERPT_BYTES = 300  # a stretch of a text in a dictionary


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, window_log=19, hash_log=17, chain_log=17,
        search_log=3, min_match=4, strategy=zstandard.STRATEGY_LAZY,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _features(good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor, text: str | None) -> tuple[float, float]:
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0, 1.0
    sizes = [0, 0]
    for start in range(0, len(data), WINDOW_BYTES):
        window = data[start : start + WINDOW_BYTES]
        sizes[0] += len(good.compress(window))
        sizes[1] += len(bad.compress(window))
    return (sizes[1] - sizes[0]) / len(data), min(sizes) / len(data)


def _expand(x: np.ndarray) -> np.ndarray:
    """Scaled difference and ratio with their squares and product, for a curved boundary."""
    d, r = np.clip(x[:, 0] * 10, -5, 5), np.clip(x[:, 1], 0, 1.5)
    return np.column_stack([d, r, d * d, r * r, d * r])


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def scores(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(self.good), _compressor(self.bad)
        for batch in texts:
            x = np.array([_features(good, bad, t) for t in batch], dtype=float).reshape(-1, 2)
            yield pd.Series(np.interp(logistic(_expand(x), self.weights), *self.curve))


def _stretches(texts: list[bytes]) -> Iterator[bytes]:
    """A stretch from anywhere in each text, then another of each, until all texts are used up."""
    rng = random.Random(0)
    left = [(text, rng.sample(starts := range(0, len(text), EXCERPT_BYTES), len(starts))) for text in texts]
    while left := [(text, starts) for text, starts in left if starts]:
        for text, starts in left:
            start = starts.pop()
            yield text[start : start + EXCERPT_BYTES]


def train(samples: list[tuple[str, int]]) -> QualityModel:
    """Fit on (text, label) pairs, label 1 meaning good. Every other text fills the dictionaries, the rest calibrate.

    Texts are taken in the order of a hash, whatever the order of the samples, and both dictionaries get the same size,
    so that neither lacks texts of some kind that the other has.
    Without any sample the model answers 0.5 for every text; with one class only, it answers that class.
    """
    mixed = sorted(samples, key=lambda s: (crc32(s[0].encode("utf-8", "replace")), s))
    halves = mixed[::2], mixed[1::2]

    def content(label: int) -> bytes:
        texts = [t.encode("utf-8", "replace") for t, y in halves[0] if y == label]
        return b"\n".join(_stretches(texts))[:DICTIONARY_BYTES]

    good, bad = content(1), content(0)
    size = min(len(good), len(bad))
    good, bad = (data[:size].ljust(8, b"\n") for data in (good, bad))
    if not halves[1]:
        return QualityModel(good, bad, np.zeros(6), (np.array([0.5]), np.array([0.5])))
    compressors = _compressor(good), _compressor(bad)
    x = np.array([_features(*compressors, t) for t, _ in halves[1]])
    y = np.array([label for _, label in halves[1]], dtype=float)
    weights = fit_logistic(_expand(x), y)
    return QualityModel(good, bad, weights, fit_monotone(logistic(_expand(x), weights), y))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good, from its whole length; null and empty texts share one score."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from model.scores(texts)

    return F.pandas_udf(score, "double")(text)


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for each row, repeated rows included."""
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
