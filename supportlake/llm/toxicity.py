"""Toxicity from compression distance: words that fit a toxic dictionary far better than an ordinary one.

Abuse is often one word in a long, harmless text, so the window that is compressed is a single word. Scripts without
spaces, and runs longer than any word, are cut into short windows from each character on. One raw-content
zstandard dictionary holds the words that mark toxic training texts, another the words of ordinary ones. A window's
evidence is the share of its size under the ordinary dictionary that the toxic one saves. A text counts as much as
its strongest window, and that evidence is calibrated to a probability on texts that are in neither dictionary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import getitem
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import fit_monotone

ORDINARY_WORDS = 8000
WORD_BYTES = 48
WINDOWS_BYTES = (6, 12)  # two and four characters of Chinese, Japanese or Thai
CACHED_WORDS = 200_000

# ASCII letters in lower case, digits and all bytes of other letters stay; the rest separates words.
_WORD_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
# Each byte of a word becomes three that also tell its place, so that dictionaries match words from their start and
# a letter that does not fit costs more than zstandard's own overhead.
_WIDENED = [[bytes((c, place + 1, c ^ 0x55)) for c in range(256)] for place in range(WORD_BYTES)]
_BEFORE, _AFTER = b"\xff" * 6, b"\xfe" * 6
# First bytes of letters in scripts without spaces: Chinese and Japanese, Thai and Lao, Burmese, Khmer.
_UNSPACED = re.compile(rb"[\xe3-\xe9]|\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|\xf0[\xa0-\xb3]")


def _windows(run: bytes) -> Iterator[bytes]:
    """The run itself if it is a word, or else its windows from each character on, which cover every byte."""
    if len(run) <= WORD_BYTES and not _UNSPACED.search(run):
        yield run
        return
    for start, byte in enumerate(run):
        if byte & 0xC0 != 0x80:  # not within a character
            for size in WINDOWS_BYTES:
                yield run[start : start + size]


def words(text: str | None) -> Iterable[bytes]:
    """The distinct words of a text, and windows of its unspaced runs, which may repeat."""
    data = (text or "").encode("utf-8", "replace").translate(_WORD_TABLE)
    runs = set(data.split())
    if max(map(len, runs), default=0) <= WORD_BYTES and not _UNSPACED.search(data):
        return runs
    return chain.from_iterable(map(_windows, runs))


def _widen(word: bytes) -> bytes:
    return _BEFORE + b"".join(map(getitem, _WIDENED, word)) + _AFTER


def _compressor(entries: Iterable[bytes]) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, window_log=18, hash_log=14, chain_log=14,
        search_log=4, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
    )
    content = b"".join(map(_widen, entries)) + _BEFORE
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


class _Evidence(dict):
    """Evidence by word, worked out once for each word while it stays in this bounded cache."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        super().__init__()
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        window = _widen(word)
        with_toxic = len(self.toxic.compress(window))
        value = 0.0
        if with_toxic < 0.75 * len(window):  # otherwise hardly anything matched, and little can be saved
            with_ordinary = len(self.ordinary.compress(window))
            value = max(0.0, 1 - with_toxic / with_ordinary)
        self[word] = value
        return value

    def of(self, text: str | None) -> float:
        return max(map(self.__getitem__, words(text)), default=0.0)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: list[bytes]
    ordinary: list[bytes]
    curve: tuple[np.ndarray, np.ndarray]

    def scores(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        evidence = _Evidence(self.toxic, self.ordinary)
        for batch in texts:
            yield pd.Series(np.interp([evidence.of(t) for t in batch], *self.curve), dtype=float)


def _without_copies(samples: list[tuple[set[bytes], int]]) -> list[tuple[set[bytes], int]]:
    """Keep one of each group of near copies, found by their lowest word hashes: a copied text proves nothing twice."""
    seen: set[tuple[int, ...]] = set()
    kept = []
    for vocabulary, label in samples:
        hashes = np.fromiter(map(crc32, vocabulary), np.uint64, len(vocabulary))
        keys = {(m, *np.sort(hashes * np.uint64(m) % np.uint64(4294967291))[:3].tolist()) for m in (3, 7919, 104729)}
        if not keys & seen:
            kept.append((vocabulary, label))
        seen |= keys
    return kept


def train(samples: list[tuple[str, int]]) -> ToxicityModel:
    """Fit on (text, label) pairs, label 1 meaning toxic. Three in five texts fill the dictionaries, the rest calibrate.

    Without samples, or with ordinary ones only, every text gets the same low or even score.
    """
    parsed = _without_copies([(set(words(text)), label) for text, label in samples])
    learned = [s for i, s in enumerate(parsed) if i % 5 < 3]
    rest = [s for i, s in enumerate(parsed) if i % 5 >= 3]
    texts, counts = [0, 0], [Counter(), Counter()]
    for vocabulary, label in learned:
        texts[label] += 1
        counts[label].update(vocabulary)

    def marks(word: bytes) -> bool:
        """Frequent among toxic texts, and far likelier there than elsewhere."""
        hits, others = counts[1][word], counts[0][word]
        return hits >= max(3, 0.01 * texts[1]) and hits * texts[0] > 20 * others * texts[1]

    toxic = sorted(filter(marks, counts[1]), key=lambda w: (counts[1][w], w))
    ordinary = [w for w, _ in counts[0].most_common(ORDINARY_WORDS) if not marks(w)][::-1]
    evidence = _Evidence(toxic, ordinary)
    if not rest:
        return ToxicityModel(toxic, ordinary, (np.array([0.0]), np.array([0.5])))
    x = np.array([max(map(evidence.__getitem__, vocabulary), default=0.0) for vocabulary, _ in rest])
    return ToxicityModel(toxic, ordinary, fit_monotone(x, np.array([label for _, label in rest], dtype=float)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from all its words; null and empty texts carry no evidence."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from model.scores(texts)

    return F.pandas_udf(score, "double")(text)


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for each row, repeated rows included."""
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
