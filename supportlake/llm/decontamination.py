"""Benchmark passages in training text, found through a broadcast set of word windows.

Benchmark items are cut into windows of consecutive normalised words. A training text's words are numbered by the
benchmark's vocabulary, rolling hashes of its windows are looked up in the broadcast set, and each hit is verified
word by word. Items are broadcast in blocks of bounded size, one pass over the texts for each, so a benchmark of any
size can be searched.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import once, saved

WINDOW_WORDS = 13
BLOCK_BYTES = 16_000_000
FOUND = "struct<n_words:bigint,starts:array<int>,ends:array<int>,items:array<string>>"

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
_WORD_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
_FACTORS = np.random.default_rng(7).integers(1, 2**63, WINDOW_WORDS * 8, dtype=np.uint64) | np.uint64(1)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_TABLE).split()


class _Vocabulary(dict):
    def __missing__(self, word: bytes) -> int:
        return 0


def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` word numbers."""
    total = np.zeros(len(ids) - size + 1, np.uint64)
    for i in range(size):
        total += ids[i : len(ids) - size + 1 + i] * _FACTORS[i]
    return total


class WindowIndex:
    """The windows of some benchmark items: an item with fewer words than a window is one window, if it has any."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS):
        self.vocabulary = _Vocabulary()
        owners_by_size: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            tokens = words(text)
            if not tokens:
                continue
            ids = np.array([self.vocabulary.setdefault(t, len(self.vocabulary) + 1) for t in tokens], np.uint64)
            size = min(window_words, len(ids))
            for start in range(len(ids) - size + 1):
                owners = owners_by_size[size][ids[start : start + size].tobytes()]
                if item is not None:
                    owners.add(item)
        self.owners = {size: dict(windows) for size, windows in owners_by_size.items()}
        self.hashes = {
            size: np.unique([_hashes(np.frombuffer(w, np.uint64), size)[0] for w in windows])
            for size, windows in self.owners.items()
        }

    def search(self, tokens: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items whose windows occur."""
        ids = np.fromiter(map(self.vocabulary.__getitem__, tokens), np.uint64, len(tokens))
        steps = np.zeros(len(ids) + 1, np.int64)
        items: set[str] = set()
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, known in self.hashes.items():
            if len(ids) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[: len(unknown) - size])
            if not len(starts):
                continue
            found = _hashes(ids, size)[starts]
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            for start in starts[known[at] == found].tolist():
                owners = self.owners[size].get(ids[start : start + size].tobytes())
                if owners is not None:
                    steps[start] += 1
                    steps[start + size] -= 1
                    items |= owners
        return np.cumsum(steps[:-1]) > 0, items


def _search_column(text: Column, earlier: Column, index: Broadcast) -> Column:
    """Search one block of items, joining what earlier blocks have found."""

    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        windows = pickle.loads(index.value)
        for texts, found in batches:
            rows = []
            for value, starts, ends, known in zip(texts, found["starts"], found["ends"], found["items"], strict=True):
                tokens = words(value)
                hit, items = windows.search(tokens)
                for start, end in zip(starts, ends, strict=True):
                    hit[start:end] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
                rows.append((len(tokens), edges[::2].tolist(), edges[1::2].tolist(), sorted(items | set(known))))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return F.pandas_udf(search, FOUND)(text, earlier)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Add ``_found`` to each row: its number of words, the stretches of hit words, and the items found, as strings.

    Null and empty texts have no words. An item with a null id marks words but isn't listed.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = size // BLOCK_BYTES + 1
    nothing = "named_struct('n_words', 0L, 'starts', array(), 'ends', array(), 'items', array())"
    found = docs.withColumn("_found", F.expr(nothing).cast(FOUND))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        index = context.broadcast(cloudpickle.dumps(WindowIndex([tuple(row) for row in part], window_words)))
        found = saved(found, "benchmark-overlaps") if block else found
        found = once(found.withColumnRenamed("_found", "_earlier"), _found=_search_column(F.col("text"), F.col("_earlier"), index)).drop("_earlier")
    return found


def _hit_words() -> Column:
    return F.aggregate(F.zip_with("_found.starts", "_found.ends", lambda a, b: (b - a).cast("long")), F.lit(0).cast("long"), lambda n, x: n + x)


def _contaminated(share: int) -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, share: int = 20) -> DataFrame:
    """Words, hit words and items of each row; it is contaminated when at least one in ``share`` words is hit."""
    found = find_overlaps(docs.select("doc_id", "text"), benchmark, window_words)
    return found.select(
        "doc_id",
        F.col("_found.n_words").alias("n_words"),
        _hit_words().alias("n_hit"),
        F.size("_found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_found.items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", _contaminated(share))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, share: int = 20) -> DataFrame:
    """The rows that are not contaminated, unchanged."""
    found = find_overlaps(docs, benchmark, window_words)
    hit = _hit_words()
    return found.where(~((hit > 0) & (hit * share >= F.col("_found.n_words")))).select(*docs.columns)
