"""Find periodic runs in texts: stretches of words that repeat themselves several times in a row.

The words of many texts are searched together, in one suffix array with its ranks and common prefixes. Where suffixes
share exactly ``d`` words, the smaller of the two sides is checked for suffixes with a partner ``d`` words before or after
on the other side: each such pair is a square, a stretch of ``d`` words that occurs twice in a row and is followed by
something else. Rotating a square to the left as far as the words repeat gives the run that it ends, and squares of
the same run are merged under the smallest period. Everything works on whole arrays, without a tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_REPEATS = 3
BATCH_WORDS = 400_000
BATCH_CHECKS = 4_000_000
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _first_of_group(keys: np.ndarray) -> np.ndarray:
    """For each of some sorted keys, the place of the first equal one."""
    starts = np.ones(len(keys), bool)
    starts[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(starts, np.arange(len(keys)), 0))


def _suffix_ranks(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted suffixes, and for ``k`` = 0, 1, ... each suffix's rank by its first ``2**k`` words.

    Words are numbers, and the last one occurs once. All suffixes differ in the last ranks.
    """
    order = np.argsort(words, kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[order] = _first_of_group(words[order])
    ranks, width = [rank], 1
    while True:
        sorted_ranks = rank[order]
        tied = np.zeros(len(words), bool)
        tied[1:] = sorted_ranks[1:] == sorted_ranks[:-1]
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return order, ranks
        suffixes = order[places]
        keys = rank[suffixes] * len(words) + rank[suffixes + width]
        by_key = np.argsort(keys, kind="stable")
        suffixes = order[places] = suffixes[by_key]
        rank = rank.copy()
        rank[suffixes] = places[_first_of_group(keys[by_key])]
        ranks.append(rank)
        width *= 2


def _common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes ``a`` and ``b`` share from their start."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        length += (ranks[k][a + length] == ranks[k][b + length]).astype(np.int64) << k
    return length


def _words_repeated_before(ranks: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """How many words before ``at`` are the same as those ``period`` words later."""
    length = np.zeros(len(at), np.int64)
    for k in reversed(range(len(ranks))):
        start = at - length - (1 << k)
        inside = start >= 0
        start = np.where(inside, start, 0)
        length += (inside & (ranks[k][start] == ranks[k][start + period])).astype(np.int64) << k
    return length


def _reach(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between sorted suffixes, the borders that end its interval.

    To the left that is the nearest border with a smaller depth, to the right one with a smaller or equal depth, so that
    of several equal borders each splits off one more child. Found by halving steps over range minima.
    """
    minima = [depth]  # minima[k][i] is the least of the 2**k depths from i on
    while 2 << (len(minima) - 1) <= len(depth):
        half = 1 << (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
    left = np.arange(len(depth)) - 1
    right = np.arange(len(depth)) + 1
    for k in reversed(range(len(minima))):
        start = left - (1 << k) + 1
        left = np.where((start >= 0) & (minima[k][np.maximum(start, 0)] >= depth), start - 1, left)
        last = len(minima[k]) - 1
        right = np.where((right <= last) & (minima[k][np.minimum(right, last)] > depth), right + (1 << k), right)
    return left, right


def _squares(order: np.ndarray, ranks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of all squares that are followed by something else than their own next word."""
    depth = np.zeros(len(order) + 1, np.int64)
    same_word = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    depth[same_word] = _common_prefixes(ranks, order[same_word - 1], order[same_word])
    depth[[0, -1]] = -1
    left, right = _reach(depth)
    borders = same_word
    left, right = left[borders], right[borders]
    from_left = borders - left <= right - borders  # the smaller side is searched, the other one holds the partners
    start, count = np.where(from_left, left, borders), np.minimum(borders - left, right - borders)
    low, high = np.where(from_left, borders, left), np.where(from_left, right, borders)
    pieces = np.cumsum(count) // BATCH_CHECKS
    for piece in np.unique(pieces):
        chosen = np.flatnonzero(pieces == piece)
        each = np.repeat(chosen, count[chosen])
        nth = np.arange(len(each)) - np.repeat(np.cumsum(count[chosen]) - count[chosen], count[chosen])
        suffix, period = order[start[each] + nth], depth[borders[each]]
        for partner in (suffix + period, suffix - period):
            place = ranks[-1][np.clip(partner, 0, len(order) - 1)]
            found = (partner >= 0) & (place >= low[each]) & (place < high[each])
            yield np.minimum(suffix, partner)[found], period[found]


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """The runs in a sequence of numbers, as rows of start, length and period, by start and period.

    A run is as long as its smallest period lasts. It has at least ``least_words`` words and ``least_repeats`` periods,
    of which there must be two or more. The last number must occur once.
    """
    order, ranks = _suffix_ranks(words)
    found = [np.empty((0, 3), np.int64)]
    for start, period in _squares(order, ranks):
        before = _words_repeated_before(ranks, start, period)
        length = before + 2 * period
        long = length >= np.maximum(least_words, least_repeats * period)
        found.append(np.column_stack([start - before, length, period])[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)  # the same stretch with multiples of its period
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats_a_window(words: np.ndarray, text: np.ndarray, texts: int, window: int) -> np.ndarray:
    """Which texts may hold a window of words twice; without one a text has no run."""
    mixed = np.random.default_rng(0).integers(1, 2**63, words.max(initial=0) + 1, np.uint64)[words]
    size = len(words) - window + 1
    marks = np.zeros(texts, bool)
    if size > 1:
        hashes = text[:size].astype(np.uint64)
        for i in range(window):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + mixed[i : i + size]
        by_hash = np.argsort(hashes)
        marks[text[by_hash[1:][hashes[by_hash[1:]] == hashes[by_hash[:-1]]]]] = True
    return marks


def _search(words: np.ndarray, lengths: np.ndarray, least_words: int, least_repeats: int) -> list[np.ndarray]:
    """The runs of each text, whose words follow each other in ``words``."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    runs = [np.empty((0, 3), np.int64)] * len(lengths)
    # Words of a run equal those one period on, over all its length but that period.
    window = -(-least_words * (least_repeats - 1) // least_repeats)
    chosen = np.flatnonzero(_repeats_a_window(words, text, len(lengths), window))
    if not len(chosen):
        return runs
    # Each text gets numbers of its own, and one more that ends it, so nothing is shared between texts.
    ends = np.cumsum(lengths)
    numbers = int(words.max()) + 2
    pieces = [np.append(words[ends[i] - lengths[i] : ends[i]], numbers - 1) + i * numbers for i in chosen]
    found = find_runs(np.concatenate(pieces), least_words, least_repeats)
    starts = np.cumsum([0, *map(len, pieces)])
    bounds = np.searchsorted(found[:, 0], starts)
    for nth, i in enumerate(chosen):
        runs[i] = found[bounds[nth] : bounds[nth + 1]] - [starts[nth], 0, 0]
    return runs


def _kept(runs: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """Which words lie outside all runs or in a run's first period."""
    edges = np.zeros(int(lengths.sum()) + 1, np.int64)
    for found, first in zip(runs, np.cumsum(lengths) - lengths, strict=True):
        np.add.at(edges, first + found[:, 0] + found[:, 2], 1)
        np.add.at(edges, first + found[:, 0] + found[:, 1], -1)
    return np.cumsum(edges[:-1]) == 0


def _batches(lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive texts of about ``most`` words together, or a longer one alone."""
    start = 0
    ends = np.cumsum(lengths)
    while start < len(lengths):
        before = ends[start] - lengths[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield slice(start, stop)
        start = stop


def collapse_repeats(
    docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS
) -> DataFrame:
    """For each row ``doc_id``, its ``runs`` and ``collapsed``, the text without repeats.

    Words are separated by ASCII white space and numbered from 0. ``runs`` are ordered by start and period. Each keeps its
    first period in ``collapsed``, where single spaces join the words. A null text is like an empty one: no runs, and ``collapsed``
    is empty. Repeated rows stay, with equal results. An empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
            split = pc.ascii_split_whitespace(texts)
            word, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
            real = pc.not_equal(word, "")  # white space at either end leaves an empty word
            word, text = word.filter(real), text[real.to_numpy(zero_copy_only=False)]
            lengths = np.bincount(text, minlength=len(texts))
            starts = np.cumsum(lengths) - lengths
            for part in _batches(lengths, BATCH_WORDS):
                size = lengths[part]
                words = word.slice(starts[part.start], int(size.sum()))
                runs = _search(words.dictionary_encode().indices.to_numpy(), size, least_words, least_repeats)
                kept = _kept(runs, size)
                kept_ends = np.cumsum(np.concatenate([[0], kept]))[np.cumsum([0, *size])]
                lists = pa.LargeListArray.from_arrays(pa.array(kept_ends), words.filter(pa.array(kept)))
                found = np.concatenate(runs)
                fields = [pa.array(column) for column in found.T]
                run_ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(part.start, len(size)),
                        "runs": pa.ListArray.from_arrays(run_ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                        "collapsed": pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string"
    )


def repeat_report(docs: DataFrame) -> DataFrame:
    """Each row's number of runs, that with the most repeats (ties: the first, then the shortest period), and digests."""
    repeats = F.transform(
        "runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run"))
    )
    best = F.array_max(repeats)["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_repeats(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
