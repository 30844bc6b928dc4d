"""Pack tokenised documents into as few training sequences as possible, by linear grouping and best fit.

The number of pieces of each length is all that the plan needs, a table of at most one row per length. Large lengths
are split into groups of equal cardinality and rounded up to their group's longest, which leaves a few sizes. The
configurations of these sizes that fill a sequence best are applied as often as the groups allow. Real lengths then
take the place of the rounded ones, and shorter pieces go where they fit best. The result is a short list of runs, each
of which gives the place of consecutive pieces of one length, and Spark joins the pieces to it.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supportlake.llm.common import saved

CAPACITY = 4096
END_ID = 1
GROUPS = 16
LARGE = 8  # a length is large when fewer than this many fit in a sequence
CACHED_WORDS = 300_000
PIECES = "doc_id string, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
RUNS = "length bigint, first bigint, last bigint, sequence bigint, each bigint, place bigint"


# How the tokenizer splits a text into the units that it merges bytes in.
_UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class _UnitIds(dict):
    """Token ids of lower-case units, by the tokenizer's merge model alone."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        self.alphabet = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        tokens = self.model.tokenize(unit.encode().decode("latin-1").translate(self.alphabet))
        self[unit] = ids = np.array([t.id for t in tokens], "<u4").tobytes()
        return ids


class WordEncoder(dict):
    """Token ids by space-separated word, as little-endian bytes.

    The tokenizer drops white space and never merges across it, so a text's ids are those of its words in turn. Plain
    words in Western European letters go straight to its merge model, which takes a fifth of the time; the tokenizer
    itself handles all others.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.units = _UnitIds(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.isprintable() and "<|" not in word and (word.isascii() or max(word) <= "\xff"):
            ids = b"".join(map(self.units.__getitem__, _UNITS.findall(word.lower())))
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity`` where longer.

    ``task`` and ``nth`` number the pieces of one length within a task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_path)
        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, crc32(part), task, seen[length]))
                    seen[length] += 1
            columns = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            yield pd.DataFrame(rows, columns=columns)

    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


class _Plan:
    """Runs of placed pieces, and the room that is left in sequences, by size."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.used = Counter()  # pieces placed so far, by length
        self.sequences = 0
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: first sequence, number

    def put(self, length: int, sequence: int, count: int, place: int, each: int = 1) -> None:
        """Place ``each`` pieces of a length into each of ``count`` sequences, from ``place`` on."""
        first = self.used[length]
        self.used[length] += count * each
        self.runs.append((length, first, self.used[length], sequence, each, place))


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, among those left; larger sizes come first in ties."""
    best: tuple[int, list[int]] = (0, [])

    def extend(at: int, free: int, chosen: list[int]) -> None:
        nonlocal best
        if capacity - free > best[0]:
            best = (capacity - free, chosen)
        if free == 0 or at == len(sizes) or best[0] == capacity:
            return
        for count in range(min(left[at], free // sizes[at]), -1, -1):
            extend(at + 1, free - count * sizes[at], [*chosen, *[at] * count])

    # The largest size left is always part of it, so that no large piece waits for the end.
    largest = next(i for i, n in enumerate(left) if n)
    left = [*left]
    left[largest] -= 1
    extend(largest, capacity - sizes[largest], [largest])
    return best[1]


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first, last, sequence, each, place) that place ``lengths``, a number of pieces for each length.

    The pieces of one length are numbered from 0; number ``n`` in a run lies in sequence
    ``sequence + (n - first) // each``. Rounding pays while short pieces can fill what it leaves; where too few are
    left for that, best fit with the real lengths needs fewer sequences, and the shorter plan is taken.
    """
    by_fit = _Plan(capacity)
    _fit_best(by_fit, lengths)
    return min(_plan_by_groups(lengths, capacity), by_fit, key=lambda plan: plan.sequences).runs


def _plan_by_groups(lengths: dict[int, int], capacity: int) -> _Plan:
    plan = _Plan(capacity)
    large = sorted((n for n in lengths if n * LARGE > capacity), reverse=True)
    total = sum(lengths[n] for n in large)
    groups: list[list[list[int]]] = []  # of [length, pieces left], longest first
    filled = 0
    for length in large:
        left = lengths[length]
        while left:
            group = filled * GROUPS // total
            if group == len(groups):
                groups.append([])
            room = -(-(group + 1) * total // GROUPS) - filled
            taken = min(left, room)
            groups[-1].append([length, taken])
            filled += taken
            left -= taken
    sizes = [group[0][0] for group in groups]
    counts = [sum(n for _, n in group) for group in groups]
    while any(counts):
        chosen = Counter(_best_configuration(sizes, counts, capacity))
        times = min(counts[g] // n for g, n in chosen.items())
        for g, n in chosen.items():
            counts[g] -= n * times
        slots = [g for g, n in chosen.items() for _ in range(n)]
        done = 0
        while done < times:  # as many sequences at once as hold the same real lengths
            need = Counter(slots)
            heads = {g: groups[g][0] for g in need}
            same = min(times - done, *(heads[g][1] // n for g, n in need.items()))
            place = 0
            if same:
                for g, n in need.items():
                    for _ in range(n):
                        plan.put(heads[g][0], plan.sequences, same, place)
                        place += heads[g][0]
                    heads[g][1] -= n * same
            else:  # a group changes its length within this sequence
                same = 1
                for g in slots:
                    while not groups[g][0][1]:
                        groups[g].pop(0)
                    plan.put(groups[g][0][0], plan.sequences, 1, place)
                    place += groups[g][0][0]
                    groups[g][0][1] -= 1
            for g in need:
                while groups[g] and not groups[g][0][1]:
                    groups[g].pop(0)
            plan.room[capacity - place].append((plan.sequences, same))
            plan.sequences += same
            done += same
    _fit_best(plan, {n: c for n, c in lengths.items() if n * LARGE <= capacity})
    return plan


def _fit_best(plan: _Plan, lengths: dict[int, int]) -> None:
    """Place pieces, longest first, where the least room is left that holds them; then open sequences."""
    sizes = np.zeros(plan.capacity + 1, bool)
    sizes[[free for free in plan.room if free]] = True
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            fitting = np.flatnonzero(sizes[length:])
            if len(fitting):
                free = length + int(fitting[0])
                sequence, count = plan.room[free].pop()
                sizes[free] = bool(plan.room[free])
            else:
                free, sequence = plan.capacity, plan.sequences
                count = -(-left // (free // length))
                plan.sequences += count
            each = min(free // length, left)
            filled = min(count, left // each)
            plan.put(length, sequence, filled, plan.capacity - free, each)
            left -= filled * each
            for rest, first, number in (
                (free - each * length, sequence, filled), (free, sequence + filled, count - filled)
            ):
                if rest and number:
                    plan.room[rest].append((first, number))
                    sizes[rest] = True


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each piece of each document with its sequence and its place there.

    A null or empty text is an end id alone. Repeated rows are packed as often as they occur.
    """
    pieces = saved(tokenised_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    by_task = saved(pieces.groupBy("length", "task").count(), "piece-lengths")
    lengths = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(plan_sequences(lengths, capacity), RUNS)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(offsets, ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    # At most a few runs for each of the capacity's lengths, whatever the number of documents.
    return numbered.join(
        F.broadcast(runs.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")),
    ).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor((F.col("number") - F.col("first")) / F.col("each"))).alias("sequence_id"),
        (F.col("place") + (F.col("number") - F.col("first")) % F.col("each") * F.col("length")).alias("offset"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
