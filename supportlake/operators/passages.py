"""The best documents for a question without scoring every document that shares a word with it.

No term weighs more in a document than the document's highest weight. A document whose rarest shared term is known can
therefore score at most this weight times the question's weights of that term and all commoner ones. Once k good documents
are known, those that can't reach them are left out, as in MaxScore (Turtle and Flood 1995) but with a limit for each
document. Common words alone bring in few documents, though most have them. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supportlake.operators.best import Best

# Documents and terms of them that are searched at a time; this bounds the memory.
BLOCK_DOCUMENTS = 131_072
BLOCK_TERMS = 2_000_000
# The commonest terms have their weights in arrays over all documents, with so many values together.
COMMON_VALUES = 8_000_000
MANY_TERMS = 50
# Sums of the same numbers may differ in their last digits.
SLACK = 1e-8
# Questions and documents that are scored by one matrix product.
TILE_QUESTIONS = 64
TILE_DOCUMENTS = 2048


class Weights:
    """A sparse table of weights: for each row the codes of its terms and their weights, row after row."""

    def __init__(self, lengths: np.ndarray, codes: np.ndarray, weights: np.ndarray):
        self.lengths, self.codes, self.weights = lengths, codes, weights
        self.starts = np.cumsum(lengths) - lengths

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all entries of some rows, and which of these rows each belongs to."""
        lengths = self.lengths[rows]
        before = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(len(rows)), lengths)
        return np.arange(len(row)) + (self.starts[rows] - before)[row], row

    def dense(self, rows: np.ndarray, columns: np.ndarray, width: int) -> np.ndarray:
        """Some rows as a matrix; ``columns`` gives the column of each term, or -1."""
        places, row = self.entries(rows)
        column = columns[self.codes[places]]
        known = column >= 0
        matrix = np.zeros((len(rows), width))
        matrix[row[known], column[known]] = self.weights[places[known]]
        return matrix


class Passages:
    """A block of documents by term: those with the highest weight of any term come first."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray, weights: np.ndarray, terms: int):
        self.ids, self.by_id = ids, np.argsort(ids)
        self.rows = Weights(lengths, codes, weights)
        document = np.repeat(np.arange(len(ids)), lengths)
        most = np.zeros(len(ids))
        np.maximum.at(most, document, weights)
        self.highest = most.max(initial=0.0)
        order = np.lexsort((-most[document], codes))
        self.documents, self.weights = document[order], weights[order]
        self.limits = -most[self.documents]
        self.starts = np.searchsorted(codes[order], np.arange(terms + 1))
        self.common = {}
        held = np.diff(self.starts)
        commonest = np.argsort(-held)[:COMMON_VALUES // len(ids)]
        for term in commonest[held[commonest] > len(ids) / 200].tolist():
            where = slice(self.starts[term], self.starts[term + 1])
            self.common[term] = np.zeros(len(ids))
            self.common[term][self.documents[where]] = self.weights[where]
        self._sums = np.zeros(len(ids))

    def search(self, questions: Weights, best: Best, every: bool) -> None:
        """Offer ``best`` all documents that can be among the k best of a question; ``every`` as in the method ``best``."""
        long = questions.lengths > MANY_TERMS
        for question in np.flatnonzero(long).tolist():
            where = slice(questions.starts[question], questions.starts[question] + questions.lengths[question])
            ids, scores = self.best(questions.codes[where], questions.weights[where], best.k, best.floor[question], every)
            best.add(np.full(len(ids), question), scores, ids)
        held = np.diff(self.starts)
        place = np.empty(len(held), np.int64)  # of each term, from the rarest on
        place[np.argsort(held, kind="stable")] = np.arange(len(held))
        asked = np.repeat(np.arange(len(long)), questions.lengths)
        order = np.lexsort((-place[questions.codes], asked))
        order = order[~long[asked[order]]]
        asked, codes = asked[order], questions.codes[order]
        # the question's weights of each term and all commoner ones
        sums = np.cumsum(np.maximum(questions.weights[order], 0.0))
        first = np.searchsorted(asked, asked)
        further = sums - np.where(first > 0, sums[first - 1], 0.0)
        order = np.argsort(place[codes], kind="stable")
        asked, codes, further = asked[order], codes[order], further[order]
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(codes)]):
            self._share(int(codes[a]), asked[a:b], further[a:b], questions, place, best)
        best.settle()
        if every:
            for question in np.flatnonzero((best.floor <= SLACK) & ~long).tolist():
                where = slice(questions.starts[question], questions.starts[question] + questions.lengths[question])
                ids = self._without(questions.codes[where], best.k)
                best.add(np.full(len(ids), question), np.zeros(len(ids)), ids)

    def _share(self, term: int, asked: np.ndarray, further: np.ndarray, questions: Weights, place: np.ndarray,
               best: Best) -> None:
        """Score the documents with a term for the questions that have it, but for those with a rarer term of theirs."""
        where = slice(self.starts[term], self.starts[term + 1])
        documents, limits = self.documents[where], self.limits[where]

        def reach(asked: np.ndarray, further: np.ndarray) -> np.ndarray:
            """How many of the documents can be good enough for each question."""
            floor = best.floor[asked] - SLACK
            least = np.divide(floor, further, out=np.full(len(floor), np.inf), where=(floor > 0) & (further > 0))
            return np.where(floor > 0, np.searchsorted(limits, -least, "right"), len(documents))

        near = reach(asked, further)
        order = np.argsort(-near)[:np.count_nonzero(near)]
        present = Weights(questions.lengths, questions.codes, np.ones(len(questions.codes)))  # a weight may be 0
        for q in range(0, len(order), TILE_QUESTIONS):
            tile = order[q:q + TILE_QUESTIONS]
            columns = np.full(len(place), -1)
            terms = np.unique(questions.codes[questions.entries(asked[tile])[0]])
            columns[terms] = np.arange(len(terms))
            weights = questions.dense(asked[tile], columns, len(terms))
            rarer = place[terms] < place[term]
            has_rarer = present.dense(asked[tile], columns, len(terms))[:, rarer] > 0
            at, end = 0, near[tile[0]]
            while at < end:
                rows = documents[at:min(at + TILE_DOCUMENTS, end)]
                found = self.rows.dense(rows, columns, len(terms))
                scores = found @ weights.T
                least = best.floor[asked[tile]]
                if len(rows) > best.k:
                    least = np.maximum(least, np.partition(scores, -best.k, axis=0)[-best.k] - SLACK)
                row, column = np.nonzero(scores >= least)
                question, score, number = asked[tile][column], scores[row, column], self.ids[rows[row]]
                better = np.flatnonzero(best.is_better(question, score, number))
                known = (found[:, rarer] != 0)[row[better]] & has_rarer[column[better]]
                better = better[~known.any(axis=1)]
                if len(better):
                    best.add(question[better], score[better], number[better])
                    best.settle()
                at += TILE_DOCUMENTS
                end = reach(asked[tile], further[tile]).max() if at < end else end

    def _without(self, codes: np.ndarray, k: int) -> np.ndarray:
        """The k lowest ids of documents that have none of some terms."""
        count = 4 * k
        while True:
            rows = self.by_id[:count]
            places, row = self.rows.entries(rows)
            others = np.bincount(row[np.isin(self.rows.codes[places], codes)], minlength=len(rows)) == 0
            if others.sum() >= k or count >= len(self.ids):
                return self.ids[rows[others][:k]]
            count *= 4

    def best(self, codes: np.ndarray, weights: np.ndarray, k: int, floor: float,
             every: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents, with all that can be among a question's k best and score ``floor`` or more.

        With ``every``, documents without a term of the question count too, with a score of 0.
        """
        order = np.argsort(-weights)
        codes, weights = codes[order], weights[order]
        # the weights of each term and all after it
        further = np.cumsum(np.maximum(weights, 0.0)[::-1])[::-1]
        if floor > SLACK and (not len(codes) or further[0] * self.highest < floor - SLACK):
            return self.ids[:0], self._sums[:0]
        lists = [slice(a, b) for a, b in zip(self.starts[codes].tolist(), self.starts[codes + 1].tolist())]
        # Many terms bring in most documents; then lists are faster for all but the very commonest.
        least = len(self.ids) / 8 if len(codes) > MANY_TERMS else 0
        common, added = [], []
        for code, weight, where in zip(codes.tolist(), weights.tolist(), lists):
            if code in self.common and where.stop - where.start >= least:
                common.append((self.common[code], weight))
            else:
                self._sums[self.documents[where]] += weight * self.weights[where]
                added.append(where)
        found, scores = self._search(lists, common, further.tolist(), k, floor, every)
        for where in added:
            self._sums[self.documents[where]] = 0.0
        return self.ids[found], scores

    def _scores(self, documents: np.ndarray | slice, common: list[tuple[np.ndarray, float]]) -> np.ndarray:
        scores = self._sums[documents].copy()
        for of_term, weight in common:
            scores += weight * of_term[documents]
        return scores

    def _search(self, lists: list[slice], common: list[tuple[np.ndarray, float]], further: list[float], k: int,
                floor: float, every: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents, for ``lists`` that begin with the rarest term's."""
        first, seen = [], 0
        for where in lists:
            first.append(self.documents[where])
            seen += len(first[-1])
            if seen >= 2 * k:
                break
        if seen >= k:
            known = first[0] if len(first) == 1 else np.unique(np.concatenate(first))
            if len(known) >= k:
                floor = max(floor, np.partition(self._scores(known, common), -k)[-k] - SLACK)
        if floor <= SLACK:
            return self._all(lists, common, k, every)
        near = []
        for where, weight in zip(lists, further):
            if weight * self.highest < floor - SLACK:
                break
            near.append(self.documents[where][:np.searchsorted(self.limits[where], (SLACK - floor) / weight, "right")])
        if sum(map(len, near)) > len(self.ids) / 4:
            scores = self._scores(slice(None), common)
            found = np.flatnonzero(scores >= floor)
            return found, scores[found]
        found = np.concatenate(near) if near else self.documents[:0]
        found = np.unique(found[self._scores(found, common) >= floor])
        return found, self._scores(found, common)

    def _all(self, lists: list[slice], common: list[tuple[np.ndarray, float]], k: int,
             every: bool) -> tuple[np.ndarray, np.ndarray]:
        """All documents with a term of the question; with ``every``, also the k lowest ids of the others."""
        found = np.unique(np.concatenate([self.documents[:0], *(self.documents[where] for where in lists)]))
        scores = self._scores(found, common)
        if every:
            lowest = self.by_id[:k + len(found)]
            others = lowest[~np.isin(lowest, found)][:k]
            found, scores = np.concatenate([found, others]), np.concatenate([scores, np.zeros(len(others))])
        return found, scores


def blocks(batches: Iterator[pa.RecordBatch], terms: pa.Array) -> Iterator[Passages]:
    """Documents (id, list of ``term`` and ``weight``) in blocks of a bounded size; only the given terms count."""
    waiting, documents, size = [], 0, 0

    def block() -> Passages:
        return Passages(*(np.concatenate(part) for part in zip(*waiting)), len(terms))

    for batch in batches:
        lists = batch.column(1)
        flat = pc.list_flatten(lists)
        codes = pc.fill_null(pc.index_in(flat.field("term").cast(pa.large_string()), value_set=terms), -1)
        codes = codes.to_numpy(zero_copy_only=False).astype(np.int64)
        weights, known = flat.field("weight").to_numpy(zero_copy_only=False), codes >= 0
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(lengths)), lengths)[known]
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        waiting.append((ids, np.bincount(rows, minlength=len(ids)), codes[known], weights[known]))
        documents, size = documents + len(ids), size + len(rows)
        if documents >= BLOCK_DOCUMENTS or size >= BLOCK_TERMS:
            yield block()
            waiting, documents, size = [], 0, 0
    if documents:
        yield block()
