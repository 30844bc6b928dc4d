"""Document fingerprints as Merkle trees over sections and paragraphs.

A blank line ends a section and a line break a paragraph; the leaves are a paragraph's sentences, long ones cut into
stretches. Each inner node hashes its children, so equal roots mean equal texts, and two trees only differ below nodes
whose hashes differ, which locates an edit. The written fingerprint is the root and, in brackets of the tree, a short
digest of each leaf, so trees can be compared without the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import saved

LEAF_CHARS = 240
LEAF_DIGITS = 8
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")


def _digest(parts: list[bytes]) -> bytes:
    return blake2b(b"".join(parts), digest_size=16).digest()


def _leaves(paragraph: str) -> list[bytes]:
    sentences = _SENTENCE_END.split(paragraph)
    pieces = [s[i : i + LEAF_CHARS] for s in sentences for i in range(0, max(len(s), 1), LEAF_CHARS)]
    # A sentence that goes on in the next leaf is hashed with a mark, so that the cut can't hide a missing space.
    ends = [i + LEAF_CHARS < len(s) for s in sentences for i in range(0, max(len(s), 1), LEAF_CHARS)]
    return [
        blake2b(p.encode("utf-8", "surrogatepass"), digest_size=16, person=b"more" if more else b"").digest()
        for p, more in zip(pieces, ends, strict=True)
    ]


def fingerprint(text: str | None) -> str:
    """``root:`` and the leaves' short digests: sections end with ``;``, paragraphs with ``,``. Null is empty."""
    sections, shown = [], []
    for section in (text or "").split("\n\n"):
        paragraphs = [_leaves(p) for p in section.split("\n")]
        sections.append(_digest([_digest(leaves) for leaves in paragraphs]))
        shown.append(",".join("".join(leaf.hex()[:LEAF_DIGITS] for leaf in leaves) for leaves in paragraphs))
    return f"{_digest(sections).hex()}:{';'.join(shown)}"


def _parse(fingerprint: str) -> list[list[list[str]]]:
    body = fingerprint.partition(":")[2]
    return [
        [[p[i : i + LEAF_DIGITS] for i in range(0, len(p), LEAF_DIGITS)] for p in section.split(",")]
        for section in body.split(";")
    ]


def likeness(a: str, b: str) -> float:
    """The share of leaves that two fingerprints have in common, from 0 to 1; 1 only for equal roots."""
    if a.partition(":")[0] == b.partition(":")[0]:
        return 1.0
    first, second = (Counter(leaf for s in _parse(x) for p in s for leaf in p) for x in (a, b))
    common = sum((first & second).values())
    return min(2 * common / (first.total() + second.total()), 0.999999)


def edited_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) of each branch that one of two trees has and the other lacks.

    What was only shifted by an insertion or a deletion is no edit. Where the trees have the same paragraphs in another
    order or in other sections, the places that differ are returned.
    """
    if a.partition(":")[0] == b.partition(":")[0]:
        return []
    branches = [
        {(i, j): tuple(leaves) for i, section in enumerate(_parse(x)) for j, leaves in enumerate(section)} for x in (a, b)
    ]
    edited = set()
    for own, other in (branches, branches[::-1]):
        unmatched = Counter(other.values())
        for at, leaves in own.items():
            if unmatched[leaves]:
                unmatched[leaves] -= 1
            else:
                edited.add(at)
    if edited:
        return sorted(edited)
    return sorted(at for at in {**branches[0], **branches[1]} if branches[0].get(at) != branches[1].get(at))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` for each row."""

    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t) for t in batch], dtype="str")

    return docs.select("doc_id", F.pandas_udf(fingerprints, "string")("text").alias("fingerprint"))


def _compare(doc_id: object, text: str, own: str, following: str, next_fingerprint: str) -> tuple:
    """A document against itself with its last quarter taken from the next one, and against the next one."""
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + following[:quarter]
    changed = fingerprint(edited)
    return (
        doc_id, len(text), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
        likeness(own, changed), likeness(own, next_fingerprint),
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell a partly rewritten document from the next one, in the order of ``doc_id``.

    The last document is followed by the first. Documents are sorted into ranges and compared as they stream by. Only
    the first and the last of each range wait for a neighbour in another one. Null ids come first, rows with the same
    id are ordered by their text, and a null text is empty.
    """
    result = (
        "doc_id string, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    columns = [c.split()[0] for c in result.split(", ")]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        previous = None
        for batch in batches:
            rows = []
            for doc_id, text, part in zip(batch["doc_id"], batch["text"], batch["part"], strict=True):
                own = fingerprint(text)
                if previous is None:
                    rows.append((doc_id, *[None] * 6, part, "first", text))
                else:
                    rows.append((*_compare(*previous, text, own), None, None, None))
                previous = (doc_id, text, own)
            yield pd.DataFrame(rows, columns=[*columns, "part", "edge", "text"])
        if previous is not None:
            last = (previous[0], *[None] * 6, part, "last", previous[1])
            yield pd.DataFrame([last], columns=[*columns, "part", "edge", "text"])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                _compare(doc_id, text, fingerprint(text), following, fingerprint(following))
                for doc_id, text, following in zip(batch["doc_id"], batch["text"], batch["following"], strict=True)
            ]
            yield pd.DataFrame(rows, columns=columns)

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(ranges, "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .select(F.col("doc_id").cast("string"), "text", F.spark_partition_id().alias("part"))
    )
    compared = saved(ordered.mapInPandas(compare, f"{result}, part int, edge string, text string"), "fingerprints")
    edges = compared.where("edge IS NOT NULL").select("doc_id", "part", "edge", "text")
    parts = sorted(row["part"] for row in edges.where("edge = 'last'").select("part").collect())
    following = docs.sparkSession.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1], strict=True)), "part int, next_part int"
    )
    firsts = edges.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    lasts = edges.where("edge = 'last'").join(following, "part").join(firsts, "next_part")
    whole = compared.where("edge IS NULL").select(*columns).unionByName(
        lasts.select("doc_id", "text", "following").mapInPandas(finish, result)
    )
    return whole.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

