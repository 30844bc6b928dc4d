"""Near duplicates by SimHash, found through deletion variants of fingerprint segments.

A text's 64-bit fingerprint holds, bit by bit, the majority of the hashes of its word shingles. Cut into a ring of
``MOST_BITS + 1`` segments, two fingerprints that differ in at most ``MOST_BITS`` bits have an equal segment whose next
one differs in at most one bit. Else two differing bits or more would follow each equal segment, and with one in each of
the others that is too many. So each segment is indexed in variants with two neighbouring bits taken out, together with
the whole segment before it. Two fingerprints meet at such a variant, where their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlake.llm.common import saved
from supportlake.operators.components import connected_components

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
BLOCK = 1 << 16
FOLLOWING = 3  # fingerprints that each one is compared with at a variant, before groups are


def _variants(most_bits: int) -> list[int]:
    """The bits that each deletion variant keeps, as signed 64-bit numbers."""
    count = most_bits + 1
    edges = [64 * i // count for i in range(count + 1)]
    segments = [range(*edge) for edge in zip(edges, edges[1:], strict=False)]
    kept = [
        {*before, *segment} - {*segment[at : at + 2]} if count > 1 else {*segment}
        for before, segment in zip(segments[-1:] + segments, segments, strict=False)
        for at in range(0, max(1, len(segment)), 2)
    ]
    masks = dict.fromkeys(sum(1 << bit for bit in bits) for bits in kept)
    return [mask - (mask >> 63 << 64) for mask in masks]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    size = min(shingle_words, len(tokens))
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate([[0], ends[: len(tokens) - size]])
    ends = ends[size - 1 :] - 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), BLOCK):
        pieces = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.array([digest(line[a:b], SEED) for a, b in pieces], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text)


def _meetings(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Where fingerprints meet: each ``fingerprint`` at each variant that it shares, if it has near ones there.

    ``near`` has those among the next ``FOLLOWING`` of the variant that differ in at most ``most_bits`` bits. These are all
    pairs, unless more fingerprints share the variant; then it is ``crowded``, and all of its fingerprints are kept.
    """
    kept = F.explode(F.array(*map(F.lit, _variants(most_bits)))).alias("kept")
    rest = F.col("fingerprint").bitwiseAND(F.col("kept"))
    indexed = distinct.select("fingerprint", kept).repartition(rest, "kept").withColumn("rest", rest)
    order = Window.partitionBy("rest", "kept").orderBy("fingerprint")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = indexed.withColumn("sharing", F.count(F.lit(1)).over(every)).where("sharing > 1")
    following = F.array(*(F.lead("fingerprint", n).over(order) for n in range(1, FOLLOWING + 1)))
    near = F.filter("following", lambda other: F.bit_count(other.bitwiseXOR(F.col("fingerprint"))) <= most_bits)
    return (
        shared.withColumn("following", following)
        .select("kept", "rest", "fingerprint", near.alias("near"), (F.col("sharing") > FOLLOWING + 1).alias("crowded"))
        .where("crowded OR size(near) > 0")
    )


def _links_between_groups(crowded: DataFrame, most_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that hold linked fingerprints, from the crowded variants.

    Where fingerprints of several groups share a variant, those outside its largest group are compared with all. A
    dense group is never compared with itself, so it costs no more than its size. Each pair of fingerprints counts at
    the first variant that it shares.
    """
    shared = Window.partitionBy("kept", "rest")
    sized = crowded.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("kept", "rest", "group")))
    outside = (
        sized.withColumn("largest", F.max(F.struct("size", "group")).over(shared)["group"])
        .where("group <> largest")
        .select("kept", "rest", "largest", F.col("fingerprint").alias("a"), F.col("group").alias("group_a"))
    )
    others = crowded.select("kept", "rest", F.col("fingerprint").alias("b"), F.col("group").alias("group_b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    variants = F.array(*map(F.lit, _variants(most_bits)))
    first_shared = F.filter(variants, lambda kept: differing.bitwiseAND(kept) == 0)[0] == F.col("kept")
    linked = (F.col("group_a") != F.col("group_b")) & (F.bit_count(differing) <= most_bits) & first_shared
    once_each = (F.col("group_b") == F.col("largest")) | (F.col("a") < F.col("b"))
    return (
        outside.join(others, ["kept", "rest"]).where(linked & once_each)
        .select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
        .distinct()
    )


def _with_group(fingerprints: DataFrame, near: DataFrame) -> DataFrame:
    """Add each fingerprint's ``group`` from ``near``; one without links is a group of its own."""
    found = fingerprints.join(near.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return found.withColumn("group", F.coalesce("group", "fingerprint"))


def group_fingerprints(rows: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Each distinct ``fingerprint`` with its ``group``: the same for all that links of ``most_bits`` bits connect."""
    distinct = saved(rows.select("fingerprint").distinct(), "fingerprints")
    meetings = saved(_meetings(distinct, most_bits), "fingerprint-meetings")
    links = meetings.select(F.col("fingerprint").alias("a"), F.explode("near").alias("b")).distinct()
    near = connected_components(saved(links, "fingerprint-links"))
    crowded = saved(_with_group(meetings.where("crowded").select("kept", "rest", "fingerprint"), near), "crowded-variants")
    merged = connected_components(saved(_links_between_groups(crowded, most_bits), "group-links"))
    merged = merged.select(F.col("node").alias("group"), F.col("group").alias("merged"))
    grouped = _with_group(distinct, near).join(merged, "group", "left")
    return grouped.select("fingerprint", F.coalesce("merged", "group").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to, for each row.

    Rows with equal fingerprints are linked, and so are all texts without words. A component of null ids only has a
    null ``component_id``.
    """
    marked = saved(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    groups = saved(group_fingerprints(marked, most_bits), "fingerprint-groups")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = firsts.join(groups, "fingerprint")
    components = named.groupBy("group").agg(F.min("first").alias("component_id"))
    by_fingerprint = saved(named.join(components, "group").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Keep one row of each component: that with the smallest ``doc_id``, nulls last, and one of equal rows."""
    numbered = saved(
        docs.withColumns(
            {"_row": F.monotonically_increasing_id(), "_fingerprint": fingerprint_column(F.col("text"), shingle_words)}
        ),
        "numbered-documents",
    )
    marked = numbered.select("_row", "doc_id", F.col("_fingerprint").alias("fingerprint"))
    groups = saved(group_fingerprints(marked, most_bits), "fingerprint-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    firsts = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = (
        firsts.join(groups, "fingerprint")
        .groupBy("group")
        .agg(F.min("first").alias("first"))
        .select(F.col("first._row").alias("_row"))
    )
    dropped = saved(marked.select("_row").join(kept, "_row", "left_anti"), "near-duplicates")
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)
