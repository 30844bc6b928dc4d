"""Where a pattern matches in a text, as DataFrame expressions.

A span is a struct of ``start`` and ``end`` in code points, end exclusive, the matched ``value``, and ``lead``: what
stands before it, where that was asked for. The time for a text grows little faster than its length, however many
matches it has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import once

LEAD_PARTS = 3
PIECE = 1024  # code points; a text is cut into such pieces before many parts of it are read


def before_each(values: Column, merge: Callable[[Column, Column], Column], zero: Column) -> Column:
    """For each value, the merge of all values before it; ``zero`` for the first.

    Appending to an array copies it, so values are merged in about as many blocks as each block has values. ``values``
    must be a column that is worked out already, since each block refers to it.
    """

    def merged(block: Column, first: Column) -> Column:
        return F.aggregate(
            block,
            F.struct(first.alias("all"), F.slice(F.array(zero), 1, 0).alias("before")),
            lambda state, value: F.struct(
                merge(state["all"], value).alias("all"), F.array_append(state["before"], state["all"]).alias("before")
            ),
            lambda state: state["before"],
        )

    length = F.ceil(F.sqrt(F.size(values))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.slice(values, i * length + 1, length))
    firsts = merged(F.transform(blocks, lambda block: F.aggregate(block, zero, merge)), zero)
    return F.when(F.size(values) > 0, F.flatten(F.zip_with(blocks, firsts, merged))).otherwise(
        F.slice(F.array(zero), 1, 0)
    )


def find_spans(df: DataFrame, text: str, patterns: Mapping[str, str], leads: Mapping[str, str] | None = None) -> DataFrame:
    """Add a column of spans for each named pattern: its leftmost non-overlapping matches in the column ``text``.

    No pattern may match an empty string. Splitting at the matches gives the gaps between them, and the running length
    of gaps and matches is a position, so no match is searched for twice. Texts without a match are not split.

    ``leads`` names patterns for what stands before a match. They are matched against the gap read backwards, from the
    match on, and have ``LEAD_PARTS`` groups, which become the array ``lead`` (in reading order each).
    """
    leads = leads or {}
    hits = {f"_{name}_hits": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for name, pattern in patterns.items()}
    gaps, steps, spans = {}, {}, {}
    for name, pattern in patterns.items():
        found = F.col(f"_{name}_hits")
        parts = F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
        gaps[f"_{name}_gaps"] = F.transform(F.transform(parts, F.reverse), _gap(leads.get(name)))
        steps[f"_{name}_steps"] = F.zip_with(
            F.slice(f"_{name}_gaps", F.lit(1), F.size(found)), found, lambda gap, hit: gap["length"] + F.length(hit)
        )
        ends = before_each(F.col(f"_{name}_steps"), lambda a, b: a + b, F.lit(0))
        placed = F.zip_with(ends, F.slice(f"_{name}_gaps", F.lit(1), F.size(found)), _start)
        spans[name] = F.zip_with(placed, found, _span)
    return once(once(once(once(df, **hits), **gaps), **steps), **spans).drop(*hits, *gaps, *steps)


def _gap(lead: str | None) -> Callable[[Column], Column]:
    """The length of a gap that is read backwards, and the parts of what leads to the match after it."""
    groups = range(1, LEAD_PARTS + 1) if lead else ()
    return lambda back: F.struct(
        F.length(back).alias("length"),
        F.array(*(F.reverse(F.regexp_extract(back, lead, group)) for group in groups)).cast("array<string>").alias("lead"),
    )


def _start(end: Column, gap: Column) -> Column:
    return F.struct((end + gap["length"]).alias("start"), gap["lead"].alias("lead"))


def _span(at: Column, hit: Column) -> Column:
    return F.struct(
        at["start"].alias("start"), (at["start"] + F.length(hit)).alias("end"), hit.alias("value"), at["lead"].alias("lead")
    )


def led_by(spans: Column) -> Column:
    """Extend each span to the left over the first part of its ``lead``.

    Searching for the rare character inside a word and then adding its beginning is much faster than trying a pattern
    at every word.
    """
    return F.transform(
        spans,
        lambda s: F.struct(
            (s["start"] - F.length(s["lead"][0])).alias("start"), s["end"].alias("end"),
            F.concat(s["lead"][0], s["value"]).alias("value"), s["lead"].alias("lead"),
        ),
    )


def touched(df: DataFrame, name: str, spans: str, others: Column) -> DataFrame:
    """Add the array ``name``: for each span of the column ``spans``, the place of one of ``others`` that shares
    characters with it, or null.

    Of all others that start before the span ends, the one that reaches furthest touches it if any does. So one pass
    over both, in order, is enough.
    """
    last = 2**31 - 1
    reach = "struct<end:int,place:int>"
    events = F.array_sort(
        F.concat(
            F.transform(
                spans,
                lambda s, i: F.struct(s["end"].alias("at"), i.alias("index"), s["start"].alias("start"), F.lit(None).cast(reach).alias("reach")),
            ),
            F.transform(
                others,
                lambda o: F.struct(
                    o["start"].alias("at"), F.lit(last).alias("index"), F.lit(0).alias("start"),
                    F.struct(o["end"].alias("end"), o["place"].alias("place")).alias("reach"),
                ),
            ),
        )
    )
    df = once(df, _events=F.when(F.size(others) > 0, events))
    df = once(df, _reaches=F.transform("_events", lambda e: e["reach"]))
    furthest = before_each(F.col("_reaches"), lambda a, b: F.greatest(a, b), F.lit(None).cast(reach))
    found = F.zip_with(
        "_events", furthest,
        lambda e, far: F.struct(e["index"].alias("index"), F.when(far["end"] > e["start"], far["place"]).alias("place")),
    )
    places = F.transform(F.array_sort(F.filter(found, lambda f: f["index"] < last)), lambda f: f["place"])
    nothing = F.transform(spans, lambda s: F.lit(None).cast("int"))
    return once(df, **{name: F.when(F.size("_events") > 0, places).otherwise(nothing)}).drop("_events", "_reaches")


def replace_spans(df: DataFrame, text: str, spans: str, replacement: str) -> DataFrame:
    """Replace what the spans, sorted by start, cover in the column ``text``; overlapping spans share one replacement.

    A row with null or no ``spans`` keeps its text.
    """
    covers = F.size(spans) > 0
    df = once(
        df, _pieces=F.when(covers, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))),
        _ends=F.transform(spans, lambda s: s["end"]),
    )

    def kept(start: Column, end: Column) -> Column:
        """The text from start to end, read from the pieces that hold it."""

        def part(i: Column) -> Column:
            begin = F.greatest(start - i * PIECE, F.lit(0))
            return F.substring(F.get("_pieces", i), begin + 1, F.least(end - i * PIECE, F.lit(PIECE)) - begin)

        pieces = F.sequence((start / PIECE).cast("int"), ((end - 1) / PIECE).cast("int"))
        return F.when(end > start, F.array_join(F.transform(pieces, part), "")).otherwise("")

    covered = before_each(F.col("_ends"), lambda a, b: F.greatest(a, b), F.lit(0))
    gaps = F.zip_with(covered, spans, lambda at, s: F.struct(at.alias("start"), s["start"].alias("end")))
    gaps = F.filter(gaps, lambda gap: gap["end"] >= gap["start"])
    begun = F.array_join(F.transform(gaps, lambda gap: F.concat(kept(gap["start"], gap["end"]), F.lit(replacement))), "")
    replaced = F.concat(begun, kept(F.array_max("_ends"), F.length(text)))
    return df.withColumn(text, F.when(covers, replaced).otherwise(F.col(text))).drop("_pieces", "_ends")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passing(spans: Column, check: Callable[[Column], Column]) -> Column:
    """The spans whose value passes the check."""
    return F.filter(spans, lambda s: check(s["value"]))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def labelled(spans: Column, kind: str, place: int) -> Column:
    """The spans with the ``kind`` they stand for and that kind's place among the others."""
    return F.transform(
        spans,
        lambda s: F.struct(
            F.lit(place).alias("place"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def listing(spans: Column) -> Column:
    """``kind:start:end`` of labelled spans, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def mask(df: DataFrame, text: str, pattern: str, check: Callable[[Column], Column], replacement: str) -> DataFrame:
    """Replace each match that passes the check in the column ``text``; null stays null."""
    found = once(df, _hits=F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        "_hits",
        lambda gap, hit: F.concat(gap, F.when(hit.isNull(), "").when(check(hit), replacement).otherwise(hit)),
    )
    masked = F.when(F.size("_hits") > 0, F.array_join(pieces, "")).otherwise(F.col(text))
    return found.withColumn(text, masked).drop("_hits")
