"""Personal identifiers in text: exact patterns, and further identifiers that stand in the same contexts.

E-mail and IP addresses, card and phone numbers are found by pattern and check. They seed a bootstrapped search: the
words before a known identifier are lexical patterns, a pattern is as good as the share of its instances that are
identifiers of one kind, and an unknown instance is as good as its best pattern. Instances that score high enough
support further patterns in the next round. When no score rises any more, they are reported as identifiers of that
kind, wherever they occur.

Everything runs as DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import once, saved
from supportlake.llm.spans import count_kind, digits, find_spans, labelled, led_by, listing, passing, touched

LEAST_SUPPORT = 3  # seeds or confident instances that make a context a pattern
LEAST_SCORE = 0.8

# Possessive repeats and look-behinds keep matching linear in the text; the matches are those of the plain patterns.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Neighbouring words that each hold a digit or an at sign, from the first such character on. Read backwards from there:
# the beginning of the word, and the two words before it.
_CANDIDATE = r"[0-9@]\S*+(?:\x20(?=[^\s0-9@]*+[0-9@])\S++)*+"
_LEAD = r"^(\S*)\s*(\S*)\s*(\S*)"
_EDGES = ".,;:!?#$%&*|\"'()[]{}<>"


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)


def _is_card(value: Column) -> Column:
    return (F.length(digits(value)) <= 19) & F.call_function("luhn_check", digits(value))


KINDS = (
    ("email", _EMAIL, lambda value: F.lit(True)),
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, lambda value: F.length(digits(value)).between(8, 15)),
)


def _contexts(lead: Column) -> Column:
    """The last word before an instance, and the last two."""
    last, both = F.lower(lead[1]), F.lower(F.ltrim(F.concat(lead[2], F.lit(" "), lead[1])))
    return F.when(last == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.array(last, both)))


def scan(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, text digest, base spans, and candidates with the kind of the base span they touch."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = {kind: pattern for kind, pattern, _ in KINDS} | {"candidate": _CANDIDATE}
    found = find_spans(texts, "text", patterns, {"candidate": _LEAD})
    base = (labelled(passing(F.col(kind), check), kind, place) for place, (kind, _, check) in enumerate(KINDS))
    found = once(found.withColumn("digest", F.md5("text")), base=F.concat(*base), tokens=led_by(F.col("candidate")))
    found = touched(found, "places", "tokens", F.col("base"))

    def candidate(t: Column, place: Column) -> Column:
        return F.struct(
            (t["start"] + F.length(t["value"]) - F.length(F.ltrim(t["value"], F.lit(_EDGES)))).alias("start"),
            (t["end"] - F.length(t["value"]) + F.length(F.rtrim(t["value"], F.lit(_EDGES)))).alias("end"),
            F.lower(F.btrim(t["value"], F.lit(_EDGES))).alias("value"),
            _contexts(t["lead"]).alias("contexts"),
            place.alias("place"),
        )

    candidates = F.filter(F.zip_with("tokens", "places", candidate), lambda c: c["value"] != "")
    return found.select("doc_id", "digest", "base", candidates.alias("candidates"))


def discover(scanned: DataFrame) -> DataFrame:
    """Values that are not known by pattern but score as identifiers: ``value``, ``place`` of the kind, ``score``.

    Scores are whole hundredths and only rise from round to round. The search ends with the first round in which none does.
    """
    edges = saved(
        scanned.select(F.explode("candidates").alias("c"))
        .select(F.explode("c.contexts").alias("context"), "c.value", "c.place")
        .distinct(),
        "identifier-contexts",
    )
    sizes = edges.groupBy("context").agg(F.count_distinct("value").alias("instances"))
    seeds = edges.where("place IS NOT NULL").select("value", "place", F.lit(1.0).alias("score")).distinct()
    unknown = edges.where("place IS NULL").select("context", "value")
    known, total, before = seeds, 0, -1
    while total > before:
        contexts = (
            edges.select("context", "value").distinct().join(known, "value")
            .groupBy("context", "place")
            .agg(F.sum("score").alias("hits"), F.sum((F.col("score") >= LEAST_SCORE).cast("int")).alias("support"))
            .where(F.col("support") >= LEAST_SUPPORT)
            .join(sizes, "context")
            .select("context", "place", (F.col("hits") / F.col("instances")).alias("quality"))
        )
        found = saved(
            unknown.join(contexts, "context")
            .groupBy("value", "place")
            .agg((F.floor(F.max("quality") * 99) / 100).alias("score")),  # below any seed
            "identifier-scores",
        )
        known = seeds.unionByName(found)
        total, before = found.agg(F.sum(F.round(F.col("score") * 100).cast("long"))).first()[0] or 0, total
    best = found.groupBy("value").agg(F.max(F.struct("score", "place")).alias("best"))
    return best.select("value", "best.*").where(F.col("score") >= LEAST_SCORE)


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` for each row: the identifiers found by pattern, and all with the discovered.

    Spans are structs of place, start, end and kind, sorted in that order. A null text is empty and has none. Equal
    texts get equal spans, and repeated rows stay.
    """
    scanned = saved(scan(docs), "identifiers")
    discovered = saved(discover(scanned), "discovered-identifiers")
    kind = F.element_at(F.array(*(F.lit(k) for k, _, _ in KINDS)), F.col("place") + 1)
    added = (
        scanned.select("digest", F.explode("candidates").alias("c"))
        .where("c.place IS NULL")
        .select("digest", "c.start", "c.end", "c.value")
        .join(discovered.select("value", "place"), "value")
        .groupBy("digest")
        .agg(F.collect_set(F.struct("place", "start", "end", kind.alias("kind"))).alias("added"))
    )
    return scanned.join(added, "digest", "left").select(
        "doc_id", "base",
        F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def identifier_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the spans found by pattern, and the list of all spans, for each row."""
    counts = (count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind, _, _ in KINDS)
    return find_identifiers(docs).select(
        "doc_id", *counts, F.sha2(listing(F.col("base")), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
    )
