"""Secrets in text: exact patterns, and weak candidates that only count beside the other parts of a credential.

Assignments of passwords and tokens, access key ids and long hexadecimal strings are reported wherever they occur. A
user name, a random-looking word or a service address is weak evidence alone. Weak parts are joined by interval with
the parts around them, and one is reported when a complementary part lies within the same scope: a secret beside an
identifier or an endpoint, an identifier or an endpoint beside a secret. A random-looking word inside a user name or an
address is no evidence for parts of that kind, since any long address holds one.

Everything runs as DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import once, saved
from supportlake.llm.spans import count_kind, find_spans, labelled, led_by, listing, mask, passing, replace_spans, touched

SCOPE = 200  # most code points between two parts of one credential
MASK = "[secret]"

_VALUE = r"[A-Za-z0-9+/_.=-]"
_ASSIGN = rf"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?{_VALUE}++"""
_ASSIGNED = rf"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?{_VALUE}{{6}}"""

KINDS = (
    ("assign", _ASSIGN, lambda value: value.rlike(_ASSIGNED)),
    ("access", r"AKIA[A-Z0-9]{16,}+", lambda value: F.lit(True)),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", lambda value: F.lit(True)),
)
# Weak parts: kind, pattern, what leads to it (read backwards), and what the whole must look like. Identifiers and
# endpoints are found by a rare character inside.
WEAK_KINDS = (
    (
        "identifier",
        r"""[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""",
        r"""^(\x20*["']?[A-Za-z_]*)()()""",
        r"(?i)^(?:user(?:name)?|login|account|client_?id|access_?(?:key_?)?id)[^A-Za-z_]",
    ),
    (
        "secret",
        r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+",
        "",
        "",
    ),
    ("endpoint", r"""://[^\s"'<>]++""", r"^([A-Za-z0-9+.:-]*)()()", r"^[A-Za-z]"),
)
# Where letters and digits meet, and where a word would begin in letters of mixed case.
_DIGIT_TURN = "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"
_TURN = f"{_DIGIT_TURN}|(?<=[a-z])[A-Z]|(?<=[A-Z])[A-Z](?=[a-z])"
_UUID = "^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
LEAST_TURNS = 4
# What each part of a credential is, and the parts that complete it.
_ROLES = {"assign": "secret", "hex": "secret", "access": "identifier"}
_COMPLETED_BY = {"secret": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}


def _looks_random(value: Column) -> Column:
    """Whether letters of both cases and digits alternate as they do in no word, name or date.

    Each part between signs is judged alone, since ordinary words and numbers are often joined by hyphens or slashes.
    """

    def random(part: Column) -> Column:
        turns = F.regexp_count(part, F.lit(_TURN))
        dense = (turns >= LEAST_TURNS) & (turns * 4 >= F.length(part))
        return dense | (F.regexp_count(part, F.lit(_DIGIT_TURN)) >= LEAST_TURNS)

    return value.rlike(_UUID) | F.exists(F.split(value, "[^A-Za-z0-9]"), random)


def _by_start(spans: Column) -> Column:
    return F.array_sort(
        F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), s["place"].alias("place"), s["end"].alias("end"), s["kind"].alias("kind")
            ),
        )
    )


def scan(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, text digest, base spans, and weak parts outside them."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = {kind: pattern for kind, pattern, _ in KINDS} | {kind: pattern for kind, pattern, _, _ in WEAK_KINDS}
    leads = {kind: lead for kind, _, lead, _ in WEAK_KINDS if lead}
    found = find_spans(texts, "text", patterns, leads)
    base = (labelled(passing(F.col(kind), check), kind, place) for place, (kind, _, check) in enumerate(KINDS))
    weak = (
        labelled(
            passing(led_by(F.col(kind)), lambda value: value.rlike(whole)) if lead else passing(F.col(kind), _looks_random),
            kind, len(KINDS) + i,
        )
        for i, (kind, _, lead, whole) in enumerate(WEAK_KINDS)
    )
    found = once(
        found.withColumn("digest", F.md5("text")), base=_by_start(F.concat(*base)), weak=_by_start(F.concat(*weak))
    )
    found = touched(found, "known", "weak", F.col("base"))
    outside = F.filter("weak", lambda w, i: F.get("known", i).isNull())
    return found.select("doc_id", "digest", "base", outside.alias("weak"))


def link_parts(scanned: DataFrame) -> DataFrame:
    """The weak parts with a complementary part in scope: ``digest`` and the array ``linked``.

    ``linked`` holds the parts by start, each with ``bare``: whether it is an endpoint that no weak secret is part of.
    Parts meet by text and by stretch of ``SCOPE`` code points, so a group holds no more parts than fit in a stretch.
    Equal texts are linked once.
    """
    weak_secret = {kind: len(KINDS) + i for i, (kind, *_) in enumerate(WEAK_KINDS)}["secret"]
    parts = scanned.where(F.size("weak") > 0).select("digest", "base", "weak").dropDuplicates(["digest"])
    # Which weak secrets lie in an identifier or an endpoint, and which of these hold a weak secret.
    for kind in ("identifier", "endpoint"):
        parts = touched(parts, f"in_{kind}", "weak", F.filter("weak", lambda w: w["kind"] == kind))
    parts = touched(parts, "with_secret", "weak", F.filter("weak", lambda w: w["kind"] == "secret"))

    def within(part: Column, i: Column) -> Column:
        """The kinds of the other parts that a weak secret shares characters with."""
        around = [F.when(F.get(f"in_{kind}", i).isNotNull(), kind) for kind in ("identifier", "endpoint")]
        return F.when(part["place"] == weak_secret, F.array_compact(F.array(*around))).otherwise(F.array().cast("array<string>"))

    none = F.array().cast("array<string>")
    found = F.concat(
        F.transform("base", lambda p: F.struct(p.alias("part"), none.alias("within"), F.lit(False).alias("bare"))),
        F.transform(
            "weak",
            lambda p, i: F.struct(
                p.alias("part"), within(p, i).alias("within"),
                ((p["kind"] == "endpoint") & F.get("with_secret", i).isNull()).alias("bare"),
            ),
        ),
    )
    parts = parts.select("digest", F.inline(found))
    role = F.coalesce(F.create_map(*(F.lit(x) for pair in _ROLES.items() for x in pair))[F.col("part.kind")], "part.kind")
    first, last = F.floor(F.col("part.start") / SCOPE), F.floor((F.col("part.end") - 1) / SCOPE)
    weak = parts.where(F.col("part.place") >= len(KINDS)).select("*", F.explode(F.sequence(first - 1, last + 1)).alias("stretch"))
    # No part lies inside a part that completes it, so the stretches of both ends are enough to meet.
    others = parts.select(
        "digest", F.explode(F.array_distinct(F.array(first, last))).alias("stretch"), F.col("part.start").alias("other_start"),
        F.col("part.end").alias("other_end"), role.alias("other_role"), F.col("within").alias("other_within"),
    )
    completes = F.lit(False)
    for kind, roles in _COMPLETED_BY.items():
        completes |= (F.col("part.kind") == kind) & F.col("other_role").isin(*roles)
    completes &= ~F.array_contains("within", F.col("other_role")) & ~F.array_contains("other_within", F.col("part.kind"))
    between = F.greatest(F.col("part.start") - F.col("other_end"), F.col("other_start") - F.col("part.end"))
    return (
        weak.join(others, ["digest", "stretch"])
        .where(completes & (between <= SCOPE))
        .groupBy("digest")
        .agg(F.array_sort(F.collect_set(F.struct("part.*", "bare"))).alias("linked"))
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` for each row: the secrets found by pattern, and all with the linked parts.

    Spans are structs of start, place, end and kind, sorted in that order. A null text is empty and has none. Equal
    texts get equal spans, and repeated rows stay.
    """
    scanned = saved(scan(docs), "secrets")
    spans = F.transform("linked", lambda p: p.dropFields("bare")).alias("linked")
    linked = saved(link_parts(scanned).select("digest", spans), "linked-secrets")
    return scanned.join(linked, "digest", "left").select(
        "doc_id", "base",
        F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "linked"))).alias("spans"),
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the spans found by pattern, and the list of all spans, for each row."""
    counts = (count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind, _, _ in KINDS)
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(listing(F.col("base")), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The rows with every secret in ``text`` replaced by ``MASK``; a null text stays null, other columns stay as is.

    An address that only stands beside a secret stays; one that holds a secret is replaced whole.
    """
    linked = saved(link_parts(saved(scan(docs), "secrets")), "linked-secrets")
    hidden = linked.select("digest", F.filter("linked", lambda p: ~p["bare"]).alias("hidden"))
    others = F.struct(*(F.col(name) for name in docs.columns if name != "text"))  # so that no name clashes
    texts = docs.select(others.alias("row"), "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    clean = replace_spans(texts.join(hidden, "digest", "left"), "text", "hidden", MASK)
    for _, pattern, check in KINDS:
        clean = mask(clean, "text", pattern, check, MASK)
    return clean.select("row.*", "text").select(*docs.columns)
