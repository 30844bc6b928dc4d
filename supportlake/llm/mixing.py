"""Mix documents of several sources to target weights.

Words are summed per source. Each source gets its share of the mix by weight, up to a limit on how often its documents
may be repeated; what lies above the limit goes to the other sources. A source's target over its size is its repetition
rate: each of its documents is taken as often as the whole part of the rate says, and once more with a probability
equal to the fraction, decided by a hash of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlake.llm.common import saved
from supportlake.operators.joins import join_by_key
from supportlake.operators.numbering import number_rows

SHARE = 1.5  # words of the mix for each word of the documents
MOST_COPIES = 2.0
DRAWS = 32
_WORD = r"[^\x20\x09-\x0D]+"


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float = SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """Add ``target``, the words that the mix should take, to a table of ``source`` and ``source_size``.

    Sources in the order of their names, null last, have ``weights``, which repeat. They share ``share`` times all words
    by weight. A source that would exceed ``most_copies`` times its size stops there, and the rest share again.
    """
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("_rank") % len(weights))
    weighted = saved(ranked.withColumn("_weight", weight).drop("_rank"), "mix-sources")
    all_words, all_weights = weighted.agg(F.sum("source_size"), F.sum("_weight")).first()
    limit = F.col("source_size") * most_copies
    level, full_before = share * (all_words or 0) / (all_weights or 1), 0
    while True:
        is_full = limit < F.col("_weight") * level
        full, taken, open_weights = weighted.agg(
            F.count_if(is_full),
            F.sum(F.when(is_full, F.col("source_size"))),
            F.sum(F.when(~is_full, F.col("_weight"))),
        ).first()
        if full == full_before or not open_weights:
            break
        level, full_before = (share * all_words - most_copies * taken) / open_weights, full
    return weighted.withColumn("target", F.least(limit, F.col("_weight") * level)).drop("_weight")


def _copies(rate: Column, draw: Column, number: Column) -> Column:
    """The whole part of ``rate``, and one more if a hash of the document and the draw's number falls in the fraction."""
    chance = F.shiftrightunsigned(F.xxhash64(draw, number), 11) / F.lit(2.0**53)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def _sized(docs: DataFrame) -> DataFrame:
    """What the mix needs to know of each row. The hash leaves out the source, so a renamed source keeps its draws."""
    return docs.select(
        "doc_id", "source", _size(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("_draw")
    )


def source_rates(
    sized: DataFrame, weights: Sequence[float], share: float = SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """The repetition ``rate`` of each source and the ``series`` of draws to use, beside ``source_size`` and ``target``.

    That one of ``DRAWS`` series is used whose total comes nearest to the target, so that the draws of a few long
    documents don't decide how much of a source is taken.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = saved(source_targets(sources, weights, share, most_copies).withColumn("rate", rate), "mix-rates")
    taken = (
        F.sum(F.col("size") * _copies(F.col("rate"), F.col("_draw"), F.lit(i))).alias(f"taken_{i}") for i in range(DRAWS)
    )
    totals = join_by_key(sized, rates, "source", "documents").groupBy("source", "target").agg(*taken)
    misses = (F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), F.lit(i).alias("series")) for i in range(DRAWS))
    chosen = totals.select(F.col("source").alias("_source"), F.array_min(F.array(*misses))["series"].alias("series"))
    return saved(rates.join(chosen, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-rates")


def plan_mix(
    docs: DataFrame, weights: Sequence[float], share: float = SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """For each row its ``doc_id``, ``size`` in words, ``source_size``, the source's ``target`` and its ``copies``.

    Draws depend on id and text only: reruns agree, and equal rows get as many copies. Null is a source of its own. A
    null text has no words. A source without words has the target 0 and no copies. An empty table gives no rows.
    """
    sized = saved(_sized(docs), "mix-sizes")
    rated = join_by_key(sized, source_rates(sized, weights, share, most_copies), "source", "documents")
    copies = _copies(F.col("rate"), F.col("_draw"), F.col("series"))
    return rated.select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(
    docs: DataFrame, weights: Sequence[float], share: float = SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; odd rows count as in ``plan_mix``."""
    rates = source_rates(saved(_sized(docs), "mix-sizes"), weights, share, most_copies)
    rows = docs.select(F.struct("*").alias("_doc"), "source", F.xxhash64("doc_id", "text").alias("_draw"))
    copies = _copies(F.col("rate"), F.col("_draw"), F.col("series"))
    rated = join_by_key(rows, rates, "source", "documents")
    return rated.select("_doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("_doc.*")
