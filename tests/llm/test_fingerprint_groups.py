"""Groups of near fingerprints: complete for any layout of the differing bits, and indexed once."""

from __future__ import annotations

import itertools
import random

import pytest

from supportlake.llm import simhash


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _groups(spark, values: list[int], most_bits: int = simhash.MOST_BITS) -> set[frozenset[int]]:
    rows = simhash.group_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), most_bits).collect()
    groups: dict[int, set[int]] = {}
    for row in rows:
        groups.setdefault(row["group"], set()).add(row["fingerprint"])
    assert len(rows) == len(set(values))
    return {frozenset(group) for group in groups.values()}


def _plain_groups(values: list[int], most_bits: int = simhash.MOST_BITS) -> set[frozenset[int]]:
    left, groups = set(values), set()
    while left:
        group = open_ends = {left.pop()}
        while open_ends:
            open_ends = {v for v in left if any(((v ^ w) & (1 << 64) - 1).bit_count() <= most_bits for w in open_ends)}
            left -= open_ends
            group = group | open_ends
        groups.add(frozenset(group))
    return groups


def test_index_is_made_once(spark, monkeypatch):
    plans, saved = [], simhash.saved
    monkeypatch.setattr(
        simhash, "saved", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or saved(df, label)
    )
    assert len(_groups(spark, [0, 1, 1 << 40, _signed((1 << 64) - 1)])) == 2
    assert sum(plan.count("REPARTITION_BY_COL") for plan in plans) == 1


def test_any_four_bits_leave_a_variant_equal():
    kept = [mask & (1 << 64) - 1 for mask in simhash._variants(4)]
    for bits in itertools.combinations(range(64), 4):
        differing = sum(1 << bit for bit in bits)
        assert any(differing & mask == 0 for mask in kept)


@pytest.mark.parametrize("low, most_bits", [(0, 4), (20, 4), (44, 4), (30, 3), (0, 0)])
def test_fingerprints_that_crowd_a_variant_equal_brute_force(spark, low, most_bits):
    # all other bits are the same, so that hundreds share a variant and only some of them are near
    rng = random.Random(low)
    values = [_signed(0x5A5A5A5A5A5A5A5A ^ rng.getrandbits(20) << low) for _ in range(300)]
    assert _groups(spark, values + values[:50], most_bits) == _plain_groups(values, most_bits)


def test_no_fingerprints(spark):
    assert _groups(spark, []) == set()
