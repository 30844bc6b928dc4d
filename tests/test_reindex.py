"""Re-chunking only the tickets whose stored chunks no longer match."""

from __future__ import annotations

from supportlake.operators.reindex import reindex_changed

POINTS = "point_id long, tweet_id long, chunk_no int, text string, vector array<float>"
SILVER = "tweet_id long, author_id string, text string, created_at string"


def test_only_changed_tickets_are_replaced(spark):
    # made-up tickets and stored chunks
    silver = spark.createDataFrame([
        (1, "a", "A. B. C.", "t"),        # stored chunks match
        (2, "a", "X. Y.", "t"),           # stored chunk differs
        (3, "a", "New.", "t"),            # no stored points
        (4, "a", "P. Q. R.", "t"),        # stored with gaps in chunk_no, same list
        (5, "b", "Z.", "t"), (5, "b", "M.", "t"),  # smallest text wins: "M."
    ], SILVER)
    points = spark.createDataFrame([
        (10, 1, 0, "A. B. C.", [1.0, 0.0]), (11, 1, 1, "C.", [1.0, 0.0]),
        (20, 2, 0, "X. Old.", [0.0, 1.0]),
        (40, 4, 3, "P. Q. R.", [1.0, 1.0]), (41, 4, 7, "R.", [1.0, 1.0]),
        (50, 5, 0, "M.", [1.0, 1.0]),
        (90, 9, 0, "gone from silver", [1.0, 1.0]),
    ], POINTS)
    rows, collection = reindex_changed(silver, points)
    got = sorted((r.tweet_id, r.chunk_no, r.text, r.point_id, r.status) for r in rows.collect())
    assert got == [
        (1, 0, "A. B. C.", 10, "kept"), (1, 1, "C.", 11, "kept"),
        (2, 0, "X. Y.", None, "new"),
        (3, 0, "New.", None, "new"),
        (4, 3, "P. Q. R.", 40, "kept"), (4, 7, "R.", 41, "kept"),
        (5, 0, "M.", 50, "kept"),
        (9, 0, "gone from silver", 90, "kept"),
    ]
    stored = {r.point_id: r for r in collection.collect()}
    assert sorted(stored) == [10, 11, 40, 41, 50, 90, 91, 92]
    assert [stored[i].text for i in (91, 92)] == ["X. Y.", "New."]
    assert all(len(r.vector) == 2 for r in stored.values())
