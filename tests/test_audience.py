"""Audience rows read no more pages of a category than its first streams need, and miss none of these."""

from __future__ import annotations

import pytest

from gamepulse.operators import audience as aud

COLUMNS = "snapshot_id long, game_id string, page int, position int, id string, viewer_count int"
# Rows made up for the test, with two streams on a page.
LISTED = {
    "full first page": [(1, 0, "a", 9), (1, 1, "b", 8), (2, 0, "c", 7)],
    "repeated on the first page": [(1, 0, "a", 9), (1, 1, "a", 8), (2, 0, "a", 7), (2, 1, "b", 6), (3, 0, "c", 5)],
    "no first page": [(3, 0, "a", 9), (2, 0, "b", 8), (4, 1, "c", 7)],
    "short": [(1, 0, "a", 9)],
    "without a place": [(1, 0, "a", 9), (1, 1, "b", 8), (2, None, "c", 7), (3, 0, "c", 6), (None, 1, "d", 5)],
}


@pytest.mark.parametrize("n", [1, 2, 3])
def test_first_streams_are_those_of_the_whole_rollup(spark, monkeypatch, n):
    monkeypatch.setattr(aud, "PAGE_STREAMS", 2)
    streams = spark.createDataFrame([(1, name, *row) for name, rows in LISTED.items() for row in rows], COLUMNS)
    whole = aud.rollup_streams(streams, n).drop("all_streams")
    first = aud.rollup_first_streams(streams, n)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, whole.collect()))
    assert first.columns == whole.columns and first.count() == len(LISTED)
