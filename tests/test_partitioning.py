"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from gamepulse.operators import audience as aud
from gamepulse.operators import catalog as cat
from gamepulse.operators import posts as po
from gamepulse.sources.landed import Landed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_same_answer_on_any_partitioning(spark, odd_dir, parts):
    land = Landed(spark, odd_dir)
    base = (
        _rows(cat.catalog_table(land.game_pages).drop("src")),
        _rows(aud.audience_rows(land.category_pages, land.stream_pages)),
        _rows(po.posts_table(land.post_rows).drop("first_row", "last_row")),
        _rows(cat.first_run_keys(land.game_pages)),
    )
    shuffled = (
        _rows(cat.catalog_table(land.game_pages.repartition(parts)).drop("src")),
        _rows(aud.audience_rows(land.category_pages.repartition(parts), land.stream_pages.repartition(parts))),
        _rows(po.posts_table(land.post_rows.repartition(parts)).drop("first_row", "last_row")),
        _rows(cat.first_run_keys(land.game_pages.repartition(parts))),
    )
    assert base == shuffled
