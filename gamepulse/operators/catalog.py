"""Catalog jobs: staging, selection, lookups, genres and surrogate keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from gamepulse.operators.merge import assign_keys, number_rows

PAYLOAD = [
    "name", "slug", "released", "rating", "metacritic", "playtime",
    "genres", "tags", "platforms",
]

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

GENRE_ELEMENT = ArrayType(
    StructType(
        [
            StructField("id", LongType()),
            StructField("name", StringType()),
            StructField("slug", StringType()),
        ]
    )
)


def iso_date(text: Column) -> Column:
    """A YYYY-MM-DD text as a date; anything else, or an impossible date, gives null."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def stage_catalog(pages: DataFrame) -> DataFrame:
    """Landed catalog rows in staging form, each with its source order.

    Nested lists are kept as JSON text ('[]' when absent) so that later text
    searches see every key. The rating is stored at two decimals, half up.
    """
    return pages.select(
        F.col("id").alias("rawg_id"),
        "name",
        "slug",
        iso_date(F.col("released")).alias("released"),
        F.col("rating").cast("decimal(3,2)").alias("rating"),
        "metacritic",
        "playtime",
        F.coalesce("genres", F.lit("[]")).alias("genres"),
        F.coalesce("tags", F.lit("[]")).alias("tags"),
        F.coalesce("platforms", F.lit("[]")).alias("platforms"),
        F.col("fetched_at").alias("created_at"),
        F.struct(
            F.col("fetched_at").alias("fetched_at"),
            F.col("page").alias("page"),
            F.col("position").alias("position"),
        ).alias("src"),
    )


def upsert_catalog(stored: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Merge staged rows into the stored catalog: the latest fetch wins every payload column.

    A null in the current record replaces an older value. created_at is the
    earliest fetch of the id, loaded_at the fetch time of the current record.
    The result does not depend on the order or repetition of the input rows.
    """
    rows = staged.select("rawg_id", *PAYLOAD, "created_at", "src")
    if stored is not None:
        rows = rows.unionByName(stored.select("rawg_id", *PAYLOAD, "created_at", "src"))
    merged = rows.groupBy("rawg_id").agg(
        F.max_by(F.struct(*PAYLOAD), F.col("src")).alias("p"),
        F.min("created_at").alias("created_at"),
        F.max("src").alias("src"),
    )
    return merged.select(
        "rawg_id",
        *[F.col(f"p.{c}").alias(c) for c in PAYLOAD],
        "created_at",
        F.col("src.fetched_at").alias("loaded_at"),
        "src",
    )


def catalog_table(pages: DataFrame) -> DataFrame:
    """The catalog staging table built from landed pages alone (a first load)."""
    return upsert_catalog(None, stage_catalog(pages))


def latest_fetch_date(pages: DataFrame) -> Column:
    """The calendar date of the latest fetch, as a scalar subquery."""
    return pages.agg(F.to_date(F.max("fetched_at"))).scalar()


def _slug_hit(json_text: Column, slugs: list[str]) -> Column:
    elems = F.from_json(json_text, GENRE_ELEMENT)
    return F.coalesce(
        F.exists(elems, lambda e: e["slug"].isin(slugs)), F.lit(False)
    )


def filter_catalog(
    catalog: DataFrame,
    dates_from: date | str | Column | None = None,
    dates_to: date | str | Column | None = None,
    metacritic_min: int | None = None,
    genres: str | list[str] | None = None,
    tags: str | list[str] | None = None,
) -> DataFrame:
    """Catalog rows by release-date range, Metacritic range and any-of genre and tag slugs.

    Bounds are inclusive; a null release date fails a date test; a Metacritic
    minimum of 0 or None skips that test; slugs compare exactly.
    """
    cond = F.lit(True)

    def as_col(v):
        return v if isinstance(v, Column) else F.lit(v).cast("date")

    if dates_from is not None:
        cond = cond & (F.col("released") >= as_col(dates_from))
    if dates_to is not None:
        cond = cond & (F.col("released") <= as_col(dates_to))
    if dates_from is not None or dates_to is not None:
        cond = cond & F.col("released").isNotNull()
    if metacritic_min:
        cond = cond & F.col("metacritic").between(metacritic_min, 100)
    for column, wanted in (("genres", genres), ("tags", tags)):
        if wanted:
            slugs = wanted.split(",") if isinstance(wanted, str) else list(wanted)
            cond = cond & _slug_hit(F.col(column), [s.strip() for s in slugs])
    return catalog.where(cond)


def top_catalog(
    catalog: DataFrame,
    ordering: str = "-rating",
    page_size: int = 40,
    max_pages: int = 10,
) -> DataFrame:
    """The first min(page_size, 40) * max_pages games by ``ordering`` ('-' means descending).

    Nulls sort last; ties go to the smaller rawg_id. A top-k, planned as
    TakeOrderedAndProject; the rank window sees at most k rows.
    """
    field = ordering.lstrip("-")
    key = F.col(field).desc_nulls_last() if ordering.startswith("-") else F.col(field).asc_nulls_last()
    k = min(page_size, 40) * max_pages
    top = catalog.orderBy(key, F.col("rawg_id")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(key, F.col("rawg_id"))).cast("int"))


def lookup_games(catalog: DataFrame, ids: DataFrame, id_col: str = "rawg_id") -> DataFrame:
    """The catalog record of every id in ``ids``; repeated ids give one row, unknown ids none."""
    wanted = ids.select(F.col(id_col).alias("rawg_id")).where(F.col("rawg_id").isNotNull())
    return catalog.join(wanted, "rawg_id", "left_semi")


def genre_bridge(catalog: DataFrame, lookup: DataFrame, stored_genres: DataFrame | None = None) -> DataFrame:
    """Game-to-genre rows from each game's genre list, with names from the lookup table.

    Malformed JSON gives no rows for that game. genre_key is a surrogate per
    genre id, kept stable against ``stored_genres`` (genre_key, rawg_genre_id).
    """
    elems = catalog.select(
        "rawg_id", F.explode(F.from_json("genres", GENRE_ELEMENT)).alias("g")
    ).where(F.col("g.id").isNotNull())
    pairs = elems.groupBy("rawg_id", F.col("g.id").alias("rawg_genre_id")).agg(
        F.min(F.struct(F.col("g.name").alias("name"), F.col("g.slug").alias("slug"))).alias("e")
    )
    listed = lookup.where(F.col("kind") == "genre").select(
        F.col("id").alias("rawg_genre_id"),
        F.col("name").alias("l_name"),
        F.col("slug").alias("l_slug"),
    ).dropDuplicates(["rawg_genre_id"])
    named = pairs.join(listed, "rawg_genre_id", "left").select(
        "rawg_id",
        "rawg_genre_id",
        F.when(F.col("l_name").isNotNull() | F.col("l_slug").isNotNull(), F.col("l_name"))
        .otherwise(F.col("e.name")).alias("genre_name"),
        F.when(F.col("l_name").isNotNull() | F.col("l_slug").isNotNull(), F.col("l_slug"))
        .otherwise(F.col("e.slug")).alias("genre_slug"),
    )
    if stored_genres is None:
        stored_genres = named.sparkSession.createDataFrame(
            [], "genre_key bigint, rawg_genre_id bigint"
        )
    genre_ids = named.select("rawg_genre_id").distinct()
    keys = assign_keys(
        stored_genres.select("rawg_genre_id", "genre_key"), genre_ids, "rawg_genre_id", "genre_key"
    )
    return named.join(keys, "rawg_genre_id").select(
        "rawg_id", "rawg_genre_id", "genre_key", "genre_name", "genre_slug"
    )


def genre_dimension(bridge: DataFrame) -> DataFrame:
    """One row per genre: its key, id, name and slug."""
    return bridge.groupBy("rawg_genre_id", "genre_key").agg(
        F.min(F.struct("genre_name", "genre_slug")).alias("g")
    ).select("genre_key", "rawg_genre_id", "g.genre_name", "g.genre_slug")


def first_run_keys(pages: DataFrame) -> DataFrame:
    """Surrogate keys assigned run by run, one run per calendar date of fetch.

    An id gets its key in the first run that sees it; ids new in a later run
    get keys above every earlier key. Computed in one pass: ids ordered by
    their first run date, numbered with bucketed windows (no single-task sort).
    """
    firsts = pages.groupBy(F.col("id").alias("rawg_id")).agg(
        F.to_date(F.min("fetched_at")).alias("first_run")
    )
    numbered = number_rows(firsts, ["rawg_id"], ["first_run"], out="game_id")
    return numbered.select("rawg_id", "game_id", "first_run")


def distinct_catalog_names(catalog: DataFrame) -> DataFrame:
    """Distinct (rawg_id, name) pairs with a non-null name."""
    return catalog.select("rawg_id", "name").where(F.col("name").isNotNull()).distinct()
