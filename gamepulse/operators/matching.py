"""Entity resolution: link stream categories to catalog titles by fuzzy title score.

Score of two comparison strings a, b: 200 * LCS(a, b) / (len(a) + len(b)), the
Indel similarity. Comparison strings are normalised titles with their tokens
sorted, so case, punctuation, numerals, edition words and word order do not
matter.

Both sides are reduced to distinct comparison strings before any comparison (a
catalog string keeps its smallest id), and repeated names cost nothing. Names
equal to a catalog string score 100, which no other string does, so a plain join
finds their match; only the others are compared with the whole catalog. Names
without a match take a second, slower comparison with it, for the score of their
best miss. See ``title_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.text import sorted_title
from gamepulse.operators import title_join
from gamepulse.operators.title_join import nearest_strings, similar_strings
from gamepulse.sources.warehouse import stored

MATCH_THRESHOLD = 80.0
DEFAULT_THRESHOLD = 85.0


def _distinct_candidates(cands: DataFrame) -> DataFrame:
    """One row per comparison string: its smallest id and that id's name."""
    return (
        cands.groupBy("cand")
        .agg(F.min(F.struct("cand_id", "cand_name")).alias("c"))
        .select("cand", "c.cand_id", "c.cand_name")
    )


def candidate_matches(probes: DataFrame, cands: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """The best candidate of every distinct probe that has one from ``threshold`` up.

    ``probes``: column ``probe``; ``cands``: ``cand``, ``cand_id``, ``cand_name``.
    Returns probe, best_id, best_name and score; the best has the highest score,
    then the smallest id.
    """
    cands = _distinct_candidates(cands).where(F.col("cand") != "")
    probes = probes.select("probe").where(F.col("probe") != "").distinct()
    equal = probes.join(cands.withColumnRenamed("cand", "probe"), "probe").select(
        "probe", F.col("cand_id").alias("best_id"), F.col("cand_name").alias("best_name"), F.lit(100.0).alias("score")
    )
    others = probes.join(cands.select(F.col("cand").alias("probe")), "probe", "left_anti")
    found = similar_strings(others, cands.select("cand"), threshold).join(cands, F.col("b") == F.col("cand"))
    best = F.min(F.struct((-F.col("score")).alias("s"), "cand_id", "cand_name")).alias("m")
    return equal.unionByName(found.groupBy(F.col("a").alias("probe")).agg(best).select(
        "probe", F.col("m.cand_id").alias("best_id"), F.col("m.cand_name").alias("best_name"), (-F.col("m.s")).alias("score")
    ))


def best_matches(probes: DataFrame, cands: DataFrame) -> DataFrame:
    """The best candidate of every distinct probe, however low its score.

    Columns as in ``candidate_matches``. Probes get no row when there are no
    candidates.
    """
    probes = probes.select("probe").where(F.col("probe").isNotNull()).distinct()
    matched = stored(candidate_matches(probes, cands), "title-matches")
    rest = _distinct_candidates(cands)
    missed = nearest_strings(probes.join(matched, "probe", "left_anti"), rest)
    return matched.unionByName(
        missed.join(rest, "cand").select("probe", F.col("cand_id").alias("best_id"), F.col("cand_name").alias("best_name"), "score")
    )


def similar_pairs(strings: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b, score) of distinct strings (column ``s``) with a < b whose score is at least ``threshold``."""
    return title_join.similar_pairs(strings.select("s").where(F.col("s") != "").distinct(), threshold)


# ----------------------------------------------------------------- the jobs


def catalog_candidates(catalog_names: DataFrame, key=sorted_title) -> DataFrame:
    """Catalog (rawg_id, name) rows as candidates with their comparison strings."""
    return catalog_names.select(
        key(F.col("name")).alias("cand"),
        F.col("rawg_id").alias("cand_id"),
        F.col("name").alias("cand_name"),
    )


def fuzzy_best_match(
    names: DataFrame,
    catalog_names: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    key=sorted_title,
) -> DataFrame:
    """Top-1 catalog title for every distinct name, matched when score >= threshold.

    ``names``: column ``name``; ``catalog_names``: (rawg_id, name). The best
    title is reported even when it misses the threshold.
    """
    probes = names.select("name").where(F.col("name").isNotNull()).distinct()
    keyed = probes.select("name", key(F.col("name")).alias("probe"))
    best = best_matches(keyed, catalog_candidates(catalog_names, key))
    return keyed.join(best, "probe", "left").select(
        F.col("name").alias("category_name"),
        "best_id",
        "best_name",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        (F.coalesce("score", F.lit(0.0)) >= threshold).alias("matched"),
    )


def approx_title_candidates(names: DataFrame, catalog_names: DataFrame, threshold: float = MATCH_THRESHOLD,
                            key=sorted_title) -> DataFrame:
    """Category names with a catalog title from ``threshold`` up; names without one are left out, which saves their search."""
    probes = names.select("name").where(F.col("name").isNotNull()).distinct()
    keyed = probes.select("name", key(F.col("name")).alias("probe"))
    best = candidate_matches(keyed.select("probe"), catalog_candidates(catalog_names, key), threshold)
    return keyed.join(best, "probe").select(
        F.col("name").alias("category_name"), "best_id", "best_name", "score"
    )


def category_names(audience: DataFrame) -> DataFrame:
    """Distinct (twitch_game_id, name) over all audience rows."""
    return audience.select(
        F.col("twitch_game_id"), F.col("name").alias("twitch_name")
    ).distinct()


def match_titles(
    audience: DataFrame,
    catalog_names: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    key=sorted_title,
) -> DataFrame:
    """One row per distinct category (id, name): its best catalog game and score.

    rawg_id and rawg_name are set only when the score reaches the threshold;
    match_score is the best score either way (0 with no candidates).
    """
    cats = category_names(audience)
    keyed = cats.withColumn("probe", key(F.coalesce(F.col("twitch_name"), F.lit(""))))
    best = best_matches(keyed.select("probe"), catalog_candidates(catalog_names, key))
    joined = keyed.join(best, "probe", "left")
    score = F.coalesce(F.col("score"), F.lit(0.0))
    matched = score >= threshold
    return joined.select(
        "twitch_game_id",
        "twitch_name",
        F.when(matched, F.col("best_id")).alias("rawg_id"),
        F.when(matched, F.col("best_name")).alias("rawg_name"),
        score.alias("match_score"),
        matched.alias("matched"),
    )


def lower_only(col: Column) -> Column:
    """The documented simpler comparison form: the name lowercased, nothing else."""
    return F.lower(F.coalesce(col, F.lit("")))


def plain_ratio_match(audience: DataFrame, catalog_names: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """match_titles with names only lowercased: no cleaning, numerals, stop words or sorting."""
    return match_titles(audience, catalog_names, threshold, key=lower_only)


def link_by_game(matches: DataFrame) -> DataFrame:
    """Per matched rawg_id, the linked category: best score, then the smallest id as text."""
    return (
        matches.where(F.col("matched"))
        .groupBy("rawg_id")
        .agg(
            F.min_by(
                F.col("twitch_game_id"),
                F.struct((-F.col("match_score")).alias("s"), F.col("twitch_game_id").alias("t")),
            ).alias("twitch_id"),
        )
        .select("rawg_id", "twitch_id")
    )


def match_rate(matches: DataFrame) -> DataFrame:
    """Total, matched, unmatched and the percentage matched (0 when empty)."""
    return matches.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("matched")).alias("matched"),
        F.count_if(~F.col("matched")).alias("unmatched"),
    ).select(
        "total",
        "matched",
        "unmatched",
        F.coalesce(F.try_divide(F.col("matched") * 100.0, F.col("total")), F.lit(0.0)).alias(
            "match_pct"
        ),
    )


def match_report(matches: DataFrame, k: int = 10) -> DataFrame:
    """The k best matches and the first k misses, each numbered 1..k."""
    best = (
        matches.where(F.col("matched"))
        .orderBy(F.desc("match_score"), "twitch_game_id", "twitch_name")
        .limit(k)
        .withColumn("section", F.lit("best"))
    )
    miss = (
        matches.where(~F.col("matched"))
        .orderBy("twitch_game_id", "twitch_name")
        .limit(k)
        .withColumn("section", F.lit("miss"))
    )
    both = best.unionByName(miss)
    w = Window.partitionBy("section").orderBy(
        F.when(F.col("section") == "best", -F.col("match_score")).otherwise(F.lit(0.0)),
        "twitch_game_id",
        "twitch_name",
    )
    # At most 2k rows reach this window.
    return both.select(
        "section",
        F.row_number().over(w).cast("int").alias("position"),
        "twitch_game_id",
        "twitch_name",
        "rawg_name",
        "match_score",
    )


def title_clusters(catalog: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Connected components of catalog games whose comparison strings score >= threshold.

    Games with the same comparison string are one cluster; strings joined by a
    passing pair are merged transitively. cluster_id is the smallest rawg_id
    of the component. See ``connected_components`` for the iteration.
    """
    from gamepulse.operators.graph import connected_components

    nodes = catalog.select("rawg_id", sorted_title(F.col("name")).alias("s")).where(
        F.col("s") != ""
    )
    edges = similar_pairs(nodes.select("s"), threshold)
    labels = nodes.groupBy("s").agg(F.min("rawg_id").alias("label"))
    comp = connected_components(labels, edges.select("a", "b"))
    assigned = nodes.join(comp, "s").select("rawg_id", F.col("label").alias("cluster_id"))
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("rawg_id", "cluster_id", "cluster_size")
