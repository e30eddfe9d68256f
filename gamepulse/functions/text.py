"""Native column expressions for titles, labels and text.

Every function returns a ``Column`` built from Spark built-ins, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roman numerals that are rewritten as numbers when they form a whole token,
# in the order ii..x -> 2..10.
ROMAN_NUMERALS = {
    "ii": "2", "iii": "3", "iv": "4", "v": "5", "vi": "6",
    "vii": "7", "viii": "8", "ix": "9", "x": "10",
}

# Words dropped from a title of more than one token before titles are compared.
TITLE_STOP_WORDS = [
    "&", "a", "an", "and", "complete", "definitive", "deluxe", "edition", "for",
    "game", "goty", "hd", "in", "of", "on", "premium", "remake", "remastered",
    "standard", "the", "to", "ultimate",
]

# Stream categories that are not games, compared after trimming and lowercasing.
NON_GAME_CATEGORIES = [
    "animals, aquariums, and zoos", "art", "asmr", "beauty & body art", "casino",
    "chess", "fitness & health", "food & drink", "i'm only sleeping",
    "just chatting", "makers & crafting", "music", "poker", "politics",
    "pools, hot tubs, and beaches", "science & technology", "slots",
    "software and game development", "special events", "sports",
    "talk shows & podcasts", "travel & outdoors", "virtual casino",
]

# Word characters of a title: letters, digits (any script) and underscore.
_WORD = r"[\p{L}\p{N}_]+"
# White space as Python's str.split understands it (Unicode spaces included).
_SPACE = r"[\s\p{IsWhite_Space}\x1c-\x1f]"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col, rf"^{_SPACE}+|{_SPACE}+$", "")


def split_space(col: Column) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.filter(F.split(col, rf"{_SPACE}+"), lambda t: t != F.lit(""))


def title_tokens(col: Column) -> Column:
    """Lowercased word tokens of a title with Roman numerals mapped and stop words dropped."""
    numerals = F.create_map(*[F.lit(x) for kv in ROMAN_NUMERALS.items() for x in kv])
    tokens = F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(_WORD), 0)
    mapped = F.transform(tokens, lambda t: F.coalesce(F.element_at(numerals, t), t))
    return F.when(
        F.size(mapped) > 1, F.filter(mapped, lambda t: ~t.isin(TITLE_STOP_WORDS))
    ).otherwise(mapped)


def normalize_title(col: Column) -> Column:
    """The comparison form of a title: tokens joined by single spaces."""
    return F.array_join(title_tokens(col), " ")


def sorted_title(col: Column) -> Column:
    """The comparison form with its tokens sorted by code point."""
    return F.array_join(F.array_sort(title_tokens(col)), " ")


def is_non_game(name: Column, denylist: list[str] | None = None) -> Column:
    """True when the trimmed, lowercased category name is on the denylist."""
    return F.lower(strip_space(name)).isin(denylist or NON_GAME_CATEGORIES)


def fill_image_url(url: Column, width: int = 285, height: int = 380) -> Column:
    """Fill the size placeholders of a box-art URL template; absent gives ''."""
    return F.replace(
        F.replace(F.coalesce(url, F.lit("")), F.lit("{width}"), F.lit(str(width))),
        F.lit("{height}"),
        F.lit(str(height)),
    )


def first_nonempty(*cols: Column) -> Column:
    """The first argument that is neither null nor ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


def label_to_score(label: Column) -> Column:
    """Human label to a score: positive 1, negative -1, anything else 0."""
    return (
        F.when(label == "positive", F.lit(1))
        .when(label == "negative", F.lit(-1))
        .otherwise(F.lit(0))
    )


def score_to_label(score: Column, cut: float = 0.05) -> Column:
    """Compound score to a label: >= cut positive, <= -cut negative, else neutral."""
    return (
        F.when(score >= cut, F.lit("positive"))
        .when(score <= -cut, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def score_to_band(score: Column) -> Column:
    """Five readable bands of a compound score; the first rule that holds wins."""
    return (
        F.when(score >= 0.5, F.lit("Strongly positive"))
        .when(score >= 0.05, F.lit("Slightly positive"))
        .when(score <= -0.5, F.lit("Strongly negative"))
        .when(score <= -0.05, F.lit("Slightly negative"))
        .otherwise(F.lit("Neutral"))
    )


def preview_text(text: Column, n: int = 100) -> Column:
    """Text of more than n characters cut to n followed by '...'."""
    return F.when(
        F.char_length(text) > n, F.concat(F.substring(text, 1, n), F.lit("..."))
    ).otherwise(text)


def contains_any_ci(text: Column, needles: list[str]) -> Column:
    """True when the lowercased text contains any of the lowercased needles."""
    low = F.lower(F.coalesce(text, F.lit("")))
    out = F.lit(False)
    for needle in needles:
        out = out | F.contains(low, F.lit(needle.lower()))
    return out
