"""Literal cases for the column functions: titles, numbers, labels, traction."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from gamepulse.functions import numbers, text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "name,expected",
    [
        ("The Witcher 3: Wild Hunt - Game of the Year Edition", "witcher 3 wild hunt year"),
        ("ELDEN RING", "elden ring"),
        ("Grand Theft Auto V", "grand theft auto 5"),
        ("Counter-Strike 2", "counter strike 2"),
        ("League of Legends", "league legends"),
        ("Baldur's Gate III", "baldur s gate 3"),
        ("Ratchet & Clank", "ratchet clank"),
        ("Mega Man X", "mega man 10"),
        ("Final Fantasy XIV", "final fantasy xiv"),
        ("Pokémon HD", "pokémon"),
        ("Game", "game"),
        ("The Game", ""),
        ("  padded\tName\n", "padded name"),
        (None, ""),
    ],
)
def test_normalize_title(spark, name, expected):
    assert one(spark, text.normalize_title, name) == expected


def test_normalize_is_idempotent(spark):
    names = ["Mega Man X", "The Witcher 3: Wild Hunt", "迷宮剣 ", " VENORZAN THE DRUAØH "]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    once = df.select(text.normalize_title(F.col("v")).alias("a"))
    twice = once.select("a", text.normalize_title(F.col("a")).alias("b"))
    assert all(r["a"] == r["b"] for r in twice.collect())


@pytest.mark.parametrize(
    "raw,expected",
    [("12.9", 12), ("-3.7", -3), ("1e3", 1000), ("", 0), ("nan", 0), ("1,2", 0), (" 7 ", 7),
     ("n/a", 0), ("12.0", 12), (None, 0), ("5d", 0), ("0x10", 0)],
)
def test_lenient_int(spark, raw, expected):
    assert one(spark, numbers.lenient_int, raw) == expected


@pytest.mark.parametrize("raw,expected", [("inf", True), ("-Infinity", True), (" INF ", True), ("nan", False), ("1e999", False)])
def test_infinite_text(spark, raw, expected):
    assert one(spark, numbers.is_infinite_text, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1650000000.5", datetime.datetime(2022, 4, 15, 5, 20, 0, 500000)),
        ("0", datetime.datetime(1970, 1, 1)),
        ("-1.25", datetime.datetime(1969, 12, 31, 23, 59, 58, 750000)),
        ("x", None),
        ("", None),
    ],
)
def test_epoch_to_timestamp(spark, raw, expected):
    assert one(spark, numbers.epoch_to_timestamp, raw) == expected


@pytest.mark.parametrize("score,label", [(0.05, "positive"), (0.0499, "neutral"), (-0.05, "negative"), (0.0, "neutral")])
def test_score_to_label(spark, score, label):
    assert one(spark, text.score_to_label, score, "double") == label


@pytest.mark.parametrize(
    "score,band",
    [(0.5, "Strongly positive"), (0.2, "Slightly positive"), (0.0, "Neutral"), (-0.05, "Slightly negative"), (-0.7, "Strongly negative")],
)
def test_score_to_band(spark, score, band):
    assert one(spark, text.score_to_band, score, "double") == band


def test_preview_text(spark):
    assert one(spark, text.preview_text, "a" * 100) == "a" * 100
    assert one(spark, text.preview_text, "é" * 101) == "é" * 100 + "..."


def test_fill_image_url(spark):
    assert one(spark, text.fill_image_url, "x-{width}x{height}.jpg") == "x-285x380.jpg"
    assert one(spark, text.fill_image_url, None) == ""


@pytest.mark.parametrize(
    "name,flag",
    [("Just Chatting", True), (" CHESS ", True), ("Chess Arena", False), ("Minecraft", False), ("virtual casino ", True)],
)
def test_non_game_categories(spark, name, flag):
    assert one(spark, text.is_non_game, name) == flag


@pytest.mark.parametrize(
    "mean_sum,n,rating,metacritic,expected",
    [
        (0, 0, "4.75", 94, "63.00"),
        (44956, 1, "4.47", 92, "61.97"),
        (0, 0, "4.64", 92, "61.60"),
        (49462, 1, "3.93", 86, "56.52"),
        (39854, 1, "3.58", None, "25.20"),
    ],
)
def test_traction_published_cases(spark, mean_sum, n, rating, metacritic, expected):
    df = spark.createDataFrame(
        [(mean_sum, n, rating, metacritic)], "s long, n long, r string, m int"
    ).select(
        numbers.decimal_from_units(
            numbers.traction_hundredths(F.col("s"), F.col("n"), F.col("r").cast("decimal(3,2)"), F.col("m")),
            2,
            "decimal(5,2)",
        ).alias("t")
    )
    assert str(df.first()["t"]) == expected


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (-7, 3), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(numbers.exact_half_up(F.col("a"), F.col("b"))).collect()]
    assert got == [3, -3, 2, -2, 0]
