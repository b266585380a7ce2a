"""Column expressions on small inputs built here, including odd values."""

import datetime as dt

import pytest

from questlake.functions import duration_minutes, level_band, parse_time, play_mode_key, rating_label

D = dt.datetime
TIMES = [
    ("2024-04-01T10:00:00", D(2024, 4, 1, 10)),
    ("2024-04-01 10:00:00.123456", D(2024, 4, 1, 10, 0, 0, 123456)),
    ("2024-04-01T10:00Z", D(2024, 4, 1, 10)),
    ("2024-04-01T10:00+02:00", D(2024, 4, 1, 8)),
    ("2024-04-01T10:00:00-05:30", D(2024, 4, 1, 15, 30)),
    (" 2024-04-01 ", D(2024, 4, 1)),
    ("1970-01-01T00:00:00", D(1970, 1, 1)),
    ("2024-04-31T10:00:00", None),
    ("2024-04-01T25:61:00", None),
    ("2024-4-1T10:00:00", None),
    ("2024-04-01T10:00:00.1234567", None),
    ("oops", None), ("", None), ("N/A", None), (None, None),
]


def test_parse_time(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIMES], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [want for _, want in TIMES]


def test_duration_floors_each_end(spark):
    df = spark.createDataFrame([("2024-04-01T10:00:00.9", "2024-04-01T10:31:00.1"),
                                ("2024-04-01T10:00:00", "2024-04-01T09:50:00"),
                                ("2024-04-01T10:00:00", None)], "a string, b string")
    got = [r[0] for r in df.select(duration_minutes(parse_time("a"), parse_time("b"))).collect()]
    assert got == [31.0, -10.0, None]


@pytest.mark.parametrize("level,band", [(29, "Beginner"), (0, "Beginner"), (-3, "Beginner"),
                                        (30, "Unknown"), (31, "Mid-Level"), (59, "Mid-Level"),
                                        (60, "Unknown"), (61, "Advanced"), (None, "Unknown")])
def test_level_band(spark, level, band):
    assert spark.createDataFrame([(level,)], "l bigint").select(level_band("l")).first()[0] == band


def test_rating_label_is_exact(spark):
    df = spark.createDataFrame([(r,) for r in ["E", "T", "M", "e", " T", "RP", None]], "r string")
    assert [x[0] for x in df.select(rating_label("r")).collect()] == [
        "Everyone", "Teen", "Mature", "NoRating", "NoRating", "NoRating", "NoRating"]


def test_play_mode_key_merges_spellings(spark):
    modes = ["Solo", "Co-op", "Coop", "PvP", "PVP", "Ｓｏｌｏ", " solo ", None]
    df = spark.createDataFrame([(m,) for m in modes], "m string")
    assert [x[0] for x in df.select(play_mode_key("m")).collect()] == [
        "solo", "coop", "coop", "pvp", "pvp", "solo", "solo", None]
