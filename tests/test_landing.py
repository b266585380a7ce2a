"""Landed-file parsing, quarantine and drift on small bodies built here.

The bodies below are made up for the tests: truncated JSON, a scalar, an
empty array, blank text and records with extra, missing and mistyped fields.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 4, 20, 1, 0, 0)

GOOD = ('[\n  {"PlayerID": "p1", "GameID": "g1", "SessionID": "s1", "StartTime": "2024-04-20T00:00:00",'
        ' "Level": 42.5, "Deaths": "3", "ExperiencePoints": 100, "Platform": "PC",'
        ' "PlayMode": "\\u0053olo", "EndTime": null},\n'
        '  {"PlayerID": "p2", "SessionID": "s2", "Level": 7, "CurrencyEarned": 1e3}\n]')
FILES = [
    ("Players/2024-04-20/a.json", T0, GOOD),
    ("Players/2024-04-20/b.json", T0, '[{"PlayerID": "p3", "SessionID": "s3"'),
    ("Players/2024-04-20/c.json", T0, "[]"),
    ("Players/2024-04-20/d.json", T0, ""),
    ("Players/2024-04-20/e.json", T0, '{"PlayerID": "p4", "SessionID": "s4"}'),
    ("Players/2024-04-20/f.json", T0, "42"),
    ("Players/2024-04-20/g.json", T0, "   "),
    ("Games/2024-04-20/h.json", T0, '[{"GameID": "g1", "Game_Length": "long", "Extra": 1}]'),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "path string, landed_at timestamp, body string")


def test_glob_without_match_is_an_error(spark, sf001):
    from questlake import jobs
    with pytest.raises(FileNotFoundError):
        jobs.scan_landing_glob(spark, sf001, "Nothing/*/*.json")


def test_landing_round_trip(spark, sf001):
    from questlake import jobs
    from tests.conftest import normalized
    back = jobs.write_landing_json(spark, sf001)
    cur = jobs.current_sessions(spark, sf001)
    want = cur.select(F.col("_file").alias("path"), *[c for c in back.columns if c != "path"])
    assert normalized(back.collect()) == normalized(want.collect())
    assert back.select("path").distinct().count() == cur.select("_file").distinct().count()
