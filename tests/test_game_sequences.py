"""Frequent orders of games against counting every subsequence of every player."""

import collections
import datetime as dt
import itertools
import random

from questlake import jobs
from questlake.operators.sequences import frequent_game_sequences
from tests.conftest import tables_dir

SCHEMA = "PlayerID string, GameID string, start timestamp"


def plain(rows, least):
    first = {}
    for player, game, start in rows:
        if None not in (player, game, start):
            first[player, game] = min(start, first.get((player, game), start))
    histories = collections.defaultdict(list)
    for (player, game), start in first.items():
        histories[player].append((start, game))
    followers = collections.Counter(
        tuple(g for _, g in part) for own in histories.values()
        for size in range(1, len(own) + 1) for part in itertools.combinations(sorted(own), size))
    return {s: (n, n / followers[s[:-1]]) for s, n in followers.items() if len(s) > 1 and n >= least}


def test_equals_counting_all_subsequences(spark):
    # Sessions made up for the test: few games, repeated and equal starts, missing values.
    rng = random.Random(4)
    day = dt.datetime(2024, 1, 1)
    rows = [(rng.choice([None, *(f"p{i}" for i in range(40))]), rng.choice([None, "a", "b", "c", "d", "É", "A", "", "f"]),
             rng.choice([None, *(day + dt.timedelta(hours=h) for h in range(6))])) for _ in range(400)]
    usual = [(f"q{i}", game, day + dt.timedelta(days=n)) for i in range(6) for n, game in enumerate("fdbac")]
    for least in (1, 5):
        found = frequent_game_sequences(spark.createDataFrame(rows + usual, SCHEMA), least).collect()
        want = plain(rows + usual, least)
        assert len(found) == len(want) and max(map(len, want)) >= 5
        assert {tuple(r.games): (r.players, r.share_continuing) for r in found} == want


def test_no_sessions(spark):
    assert frequent_game_sequences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shorter_sequences_are_followed_by_as_many(spark):
    found = {tuple(r.games): r.players for r in jobs.frequent_game_sequences(spark, tables_dir()).collect()}
    assert found
    for games, players in found.items():
        for i in range(len(games) if len(games) > 2 else 0):
            assert found[games[:i] + games[i + 1:]] >= players
