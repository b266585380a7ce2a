"""Per-player session sequences: gaps, level transitions, level regressions and orders of games.

A player's sessions are ordered by parsed start, then SessionID; sessions
whose start does not parse are left out.  The following session is found
with :func:`questlake.operators.segmented.with_next`, which splits players
with very many sessions into hourly buckets.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlake.functions import level_band, minutes_between
from questlake.operators.segmented import with_next
from questlake.sources.parquet import stored

BUCKET = "1 hour"


def next_sessions(sessions: DataFrame, carry: list[str], bucket: str = BUCKET) -> DataFrame:
    """Sessions with a parsed start, each with ``next_*`` columns of the player's next session."""
    s = sessions.filter(F.col("start").isNotNull())
    return with_next(s, "PlayerID", ["start", "SessionID"], carry,
                     F.window("start", bucket).start)


def session_gaps(sessions: DataFrame) -> DataFrame:
    """Minutes from each session's end to the start of the player's next session."""
    x = next_sessions(sessions.select("PlayerID", "SessionID", "start", "end"), ["start"])
    return x.filter(F.col("next_SessionID").isNotNull()).select(
        "PlayerID", "SessionID", "next_SessionID",
        minutes_between(F.col("end"), F.col("next_start")).alias("gap_minutes"))


def level_transitions(sessions: DataFrame) -> DataFrame:
    """Counts of moves between level bands from one session to the next, with the share per band."""
    x = next_sessions(sessions.select("PlayerID", "SessionID", "start", "Level"), ["Level"])
    moves = x.filter(F.col("next_SessionID").isNotNull()).groupBy(
        level_band("Level").alias("from_band"), level_band("next_Level").alias("to_band")
    ).agg(F.count(F.lit(1)).alias("transitions"))
    # At most 16 rows: the share is a window over a tiny table.
    w = Window.partitionBy("from_band")
    return moves.withColumn("share", F.col("transitions") / F.sum("transitions").over(w))


def level_regressions(sessions: DataFrame) -> DataFrame:
    """Consecutive sessions of a player where the recorded level went down."""
    x = next_sessions(sessions.select("PlayerID", "SessionID", "start", "Level"), ["Level"])
    return x.filter(F.col("Level").isNotNull() & F.col("next_Level").isNotNull()
                    & (F.col("next_Level") < F.col("Level"))).select(
        "PlayerID", F.col("next_SessionID").alias("SessionID"),
        F.col("SessionID").alias("previous_SessionID"),
        F.col("Level").alias("previous_level"), F.col("next_Level").alias("level"))


def frequent_game_sequences(sessions: DataFrame, least: int = 5) -> DataFrame:
    """(games, players, share_continuing): the orders in which at least ``least`` players took up games.

    A player takes up a game with their first session in it, equal starts in the order of
    GameID, and follows a sequence if they took up its games in this order, whatever lies
    between.  ``share_continuing`` is the share of those who follow the sequence without its
    last game.  Sessions without player, game or parsed start are left out.

    Sequences grow by one game at a time.  A player follows a longer one if they follow both
    the sequence without its first and the one without its last game, so the two are joined on
    the player and the games they share, and only frequent ones are kept to grow further.
    """
    taken_up = stored(sessions.where("PlayerID IS NOT NULL AND GameID IS NOT NULL AND start IS NOT NULL")
                      .groupBy("PlayerID", "GameID").agg(F.min("start").alias("start"))
                      .select("PlayerID", F.array("GameID").alias("games"), F.struct("start", "GameID").alias("at")), "games-taken-up")
    counts = []

    def frequent(followed: DataFrame) -> DataFrame:
        """The rows, one for each player who follows a sequence, of frequent sequences."""
        # Stored, so that the join can split a sequence that very many players follow.
        counts.append(stored(followed.groupBy("games").agg(F.count("*").alias("players")).where(F.col("players") >= least), "game-sequences"))
        return stored(followed.join(counts[-1], "games", "left_semi"), "followed-sequences")

    single = frequent(taken_up)
    later = single.select("PlayerID", F.col("games").alias("next"), F.col("at").alias("next_at"))
    longer = frequent(single.join(later, "PlayerID").where("at < next_at").select("PlayerID", F.concat("games", "next").alias("games")))
    while not counts[-1].isEmpty():
        shared = len(counts) - 1
        ends = longer.select("PlayerID", F.slice("games", 1, shared).alias("shared"), F.slice("games", -1, 1).alias("next"))
        longer = frequent(longer.withColumn("shared", F.slice("games", 2, shared)).join(ends, ["PlayerID", "shared"])
                          .select("PlayerID", F.concat("games", "next").alias("games")))
    players = functools.reduce(DataFrame.union, counts)
    before = players.select(F.col("games").alias("begun"), F.col("players").alias("beginners"))
    return (players.where(F.size("games") > 1).withColumn("begun", F.slice("games", 1, F.size("games") - 1)).join(before, "begun")
            .select("games", "players", (F.col("players") / F.col("beginners")).alias("share_continuing")))
