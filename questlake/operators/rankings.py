"""Leaderboards and top-k reports.

Per-group top-k uses ``row_number``/``dense_rank`` with a filter, which
Spark plans as a window-group limit with a partial pass before the shuffle:
each map task forwards at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_players_by_xp(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Per game: the ``k`` players with the most experience (ties by PlayerID)."""
    totals = sessions.filter(F.col("GameID").isNotNull()).groupBy("GameID", "PlayerID").agg(
        F.sum("ExperiencePoints").alias("total_xp")).filter(F.col("total_xp").isNotNull())
    w = Window.partitionBy("GameID").orderBy(F.col("total_xp").desc(), F.col("PlayerID").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k) \
        .select("GameID", "rank", "PlayerID", "total_xp")


def _total_minutes() -> Column:
    """Sum of ``minutes`` in whole seconds, so that it doesn't depend on the order of rows and ties are exact."""
    return F.sum(F.round(F.col("minutes") * 60).cast("long")) / 60.0


def top_games_by_playtime(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` games with the most total minutes (ties by GameID)."""
    totals = sessions.filter(F.col("GameID").isNotNull() & F.col("minutes").isNotNull()).groupBy(
        "GameID").agg(_total_minutes().alias("total_minutes"), F.count(F.lit(1)).alias("sessions"))
    # Global top-k: the partial window-group limit keeps k rows per map task.
    w = Window.orderBy(F.col("total_minutes").desc(), F.col("GameID").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k) \
        .select("rank", "GameID", "total_minutes", "sessions")


def achievement_leaderboard(sessions: DataFrame, places: int = 3) -> DataFrame:
    """Per game: every player holding one of the top ``places`` achievement totals (dense ranks)."""
    totals = sessions.filter(F.col("GameID").isNotNull()).groupBy("GameID", "PlayerID").agg(
        F.coalesce(F.sum("AchievementsUnlocked"), F.lit(0)).cast("bigint").alias("achievements"))
    w = Window.partitionBy("GameID").orderBy(F.col("achievements").desc())
    return totals.withColumn("place", F.dense_rank().over(w).cast("int")).filter(
        F.col("place") <= places)


def publisher_weekly_rank(sessions_with_game: DataFrame) -> DataFrame:
    """Per week (starting Monday): publishers ranked by minutes played in their games."""
    s = sessions_with_game.filter(F.col("start").isNotNull() & F.col("minutes").isNotNull())
    weekly = s.groupBy(F.to_date(F.date_trunc("week", "start")).alias("week_start"),
                       F.trim("Publisher").alias("Publisher")).agg(
        _total_minutes().alias("total_minutes"))
    w = Window.partitionBy("week_start").orderBy(F.col("total_minutes").desc())
    return weekly.withColumn("place", F.dense_rank().over(w).cast("int"))


def whale_players(sessions: DataFrame, top_fraction: float = 0.01) -> DataFrame:
    """Players whose total currency spent is at least the k-th largest, k = ceil(N * fraction).

    The threshold is found without sorting all players in one task: players
    are counted per distinct total, a running count from the top is built in
    logarithmic value buckets, and the threshold is a one-row aggregate that
    is broadcast (its size is one row by construction).
    """
    from questlake.operators.segmented import running_total

    players = sessions.groupBy("PlayerID").agg(
        F.coalesce(F.sum("CurrencySpent"), F.lit(0.0)).alias("total_spent"),
        F.count(F.lit(1)).alias("sessions"))
    n = players.agg(F.count(F.lit(1)).alias("_n"))
    k = n.select(F.ceil(F.col("_n") * F.lit(top_fraction)).alias("_k"), F.lit(1).alias("_one"))
    counts = players.groupBy("total_spent").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_desc", -F.col("total_spent"))
    bucket = -F.floor(F.log2(F.abs(F.col("total_spent")) + 1.0) * 16) * F.signum(F.col("total_spent"))
    ranked = running_total(counts, [], "_desc", "_c", bucket, "_at_least")
    threshold = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(k), "_one").filter(
        F.col("_at_least") >= F.col("_k")).agg(F.max("total_spent").alias("_threshold")) \
        .withColumn("_one", F.lit(1))
    return players.withColumn("_one", F.lit(1)).join(F.broadcast(threshold), "_one").filter(
        F.col("total_spent") >= F.col("_threshold")).select("PlayerID", "total_spent", "sessions")


def approx_top_games(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Games holding at least ``min_share`` of all landed session rows, with their share.

    Counts per game are exact (a partial aggregation, one row per game per
    task), which satisfies any approximation bound; the total is a one-row
    aggregate broadcast to the per-game table.
    """
    s = sessions.filter(F.col("GameID").isNotNull())
    per_game = s.groupBy("GameID").agg(F.count(F.lit(1)).alias("_c")).withColumn("_one", F.lit(1))
    total = s.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    shared = per_game.join(F.broadcast(total), "_one").withColumn("share_est", F.col("_c") / F.col("_n"))
    return shared.filter(F.col("share_est") >= min_share).select("GameID", "share_est")
