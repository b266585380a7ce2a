"""Player engagement reports over deduplicated sessions.

Input to every function here is one row per SessionID (see
:func:`questlake.operators.versions.latest_sessions`) with parsed ``start``,
``end`` and ``minutes`` (see :func:`questlake.operators.cleaning.parsed_sessions`).
Days are UTC days of the parsed start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlake.operators.versions import latest_by_key


def _with_day(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("start").isNotNull()).withColumn("activity_date", F.to_date("start"))


def player_game_summary(sessions: DataFrame) -> DataFrame:
    """Per player and game: sessions, total minutes and experience, first and last start."""
    return sessions.groupBy("PlayerID", "GameID").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("minutes").alias("total_minutes"),
        F.sum("ExperiencePoints").alias("total_xp"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
    )


def daily_active_players(sessions: DataFrame) -> DataFrame:
    """Per day: distinct players with a session starting that day, and sessions."""
    return _with_day(sessions).groupBy("activity_date").agg(
        F.countDistinct("PlayerID").alias("active_players"),
        F.count(F.lit(1)).alias("sessions"),
    )


def approx_daily_active_players(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct players (relative std. error ``rsd``).

    Sketches merge across partitions, so the estimate does not depend on
    partitioning and no per-day set of players is ever materialised.
    """
    return _with_day(sessions).groupBy("activity_date").agg(
        F.approx_count_distinct("PlayerID", rsd).cast("double").alias("active_players_est"))


def rolling_7day_active_players(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Per day with a session: distinct players on that day and in the ``days`` days ending it.

    A player's day counts in the ``days`` windows that it belongs to, but for those that hold
    an earlier day of the player as well.  So each window counts a player once, and no set of
    players is held in memory.
    """
    pairs = _with_day(sessions).select("PlayerID", "activity_date").distinct()
    before = F.lag("activity_date").over(Window.partitionBy("PlayerID").orderBy("activity_date"))
    fanned = pairs.withColumn("first", F.greatest("activity_date", F.date_add(before, days))).select(
        "*", F.explode(F.sequence("activity_date", F.date_add("activity_date", days - 1))).alias("window"))
    return (fanned.groupBy(F.col("window").alias("activity_date")).agg(
                F.count(F.when(F.col("window") == F.col("activity_date"), 1)).alias("active_players_1d"),
                F.count(F.when(F.col("window") >= F.col("first"), F.col("PlayerID"))).alias("active_players_7d"))
            .where("active_players_1d > 0"))


def game_daily_metrics(sessions: DataFrame) -> DataFrame:
    """Per game and day: sessions, distinct players, total and mean minutes, quests."""
    return _with_day(sessions).groupBy("GameID", "activity_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("PlayerID").alias("players"),
        F.sum("minutes").alias("total_minutes"),
        F.avg("minutes").alias("avg_minutes"),
        F.sum("QuestsCompleted").cast("bigint").alias("quests"),
    )


def _net_currency():
    return (F.coalesce(F.sum("CurrencyEarned"), F.lit(0.0))
            - F.coalesce(F.sum("CurrencySpent"), F.lit(0.0))).alias("net_currency")


def player_lifetime_stats(sessions: DataFrame) -> DataFrame:
    """Per player over all history: sessions, games, first/last start, minutes, xp, top level, net currency."""
    return sessions.groupBy("PlayerID").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("GameID").alias("games"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.sum("minutes").alias("total_minutes"),
        F.sum("ExperiencePoints").alias("total_xp"),
        F.max("Level").alias("max_level"),
        _net_currency(),
    )


def retention_cohorts(sessions: DataFrame, offsets: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Players by first-session day, and how many play again exactly 1, 7 and 14 days later."""
    pairs = _with_day(sessions).select("PlayerID", "activity_date").distinct()
    cohort = pairs.groupBy("PlayerID").agg(F.min("activity_date").alias("cohort_date"))
    lag = pairs.join(cohort, "PlayerID").withColumn(
        "_lag", F.datediff("activity_date", "cohort_date"))
    return lag.groupBy("cohort_date").agg(
        F.sum((F.col("_lag") == 0).cast("long")).alias("players"),
        *[F.sum((F.col("_lag") == k).cast("long")).alias(f"day{k}") for k in offsets])


def play_streaks(sessions: DataFrame) -> DataFrame:
    """Per player: longest run of consecutive days with a session, and its first and last day.

    Gaps and islands over distinct (player, day) pairs: a player's rows are
    bounded by the number of calendar days, whatever their session count.
    """
    pairs = _with_day(sessions).select("PlayerID", "activity_date").distinct()
    w = Window.partitionBy("PlayerID").orderBy("activity_date")
    islands = pairs.withColumn("_island", F.date_sub("activity_date", F.row_number().over(w)))
    runs = islands.groupBy("PlayerID", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("longest_streak"),
        F.min("activity_date").alias("streak_start"),
        F.max("activity_date").alias("streak_end"))
    best = latest_by_key(runs, "PlayerID", [F.col("longest_streak").desc(), F.col("streak_start").asc()])
    return best.select("PlayerID", "longest_streak", "streak_start", "streak_end")


def mean_minutes(column: str = "minutes") -> Column:
    """Mean of durations of whole seconds, given in minutes; it doesn't depend on the order of rows."""
    return F.sum(F.round(F.col(column) * 60).cast("bigint")) / F.lit(60.0) / F.count(column)


def weekday_hour_heatmap(sessions: DataFrame) -> DataFrame:
    """Sessions started and mean minutes per weekday (1 = Monday) and UTC hour."""
    s = sessions.filter(F.col("start").isNotNull())
    return s.groupBy((F.weekday("start") + 1).cast("int").alias("weekday"),
                     F.hour("start").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), mean_minutes().alias("avg_minutes"))
