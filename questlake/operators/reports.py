"""Gold reports: overall session means, per-genre and per-level-band metrics.

Each report is a single aggregation over silver tables.  Spark plans a
partial aggregate per input split and a final aggregate after a shuffle of
at most a handful of groups, so the shuffle carries one row per group per
split regardless of data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.functions import sql as _q

SESSION_METRIC_COLUMNS = [
    ("Avg_SessionDuration_minutes", "SessionDuration"),
    ("Avg_ExperiencePoints", "ExperiencePoints"),
    ("Avg_AchievementsUnlocked", "AchievementsUnlocked"),
    ("Avg_CurrencyEarned", "CurrencyEarned"),
    ("Avg_CurrencySpent", "CurrencySpent"),
    ("Avg_QuestsCompleted", "QuestsCompleted"),
]


def rounded_mean(column: str) -> F.Column:
    """Mean of non-NULL values rounded half away from zero, as double."""
    return F.round(F.avg(column)).cast("double")


def join_activity_games(silver_sessions: DataFrame, silver_games: DataFrame) -> DataFrame:
    """Inner join of sessions to their silver game on exact GameID text.

    Sessions with NULL or unknown GameID drop out; the output has a single
    GameID column.  Spark chooses broadcast or sort-merge from the measured
    size of the games side, and adaptive execution splits a hot game.
    """
    game_cols = [c for c in ("Publisher", "Rating", "Genre", "Game_Length", "ReleaseDate")
                 if c in silver_games.columns]
    return silver_sessions.join(silver_games.select("GameID", *game_cols), "GameID", "inner") \
        .select(*silver_sessions.columns, *game_cols)


def session_metrics(silver_sessions: DataFrame) -> DataFrame:
    """One row of rounded means over all sessions (one row of NULLs on empty input)."""
    return silver_sessions.agg(*[rounded_mean(src).alias(name)
                                 for name, src in SESSION_METRIC_COLUMNS])


def game_genre_metrics(silver_sessions: DataFrame, silver_games: DataFrame) -> DataFrame:
    """Per Genre of joined sessions: rounded mean duration, total quests, mean game length.

    ``Avg_Game_Length_minutes`` is averaged after the join, so games are
    weighted by their sessions, and it stays in hours as the source names it.
    """
    joined = silver_sessions.select("GameID", "SessionDuration", "QuestsCompleted").join(
        silver_games.select("GameID", "Genre", "Game_Length"), "GameID", "inner")
    return joined.groupBy("Genre").agg(
        rounded_mean("SessionDuration").alias("Avg_SessionDuration_minutes"),
        F.sum("QuestsCompleted").cast("bigint").alias("Total_QuestsCompleted"),
        rounded_mean("Game_Length").alias("Avg_Game_Length_minutes"),
    )


def player_level_metrics(silver_sessions: DataFrame) -> DataFrame:
    """Per level band: rounded mean enemies defeated and quests completed."""
    return silver_sessions.groupBy("Level").agg(
        rounded_mean("EnemiesDefeated").alias("Avg_EnemiesDefeated"),
        rounded_mean("QuestsCompleted").alias("Avg_QuestsCompleted"),
    )


def order_by_duration(report: DataFrame) -> DataFrame:
    """Order a report by mean session duration, longest first, NULLs last."""
    return report.orderBy(F.col("Avg_SessionDuration_minutes").desc_nulls_last())


def genre_level_metrics(silver_sessions: DataFrame, silver_games: DataFrame) -> DataFrame:
    """Per Genre and level band of joined sessions: session count and rounded means."""
    joined = silver_sessions.select("GameID", "Level", "SessionDuration", "EnemiesDefeated",
                                    "QuestsCompleted").join(
        silver_games.select("GameID", "Genre"), "GameID", "inner")
    return joined.groupBy("Genre", "Level").agg(
        F.count(F.lit(1)).alias("sessions"),
        rounded_mean("SessionDuration").alias("Avg_SessionDuration_minutes"),
        rounded_mean("EnemiesDefeated").alias("Avg_EnemiesDefeated"),
        rounded_mean("QuestsCompleted").alias("Avg_QuestsCompleted"),
    )


# Check SQL (DuckDB, over views named like the landed tables) stating
# what each report returns; the tests compare the Spark jobs with it.

_SILVER = _q.silver_sessions(_q.current("players_activity"))
_GAMES = f"(SELECT * REPLACE ({_q.rating('Rating')} AS Rating) FROM {_q.dedup_games(_q.current('games_info'))})"

SESSION_METRICS_SQL = f"""
SELECT round(avg(SessionDuration))::DOUBLE AS Avg_SessionDuration_minutes,
       round(avg(ExperiencePoints))::DOUBLE AS Avg_ExperiencePoints,
       round(avg(AchievementsUnlocked))::DOUBLE AS Avg_AchievementsUnlocked,
       round(avg(CurrencyEarned))::DOUBLE AS Avg_CurrencyEarned,
       round(avg(CurrencySpent))::DOUBLE AS Avg_CurrencySpent,
       round(avg(QuestsCompleted))::DOUBLE AS Avg_QuestsCompleted
FROM {_SILVER} s
"""

GAME_GENRE_METRICS_SQL = f"""
SELECT g.Genre, round(avg(s.SessionDuration))::DOUBLE AS Avg_SessionDuration_minutes,
       sum(s.QuestsCompleted)::BIGINT AS Total_QuestsCompleted,
       round(avg(g.Game_Length))::DOUBLE AS Avg_Game_Length_minutes
FROM {_SILVER} s JOIN {_GAMES} g ON s.GameID = g.GameID
GROUP BY g.Genre
"""

PLAYER_LEVEL_METRICS_SQL = f"""
SELECT Level, round(avg(EnemiesDefeated))::DOUBLE AS Avg_EnemiesDefeated,
       round(avg(QuestsCompleted))::DOUBLE AS Avg_QuestsCompleted
FROM {_SILVER} s GROUP BY Level
"""

GENRE_LEVEL_METRICS_SQL = f"""
SELECT g.Genre, s.Level, count(*)::BIGINT AS sessions,
       round(avg(s.SessionDuration))::DOUBLE AS Avg_SessionDuration_minutes,
       round(avg(s.EnemiesDefeated))::DOUBLE AS Avg_EnemiesDefeated,
       round(avg(s.QuestsCompleted))::DOUBLE AS Avg_QuestsCompleted
FROM {_SILVER} s JOIN {_GAMES} g ON s.GameID = g.GameID
GROUP BY g.Genre, s.Level
"""

JOIN_ACTIVITY_GAMES_SQL = f"""
SELECT s.*, g.Publisher, g.Rating, g.Genre, g.Game_Length, g.ReleaseDate
FROM players_activity s
JOIN (SELECT * REPLACE ({_q.rating('Rating')} AS Rating) FROM {_q.dedup_games('games_info')}) g
  ON s.GameID = g.GameID
"""
