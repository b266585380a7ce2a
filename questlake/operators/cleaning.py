"""Silver cleaning: dedup games, spell out ratings, band levels, parse times.

These are the transforms of the silver layer.  None shuffles except the
games dedup (a hash aggregation on GameID).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.functions import sql as _q

from questlake.functions import duration_minutes, level_band, parse_time, rating_label
from questlake.operators.versions import latest_by_key


def normalize_rating(games: DataFrame) -> DataFrame:
    """Replace Rating: E, T, M become Everyone, Teen, Mature; anything else NoRating.

    Matching is exact, so applying it twice turns every rating into NoRating;
    silver is therefore always rebuilt from bronze.
    """
    return games.withColumn("Rating", rating_label("Rating"))


def band_level(sessions: DataFrame) -> DataFrame:
    """Replace the numeric Level by its band (strict comparisons; 30, 60, NULL are Unknown)."""
    return sessions.withColumn("Level", level_band("Level"))


def parse_session_times(sessions: DataFrame) -> DataFrame:
    """Turn StartTime and EndTime text into UTC timestamps; bad text becomes NULL."""
    return sessions.withColumns({"StartTime": parse_time("StartTime"),
                                 "EndTime": parse_time("EndTime")})


def session_duration(sessions: DataFrame) -> DataFrame:
    """Append SessionDuration (minutes) from already parsed StartTime and EndTime."""
    return sessions.withColumn("SessionDuration", duration_minutes("StartTime", "EndTime"))


def dedup_games(games: DataFrame) -> DataFrame:
    """Keep one whole input row per GameID (NULL GameIDs form one group).

    The survivor is the latest landed record (ties: greater ``_file``, then
    the greatest attribute values), so the same input always gives the same
    choice.  Planned as a window-group limit with a partial pass before the
    shuffle.
    """
    first = [c for c in ("_landed_at", "_file") if c in games.columns]
    rest = [c for c in games.columns if c not in first and c != "GameID"]
    order = [F.col(c).desc_nulls_last() for c in first + rest]
    return latest_by_key(games, "GameID", order).select(*games.columns)


def clean_games(games: DataFrame) -> DataFrame:
    """Silver games: one record per GameID with its rating spelled out."""
    return normalize_rating(dedup_games(games))


def clean_activities(sessions: DataFrame) -> DataFrame:
    """Silver sessions: level bands, parsed times and SessionDuration in minutes.

    A pure projection: one output row per input row, no shuffle.
    """
    start, end = parse_time("StartTime"), parse_time("EndTime")
    return sessions.withColumns({
        "Level": level_band("Level"),
        "StartTime": start,
        "EndTime": end,
    }).withColumn("SessionDuration", duration_minutes("StartTime", "EndTime"))


def parsed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with parsed ``start``/``end`` timestamps and ``minutes`` added.

    The raw text columns are kept, so reports can still return them.
    """
    return (sessions
            .withColumn("start", parse_time("StartTime"))
            .withColumn("end", parse_time("EndTime"))
            .withColumn("minutes", duration_minutes("start", "end")))


# Check SQL (DuckDB) for the cleaning transforms, used by the tests.

NORMALIZE_RATING_SQL = f"SELECT * REPLACE ({_q.rating('Rating')} AS Rating) FROM games_info"

BAND_LEVEL_SQL = f"SELECT * REPLACE ({_q.band('Level')} AS Level) FROM players_activity"

PARSE_SESSION_TIMES_SQL = (f"SELECT * REPLACE ({_q.parse_time('StartTime')} AS StartTime, "
                           f"{_q.parse_time('EndTime')} AS EndTime) FROM players_activity")

SESSION_DURATION_SQL = (f"SELECT SessionID, start AS StartTime, \"end\" AS EndTime, "
                        f"minutes AS SessionDuration FROM {_q.parsed('players_activity')}")

DEDUP_GAMES_SQL = f"SELECT * FROM {_q.dedup_games('games_info')}"

CLEAN_GAMES_SQL = (f"SELECT * REPLACE ({_q.rating('Rating')} AS Rating) "
                   f"FROM {_q.dedup_games('games_info')}")

CLEAN_ACTIVITIES_SQL = f"SELECT * FROM {_q.silver_sessions('players_activity')}"
