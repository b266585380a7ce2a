"""Version resolution for landed records.

Drops are re-landed: a file path can land again with corrected content, and
a session can land again in a later file.  These operators pick the current
version without collecting anything: they are aggregations and window
limits that Spark runs partially on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlake.sources.parquet import stored


def latest_file_versions(df: DataFrame, file_col: str = "_file",
                         landed_col: str = "_landed_at") -> DataFrame:
    """Keep, for each landing file, only the rows of its latest landed version.

    The latest landing time per file is a partial/final aggregation (one row
    per file), joined back with a left-semi join; rows repeated inside the
    kept version stay.  This file index is stored, so that Spark knows its
    size when it plans the join: rows are not shuffled if the index is small
    enough to broadcast, and adaptive skew handling can split a hot file
    otherwise.  Applying it twice gives the same rows as once.
    """
    latest = stored(df.groupBy(file_col).agg(F.max(landed_col).alias(landed_col)), "file-versions")
    return df.join(latest, [file_col, landed_col], "left_semi").select(*df.columns)


def latest_by_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """One row per key: the first row by ``order`` (a list of sort columns).

    ``row_number() == 1`` is planned with a partial window-group limit before
    the shuffle, so a key with many copies is reduced on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1).drop("_rank"))


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """One row per SessionID: the row with the latest ``_landed_at``, ties to the greater ``_file``.

    Rows equal in SessionID, ``_file`` and ``_landed_at`` are identical
    copies, so the survivor is fully determined.
    """
    return latest_by_key(sessions, "SessionID",
                         [F.col("_landed_at").desc(), F.col("_file").desc()])


GAME_ATTRIBUTES = ["Publisher", "Rating", "Genre", "Game_Length", "ReleaseDate"]


def latest_games(games: DataFrame) -> DataFrame:
    """One row per non-NULL GameID: its record with the latest ``_landed_at``.

    Ties go to the greater ``_file`` and then to the greatest attribute
    values, so the choice is repeatable.
    """
    order = [F.col("_landed_at").desc(), F.col("_file").desc()] + [
        F.col(c).desc_nulls_last() for c in GAME_ATTRIBUTES]
    return latest_by_key(games.filter(F.col("GameID").isNotNull()), "GameID", order)


def attach_latest_game(sessions: DataFrame, games: DataFrame,
                       columns: list[str] | None = None, how: str = "left") -> DataFrame:
    """Join sessions to the latest record of their game (exact GameID text).

    ``how='left'`` keeps sessions without a game (attributes NULL);
    ``how='inner'`` drops them.  No broadcast is forced: the games side grows
    with the data, so Spark decides from its measured size.
    """
    cols = columns or GAME_ATTRIBUTES
    g = latest_games(games).select("GameID", *cols)
    return sessions.join(g, "GameID", how)


#: Check SQL (DuckDB): rows of the latest version of each session file.
LATEST_FILE_VERSIONS_SQL = ("SELECT p.* FROM players_activity p JOIN (SELECT _file, "
                            "max(_landed_at) AS m FROM players_activity GROUP BY _file) v "
                            "ON p._file = v._file AND p._landed_at = v.m")
