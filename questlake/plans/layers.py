"""The lakehouse refresh: landed files -> bronze -> silver -> gold.

Each layer job reads the previous layer's tables by name and fully replaces
its own tables through :class:`questlake.sources.tables.TableStore`, so a
failed write leaves the previous contents readable.  ``refresh_lakehouse``
runs the three layers in order and stops at the first failure, leaving later
layers untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.operators import cleaning, reports, versions
from questlake.schemas import GAME_FIELDS, SESSION_FIELDS
from questlake.sources import landing, record_files
from questlake.sources.tables import TableStore

GAMES, SESSIONS = "games_info", "players_activity"
GOLD_TABLES = ("session_metrics", "games_genre_metrics", "player_level_metrics")


def bronze_from_landing(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bronze games, bronze sessions) parsed from the latest version of every landed file."""
    latest = landing.latest_landings(files)
    games = landing.parse_records(latest.filter(F.col("path").startswith(landing.GAMES_PREFIX)),
                                  GAME_FIELDS, keep=())
    sessions = landing.parse_records(
        latest.filter(F.col("path").startswith(landing.PLAYERS_PREFIX)),
        landing.SESSION_RECORD_FIELDS, keep=())
    return games, sessions


def refresh_bronze(store: TableStore, files: DataFrame) -> DataFrame:
    """Bronze entry point: replace bronze games_info and players_activity from landed files."""
    games, sessions = bronze_from_landing(files)
    store.overwrite("bronze", GAMES, games)
    return store.overwrite("bronze", SESSIONS, sessions)


def load_landing_folder(store: TableStore, root: str) -> DataFrame:
    """Replace bronze games_info and players_activity by what a landing folder holds; returns games_info.

    Reads ``Games/*/*.json`` and ``Players/*/*.json`` below ``root``, files of any size.  If either
    pattern matches no file, that is an error, and both tables keep their contents.
    """
    games = record_files.parse_landing_folder(store.spark, root, f"{landing.GAMES_PREFIX}*/*.json", GAME_FIELDS).drop("path")
    sessions = record_files.parse_landing_folder(store.spark, root, f"{landing.PLAYERS_PREFIX}*/*.json", landing.SESSION_RECORD_FIELDS).drop("path")
    store.publish(store.write("bronze", GAMES, games), store.write("bronze", SESSIONS, sessions))
    return store.read("bronze", GAMES)


def refresh_bronze_with_new_fields(store: TableStore, files: DataFrame) -> DataFrame:
    """Replace bronze players_activity, keeping fields outside the documented ones in ``new_fields``."""
    latest = landing.latest_landings(files.filter(F.col("path").startswith(landing.PLAYERS_PREFIX)))
    return store.overwrite("bronze", SESSIONS, landing.parse_records(latest, SESSION_FIELDS, keep=(), new_fields="new_fields"))


def load_bronze_tables(store: TableStore, games: DataFrame, sessions: DataFrame) -> DataFrame:
    """Store already-landed rows as bronze, keeping only each file's latest version."""
    store.overwrite("bronze", GAMES, versions.latest_file_versions(games))
    return store.overwrite("bronze", SESSIONS, versions.latest_file_versions(sessions))


def _current(df: DataFrame) -> DataFrame:
    if "_file" in df.columns and "_landed_at" in df.columns:
        return versions.latest_file_versions(df)
    return df


def refresh_silver(store: TableStore) -> DataFrame:
    """Silver entry point: rebuild silver from bronze (never by cleaning silver again)."""
    games = cleaning.clean_games(_current(store.read("bronze", GAMES)))
    sessions = cleaning.clean_activities(_current(store.read("bronze", SESSIONS)))
    store.overwrite("silver", GAMES, games)
    return store.overwrite("silver", SESSIONS, sessions)


def refresh_gold(store: TableStore) -> DataFrame:
    """Gold entry point: write the three reports from silver and publish them together; returns games_genre_metrics."""
    sessions = store.read("silver", SESSIONS)
    games = store.read("silver", GAMES)
    store.publish(store.write("gold", "session_metrics", reports.session_metrics(sessions)),
                  store.write("gold", "games_genre_metrics", reports.game_genre_metrics(sessions, games)),
                  store.write("gold", "player_level_metrics", reports.player_level_metrics(sessions)))
    return store.read("gold", "games_genre_metrics")


def refresh_lakehouse(store: TableStore, files: DataFrame) -> DataFrame:
    """Rebuild all seven tables from landed files in layer order; stops at the first failure."""
    refresh_bronze(store, files)
    refresh_silver(store)
    return refresh_gold(store)


def with_session_day(silver: DataFrame) -> DataFrame:
    return silver.withColumn("session_day", F.to_date("StartTime"))


def overwrite_session_days(store: TableStore, current_rows: DataFrame, changed_rows: DataFrame,
                           name: str = "players_activity_by_day") -> DataFrame:
    """Rewrite only the session days touched by ``changed_rows`` in a silver table with a part for each day.

    ``current_rows`` are all current landed session rows; the touched days are the UTC days (of
    the parsed start) of ``changed_rows``, which include rows that no longer count.  These days
    are rebuilt from every current row, and one that has lost all its rows disappears; other
    days keep their files.  A busy day is dealt out to several tasks.
    """
    silver = with_session_day(cleaning.clean_activities(current_rows))
    days = [r.session_day for r in with_session_day(cleaning.parse_session_times(changed_rows)).select("session_day").distinct().collect()]
    touched = F.col("session_day").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("session_day").isNull()
    rebuilt = silver.where(F.coalesce(touched, F.lit(False)))
    return store.overwrite("silver", name, rebuilt, part_by="session_day", replaced=days)
