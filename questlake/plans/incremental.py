"""Incremental loads: append new file versions to bronze; merge latest records by key.

State is durable and lives next to the tables: the bronze table and a log
of loaded file versions.  Every step is idempotent, so a run that stops at
any point can simply be run again.

Tables have a part for each day.  A load reads and rewrites only the days that
it changes; all others keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlake.operators import history, versions
from questlake.sources.parquet import stored
from questlake.sources.tables import TableStore, part_name

VERSION_KEYS = ["_file", "_landed_at"]


def _utc_day(time: str) -> Column:
    """Day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _drop_day() -> Column:
    """The date in a landing file's path, which all versions of the file share."""
    return F.regexp_substr("_file", F.lit(r"\d{4}-\d{2}-\d{2}"))


def _days(*days: DataFrame) -> list:
    found = days[0]
    for more in days[1:]:
        found = found.union(more)
    return [row[0] for row in found.distinct().collect()]


def _rows_of_days(store: TableStore, layer: str, name: str, days: list) -> tuple[DataFrame, list | None]:
    """The stored rows of these days, and what to replace; a table without parts is read and replaced whole."""
    if "" in store.current(layer, name).parts:
        return store.read(layer, name), None
    return store.read(layer, name, parts=list(map(part_name, days))), days


class IncrementalBronze:
    """Bronze session table fed by file versions landed since the last run.

    ``load(landed)`` takes every landed row seen so far (or any superset of
    the unseen versions) and:

    1. finds file versions not yet in the load log;
    2. rebuilds the drop days of these files, from their stored rows and the
       new versions' rows, keeping only each file's latest version (a
       re-landed file replaces its earlier rows);
    3. publishes these days and the log together, so a run that stops leaves
       both as they were.
    """

    def __init__(self, store: TableStore, layer: str = "bronze", name: str = "players_activity",
                 log_name: str = "players_activity_loaded_versions"):
        self.store, self.layer, self.name, self.log_name = store, layer, name, log_name

    def loaded_versions(self) -> DataFrame | None:
        if self.store.exists(self.layer, self.log_name):
            return self.store.read(self.layer, self.log_name)
        return None

    def load(self, landed: DataFrame) -> int:
        """Load unseen file versions; returns how many versions were loaded."""
        seen = self.loaded_versions()
        new_versions = landed.select(*VERSION_KEYS).distinct()
        if seen is not None:
            new_versions = new_versions.join(seen, VERSION_KEYS, "left_anti")
        new_versions = stored(new_versions, "new-versions")
        count = new_versions.count()
        if count == 0:
            return 0
        days = _days(new_versions.select(_drop_day()))
        new_rows = landed.join(new_versions, VERSION_KEYS, "left_semi").select(*landed.columns)
        self.store.publish(self._write_days(self.name, new_rows, new_versions, days),
                           self._write_days(self.log_name, new_versions, new_versions, days, keep_all=True))
        return count

    def _write_days(self, name: str, rows: DataFrame, new_versions: DataFrame, days: list, keep_all: bool = False):
        replaced = None
        if self.store.exists(self.layer, name):
            known, replaced = _rows_of_days(self.store, self.layer, name, days)
            rows = known.join(new_versions, VERSION_KEYS, "left_anti").select(*rows.columns).unionByName(rows)
        if not keep_all:
            rows = versions.latest_file_versions(rows)
        return self.store.write(self.layer, name, rows, _drop_day(), replaced)

    def read(self) -> DataFrame:
        return self.store.read(self.layer, self.name)


def _having(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows whose key is among ``keys`` (``left_anti``: isn't), null being a key like others."""
    wanted = keys.select(F.col(key).alias("_key"))
    return rows.join(wanted, F.col(key).eqNullSafe(F.col("_key")), how)


def _replace_keys(store: TableStore, layer: str, name: str, keys: DataFrame, new: DataFrame, key: str, day: Column) -> DataFrame:
    """Put ``new`` in place of the stored rows with these keys, rewriting only the days that hold either."""
    replaced = None
    if store.exists(layer, name):
        days = _days(_having(store.read(layer, name), keys, key).select(day), new.select(day))
        if not days:
            return store.read(layer, name)
        known, replaced = _rows_of_days(store, layer, name, days)
        new = _having(known, keys, key, "left_anti").select(*new.columns).unionByName(new)
    return store.overwrite(layer, name, new, day, replaced)


def upsert_table(store: TableStore, layer: str, name: str, batch: DataFrame, key: str,
                 rank: list[str]) -> DataFrame:
    """Merge a batch into a table keyed by ``key``: insert new keys, replace existing ones.

    Of the stored and the arriving rows of a key, the one with the greatest ``rank`` columns
    stays, so re-merging a batch changes nothing and the result does not depend on batch
    boundaries.  Of the whole table only the key and ``rank`` are read.  Keys that the batch
    repeats or that the table already has are stored: they are few as a rule, and then whole
    rows are joined with them without a shuffle.
    """
    order = [F.col(c).desc_nulls_last() for c in rank]
    repeated = stored(batch.groupBy(key).count().where("count > 1").select(key), "repeated-keys")
    new = stored(_having(batch, repeated, key, "left_anti").unionByName(versions.latest_by_key(_having(batch, repeated, key), key, order)), "arriving")
    if not store.exists(layer, name):
        return _replace_keys(store, layer, name, new, new, key, _utc_day("_landed_at"))
    known, arriving = (rows.select(F.col(key).alias(at), F.struct(*rank).alias(f"{at}_rank")) for rows, at in ((store.read(layer, name), key), (new, "_new")))
    met = stored(known.join(arriving, F.col(key).eqNullSafe(F.col("_new"))).select(key, (F.col("_new_rank") > F.col(f"{key}_rank")).alias("_wins")), "met-keys")
    return _replace_keys(store, layer, name, met.where("_wins"), _having(new, met.where("NOT _wins"), key, "left_anti"), key, _utc_day("_landed_at"))


def merge_sessions(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge session records by SessionID, the latest landed (then greater ``_file``) winning."""
    return upsert_table(store, "silver", "players_activity_latest", batch, "SessionID", ["_landed_at", "_file"])


def merge_games(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge game records (non-NULL GameID) by GameID, raw attributes, latest landed winning."""
    cols = ["GameID", "Publisher", "Rating", "Genre", "Game_Length", "ReleaseDate", "_landed_at", "_file"]
    b = batch.filter(F.col("GameID").isNotNull()).select(*cols)
    return upsert_table(store, "silver", "games_latest", b, "GameID", ["_landed_at", "_file", *versions.GAME_ATTRIBUTES])


def merge_game_history(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge game records (non-NULL GameID) into the SCD2 history table.

    The distinct records are kept in a table of their own, from which the
    history of every game in the batch is rebuilt.  So neither the order of
    the batches nor a repeated batch changes the result.  Only games whose
    history changes are written.
    """
    landed = _utc_day("_landed_at")
    records = batch.filter(F.col("GameID").isNotNull()).select("GameID", *versions.GAME_ATTRIBUTES, "_landed_at", "_file")
    touched, replaced = records.select("GameID").distinct(), None
    if store.exists("silver", "games_records"):
        days = _days(records.select(landed))
        known, replaced = _rows_of_days(store, "silver", "games_records", days)
        records = known.unionByName(records)
    records = store.overwrite("silver", "games_records", records.distinct(), landed, replaced)
    if not store.exists("silver", "games_history"):
        rebuilt = history.games_history_scd2(records)
        return _replace_keys(store, "silver", "games_history", touched, rebuilt, "GameID", _utc_day("valid_from"))
    rebuilt = stored(history.games_history_scd2(_having(records, touched, "GameID")), "histories")
    known = _having(store.read("silver", "games_history"), touched, "GameID")
    changed = stored(rebuilt.exceptAll(known).union(known.exceptAll(rebuilt)).select("GameID").distinct(), "changed")
    return _replace_keys(store, "silver", "games_history", changed, _having(rebuilt, changed, "GameID"), "GameID", _utc_day("valid_from"))
