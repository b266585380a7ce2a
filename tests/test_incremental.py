"""Incremental loads give what a full rebuild gives, and rewrite only the days that change."""

import datetime as dt

import pytest

from questlake.operators import versions
from questlake.plans.incremental import IncrementalBronze, merge_game_history, merge_sessions
from questlake.session import run_folder
from questlake.sources.tables import TableStore

COLUMNS = "SessionID string, Level long, _file string, _landed_at timestamp"


@pytest.fixture
def store(spark):
    folder = run_folder(spark, "test-incremental")
    return TableStore(spark, folder, namespace="i" + folder.rsplit("-", 1)[-1] + "_")


def _row(session, level, drop, landed):
    return session, level, f"Players/2024-04-{drop:02}/a.json", dt.datetime(2024, 4, landed, 23, 30)


def _bag(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


def test_bronze_load_rewrites_only_days_of_new_files(spark, store):
    first = [_row("a", 1, 1, 1), _row("a", 1, 1, 1), _row("b", 1, 2, 2), ("c", 1, "undated.json", dt.datetime(2024, 4, 2))]
    again = [_row("b", 5, 2, 9), _row("d", 1, 3, 3)]
    loader = IncrementalBronze(store)
    assert loader.load(spark.createDataFrame(first, COLUMNS)) == 3
    before = store.current("bronze", "players_activity")
    landed = spark.createDataFrame(first + again, COLUMNS)
    assert loader.load(landed) == 2 and loader.load(landed) == 0
    after = store.current("bronze", "players_activity")
    assert after.number == before.number + 1
    assert {p for p, path in after.parts.items() if before.parts.get(p) != path} == {"2024-04-02", "2024-04-03"}
    assert _bag(loader.read()) == _bag(versions.latest_file_versions(landed))
    assert loader.loaded_versions().count() == 5


def test_bronze_load_goes_on_from_a_table_without_parts(spark, store):
    first, more = [_row("a", 1, 1, 1), _row("b", 1, 2, 2)], [_row("b", 2, 2, 3)]
    for name, columns in (("players_activity", "*"), ("players_activity_loaded_versions", "_file, _landed_at")):
        store.overwrite("bronze", name, spark.createDataFrame(first, COLUMNS).selectExpr(*columns.split(", ")))
    loader = IncrementalBronze(store)
    assert loader.load(spark.createDataFrame(first + more, COLUMNS)) == 1
    assert _bag(loader.read()) == _bag(spark.createDataFrame([first[0], *more], COLUMNS))


def test_merged_sessions_do_not_depend_on_batches(spark, store):
    batches = [[_row("a", 1, 1, 5), _row("b", 1, 1, 5), _row(None, 1, 1, 6), _row("e", 1, 1, 7)],
               [_row("a", 2, 1, 4), _row("b", None, 2, 8), _row("c", 1, 2, 8), _row(None, 2, 2, 8)]]
    for batch in batches:
        merge_sessions(store, spark.createDataFrame(batch, COLUMNS))
    parts = [v.parts for v in store.versions("silver", "players_activity_latest")]
    # The late copy of "a" loses, but its day is rewritten, as "b" leaves it; nothing touches the day of "e".
    assert parts[0]["2024-04-07"] == parts[1]["2024-04-07"] and parts[0]["2024-04-05"] != parts[1]["2024-04-05"]
    merged = merge_sessions(store, spark.createDataFrame(batches[0], COLUMNS))
    assert len(store.versions("silver", "players_activity_latest")) == 2  # nothing new, so nothing written
    assert _bag(merged) == _bag(versions.latest_sessions(spark.createDataFrame(sum(batches, []), COLUMNS)))


def test_unchanged_game_histories_keep_their_files(spark, store):
    columns = ("GameID string, Publisher string, Rating string, Genre string, Game_Length long, ReleaseDate string, "
               "_file string, _landed_at timestamp")

    def record(game, publisher, day):
        return game, publisher, None, None, 5, None, f"f{day}", dt.datetime(2024, 4, day)

    merge_game_history(store, spark.createDataFrame([record("g", "A", 1), record("h", "A", 2)], columns))
    merge_game_history(store, spark.createDataFrame([record("g", "B", 3), record("h", "A", 3)], columns))
    old, new = (v.parts for v in store.versions("silver", "games_history"))
    assert {p for p, path in new.items() if old.get(p) != path} == {"2024-04-01", "2024-04-03"}
