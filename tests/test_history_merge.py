"""Merging game records into stored history, in any order and more than once."""

import datetime as dt

from questlake.operators.history import games_history_scd2
from questlake.operators.quality import compare_tables
from questlake.plans.incremental import merge_game_history
from questlake.session import run_folder
from questlake.sources.tables import TableStore

COLUMNS = ("GameID string, Publisher string, Rating string, Genre string, Game_Length long, ReleaseDate string, "
           "_file string, _landed_at timestamp")


def _record(game, publisher, day):
    return game, publisher, "E", None, 5, None, f"f{day}", dt.datetime(2024, 4, day)


def test_late_record_splits_a_stored_version(spark):
    folder = run_folder(spark, "test-history")
    store = TableStore(spark, folder, namespace="h" + folder.rsplit("-", 1)[-1] + "_")
    batches = [[_record("g", "A", 1), _record("g", "A", 9), _record("other", None, 2)],
               [_record("g", "B", 5), _record(None, "A", 3)], [_record("g", "B", 5)]]
    for batch in batches:
        merged = merge_game_history(store, spark.createDataFrame(batch, COLUMNS))
    rows = merged.where("GameID = 'g'").orderBy("valid_from").collect()
    assert [(r.Publisher, r.valid_from.day, r.is_current) for r in rows] == [("A", 1, False), ("B", 5, False), ("A", 9, True)]
    rebuilt = games_history_scd2(spark.createDataFrame(sum(batches, []), COLUMNS))
    assert [r.found_in for r in compare_tables(merged, rebuilt, "merged", "rebuilt").collect()] == ["both"] * 4


def test_comparison_counts_repeated_rows(spark):
    a, b = (spark.createDataFrame([(x,) for x in xs], "x int") for xs in ([1, 1, None, 2], [1, None, 3]))
    got = sorted((r.x or 0, r.found_in) for r in compare_tables(a, b, "a", "b").collect())
    assert got == [(0, "both"), (1, "a"), (1, "both"), (2, "a"), (3, "b")]
