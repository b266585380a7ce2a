"""Incremental gold reports against a full rebuild after every run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from questlake.operators import cleaning, reports, versions
from questlake.plans import gold_increments
from questlake.session import run_folder
from questlake.sources.tables import TableStore
from tests.conftest import normalized


def _store(spark):
    folder = run_folder(spark, "test-increments")
    return TableStore(spark, folder, namespace="t" + folder.rsplit("-", 1)[-1] + "_")


def _rebuilt(sessions, games, until):
    """The three reports over all rows landed up to a run."""
    s, g = (versions.latest_file_versions(t.where(F.col("_landed_at") <= F.lit(until).cast("timestamp"))) for t in (sessions, games))
    s, g = cleaning.clean_activities(s), cleaning.clean_games(g)
    return {"session_metrics": reports.session_metrics(s), "games_genre_metrics": reports.game_genre_metrics(s, g),
            "player_level_metrics": reports.player_level_metrics(s)}


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    from tests.conftest import tables_dir
    return [spark.read.parquet(f"{tables_dir(request.param)}/{t}.parquet") for t in ("players_activity", "games_info")]


def test_every_run_equals_a_full_rebuild(spark, tables):
    sessions, games = tables
    store = _store(spark)
    runs = []
    for until in (dt.datetime(2024, 4, 12, 21), dt.datetime(2024, 4, 13, 20), dt.datetime(2024, 4, 13, 23), dt.datetime(2024, 6, 1)):
        made = gold_increments.refresh_gold_increments(store, sessions, games, until)
        runs += made
        if made:
            for name, report in _rebuilt(sessions, games, runs[-1]).items():
                assert _rows(store.read("gold", name)) == _rows(report), (name, runs[-1])
    by_run = store.read("gold", "games_genre_metrics_by_run")
    assert runs == sorted(set(runs)) and by_run.select("run_at").distinct().count() == len([r for r in runs if r >= "2024-04-01 20"])
    for run in ("2024-04-05 20:00:00", "2024-04-20 20:00:00"):
        assert _rows(by_run.where(F.col("run_at") == run).drop("run_at", "run_day")) == _rows(_rebuilt(sessions, games, run)["games_genre_metrics"])


def test_untouched_history_is_not_read_and_a_stopped_run_can_be_repeated(spark, monkeypatch):
    columns = "PlayerID string, GameID string, SessionID string, StartTime string, EndTime string, Level long, " + ", ".join(
        f"{m} double" for m in gold_increments.MEASURES[1:]) + ", _file string, _landed_at timestamp"

    def session(file, day, hour, xp):
        return ("p", "g", file, "2024-04-01T10:00:00", "2024-04-01T11:00:00", 5, xp, None, 1.5, 2.0, 3.0, 4.0, file, dt.datetime(2024, 4, day, hour))

    games = spark.createDataFrame([("g", "RPG", 7, "G", dt.datetime(2024, 4, 1))], "GameID string, Genre string, Game_Length long, _file string, _landed_at timestamp")
    first = [session("a", 1, 5, 10.0), session("b", 2, 5, 20.0)]
    store = _store(spark)
    gold_increments.refresh_gold_increments(store, spark.createDataFrame(first, columns), games, dt.datetime(2024, 4, 2, 21))
    # Version 2 of file b replaces the first; neither the log nor the stored facts of file a are read again.
    plain = TableStore.written_rows

    def only_touched(self, written, values):
        assert "2024-04-01" not in map(str, values)
        return plain(self, written, values)

    monkeypatch.setattr(TableStore, "written_rows", only_touched)
    later = spark.createDataFrame([session("b", 3, 5, 40.0), session("c", 3, 6, 60.0)], columns)
    with monkeypatch.context() as stop:
        stop.setattr(TableStore, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            gold_increments.refresh_gold_increments(store, later, games, dt.datetime(2024, 4, 3, 20))
    assert store.read("gold", "session_metrics").first().Avg_ExperiencePoints == 15
    for made in (["2024-04-03 20:00:00"], []):
        assert gold_increments.refresh_gold_increments(store, later, games, dt.datetime(2024, 4, 3, 20)) == made
        assert store.read("gold", "session_metrics").first().Avg_ExperiencePoints == 37  # (10 + 40 + 60) / 3
