"""Gold reports kept current by daily runs that work only on what has landed since.

A record belongs to the first run at or after its landing.  What a run must know of earlier
ones is stored, in sums from which records can be taken away again:

* ``silver.session_facts``: what the reports use of each landed session, in a part for each
  run.  When a file lands again, only the parts that hold its replaced version are read.
* ``silver.session_files``: the current version of each session file.
* ``silver.session_totals``: counts and exact sums for each game and level band.  A changed
  game record is applied to them, not to the sessions behind them.

Game records, one for hundreds of sessions, are read whole.  All tables of a run are published
together, so a run that stops leaves no trace and a repeated one finds nothing to do.  Runs
that were missed are made up for in one go, with the same results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlake.functions import epoch_seconds_floor, level_band
from questlake.operators import cleaning
from questlake.operators.reports import SESSION_METRIC_COLUMNS
from questlake.session import use_utc
from questlake.sources.parquet import stored
from questlake.sources.tables import TableStore

#: Runs take place daily at this hour (UTC).
RUN_HOUR = 20

MEASURES = ["seconds", "ExperiencePoints", "AchievementsUnlocked", "CurrencyEarned", "CurrencySpent", "QuestsCompleted", "EnemiesDefeated"]

#: Sums in this type are exact, so that taking records away leaves no trace of them.
_EXACT = "decimal(38,6)"

_VERSION = ["_file", "_landed_at"]
_SUMS = ["sessions", *[f"{kind}_{m}" for m in MEASURES for kind in ("sum", "known")]]


def run_of(landed: Column) -> Column:
    """The run that a record belongs to."""
    into_day = F.expr(f"INTERVAL {24 - RUN_HOUR} HOURS")
    return F.date_trunc("day", landed + into_day - F.expr("INTERVAL 1 MICROSECOND")) + F.expr(f"INTERVAL {RUN_HOUR} HOURS")


def _time(text: str) -> Column:
    return F.lit(text).cast("timestamp")


def session_facts(landed: DataFrame) -> DataFrame:
    """What the reports use of landed session rows."""
    times = cleaning.parse_session_times(landed)
    return times.select(*_VERSION, run_of(F.col("_landed_at")).alias("run_at"), F.to_date(run_of(F.col("_landed_at"))).alias("run_day"), "GameID",
                        level_band("Level").alias("Level"), (epoch_seconds_floor("EndTime") - epoch_seconds_floor("StartTime")).cast("bigint").alias("seconds"), *MEASURES[1:])


def _replaced(versions: DataFrame) -> DataFrame:
    """File versions (_file, _landed_at, run_at) that count after some run, with the run ``replaced_at`` that a newer one ends them."""
    last = Window.partitionBy("_file", "run_at").orderBy(F.desc("_landed_at"))
    then = Window.partitionBy("_file").orderBy("_landed_at")
    return (versions.withColumn("nth", F.row_number().over(last)).where("nth = 1").drop("nth")
            .withColumn("replaced_at", F.lead("run_at").over(then)))


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).cast("bigint" if c.startswith(("sessions", "known")) else _EXACT).alias(c) for c in _SUMS])


def _game_periods(games: DataFrame) -> DataFrame:
    """(GameID, Genre, Game_Length, since, until): the current record of each game, from run to run."""
    landed = games.where("GameID IS NOT NULL").withColumn("run_at", run_of(F.col("_landed_at")))
    versions = _replaced(games.select(*_VERSION, run_of(F.col("_landed_at")).alias("run_at")).distinct())
    records = landed.join(versions.drop("run_at"), _VERSION).select(
        "GameID", F.col("run_at").alias("first"), F.col("replaced_at").alias("last"), F.struct(*reversed(_VERSION), "Genre", "Game_Length").alias("record"))
    changes = records.select("GameID", F.explode(F.array("first", "last")).alias("since")).where("since IS NOT NULL").distinct()
    counts = (F.col("first") <= F.col("since")) & (F.col("last").isNull() | (F.col("since") < F.col("last")))
    # A run in which a game has no record ends the period before it.
    current = changes.join(records, "GameID").groupBy("GameID", "since").agg(F.max(F.when(counts, F.col("record"))).alias("record"))
    order = Window.partitionBy("GameID").orderBy("since")
    return (current.withColumn("until", F.lead("since").over(order)).where("record IS NOT NULL")
            .select("GameID", "record.Genre", "record.Game_Length", "since", "until"))


def _after_runs(events: DataFrame, runs: list[str], keys: list[str]) -> DataFrame:
    """Sums by ``keys`` after each run; what happens ``at`` a run counts from then on.  For few keys, as reports have."""
    later = F.filter(F.array(*map(_time, runs)), lambda r: r >= F.col("at"))
    summed = events.groupBy("at", *keys).agg(*[F.sum(c).alias(c) for c in events.columns if c not in ("at", *keys)])
    every = summed.withColumn("run_at", F.explode(later)).groupBy("run_at", *keys)
    return every.agg(*[F.sum(c).alias(c) for c in summed.columns if c not in ("at", *keys)]).where("sessions > 0")


def _mean(measure: str, each: int = 1) -> Column:
    return F.round(F.col(f"sum_{measure}").cast("double") / each / F.nullif(F.col(f"known_{measure}"), F.lit(0)))


def _session_metrics(events: DataFrame, runs: list[str]) -> DataFrame:
    means = [(_mean("seconds", 60) if source == "SessionDuration" else _mean(source)).alias(name) for name, source in SESSION_METRIC_COLUMNS]
    return _after_runs(events.drop("GameID", "Level"), runs, []).select("run_at", *means)


def _player_level_metrics(events: DataFrame, runs: list[str]) -> DataFrame:
    return _after_runs(events.drop("GameID"), runs, ["Level"]).select(
        "run_at", "Level", *[_mean(m).alias(f"Avg_{m}") for m in ("EnemiesDefeated", "QuestsCompleted")])


def _genre_metrics(events: DataFrame, games: DataFrame, runs: list[str]) -> DataFrame:
    used = ["sessions", "sum_seconds", "known_seconds", "sum_QuestsCompleted", "known_QuestsCompleted"]
    by_game = events.where("GameID IS NOT NULL").groupBy("GameID", "at").agg(*[F.sum(c).alias(c) for c in used])
    met = by_game.join(_game_periods(games), "GameID").where("until IS NULL OR until > at").withColumns({
        "sum_length": F.coalesce(F.col("Game_Length") * F.col("sessions"), F.lit(0)),
        "known_length": F.when(F.col("Game_Length").isNotNull(), F.col("sessions")).otherwise(0)})
    used += ["sum_length", "known_length"]
    # Sessions count in a genre from when both they and the record are there, until another record comes.
    begin = met.select("Genre", F.greatest("at", "since").alias("at"), *used)
    end = met.where("until IS NOT NULL").select("Genre", F.col("until").alias("at"), *[(-F.col(c)).alias(c) for c in used])
    return _after_runs(begin.union(end), runs, ["Genre"]).select(
        "run_at", "Genre", _mean("seconds", 60).alias("Avg_SessionDuration_minutes"),
        F.when(F.col("known_QuestsCompleted") > 0, F.col("sum_QuestsCompleted")).cast("bigint").alias("Total_QuestsCompleted"),
        _mean("length").alias("Avg_Game_Length_minutes"))


def _changes(facts: DataFrame, versions: DataFrame, done: str | None) -> DataFrame:
    """(at, GameID, Level, sums): what the runs after ``done`` add, and take away of replaced versions."""
    begins = F.lit(True) if done is None else F.col("run_at") > _time(done)
    both = F.array(F.struct(F.when(begins, F.col("run_at")).alias("at"), F.lit(1).alias("sign")),
                   F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")))
    changes = versions.select(*_VERSION, F.explode(F.filter(both, lambda c: c["at"].isNotNull())).alias("change"))
    amounts = []
    for m in MEASURES:
        value = F.coalesce(F.col(m).cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
        amounts += [F.when(F.col("change.sign") < 0, -value).otherwise(value).alias(f"sum_{m}"),
                    (F.col(m).isNotNull().cast("int") * F.col("change.sign")).alias(f"known_{m}")]
    rows = facts.join(changes, _VERSION).select("change.at", "GameID", "Level", F.col("change.sign").alias("sessions"), *amounts)
    return _summed(rows, ["at", "GameID", "Level"])


def refresh_gold_increments(store: TableStore, sessions: DataFrame, games: DataFrame, until: dt.datetime) -> list[str]:
    """Make all runs up to ``until`` (UTC) that are still to be made; returns their times as text.

    ``sessions`` and ``games`` are the landed rows; of ``sessions``, only those landed since the
    last run are read.  Writes the three gold reports as after the last of these runs, and what
    ``games_genre_metrics`` was after each run to ``gold.games_genre_metrics_by_run``.
    """
    use_utc(store.spark)
    last = until.replace(hour=RUN_HOUR, minute=0, second=0, microsecond=0)
    last = str(last if last <= until else last - dt.timedelta(days=1))
    done = store.read("silver", "gold_runs").agg(F.max("run_at").cast("string")).first()[0] if store.exists("silver", "gold_runs") else None
    landed = F.col("_landed_at")
    due = landed <= _time(last)
    new = due if done is None else due & (landed > _time(done))
    times = sessions.where(new).select(landed).union(games.where(new).select(landed))
    runs = sorted(r[0] for r in times.select(run_of(landed).cast("string")).distinct().collect())
    if not runs:
        return []

    facts = store.write("silver", "session_facts", session_facts(sessions.where(new)), "run_day", [r[:10] for r in runs])
    rows = store.written_rows(facts, [r[:10] for r in runs])
    versions = rows.select(*_VERSION, "run_at").distinct()
    if done is not None:
        versions = versions.union(store.read("silver", "session_files"))
    versions = _replaced(versions)
    files = store.write("silver", "session_files", versions.where("replaced_at IS NULL").drop("replaced_at"))
    if done is not None:
        touched = versions.where(F.col("replaced_at").isNotNull() & (F.col("run_at") <= _time(done)))
        rows = rows.union(store.written_rows(facts, [str(r[0]) for r in touched.select(F.to_date("run_at")).distinct().collect()]))
        # Versions that stay need no look at their sessions.
        versions = versions.where(F.col("replaced_at").isNotNull() | (F.col("run_at") > _time(done)))
    events = stored(_changes(rows, versions, done), "changes")
    if done is not None:
        events = events.union(store.read("silver", "session_totals").select(_time(done).alias("at"), "GameID", "Level", *_SUMS))
    totals = store.write("silver", "session_totals", _summed(events, ["GameID", "Level"]).where("sessions > 0"))

    by_run = _genre_metrics(events, games.where(due), runs).withColumn("run_day", F.to_date("run_at"))
    by_run = store.write("gold", "games_genre_metrics_by_run", by_run, "run_day", [r[:10] for r in runs])
    genres = store.written_rows(by_run, [runs[-1][:10]]).drop("run_at", "run_day")
    written = [store.write("gold", name, report) for name, report in {
        "session_metrics": _session_metrics(events, runs[-1:]).drop("run_at"), "games_genre_metrics": genres,
        "player_level_metrics": _player_level_metrics(events, runs[-1:]).drop("run_at")}.items()]
    made = store.write("silver", "gold_runs", store.spark.createDataFrame([(runs[-1],)], "run_at string").select(F.col("run_at").cast("timestamp")))
    store.publish(facts, files, totals, by_run, *written, made)
    return runs
