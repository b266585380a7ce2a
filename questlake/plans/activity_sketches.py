"""Distinct players of any period from small stored daily summaries.

For each game and day, a HyperLogLog sketch of its players is stored.  Sketches can be merged,
so later records are added without reading earlier ones, and any set of games and days can be
answered from the sketches alone.  At ``PRECISION``, a sketch takes at most 16 KB and an estimate is off by
less than 2.5 % in 99 of 100 cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.functions import parse_time
from questlake.sources.tables import TableStore

PRECISION = 14
TABLE = "player_sketches"


def _merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("GameID", "day").agg(F.hll_union_agg("players").alias("players"))


def update_activity_sketches(store: TableStore, landed: DataFrame) -> None:
    """Add landed session rows to the stored sketches.

    Only the days that get new rows are rewritten.  Adding a row again changes nothing.  Rows
    without a game or a start time that can be read are left out.
    """
    days = landed.select("PlayerID", "GameID", F.to_date(parse_time("StartTime")).alias("day")).where("GameID IS NOT NULL AND day IS NOT NULL")
    new = days.groupBy("GameID", "day").agg(F.hll_sketch_agg("PlayerID", PRECISION).alias("players"))
    touched = [r.day for r in days.select("day").distinct().collect()]
    if store.exists("silver", TABLE):
        new = _merged(new.union(store.read("silver", TABLE, parts=[str(d) for d in touched])))
    store.overwrite("silver", TABLE, new, part_by="day", replaced=touched)


def estimated_players(sketches: DataFrame) -> DataFrame:
    """(scope, GameID, period, period_start, players_est) for each game and all games together, by week, month and in total."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in (
        ("week", F.to_date(F.date_trunc("week", "day"))), ("month", F.to_date(F.date_trunc("month", "day"))), ("total", F.lit(None).cast("date")))])
    by_game = (sketches.select("GameID", "players", F.explode(periods).alias("p")).groupBy("GameID", "p.period", "p.period_start")
               .agg(F.hll_union_agg("players").alias("players")))
    together = by_game.groupBy("period", "period_start").agg(F.hll_union_agg("players").alias("players"))
    estimate = F.hll_sketch_estimate("players").cast("double").alias("players_est")
    return by_game.select(F.lit("game").alias("scope"), "GameID", "period", "period_start", estimate).union(
        together.select(F.lit("all"), F.lit(None).cast("string"), "period", "period_start", estimate))
