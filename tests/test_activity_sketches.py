"""Stored sketches of players against exact counts."""

from pyspark.sql import functions as F

from questlake.functions import parse_time
from questlake.plans import activity_sketches
from questlake.session import run_folder
from questlake.sources.tables import TableStore


def test_every_estimate_is_within_five_percent(spark, sf001):
    folder = run_folder(spark, "test-sketches")
    store = TableStore(spark, folder, namespace="t" + folder.rsplit("-", 1)[-1] + "_")
    rows = spark.read.parquet(f"{sf001}/players_activity.parquet")
    for part in ("_landed_at < '2024-04-10'", "_landed_at >= '2024-04-20'", "_landed_at >= '2024-04-10'"):  # some rows twice
        activity_sketches.update_activity_sketches(store, rows.where(part))
    got = {tuple(r)[:4]: r.players_est for r in activity_sketches.estimated_players(store.read("silver", activity_sketches.TABLE)).collect()}
    days = rows.where("GameID IS NOT NULL").withColumn("day", F.to_date(parse_time("StartTime"))).where("day IS NOT NULL")
    want = {}
    for scope, game in (("game", F.col("GameID")), ("all", F.lit(None).cast("string"))):
        for period, start in (("week", F.date_trunc("week", "day").cast("date")), ("month", F.date_trunc("month", "day").cast("date")),
                              ("total", F.lit(None).cast("date"))):
            for r in days.groupBy(game.alias("g"), start.alias("s")).agg(F.countDistinct("PlayerID").alias("n")).collect():
                want[scope, r.g, period, r.s] = r.n
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
