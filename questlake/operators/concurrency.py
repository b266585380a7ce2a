"""Time-interval reports: concurrent sessions, hourly load and overlapping sessions.

A session's interval is ``[start, end)`` of its parsed times; only sessions
whose start and end both parse and whose end is later than the start count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlake.functions import minutes_between
from questlake.operators.segmented import running_total
from questlake.operators.versions import latest_by_key

def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _micro():
    return F.expr("INTERVAL 0.000001 SECOND")


def valid_intervals(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("start").isNotNull() & F.col("end").isNotNull()
                           & (F.col("end") > F.col("start")))


def concurrent_sessions_peak(sessions: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per game: most sessions open at one instant, and the first instant it happens.

    A sweep over +1 (start) and -1 (end) events: events are summed per
    (game, instant), so an end and a start at the same instant cancel
    (the ending session is closed when the other opens).  The running total
    per game is computed in hourly segments, so a hot game is spread over
    many tasks.
    """
    s = valid_intervals(sessions).filter(F.col("GameID").isNotNull())
    events = s.select("GameID", F.col("start").alias("t"), F.lit(1).alias("d")).unionByName(
        s.select("GameID", F.col("end").alias("t"), F.lit(-1).alias("d")))
    net = events.groupBy("GameID", "t").agg(F.sum("d").alias("d"))
    level = running_total(net, ["GameID"], "t", "d", F.window("t", bucket).start, "open")
    peak = latest_by_key(level, "GameID", [F.col("open").desc(), F.col("t").asc()])
    return peak.select("GameID", F.col("open").cast("bigint").alias("peak_concurrent"),
                       F.col("t").alias("peak_at"))


def hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Per UTC hour: sessions open during it and session minutes played inside it.

    Each session contributes a +1/-1 pair to an "open" difference series, a
    pair to a "fully covered" series for its interior hours, and partial
    minutes for its first and last hour.  Summed per hour, the table has one
    row per distinct event hour (bounded by the calendar span, not by the
    number of sessions); running totals over it give every hour's values,
    and hours between events are filled from the preceding event hour.
    """
    s = valid_intervals(sessions).select("start", "end").withColumns({
        "h0": F.date_trunc("hour", "start"),
        "h1": F.date_trunc("hour", F.col("end") - _micro()),
    })
    single = F.col("h0") == F.col("h1")
    first_part = F.when(single, minutes_between("start", "end")).otherwise(
        minutes_between(F.col("start"), F.col("h0") + _hour()))
    last_part = minutes_between(F.col("h1"), F.col("end"))
    zero = F.lit(0).cast("long")
    parts = [
        s.select(F.col("h0").alias("h"), F.lit(1).cast("long").alias("d_open"), zero.alias("d_full"),
                 first_part.alias("part")),
        s.select((F.col("h1") + _hour()).alias("h"), F.lit(-1).cast("long").alias("d_open"),
                 zero.alias("d_full"), F.lit(0.0).alias("part")),
        s.filter(~single).select((F.col("h0") + _hour()).alias("h"), zero.alias("d_open"),
                                 F.lit(1).cast("long").alias("d_full"), F.lit(0.0).alias("part")),
        s.filter(~single).select(F.col("h1").alias("h"), zero.alias("d_open"),
                                 F.lit(-1).cast("long").alias("d_full"), last_part.alias("part")),
    ]
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    hourly = events.groupBy("h").agg(F.sum("d_open").alias("d_open"), F.sum("d_full").alias("d_full"),
                                     F.sum("part").alias("part"))
    # One row per event hour: a window without partitions over a calendar-sized table.
    w = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = hourly.select("h", "part",
                           F.sum("d_open").over(w).alias("open"),
                           F.sum("d_full").over(w).alias("full"),
                           F.lead("h").over(Window.orderBy("h")).alias("next_h"))
    spans = levels.filter(F.col("open") > 0).select(
        "part", "open", "full", "h",
        F.explode(F.sequence(F.col("h"), F.col("next_h") - _hour(), _hour())).alias("hour_start"))
    return spans.select(
        "hour_start", F.col("open").cast("bigint").alias("open_sessions"),
        (F.col("full") * 60.0 + F.when(F.col("hour_start") == F.col("h"), F.col("part"))
         .otherwise(F.lit(0.0))).alias("session_minutes"))


def overlapping_player_sessions(sessions: DataFrame, bucket: str = "1 day") -> DataFrame:
    """Pairs of one player's sessions whose intervals overlap, with the overlap in minutes.

    A range join turned equi-join: the earlier-starting session is listed
    under every ``bucket`` its interval covers, the later one under the
    bucket of its start; they meet on (player, bucket) and the exact overlap
    test runs only within that bucket.  Each pair is produced once.
    """
    s = valid_intervals(sessions).select("PlayerID", "SessionID", "start", "end")
    a = s.select("PlayerID", F.col("SessionID").alias("a_id"), F.col("start").alias("a_start"),
                 F.col("end").alias("a_end"),
                 F.explode(F.sequence(F.window("start", bucket).start,
                                      F.window(F.col("end") - _micro(), bucket).start,
                                      F.expr(f"INTERVAL {bucket}"))).alias("_b"))
    b = s.select("PlayerID", F.col("SessionID").alias("b_id"), F.col("start").alias("b_start"),
                 F.col("end").alias("b_end"), F.window("start", bucket).start.alias("_b"))
    later = ((F.col("b_start") > F.col("a_start"))
             | ((F.col("b_start") == F.col("a_start")) & (F.col("b_id") > F.col("a_id"))))
    pairs = a.join(b, ["PlayerID", "_b"]).filter(later & (F.col("b_start") < F.col("a_end")))
    return pairs.select(
        "PlayerID",
        F.least("a_id", "b_id").alias("SessionID_a"), F.greatest("a_id", "b_id").alias("SessionID_b"),
        minutes_between(F.col("b_start"), F.least("a_end", "b_end")).alias("overlap_minutes"))
