"""Distribution reports: percentiles, histograms, landing delays and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.functions import minutes_between
from questlake.operators.segmented import exact_percentiles


def _value_bucket(col: str, width: float) -> F.Column:
    return F.floor(F.col(col) / F.lit(width))


def duration_percentiles_by_genre(sessions_with_genre: DataFrame) -> DataFrame:
    """Per Genre: session count and exact median and 90th percentile of minutes.

    Uses the distributed exact percentile (no group is collected into one
    task); values are interpolated at position q*(n-1).
    """
    s = sessions_with_genre.filter(F.col("minutes").isNotNull()).select("Genre", "minutes")
    p = exact_percentiles(s, ["Genre"], "minutes", {"p50": 0.5, "p90": 0.9},
                          _value_bucket("minutes", 60.0))
    return p.select("Genre", F.col("_count").cast("bigint").alias("sessions"), "p50", "p90")


def approx_duration_quantiles(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per game: 50th, 90th and 99th duration percentiles from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per game whose rank error
    is at most 1/accuracy of the game's session count.
    """
    s = sessions.filter(F.col("minutes").isNotNull() & F.col("GameID").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("GameID").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "GameID", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def duration_histogram(sessions_with_genre: DataFrame, width: float = 30.0) -> DataFrame:
    """Per Genre: sessions per ``width``-minute bin of duration (negative durations in negative bins)."""
    s = sessions_with_genre.filter(F.col("minutes").isNotNull())
    return s.groupBy("Genre", (F.floor(F.col("minutes") / width) * width).cast("double")
                     .alias("bin_start_minutes")).agg(F.count(F.lit(1)).alias("sessions"))


def landing_delay_profile(sessions: DataFrame) -> DataFrame:
    """Per UTC landing day: records, records over a day late, largest and median delay.

    The delay is the landing time minus the session's end (or its start when
    the end is missing).  The median is exact and computed without holding a
    day's delays in one task.
    """
    ref = F.coalesce(F.col("end"), F.col("start"))
    s = sessions.select(F.to_date("_landed_at").alias("landing_date"),
                        minutes_between(ref, F.col("_landed_at")).alias("delay"))
    base = s.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("delay") > 24 * 60).cast("long")).alias("late_records"),
        (F.max("delay") / 60.0).alias("max_delay_hours"))
    med = exact_percentiles(s, ["landing_date"], "delay", {"median_delay_minutes": 0.5},
                            _value_bucket("delay", 60.0)).drop("_count")
    late = F.coalesce(F.col("late_records"), F.lit(0)).cast("bigint")
    return base.join(med, "landing_date", "left").select(
        "landing_date", "records", late.alias("late_records"), "max_delay_hours",
        "median_delay_minutes")


def session_outliers(sessions: DataFrame, min_sessions: int = 30, z: float = 3.0) -> DataFrame:
    """Sessions whose experience per minute is over ``z`` standard deviations above their game's mean.

    Per-game mean and population standard deviation come from one
    aggregation; the small per-game table is joined back to the sessions.
    """
    s = sessions.filter(F.col("GameID").isNotNull() & F.col("ExperiencePoints").isNotNull()
                        & (F.col("minutes") > 0)).select(
        "SessionID", "GameID", "PlayerID", (F.col("ExperiencePoints") / F.col("minutes")).alias("rate"))
    stats = s.groupBy("GameID").agg(F.count(F.lit(1)).alias("_n"), F.avg("rate").alias("_m"),
                                    F.stddev_pop("rate").alias("_s"))
    stats = stats.filter((F.col("_n") >= min_sessions) & (F.col("_s") > 0))
    scored = s.join(stats, "GameID").withColumn("z_score", (F.col("rate") - F.col("_m")) / F.col("_s"))
    return scored.filter(F.col("z_score") > z).select(
        "SessionID", "GameID", "PlayerID", F.col("rate").alias("xp_per_minute"), "z_score")
