"""Game attribute history: SCD2 versions and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlake.operators.versions import GAME_ATTRIBUTES


def _record_order(attrs: list[str]) -> list:
    return [F.col("_landed_at").asc(), F.col("_file").asc()] + [F.col(a).asc_nulls_first() for a in attrs]


def games_history_scd2(games: DataFrame, attrs: list[str] | None = None) -> DataFrame:
    """One row per version of each game's attributes, with validity intervals.

    A record opens a version when its attributes differ (NULL equal to NULL)
    from the previous record of the same GameID in landing order.  A game
    has few records, so the per-game window is small.
    """
    attrs = attrs or GAME_ATTRIBUTES
    g = games.filter(F.col("GameID").isNotNull())
    w = Window.partitionBy("GameID").orderBy(*_record_order(attrs))
    changed = None
    for a in attrs:
        diff = ~F.col(a).eqNullSafe(F.lag(a).over(w))
        changed = diff if changed is None else (changed | diff)
    first = F.lag(F.lit(1)).over(w).isNull()
    versions = g.withColumn("_opens", first | changed).filter(F.col("_opens"))
    vw = Window.partitionBy("GameID").orderBy(*_record_order(attrs))
    return versions.select(
        "GameID", *attrs, F.col("_landed_at").alias("valid_from"),
        F.lead("_landed_at").over(vw).alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def asof_session_game_join(sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Attach to each session row the game record known when the row landed.

    Each game record is valid from its landing until the next record of the
    same GameID lands (same-instant ties resolve to the greater ``_file``, then
    greatest values).  Sessions meet the validity intervals in an equi-join
    on GameID with a range condition, so each session sees only its own
    game's few records; no per-game sort of sessions is needed.
    """
    g = games.filter(F.col("GameID").isNotNull())
    order = [F.col("_landed_at").asc(), F.col("_file").asc()] + [
        F.col(a).asc_nulls_first() for a in GAME_ATTRIBUTES]
    w = Window.partitionBy("GameID").orderBy(*order)
    intervals = g.select(
        F.col("GameID").alias("_gid"), *GAME_ATTRIBUTES,
        F.col("_landed_at").alias("game_landed_at"),
        F.lead("_landed_at").over(w).alias("_valid_to"))
    cond = ((F.col("GameID") == F.col("_gid"))
            & (F.col("_landed_at") >= F.col("game_landed_at"))
            & (F.col("_valid_to").isNull() | (F.col("_landed_at") < F.col("_valid_to"))))
    return sessions.join(intervals, cond, "left").select(
        *sessions.columns, *GAME_ATTRIBUTES, "game_landed_at")
