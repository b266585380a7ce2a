"""Data-quality reports over landed session and game records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questlake.functions import duration_minutes, parse_time
from questlake.functions import sql as _q
from questlake.schemas import SESSION_COLUMNS


def drop_volume_audit(sessions: DataFrame) -> DataFrame:
    """Per landed file version: records, distinct sessions and games, start range, is-latest flag."""
    start = parse_time("StartTime")
    per_version = sessions.groupBy("_file", "_landed_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("SessionID").alias("sessions"),
        F.countDistinct("GameID").alias("games"),
        F.min(start).alias("min_start"),
        F.max(start).alias("max_start"))
    latest = sessions.groupBy("_file").agg(F.max("_landed_at").alias("_latest"))
    return per_version.join(latest, "_file").withColumn(
        "is_latest", F.col("_landed_at") == F.col("_latest")).drop("_latest")


# Validation rules in alphabetical order of their names.
RULES = ("bad_end", "bad_level", "bad_start", "end_before_start", "negative_value",
         "null_game", "unknown_game")
# Numeric measures that must not be negative (Level has its own range rule).
NON_NEGATIVE = ["ExperiencePoints", "AchievementsUnlocked", "CurrencyEarned", "CurrencySpent",
                "QuestsCompleted", "EnemiesDefeated", "ItemsCollected", "Deaths",
                "DistanceTraveled", "ChatMessagesSent", "TeamEventsParticipated", "SkillLevelUp"]


def with_failed_rules(sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``reasons``: names of every failed data rule, alphabetical (empty if clean)."""
    known = games.filter(F.col("GameID").isNotNull()).select("GameID").distinct() \
        .withColumn("_known", F.lit(True))
    s = sessions.join(known, "GameID", "left").select(*sessions.columns, "_known")
    start, end = parse_time("StartTime"), parse_time("EndTime")
    negative = None
    for c in NON_NEGATIVE:
        cond = F.col(c) < 0
        negative = cond if negative is None else (negative | cond)
    checks = {
        "bad_end": F.col("EndTime").isNotNull() & end.isNull(),
        "bad_level": (F.col("Level") < 1) | (F.col("Level") > 100),
        "bad_start": start.isNull(),
        "end_before_start": end < start,
        "negative_value": negative,
        "null_game": F.col("GameID").isNull(),
        "unknown_game": F.col("GameID").isNotNull() & F.col("_known").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r))
                                        for r in RULES]))
    return s.withColumn("reasons", reasons).drop("_known")


def split_valid(sessions: DataFrame, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validated rows, quarantined rows with reasons); every row lands in exactly one."""
    checked = with_failed_rules(sessions, games)
    bad = F.size("reasons") > 0
    return checked.filter(~bad).drop("reasons"), checked.filter(bad)


def orphan_sessions(sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Sessions whose game is NULL or unknown, and whether a trimmed, lower-cased match exists."""
    ids = games.filter(F.col("GameID").isNotNull()).select("GameID")
    exact = ids.distinct().withColumn("_exact", F.lit(True))
    loose = ids.select(F.lower(F.trim("GameID")).alias("_norm")).distinct().withColumn(
        "_loose", F.lit(True))
    s = sessions.select("SessionID", "PlayerID", "GameID").join(exact, "GameID", "left")
    s = s.filter(F.col("GameID").isNull() | F.col("_exact").isNull())
    s = s.withColumn("_norm", F.lower(F.trim("GameID"))).join(loose, "_norm", "left")
    return s.select(
        "SessionID", "PlayerID", "GameID",
        F.when(F.col("GameID").isNull(), F.lit("null_game")).otherwise(F.lit("unknown_game"))
        .alias("reason"),
        F.when(F.col("GameID").isNotNull(), F.coalesce(F.col("_loose"), F.lit(False)))
        .cast("boolean").alias("matches_after_normalizing"))


def games_never_played(games: DataFrame, sessions: DataFrame) -> DataFrame:
    """Landed games that no session names with exactly the same text."""
    played = sessions.filter(F.col("GameID").isNotNull()).select("GameID").distinct()
    g = games.filter(F.col("GameID").isNotNull()).groupBy("GameID").agg(
        F.min("_landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("records"))
    return g.join(played, "GameID", "left_anti")


def duplicate_sessions(sessions: DataFrame) -> DataFrame:
    """SessionIDs landed more than once: rows, file versions, files and whether copies differ.

    Only SessionIDs with more than one row go through the distinct counts.
    """
    repeated = sessions.groupBy("SessionID").agg(F.count(F.lit(1)).alias("rows")).filter(
        F.col("rows") > 1)
    subset = sessions.join(repeated.select("SessionID"), "SessionID", "left_semi")
    record = F.to_json(F.struct(*[F.col(c) for c in SESSION_COLUMNS]))
    per_id = subset.groupBy("SessionID").agg(
        F.countDistinct("_file", "_landed_at").alias("versions"),
        F.countDistinct("_file").alias("files"),
        (F.min(record) != F.max(record)).alias("conflicting"))
    return repeated.join(per_id, "SessionID").select("SessionID", "rows", "versions", "files",
                                                     "conflicting")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, distinct non-NULL values, numeric range and longest text.

    The table is unpivoted to (column, value) so every column is profiled by
    the same two aggregations, whatever the number of columns.
    """
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType)
    entries = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        is_num = isinstance(f.dataType, numeric)
        is_text = isinstance(f.dataType, T.StringType)
        entries.append(F.struct(
            F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
            c.cast("string").alias("text"),
            (c.cast("double") if is_num else F.lit(None).cast("double")).alias("num"),
            (F.length(c) if is_text else F.lit(None).cast("int")).alias("len")))
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    base = long.groupBy("pos", "column_name").agg(
        F.sum(F.col("text").isNull().cast("long")).alias("null_count"),
        F.min("num").alias("min_value"), F.max("num").alias("max_value"),
        F.max("len").cast("int").alias("max_length"))
    distinct = long.filter(F.col("text").isNotNull()).select("pos", "text").distinct() \
        .groupBy("pos").agg(F.count(F.lit(1)).alias("distinct_count"))
    return base.join(distinct, "pos", "left").select(
        "column_name", "null_count",
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value", "max_value", "max_length")


def late_arriving_games(sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Sessions that landed before their game's first record, with the lag in hours."""
    first = games.filter(F.col("GameID").isNotNull()).groupBy("GameID").agg(
        F.min("_landed_at").alias("game_first_landed_at"))
    s = sessions.filter(F.col("GameID").isNotNull()).select(
        "SessionID", "GameID", F.col("_landed_at").alias("session_landed_at"))
    j = s.join(first, "GameID").filter(F.col("game_first_landed_at") > F.col("session_landed_at"))
    hours = (F.unix_micros("game_first_landed_at") - F.unix_micros("session_landed_at")) / 3.6e9
    return j.select("SessionID", "GameID", "session_landed_at", "game_first_landed_at",
                    hours.alias("wait_hours"))


def compare_tables(a: DataFrame, b: DataFrame, only_a: str, only_b: str) -> DataFrame:
    """Rows of two tables with equal columns, matching ones once, and ``found_in``: both, ``only_a`` or ``only_b``.

    NULL equals NULL; rows that occur n times match n times.
    """
    counted = (a.withColumn("_a", F.lit(1)).withColumn("_b", F.lit(0))
               .unionByName(b.withColumn("_a", F.lit(0)).withColumn("_b", F.lit(1)))
               .groupBy(*a.columns).agg(F.sum("_a").cast("int").alias("_a"), F.sum("_b").cast("int").alias("_b")))
    shared = F.least("_a", "_b")
    return counted.select(*a.columns, F.explode(F.concat(
        F.array_repeat(F.lit("both"), shared), F.array_repeat(F.lit(only_a), F.col("_a") - shared),
        F.array_repeat(F.lit(only_b), F.col("_b") - shared))).alias("found_in"))


def session_record_accounting(landed: DataFrame, games: DataFrame) -> DataFrame:
    """(landing_date, outcome, records): what became of every landed session record.

    The first outcome that applies counts.  replaced: a later version of its file landed; copy:
    it repeats a record of the same session in the same file version; superseded: the session
    landed again later, or at the same time in a greater file; unknown_game; open: it has no end;
    bad_times: a time can't be read, or the end comes before the start; usable: all others.
    """
    keys = ["SessionID", "_file", "_landed_at"]
    records = landed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("GameID", "StartTime", "EndTime")])
    newest = landed.groupBy("_file").agg(F.max("_landed_at").alias("newest"))
    records = records.join(newest, "_file").withColumn("replaced", F.col("_landed_at") < F.col("newest"))
    place = F.struct("_landed_at", "_file")
    last = records.where("NOT replaced").groupBy("SessionID").agg(F.max(place).alias("last"))
    known = games.where("GameID IS NOT NULL").select("GameID", F.lit(True).alias("known")).distinct()
    minutes = duration_minutes(parse_time("StartTime"), parse_time("EndTime"))
    outcome = (F.when(F.col("replaced"), "replaced").when(place < F.col("last"), "superseded").when(F.col("known").isNull(), "unknown_game")
               .when(F.col("EndTime").isNull(), "open").when(minutes.isNull() | (minutes < 0), "bad_times").otherwise("usable"))
    copies = F.when(F.col("replaced"), F.array(F.struct(outcome.alias("outcome"), F.col("copies").alias("records")))).otherwise(
        F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("bigint").alias("records")),
                F.struct(F.lit("copy").alias("outcome"), (F.col("copies") - 1).alias("records"))))
    return (records.join(last, "SessionID", "left").join(known, "GameID", "left")
            .select(F.to_date("_landed_at").alias("landing_date"), F.explode(copies).alias("c"))
            .groupBy("landing_date", "c.outcome").agg(F.sum("c.records").alias("records")).where("records > 0"))


#: Check SQL (DuckDB): every record's outcome, counted by landing day.
SESSION_RECORD_ACCOUNTING_SQL = f"""
WITH v AS (SELECT *, max(_landed_at) OVER (PARTITION BY _file) AS newest,
                  row_number() OVER (PARTITION BY SessionID, _file, _landed_at) AS copy FROM players_activity),
l AS (SELECT SessionID, max(struct_pack(t := _landed_at, f := _file)) AS last FROM v WHERE _landed_at = newest GROUP BY 1),
p AS (SELECT v.*, l.last, {_q.parse_time('StartTime')} AS s, {_q.parse_time('EndTime')} AS e FROM v LEFT JOIN l USING (SessionID))
SELECT _landed_at::DATE AS landing_date,
       CASE WHEN _landed_at < newest THEN 'replaced' WHEN copy > 1 THEN 'copy'
            WHEN struct_pack(t := _landed_at, f := _file) < last THEN 'superseded'
            WHEN GameID IS NULL OR GameID NOT IN (SELECT GameID FROM games_info WHERE GameID IS NOT NULL) THEN 'unknown_game'
            WHEN EndTime IS NULL THEN 'open' WHEN s IS NULL OR e IS NULL OR {_q.duration('s', 'e')} < 0 THEN 'bad_times'
            ELSE 'usable' END AS outcome, count(*) AS records
FROM p GROUP BY 1, 2"""
