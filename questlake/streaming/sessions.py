"""Streaming ingestion and reports over session records arriving as landed drops.

The source is a folder of Parquet drops read in arrival order (oldest file
first).  Sinks are Spark's file sink, whose commit log in the checkpoint
makes each micro-batch's output appear exactly once across stops and
restarts; stateful aggregation keeps its state in the same checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlake.functions import minutes_between, parse_time
from questlake.schemas import SESSIONS_LANDED
from questlake.sources.parquet import stored


def session_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed session rows as a stream, one or more drop files per micro-batch, oldest first."""
    return (spark.readStream.schema(SESSIONS_LANDED)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(source_dir))


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.processAllAvailable()
        query.stop()
    return query


def ingest_sessions(stream: DataFrame, table_path: str, checkpoint: str,
                    until_done: bool = True) -> StreamingQuery:
    """Append every streamed row, unchanged, to the bronze session table (exactly once)."""
    q = (stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).start(table_path))
    return _run(q, until_done)


def hourly_game_starts(stream: DataFrame) -> DataFrame:
    """Running count of sessions per GameID and hour of the parsed start time.

    No watermark is set, so a record is counted however late it lands; the
    state (one count per game and hour) lives in the checkpoint.
    """
    start = parse_time("StartTime")
    return (stream.withColumn("_start", start).filter(F.col("_start").isNotNull())
            .groupBy("GameID", F.window("_start", "1 hour").alias("_w"))
            .agg(F.count(F.lit(1)).alias("sessions"))
            .select("GameID", F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), "sessions"))


def write_hourly_game_starts(stream: DataFrame, results_path: str, checkpoint: str,
                             until_done: bool = True) -> StreamingQuery:
    """Keep a results table of :func:`hourly_game_starts` updated in place.

    Each micro-batch's updated (game, hour) counts replace the stored rows
    with the same key.  Every version of the table is written to a folder
    named by batch id.  A batch builds on the newest version before its own,
    so one replayed after a failure rewrites its folder with the same counts;
    readers take the newest complete version.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, results_path, before=batch_id)
        if previous is not None:
            keep = previous.join(batch.select("GameID", "window_start"),
                                 (previous["GameID"].eqNullSafe(batch["GameID"]))
                                 & (previous["window_start"] == batch["window_start"]), "left_anti")
            merged = keep.unionByName(batch)
        else:
            merged = batch
        merged.write.mode("overwrite").parquet(f"{results_path}/version={batch_id:012d}")

    q = (hourly_game_starts(stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(merge).start())
    return _run(q, until_done)


def latest_version(spark: SparkSession, results_path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version (of those before batch ``before``) of a versioned results table, or None."""
    from questlake.sources import fs
    if not fs.exists(spark, results_path):
        return None
    versions = sorted(p for p, _ in _dirs(spark, results_path) if "version=" in p)
    for path in reversed(versions):
        if before is not None and int(path.rsplit("version=", 1)[1]) >= before:
            continue
        if fs.exists(spark, path + "/_SUCCESS"):
            return spark.read.parquet(path)
    return None


def _dirs(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fsys = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [(s.getPath().toString(), 0) for s in fsys.listStatus(p) if s.isDirectory()]


def with_lateness(stream: DataFrame) -> DataFrame:
    """Add ``lateness_hours``: landing time minus the session end (or start when no end)."""
    ref = F.coalesce(parse_time("EndTime"), parse_time("StartTime"))
    return stream.withColumn("lateness_hours", minutes_between(ref, F.col("_landed_at")) / 60.0)


def split_late_sessions(stream: DataFrame, main_path: str, late_path: str, checkpoint: str,
                        late_hours: float = 24.0, until_done: bool = True) -> list[StreamingQuery]:
    """Route rows landing more than ``late_hours`` after the session to the late table.

    Two file-sink queries with their own checkpoints read the same source;
    the predicates are complementary (rows without an end or start time go to
    the main table), so each row lands in exactly one table.
    """
    x = with_lateness(stream)
    late = F.coalesce(F.col("lateness_hours") > late_hours, F.lit(False))
    q1 = (x.filter(late).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", checkpoint + "/late").start(late_path))
    q2 = (x.filter(~late).drop("lateness_hours").writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", checkpoint + "/main").start(main_path))
    for q in (q1, q2):
        _run(q, until_done)
    return [q1, q2]


def dedup_sessions(stream: DataFrame, delay: str = "7 days") -> DataFrame:
    """Drop repeated SessionIDs, keeping state only within a watermark on landing time.

    A repeat landing later than ``delay`` after the first copy is no longer
    recognised (its state has expired) and passes through; state size is
    bounded by the sessions landed within ``delay``.
    """
    return stream.withWatermark("_landed_at", delay).dropDuplicatesWithinWatermark(["SessionID"])


def write_deduplicated(stream: DataFrame, table_path: str, checkpoint: str, delay: str = "7 days",
                       until_done: bool = True) -> StreamingQuery:
    q = (dedup_sessions(stream, delay).writeStream.format("parquet").option("compression", "zstd").outputMode("append")
         .option("checkpointLocation", checkpoint).start(table_path))
    return _run(q, until_done)


def session_openings(stream: DataFrame) -> DataFrame:
    """Per SessionID: ``first``, its first landed row (ties to the smaller ``_file``), and ``closed_at``, when a row with an EndTime first landed.

    Both are running minima, kept for every session, as any may land again; use a state store on
    disk (``spark.sql.streaming.stateStore.providerClass``) where they don't fit into memory.
    """
    return stream.groupBy("SessionID").agg(
        F.min(F.struct(F.col("_landed_at").alias("opened_at"), "_file", "PlayerID", "GameID")).alias("first"),
        F.min(F.when(F.col("EndTime").isNotNull(), F.col("_landed_at"))).alias("closed_at"),
        F.max("_landed_at").alias("last_at"))


def write_stale_open_sessions(stream: DataFrame, table_path: str, checkpoint: str, until_done: bool = True,
                              after: dt.timedelta = dt.timedelta(hours=24)) -> StreamingQuery:
    """Keep a table of alerts: one for each session still open (no EndTime) so long ``after`` it first landed.

    The stream must come in landing order.  Landing time is the clock: an alert is raised once a
    row has landed after it is due, whichever session that row belongs to.  Sessions whose alert
    isn't due yet wait in a table next to the checkpoint, which has a version for each micro-batch.
    A batch replayed after a failure builds on the version before its own and writes the same
    alerts to the same folder, so each is raised exactly once.
    """
    waiting_path = f"{checkpoint}-waiting"
    alert_at = F.col("first.opened_at") + F.lit(after)

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = stored(batch, "changed-sessions")
        waiting = latest_version(session, waiting_path, before=batch_id)
        clock = changed.agg(F.max("last_at")).first()[0]
        before = None
        if waiting is not None:
            # A row without a first landing holds the clock of the batch before.
            before = waiting.where("first IS NULL").first()["last_at"]
            clock = max(filter(None, (before, clock)), default=None)
            again = changed.select(F.col("SessionID").alias("_again"))
            waiting = waiting.where("first IS NOT NULL").join(again, F.col("SessionID").eqNullSafe(F.col("_again")), "left_anti")
            changed = waiting.select(*changed.columns).unionByName(changed)
        # What was due before this batch has been settled by an earlier one.
        undecided = changed.where((F.col("closed_at").isNull() | (F.col("closed_at") > alert_at))
                                  & (F.lit(True) if before is None else alert_at >= F.lit(before)))
        due = alert_at < F.lit(clock)
        undecided.where(due).select("SessionID", "first.PlayerID", "first.GameID", "first.opened_at", alert_at.alias("alert_at")).write.mode(
            "overwrite").parquet(f"{table_path}/batch={batch_id}")
        now = session.range(1).select(*[(F.lit(clock) if f.name == "last_at" else F.lit(None)).cast(f.dataType).alias(f.name) for f in changed.schema])
        undecided.where(~due).unionByName(now).write.mode("overwrite").parquet(f"{waiting_path}/version={batch_id:012d}")

    q = (session_openings(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(watch).start())
    return _run(q, until_done)
