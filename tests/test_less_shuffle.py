"""Joins and merges that send few whole rows between tasks, with the same results."""

import datetime as dt

from pyspark.sql import functions as F

from questlake import jobs
from questlake.operators import engagement, versions
from questlake.plans import incremental
from questlake.streaming import sessions as streams


def test_rows_of_latest_files_are_not_shuffled(spark):
    rows = spark.range(20000).select(F.concat(F.lit("file-"), F.col("id") % 3).alias("_file"), F.timestamp_seconds(F.col("id") % 2).alias("_landed_at"), "id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        latest = versions.latest_file_versions(rows)
        assert "Exchange hashpartitioning" not in latest._jdf.queryExecution().executedPlan().toString()
        assert latest.count() == 10000 and {r[0] for r in latest.select(F.col("id") % 2).distinct().collect()} == {1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rolling_players_hold_no_sets(spark):
    days = {"a": (1, 3, 12), "b": (3,), "c": (9, 10), None: (3, 20)}
    rows = [(p, dt.datetime(2024, 5, d, 12)) for p, played in days.items() for d in played for _ in range(2)]
    rolling = engagement.rolling_7day_active_players(spark.createDataFrame(rows, "PlayerID string, start timestamp"))
    assert "distinct" not in rolling._jdf.queryExecution().executedPlan().toString()
    assert sorted((r[0].day, *r[1:]) for r in rolling.collect()) == [(1, 1, 1), (3, 3, 2), (9, 1, 3), (10, 1, 1), (12, 1, 2), (20, 1, 0)]


def test_upsert_compares_only_rows_with_repeated_keys(spark, monkeypatch):
    day = dt.datetime(2024, 5, 1)
    compared, latest_by_key = [], versions.latest_by_key
    monkeypatch.setattr(versions, "latest_by_key", lambda rows, *how: compared.append(rows.count()) or latest_by_key(rows, *how))
    store = jobs.new_store(spark, "test-upsert")
    for batch in ([("a", 1, 2, "f"), ("b", 1, 0, "f"), ("b", 2, 1, "e"), (None, 1, 0, "f")],
                  [("a", 2, 1, "g"), ("b", 3, 1, "f"), ("c", 1, 0, "f"), (None, 2, 0, "f")]):
        rows = spark.createDataFrame([(k, v, day + dt.timedelta(days=d), f) for k, v, d, f in batch], "key string, value int, _landed_at timestamp, _file string")
        table = incremental.upsert_table(store, "silver", "values", rows, "key", ["_landed_at", "_file"])
    assert compared == [2, 0]
    assert {(r.key, r.value) for r in table.collect()} == {("a", 1), ("b", 3), ("c", 1), (None, 1)} and table.count() == 4


def test_deduplicated_stream_is_well_compressed(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/players_activity.parquet").limit(100).write.parquet(str(tmp_path / "drops"))
    streams.write_deduplicated(streams.session_stream(spark, str(tmp_path / "drops")), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    names = [p.name for p in (tmp_path / "table").glob("part-*")]
    assert names and all(name.endswith(".zstd.parquet") for name in names)
