"""Layer refreshes over the landed tables and landed files."""

from pyspark.sql import functions as F

from questlake import jobs
from questlake.operators import reports
from tests.conftest import assert_same_rows, normalized


def test_silver_keeps_one_row_per_current_row(spark, sf001):
    silver = jobs.silver_refresh(spark, sf001)
    assert silver.count() == jobs.current_sessions(spark, sf001).count()
    assert "SessionDuration" in silver.columns and dict(silver.dtypes)["Level"] == "string"


def test_gold_equals_in_memory_report(spark, sf001):
    assert_same_rows(jobs.gold_refresh(spark, sf001), reports.GAME_GENRE_METRICS_SQL, sf001)


def test_lakehouse_rerun_changes_nothing(spark, sf001):
    a = jobs.lakehouse_refresh(spark, sf001).collect()
    b = jobs.lakehouse_refresh(spark, sf001).collect()
    assert normalized(a) == normalized(b) and len(a) > 0


def test_bronze_from_landing_keeps_latest_versions(spark, sf001):
    bronze = jobs.bronze_refresh(spark, sf001)
    files = spark.read.parquet(f"{sf001}/landing_json.parquet")
    players = files.filter(F.col("path").startswith("Players/"))
    latest = players.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    scanned = jobs.scan_json_array(spark, sf001).join(latest, ["path", "landed_at"], "left_semi")
    assert bronze.count() == scanned.count()


def test_sql_over_layers(spark, sf001):
    rows = {(r.database, r.table_name): r.row_count for r in jobs.sql_over_layers(spark, sf001).collect()}
    assert rows[("bronze", "players_activity")] == rows[("silver", "players_activity")]
    assert rows[("gold", "session_metrics")] == 1
    assert len(rows) == 7
