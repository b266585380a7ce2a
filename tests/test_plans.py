"""Physical plan shapes: built-in expressions only, no needless shuffles, pruned scans."""

import pytest

from questlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_activities", "session_metrics", "game_genre_metrics",
                                  "session_gaps", "concurrent_sessions_peak", "scan_json_array",
                                  "landing_schema_drift", "validate_sessions", "playmode_metrics"])
def test_no_python_udf(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_silver_cleaning_does_not_shuffle(spark, sf001):
    assert "Exchange" not in _plan(jobs.clean_activities(spark, sf001))


def test_session_metrics_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.session_metrics(spark, sf001))
    assert "ReadSchema" in plan or "Scan parquet" in plan
    assert "PlayerID" not in plan and "ChatMessagesSent" not in plan
