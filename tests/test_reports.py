"""Silver cleaning and gold reports against their check SQL."""

import pytest

from questlake import jobs
from questlake.operators import cleaning, reports, versions
from tests.conftest import assert_same_rows

CASES = [
    ("session_metrics", reports.SESSION_METRICS_SQL),
    ("game_genre_metrics", reports.GAME_GENRE_METRICS_SQL),
    ("player_level_metrics", reports.PLAYER_LEVEL_METRICS_SQL),
    ("genre_level_metrics", reports.GENRE_LEVEL_METRICS_SQL),
    ("join_activity_games", reports.JOIN_ACTIVITY_GAMES_SQL),
    ("normalize_rating", cleaning.NORMALIZE_RATING_SQL),
    ("band_level", cleaning.BAND_LEVEL_SQL),
    ("parse_session_times", cleaning.PARSE_SESSION_TIMES_SQL),
    ("session_duration", cleaning.SESSION_DURATION_SQL),
    ("dedup_games", cleaning.DEDUP_GAMES_SQL),
    ("clean_games", cleaning.CLEAN_GAMES_SQL),
    ("clean_activities", cleaning.CLEAN_ACTIVITIES_SQL),
    ("latest_file_versions", versions.LATEST_FILE_VERSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_report_sql(spark, name, sql, scale):
    from tests.conftest import tables_dir
    d = tables_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, d), sql, d)


def test_order_by_duration_is_descending_nulls_last(spark, sf001):
    rows = jobs.order_by_duration(spark, sf001).collect()
    values = [r["Avg_SessionDuration_minutes"] for r in rows]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert all(v is None for v in values[len(present):])
