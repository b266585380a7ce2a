"""Runnable jobs: each takes a session and the folder holding the landed tables.

The folder holds ``games_info.parquet``, ``players_activity.parquet`` and
``landing_json.parquet``.  Every job returns a lazy DataFrame; nothing is
collected.  Jobs pin the session time zone to UTC because all times and days
in the data model are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questlake.operators import (
    business,
    cleaning,
    concurrency,
    distributions,
    engagement,
    graph,
    history,
    models,
    quality,
    rankings,
    recommendations,
    reports,
    sampling,
    sequences,
    versions,
)
from questlake.plans import layers
from questlake.session import run_folder, use_utc
from questlake.sources import landing
from questlake.sources.parquet import read_table
from questlake.sources.tables import TableStore


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "players_activity")


def _games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "games_info")


def current_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session rows of the latest version of each landing file."""
    return versions.latest_file_versions(_sessions(spark, tables_dir))


def current_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game rows of the latest version of each landing file."""
    return versions.latest_file_versions(_games(spark, tables_dir))


def latest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per SessionID, the latest landed."""
    return versions.latest_sessions(_sessions(spark, tables_dir))


def silver_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_activities(current_sessions(spark, tables_dir))


def silver_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_games(current_games(spark, tables_dir))


# --- silver transforms over every landed row ---------------------------------

def normalize_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_rating(_games(spark, tables_dir))


def band_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.band_level(_sessions(spark, tables_dir))


def parse_session_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_session_times(_sessions(spark, tables_dir))


def session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = cleaning.parse_session_times(_sessions(spark, tables_dir))
    return cleaning.session_duration(parsed).select(
        "SessionID", "StartTime", "EndTime", "SessionDuration")


def dedup_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedup_games(_games(spark, tables_dir))


def clean_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_games(_games(spark, tables_dir))


def clean_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_activities(_sessions(spark, tables_dir))


def latest_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_sessions(spark, tables_dir)


def join_activity_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = cleaning.clean_games(_games(spark, tables_dir))
    return reports.join_activity_games(_sessions(spark, tables_dir), games)


# --- gold reports -------------------------------------------------------------

def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_metrics(silver_sessions(spark, tables_dir))


def game_genre_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.game_genre_metrics(silver_sessions(spark, tables_dir),
                                      silver_games(spark, tables_dir))


def player_level_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.player_level_metrics(silver_sessions(spark, tables_dir))


def order_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_by_duration(game_genre_metrics(spark, tables_dir))


def genre_level_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.genre_level_metrics(silver_sessions(spark, tables_dir),
                                       silver_games(spark, tables_dir))


# --- reports over one row per SessionID ---------------------------------------

def sessions_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest row per SessionID with parsed ``start``/``end`` and ``minutes``."""
    return cleaning.parsed_sessions(latest_sessions(spark, tables_dir))


def sessions_with_game(spark: SparkSession, tables_dir: str, how: str = "left") -> DataFrame:
    """Parsed latest sessions with their game's latest record attached."""
    return versions.attach_latest_game(sessions_parsed(spark, tables_dir),
                                       _games(spark, tables_dir), how=how)


def player_game_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.player_game_summary(sessions_parsed(spark, tables_dir))


def daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_active_players(sessions_parsed(spark, tables_dir))


def approx_daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.approx_daily_active_players(sessions_parsed(spark, tables_dir))


def rolling_7day_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.rolling_7day_active_players(sessions_parsed(spark, tables_dir))


def game_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.game_daily_metrics(sessions_parsed(spark, tables_dir))


def player_lifetime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.player_lifetime_stats(sessions_parsed(spark, tables_dir))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.retention_cohorts(sessions_parsed(spark, tables_dir))


def play_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.play_streaks(sessions_parsed(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.weekday_hour_heatmap(sessions_parsed(spark, tables_dir))


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.session_gaps(sessions_parsed(spark, tables_dir))


def level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.level_transitions(sessions_parsed(spark, tables_dir))


def level_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.level_regressions(sessions_parsed(spark, tables_dir))


def concurrent_sessions_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.concurrent_sessions_peak(sessions_parsed(spark, tables_dir))


def hourly_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.hourly_concurrency(sessions_parsed(spark, tables_dir))


def overlapping_player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.overlapping_player_sessions(sessions_parsed(spark, tables_dir))


def duration_percentiles_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.duration_percentiles_by_genre(
        sessions_with_game(spark, tables_dir, how="inner"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.approx_duration_quantiles(sessions_parsed(spark, tables_dir))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.duration_histogram(sessions_with_game(spark, tables_dir))


def landing_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.landing_delay_profile(cleaning.parsed_sessions(_sessions(spark, tables_dir)))


def session_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.session_outliers(sessions_parsed(spark, tables_dir))


def top_players_by_xp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_players_by_xp(latest_sessions(spark, tables_dir))


def top_games_by_playtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_games_by_playtime(sessions_parsed(spark, tables_dir))


def achievement_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.achievement_leaderboard(latest_sessions(spark, tables_dir))


def publisher_weekly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.publisher_weekly_rank(sessions_with_game(spark, tables_dir, how="inner"))


def whale_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.whale_players(latest_sessions(spark, tables_dir))


def approx_top_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.approx_top_games(_sessions(spark, tables_dir))


def publisher_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.publisher_metrics(sessions_with_game(spark, tables_dir, how="inner"))


def genre_playmode_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.genre_playmode_cube(sessions_with_game(spark, tables_dir))


def level_band_rating_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.level_band_rating_pivot(sessions_with_game(spark, tables_dir, how="inner"))


def economy_balance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.economy_balance_daily(sessions_with_game(spark, tables_dir))


def afk_share_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.afk_share_by_game(latest_sessions(spark, tables_dir))


def session_funnel_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.session_funnel_by_activity(latest_sessions(spark, tables_dir))


def playmode_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.playmode_metrics(sessions_parsed(spark, tables_dir))


def release_age_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.release_age_engagement(sessions_with_game(spark, tables_dir, how="inner"))


# --- data quality ---------------------------------------------------------------

def drop_volume_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.drop_volume_audit(_sessions(spark, tables_dir))


def session_record_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.session_record_accounting(_sessions(spark, tables_dir), _games(spark, tables_dir))


def validate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean rows to silver.valid_sessions and the others, with reasons, to silver.quarantined_sessions."""
    valid, quarantined = quality.split_valid(_sessions(spark, tables_dir), _games(spark, tables_dir))
    store = new_store(spark, "validation")
    store.overwrite("silver", "valid_sessions", valid)
    return store.overwrite("silver", "quarantined_sessions", quarantined)


def orphan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_sessions(latest_sessions(spark, tables_dir), _games(spark, tables_dir))


def games_never_played(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.games_never_played(_games(spark, tables_dir), _sessions(spark, tables_dir))


def duplicate_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_sessions(_sessions(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_profile(_sessions(spark, tables_dir))


def late_arriving_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arriving_games(latest_sessions(spark, tables_dir), _games(spark, tables_dir))


# --- history, graph, models, sampling --------------------------------------------

def games_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.games_history_scd2(_games(spark, tables_dir))


def asof_session_game_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.asof_session_game_join(_sessions(spark, tables_dir), _games(spark, tables_dir))


def game_coplay_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.game_coplay_pairs(latest_sessions(spark, tables_dir))


def game_coplay_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.game_coplay_components(latest_sessions(spark, tables_dir))


def player_similarity_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.player_similarity_minhash(latest_sessions(spark, tables_dir))


def next_game_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendations.next_games(_sessions(spark, tables_dir), _games(spark, tables_dir))


def frequent_game_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.frequent_game_sequences(sessions_parsed(spark, tables_dir))


def xp_rate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.xp_rate_regression(sessions_parsed(spark, tables_dir))


def player_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.player_segments(sessions_parsed(spark, tables_dir))


def churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.churn_model(sessions_parsed(spark, tables_dir))


def stratified_session_sample(spark: SparkSession, tables_dir: str, seed: int = 42,
                              fractions: dict | None = None) -> DataFrame:
    s = versions.attach_latest_game(latest_sessions(spark, tables_dir), _games(spark, tables_dir),
                                    columns=["Genre"])
    cols = _sessions(spark, tables_dir).columns
    return sampling.stratified_sample(s.select(*cols, "Genre"), "Genre", "SessionID", seed, fractions)


# --- landed files, layer tables and refreshes -------------------------------------

def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(use_utc(spark), tables_dir, "landing_json")


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """A lakehouse in a fresh run folder under the shared folder, with its own databases."""
    folder = run_folder(spark, purpose)
    namespace = "ql_" + folder.rsplit("-", 1)[-1] + "_"
    return TableStore(spark, folder, namespace=namespace)


def scan_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.scan_json_array(_landing(spark, tables_dir))


def quarantine_corrupt_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write loadable files to bronze.loadable_files and the others, with a reason, to bronze.quarantined_files."""
    good, bad = landing.quarantine_corrupt_files(_landing(spark, tables_dir))
    store = new_store(spark, "quarantine")
    store.overwrite("bronze", "loadable_files", good)
    return store.overwrite("bronze", "quarantined_files", bad)


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_schema_drift(_landing(spark, tables_dir))


def bronze_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.refresh_bronze(new_store(spark, "bronze"), _landing(spark, tables_dir))


def bronze_keep_new_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.refresh_bronze_with_new_fields(new_store(spark, "new-fields"), _landing(spark, tables_dir))


def _silver_store(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> TableStore:
    store = store or new_store(spark, "silver")
    layers.load_bronze_tables(store, _games(spark, tables_dir), _sessions(spark, tables_dir))
    return store


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.refresh_silver(_silver_store(spark, tables_dir))


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _silver_store(spark, tables_dir)
    layers.refresh_silver(store)
    return layers.refresh_gold(store)


def lakehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.refresh_lakehouse(new_store(spark, "lakehouse"), _landing(spark, tables_dir))


def sql_over_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the databases bronze, silver and gold, and count the rows of their tables by SQL."""
    store = _silver_store(spark, tables_dir, TableStore(spark, run_folder(spark, "layers")))
    layers.refresh_silver(store)
    layers.refresh_gold(store)
    return store.table_counts()


def overwrite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_store(spark, "tables").overwrite("bronze", "players_activity",
                                                _sessions(spark, tables_dir))


def write_landing_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "landing")
    landing.write_landing_json(current_sessions(spark, tables_dir), root)
    files = landing.read_landing_files(spark, root)
    return landing.parse_records(files, landing.SESSION_FIELDS, keep=("path",)).drop("_corrupt_record")


def scan_landing_glob(spark: SparkSession, tables_dir: str, pattern: str = "Players/*/*.json") -> DataFrame:
    return landing.scan_landing_glob(current_sessions(spark, tables_dir), pattern)
