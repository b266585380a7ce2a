"""Approximate and model queries against exact answers computed here."""

import math

from pyspark.sql import functions as F

from questlake import jobs


def test_approx_daily_active_players_within_5_percent(spark, sf001):
    exact = {r.activity_date: r.active_players for r in jobs.daily_active_players(spark, sf001).collect()}
    est = {r.activity_date: r.active_players_est
           for r in jobs.approx_daily_active_players(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_error(spark, sf001):
    s = jobs.sessions_parsed(spark, sf001).filter(F.col("minutes").isNotNull() & F.col("GameID").isNotNull())
    values = {}
    for r in s.select("GameID", "minutes").collect():
        values.setdefault(r.GameID, []).append(r.minutes)
    for r in jobs.approx_duration_quantiles(spark, sf001).collect():
        v = sorted(values[r.GameID])
        n = len(v)
        assert r.sessions == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in v if x < est)
            at_or_below = sum(1 for x in v if x <= est)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_minhash_pairs_against_brute_force(spark, sf001):
    pg = jobs.latest_sessions(spark, sf001).filter(F.col("GameID").isNotNull()) \
        .select("PlayerID", "GameID").distinct().collect()
    sets = {}
    for r in pg:
        sets.setdefault(r.PlayerID, set()).add(r.GameID)
    sets = {p: g for p, g in sets.items() if len(g) >= 5}
    players = sorted(sets)
    truth = {}
    for i, a in enumerate(players):
        for b in players[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            truth[(a, b)] = j
    got = {(r.PlayerID_a, r.PlayerID_b): r.jaccard_est
           for r in jobs.player_similarity_minhash(spark, sf001).collect()}
    high = [p for p, j in truth.items() if j >= 0.9]
    assert sum(1 for p in high if p in got) >= math.ceil(0.95 * len(high))
    assert all(truth[p] >= 0.6 and abs(est - truth[p]) <= 0.1 for p, est in got.items())


def test_components_against_union_find(spark, sf001):
    pairs = jobs.game_coplay_pairs(spark, sf001).filter(F.col("shared_players") >= 20).collect()
    games = [r.GameID for r in jobs.latest_sessions(spark, sf001).filter(F.col("GameID").isNotNull())
             .select("GameID").distinct().collect()]
    parent = {g: g for g in games}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for r in pairs:
        a, b = find(r.GameID_a), find(r.GameID_b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    want = {g: find(g) for g in games}
    got = {r.GameID: r.component_id for r in jobs.game_coplay_components(spark, sf001).collect()}
    assert got == want


def test_xp_regression_matches_numpy(spark, sf001):
    import numpy as np
    rows = jobs.sessions_parsed(spark, sf001).filter(
        (F.col("minutes") > 0) & F.col("ExperiencePoints").isNotNull() & F.col("QuestsCompleted").isNotNull()
        & F.col("EnemiesDefeated").isNotNull()).select(
        "minutes", "QuestsCompleted", "EnemiesDefeated", "ExperiencePoints").collect()
    x = np.array([[1.0, r[0], r[1], r[2]] for r in rows])
    y = np.array([r[3] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    got = {r.term: r.coefficient for r in jobs.xp_rate_regression(spark, sf001).collect()}
    want = dict(zip(["intercept", "SessionDuration", "QuestsCompleted", "EnemiesDefeated"], beta))
    want["r_squared"] = r2
    assert all(math.isclose(got[k], want[k], rel_tol=1e-6, abs_tol=1e-6) for k in want)


def test_stratified_sample_is_repeatable_and_sized(spark, sf001):
    a = jobs.stratified_session_sample(spark, sf001, seed=5, fractions={"FPS": 0.5})
    b = jobs.stratified_session_sample(spark, sf001.replace("sf0.01", "sf0.01"), seed=5,
                                       fractions={"FPS": 0.5})
    assert sorted(r.SessionID for r in a.collect()) == sorted(r.SessionID for r in b.collect())
    n = jobs.latest_sessions(spark, sf001).join(
        spark.read.parquet(f"{sf001}/games_info.parquet").filter("Genre = 'FPS'").select("GameID").distinct(),
        "GameID", "left_semi").count()
    kept = a.filter("Genre = 'FPS'").count()
    assert abs(kept - n * 0.5) <= 4 * math.sqrt(n * 0.25) + 1


def test_sample_fraction_of_the_null_stratum(spark):
    from questlake.operators.sampling import stratified_sample
    rows = spark.createDataFrame([(i, None if i % 2 else "FPS") for i in range(40)], "id long, genre string")
    kept = stratified_sample(rows, "genre", "id", fractions={None: 1.0, "FPS": 0.0})
    assert sorted(r.id for r in kept.collect()) == list(range(1, 40, 2))


def test_every_session_is_either_valid_or_quarantined(spark, odd):
    from questlake.operators.quality import split_valid
    sessions, games = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("players_activity", "games_info"))
    valid, quarantined = split_valid(sessions, games)
    assert valid.count() + quarantined.count() == sessions.count()
    assert jobs.validate_sessions(spark, odd).exceptAll(quarantined).count() == 0
