"""Check SQL (DuckDB) for the session reports, used to check the Spark jobs.

Each constant states what one report returns, over views named like the
landed tables; the tests run it and compare with the Spark job.
"""

from __future__ import annotations

from questlake.functions import sql as q
from questlake.functions.columns import _FULL_WIDTH, _HALF_WIDTH

_S = q.parsed(q.LATEST_SESSIONS)
_SG = (f"(SELECT s.*, g.Publisher, g.Rating, g.Genre, g.Game_Length, g.ReleaseDate "
       f"FROM {_S} s LEFT JOIN {q.LATEST_GAMES} g ON s.GameID = g.GameID)")
_SGI = (f"(SELECT s.*, g.Publisher, g.Rating, g.Genre, g.Game_Length, g.ReleaseDate "
        f"FROM {_S} s JOIN {q.LATEST_GAMES} g ON s.GameID = g.GameID)")

PLAYER_GAME_SUMMARY_SQL = f"""
SELECT PlayerID, GameID, count(*) AS sessions, sum(minutes) AS total_minutes,
       sum(ExperiencePoints) AS total_xp, min(start) AS first_start, max(start) AS last_start
FROM {_S} s GROUP BY PlayerID, GameID"""

DAILY_ACTIVE_PLAYERS_SQL = f"""
SELECT CAST(start AS DATE) AS activity_date, count(DISTINCT PlayerID) AS active_players,
       count(*) AS sessions
FROM {_S} s WHERE start IS NOT NULL GROUP BY 1"""

ROLLING_7DAY_ACTIVE_PLAYERS_SQL = f"""
WITH p AS (SELECT DISTINCT PlayerID, CAST(start AS DATE) AS d FROM {_S} s WHERE start IS NOT NULL),
days AS (SELECT DISTINCT d FROM p)
SELECT days.d AS activity_date,
       (SELECT count(*) FROM p WHERE p.d = days.d) AS active_players_1d,
       (SELECT count(DISTINCT PlayerID) FROM p WHERE p.d BETWEEN days.d - 6 AND days.d) AS active_players_7d
FROM days"""

GAME_DAILY_METRICS_SQL = f"""
SELECT GameID, CAST(start AS DATE) AS activity_date, count(*) AS sessions,
       count(DISTINCT PlayerID) AS players, sum(minutes) AS total_minutes, avg(minutes) AS avg_minutes,
       sum(QuestsCompleted)::BIGINT AS quests
FROM {_S} s WHERE start IS NOT NULL GROUP BY 1, 2"""

PLAYER_LIFETIME_STATS_SQL = f"""
SELECT PlayerID, count(*) AS sessions, count(DISTINCT GameID) AS games, min(start) AS first_start,
       max(start) AS last_start, sum(minutes) AS total_minutes, sum(ExperiencePoints) AS total_xp,
       max(Level) AS max_level,
       coalesce(sum(CurrencyEarned), 0) - coalesce(sum(CurrencySpent), 0) AS net_currency
FROM {_S} s GROUP BY PlayerID"""

RETENTION_COHORTS_SQL = f"""
WITH p AS (SELECT DISTINCT PlayerID, CAST(start AS DATE) AS d FROM {_S} s WHERE start IS NOT NULL),
c AS (SELECT PlayerID, min(d) AS cohort_date FROM p GROUP BY PlayerID)
SELECT c.cohort_date, count(DISTINCT c.PlayerID) AS players,
       count(DISTINCT CASE WHEN p.d = c.cohort_date + 1 THEN c.PlayerID END) AS day1,
       count(DISTINCT CASE WHEN p.d = c.cohort_date + 7 THEN c.PlayerID END) AS day7,
       count(DISTINCT CASE WHEN p.d = c.cohort_date + 14 THEN c.PlayerID END) AS day14
FROM c JOIN p ON p.PlayerID = c.PlayerID GROUP BY c.cohort_date"""

PLAY_STREAKS_SQL = f"""
WITH p AS (SELECT DISTINCT PlayerID, CAST(start AS DATE) AS d FROM {_S} s WHERE start IS NOT NULL),
i AS (SELECT PlayerID, d, d - CAST(row_number() OVER (PARTITION BY PlayerID ORDER BY d) AS INTEGER) AS g FROM p),
r AS (SELECT PlayerID, count(*)::INTEGER AS longest_streak, min(d) AS streak_start, max(d) AS streak_end
      FROM i GROUP BY PlayerID, g)
SELECT PlayerID, longest_streak, streak_start, streak_end FROM (
  SELECT *, row_number() OVER (PARTITION BY PlayerID ORDER BY longest_streak DESC, streak_start) AS rn
  FROM r) WHERE rn = 1"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT isodow(start)::INTEGER AS weekday, hour(start)::INTEGER AS hour, count(*) AS sessions,
       sum(round(minutes * 60)::BIGINT) / 60.0::DOUBLE / nullif(count(minutes), 0) AS avg_minutes
FROM {_S} s WHERE start IS NOT NULL GROUP BY 1, 2"""

_ORDERED = f"""(SELECT *, lead(SessionID) OVER w AS next_SessionID, lead(start) OVER w AS next_start,
       lead(Level) OVER w AS next_Level
FROM {_S} s WHERE start IS NOT NULL WINDOW w AS (PARTITION BY PlayerID ORDER BY start, SessionID))"""

SESSION_GAPS_SQL = f"""
SELECT PlayerID, SessionID, next_SessionID, {q.minutes_between('"end"', 'next_start')} AS gap_minutes
FROM {_ORDERED} o WHERE next_SessionID IS NOT NULL"""

LEVEL_TRANSITIONS_SQL = f"""
WITH t AS (SELECT {q.band('Level')} AS from_band, {q.band('next_Level')} AS to_band, count(*) AS transitions
           FROM {_ORDERED} o WHERE next_SessionID IS NOT NULL GROUP BY 1, 2)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_band) AS share FROM t"""

LEVEL_REGRESSIONS_SQL = f"""
SELECT PlayerID, next_SessionID AS SessionID, SessionID AS previous_SessionID,
       Level AS previous_level, next_Level AS level
FROM {_ORDERED} o WHERE Level IS NOT NULL AND next_Level IS NOT NULL AND next_Level < Level"""

_VALID = f"(SELECT * FROM {_S} s WHERE start IS NOT NULL AND \"end\" IS NOT NULL AND \"end\" > start)"

CONCURRENT_SESSIONS_PEAK_SQL = f"""
WITH e AS (SELECT GameID, start AS t, 1 AS d FROM {_VALID} v WHERE GameID IS NOT NULL
           UNION ALL SELECT GameID, "end", -1 FROM {_VALID} v WHERE GameID IS NOT NULL),
n AS (SELECT GameID, t, sum(d) AS d FROM e GROUP BY GameID, t),
r AS (SELECT GameID, t, sum(d) OVER (PARTITION BY GameID ORDER BY t) AS open FROM n)
SELECT GameID, open::BIGINT AS peak_concurrent, t AS peak_at FROM (
  SELECT *, row_number() OVER (PARTITION BY GameID ORDER BY open DESC, t) AS rn FROM r) WHERE rn = 1"""

OVERLAPPING_PLAYER_SESSIONS_SQL = f"""
SELECT a.PlayerID, least(a.SessionID, b.SessionID) AS SessionID_a,
       greatest(a.SessionID, b.SessionID) AS SessionID_b,
       {q.minutes_between('greatest(a.start, b.start)', 'least(a."end", b."end")')} AS overlap_minutes
FROM {_VALID} a JOIN {_VALID} b ON a.PlayerID = b.PlayerID AND a.SessionID < b.SessionID
 AND a.start < b."end" AND b.start < a."end" """

DURATION_PERCENTILES_BY_GENRE_SQL = f"""
SELECT Genre, count(*) AS sessions, quantile_cont(minutes, 0.5) AS p50, quantile_cont(minutes, 0.9) AS p90
FROM {_SGI} s WHERE minutes IS NOT NULL GROUP BY Genre"""

DURATION_HISTOGRAM_SQL = f"""
SELECT Genre, (30 * floor(minutes / 30))::DOUBLE AS bin_start_minutes, count(*) AS sessions
FROM {_SG} s WHERE minutes IS NOT NULL GROUP BY 1, 2"""

_ALL = q.parsed("players_activity")
LANDING_DELAY_PROFILE_SQL = f"""
WITH d AS (SELECT CAST(_landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date,
                  {q.minutes_between('coalesce("end", start)', "(_landed_at AT TIME ZONE 'UTC')")} AS delay
           FROM {_ALL} a)
SELECT landing_date, count(*) AS records, count(*) FILTER (WHERE delay > 1440) AS late_records,
       max(delay) / 60.0 AS max_delay_hours, quantile_cont(delay, 0.5) AS median_delay_minutes
FROM d GROUP BY landing_date"""

SESSION_OUTLIERS_SQL = f"""
WITH r AS (SELECT SessionID, GameID, PlayerID, ExperiencePoints / minutes AS rate FROM {_S} s
           WHERE GameID IS NOT NULL AND ExperiencePoints IS NOT NULL AND minutes > 0),
g AS (SELECT GameID, count(*) AS n, avg(rate) AS m, stddev_pop(rate) AS sd FROM r GROUP BY GameID)
SELECT r.SessionID, r.GameID, r.PlayerID, r.rate AS xp_per_minute, (r.rate - g.m) / g.sd AS z_score
FROM r JOIN g ON r.GameID = g.GameID WHERE g.n >= 30 AND g.sd > 0 AND (r.rate - g.m) / g.sd > 3"""

TOP_PLAYERS_BY_XP_SQL = f"""
SELECT GameID, rank::INTEGER AS rank, PlayerID, total_xp FROM (
  SELECT *, row_number() OVER (PARTITION BY GameID ORDER BY total_xp DESC, PlayerID) AS rank FROM (
    SELECT GameID, PlayerID, sum(ExperiencePoints) AS total_xp FROM {q.LATEST_SESSIONS} s
    WHERE GameID IS NOT NULL GROUP BY 1, 2) WHERE total_xp IS NOT NULL) WHERE rank <= 10"""

TOP_GAMES_BY_PLAYTIME_SQL = f"""
SELECT rank::INTEGER AS rank, GameID, total_minutes, sessions FROM (
  SELECT *, row_number() OVER (ORDER BY total_minutes DESC, GameID) AS rank FROM (
    SELECT GameID, sum(minutes) AS total_minutes, count(*) AS sessions FROM {_S} s
    WHERE GameID IS NOT NULL AND minutes IS NOT NULL GROUP BY GameID)) WHERE rank <= 20"""

ACHIEVEMENT_LEADERBOARD_SQL = f"""
SELECT GameID, PlayerID, achievements, place::INTEGER AS place FROM (
  SELECT *, dense_rank() OVER (PARTITION BY GameID ORDER BY achievements DESC) AS place FROM (
    SELECT GameID, PlayerID, coalesce(sum(AchievementsUnlocked), 0)::BIGINT AS achievements
    FROM {q.LATEST_SESSIONS} s WHERE GameID IS NOT NULL GROUP BY 1, 2)) WHERE place <= 3"""

PUBLISHER_WEEKLY_RANK_SQL = f"""
SELECT week_start, Publisher, total_minutes,
       dense_rank() OVER (PARTITION BY week_start ORDER BY total_minutes DESC)::INTEGER AS place FROM (
  SELECT CAST(date_trunc('week', start) AS DATE) AS week_start, trim(Publisher) AS Publisher,
         sum(minutes) AS total_minutes
  FROM {_SGI} s WHERE start IS NOT NULL AND minutes IS NOT NULL GROUP BY 1, 2)"""

WHALE_PLAYERS_SQL = f"""
WITH p AS (SELECT PlayerID, coalesce(sum(CurrencySpent), 0) AS total_spent, count(*) AS sessions
           FROM {q.LATEST_SESSIONS} s GROUP BY PlayerID),
k AS (SELECT ceil(count(*) / 100.0) AS k FROM p),
t AS (SELECT total_spent AS threshold FROM (SELECT total_spent, row_number() OVER (ORDER BY total_spent DESC) AS rn FROM p), k WHERE rn = k.k)
SELECT PlayerID, total_spent, sessions FROM p, t WHERE total_spent >= t.threshold"""

PUBLISHER_METRICS_SQL = f"""
SELECT trim(Publisher) AS Publisher, count(DISTINCT GameID) AS games, count(*) AS sessions,
       count(DISTINCT PlayerID) AS players, sum(minutes) AS total_minutes,
       coalesce(sum(CurrencyEarned), 0) - coalesce(sum(CurrencySpent), 0) AS net_currency
FROM {_SGI} s GROUP BY 1"""

GENRE_PLAYMODE_CUBE_SQL = f"""
SELECT Genre, PlayMode, ActivityType, grouping(Genre, PlayMode, ActivityType)::INTEGER AS grouping_level,
       count(*) AS sessions, avg(minutes) AS avg_minutes
FROM {_SG} s GROUP BY CUBE (Genre, PlayMode, ActivityType)"""

LEVEL_BAND_RATING_PIVOT_SQL = f"""
SELECT {q.band('Level')} AS Level,
       count(*) FILTER (WHERE {q.rating('Rating')} = 'Everyone') AS Everyone,
       count(*) FILTER (WHERE {q.rating('Rating')} = 'Teen') AS Teen,
       count(*) FILTER (WHERE {q.rating('Rating')} = 'Mature') AS Mature,
       count(*) FILTER (WHERE {q.rating('Rating')} = 'NoRating') AS NoRating
FROM {_SGI} s GROUP BY 1"""

ECONOMY_BALANCE_DAILY_SQL = f"""
SELECT *, earned - spent AS net, CASE WHEN earned <> 0 THEN spent / earned END AS spend_ratio FROM (
  SELECT Genre, CAST(start AS DATE) AS activity_date, coalesce(sum(CurrencyEarned), 0) AS earned,
         coalesce(sum(CurrencySpent), 0) AS spent
  FROM {_SG} s WHERE start IS NOT NULL GROUP BY 1, 2)"""

AFK_SHARE_BY_GAME_SQL = f"""
SELECT GameID, count(*) AS sessions, count(*) FILTER (WHERE lower(trim(ActivityType)) = 'afk') AS afk_sessions,
       (count(*) FILTER (WHERE lower(trim(ActivityType)) = 'afk')) / count(*) AS afk_share
FROM {q.LATEST_SESSIONS} s WHERE GameID IS NOT NULL GROUP BY GameID"""

SESSION_FUNNEL_BY_ACTIVITY_SQL = f"""
SELECT GameID, lower(trim(ActivityType, ' ' || chr(9) || chr(10) || chr(13))) AS activity, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY GameID) AS share
FROM {q.LATEST_SESSIONS} s WHERE GameID IS NOT NULL GROUP BY 1, 2"""

_WIDTH_FOLD = f"translate(PlayMode, '{_FULL_WIDTH}', '{_HALF_WIDTH.replace(chr(39), chr(39) * 2)}')"
PLAYMODE_METRICS_SQL = f"""
SELECT lower(regexp_replace({_WIDTH_FOLD}, '[\\s\\-]', '', 'g')) AS play_mode,
       count(*) AS sessions, avg(Deaths) AS avg_deaths, avg(EnemiesDefeated) AS avg_enemies,
       avg(minutes) AS avg_minutes
FROM {_S} s GROUP BY 1"""

RELEASE_AGE_ENGAGEMENT_SQL = f"""
SELECT floor((CAST(start AS DATE) - CASE WHEN regexp_matches(ReleaseDate, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
              THEN TRY_CAST(ReleaseDate AS DATE) END) / 365.0)::INTEGER AS age_years,
       count(*) AS sessions, count(DISTINCT GameID) AS games, avg(minutes) AS avg_minutes
FROM {_SGI} s GROUP BY 1"""

DROP_VOLUME_AUDIT_SQL = f"""
SELECT a._file, a._landed_at, count(*) AS records, count(DISTINCT SessionID) AS sessions,
       count(DISTINCT GameID) AS games, min(start) AS min_start, max(start) AS max_start,
       a._landed_at = l.m AS is_latest
FROM {_ALL} a JOIN (SELECT _file, max(_landed_at) AS m FROM players_activity GROUP BY _file) l
  ON a._file = l._file
GROUP BY a._file, a._landed_at, l.m"""

ORPHAN_SESSIONS_SQL = f"""
SELECT SessionID, PlayerID, GameID,
       CASE WHEN GameID IS NULL THEN 'null_game' ELSE 'unknown_game' END AS reason,
       CASE WHEN GameID IS NULL THEN NULL ELSE lower(trim(GameID)) IN (
         SELECT lower(trim(GameID)) FROM games_info WHERE GameID IS NOT NULL) END AS matches_after_normalizing
FROM {q.LATEST_SESSIONS} s
WHERE GameID IS NULL OR GameID NOT IN (SELECT GameID FROM games_info WHERE GameID IS NOT NULL)"""

GAMES_NEVER_PLAYED_SQL = """
SELECT GameID, min(_landed_at) AS first_landed_at, count(*) AS records FROM games_info
WHERE GameID IS NOT NULL AND GameID NOT IN (SELECT GameID FROM players_activity WHERE GameID IS NOT NULL)
GROUP BY GameID"""

LATE_ARRIVING_GAMES_SQL = f"""
SELECT s.SessionID, s.GameID, s._landed_at AS session_landed_at, g.f AS game_first_landed_at,
       (epoch_us(g.f) - epoch_us(s._landed_at)) / 3600000000.0 AS wait_hours
FROM {q.LATEST_SESSIONS} s JOIN (SELECT GameID, min(_landed_at) AS f FROM games_info GROUP BY GameID) g
  ON s.GameID = g.GameID WHERE g.f > s._landed_at"""

GAME_COPLAY_PAIRS_SQL = f"""
WITH pg AS (SELECT DISTINCT PlayerID, GameID FROM {q.LATEST_SESSIONS} s WHERE GameID IS NOT NULL)
SELECT a.GameID AS GameID_a, b.GameID AS GameID_b, count(*) AS shared_players
FROM pg a JOIN pg b ON a.PlayerID = b.PlayerID AND a.GameID < b.GameID
GROUP BY 1, 2 HAVING count(*) >= 5"""

APPROX_TOP_GAMES_SQL = """
SELECT GameID, count(*) / (SELECT count(*) FROM players_activity WHERE GameID IS NOT NULL) AS share_est
FROM players_activity WHERE GameID IS NOT NULL GROUP BY GameID
HAVING count(*) / (SELECT count(*) FROM players_activity WHERE GameID IS NOT NULL) >= 0.01"""

GAMES_HISTORY_SCD2_SQL = """
WITH o AS (SELECT *, lag(Publisher) OVER w AS p1, lag(Rating) OVER w AS p2, lag(Genre) OVER w AS p3,
                  lag(Game_Length) OVER w AS p4, lag(ReleaseDate) OVER w AS p5,
                  row_number() OVER w AS rn
           FROM games_info WHERE GameID IS NOT NULL
           WINDOW w AS (PARTITION BY GameID ORDER BY _landed_at, _file, Publisher NULLS FIRST,
                        Rating NULLS FIRST, Genre NULLS FIRST, Game_Length NULLS FIRST,
                        ReleaseDate NULLS FIRST)),
v AS (SELECT * FROM o WHERE rn = 1 OR Publisher IS DISTINCT FROM p1 OR Rating IS DISTINCT FROM p2
        OR Genre IS DISTINCT FROM p3 OR Game_Length IS DISTINCT FROM p4 OR ReleaseDate IS DISTINCT FROM p5)
SELECT GameID, Publisher, Rating, Genre, Game_Length, ReleaseDate, _landed_at AS valid_from,
       lead(_landed_at) OVER (PARTITION BY GameID ORDER BY _landed_at, _file, Publisher NULLS FIRST,
            Rating NULLS FIRST, Genre NULLS FIRST, Game_Length NULLS FIRST, ReleaseDate NULLS FIRST) AS valid_to,
       lead(_landed_at) OVER (PARTITION BY GameID ORDER BY _landed_at, _file, Publisher NULLS FIRST,
            Rating NULLS FIRST, Genre NULLS FIRST, Game_Length NULLS FIRST, ReleaseDate NULLS FIRST) IS NULL AS is_current
FROM v"""
