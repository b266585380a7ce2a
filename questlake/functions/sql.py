"""DuckDB SQL fragments that restate the library's rules for result checks.

The check SQL constants beside each operator are built from these, so a
rule (time parsing, level bands, current versions) is written once for SQL.
They run over views named like the landed tables.
"""

from __future__ import annotations

from questlake.functions.columns import TIME_PATTERN


def parse_time(col: str) -> str:
    """SQL for :func:`questlake.functions.parse_time` (UTC TIMESTAMP or NULL)."""
    t = f"trim({col})"
    pat = TIME_PATTERN.replace("'", "''")
    g = [f"regexp_extract({t}, '{pat}', {i})" for i in range(1, 5)]
    canonical = (f"{g[0]} || 'T' || coalesce(nullif({g[1]}, ''), '00:00') || "
                 f"coalesce(nullif({g[2]}, ''), ':00') || "
                 f"CASE WHEN {g[3]} IN ('', 'Z') THEN '+00:00' ELSE {g[3]} END")
    return (f"(CASE WHEN regexp_matches({t}, '{pat}') THEN "
            f"(TRY_CAST({canonical} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)")


def epoch_floor(ts: str) -> str:
    return f"floor(epoch_us({ts}) / 1000000.0)"


def duration(start: str, end: str) -> str:
    return f"(({epoch_floor(end)} - {epoch_floor(start)}) / 60.0)"


def minutes_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 60000000.0)"


def band(level: str) -> str:
    return (f"(CASE WHEN {level} < 30 THEN 'Beginner' WHEN {level} > 30 AND {level} < 60 "
            f"THEN 'Mid-Level' WHEN {level} > 60 THEN 'Advanced' ELSE 'Unknown' END)")


def rating(r: str) -> str:
    return (f"(CASE WHEN {r} = 'E' THEN 'Everyone' WHEN {r} = 'T' THEN 'Teen' "
            f"WHEN {r} = 'M' THEN 'Mature' ELSE 'NoRating' END)")


def current(table: str) -> str:
    """Rows of the latest landed version of each file of ``table``."""
    return (f"(SELECT t.* FROM {table} t JOIN (SELECT _file AS f_, max(_landed_at) AS m_ "
            f"FROM {table} GROUP BY _file) v ON t._file = v.f_ AND t._landed_at = v.m_)")


#: One row per SessionID: latest landed, ties to the greater _file.
LATEST_SESSIONS = ("(SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY "
                   "SessionID ORDER BY _landed_at DESC, _file DESC) AS rn_ FROM players_activity) "
                   "WHERE rn_ = 1)")

#: One row per non-NULL GameID: latest landed record, ties to greater _file, then values.
LATEST_GAMES = ("(SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY GameID "
                "ORDER BY _landed_at DESC, _file DESC, Publisher DESC NULLS LAST, Rating DESC "
                "NULLS LAST, Genre DESC NULLS LAST, Game_Length DESC NULLS LAST, ReleaseDate DESC "
                "NULLS LAST) AS rn_ FROM games_info WHERE GameID IS NOT NULL) WHERE rn_ = 1)")


def dedup_games(source: str) -> str:
    """One survivor per GameID (NULL a group) by the library's survivor rule."""
    return ("(SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY GameID "
            "ORDER BY _landed_at DESC NULLS LAST, _file DESC NULLS LAST, Publisher DESC NULLS LAST, "
            "Rating DESC NULLS LAST, Genre DESC NULLS LAST, Game_Length DESC NULLS LAST, "
            f"ReleaseDate DESC NULLS LAST) AS rn_ FROM {source}) WHERE rn_ = 1)")


def silver_sessions(source: str) -> str:
    """clean_activities over ``source`` as SQL."""
    st, en = parse_time("StartTime"), parse_time("EndTime")
    return (f"(SELECT * REPLACE ({band('Level')} AS Level, {st} AS StartTime, {en} AS EndTime), "
            f"{duration(st, en)} AS SessionDuration FROM {source})")


def parsed(source: str) -> str:
    """``source`` with parsed ``start``/``end`` and ``minutes`` added."""
    st, en = parse_time("StartTime"), parse_time("EndTime")
    return (f"(SELECT *, {st} AS start, {en} AS \"end\", {duration(st, en)} AS minutes "
            f"FROM {source})")
