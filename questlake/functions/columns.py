"""Scalar column expressions: time parsing, durations, bands and labels.

Each function takes and returns a ``Column`` built only from Spark SQL
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text (after trimming): a date, optionally "T" or one space and
# hh:mm, hh:mm:ss or hh:mm:ss with 1 to 6 fraction digits, optionally followed
# by Z or a +hh:mm / -hh:mm offset.
TIME_PATTERN = (r"^(\d{4}-\d{2}-\d{2})"
                r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$")

# Age rating codes and their spelled-out labels; anything else is NoRating.
RATING_LABELS = {"E": "Everyone", "T": "Teen", "M": "Mature"}
NO_RATING = "NoRating"

# Level band limits: below 30 Beginner, strictly between 30 and 60 Mid-Level,
# above 60 Advanced; exactly 30, exactly 60 and NULL are Unknown.
BAND_LOW, BAND_HIGH = 30, 60
BAND_NAMES = ("Beginner", "Mid-Level", "Advanced", "Unknown")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A time given as hh:mm (no seconds) gets ":00" so the cast accepts a following offset.
_ADD_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?=Z|[+-]|$)"


def parse_time(text: Column | str) -> Column:
    """Parse session time text into a UTC timestamp; bad text gives NULL.

    The trimmed text must match the strict form above (one regex test);
    ``try_cast`` then rejects days and times that do not exist (2024-04-31,
    25:61).  Text without an offset is read in the session zone, which jobs
    pin to UTC.
    """
    t = F.trim(_as_col(text))
    return F.when(t.rlike(TIME_PATTERN),
                  F.regexp_replace(t, _ADD_SECONDS, "$1:00").try_cast("timestamp"))


def epoch_seconds_floor(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC, rounded down to a whole second."""
    micros = F.unix_micros(_as_col(ts))
    return (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Session length in minutes; each end is cut to whole seconds first.

    From 10:00:00.9 to 10:31:00.1 is 31.0 minutes.  NULL if either end is
    NULL; an end before the start gives a negative duration.
    """
    return (epoch_seconds_floor(end) - epoch_seconds_floor(start)).cast("double") / F.lit(60.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Exact difference ``end - start`` in minutes, with microsecond precision."""
    return (F.unix_micros(_as_col(end)) - F.unix_micros(_as_col(start))).cast("double") / F.lit(60_000_000.0)


def level_band(level: Column | str, low: int = BAND_LOW, high: int = BAND_HIGH) -> Column:
    """Band a numeric level with strict comparisons (``low`` and ``high`` are Unknown)."""
    lv = _as_col(level)
    return (F.when(lv < low, F.lit(BAND_NAMES[0]))
            .when((lv > low) & (lv < high), F.lit(BAND_NAMES[1]))
            .when(lv > high, F.lit(BAND_NAMES[2]))
            .otherwise(F.lit(BAND_NAMES[3])))


def rating_label(rating: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Spell out an age rating code; matching is exact (case and blanks matter)."""
    r = _as_col(rating)
    expr = None
    for code, label in (labels or RATING_LABELS).items():
        expr = (F.when(r == code, F.lit(label)) if expr is None
                else expr.when(r == code, F.lit(label)))
    return expr.otherwise(F.lit(NO_RATING))


# Full-width forms U+FF01..U+FF5E map to ASCII U+0021..U+007E, and the
# ideographic space U+3000 to a plain space (their compatibility forms).
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_HALF_WIDTH = "".join(chr(c) for c in range(0x21, 0x7F)) + " "


def play_mode_key(mode: Column | str) -> Column:
    """Merge play-mode spellings: width-folded, blanks and hyphens removed, lower case.

    ``Solo``, ``Co-op``, ``Coop``, ``PvP``, ``PVP`` and full-width ``Ｓｏｌｏ``
    become ``solo``, ``coop`` and ``pvp``; NULL stays NULL.
    """
    folded = F.translate(_as_col(mode), _FULL_WIDTH, _HALF_WIDTH)
    return F.lower(F.regexp_replace(folded, r"[\s\-]", ""))


def strict_iso_date(text: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text naming a real date as a DATE; anything else NULL."""
    t = _as_col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t.try_cast("date"))
