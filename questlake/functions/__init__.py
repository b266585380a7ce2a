"""Column expressions shared by the operators (all JVM-side built-ins)."""

from questlake.functions.columns import (
    duration_minutes,
    epoch_seconds_floor,
    level_band,
    minutes_between,
    parse_time,
    play_mode_key,
    rating_label,
    strict_iso_date,
)
