"""Column functions shared by the jobs.  All are built-in Spark expressions, so they stay
inside whole-stage code generation and never call Python per row."""

from envseries.functions.columns import (
    EARTH_RADIUS_KM,
    TREND_ORIGIN,
    any_true,
    epoch_micros,
    epoch_to_timestamp,
    extract_city,
    haversine_km,
    json_text,
    round_measure,
    timezone_label,
    utc_date,
    valid,
)

__all__ = [
    "EARTH_RADIUS_KM", "TREND_ORIGIN", "any_true", "epoch_micros",
    "epoch_to_timestamp", "extract_city", "haversine_km", "round_measure",
    "json_text", "timezone_label", "utc_date", "valid",
]
