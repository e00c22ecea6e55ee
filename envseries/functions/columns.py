"""Scalar column expressions.

Times in the hourly tables are TIMESTAMP_NTZ values that mean UTC.  The helpers here
never cast them to session-zone timestamps, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Day zero of the trend fits: x = days since this date.
TREND_ORIGIN = "2023-12-01"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid(c: Column | str) -> Column:
    """The value if it is neither null nor NaN, else null."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_measure(c: Column | str) -> Column:
    """Round to 2 decimals, halves away from zero, never -0.0.

    Scaling by 100 and rounding to an integer matches the common SQL engines on the
    binary value; ``round(x, 2)`` would round the shortest decimal text instead.
    """
    return F.round(_col(c) * 100.0) / 100.0 + F.lit(0.0)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ, read as UTC.

    Built from the calendar day and the time of day: differences of timestamps would read
    them in the session zone and repeat or skip an hour when its clocks change.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a TIMESTAMP_NTZ that means UTC."""
    return F.to_date(_col(ts))


def timezone_label(zone: Column | str, abbreviation: Column | str) -> Column:
    """Zone name and abbreviation joined by one space, skipping a missing part."""
    return F.concat_ws(" ", _col(zone), _col(abbreviation))


def json_text(body: Column | str, first: str, last: str) -> Column:
    """The body without surrounding white space if it begins and ends with the given brackets, else null."""
    text = F.btrim(_col(body), F.lit(" \t\r\n"))
    return F.when(text.startswith(first) & text.endswith(last), text)


def extract_city(body: Column | str) -> Column:
    """address.city of a geocoder reply body, or null when it is absent, not a string, or the body does not parse."""
    city = F.try_variant_get(F.try_parse_json(json_text(body, "{", "}")), "$.address.city", "variant")
    return F.when(F.schema_of_variant(city) == "STRING", F.try_variant_get(city, "$", "string"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km; longitudes wrap by construction."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def any_true(conditions: list[Column]) -> Column:
    """True if any condition is true; null conditions count as false."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])
