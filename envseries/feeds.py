"""The two data feeds, their ordered measures, and the declared table schemas.

Values come back from the data service as one array per measure, bound to names by
position, so the order of each measure list matters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Air measures, in the order the air service returns them.
AIR_MEASURES = (
    "pm10", "pm2_5", "dust", "uv_index", "uv_index_clear_sky", "ammonia",
    "alder_pollen", "birch_pollen", "grass_pollen", "mugwort_pollen", "olive_pollen",
    "ragweed_pollen", "european_aqi",
)

# Weather measures, in the order the forecast service returns them.
WEATHER_MEASURES = (
    "temperature_2m", "relative_humidity_2m", "precipitation", "rain", "showers",
    "surface_pressure", "cloud_cover", "visibility", "wind_speed_10m", "wind_gusts_10m",
)

POLLEN_MEASURES = (
    "alder_pollen", "birch_pollen", "grass_pollen", "mugwort_pollen", "olive_pollen",
    "ragweed_pollen",
)


@dataclass(frozen=True)
class Feed:
    """One hourly feed: its name, endpoint, ordered measures and request time zone.

    The endpoints below are placeholders; pass ``dataclasses.replace(AIR, url=...)`` to
    plan requests against a real service.
    """

    name: str
    url: str
    measures: tuple[str, ...]
    timezone: str | None

    @property
    def hourly_schema(self) -> T.StructType:
        return hourly_schema(self.measures)


AIR = Feed("air", "https://air-quality.example.org/v1/hourly", AIR_MEASURES,
           "Europe/Berlin")
WEATHER = Feed("weather", "https://weather.example.org/v1/hourly", WEATHER_MEASURES, None)
FEEDS = {AIR.name: AIR, WEATHER.name: WEATHER}


def hourly_schema(measures: tuple[str, ...]) -> T.StructType:
    """date, the measures, city, load time and UTC day, as stored in the hourly tables."""
    return T.StructType(
        [T.StructField("date", T.TimestampNTZType())]
        + [T.StructField(m, T.DoubleType()) for m in measures]
        + [
            T.StructField("city", T.StringType()),
            T.StructField("current_datetime", T.TimestampNTZType()),
            T.StructField("event_date", T.DateType()),
        ]
    )


AIR_HOURLY_SCHEMA = hourly_schema(AIR_MEASURES)
WEATHER_HOURLY_SCHEMA = hourly_schema(WEATHER_MEASURES)
HOURLY_COLUMNS = {"air": AIR_HOURLY_SCHEMA.fieldNames(), "weather": WEATHER_HOURLY_SCHEMA.fieldNames()}

LOCATIONS_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("label", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

PLACES_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("population", T.LongType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("hourly", T.ArrayType(T.StringType())),
    T.StructField("timezone", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

RESPONSES_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

GEOCODE_REPLIES_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

SEVERITY_BANDS_SCHEMA = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("band", T.StringType()),
    T.StructField("band_rank", T.IntegerType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

SERVICE_REPLIES_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("call_number", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

AIR_DAILY_ARCHIVE_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("avg_pm10", T.DoubleType()),
    T.StructField("avg_pm2_5", T.DoubleType()),
    T.StructField("avg_european_aqi", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "air_hourly": AIR_HOURLY_SCHEMA,
    "weather_hourly": WEATHER_HOURLY_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "places": PLACES_SCHEMA,
    "feed_requests": REQUESTS_SCHEMA,
    "feed_responses": RESPONSES_SCHEMA,
    "geocode_replies": GEOCODE_REPLIES_SCHEMA,
    "severity_bands": SEVERITY_BANDS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "service_replies": SERVICE_REPLIES_SCHEMA,
    "air_daily_archive": AIR_DAILY_ARCHIVE_SCHEMA,
}
