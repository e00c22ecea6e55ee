"""Per-city hourly series: collapse sites and repeats, then window over time.

Every windowed job first collapses the raw rows to one value per city and hour with a
partially aggregated ``groupBy``.  A window partition then holds one city's hours,
which is bounded by the length of the time span rather than by the number of sites or
loads, so the hot 'Unknown' city costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envseries.feeds import AIR_MEASURES, POLLEN_MEASURES
from envseries.functions import epoch_micros, utc_date, valid
from envseries.sources.tables import read_table

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def city_hours(hourly: DataFrame, measures: tuple[str, ...], count_col: str | None = None) -> DataFrame:
    """One row per (city, date) of rows with a city: the mean of each measure's valid values."""
    aggs = [F.avg(valid(m)).alias(m) for m in measures]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    return hourly.filter(F.col("city").isNotNull()).groupBy("city", "date").agg(*aggs)


def city_hour_series(spark: SparkSession, base: str) -> DataFrame:
    """Air rows merged into one series value per city and hour."""
    return city_hours(read_table(spark, base, "air_hourly"), AIR_MEASURES, "row_count")


def trailing_mean(series: DataFrame, value: str, span_micros: int) -> DataFrame:
    """Mean and count of non-null values in the time window (t - span, t] per city."""
    w = (Window.partitionBy("city").orderBy(epoch_micros("date"))
         .rangeBetween(-(span_micros - 1), 0))
    return series.select("city", "date", F.col(value).alias(f"{value}_hour"),
                         F.avg(value).over(w).alias("ma"),
                         F.count(value).over(w).alias("hours_in_window"))


def moving_average_24h(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 24-hour mean of each city's hourly fine particulates, by time, not rows."""
    series = city_hours(read_table(spark, base, "air_hourly"), ("pm2_5",))
    return trailing_mean(series, "pm2_5", DAY_MICROS).select(
        "city", "date", "pm2_5_hour", F.col("ma").alias("ma_24h"), "hours_in_window")


def hour_grid(spans: DataFrame) -> DataFrame:
    """Every whole hour from ``first`` to ``last`` per city, as (city, date)."""
    n = F.floor((epoch_micros("last") - epoch_micros("first")) / HOUR_MICROS).cast("int")
    return spans.select(
        "city", F.explode(F.sequence(F.lit(0), n)).alias("_k"), "first"
    ).select("city", F.timestamp_add("HOUR", F.col("_k"), F.col("first")).alias("date"))


def interpolate_gaps(series: DataFrame, value: str, max_gap_hours: int) -> DataFrame:
    """Fill runs of at most ``max_gap_hours`` missing hours by straight lines in time."""
    spans = series.groupBy("city").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    grid = hour_grid(spans).join(series.select("city", "date", value), ["city", "date"], "left")
    t = epoch_micros("date")
    known_t = F.when(F.col(value).isNotNull(), t)
    # Both frames grow from the partition start, which Spark evaluates incrementally;
    # the next known value is the last one seen walking backwards in time.
    before = Window.partitionBy("city").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("city").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    framed = grid.select(
        "city", "date", F.col(value), t.alias("_t"),
        F.last(known_t, ignorenulls=True).over(before).alias("_t0"),
        F.last(F.col(value), ignorenulls=True).over(before).alias("_v0"),
        F.last(known_t, ignorenulls=True).over(after).alias("_t1"),
        F.last(F.col(value), ignorenulls=True).over(after).alias("_v1"),
    )
    missing = (F.col("_t1") - F.col("_t0")) / HOUR_MICROS - 1
    fillable = (F.col(value).isNull() & F.col("_t0").isNotNull() & F.col("_t1").isNotNull()
                & (missing <= max_gap_hours))
    line = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * (F.col("_t") - F.col("_t0")) / (
        F.col("_t1") - F.col("_t0"))
    return framed.select(
        "city", "date",
        F.when(F.col(value).isNotNull(), F.col(value)).when(fillable, line).alias(value),
        fillable.alias("filled"))


def gap_fill_interpolation(spark: SparkSession, base: str, max_gap_hours: int = 6) -> DataFrame:
    """Hourly fine particulates per city with short gaps filled by interpolation."""
    series = city_hours(read_table(spark, base, "air_hourly"), ("pm2_5",))
    return interpolate_gaps(series, "pm2_5", max_gap_hours)


def gap_report(hourly: DataFrame, measures: tuple[str, ...] = AIR_MEASURES) -> DataFrame:
    """Per city: span, expected, present and missing hours, and the longest gap.

    A row is usable when any measure is valid.  Gaps come from consecutive usable hours
    (``lag`` over a city's usable hours) plus the stretches before the first and after
    the last usable hour.
    """
    rows = hourly.filter(F.col("city").isNotNull()).withColumn(
        "_usable", F.coalesce(*[valid(m) for m in measures]).isNotNull())
    hours = rows.groupBy("city", "date").agg(F.max("_usable").alias("_usable"))
    spans = hours.groupBy("city").agg(F.min("date").alias("first_hour"),
                                      F.max("date").alias("last_hour"))
    usable = hours.filter("_usable").select("city", "date")
    prev = F.lag("date").over(Window.partitionBy("city").orderBy("date"))
    inner = (usable.withColumn("_prev", prev)
             .groupBy("city").agg(
                 F.count(F.lit(1)).alias("present_hours"),
                 F.min("date").alias("_first_ok"), F.max("date").alias("_last_ok"),
                 F.max(F.floor((epoch_micros("date") - epoch_micros("_prev")) / HOUR_MICROS) - 1)
                 .alias("_inner_gap")))
    joined = spans.join(inner, "city", "left")
    expected = F.floor((epoch_micros("last_hour") - epoch_micros("first_hour")) / HOUR_MICROS) + 1
    lead_gap = F.floor((epoch_micros("_first_ok") - epoch_micros("first_hour")) / HOUR_MICROS)
    tail_gap = F.floor((epoch_micros("last_hour") - epoch_micros("_last_ok")) / HOUR_MICROS)
    present = F.coalesce(F.col("present_hours"), F.lit(0))
    longest = F.when(F.col("_first_ok").isNull(), expected).otherwise(
        F.greatest(lead_gap, tail_gap, F.coalesce(F.col("_inner_gap"), F.lit(0))))
    return joined.select(
        "city", "first_hour", "last_hour", expected.cast("bigint").alias("expected_hours"),
        present.cast("bigint").alias("present_hours"),
        (expected - present).cast("bigint").alias("missing_hours"),
        longest.cast("bigint").alias("longest_gap_hours"))


def hourly_gap_report(spark: SparkSession, base: str) -> DataFrame:
    return gap_report(read_table(spark, base, "air_hourly"))


def _long(series: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    return series.unpivot(["city", "date"], list(measures), "measure", "value")


def high_thresholds(bands: DataFrame, measures: tuple[str, ...] = POLLEN_MEASURES) -> DataFrame:
    """The lower bound of each measure's 'high' band; at most one row per measure."""
    return (bands.filter((F.col("band") == "high") & F.col("measure").isin(*measures))
            .groupBy("measure").agg(F.min("lower_bound").alias("threshold")))


def episodes(hourly: DataFrame, bands: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours whose city-hour pollen value is at or above 'high'.

    Runs are numbered with the gaps-and-islands trick: within one city and measure,
    hour number minus row number is constant along a run of consecutive hours.  The
    threshold table has at most one row per pollen measure, a proven bound, so it is
    broadcast.
    """
    series = _long(city_hours(hourly, POLLEN_MEASURES), POLLEN_MEASURES)
    high = (series.join(F.broadcast(high_thresholds(bands)), "measure")
            .filter(F.col("value") >= F.col("threshold")))
    hour_no = F.floor(epoch_micros("date") / HOUR_MICROS)
    run = hour_no - F.row_number().over(Window.partitionBy("city", "measure").orderBy("date"))
    return (high.withColumn("_run", run)
            .groupBy("city", "measure", "_run")
            .agg(F.min("date").alias("start_hour"), F.max("date").alias("end_hour"),
                 F.count(F.lit(1)).alias("hours"), F.max("value").alias("peak"))
            .drop("_run"))


def pollen_episodes(spark: SparkSession, base: str) -> DataFrame:
    return episodes(read_table(spark, base, "air_hourly"), read_table(spark, base, "severity_bands"))


def diurnal_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean readings per city and UTC hour of day."""
    air = read_table(spark, base, "air_hourly").filter(F.col("city").isNotNull())
    return air.groupBy("city", F.hour("date").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.avg(valid(m)).alias(f"avg_{m}") for m in ("pm2_5", "pm10", "uv_index")])


def season_totals(hourly: DataFrame) -> DataFrame:
    """Daily pollen load per city and type, and its running total in date order."""
    series = _long(city_hours(hourly, POLLEN_MEASURES), POLLEN_MEASURES)
    daily = series.groupBy("city", "measure", utc_date("date").alias("event_date")).agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("daily_total"))
    w = (Window.partitionBy("city", "measure").orderBy("event_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("cumulative_total", F.sum("daily_total").over(w))


def pollen_season_cumulative(spark: SparkSession, base: str) -> DataFrame:
    return season_totals(read_table(spark, base, "air_hourly"))


LOCAL_ZONE = "Europe/Berlin"


def local_day_means(hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Daily means by the local calendar day of ``zone``, with its daylight-saving rules.

    ``convert_timezone`` works on TIMESTAMP_NTZ, so the session zone plays no part.  The
    raw rows are first collapsed to city-hours (sums and counts), which are then summed
    per local day.
    """
    rows = hourly.filter(F.col("city").isNotNull())
    per_hour = rows.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[agg for m in ("pm2_5", "european_aqi")
          for agg in (F.sum(valid(m)).alias(f"_s_{m}"), F.count(valid(m)).alias(f"_n_{m}"))])
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("date")))
    return per_hour.groupBy("city", local.alias("local_date")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("_rows").cast("bigint").alias("row_count"),
        *[(F.sum(f"_s_{m}") / F.sum(f"_n_{m}")).alias(f"avg_{m}") for m in ("pm2_5", "european_aqi")])


def local_day_stats(spark: SparkSession, base: str) -> DataFrame:
    return local_day_means(read_table(spark, base, "air_hourly"))


def week_start(ts) -> F.Column:
    """The Monday of the week containing a UTC timestamp."""
    day = utc_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def weekly_summary(hourly: DataFrame) -> DataFrame:
    """Weekly rain total, mean temperature and strongest gust per city, over city-hours."""
    series = city_hours(hourly, ("precipitation", "temperature_2m", "wind_gusts_10m"))
    return series.groupBy("city", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("total_precipitation"),
        F.avg("temperature_2m").alias("mean_temperature"),
        F.max("wind_gusts_10m").alias("max_wind_gusts"))


def weekly_weather_summary(spark: SparkSession, base: str) -> DataFrame:
    return weekly_summary(read_table(spark, base, "weather_hourly"))


def long_format(hourly: DataFrame, measures: tuple[str, ...] = AIR_MEASURES) -> DataFrame:
    """One row per reading and measure with a non-null value; NaN stays NaN."""
    return (hourly.unpivot(["city", "date", "current_datetime"], list(measures), "measure", "value")
            .filter(F.col("value").isNotNull()))


def measure_long_format(spark: SparkSession, base: str) -> DataFrame:
    return long_format(read_table(spark, base, "air_hourly"))


_V = "CASE WHEN isnan({m}) THEN NULL ELSE {m} END"


def city_hours_sql(table: str, measures: tuple[str, ...], count_col: str | None = None) -> str:
    cnt = f"count(*) AS {count_col}, " if count_col else ""
    return (f"SELECT city, date, {cnt}{', '.join(f'avg({_V.format(m=m)}) AS {m}' for m in measures)} "
            f"FROM {table} WHERE city IS NOT NULL GROUP BY city, date")


CITY_HOUR_SERIES_SQL = city_hours_sql("air_hourly", AIR_MEASURES, "row_count")

MOVING_AVERAGE_24H_SQL = f"""
SELECT city, date, pm2_5 AS pm2_5_hour,
       avg(pm2_5) OVER w AS ma_24h, count(pm2_5) OVER w AS hours_in_window
FROM ({city_hours_sql('air_hourly', ('pm2_5',))})
WINDOW w AS (PARTITION BY city ORDER BY epoch_us(date) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

GAP_FILL_INTERPOLATION_SQL = f"""
WITH s AS ({city_hours_sql('air_hourly', ('pm2_5',))}),
sp AS (SELECT city, min(date) AS f, max(date) AS l FROM s GROUP BY city),
g AS (SELECT sp.city, sp.f + INTERVAL 1 HOUR * k AS date
      FROM sp, range(0, CAST(floor((epoch_us(sp.l) - epoch_us(sp.f)) / 3600000000.0) AS BIGINT) + 1) r(k)),
j AS (SELECT g.city, g.date, s.pm2_5 FROM g LEFT JOIN s ON g.city = s.city AND g.date = s.date),
n AS (SELECT *,
        last(CASE WHEN pm2_5 IS NOT NULL THEN date END IGNORE NULLS) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
        last(pm2_5 IGNORE NULLS) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v0,
        first(CASE WHEN pm2_5 IS NOT NULL THEN date END IGNORE NULLS) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1,
        first(pm2_5 IGNORE NULLS) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS v1
      FROM j)
SELECT city, date,
  CASE WHEN pm2_5 IS NOT NULL THEN pm2_5
       WHEN t0 IS NOT NULL AND t1 IS NOT NULL AND (epoch_us(t1) - epoch_us(t0)) / 3600000000.0 - 1 <= 6
       THEN v0 + (v1 - v0) * (epoch_us(date) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS pm2_5,
  coalesce(pm2_5 IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL
           AND (epoch_us(t1) - epoch_us(t0)) / 3600000000.0 - 1 <= 6, FALSE) AS filled
FROM n
"""

HOURLY_GAP_REPORT_SQL = f"""
WITH h AS (SELECT city, date, bool_or(coalesce({', '.join(_V.format(m=m) for m in AIR_MEASURES)}) IS NOT NULL) AS ok
           FROM air_hourly WHERE city IS NOT NULL GROUP BY city, date),
sp AS (SELECT city, min(date) AS f, max(date) AS l FROM h GROUP BY city),
u AS (SELECT city, date, lag(date) OVER (PARTITION BY city ORDER BY date) AS p FROM h WHERE ok),
ui AS (SELECT city, count(*) AS present, min(date) AS fo, max(date) AS lo,
              max(floor((epoch_us(date) - epoch_us(p)) / 3600000000.0) - 1) AS gi FROM u GROUP BY city)
SELECT sp.city, sp.f AS first_hour, sp.l AS last_hour,
  CAST(floor((epoch_us(sp.l) - epoch_us(sp.f)) / 3600000000.0) + 1 AS BIGINT) AS expected_hours,
  CAST(coalesce(ui.present, 0) AS BIGINT) AS present_hours,
  CAST(floor((epoch_us(sp.l) - epoch_us(sp.f)) / 3600000000.0) + 1 - coalesce(ui.present, 0) AS BIGINT) AS missing_hours,
  CAST(CASE WHEN ui.fo IS NULL THEN floor((epoch_us(sp.l) - epoch_us(sp.f)) / 3600000000.0) + 1
       ELSE greatest(floor((epoch_us(ui.fo) - epoch_us(sp.f)) / 3600000000.0),
                     floor((epoch_us(sp.l) - epoch_us(ui.lo)) / 3600000000.0), coalesce(ui.gi, 0)) END AS BIGINT)
    AS longest_gap_hours
FROM sp LEFT JOIN ui ON sp.city = ui.city
"""

POLLEN_EPISODES_SQL = f"""
WITH s AS ({city_hours_sql('air_hourly', POLLEN_MEASURES)}),
l AS (UNPIVOT s ON {', '.join(POLLEN_MEASURES)} INTO NAME measure VALUE value),
t AS (SELECT measure, min(lower_bound) AS threshold FROM severity_bands WHERE band = 'high' GROUP BY measure),
h AS (SELECT l.city, l.measure, l.date, l.value,
             CAST(floor(epoch_us(l.date) / 3600000000.0) AS BIGINT)
             - row_number() OVER (PARTITION BY l.city, l.measure ORDER BY l.date) AS run
      FROM l JOIN t ON l.measure = t.measure WHERE l.value >= t.threshold)
SELECT city, measure, min(date) AS start_hour, max(date) AS end_hour, count(*) AS hours, max(value) AS peak
FROM h GROUP BY city, measure, run
"""

DIURNAL_PROFILE_SQL = f"""
SELECT city, CAST(hour(date) AS INTEGER) AS hour_of_day, count(*) AS row_count,
       {', '.join(f'avg({_V.format(m=m)}) AS avg_{m}' for m in ('pm2_5', 'pm10', 'uv_index'))}
FROM air_hourly WHERE city IS NOT NULL GROUP BY city, hour(date)
"""

POLLEN_SEASON_CUMULATIVE_SQL = f"""
WITH s AS ({city_hours_sql('air_hourly', POLLEN_MEASURES)}),
l AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (value FOR measure IN ({', '.join(POLLEN_MEASURES)}))),
d AS (SELECT city, measure, CAST(date AS DATE) AS event_date, coalesce(sum(value), 0.0) AS daily_total
      FROM l GROUP BY city, measure, CAST(date AS DATE))
SELECT *, sum(daily_total) OVER (PARTITION BY city, measure ORDER BY event_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_total
FROM d
"""

LOCAL_DAY_STATS_SQL = f"""
SELECT city, CAST(timezone('Europe/Berlin', timezone('UTC', date)) AS DATE) AS local_date,
       count(DISTINCT date) AS hours, count(*) AS row_count,
       avg({_V.format(m='pm2_5')}) AS avg_pm2_5, avg({_V.format(m='european_aqi')}) AS avg_european_aqi
FROM air_hourly WHERE city IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_WEATHER_SUMMARY_SQL = f"""
SELECT city, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS hours,
       coalesce(sum(precipitation), 0.0) AS total_precipitation,
       avg(temperature_2m) AS mean_temperature, max(wind_gusts_10m) AS max_wind_gusts
FROM ({city_hours_sql('weather_hourly', ('precipitation', 'temperature_2m', 'wind_gusts_10m'))})
GROUP BY 1, 2
"""

MEASURE_LONG_FORMAT_SQL = f"""
SELECT city, date, current_datetime, measure, value
FROM (UNPIVOT (SELECT city, date, current_datetime, {', '.join(AIR_MEASURES)} FROM air_hourly)
      ON {', '.join(AIR_MEASURES)} INTO NAME measure VALUE value)
WHERE value IS NOT NULL
"""

