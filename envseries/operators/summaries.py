"""Monthly, daily and banded summaries per city, rankings and percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envseries.functions import any_true, utc_date, valid
from envseries.operators.daily import ranked_head
from envseries.sources.tables import read_table


def month_of(ts) -> F.Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "MM")


def _air(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "air_hourly").filter(F.col("city").isNotNull())


def monthly_rollup(air: DataFrame) -> DataFrame:
    """Per city and month, per city, and overall: rows, means and the maximum index.

    Raw rows are summed once per (city, month); the rollup then runs over those few
    partial sums, so coarser means are over rows and not means of means.
    """
    measures = ("pm2_5", "pm10", "european_aqi")
    parts = air.groupBy("city", month_of("date").alias("month")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[a for m in measures for a in (F.sum(valid(m)).alias(f"_s_{m}"), F.count(valid(m)).alias(f"_n_{m}"))],
        F.max(valid("european_aqi")).alias("_max_aqi"))
    rolled = parts.rollup("city", "month").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_rows").cast("bigint").alias("row_count"),
        *[(F.sum(f"_s_{m}") / F.sum(f"_n_{m}")).alias(f"avg_{m}") for m in measures],
        F.max("_max_aqi").alias("max_european_aqi"))
    level = F.when(F.col("_gid") == 0, "city_month").when(F.col("_gid") == 1, "city").otherwise("all")
    return rolled.select(level.alias("level"), "city", "month", "row_count",
                         *[f"avg_{m}" for m in measures], "max_european_aqi")


def air_monthly_rollup(spark: SparkSession, base: str) -> DataFrame:
    return monthly_rollup(_air(spark, base))


def daily_mean(air: DataFrame, measure: str, name: str) -> DataFrame:
    """Unrounded mean of a measure's valid values per (city, event_date), all rows counted."""
    return air.groupBy("city", "event_date").agg(
        F.avg(valid(measure)).alias(name), F.count(F.lit(1)).alias("row_count"))


def exceedance_days(air: DataFrame, threshold: float) -> DataFrame:
    daily = air.groupBy("city", "event_date").agg(F.max(valid("european_aqi")).alias("_max"))
    hit = F.col("_max") >= threshold
    return daily.groupBy("city").agg(
        F.count_if(hit).alias("exceedance_days"),
        F.min(F.when(hit, F.col("event_date"))).alias("first_day"),
        F.max(F.when(hit, F.col("event_date"))).alias("last_day"),
        F.count("_max").alias("days_observed"))


def aqi_exceedance_days(spark: SparkSession, base: str, threshold: float = 50.0) -> DataFrame:
    """Per city, the days whose hourly air quality index reached ``threshold``."""
    return exceedance_days(_air(spark, base), threshold)


def top_city_days(air: DataFrame, k: int) -> DataFrame:
    daily = daily_mean(air, "pm2_5", "avg_pm2_5").filter(F.col("avg_pm2_5").isNotNull())
    order = [F.col("avg_pm2_5").desc(), F.col("event_date").asc(), F.col("city").asc()]
    return ranked_head(daily.select("event_date", "city", "avg_pm2_5", "row_count"), order, k)


def top_polluted_city_days(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` city-days with the highest mean fine particulates."""
    return top_city_days(_air(spark, base), k)


def city_rank_by_month(air: DataFrame) -> DataFrame:
    monthly = (air.groupBy(month_of("date").alias("month"), "city")
               .agg(F.avg(valid("european_aqi")).alias("avg_european_aqi"))
               .filter(F.col("avg_european_aqi").isNotNull()))
    by_month = Window.partitionBy("month")
    return monthly.select(
        "month", "city", "avg_european_aqi",
        F.rank().over(by_month.orderBy(F.col("avg_european_aqi").desc())).cast("int").alias("city_rank"),
        F.count(F.lit(1)).over(by_month).cast("int").alias("cities_in_month"))


def monthly_city_rank(spark: SparkSession, base: str) -> DataFrame:
    """Cities ranked within each month by mean air quality index, worst first; ties share."""
    return city_rank_by_month(_air(spark, base))


PERCENTILES = {"median_pm2_5": 0.5, "p90_pm2_5": 0.9}


def exact_percentiles(air: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile of pm2_5 per city-day.

    A percentile lies between the values of two neighbouring ranks.  Values are counted, and
    the counts summed by whole number; running totals of these tell which whole numbers hold
    the wanted ranks.  Only the values there are ranked one by one, each whole number apart,
    so no task ever holds all values of a city-day.
    """
    group, step = ["event_date", "city"], ["event_date", "city", "step"]
    values = (air.select("event_date", "city", valid("pm2_5").alias("v")).filter(F.col("v").isNotNull())
              .groupBy("event_date", "city", "v").agg(F.count(F.lit(1)).alias("c")).withColumn("step", F.floor("v")))
    by_step = Window.partitionBy(*group).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = values.groupBy(*step).agg(F.sum("c").alias("in_step")).select(
        *step, (F.sum("in_step").over(by_step) - F.col("in_step")).alias("below"), "in_step",
        F.sum("in_step").over(Window.partitionBy(*group)).alias("n_values"))

    def ranks(p: float) -> list[F.Column]:
        place = F.lit(p) * (F.col("n_values") - 1)
        return [F.floor(place), F.ceil(place)]

    def held(rank: F.Column, first: F.Column, count: str) -> F.Column:
        return (rank >= first) & (rank < first + F.col(count))
    wanted = any_true([held(rank, F.col("below"), "in_step") for p in PERCENTILES.values() for rank in ranks(p)])
    by_value = Window.partitionBy(*step).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.join(steps.filter(wanted), step).withColumn(
        "first", F.col("below") + F.sum("c").over(by_value) - F.col("c"))
    found = ranked.groupBy(*group, "n_values").agg(
        *[F.max(F.when(held(rank, F.col("first"), "c"), F.col("v"))).alias(f"{name}_{side}")
          for name, p in PERCENTILES.items() for side, rank in zip(("low", "high"), ranks(p))])

    def between(name: str, p: float) -> F.Column:
        place, low, high = F.lit(p) * (F.col("n_values") - 1), F.col(f"{name}_low"), F.col(f"{name}_high")
        return (low + (place - F.floor(place)) * (high - low)).alias(name)
    return found.select(*group, "n_values", *[between(name, p) for name, p in PERCENTILES.items()])


def exact_daily_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return exact_percentiles(_air(spark, base))


APPROX_ACCURACY = 10_000


def approx_percentiles(air: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Sketch-based median and 90th percentile (relative rank error 1/accuracy)."""
    v = valid("pm2_5")
    qs = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (air.groupBy("event_date", "city")
            .agg(F.count(v).alias("n_values"), qs.alias("_q"))
            .filter(F.col("n_values") > 0)
            .select("event_date", "city", "n_values", F.col("_q")[0].alias("median_pm2_5"),
                    F.col("_q")[1].alias("p90_pm2_5")))


def approx_daily_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_percentiles(_air(spark, base))


def approx_distinct_cities(spark: SparkSession, base: str) -> DataFrame:
    """Per day, a HyperLogLog++ estimate (1% standard error) of distinct reporting cities."""
    air = read_table(spark, base, "air_hourly")
    return air.groupBy("event_date").agg(
        F.approx_count_distinct("city", rsd=0.01).cast("bigint").alias("approx_cities"),
        F.count(F.lit(1)).alias("row_count"))


def day_over_day(air: DataFrame) -> DataFrame:
    daily = air.groupBy("city", "event_date").agg(F.avg(valid("european_aqi")).alias("avg_european_aqi"))
    prev = daily.select("city", F.date_add("event_date", 1).alias("event_date"),
                        F.col("avg_european_aqi").alias("prev_day_avg"))
    return (daily.join(prev, ["city", "event_date"], "left")
            .withColumn("change", F.col("avg_european_aqi") - F.col("prev_day_avg")))


def day_over_day_change(spark: SparkSession, base: str) -> DataFrame:
    """Each city's daily mean index next to the previous calendar day's."""
    return day_over_day(_air(spark, base))


def banded_hours(air: DataFrame, bands: DataFrame) -> DataFrame:
    """Readings per city, measure and severity band (lower bound inclusive, upper exclusive).

    The wide rows are unpivoted and joined to the band
    table on the measure with a range condition; the band table is tiny and planned as
    a broadcast when its size allows.  The partial aggregate after the join keeps the
    shuffle to one row per city, measure and band per task.
    """
    band_rows = bands.dropDuplicates(["measure", "band"])
    measures = [f.name for f in air.schema.fields if f.dataType.simpleString() == "double"]
    long = (air.unpivot(["city"], measures, "measure", "value")
            .filter(F.col("value").isNotNull() & ~F.isnan("value")))
    hit = ((long["measure"] == band_rows["measure"]) & (long["value"] >= band_rows["lower_bound"])
           & (band_rows["upper_bound"].isNull() | (long["value"] < band_rows["upper_bound"])))
    return (long.join(band_rows, hit, "inner")
            .groupBy(long["city"], long["measure"], band_rows["band"], band_rows["band_rank"])
            .agg(F.count(F.lit(1)).alias("row_count")))


def severity_band_hours(spark: SparkSession, base: str) -> DataFrame:
    return banded_hours(_air(spark, base), read_table(spark, base, "severity_bands"))


_V = "CASE WHEN isnan({m}) THEN NULL ELSE {m} END"

AIR_MONTHLY_ROLLUP_SQL = f"""
SELECT CASE GROUPING(city, month) WHEN 0 THEN 'city_month' WHEN 1 THEN 'city' ELSE 'all' END AS level,
       city, month, count(*) AS row_count,
       avg({_V.format(m='pm2_5')}) AS avg_pm2_5, avg({_V.format(m='pm10')}) AS avg_pm10,
       avg({_V.format(m='european_aqi')}) AS avg_european_aqi, max({_V.format(m='european_aqi')}) AS max_european_aqi
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM air_hourly WHERE city IS NOT NULL)
GROUP BY ROLLUP (city, month)
"""

AQI_EXCEEDANCE_DAYS_SQL = f"""
SELECT city, count_if(mx >= 50) AS exceedance_days, min(CASE WHEN mx >= 50 THEN event_date END) AS first_day,
       max(CASE WHEN mx >= 50 THEN event_date END) AS last_day, count(mx) AS days_observed
FROM (SELECT city, event_date, max({_V.format(m='european_aqi')}) AS mx FROM air_hourly
      WHERE city IS NOT NULL GROUP BY city, event_date)
GROUP BY city
"""

TOP_POLLUTED_CITY_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_pm2_5 DESC, event_date, city) AS INTEGER) AS rank, *
FROM (SELECT event_date, city, avg({_V.format(m='pm2_5')}) AS avg_pm2_5, count(*) AS row_count
      FROM air_hourly WHERE city IS NOT NULL GROUP BY event_date, city)
WHERE avg_pm2_5 IS NOT NULL
ORDER BY rank LIMIT 10
"""

MONTHLY_CITY_RANK_SQL = f"""
SELECT month, city, avg_european_aqi,
       CAST(rank() OVER (PARTITION BY month ORDER BY avg_european_aqi DESC) AS INTEGER) AS city_rank,
       CAST(count(*) OVER (PARTITION BY month) AS INTEGER) AS cities_in_month
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, city,
             avg({_V.format(m='european_aqi')}) AS avg_european_aqi
      FROM air_hourly WHERE city IS NOT NULL GROUP BY 1, 2)
WHERE avg_european_aqi IS NOT NULL
"""

EXACT_DAILY_PERCENTILES_SQL = f"""
SELECT event_date, city, count(v) AS n_values, quantile_cont(v, 0.5) AS median_pm2_5,
       quantile_cont(v, 0.9) AS p90_pm2_5
FROM (SELECT event_date, city, {_V.format(m='pm2_5')} AS v FROM air_hourly WHERE city IS NOT NULL)
WHERE v IS NOT NULL GROUP BY event_date, city
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH d AS (SELECT city, event_date, avg({_V.format(m='european_aqi')}) AS a FROM air_hourly
           WHERE city IS NOT NULL GROUP BY city, event_date)
SELECT d.city, d.event_date, d.a AS avg_european_aqi, p.a AS prev_day_avg, d.a - p.a AS change
FROM d LEFT JOIN d p ON p.city = d.city AND p.event_date = d.event_date - INTERVAL 1 DAY
"""

SEVERITY_BAND_HOURS_SQL = """
WITH l AS (UNPIVOT (SELECT city, pm10, pm2_5, dust, uv_index, uv_index_clear_sky, ammonia, alder_pollen,
                           birch_pollen, grass_pollen, mugwort_pollen, olive_pollen, ragweed_pollen, european_aqi
                    FROM air_hourly WHERE city IS NOT NULL)
           ON COLUMNS(* EXCLUDE (city)) INTO NAME measure VALUE value),
b AS (SELECT DISTINCT measure, band, band_rank, lower_bound, upper_bound FROM severity_bands)
SELECT l.city, l.measure, b.band, b.band_rank, count(*) AS row_count
FROM l JOIN b ON l.measure = b.measure AND l.value >= b.lower_bound
              AND (b.upper_bound IS NULL OR l.value < b.upper_bound)
WHERE NOT isnan(l.value)
GROUP BY 1, 2, 3, 4
"""
