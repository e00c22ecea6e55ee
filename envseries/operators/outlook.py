"""Next-day predictions of the air quality index, and how well the trend forecast would have done."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envseries.functions import TREND_ORIGIN, valid
from envseries.operators.models import daily_means
from envseries.sources.tables import read_table

HORIZON_DAYS = 7
MIN_DAYS = 7
LEARN_BEFORE = "2023-09-01"
HISTORY = ("latest", "three_days", "week", "all_days")


def backtest(air: DataFrame, horizon_days: int = HORIZON_DAYS, min_days: int = MIN_DAYS) -> DataFrame:
    """Per city and days ahead: scored forecasts, and the mean error of the trend and of repeating the last value.

    From its ``min_days``-th day on, every day of a city is an origin: the trend is fitted to
    all days up to it, in one pass over the city's days, and compared with the days that follow.
    """
    x = F.datediff("event_date", F.lit(TREND_ORIGIN).cast("date")).cast("double")
    days = daily_means(air.filter(F.col("city").isNotNull()), "european_aqi").withColumn("x", x)
    so_far = Window.partitionBy("city").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    origins = days.select(
        "city", "event_date", "x", F.col("y").alias("last"), F.count("y").over(so_far).alias("n"),
        F.regr_slope("y", "x").over(so_far).alias("slope"), F.regr_intercept("y", "x").over(so_far).alias("intercept"))
    ahead = origins.filter(F.col("n") >= min_days).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("days_ahead")).select(
        "city", "days_ahead", "last", F.date_add("event_date", F.col("days_ahead")).alias("event_date"),
        (F.col("intercept") + F.col("slope") * (F.col("x") + F.col("days_ahead"))).alias("trend"))
    return ahead.join(days.select("city", "event_date", "y"), ["city", "event_date"]).groupBy("city", "days_ahead").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(F.col("trend") - F.col("y"))).alias("mae_trend"),
        F.avg(F.abs(F.col("last") - F.col("y"))).alias("mae_last"))


def aqi_forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    return backtest(read_table(spark, base, "air_hourly"))


def with_history(archive: DataFrame) -> DataFrame:
    """Daily index of every city, next to its latest earlier value and the means of its earlier values."""
    days = daily_means(archive.filter(F.col("city").isNotNull()), "avg_european_aqi")
    by_day = Window.partitionBy("city").orderBy("event_date")

    def mean(first: int) -> F.Column:
        return F.avg("y").over(by_day.rowsBetween(first, -1))
    return days.select("city", "event_date", "y", F.lag("y").over(by_day).alias("latest"), mean(-3).alias("three_days"),
                       mean(-7).alias("week"), mean(Window.unboundedPreceding).alias("all_days"))


def predict_next_day(archive: DataFrame, learn_before: str = LEARN_BEFORE) -> DataFrame:
    """Predicted and actual index of every city-day from ``learn_before`` on that has an earlier value.

    One linear model for all cities learns from the days before that date how much of a city's
    latest value, of its last days and of its long-term mean carries over. Without such days the
    latest value is repeated.
    """
    days = with_history(archive).filter(F.col("latest").isNotNull())
    early = F.col("event_date") < F.lit(learn_before).cast("date")
    training = VectorAssembler(inputCols=list(HISTORY), outputCol="features").transform(days.filter(early))
    predicted = F.col("latest")
    if not training.isEmpty():
        model = LinearRegression(labelCol="y", regParam=1e-3).fit(training.select("features", "y"))
        terms = [F.lit(float(c)) * F.col(name) for c, name in zip(model.coefficients, HISTORY)]
        predicted = reduce(lambda a, b: a + b, terms, F.lit(float(model.intercept)))
    return days.filter(~early).select("city", "event_date", F.col("y").alias("actual_aqi"), predicted.alias("predicted_aqi"))


def next_day_aqi_model(spark: SparkSession, base: str) -> DataFrame:
    return predict_next_day(read_table(spark, base, "air_daily_archive"))


AQI_FORECAST_BACKTEST_SQL = f"""
WITH d AS (SELECT city, event_date, avg(CASE WHEN isnan(european_aqi) THEN NULL ELSE european_aqi END) AS y,
                  CAST(event_date - DATE '{TREND_ORIGIN}' AS DOUBLE) AS x
           FROM air_hourly WHERE city IS NOT NULL GROUP BY city, event_date HAVING y IS NOT NULL),
o AS (SELECT a.city, a.event_date, a.x, a.y, regr_slope(b.y, b.x) AS s, regr_intercept(b.y, b.x) AS i
      FROM d a JOIN d b ON a.city = b.city AND b.event_date <= a.event_date
      GROUP BY ALL HAVING count(*) >= {MIN_DAYS})
SELECT o.city, CAST(t.x - o.x AS INTEGER) AS days_ahead, count(*) AS forecasts,
       avg(abs(o.i + o.s * t.x - t.y)) AS mae_trend, avg(abs(o.y - t.y)) AS mae_last
FROM o JOIN d t ON o.city = t.city AND t.x - o.x BETWEEN 1 AND {HORIZON_DAYS}
GROUP BY 1, 2
"""
