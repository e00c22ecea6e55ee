"""Trends, forecasts, outliers, correlations and a linear model over the hourly tables.

Statistics over joined weather and air hours are built from per-city-hour sufficient
statistics (counts, sums, sums of products).  A city-hour with m weather rows and n
air rows contributes m * n row pairs, and every pair sum factors into a product of
per-side sums, so the pairs themselves are never materialized.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envseries.functions import TREND_ORIGIN, valid
from envseries.session import checkpoint_root, ship_package
from envseries.sources.tables import read_table


def _air(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "air_hourly").filter(F.col("city").isNotNull())


def _x_days(d) -> F.Column:
    return F.datediff(d, F.lit(TREND_ORIGIN).cast("date")).cast("double")


def daily_means(air: DataFrame, measure: str) -> DataFrame:
    """Per (city, event_date) with a valid value: the mean over all rows of the day."""
    return (air.groupBy("city", "event_date").agg(F.avg(valid(measure)).alias("y"))
            .filter(F.col("y").isNotNull()))


def trend(air: DataFrame, measure: str = "pm2_5") -> DataFrame:
    """Least-squares line of daily means on days since the trend origin, per city."""
    days = air.groupBy("city", "event_date").agg(F.avg(valid(measure)).alias("y")) \
        .withColumn("x", _x_days("event_date"))
    fit = F.col("n_days") >= 2
    return days.groupBy("city").agg(
        F.count("y").alias("n_days"),
        F.regr_slope("y", "x").alias("_slope"), F.regr_intercept("y", "x").alias("_icpt"),
        F.avg("y").alias(f"mean_{measure}"),
    ).select("city", "n_days", F.when(fit, F.col("_slope")).alias("slope_per_day"),
             F.when(fit, F.col("_icpt")).alias("intercept"), f"mean_{measure}")


def daily_trend_slope(spark: SparkSession, base: str) -> DataFrame:
    return trend(_air(spark, base), "pm2_5")


def forecast(air: DataFrame, horizon_days: int) -> DataFrame:
    """Extend each city's daily-mean index trend ``horizon_days`` past its last day."""
    days = daily_means(air, "european_aqi").withColumn("x", _x_days("event_date"))
    fits = (days.groupBy("city").agg(
        F.count(F.lit(1)).alias("_n"), F.regr_slope("y", "x").alias("_b"),
        F.regr_intercept("y", "x").alias("_a"), F.max("event_date").alias("_last"))
        .filter((F.col("_n") >= 2) & F.col("_b").isNotNull()))
    ahead = fits.select("city", "_a", "_b",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_k"), "_last")
    date = F.date_add("_last", F.col("_k"))
    return ahead.select("city", date.alias("forecast_date"),
                        (F.col("_a") + F.col("_b") * _x_days(date)).alias("forecast_aqi"))


def aqi_trend_forecast(spark: SparkSession, base: str, horizon_days: int = 7) -> DataFrame:
    return forecast(_air(spark, base), horizon_days)


def zscores(air: DataFrame, threshold: float) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from the city mean.

    The per-city statistics are one row per city; adaptive execution broadcasts them
    when their measured size allows, and otherwise splits the hot city's partition.
    """
    rows = air.select("city", "date", "current_datetime", valid("pm10").alias("pm10")) \
        .filter(F.col("pm10").isNotNull())
    stats = rows.groupBy("city").agg(F.avg("pm10").alias("_m"), F.stddev_pop("pm10").alias("_s"))
    z = (F.col("pm10") - F.col("_m")) / F.col("_s")
    return (rows.join(stats.filter(F.col("_s") > 0), "city")
            .filter(F.abs(z) > threshold)
            .select("city", "date", "current_datetime", "pm10", z.alias("z_score")))


def anomaly_zscore(spark: SparkSession, base: str, threshold: float = 3.0) -> DataFrame:
    return zscores(_air(spark, base), threshold)


GROUP = ["event_date", "city"]


def sigma_clip(air: DataFrame, measure: str = "pm10", k: float = 3.0) -> DataFrame:
    """Iterated k-sigma clipping of each city-day's values until nothing more is discarded.

    Values are first counted per (city-day, value).  Each round computes every open
    group's mean, then its population deviation, with partial aggregates joined back,
    so a group of any size is split across tasks.  A group that discards nothing in a
    round is finished: that round's count and mean are its result.  Only open groups'
    remaining values go on to the next round, so rounds shrink; the loop ends when no
    group is open.  Lineage is cut each round by checkpointing to the shared folder.
    """
    spark = air.sparkSession
    checkpoint_root(spark)
    live = (air.select(*GROUP, valid(measure).alias("v")).filter(F.col("v").isNotNull())
            .groupBy(*GROUP, "v").agg(F.count(F.lit(1)).cast("double").alias("c"))).checkpoint()
    sizes = live.groupBy(*GROUP).agg(F.sum("c").cast("bigint").alias("n_values"))
    finished = []
    rnd = 0
    while live.limit(1).count() > 0:
        rnd += 1
        mean = live.groupBy(*GROUP).agg((F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("_m"),
                                        F.sum("c").alias("_n"))
        dev = (live.join(mean, GROUP)
               .groupBy(*GROUP, "_m", "_n")
               .agg(F.sqrt(F.sum(F.col("c") * F.pow(F.col("v") - F.col("_m"), 2)) / F.col("_n")).alias("_s")))
        judged = live.join(dev, GROUP).withColumn(
            "_drop", F.abs(F.col("v") - F.col("_m")) > k * F.col("_s"))
        per_group = judged.groupBy(*GROUP, "_m", "_n").agg(F.max("_drop").alias("_any")).checkpoint()
        finished.append(per_group.filter(~F.col("_any")).select(
            *GROUP, F.col("_n").cast("bigint").alias("n_kept"), F.lit(rnd).alias("iterations"),
            F.col("_m").alias(f"clipped_mean_{measure}")))
        open_groups = per_group.filter("_any").select(*GROUP)
        live = (judged.filter(~F.col("_drop")).select(*GROUP, "v", "c")
                .join(open_groups, GROUP, "left_semi")).checkpoint()
    done = finished[0] if finished else None
    for part in finished[1:]:
        done = done.unionByName(part)
    if done is None:
        return sizes.select(*GROUP, "n_values", F.lit(0).cast("bigint").alias("n_kept"),
                            F.lit(0).alias("iterations"), F.lit(None).cast("double").alias(f"clipped_mean_{measure}"))
    return sizes.join(done, GROUP).select(
        *GROUP, "n_values", "n_kept", F.col("iterations").cast("int").alias("iterations"), f"clipped_mean_{measure}")


def sigma_clipped_daily_mean(spark: SparkSession, base: str) -> DataFrame:
    return sigma_clip(_air(spark, base), "pm10", 3.0)


CORRELATED = {"temperature": "temperature_2m", "humidity": "relative_humidity_2m",
              "wind_speed": "wind_speed_10m", "precipitation": "precipitation"}


def _pearson(name: str) -> F.Column:
    """Correlation from sums of centred values; null under two pairs or if either side is constant."""
    n, sx, sy, sxy, sxx, syy = (F.col(f"{name}_{s}") for s in ("n", "sx", "sy", "sxy", "sxx", "syy"))
    varies = (F.col(f"{name}_x0") < F.col(f"{name}_x1")) & (F.col(f"{name}_y0") < F.col(f"{name}_y1"))
    spread = (n * sxx - sx * sx) * (n * syy - sy * sy)
    return F.when((n >= 2) & varies & (spread > 0), (n * sxy - sx * sy) / F.sqrt(spread))


def _centred_hours(df: DataFrame, columns: list[str], rows: str) -> DataFrame:
    """Per city-hour, its rows and each column's count, sums of centred values, least and greatest value.

    Centring on the city's mean keeps large offsets from cancelling all digits of the sums.
    """
    df = df.filter(F.col("city").isNotNull())
    means = df.groupBy("city").agg(*[F.avg(valid(c)).alias(f"mean_{c}") for c in columns])
    sums = []
    for c in columns:
        value = valid(c)
        off = value - F.col(f"mean_{c}")
        sums += [F.count(value).cast("double").alias(f"n_{c}"), F.sum(off).alias(f"s_{c}"), F.sum(off * off).alias(f"q_{c}"),
                 F.min(value).alias(f"min_{c}"), F.max(value).alias(f"max_{c}")]
    return df.join(means, "city").groupBy("city", "date").agg(F.count(F.lit(1)).cast("double").alias(rows), *sums)


def pollen_correlation(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Pearson correlation of grass pollen with four weather measures over same-city,
    same-hour row pairs, each pair counted once per occurrence."""
    y = "grass_pollen"
    hours = _centred_hours(weather, list(CORRELATED.values()), "w_rows").join(
        _centred_hours(air, [y], "a_rows"), ["city", "date"])
    yn, ys, yq = F.col(f"n_{y}"), F.col(f"s_{y}"), F.col(f"q_{y}")
    sums = [F.sum(F.col("w_rows") * yn).alias("n_pairs")]
    for name, x in CORRELATED.items():
        xn, xs, xq = F.col(f"n_{x}"), F.col(f"s_{x}"), F.col(f"q_{x}")
        paired = (xn > 0) & (yn > 0)
        sums += [F.sum(xn * yn).alias(f"{name}_n"), F.sum(xs * yn).alias(f"{name}_sx"), F.sum(ys * xn).alias(f"{name}_sy"),
                 F.sum(xs * ys).alias(f"{name}_sxy"), F.sum(xq * yn).alias(f"{name}_sxx"), F.sum(yq * xn).alias(f"{name}_syy")]
        sums += [F.min(F.when(paired, F.col(f"min_{c}"))).alias(f"{name}_{s}0") for c, s in ((x, "x"), (y, "y"))]
        sums += [F.max(F.when(paired, F.col(f"max_{c}"))).alias(f"{name}_{s}1") for c, s in ((x, "x"), (y, "y"))]
    return hours.groupBy("city").agg(*sums).select(
        "city", F.col("n_pairs").cast("bigint").alias("n_pairs"),
        *[_pearson(name).alias(f"corr_{name}") for name in CORRELATED])


def weather_pollen_correlation(spark: SparkSession, base: str) -> DataFrame:
    return pollen_correlation(read_table(spark, base, "weather_hourly"), read_table(spark, base, "air_hourly"))


FEATURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation")
TERMS = ("intercept",) + FEATURES


def normal_equations(weather: DataFrame, air: DataFrame) -> DataFrame:
    """One row with X'X, X'y and n over all same-city, same-hour pairs with valid values, and the centres ``m_*``.

    Per city-hour the weather side holds sums over rows whose four features are all
    valid, the air side sums over rows with valid grass pollen; pair sums are products.
    Every column is centred on its mean first, as large offsets would cancel the digits of the sums.
    """
    fv = [valid(f) for f in FEATURES]
    ok = reduce(lambda p, q: p & q, [v.isNotNull() for v in fv])
    w = weather.filter(F.col("city").isNotNull()).select("city", "date", *[v.alias(f) for v, f in zip(fv, FEATURES)]) \
        .filter(ok)
    g = valid("grass_pollen")
    means = [v or 0.0 for v in (*w.agg(*map(F.avg, FEATURES)).first(), *air.agg(F.avg(g)).first())]
    xs = [F.lit(1.0)] + [F.col(f) - mean for f, mean in zip(FEATURES, means)]
    w_aggs = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(5) for j in range(i, 5)]
    wh = w.groupBy("city", "date").agg(F.count(F.lit(1)).cast("double").alias("w_n"), *w_aggs[1:],
                                       *[F.sum(xs[i]).alias(f"x_{i}") for i in range(5)])
    ah = air.filter(F.col("city").isNotNull() & g.isNotNull()).groupBy("city", "date").agg(
        F.count(F.lit(1)).cast("double").alias("a_n"), F.sum(g - means[-1]).alias("a_s"))
    hours = wh.join(ah, ["city", "date"])
    an, as_ = F.col("a_n"), F.col("a_s")
    total = [F.sum(F.col("w_n") * an).alias("n")]
    total += [F.sum((F.col("w_n") if (i, j) == (0, 0) else F.col(f"xx_{i}_{j}")) * an).alias(f"xx_{i}_{j}")
              for i in range(5) for j in range(i, 5)]
    total += [F.sum(F.col(f"x_{i}") * as_).alias(f"xy_{i}") for i in range(5)]
    return hours.agg(*total).select("*", *[F.lit(mean).alias(f"m_{i}") for i, mean in enumerate(means)])


def _solve(batches):
    out_schema_rows = []
    for pdf in batches:
        for _, r in pdf.iterrows():
            n = r["n"] if pd.notna(r["n"]) else 0.0
            xtx = np.zeros((5, 5))
            for i in range(5):
                for j in range(i, 5):
                    xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"] if pd.notna(r[f"xx_{i}_{j}"]) else 0.0
            xty = np.array([r[f"xy_{i}"] if pd.notna(r[f"xy_{i}"]) else 0.0 for i in range(5)])
            coef = [None] * 5
            if n >= 5 and np.linalg.matrix_rank(xtx) == 5:
                coef = list(np.linalg.solve(xtx, xty))
                coef[0] += r["m_4"] - sum(c * r[f"m_{i}"] for i, c in enumerate(coef[1:]))
            out_schema_rows += [(t, None if c is None else float(c), int(n)) for t, c in zip(TERMS, coef)]
    yield pd.DataFrame(out_schema_rows, columns=["term", "coefficient", "n_pairs"])


REGRESSION_SCHEMA = T.StructType([T.StructField("term", T.StringType()),
                                  T.StructField("coefficient", T.DoubleType()),
                                  T.StructField("n_pairs", T.LongType())])


def regression(weather: DataFrame, air: DataFrame) -> DataFrame:
    """Ordinary least squares of grass pollen on the four weather features.

    The 5 x 5 system is solved inside one task from the single-row normal equations.
    """
    ship_package(weather.sparkSession)
    return normal_equations(weather, air).coalesce(1).mapInPandas(_solve, REGRESSION_SCHEMA)


def pollen_weather_regression(spark: SparkSession, base: str) -> DataFrame:
    return regression(read_table(spark, base, "weather_hourly"), read_table(spark, base, "air_hourly"))


_V = "CASE WHEN isnan({m}) THEN NULL ELSE {m} END"

DAILY_TREND_SLOPE_SQL = f"""
WITH d AS (SELECT city, event_date, avg({_V.format(m='pm2_5')}) AS y,
                  CAST(event_date - DATE '{TREND_ORIGIN}' AS DOUBLE) AS x
           FROM air_hourly WHERE city IS NOT NULL GROUP BY city, event_date)
SELECT city, count(y) AS n_days,
       CASE WHEN count(y) >= 2 THEN regr_slope(y, x) END AS slope_per_day,
       CASE WHEN count(y) >= 2 THEN regr_intercept(y, x) END AS intercept,
       avg(y) AS mean_pm2_5
FROM d GROUP BY city
"""

AQI_TREND_FORECAST_SQL = f"""
WITH d AS (SELECT city, event_date, avg({_V.format(m='european_aqi')}) AS y,
                  CAST(event_date - DATE '{TREND_ORIGIN}' AS DOUBLE) AS x
           FROM air_hourly WHERE city IS NOT NULL GROUP BY city, event_date HAVING y IS NOT NULL),
f AS (SELECT city, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(event_date) AS last
      FROM d GROUP BY city HAVING count(*) >= 2 AND regr_slope(y, x) IS NOT NULL)
SELECT city, CAST(last + INTERVAL 1 DAY * k AS DATE) AS forecast_date,
       a + b * CAST(CAST(last + INTERVAL 1 DAY * k AS DATE) - DATE '{TREND_ORIGIN}' AS DOUBLE) AS forecast_aqi
FROM f, range(1, 8) r(k)
"""

ANOMALY_ZSCORE_SQL = f"""
WITH r AS (SELECT city, date, current_datetime, {_V.format(m='pm10')} AS pm10 FROM air_hourly
           WHERE city IS NOT NULL AND {_V.format(m='pm10')} IS NOT NULL),
s AS (SELECT city, avg(pm10) AS m, stddev_pop(pm10) AS s FROM r GROUP BY city)
SELECT r.city, r.date, r.current_datetime, r.pm10, (r.pm10 - s.m) / s.s AS z_score
FROM r JOIN s ON r.city = s.city WHERE s.s > 0 AND abs((r.pm10 - s.m) / s.s) > 3
"""
