"""Load history of the hourly tables: repeated rows, reloads and point-in-time views.

Several loads can deliver the same city-hour.  Every job first aggregates within each
task, so the hot 'Unknown' city crosses the network as counts, maxima and distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.feeds import AIR_HOURLY_SCHEMA, AIR_MEASURES
from envseries.functions import epoch_micros
from envseries.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def latest_loads(hourly: DataFrame) -> DataFrame:
    """Rows of the newest load of each (city, date), one copy of each distinct row.

    NaN equals NaN and null equals null when rows are compared.  The newest load time of each
    key is aggregated alone and joined back.
    """
    newest = hourly.groupBy(F.col("city").alias("_city"), F.col("date").alias("_date")).agg(
        F.max("current_datetime").alias("_newest"))
    same = (hourly["city"].eqNullSafe(F.col("_city")) & (hourly["date"] == F.col("_date"))
            & (hourly["current_datetime"] == F.col("_newest")))
    return hourly.join(newest, same, "left_semi").dropDuplicates(hourly.columns)


def dedupe_latest_readings(spark: SparkSession, base: str) -> DataFrame:
    return latest_loads(read_table(spark, base, "air_hourly"))


AS_OF_TIME = "2024-04-05 00:00:00"


def snapshot_as_of(hourly: DataFrame, as_of: str) -> DataFrame:
    """The table as it stood after the loads up to ``as_of``."""
    return latest_loads(hourly.filter(F.col("current_datetime") <= F.expr(f"TIMESTAMP_NTZ'{as_of}'")))


def as_of_snapshot(spark: SparkSession, base: str, as_of: str = AS_OF_TIME) -> DataFrame:
    return snapshot_as_of(read_table(spark, base, "air_hourly"), as_of)


def _set_fingerprint(measures: tuple[str, ...]):
    """A 64-bit hash of a measure tuple; positions are mixed in so nulls cannot shift."""
    parts = [c for i, m in enumerate(measures) for c in (F.lit(i), F.col(m))]
    return F.xxhash64(*parts).cast("decimal(20,0)")


def reload_report(hourly: DataFrame, measures: tuple[str, ...] = AIR_MEASURES) -> DataFrame:
    """City-hours loaded more than once: loads, first and last load, delay, revision.

    Two loads carry the same values when their sets of distinct measure tuples are
    equal; each set is compared by its size and the sum of its tuple hashes, so no
    set is collected into memory.
    """
    keyed = hourly.filter(F.col("city").isNotNull())
    tuples = keyed.select("city", "date", "current_datetime", *measures).distinct()
    per_load = (tuples.withColumn("_h", _set_fingerprint(measures))
                .groupBy("city", "date", "current_datetime")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("_h").alias("_hsum")))
    fp = F.struct("_n", "_hsum")
    per_key = per_load.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("current_datetime").alias("first_load"),
        F.max("current_datetime").alias("last_load"),
        F.min_by(fp, "current_datetime").alias("_first"),
        F.max_by(fp, "current_datetime").alias("_last"),
    )
    return per_key.filter(F.col("loads") >= 2).select(
        "city", "date", "loads", "first_load", "last_load",
        F.floor((epoch_micros("last_load") - epoch_micros("date")) / HOUR_MICROS)
        .cast("bigint").alias("delay_hours"),
        (F.col("_first") != F.col("_last")).alias("revised"))


def late_reload_report(spark: SparkSession, base: str) -> DataFrame:
    return reload_report(read_table(spark, base, "air_hourly"))


def duplicates(hourly: DataFrame) -> DataFrame:
    """Per city-day: rows, distinct rows, repeated rows and hours loaded more than once.

    Repeated rows are counted within each task before the first shuffle.
    """
    cols = hourly.columns
    distinct_rows = hourly.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_load = distinct_rows.groupBy("event_date", "city", "date", "current_datetime").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    per_hour = per_load.groupBy("event_date", "city", "date").agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"),
        F.count(F.lit(1)).alias("_loads"))
    per_day = per_hour.groupBy("event_date", "city").agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_loads") >= 2).alias("reloaded_hours"))
    return (per_day.withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))
            .filter((F.col("repeated_rows") > 0) | (F.col("reloaded_hours") > 0))
            .select("event_date", "city", "row_count", "distinct_rows", "repeated_rows",
                    "reloaded_hours"))


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    return duplicates(read_table(spark, base, "air_hourly"))


_ALL = ", ".join(AIR_HOURLY_SCHEMA.fieldNames())

DEDUPE_LATEST_READINGS_SQL = f"""
SELECT DISTINCT {_ALL} FROM (
  SELECT *, max(current_datetime) OVER (PARTITION BY city, date) AS newest FROM air_hourly)
WHERE current_datetime = newest
"""

AS_OF_SNAPSHOT_SQL = f"""
SELECT DISTINCT {_ALL} FROM (
  SELECT *, max(current_datetime) OVER (PARTITION BY city, date) AS newest FROM air_hourly
  WHERE current_datetime <= TIMESTAMP '{AS_OF_TIME}')
WHERE current_datetime = newest
"""

_TUPLE = ", ".join(AIR_MEASURES)

LATE_RELOAD_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT city, date, current_datetime, {_TUPLE} FROM air_hourly WHERE city IS NOT NULL),
k AS (SELECT city, date, count(DISTINCT current_datetime) AS loads, min(current_datetime) AS first_load,
             max(current_datetime) AS last_load FROM t GROUP BY city, date HAVING count(DISTINCT current_datetime) >= 2),
f AS (SELECT t.city, t.date, {', '.join('t.' + m for m in AIR_MEASURES)} FROM t JOIN k
        ON t.city = k.city AND t.date = k.date AND t.current_datetime = k.first_load),
l AS (SELECT t.city, t.date, {', '.join('t.' + m for m in AIR_MEASURES)} FROM t JOIN k
        ON t.city = k.city AND t.date = k.date AND t.current_datetime = k.last_load),
d AS (SELECT city, date FROM (SELECT * FROM f EXCEPT SELECT * FROM l)
      UNION SELECT city, date FROM (SELECT * FROM l EXCEPT SELECT * FROM f))
SELECT k.city, k.date, k.loads, k.first_load, k.last_load,
       CAST(floor((epoch_us(k.last_load) - epoch_us(k.date)) / 3600000000.0) AS BIGINT) AS delay_hours,
       EXISTS (SELECT 1 FROM d WHERE d.city = k.city AND d.date = k.date) AS revised
FROM k
"""

DUPLICATE_ROWS_REPORT_SQL = f"""
WITH g AS (
  SELECT event_date, city, count(*) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM air_hourly x
            WHERE x.event_date = a.event_date AND x.city IS NOT DISTINCT FROM a.city)) AS distinct_rows
  FROM air_hourly a GROUP BY event_date, city),
r AS (SELECT event_date, city, count(*) AS reloaded_hours FROM (
        SELECT event_date, city, date FROM air_hourly GROUP BY event_date, city, date
        HAVING count(DISTINCT current_datetime) >= 2) GROUP BY event_date, city)
SELECT g.event_date, g.city, g.row_count, g.distinct_rows, g.row_count - g.distinct_rows AS repeated_rows,
       coalesce(r.reloaded_hours, 0) AS reloaded_hours
FROM g LEFT JOIN r ON g.event_date = r.event_date AND g.city IS NOT DISTINCT FROM r.city
WHERE g.row_count > g.distinct_rows OR coalesce(r.reloaded_hours, 0) > 0
"""
