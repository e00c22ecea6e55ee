"""Export and table jobs over the stored hourly tables, each returning what it wrote.

Destinations are fresh folders or tables under the session's checkpoint root, so the
jobs can run on a cluster; reading the output back proves the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envseries.feeds import AIR_HOURLY_SCHEMA, WEATHER_HOURLY_SCHEMA
from envseries.session import fresh_path, work_table
from envseries.sinks.writers import (export_by_extension, export_csv, export_partitioned_parquet,
                                     partition_cluster_table, read_by_extension, read_csv_export, replace_table)
from envseries.sources.partitioned import EXPORT_SCHEMA
from envseries.sources.tables import read_table


def export_air_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export the hourly air table as CSV (written twice: the second replaces the first)."""
    air = read_table(spark, base, "air_hourly")
    destination = fresh_path(spark, "air-csv")
    export_csv(air, destination)
    export_csv(air, destination)
    return read_csv_export(spark, destination, AIR_HOURLY_SCHEMA)


def export_weather_by_extension(spark: SparkSession, base: str, suffix: str = ".csv") -> DataFrame:
    """Export the hourly weather table in the format its destination suffix names."""
    destination = fresh_path(spark, "weather") + suffix
    export_by_extension(read_table(spark, base, "weather_hourly"), destination)
    return read_by_extension(spark, destination, WEATHER_HOURLY_SCHEMA)


def export_partitioned_parquet_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the hourly air table into an empty root, one folder per event day, and read it back."""
    root = fresh_path(spark, "air-by-day")
    export_partitioned_parquet(read_table(spark, base, "air_hourly"), root, "append")
    return spark.read.schema(EXPORT_SCHEMA).parquet(root).select(*EXPORT_SCHEMA.fieldNames())


def load_hourly_table_replace(spark: SparkSession, base: str) -> DataFrame:
    """Load the hourly air table into a named table twice; one copy remains."""
    air = read_table(spark, base, "air_hourly")
    name = work_table(spark, "airquality")
    replace_table(air, name)
    replace_table(air, name)
    return spark.table(name)


def partition_cluster_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the hourly weather table partitioned by day and city-ordered within each day."""
    weather = read_table(spark, base, "weather_hourly")
    name = work_table(spark, "weather_partitioned")
    partition_cluster_table(weather, name)
    return spark.table(name).select(*WEATHER_HOURLY_SCHEMA.fieldNames())


EXPORT_AIR_CSV_SQL = "SELECT * FROM air_hourly"
EXPORT_WEATHER_BY_EXTENSION_SQL = "SELECT * FROM weather_hourly"
EXPORT_PARTITIONED_PARQUET_SQL = "SELECT *, CAST(current_datetime AS DATE) AS current_date FROM air_hourly"
LOAD_HOURLY_TABLE_REPLACE_SQL = "SELECT * FROM air_hourly"
PARTITION_CLUSTER_HOURLY_SQL = "SELECT * FROM weather_hourly"
