"""How the join of the two feeds and the exports of their rows grow with the input. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from envseries.feeds import AIR_HOURLY_SCHEMA
from envseries.session import fresh_path
from envseries.sinks.writers import export_csv


def _rows(spark, schema, cities, each):
    """``each`` rows for every city, all on one day."""
    ids = spark.range(cities * each)
    values = {"city": F.concat(F.lit("City "), F.col("id") % cities), "event_date": F.lit(dt.date(2024, 1, 1))}
    other = lambda f: F.expr("TIMESTAMP_NTZ'2024-01-01 05:00:00'") if "datetime" in f.name or f.name == "date" else F.col("id") / 10
    return ids.select(*(values.get(f.name, other(f)).cast(f.dataType).alias(f.name) for f in schema.fields))


def test_csv_exports_are_compressed(spark):
    air, path = _rows(spark, AIR_HOURLY_SCHEMA, 10, 500).coalesce(1), fresh_path(spark, "csv")
    export_csv(air, path)
    stored = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    assert stored < 5000 * 60
