"""Publishing checked batches, and refreshing stored tables after new replies."""

import datetime as dt

import pytest

from envseries.feeds import AIR_HOURLY_SCHEMA
from envseries.plans import  publishing
from envseries.session import fresh_path


def _batch(spark, *cities):
    date = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(date, *[1.0] * 13, city, date, date.date()) for city in cities], AIR_HOURLY_SCHEMA)


def test_failing_batches_are_never_readable(spark):
    root = fresh_path(spark, "publishing")
    batches = [("1", _batch(spark, "A", "A")), ("2", _batch(spark, "B", None)), ("3", _batch(spark)), ("4", _batch(spark, "Unknown"))]
    for _ in range(2):  # the second time, all batches are known
        found = publishing.publish_batches(spark, batches, f"{root}/table", f"{root}/aside").orderBy("name").collect()
        assert [tuple(r) for r in found] == [("1", 2, 0, True, 2), ("2", 2, 1, False, 2), ("3", 0, 0, False, 2), ("4", 1, 0, True, 3)]
        assert sorted(r["city"] for r in spark.read.parquet(f"{root}/table").collect()) == ["A", "A", "Unknown"]
        aside = spark.read.parquet(f"{root}/aside").collect()
        assert {(r["city"], r["failed_checks"]) for r in aside} == {("B", "null_city"), (None, "null_city")}


def _files(spark, path):
    names = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_modification_time").distinct()
    return {tuple(r) for r in names.collect()}


def _rows(df):
    return sorted(map(str, df.drop("current_datetime").select(*sorted(set(df.columns) - {"current_datetime"})).collect()))
