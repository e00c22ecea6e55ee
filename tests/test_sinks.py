"""Round trips and write modes of the sinks, and partition pruning on read."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from envseries.feeds import AIR_HOURLY_SCHEMA, AIR_MEASURES
from envseries.session import fresh_path, work_table
from envseries.sinks import writers
from envseries.sources.partitioned import read_day_range


def _rows(spark):
    base = [dt.datetime(2024, 1, 1, 0, 0, 0, 123456), 1.5, float("nan"), None] + [0.25] * 10
    cities = ["Málaga", "Bilbao, Norte", 'Say "hi"', "  spaced  ", "tab\there", None]
    rows = []
    for i, city in enumerate(cities):
        rows.append(tuple(base + [city, dt.datetime(2024, 4, 1, 6, 0, 0, 654321 + i),
                                  dt.date(2024, 1, 1 + i)]))
    rows.append(rows[0])
    return spark.createDataFrame(rows, AIR_HOURLY_SCHEMA)


def _canon(rows):
    def c(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(c(x) for x in r) for r in rows), key=repr)


def test_csv_round_trip_and_replace(spark):
    df = _rows(spark)
    dest = fresh_path(spark, "csv")
    writers.export_csv(df.limit(1), dest)
    writers.export_csv(df, dest)
    back = writers.read_csv_export(spark, dest, AIR_HOURLY_SCHEMA)
    assert _canon(back.collect()) == _canon(df.collect())


def test_format_from_suffix(spark):
    df = _rows(spark)
    for suffix in (".csv", ".PARQUET"):
        dest = fresh_path(spark, "w") + suffix
        writers.export_by_extension(df, dest)
        assert _canon(writers.read_by_extension(spark, dest, AIR_HOURLY_SCHEMA).collect()) == _canon(df.collect())
    bare = fresh_path(spark, "w")
    with pytest.raises(ValueError):
        writers.export_by_extension(df, bare)
    assert not os.path.exists(bare.replace("file:", ""))


def test_partitioned_append_and_overwrite_days(spark):
    df = _rows(spark)
    root = fresh_path(spark, "days")
    writers.export_partitioned_parquet(df, root, "append")
    one_day = df.filter(F.col("event_date") == dt.date(2024, 1, 1))
    writers.export_partitioned_parquet(one_day, root, "append")
    assert read_day_range(spark, root, "2024-01-01", "2024-01-31").count() == df.count() + one_day.count()
    writers.export_partitioned_parquet(one_day, root, "overwrite_days")
    back = read_day_range(spark, root, "2024-01-01", "2024-01-31")
    assert back.count() == df.count()
    assert back.columns == AIR_HOURLY_SCHEMA.fieldNames() + ["current_date"]
    assert read_day_range(spark, root, "2030-01-01", "2030-01-02").count() == 0


def test_day_range_reads_only_its_folders(spark):
    root = fresh_path(spark, "days")
    writers.export_partitioned_parquet(_rows(spark), root, "append")
    plan = read_day_range(spark, root, "2024-01-02", "2024-01-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan


def test_create_fails_when_table_exists_and_keeps_it(spark):
    df = _rows(spark)
    name = work_table(spark, "created")
    writers.create_table(df, name)
    with pytest.raises(AnalysisException):
        writers.create_table(df.limit(1), name)
    assert spark.table(name).count() == df.count()


def test_replace_and_partition_cluster(spark):
    df = _rows(spark)
    name = work_table(spark, "clustered")
    writers.partition_cluster_table(df.limit(2), name)
    writers.partition_cluster_table(df, name)
    assert _canon(spark.table(name).collect()) == _canon(df.collect())
    plan = spark.table(name).filter(F.col("event_date") == dt.date(2024, 1, 2))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan


def test_append_by_name(spark):
    df = _rows(spark)
    name = work_table(spark, "appended")
    writers.replace_table(df, name)
    writers.append_by_name(df.select(*reversed(df.columns)), name)
    assert spark.table(name).count() == 2 * df.count()
    assert _canon(spark.table(name).select(*AIR_MEASURES).distinct().collect()) == \
        _canon(df.select(*AIR_MEASURES).distinct().collect())
