"""Hand-made cases for the daily statistics and rounding."""

import datetime as dt
import math

from pyspark.sql import functions as F

from envseries.feeds import WEATHER_HOURLY_SCHEMA
from envseries.functions import round_measure

NAN = float("nan")


def _weather(spark, values, city="C"):
    rows = []
    for i, v in enumerate(values):
        row = [dt.datetime(2024, 1, 1, i)] + [v] * 10 + [city, dt.datetime(2024, 4, 1), dt.date(2024, 1, 1)]
        rows.append(tuple(row))
    return spark.createDataFrame(rows, WEATHER_HOURLY_SCHEMA)


def test_round_measure_has_no_negative_zero(spark):
    df = spark.createDataFrame([(1.005,), (-0.001,), (2.675,)], "x double")
    got = [r.y for r in df.select(round_measure(F.col("x")).alias("y")).collect()]
    assert got[0] == 1.0
    assert got[1] == 0.0 and math.copysign(1.0, got[1]) == 1.0
    assert got[2] == 2.68  # 2.675 * 100 is exactly 267.5 in binary
