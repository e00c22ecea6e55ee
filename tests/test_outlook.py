"""Next-day predictions, and which days are left to request. All rows are made up for the tests, but for the archive."""

import datetime
import json

from pyspark.sql import functions as F

from envseries.operators import outlook
from envseries.sources.tables import read_table


def test_predictions_beat_the_latest_value_and_ignore_later_ones(spark, sf0001):
    archive = read_table(spark, sf0001, "air_daily_archive")
    found = outlook.predict_next_day(archive).toPandas().set_index(["city", "event_date"]).sort_index()
    latest = outlook.with_history(archive).toPandas().set_index(["city", "event_date"]).latest[found.index]
    assert found.predicted_aqi.notna().all()
    assert ((found.predicted_aqi - found.actual_aqi) ** 2).mean() < ((latest - found.actual_aqi) ** 2).mean()
    day = datetime.date(2023, 10, 1)
    changed = archive.withColumn("avg_european_aqi", F.when(F.col("event_date") >= day, 500.0).otherwise(F.col("avg_european_aqi")))
    again = outlook.predict_next_day(changed).toPandas().set_index(["city", "event_date"]).predicted_aqi
    early = [key for key in found.index if key[1] <= day]
    assert len(early) and (abs(again[early] - found.predicted_aqi[early]) < 1e-9).all()


def test_predictions_without_a_past_to_learn_from(spark):
    rows = [(1, datetime.date(2023, 10, d), "A", 1.0, 1.0, float(d)) for d in (1, 2, 4)]
    archive = spark.createDataFrame(rows, "location_id long, event_date date, city string, avg_pm10 double, "
                                          "avg_pm2_5 double, avg_european_aqi double")
    assert [(r.actual_aqi, r.predicted_aqi) for r in outlook.predict_next_day(archive).orderBy("event_date").collect()] == [
        (2.0, 1.0), (4.0, 2.0)]
    assert outlook.predict_next_day(archive.limit(0)).count() == 0
