"""Rows that sound tables rarely hold: odd reply bodies, clock changes, text with line breaks. All are made up."""

import datetime as dt

import pytest

from envseries.feeds import AIR_HOURLY_SCHEMA
from envseries.functions import epoch_micros, extract_city
from envseries.operators import history
from envseries.session import fresh_path
from envseries.sinks.writers import export_csv, read_csv_export


@pytest.mark.parametrize("body,city", [
    ('{"address": {"city": "Ulm"}}', "Ulm"), ('\n {"address": {"city": "Ulm"}} \n', "Ulm"), ('{"address": {"city": 123}}', None),
    ('{"address": {"city": {"a": 1}}}', None), ('{"address": {"city": true}}', None), ('{"address": {"city": null}}', None),
    ('{"address": {"city": "Ulm"}} and more', None), ('{"address": {"ci', None), ("[]", None), (None, None)])
def test_city_must_be_text(spark, body, city):
    assert spark.createDataFrame([(body,)], "b string").select(extract_city("b")).first()[0] == city


def _air(city, date, value=1.0, load=1, event_date=None):
    return (date, *[value] * 13, city, dt.datetime(2024, 4, load), event_date or date.date())


def test_results_do_not_depend_on_the_session_zone(spark):
    rows = [_air("A", dt.datetime(2024, 3, 30, 20) + dt.timedelta(hours=h), float(h), load) for h in range(12) for load in (1, 2)]
    air = spark.createDataFrame(rows, AIR_HOURLY_SCHEMA)
    found = []
    for zone in ("UTC", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        micros = [r[0] for r in air.select(epoch_micros("date")).distinct().orderBy(epoch_micros("date")).collect()]
        found.append((micros, sorted(map(tuple, history.reload_report(air).select("date", "delay_hours").collect()))))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
    assert found[0][0][0] == int(dt.datetime(2024, 3, 30, 20, tzinfo=dt.UTC).timestamp()) * 1_000_000
    assert {b - a for a, b in zip(found[0][0], found[0][0][1:])} == {3_600_000_000}


def test_csv_keeps_line_breaks_and_empty_text(spark):
    cities = ["Bad\nHomburg", "a\r\nb", "", None, 'say "x", y', " pad ", "nan"]
    air = spark.createDataFrame([_air(c, dt.datetime(2024, 1, 1, i), None if i == 2 else 0.5) for i, c in enumerate(cities)],
                                AIR_HOURLY_SCHEMA)
    path = fresh_path(spark, "csv")
    export_csv(air, path)
    assert sorted(map(tuple, read_csv_export(spark, path, AIR_HOURLY_SCHEMA).collect()), key=repr) == sorted(
        map(tuple, air.collect()), key=repr)
