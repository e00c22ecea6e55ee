"""Statistical jobs against brute-force computations over the same rows."""

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from envseries.operators import models, summaries


def _pdf(base, table):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(base, table)}.parquet')").df()


def _valid(s):
    return s.where(~s.isna())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sigma_clipping_matches_loop(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    air = _pdf(base, "air_hourly")
    air = air[air.city.notna()]
    expected = {}
    for (day, city), g in air.groupby(["event_date", "city"]):
        v = g.pm10.dropna().to_numpy()
        if len(v) == 0:
            continue
        kept, it = v, 0
        while True:
            it += 1
            m, s = kept.mean(), kept.std()
            nxt = kept[np.abs(kept - m) <= 3 * s]
            if len(nxt) == len(kept):
                break
            kept = nxt
        expected[(pd.Timestamp(day).date(), city)] = (len(v), len(kept), it, kept.mean())
    got = {(r.event_date, r.city): (r.n_values, r.n_kept, r.iterations, r.clipped_mean_pm10)
           for r in models.sigma_clipped_daily_mean(spark, base).collect()}
    assert got.keys() == expected.keys()
    for k, (n, kept, it, mean) in expected.items():
        assert got[k][:3] == (n, kept, it)
        assert math.isclose(got[k][3], mean, rel_tol=1e-9)


def _pairs(base):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT w.city, w.temperature_2m, w.relative_humidity_2m, w.wind_speed_10m, w.precipitation, a.grass_pollen
        FROM read_parquet('{base}/weather_hourly.parquet') w JOIN read_parquet('{base}/air_hourly.parquet') a
          ON w.city = a.city AND w.date = a.date""").df()


def test_regression_matches_least_squares(spark, odd):
    p = _pairs(odd)
    cols = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "precipitation", "grass_pollen"]
    p = p.dropna(subset=cols)
    x = np.column_stack([np.ones(len(p))] + [p[c].to_numpy() for c in cols[:4]])
    beta = np.linalg.lstsq(x, p.grass_pollen.to_numpy(), rcond=None)[0]
    got = {r.term: r for r in models.pollen_weather_regression(spark, odd).collect()}
    for term, b in zip(models.TERMS, beta):
        assert math.isclose(got[term].coefficient, b, rel_tol=1e-6, abs_tol=1e-9)
        assert got[term].n_pairs == len(p)


def test_regression_with_large_offsets(spark):
    x = np.random.default_rng(2).random((50, 4))
    weather = _hours(spark, list(models.FEATURES), (x + 1e7).tolist())
    air = _hours(spark, ["grass_pollen"], (x @ [1, 2, 3, 4] + 5)[:, None].tolist())
    found = {r.term: r.coefficient for r in models.regression(weather, air).collect()}
    assert [found[f] for f in models.FEATURES] == pytest.approx([1, 2, 3, 4], rel=1e-5)


def test_correlation_matches_pairs(spark, odd):
    p = _pairs(odd)
    got = {r.city: r for r in models.weather_pollen_correlation(spark, odd).collect()}
    assert set(got) == set(p.city.unique())
    for city, g in p.groupby("city"):
        assert got[city].n_pairs == g.grass_pollen.notna().sum()
        both = g.dropna(subset=["grass_pollen", "temperature_2m"])
        if len(both) >= 2 and both.temperature_2m.std() > 0 and both.grass_pollen.std() > 0:
            r = np.corrcoef(both.temperature_2m, both.grass_pollen)[0, 1]
            assert math.isclose(got[city].corr_temperature, r, rel_tol=1e-6, abs_tol=1e-9)


def test_approximations_within_their_bounds(spark, odd):
    air = _pdf(odd, "air_hourly")
    air = air[air.city.notna()]
    got = {(r.event_date, r.city): r for r in summaries.approx_daily_percentiles(spark, odd).collect()}
    for (day, city), g in air.groupby(["event_date", "city"]):
        v = np.sort(g.pm2_5.dropna().to_numpy())
        if len(v) == 0:
            continue
        r = got[(pd.Timestamp(day).date(), city)]
        assert r.n_values == len(v)
        for q, target in ((r.median_pm2_5, 0.5), (r.p90_pm2_5, 0.9)):
            ranks = np.nonzero(v == q)[0] + 1
            assert np.min(np.abs(ranks - target * len(v))) <= 0.01 * len(v) + 1
    exact = _pdf(odd, "air_hourly").groupby("event_date").city.nunique()
    for r in summaries.approx_distinct_cities(spark, odd).collect():
        e = exact[pd.Timestamp(r.event_date)]
        assert math.floor(0.95 * e) <= r.approx_cities <= math.ceil(1.05 * e)


def _hours(spark, columns, values):
    """Hourly rows of one invented city."""
    start = datetime.datetime(2024, 1, 1)
    rows = [("A", start + datetime.timedelta(hours=i), *v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "city string, date timestamp_ntz, " + ", ".join(f"{c} double" for c in columns))


def test_correlation_of_constant_and_of_shifted_series(spark):
    x = [float(v) for v in (3, 1, 4, 1, 5, 9, 2, 6)]
    weather = _hours(spark, list(models.CORRELATED.values()), [(v + 1e9, 0.1, v, 2.3) for v in x])
    row = models.pollen_correlation(weather, _hours(spark, ["grass_pollen"], [(v * v,) for v in x])).first()
    expected = np.corrcoef(x, np.square(x))[0, 1]
    assert row.corr_temperature == pytest.approx(expected) and row.corr_wind_speed == pytest.approx(expected)
    assert row.corr_humidity is None and row.corr_precipitation is None
    flat = models.pollen_correlation(weather, _hours(spark, ["grass_pollen"], [(0.1,)] * 8)).first()
    assert flat.corr_temperature is None and flat.n_pairs == 8
