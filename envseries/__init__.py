"""Spark jobs for hourly environmental time series: air quality, pollen and weather.

The package turns planned data requests and their stored replies into hourly tables,
names coordinates after places, lands the rows as CSV, Parquet and catalog tables,
and computes daily, monthly and series statistics per city.  Every job is a
DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["feeds", "session"]
