"""Cities whose fine particulates move together: the closest ones of each city, and regions.

Both jobs compare profiles: a city's daily means less their own mean, scaled to length one. The product of two profiles is then the
correlation of the cities, with days that only one of them has counting as average ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envseries.operators.models import daily_means
from envseries.session import fresh_path, ship_package
from envseries.sources.tables import read_table

MIN_DAYS = 10
TOP = 10
LEAST_CORRELATION = 0.8
REGIONS = 5
SETTLED = 1e-9
# Search trees: their number, the cities that share a leaf, and the expected number of sampled cities they are built from.
TREES = 12
LEAF = 500
TREE_SAMPLE = 5000
BLOCK = 1000


def city_profiles(archive: DataFrame, measure: str = "avg_pm2_5", min_days: int = MIN_DAYS) -> DataFrame:
    """``city`` and ``profile``, one number for each date of the archive, written out as both jobs read it many times.

    Cities with values on fewer than ``min_days`` dates, or with equal values on all, have none.
    """
    spark = archive.sparkSession
    ship_package(spark)
    days = daily_means(archive.filter(F.col("city") != "Unknown"), measure)
    cities = days.groupBy("city").agg(F.collect_list(F.struct("event_date", "y")).alias("days"), F.count("*").alias("n"),
                                      F.min("y").alias("low"), F.max("y").alias("high"))
    kept = cities.filter((F.col("n") >= min_days) & (F.col("low") < F.col("high")))
    dates = np.array(sorted(r[0] for r in days.select(F.unix_date("event_date")).distinct().collect()))  # bounded by the calendar

    @F.pandas_udf("array<double>")
    def profile(numbers: pd.Series, values: pd.Series) -> pd.Series:
        def one(at: np.ndarray, y: np.ndarray) -> np.ndarray:
            whole = np.zeros(len(dates))
            whole[np.searchsorted(dates, at)] = y - y.mean()
            return whole / np.linalg.norm(whole)
        return pd.Series([one(at, y) for at, y in zip(numbers, values)])
    path = fresh_path(spark, "profiles")
    numbers = F.transform("days", lambda d: F.unix_date(d["event_date"]))
    kept.select("city", profile(numbers, F.col("days.y")).alias("profile")).write.parquet(path)
    return spark.read.parquet(path)


def grow_tree(points: np.ndarray, leaf: float, rng: np.random.Generator) -> tuple | None:
    """Halve the points along the line between a random one and the one least like it, until ``leaf`` or fewer are left."""
    if len(points) <= leaf:
        return None
    start = points[rng.integers(len(points))]
    line = start - points[np.argmin(points @ start)]
    at = points @ line
    middle = np.median(at)
    if not (at < middle).any():
        return None
    return line, middle, grow_tree(points[at < middle], leaf, rng), grow_tree(points[at >= middle], leaf, rng)


def find_leaves(tree: tuple | None, points: np.ndarray) -> np.ndarray:
    """The leaf of each point, named by its way down."""
    names = np.full(len(points), "", dtype=object)
    open_nodes = [(tree, np.arange(len(points)), "")]
    while open_nodes:
        node, rows, name = open_nodes.pop()
        if node is None:
            names[rows] = name
            continue
        line, middle, left, right = node
        low = points[rows] @ line < middle
        open_nodes += [(left, rows[low], name + "0"), (right, rows[~low], name + "1")]
    return names


def closest_cities(profiles: DataFrame, top: int = TOP, least: float = LEAST_CORRELATION, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """Per city, the ``top`` other cities with the highest correlation of at least ``least``; a few may be missed.

    Cities are compared only within the leaves of several random trees, so the work grows with the number of cities and not with
    that of pairs. The trees are built from a bounded sample; every city is then put into a leaf of each. Up to
    ``leaf`` cities are compared with all others. Correlations are exact, and ties go to the lower name.
    """
    n = profiles.count()
    share = min(1.0, TREE_SAMPLE / max(n, 1))
    sample = profiles if share == 1.0 else profiles.sample(share, seed=7)
    points = np.array([r[0] for r in sample.select("profile").collect()])
    rng = np.random.default_rng(7)
    forest = [grow_tree(points, max(leaf * share, 8), rng) for _ in range(trees if n > leaf else 1)]
    shared = profiles.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.stack(batch["profile"]) if len(batch) else np.zeros((0, 1))
            for i, tree in enumerate(shared.value):
                yield batch.assign(tree=i, leaf=find_leaves(tree, rows))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("city")
        names, rows, found = group["city"].to_numpy(), np.stack(group["profile"]), []
        for start in range(0, len(rows), BLOCK):
            for i, products in enumerate(rows[start:start + BLOCK] @ rows.T, start):
                products[i] = -1.0
                best = np.argsort(-products.round(12), kind="stable")[:top]
                found += [(names[i], names[j], products[j]) for j in best if products[j] >= least]
        return pd.DataFrame(found, columns=["city", "other_city", "correlation"])
    placed = profiles.mapInPandas(place, "city string, profile array<double>, tree int, leaf string")
    pairs = placed.groupBy("tree", "leaf").applyInPandas(compare, "city string, other_city string, correlation double")
    order = Window.partitionBy("city").orderBy(F.round("correlation", 12).desc(), "other_city")
    return (pairs.groupBy("city", "other_city").agg(F.max("correlation").alias("correlation"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top).drop("place"))


def split_regions(profiles: DataFrame, regions: int = REGIONS) -> DataFrame:
    """``city``, ``region`` from 1 on, and ``distance`` to the region's mean profile, once no city is nearer to another region.

    Cities join the nearest centre and centres move to the mean of their cities, in turns. It begins with one region;
    whenever one has no city, the city furthest from its own centre founds it. A founder stays in its region if others are
    equally near, so cities with equal profiles can still fill several regions.
    """
    wanted = min(regions, profiles.count())
    if not wanted:
        return profiles.select("city", F.lit(0).alias("region"), F.lit(0.0).alias("distance"))
    centres = {0: np.array(profiles.select(vector_to_array(Summarizer.mean(array_to_vector("profile")))).first()[0])}
    founders: dict[int, str] = {}
    while True:
        joined = profiles.withColumn("at", _nearest(centres, founders)("city", "profile")).select("city", "profile", "at.*")
        # The furthest city; of equally far ones, one that founded no region.
        far = F.struct(F.round("distance", 9), ~F.col("city").isin(list(founders.values())), "city", "profile")
        found = {r["region"]: r for r in joined.groupBy("region").agg(
            F.count("*").alias("cities"), F.max(far).alias("far"),
            vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias("centre")).collect()}
        moved = {region: np.array(r["centre"]) for region, r in found.items()}
        if len(found) < wanted:
            empty = min(set(range(wanted)) - set(found))
            _, _, founders[empty], profile = max(r["far"] for r in found.values() if r["cities"] > 1)
            moved[empty] = np.array(profile)
        elif all(np.abs(moved[region] - centres[region]).max() < SETTLED for region in moved):
            return joined.select("city", (F.col("region") + 1).alias("region"), "distance")
        centres = moved


def _nearest(centres: dict[int, np.ndarray], founders: dict[int, str]):
    """The region with the nearest centre, and the distance to it."""
    order = sorted(centres)

    @F.pandas_udf("region int, distance double")
    def nearest(cities: pd.Series, profiles: pd.Series) -> pd.DataFrame:
        rows = np.stack(profiles)
        far = np.stack([np.linalg.norm(rows - centres[region], axis=1) for region in order], axis=1)
        best = far.argmin(axis=1)
        for at, region in enumerate(order):
            stays = (cities == founders.get(region)).to_numpy() & (far[:, at] <= far.min(axis=1) + SETTLED)
            best[stays] = at
        return pd.DataFrame({"region": np.array(order)[best], "distance": far[np.arange(len(rows)), best]})
    return nearest


def city_pair_correlation_top(spark: SparkSession, base: str) -> DataFrame:
    found = closest_cities(city_profiles(read_table(spark, base, "air_daily_archive")))
    return found.withColumnRenamed("correlation", "corr_pm2_5")


def city_air_regions(spark: SparkSession, base: str) -> DataFrame:
    return split_regions(city_profiles(read_table(spark, base, "air_daily_archive")))


CITY_PAIR_CORRELATION_TOP_SQL = f"""
WITH d AS (SELECT city, event_date, avg(CASE WHEN isnan(avg_pm2_5) THEN NULL ELSE avg_pm2_5 END) AS y
           FROM air_daily_archive WHERE city <> 'Unknown' GROUP BY ALL HAVING y IS NOT NULL),
x AS (SELECT city, event_date, y - avg(y) OVER (PARTITION BY city) AS x FROM d
      QUALIFY count(*) OVER (PARTITION BY city) >= {MIN_DAYS} AND min(y) OVER (PARTITION BY city) < max(y) OVER (PARTITION BY city)),
s AS (SELECT city, sqrt(sum(x * x)) AS size FROM x GROUP BY city),
p AS (SELECT a.city, b.city AS other_city, sum(a.x * b.x) AS product FROM x a JOIN x b USING (event_date) WHERE a.city <> b.city GROUP BY ALL)
SELECT p.city, p.other_city, product / (s.size * t.size) AS corr_pm2_5
FROM p JOIN s ON s.city = p.city JOIN s t ON t.city = p.other_city WHERE corr_pm2_5 >= {LEAST_CORRELATION}
QUALIFY row_number() OVER (PARTITION BY p.city ORDER BY round(corr_pm2_5, 12) DESC, p.other_city) <= {TOP}
"""
