"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envseries.llm.storage import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``. Two steps alternate until nothing changes. The first
    hangs each node's larger neighbours under its smallest neighbour, the second hangs the node
    and its smaller neighbours there. Both keep components as they are and never gather the
    neighbours of a node in one place: only the smallest neighbour is aggregated and joined back.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _signature(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        lower = links.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(lower.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        now = _signature(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
