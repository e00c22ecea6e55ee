"""A manifest of a dataset as a tree of digests, and proofs that a row belongs to it.

Every row is a leaf with a digest of its values. Within each group, eight consecutive nodes
become one node whose digest is that of its children's digests, until one is left; the groups'
last nodes form a tree of their own in the same way. The manifest stores, for every node, its digest
with those of its children. A proof is found from the root down: the digits of a leaf's place
in base eight say which child to follow, and the children not followed are the proof.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envseries.llm.storage import saved

FAN_OUT = 8
SPREAD = 64
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in UTF-8 bytes in front, or a dash if it is null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(part, values))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, the rank of each row in its group from 0, and ``size``, the group's number of rows.

    Ranges of the order are counted in parallel; only their sizes are summed up group by group. Equal
    rows are told apart by where they are stored, so that no range grows with their number.
    """
    ranges = saved(rows.withColumn("_at", F.monotonically_increasing_id())
                   .repartitionByRange(F.col(group), *map(F.col, order), F.col("_at"))
                   .sortWithinPartitions(group, *order, "_at").drop("_at")
                   .withColumn("_row", F.monotonically_increasing_id())
                   .withColumn("_range", F.spark_partition_id()), "ranges")
    in_group = Window.partitionBy(group)
    counts = ranges.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")).select(
        group, "_range", "_first", F.sum("_rows").over(in_group).alias("size"),
        (F.sum("_rows").over(in_group.orderBy("_range")) - F.col("_rows")).alias("_before"))
    return ranges.join(counts, [group, "_range"]).select(
        *rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "size")


@dataclasses.dataclass(frozen=True)
class Tree:
    """``levels[k]`` holds the nodes over level k: ``grp``, ``place``, ``digest`` and the digests of their ``children``.

    ``tops`` has the last node of each group, with its ``height`` above the leaves.
    """

    levels: list[DataFrame]
    tops: DataFrame


def tree(leaves: DataFrame) -> Tree:
    """Trees over the leaves of each group, given as ``grp``, ``place``, ``size`` and ``digest``."""
    nodes, levels = leaves.select("grp", "place", "size", "digest"), []
    tops = [nodes.where("size = 1").select("grp", "digest", F.lit(0).alias("height"))]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        parents = nodes.where("size > 1").groupBy("grp", F.expr(f"place div {FAN_OUT}").alias("place")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"),
            F.expr(f"(any_value(size) + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"))
        nodes = saved(parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "nodes")
        levels.append(nodes)
        tops.append(nodes.where("size = 1").select("grp", "digest", F.lit(len(levels)).alias("height")))
        most = -(-most // FAN_OUT)
    every = tops[0]
    for top in tops[1:]:
        every = every.unionByName(top)
    return Tree(levels, every)


def _one_down(nodes: DataFrame, level: DataFrame) -> DataFrame:
    """Find each node's children by its digest. Equal digests are stored once for each of some numbers, which spread them."""
    spot = (F.col("place") % SPREAD).alias("spot")
    records = level.select("digest", spot, "children").dropDuplicates(["digest", "spot"])
    return nodes.withColumn("spot", F.col("place") % SPREAD).join(records, ["digest", "spot"]).drop("spot")


def _step(children: str, digit: Column) -> Column:
    """The children before and after the one that a digit names."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                    F.array_join(F.slice(children, digit + 2, F.lit(FAN_OUT)), "").alias("after"))


def last_forks(made: Tree, tops: DataFrame) -> DataFrame:
    """Descend from the groups' last nodes, given with the ``steps`` that led to them, to the parents of all leaves.

    Returns ``grp``, ``place``, ``steps`` and ``children``; for a group of one leaf the children are null.
    """
    def start(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select("grp", F.lit(0).cast("long").alias("place"), "digest", "steps")
    single = start(0).select("grp", "place", "steps", F.lit(None).cast("array<string>").alias("children"))
    nodes = None
    for height in range(len(made.levels), 0, -1):
        nodes = start(height) if nodes is None else nodes.unionByName(start(height))
        forks = _one_down(nodes, made.levels[height - 1])
        if height == 1:
            return forks.select("grp", "place", "steps", "children").unionByName(single)
        digit = F.col("digit")
        nodes = forks.select("grp", "place", "steps", "children", F.posexplode("children").alias("digit", "child")).select(
            "grp", (F.col("place") * FAN_OUT + digit).alias("place"), F.col("child").alias("digest"),
            F.concat("steps", F.array(_step("children", digit))).alias("steps"))
    return single


def proofs(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check what each row claims to be against it.

    ``rows`` has ``grp`` (text, not null), ``id``, ``digest`` (the leaf when the manifest was made) and ``claimed`` (the
    leaf now). Leaves ascend by id and digest within their group, groups by their name in bytes. Returns these columns
    with ``subroot``, ``root``, ``proof`` (digest of all siblings from the leaf up) and ``folded`` (the root
    that follows from the claimed leaf and those siblings). Repeated rows are leaves of their own; null ids come first.
    """
    leaves = saved(numbered(saved(rows.select("grp", "id", "digest", "claimed"), "leaves"), "grp", "id", "digest"), "places")
    groups = tree(leaves)
    subroots = numbered(groups.tops.select(F.lit("").alias("one"), "grp", "digest", "height"), "one", "grp")
    subroots = saved(subroots.select(F.col("one").alias("grp"), F.col("grp").alias("name"), "digest", "height", "place", "size"),
                     "subroots")
    upper = tree(subroots)
    top = upper.tops.withColumn("steps", F.array().cast(_STEPS))
    digit = (F.col("place") % FAN_OUT).cast("int")
    own = F.when(F.col("children").isNull(), F.array().cast(_STEPS)).otherwise(F.array(_step("children", digit)))

    def reached(forks: DataFrame, ends: DataFrame, columns: list[Column]) -> DataFrame:
        """Hand every fork to the up to eight ends below it."""
        below = ends.groupBy("grp", F.expr(f"place div {FAN_OUT}").alias("place")).agg(
            F.collect_list(F.struct("place", *columns)).alias("ends"))
        return forks.join(below, ["grp", "place"]).select("grp", "steps", "children", F.inline("ends")).withColumn(
            "steps", F.concat("steps", own)).drop("children", "place")

    paths = saved(reached(last_forks(upper, top), subroots, [F.col("name"), F.col("digest"), F.col("height")]).select(
        F.col("name").alias("grp"), "digest", "height", "steps"), "paths")
    root = upper.tops.first()
    ends = reached(last_forks(groups, paths), leaves, [F.col("id"), F.col("digest"), F.col("claimed")])
    upwards = F.reverse("steps")
    return ends.join(paths.select("grp", F.col("digest").alias("subroot")), "grp").select(
        "grp", "id", "digest", "claimed", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"),
        F.sha2(F.array_join(F.transform(upwards, lambda s: F.concat(s["before"], s["after"])), ""), 256).alias("proof"),
        F.aggregate(upwards, F.col("claimed"), lambda h, s: digest(s["before"], h, s["after"])).alias("folded"))


def verified_rows(rows: DataFrame, values: tuple[str, ...] = DOCUMENT_COLUMNS, claimed: tuple[str, ...] | None = None,
                  group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Manifest of a table grouped by ``group``, with a proof for every row; ``claimed`` names the columns to check now.

    A null group comes first. An empty table has no root and gives no rows.
    """
    named = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("grp"),
                        F.col(key).alias("id"), leaf_digest(*map(F.col, values)).alias("digest"),
                        leaf_digest(*map(F.col, claimed or values)).alias("claimed"))
    return proofs(named).select(
        F.col("id").alias(key), F.col("digest").alias("leaf"), "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
