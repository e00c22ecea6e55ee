"""Merge the small files that repeated appends leave in a day-partitioned Parquet export.

All merged files are written first, beside the export. Then each day is swapped by renames: its old files move to
``_compaction/<run>/replaced`` and the merged ones take their place. A run that was stopped between the two is finished by
the next one. Nothing is deleted: the replaced files stay until whoever keeps the export removes them. Readers skip folders
whose names begin with an underscore. Run it while no load appends; a reader may miss a day for the moment of its swap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envseries.sinks.writers import file_system, move_path, path_exists
from envseries.sources.partitioned import EXPORT_SCHEMA

TARGET_BYTES = 128 << 20
DAY = "event_date"


def day_folders(spark: SparkSession, root: str) -> DataFrame:
    """Per day folder its number of files and bytes. Spark lists the files; their contents are not read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
             .load(root).select("path", "length"))
    day = F.regexp_extract("path", f"/{DAY}=([^/]+)/[^/]+$", 1)
    return files.groupBy(day.alias("day")).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def _children(spark: SparkSession, pattern: str) -> list[str]:
    path, files = file_system(spark, pattern)
    return [str(found.getPath()) for found in files.globStatus(path) or ()]


def _bring_in(spark: SparkSession, merged: str, folder: str) -> None:
    for file in _children(spark, f"{merged}/*.parquet"):
        move_path(spark, file, f"{folder}/{file.rsplit('/', 1)[1]}")


def finish_swaps(spark: SparkSession, root: str) -> None:
    """Complete the swaps of a stopped run: where the old files of a day are gone, bring in the merged ones."""
    for replaced in _children(spark, f"{root}/_compaction/*/replaced/{DAY}=*"):
        run, folder = replaced.split("/replaced/")
        _bring_in(spark, f"{run}/merged/{folder}", f"{root}/{folder}")


def compact_days(spark: SparkSession, root: str, schema: T.StructType = EXPORT_SCHEMA,
                 target_bytes: int = TARGET_BYTES) -> list[str]:
    """Merge the files of each day below ``target_bytes`` into one, and return the days that were rewritten.

    A larger day is rewritten if it has at least twice as many files as its size asks for, and its rows are then
    spread over that many tasks. Rows, repeated ones included, do not change.
    """
    if not path_exists(spark, root):
        return []
    finish_swaps(spark, root)
    wanted = F.ceil(F.col("bytes") / target_bytes).cast("int")
    due = (day_folders(spark, root).withColumn("wanted", F.greatest(wanted, F.lit(1)))
           .filter((F.col("day") != "") & (F.col("files") >= 2 * F.col("wanted"))).select("day", "wanted").collect())
    if not due:
        return []
    run = f"{root}/_compaction/{uuid.uuid4().hex}"
    days = spark.createDataFrame(due, "day string, wanted int").select(F.col("day").cast("date").alias(DAY), "wanted")
    rows = spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/{DAY}={day}" for day, _ in due))
    piece = F.pmod(F.xxhash64(*rows.columns), F.col("wanted"))
    # One row per day of the calendar, so the broadcast stays small.
    (rows.join(F.broadcast(days), DAY).repartition(DAY, piece).drop("wanted").sortWithinPartitions(DAY, "city", "date")
     .write.partitionBy(DAY).parquet(f"{run}/merged"))
    for day, _ in due:
        folder = f"{DAY}={day}"
        move_path(spark, f"{root}/{folder}", f"{run}/replaced/{folder}")
        _bring_in(spark, f"{run}/merged/{folder}", f"{root}/{folder}")
    return sorted(day for day, _ in due)
