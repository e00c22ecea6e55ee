"""Check load batches before anyone can read them.

A batch is written to a folder of its own, checked there, and then moved in one step into the
published table or the quarantine. Readers of the published table therefore see a batch whole or not at all.
The step is a rename, which is atomic on HDFS and local disks; on object stores use a file system that offers it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envseries.operators.quality import hourly_checks
from envseries.session import fresh_path
from envseries.sinks.writers import move_path, path_exists

BATCH = "load_batch"


def publish_batch(spark: SparkSession, batch: DataFrame, name: str, published: str, quarantine: str) -> list[str]:
    """Publish the hourly rows of one batch if they pass all checks, else set them aside; return the failed checks.

    The unknown-city count is a report and fails no batch. In the quarantine a folder names the failed checks. A
    batch of a name that is already in either place is not taken in again, so a run that was stopped can be repeated.
    """
    target = f"{published}/{BATCH}={name}"
    if path_exists(spark, target):
        return []
    known = quarantined(spark, quarantine, name)
    if known is not None:
        return known
    staged = fresh_path(spark, "incoming")
    batch.write.parquet(staged)
    checks = hourly_checks(spark.read.schema(batch.schema).parquet(staged)).where("not passed").select("check").collect()
    failed = sorted(row["check"] for row in checks)
    move_path(spark, staged, f"{quarantine}/failed_checks={'+'.join(failed)}/{BATCH}={name}" if failed else target)
    return failed


def quarantined(spark: SparkSession, quarantine: str, name: str) -> list[str] | None:
    """The failed checks of a batch that was set aside, or None."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{quarantine}/failed_checks=*/{BATCH}={name}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found[0].getPath().getParent().getName().split("=", 1)[1].split("+") if found else None


def publish_batches(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], published: str, quarantine: str) -> DataFrame:
    """Deal with batches one after the other; each is judged on its own. There are few of them, as each is a load.

    Returns per batch ``name``, ``row_count``, ``null_city``, ``published`` and ``table_rows``, the published rows after it.
    """
    order, schema = [], None
    for name, batch in batches:
        order.append((name, len(order), not publish_batch(spark, batch, name, published, quarantine)))
        schema = schema or batch.schema
    names = spark.createDataFrame(order, "name string, at int, published boolean")
    if schema is None:
        return names.selectExpr("name", "0L as row_count", "0L as null_city", "published", "0L as table_rows")

    def counts(root: str) -> DataFrame:
        if not path_exists(spark, root):
            return spark.createDataFrame([], "name string, row_count long, null_city long")
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])).parquet(root)
        return rows.groupBy(F.col(BATCH).alias("name")).agg(
            F.count("*").alias("row_count"), F.count_if(F.col("city").isNull()).alias("null_city"))
    sizes = names.join(counts(published).unionByName(counts(quarantine)), "name", "left").na.fill(0)
    added = F.when(F.col("published"), F.col("row_count")).otherwise(0)
    return sizes.select("name", "row_count", "null_city", "published", F.sum(added).over(Window.orderBy("at")).alias("table_rows"))
