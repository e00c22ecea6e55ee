"""Sinks for the hourly and daily tables.

Writers take a destination URI or a table name; nothing here assumes a local disk.
CSV options keep microsecond timestamps, NaN, nulls versus empty text, quotes and
surrounding spaces, so a written table reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "nullValue": "",
}
# Written empty text is quoted so that it reads back as "" while a bare empty field is null.
# Files are compressed: plain text takes about 200 bytes an hourly row.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "maxRecordsPerFile": "1000000", "compression": "gzip"}
# No field holds this text, so only bare empty fields are null. Quoted fields may hold line breaks; such files
# cannot be split, which is why written files are bounded.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}

# For tables of paired rows. One side's rows come again in the same order for each row of the other side. Pages are
# compressed one by one, and the usual 20,000 rows hold too few of these rounds to gain from it.
PAIR_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "1000000"}


def export_csv(df: DataFrame, destination: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output at ``destination``.

    Spark writes one part file per task; ``single_file`` funnels all rows through one
    task and is meant only for small exports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(destination)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a declared schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def format_for(destination: str) -> str:
    """'csv' or 'parquet' from the destination's suffix (case ignored), else an error."""
    name = destination.rstrip("/").lower()
    if name.endswith(".csv"):
        return "csv"
    if name.endswith(".parquet"):
        return "parquet"
    raise ValueError(f"destination {destination!r} has no .csv or .parquet suffix")


def export_by_extension(df: DataFrame, destination: str) -> str:
    """Write ``df`` in the format named by the destination's suffix, replacing earlier output."""
    fmt = format_for(destination)
    if fmt == "csv":
        export_csv(df, destination)
    else:
        df.write.mode("overwrite").parquet(destination)
    return fmt


def read_by_extension(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    fmt = format_for(path)
    if fmt == "csv":
        return read_csv_export(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def with_partition_dates(df: DataFrame) -> DataFrame:
    """Adds ``current_date``, the calendar day of the load time; ``event_date`` stays."""
    return df.withColumn("current_date", F.to_date(F.col("current_datetime")))


def clustered(df: DataFrame, partition_col: str, cluster_cols: list[str]) -> DataFrame:
    """Range-partition on (partition column, cluster columns) and sort within tasks.

    A large day is split over several tasks by city and hour instead of landing in one,
    and each output file holds a narrow, sorted city range whose Parquet statistics let
    a city filter skip row groups.
    """
    keys = [partition_col, *cluster_cols]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def export_partitioned_parquet(df: DataFrame, root: str, mode: str = "append") -> None:
    """Write Parquet with one folder per ``event_date`` under ``root``.

    ``append`` adds files to whatever is there; ``overwrite_days`` replaces only the days
    present in ``df`` and leaves every other day untouched.
    """
    if mode not in ("append", "overwrite_days"):
        raise ValueError("mode must be 'append' or 'overwrite_days'")
    out = clustered(with_partition_dates(df), "event_date", ["city", "date"])
    writer = out.write.partitionBy("event_date")
    if mode == "append":
        writer.mode("append").parquet(root)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)


def replace_table(df: DataFrame, name: str, **options: str) -> None:
    """Store ``df`` as table ``name``, replacing any table of that name."""
    df.write.mode("overwrite").options(**options).saveAsTable(name)


def create_table(df: DataFrame, name: str, **options: str) -> None:
    """Store ``df`` as a new table ``name``; fails, leaving it intact, if it exists."""
    df.write.mode("errorifexists").options(**options).saveAsTable(name)


def partition_cluster_table(df: DataFrame, name: str) -> None:
    """Replace table ``name`` with ``df`` partitioned by ``event_date``, city-ordered per day."""
    columns = df.columns
    (clustered(df, "event_date", ["city", "date"]).select(*columns)
     .write.mode("overwrite").partitionBy("event_date").saveAsTable(name))


def append_by_name(batch: DataFrame, table: str) -> None:
    """Append ``batch`` to an existing table, matching columns by name, keeping repeats."""
    spark = batch.sparkSession
    columns = spark.table(table).columns
    missing = set(columns) - set(batch.columns)
    if missing:
        raise ValueError(f"batch lacks columns {sorted(missing)}")
    batch.select(*columns).write.mode("append").saveAsTable(table)


def file_system(spark: SparkSession, path: str) -> tuple:
    """``path`` as a Hadoop path, and the file system it is on."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging output)."""
    p, files = file_system(spark, path)
    files.delete(p, True)


def move_path(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder within one file system; ``target`` must not exist."""
    (source, files), (goal, _) = file_system(spark, path), file_system(spark, target)
    files.mkdirs(goal.getParent())
    if files.exists(goal) or not files.rename(source, goal):
        raise RuntimeError(f"{path} could not be moved to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    p, files = file_system(spark, path)
    return bool(files.exists(p))
