"""Session helpers of the text jobs: memory of Python workers, and results that are read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from envseries.session import checkpoint_root, fresh_path, ship_package

ROWS_AT_ONCE = 2000


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers, and hand them fewer rows at once, as texts can be long."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_AT_ONCE:
        spark.conf.set(setting, ROWS_AT_ONCE)


def stored(df: DataFrame) -> DataFrame:
    """Compute a frame once into the folder named by ``spark.checkpoint.dir`` and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame, label: str) -> DataFrame:
    """Like ``stored``, but as Parquet: later reads take only the columns they need, and Spark knows the size."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
