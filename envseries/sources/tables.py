"""Read the input tables with their declared schemas, never inferring types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envseries.feeds import TABLE_SCHEMAS


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` with the table's declared schema and column order."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
