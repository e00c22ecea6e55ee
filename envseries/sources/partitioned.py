"""Read back a day range of the day-partitioned Parquet export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envseries.feeds import AIR_HOURLY_SCHEMA

EXPORT_SCHEMA = T.StructType(AIR_HOURLY_SCHEMA.fields + [T.StructField("current_date", T.DateType())])


def read_day_range(spark: SparkSession, root: str, first_day: str, last_day: str,
                   schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Rows with ``first_day <= event_date <= last_day``, in the declared column order.

    The filter is on the partition column, so only the folders of those days are
    listed and read (``PartitionFilters`` in the plan).
    """
    df = spark.read.schema(schema).parquet(root)
    in_range = (F.col("event_date") >= F.lit(first_day).cast("date")) & (
        F.col("event_date") <= F.lit(last_day).cast("date"))
    return df.filter(in_range).select(*[F.col(c.name).cast(c.dataType) for c in schema.fields])
