"""Extract from one database and load into another over JDBC, split into parallel range reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def read_table_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of the numeric ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def copy_table(spark: SparkSession, source_url: str, source_table: str, target_url: str, target_table: str,
               column: str, lower: int, upper: int, partitions: int,
               transform: Callable[[DataFrame], DataFrame] = lambda df: df,
               properties: dict | None = None) -> None:
    """Extract, transform and load one table; schedule it with the cluster's job scheduler."""
    df = transform(read_table_jdbc(spark, source_url, source_table, column, lower, upper, partitions, properties))
    df.write.mode("append").jdbc(target_url, target_table, properties=properties or {})
