"""File sources: JSON-lines event drops and several tables read as one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def json_lines(spark: SparkSession, path: str, schema: StructType, origin: str) -> DataFrame:
    """JSON-lines events with an explicit schema; malformed lines kept in ``_corrupt`` and tagged by ``origin``."""
    full = StructType(schema.fields + [StructField("_corrupt", StringType())])
    df = (spark.read.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
          .json(path))
    return df.withColumn("origin", F.lit(origin))


def multi_table(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Several tables as one, by column name (missing columns null), with the source table's name in ``_index``."""
    out = None
    for name, df in tables:
        tagged = df.withColumn("_index", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
