"""Tables stored for lookups by key.

The rows are range-partitioned and sorted by key, so each file and row group covers a short range of keys, and
Parquet bloom filters tell most other keys apart within it. A lookup then reads a few row groups, however
large the table is, without a server that holds it in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_GROUP_BYTES, KEYS_PER_GROUP = 8 << 20, 200_000
# Spark hands longer lists to the scan as their smallest and largest key only.
KEYS_AT_ONCE = 10


def store_by_key(rows: DataFrame, key: str, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write ``rows`` to the new folder ``path`` for ``lookup`` by ``key``."""
    ordered = rows.repartitionByRange(key).sortWithinPartitions(key)
    (ordered.write.option(f"parquet.bloom.filter.enabled#{key}", "true")
     .option(f"parquet.bloom.filter.expected.ndv#{key}", KEYS_PER_GROUP)
     .option("parquet.block.size", row_group_bytes).parquet(path))


def lookup(spark: SparkSession, path: str, key: str, wanted: Sequence) -> DataFrame:
    """The stored rows whose ``key`` is one of ``wanted``, compared exactly; keys that aren't stored give none."""
    stored = spark.read.parquet(path)
    found = stored.where(F.col(key).isin(list(wanted[:KEYS_AT_ONCE])))
    for at in range(KEYS_AT_ONCE, len(wanted), KEYS_AT_ONCE):
        more = [k for k in wanted[at:at + KEYS_AT_ONCE] if k not in wanted[:at]]
        found = found.unionByName(stored.where(F.col(key).isin(more)))
    return found
