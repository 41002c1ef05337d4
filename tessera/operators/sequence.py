"""Positions and running maxima along a log partition, computed in two levels.

A topic partition can hold billions of records, so a plain
``Window.partitionBy(topic, partition).orderBy(offset)`` would push each one
through a single task. Instead, rows are grouped into blocks of the ordering
column; a per-block summary (count or maximum) is small, its prefix over
blocks is cheap, and each block then finishes its own rows in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def _blocked(df: DataFrame, order: str, block: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(order) / block))


def position_in_partition(df: DataFrame, keys: Sequence[str], order: str, block: int = DEFAULT_BLOCK,
                          out: str = "n") -> DataFrame:
    """1-based rank of each row by ``order`` within ``keys`` (``order`` must be a unique integer per key)."""
    b = _blocked(df, order, block)
    counts = b.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(*keys, "_blk", F.coalesce(F.sum("_c").over(wb), F.lit(0)).alias("_before"))
    w = Window.partitionBy(*keys, "_blk").orderBy(order)
    return (b.join(base, [*keys, "_blk"])
             .withColumn(out, F.col("_before") + F.row_number().over(w))
             .drop("_blk", "_before"))


def prior_max(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximum of ``value`` over rows of the same ``keys`` with a smaller ``order`` (null if none)."""
    b = _blocked(df, order, block)
    maxima = b.groupBy(*keys, "_blk").agg(F.max(value).alias("_m"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    base = maxima.select(*keys, "_blk", F.max("_m").over(wb).alias("_before"))
    w = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = F.max(value).over(w)
    return (b.join(base, [*keys, "_blk"])
             .withColumn(out, F.greatest(F.col("_before"), inner))
             .drop("_blk", "_before"))


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Inclusive running sum of ``value`` by ``order`` within ``keys`` (``order`` unique per key)."""
    b = _blocked(df, order, block)
    sums = b.groupBy(*keys, "_blk").agg(F.sum(value).alias("_s"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    base = sums.select(*keys, "_blk", F.coalesce(F.sum("_s").over(wb), F.lit(0)).alias("_before"))
    w = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(base, [*keys, "_blk"])
             .withColumn(out, F.col("_before") + F.sum(value).over(w))
             .drop("_blk", "_before"))
