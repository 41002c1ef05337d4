"""Exact percentiles of large groups by distributed selection.

A first pass counts each group's values per range of nearly equal values. The counts tell in which range a rank
falls, and only the values of that range are then looked at in order. No task holds a whole group, and
values that repeat are merged before anything moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per factor of e: neighbours within one differ by less than two percent.
FINENESS = 64
# Above the logarithm of the smallest double, so that ranges of larger magnitudes have larger numbers.
SMALLEST = 746


def value_range(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows."""
    size = F.floor((F.log(F.abs(value)) + SMALLEST) * FINENESS)
    return F.when(value > 0, size).when(value < 0, -size).otherwise(F.lit(0)).cast("long")


def join_same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, null being a key like any other. ``right`` has no other columns of ``left``'s names.

    Both sides are merged: judged by the size of a compressed file, a table of groups may seem small enough to go whole
    through the driver when it isn't.
    """
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys}).hint("merge")
    same = reduce(and_, [left[k].eqNullSafe(other[f"_{k}"]) for k in keys])
    return left.join(other, same, how).drop(*[f"_{k}" for k in keys])


def nearest_ranks(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """One row per group of ``keys`` with a column per entry of ``shares``: the ascending value at place ceil(n * share).

    Null values don't count; groups without others are absent.
    """
    keys = list(keys)
    values = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_value")).agg(
        F.count("*").alias("_n")).withColumn("_range", value_range(F.col("_value")))
    ranges = values.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_in").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    ranges = ranges.withColumns({"_upto": upto, "_all": F.sum("_in").over(group)})
    asked = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("_all") * F.lit(share)).alias("rank"))
                      for name, share in shares.items()])
    inside = F.filter(asked, lambda a: (a["rank"] <= F.col("_upto")) & (a["rank"] > F.col("_upto") - F.col("_in")))
    hit = ranges.select(*keys, "_range", (F.col("_upto") - F.col("_in")).alias("_before"), inside.alias("_asked")).where(
        F.size("_asked") > 0)
    order = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    last = join_same(values, hit, [*keys, "_range"]).withColumn("_last", F.col("_before") + F.sum("_n").over(order))
    found = last.select(*keys, "_value", F.explode(F.filter("_asked", lambda a: (a["rank"] <= F.col("_last")) & (
        a["rank"] > F.col("_last") - F.col("_n")))).alias("_a"))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("_a.name") == name, F.col("_value"))).alias(name) for name in shares])
