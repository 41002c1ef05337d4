"""Time-bucket operators: tumbling and hopping buckets, sessions and gap-filled spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tumbling_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling bucket of ``seconds`` holding ``ts``."""
    us = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / us) * us)


def day_spine(bounds: DataFrame, lo: str, hi: str, name: str = "day") -> DataFrame:
    """Every date from ``lo`` to ``hi`` of a one-row frame (a gap-fill spine)."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias(name))


def hour_spine(bounds: DataFrame, lo: str, hi: str, name: str = "hour") -> DataFrame:
    """Every hour from ``lo`` to ``hi`` (both hour-aligned timestamps) of a one-row frame."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 HOUR"))).alias(name))


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, gap_s: int, order: Sequence[str] = ()) -> DataFrame:
    """Number sessions per key: a new session starts when the gap to the previous row exceeds ``gap_s``.

    Adds ``session_no`` (running count of starts per key). A gap of exactly
    ``gap_s`` continues the session.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts), *[F.col(c) for c in order])
    prev = F.lag(ts).over(w)
    start = F.when(prev.isNull() | ((F.unix_micros(F.col(ts)) - F.unix_micros(prev)) > gap_s * 1_000_000), 1).otherwise(0)
    return (df.withColumn("_start", start)
              .withColumn("session_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .drop("_start"))


def sliding(df: DataFrame, keys: Sequence[str], ts: str, seconds: int, aggs: dict[str, Column]) -> DataFrame:
    """For each row, aggregates over the rows of its key in the ``seconds`` before it, itself included."""
    w = Window.partitionBy(*keys).orderBy(F.unix_micros(F.col(ts))).rangeBetween(-seconds * 1_000_000, 0)
    return df.select("*", *[a.over(w).alias(n) for n, a in aggs.items()])
