"""Keep-one-row-per-key operators.

All of them are aggregations (``min_by``/``max_by`` over a struct) rather than
``row_number`` windows: an aggregation combines map-side before the shuffle, so
a key that holds a third of the rows costs one partial row per task instead of
one huge sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    value_cols = [c for c in df.columns if c not in keys]
    agg = F.min_by(F.struct(*value_cols), _order_struct(order)).alias("_row")
    return df.groupBy(*keys).agg(agg).select(*keys, "_row.*")


def last_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple."""
    value_cols = [c for c in df.columns if c not in keys]
    agg = F.max_by(F.struct(*value_cols), _order_struct(order)).alias("_row")
    return df.groupBy(*keys).agg(agg).select(*keys, "_row.*")


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop copies that repeat ``keys`` (rows equal in the keys are copies)."""
    return df.dropDuplicates(list(keys))
