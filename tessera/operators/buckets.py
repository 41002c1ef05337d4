"""Bucket aggregations and paging: ranges, histograms, top terms, sub-buckets, sibling statistics,
percentile ranks, offset and keyset pages, sampling and calendar buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_buckets(df: DataFrame, value: str, ranges: Sequence[tuple[str, float | None, float | None]]) -> DataFrame:
    """Counts per named range ``[from, to)``; ranges may overlap, empty ones are kept with 0."""
    x = F.col(value)
    labels = F.array_compact(F.array(*[
        F.when(x.isNotNull() & (F.lit(True) if lo is None else x >= lo) & (F.lit(True) if hi is None else x < hi),
               F.lit(name)) for name, lo, hi in ranges]))
    counts = df.select(F.explode(labels).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("doc_count"))
    keys = df.sparkSession.createDataFrame([(n, i) for i, (n, _, _) in enumerate(ranges)], "key string, ord int")
    return keys.join(counts, "key", "left").select(
        "key", F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"), "ord").orderBy("ord").drop("ord")


def histogram(df: DataFrame, value: str, interval: float, min_doc_count: int = 0) -> DataFrame:
    """Fixed-width buckets ``floor(x / w) * w``; with ``min_doc_count`` 0, empty buckets in range are filled."""
    b = df.where(F.col(value).isNotNull()).groupBy(F.floor(F.col(value) / interval).alias("i")).agg(
        F.count(F.lit(1)).alias("doc_count"))
    if min_doc_count > 0:
        return b.where(F.col("doc_count") >= min_doc_count).select((F.col("i") * interval).alias("key"), "doc_count")
    spine = b.agg(F.min("i").alias("lo"), F.max("i").alias("hi")).select(F.explode(F.sequence("lo", "hi")).alias("i"))
    return spine.join(b, "i", "left").select((F.col("i") * interval).alias("key"),
                                             F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"))


def date_histogram(df: DataFrame, ts: str, unit: str = "day", tz: str = "UTC") -> DataFrame:
    """Calendar buckets (``date_trunc`` unit) in a time zone, gap-filled between the first and last bucket."""
    local = F.from_utc_timestamp(F.col(ts), tz)
    b = df.where(F.col(ts).isNotNull()).groupBy(F.date_trunc(unit, local).alias("key")).agg(
        F.count(F.lit(1)).alias("doc_count"))
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    spine = b.agg(F.min("key").alias("lo"), F.max("key").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", step)).alias("key"))
    return spine.join(b, "key", "left").select("key", F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count"))


def terms_buckets(df: DataFrame, field: str, size: int = 10, missing: str | None = None, min_doc_count: int = 1,
                  include: str | None = None, multi_valued: bool = False) -> DataFrame:
    """Top ``size`` values by count (ties by value), with a label for missing values and an include pattern."""
    v = F.explode(F.array_distinct(F.col(field))) if multi_valued else F.col(field)
    x = df.select(v.alias("key"))
    if missing is not None:
        x = x.select(F.coalesce("key", F.lit(missing)).alias("key"))
    x = x.where(F.col("key").isNotNull())
    if include is not None:
        x = x.where(F.col("key").rlike(f"^(?:{include})$"))
    g = x.groupBy("key").agg(F.count(F.lit(1)).alias("doc_count")).where(F.col("doc_count") >= min_doc_count)
    return g.orderBy(F.col("doc_count").desc(), "key").limit(size)


def sub_buckets(df: DataFrame, parent: str, child: str, size: int = 5) -> DataFrame:
    """Top ``size`` child values inside each parent bucket, with both levels' counts."""
    g = df.groupBy(parent, child).agg(F.count(F.lit(1)).alias("doc_count"))
    w = Window.partitionBy(parent).orderBy(F.col("doc_count").desc(), F.col(child))
    top = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= size)
    totals = g.groupBy(parent).agg(F.sum("doc_count").alias("parent_count"))
    return top.join(totals, parent)


def filter_buckets(df: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Counts under named, possibly overlapping, predicates: one row per name."""
    one = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in filters.items()])
    return one.select(F.explode(F.array(*[F.struct(F.lit(n).alias("key"), F.col(n).alias("doc_count"))
                                          for n in filters])).alias("b")).select("b.*")


def percentile_ranks(df: DataFrame, value: str, points: Sequence[float]) -> DataFrame:
    """Percent of non-null values at or below each point."""
    one = df.agg(F.count(value).alias("_n"), *[F.count_if(F.col(value) <= p).alias(f"_{i}") for i, p in enumerate(points)])
    return one.select(F.explode(F.array(*[F.struct(F.lit(p).alias("value"), (F.col(f"_{i}") / F.col("_n") * 100)
                                                   .alias("percent")) for i, p in enumerate(points)])).alias("r")
                      ).select("r.*")


def sibling_stats(buckets: DataFrame, key: str, metric: str) -> DataFrame:
    """One row of statistics across buckets, with all keys tied at the maximum and the minimum."""
    s = buckets.agg(F.count(metric).alias("count"), F.min(metric).alias("min"), F.max(metric).alias("max"),
                    F.avg(metric).alias("avg"), F.sum(metric).alias("sum"))
    mx = buckets.join(s.select(F.col("max").alias(metric)), metric).agg(F.array_sort(F.collect_list(key)).alias("max_keys"))
    mn = buckets.join(s.select(F.col("min").alias(metric)), metric).agg(F.array_sort(F.collect_list(key)).alias("min_keys"))
    return s.select("*", mx.select("max_keys").scalar().alias("max_keys"),
                    mn.select("min_keys").scalar().alias("min_keys"))


def offset_page(df: DataFrame, order: Sequence[Column], offset: int, size: int) -> DataFrame:
    """Rows ``offset`` .. ``offset + size`` of the sorted frame (``order`` must end in a unique key)."""
    return df.orderBy(*order).offset(offset).limit(size)


def search_after(df: DataFrame, keys: Sequence[str], after: Sequence | None, size: int) -> DataFrame:
    """Keyset page: the ``size`` rows that sort after the ``after`` key tuple (ascending keys, unique last key)."""
    if after is not None:
        df = df.where(F.struct(*[F.col(k) for k in keys]) > F.struct(*[F.lit(v).alias(k) for k, v in zip(keys, after)]))
    return df.orderBy(*keys).limit(size)


def sampler(df: DataFrame, score: str, id_col: str, n: int) -> DataFrame:
    """The best ``n`` rows by score (ties by id), the input of a sampled aggregation."""
    return df.orderBy(F.col(score).desc(), F.col(id_col)).limit(n)


def monthly_summary(df: DataFrame, entity: str, ts: str, metrics: dict[str, Column]) -> DataFrame:
    """Per entity and calendar month, the given aggregate metrics (a group-by transform, not a column pivot)."""
    return df.groupBy(entity, F.date_trunc("month", F.col(ts)).alias("month")).agg(
        *[m.alias(n) for n, m in metrics.items()])
