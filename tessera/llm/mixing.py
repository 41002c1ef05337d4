"""Mixing sources to target weights that change in the course of training.

Each source has a schedule: its weight at evenly spaced times, straight lines in between. The area under
a schedule is the source's share of the mix; a small source stops at a few repeats of itself and leaves
the rest to the others. A document's place among its source's words, divided by the source's target, is
the share of demand met before it; the time at which the schedule's running area reaches that share is
the document's position, and sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import written
from tessera.sources.tables import read_table

MOST_REPEATS = 3
SEED = 17
# Each source is dealt to so many slices by hash, so that no task adds up a whole source.
SLICE_BITS = 12
# Schedules of the documents' sources: falling, even and rising weights whose areas are 1, 2 and 3.
CURRICULUM = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))


def _area(weights: Column) -> Column:
    """The area under straight lines through evenly spaced ``weights``, the whole time being 1."""
    gaps = F.sequence(F.lit(1), F.size(weights) - 1)
    return F.aggregate(gaps, F.lit(0.0), lambda a, i: a + F.get(weights, i - 1) + F.get(weights, i)) / (2 * F.size(gaps))


def _time(weights: Column, share: Column) -> Column:
    """When the running area under ``weights`` reaches ``share`` of the whole."""
    gaps = F.size(weights) - 1
    wanted = share * _area(weights) * gaps

    def passed(a: Column, i: Column) -> Column:
        """Goes on to the next gap while the area before it doesn't suffice."""
        more = (F.get(weights, i - 1) + F.get(weights, i)) / 2
        return F.when((a.at == i - 1) & (a.left > more) & (i < gaps), F.struct(i.alias("at"), (a.left - more).alias("left"))
                      ).otherwise(a)

    def inside(a: Column) -> Column:
        """Solves w t + (v - w) t^2 / 2 = left for t, in the form that holds for even weights too."""
        w, v = F.get(weights, a.at), F.get(weights, a.at + 1)
        root = w + F.sqrt(F.greatest(w * w + 2 * (v - w) * a.left, F.lit(0.0)))
        return (a.at + F.when(root > 0, F.least(2 * a.left / root, F.lit(1.0))).otherwise(0.0)) / gaps

    start = F.struct(F.lit(0).alias("at"), wanted.alias("left"))
    return F.aggregate(F.sequence(F.lit(1), gaps), start, passed, inside)


def source_targets(sources: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source_size, weight``, one row each) plus ``target``: the words each gives to the mix.

    The targets add up to all sizes and are in proportion to the weights, but none exceeds ``most_repeats``
    times its source. Filled in order of the repeats that they need, the sources up to some place are
    exhausted; all after it share what is left by weight. Weights are above 0.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(cap / F.col("weight"), "weight").rowsBetween(Window.unboundedPreceding, -1)
    # Words per unit of weight if the sources before this one are exhausted. This rises up to the first source that
    # is not exhausted and falls from there, so the largest value is the true one.
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = sources.withColumn("_level", level)
    return levels.withColumn("target", F.least(cap, F.max("_level").over(every) * F.col("weight"))).drop("_level")


def mixed(docs: DataFrame, schedules: DataFrame, most_repeats: int = MOST_REPEATS, id_col: str = "doc_id",
          source_col: str = "source", size_col: str = "size") -> DataFrame:
    """``docs`` plus ``source_size``, ``target`` and ``turns``, an array of (position, words).

    ``schedules`` has a row per source with the array ``weights``, two or more numbers from 0. Documents of a
    source without a weight don't enter the mix (target null, no turns), nor do those of size 0 or null. A
    document is taken whole in each of its turns, but its source's last turn ends where the target is met. The
    order within a source is random, the same in each run; rows that repeat id and size count one by one. Null is
    a source like any other. Columns of ``docs`` named like an added one are replaced. One row per source passes
    through one task.
    """
    # Null sources group, but don't join: a flag beside the text names them.
    key = {"none": F.col("source").isNull(), "name": F.coalesce(F.col("source").cast("string"), F.lit(""))}
    names = list(key)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), F.xxhash64(
        F.lit(SEED), id_col, size_col).alias("mark"), F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"))
    rows = rows.select("row", "size", "mark", F.shiftrightunsigned("mark", 64 - SLICE_BITS).alias("slice"),
                       *[c.alias(k) for k, c in key.items()])
    slices = rows.groupBy(*names, "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy(*names).agg(F.sum("slice_size").alias("source_size"))
    plans = schedules.select(F.col(source_col).alias("source"), F.col("weights").cast("array<double>")).select(
        *[c.alias(k) for k, c in key.items()], "weights", _area(F.col("weights")).alias("weight")).where("weight > 0")
    before = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("start", F.coalesce(F.sum("slice_size").over(before), F.lit(0))).drop("slice_size")
    starts = starts.join(sizes, names).join(
        source_targets(sizes.join(plans, names), most_repeats).select(*names, "weights", "target"), names, "left")

    inside = Window.partitionBy(*names, "slice").orderBy("mark").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, [*names, "slice"]).withColumn(
        "start", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    whole = F.round("target").cast("long")

    def turn(n: Column) -> Column:
        at = F.col("start") + n * F.col("source_size")
        return F.struct(_time(F.col("weights"), F.try_divide(at, whole)).alias("position"),
                        F.least("size", whole - at).alias("words"))

    every_turn = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), turn)
    turns = F.filter(every_turn, lambda t: F.col("target").isNotNull() & (F.col("size") > 0) & (t.words > 0))
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "turns": turns}
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added],
                         *[c.alias(name) for name, c in added.items()])


def in_training_order(mix: DataFrame) -> DataFrame:
    """A row per turn of the documents of ``mixed``, with its ``position`` and ``words``, sorted for training."""
    return mix.select("*", F.inline("turns")).drop("turns").orderBy("position")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document gives to a mix of all sources, in the order of their first turns."""
    docs = read_table(spark, base, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")
    sized = written(docs.select("doc_id", "source", size.alias("size")))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    plans = F.array(*[F.array(*map(F.lit, weights)) for weights in CURRICULUM])
    schedules = sized.select("source").distinct().withColumn("weights", F.get(plans, rank % len(CURRICULUM)))
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + t.words)
    mix = mixed(sized, schedules)
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                      F.get("turns", F.lit(0)).position.alias("first_position")).orderBy(
                          F.asc_nulls_last("first_position"), "doc_id")
