"""Removal of repeated passages by overlapping windows of three lines.

Every run of three lines that hold a word is hashed; where a run occurs more than once in the corpus,
the first occurrence (by document id, then position) stays and the lines of the others go. Runs that
overlap merge, so a longer passage disappears as a whole. Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.keys import row_key
from tessera.sources.tables import read_table

WINDOW = 3


def _with_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` plus ``_lines`` and ``_solid``, the positions of the lines that hold a word."""
    lines = docs.withColumn("_lines", F.split(F.coalesce(text_col, F.lit("")), "\n"))
    return lines.withColumn("_solid", F.filter(F.transform("_lines", lambda line, i: F.when(line.rlike("[^ \\t-\\r]"), i)),
                                               lambda i: i.isNotNull()))


def _windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The hash of each run of lines with its row's key and its place; two hashes make 128 bits."""
    key = row_key(id_col, text_col)
    rows = _with_lines(docs.select(*[c.alias(k) for k, c in key.items()], F.col(text_col).alias("_body")), "_body")
    rows = rows.where(F.size("_solid") >= WINDOW).select(*key, F.transform("_solid", lambda i: F.get("_lines", i)).alias("_lines"))
    run = lambda i: F.slice("_lines", i, WINDOW)
    runs = F.transform(F.sequence(F.lit(1), F.size("_lines") - WINDOW + 1),
                       lambda i: F.struct(F.xxhash64(run(i)).alias("h1"), F.xxhash64(F.lit(1), run(i)).alias("h2"), i.alias("at")))
    return rows.select(*key, F.explode(runs).alias("w")).select(*key, "w.*")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          removed_col: str | None = None) -> DataFrame:
    """``docs`` with repeated runs of lines cut out of ``text_col``; every row stays.

    Blank lines neither count nor match. Texts of fewer than three lines, null and empty ones stay as
    they are. Rows repeating an id and text are treated as one row. ``removed_col`` adds the number of
    removed lines.
    """
    key = [*row_key(id_col, text_col)]
    windows = _windows(docs, id_col, text_col)
    place = F.struct(*key, "at")
    first = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = windows.join(first.where("first < last"), ["h1", "h2"]).where(place > F.col("first"))
    cut = later.groupBy(*key).agg(F.collect_set("at").alias("_cut"))
    packed = docs.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in row_key(id_col, text_col).items()])
    found = _with_lines(packed.join(cut, key, "left"), f"row.`{text_col}`")
    covered = F.flatten(F.transform("_cut", lambda i: F.slice("_solid", i, WINDOW)))
    found = found.withColumn("_kept", F.when(F.col("_cut").isNotNull(), F.array_except(
        F.sequence(F.lit(0), F.size("_lines") - 1), covered)))
    text = F.when(F.col("_kept").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform("_kept", lambda i: F.get("_lines", i)), "\n"))
    out = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != removed_col]
    if removed_col:
        out.append(F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).cast("long").alias(removed_col))
    return found.select(out)


def document_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its text after repeated runs of lines are gone, and how many lines went."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="n_removed_lines")
