"""Finding products by name: through synonyms of one or more words, and while the last word is still being typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import scalar
from tessera.sources.tables import read_table

WORD = r"[\p{L}\p{N}]+('[\p{L}\p{N}]+)*"


def name_words(text: Column) -> Column:
    """Runs of letters and digits, joined by single apostrophes, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def product_names(catalog: DataFrame) -> DataFrame:
    """``product_id, name``: the words of each product's name."""
    return catalog.select("product_id", "name").dropDuplicates(["product_id"]).select("product_id", name_words(F.col("name")).alias("name"))


def typed_queries(requests: DataFrame) -> DataFrame:
    """``query, words``: each distinct query that has a word."""
    queries = requests.select(F.lower(F.trim("query")).alias("query")).distinct()
    return queries.select("query", name_words(F.col("query")).alias("words")).where(F.size("words") > 0)


def prefix_matches(names: DataFrame, queries: DataFrame) -> DataFrame:
    """``query, product_id, completion``: names that hold the query's words in a row, the last one possibly unfinished.

    Each word of a name is known by all its beginnings, together with the word before it for queries of several
    words, so that matches are found by equality. ``completion`` is the whole last word at the first match.
    """
    q = queries.select("query", "words", F.size("words").alias("n"), F.element_at("words", -1).alias("typed"),
                       F.when(F.size("words") > 1, F.get("words", F.size("words") - 2)).otherwise("").alias("before"))
    longest = scalar(q, F.max(F.length("typed")))
    at = names.select("product_id", "name", F.posexplode("name").alias("at", "word"))
    at = at.select("*", F.explode(F.array_distinct(F.array(F.lit(""), F.when(F.col("at") > 0, F.get("name", F.col("at") - 1)
                                                                           ).otherwise("")))).alias("before"))
    begun = at.select("*", F.explode(F.sequence(F.lit(1), F.least(F.length("word"), longest))).alias("size")).withColumn(
        "typed", F.substring("word", F.lit(1), F.col("size")))
    earlier = F.col("n") - 1
    fits = (F.col("at") >= earlier) & (F.slice("words", F.lit(1), earlier) == F.slice(
        "name", F.greatest(F.col("at") - earlier + 1, F.lit(1)), earlier))
    return begun.join(q, ["before", "typed"]).where(fits).groupBy("query", "product_id").agg(
        F.min_by("word", "at").alias("completion"))


def holding(names: DataFrame, texts: DataFrame) -> DataFrame:
    """``product_id, text``: which names hold the words of which ``text`` in a row."""
    wanted = texts.select("text", F.split("text", " ").alias("words")).withColumn("word", F.get("words", F.lit(0)))
    at = names.select("product_id", "name", F.posexplode("name").alias("at", "word"))
    found = at.join(wanted, "word").where(F.slice("name", F.col("at") + 1, F.size("words")) == F.col("words"))
    return found.select("product_id", "text").distinct()


def synonym_rules(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rules from searches that name brands: ``text, other`` for synonyms, and for texts that ``other`` replaces.

    A query asked with several brands means any of them or itself, one asked with a single brand means that brand.
    """
    brands = F.array_distinct(F.filter(F.transform("brands", lambda b: phrase(name_words(b))), lambda b: b != ""))
    rules = requests.select(phrase(name_words(F.col("query"))).alias("text"), brands.alias("brands")).where(
        (F.col("text") != "") & (F.size("brands") > 0)).distinct()
    replaced = rules.where(F.size("brands") == 1).select("text", F.get("brands", F.lit(0)).alias("other"))
    groups = rules.where(F.size("brands") > 1).select(F.array_union(F.array("text"), F.col("brands")).alias("group"))
    same = groups.select(F.explode("group").alias("text"), "group").select("text", F.explode("group").alias("other"))
    return same.where("text <> other").distinct(), replaced.distinct()


def synonym_matches(names: DataFrame, queries: DataFrame, same: DataFrame, replaced: DataFrame) -> DataFrame:
    """``query, product_id, direct``: products whose name fits every piece of some way to cut the query.

    Pieces are single words or texts of the rules. A piece fits a name that holds it, unless the piece is
    replaced, or one of its synonyms or replacements. ``direct`` tells whether the name holds all single words.
    """
    every = queries.select("query", F.size("words").alias("n"), "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("start"))
    spans = every.select("query", "n", "start", F.explode(F.sequence(F.col("start") + 1, F.col("n"))).alias("end"), "words").select(
        "query", "n", "start", "end", phrase(F.slice("words", F.col("start") + 1, F.col("end") - F.col("start"))).alias("text"))
    ruled = same.select("text").unionByName(replaced.select("text")).unionByName(replaced.select(F.col("other").alias("text"))).distinct()
    pieces = spans.join(ruled.withColumn("ruled", F.lit(True)), "text", "left").where(
        (F.col("end") == F.col("start") + 1) | F.col("ruled")).drop("ruled")
    itself = pieces.select("text").distinct().join(replaced, "text", "left_anti").withColumn("other", F.col("text"))
    means = itself.unionByName(same).unionByName(replaced).distinct()
    held = holding(names, means.select(F.col("other").alias("text")).distinct()).withColumnRenamed("text", "other")
    fits = pieces.join(means, "text").join(held, "other").groupBy("query", "n", "product_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("pieces"))
    # Word borders that can be reached from the beginning, piece by piece; pieces come in order of their starts.
    reached = F.aggregate("pieces", F.array(F.lit(0)), lambda a, p: F.when(
        F.array_contains(a, p.start), F.array_union(a, F.array(p.end))).otherwise(a))
    found = fits.where(F.array_contains(reached, F.col("n"))).select("query", "product_id")
    direct = F.size(F.array_except("words", "name")) == 0
    return found.join(queries, "query").join(names, "product_id").select("query", "product_id", direct.alias("direct"))


def phrase_prefix_search(spark: SparkSession, base: str) -> DataFrame:
    """Search as you type over product names, for every query as typed so far."""
    return prefix_matches(product_names(read_table(spark, base, "product_catalog")),
                          typed_queries(read_table(spark, base, "search_requests")))


def synonym_product_search(spark: SparkSession, base: str) -> DataFrame:
    """Product search by name through the synonyms that earlier searches with brands suggest."""
    requests = read_table(spark, base, "search_requests")
    return synonym_matches(product_names(read_table(spark, base, "product_catalog")), typed_queries(requests), *synonym_rules(requests))


# Reference SQL (DuckDB); tests compare the job with it.
PHRASE_PREFIX_SEARCH_SQL = r"""
WITH n AS (SELECT DISTINCT product_id, regexp_extract_all(lower(name), '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*') AS w FROM product_catalog),
q AS (SELECT query, regexp_extract_all(query, '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*') AS t
      FROM (SELECT DISTINCT lower(trim(query)) AS query FROM search_requests)),
p AS (SELECT product_id, w, unnest(range(1, len(w) + 1)) AS i FROM n)
SELECT query, product_id, arg_min(w[i], i) AS completion
FROM p JOIN q ON len(t) > 0 AND i >= len(t) AND starts_with(w[i], t[len(t)]) AND w[i - len(t) + 1:i - 1] = t[1:len(t) - 1]
GROUP BY 1, 2
"""
