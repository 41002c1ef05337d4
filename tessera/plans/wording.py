"""Jobs on the wording of catalog texts and searches: rated terms and whole-phrase corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as X
from tessera.plans.search import fuzzy_candidates, products, queries
from tessera.session import working_folder
from tessera.sources.tables import read_table

# Emoji and the word each counts as; the heart comes with or without its variation selector.
EMOJI_WORDS = (("\U0001F60A", "happy"), ("\U0001F622", "sad"), ("\u2764\uFE0F?", "love"), ("\U0001F44D", "good"))
PHONE = r"(?<![0-9])([0-9]{3})-([0-9]{4})-([0-9]{4})(?![0-9])"


def spelled_out(text: Column) -> Column:
    """``text`` without tags, with emoji as words and phone numbers as one run of digits."""
    plain = F.regexp_replace(X.strip_html(text), PHONE, "$1$2$3")
    return reduce(lambda t, e: F.regexp_replace(t, e[0], f" {e[1]} "), EMOJI_WORDS, plain)


def rating_terms(spark: SparkSession, base: str) -> DataFrame:
    """Each term of the product descriptions with its products, occurrences and their mean rating."""
    p = read_table(spark, base, "product_catalog").where(F.col("description").isNotNull()).select(
        "product_id", "description", "rating").dropDuplicates(["product_id"])
    terms = p.select("product_id", "rating", F.explode(X.analyze(spelled_out(F.col("description")))).alias("term"))
    held = terms.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("n"), F.first("rating").alias("rating"))
    return held.groupBy("term").agg(F.count(F.lit(1)).alias("products"), F.sum("n").alias("occurrences"),
                                    F.avg("rating").alias("mean_rating"))


def corrected(q: DataFrame, vocabulary: DataFrame, max_edits: int = 2) -> DataFrame:
    """``query, words, distance`` for every way to replace a query's one or two unknown words by known ones.

    ``q`` has ``query`` and ``tokens``, ``vocabulary`` has ``term``. Unknown words are counted by position.
    """
    placed = q.select("query", F.posexplode("tokens").alias("pos", "word"))
    # Joins are merged: compressed texts look small enough to send whole to every task, what comes of them isn't.
    unknown = placed.join(vocabulary.withColumnRenamed("term", "word").hint("merge"), "word", "left_anti")
    places = unknown.groupBy("query").agg(F.sort_array(F.collect_list("pos")).alias("places")).where(F.size("places") <= 2)
    near = (fuzzy_candidates(unknown.join(places.hint("merge"), "query", "left_semi").select("word").distinct(), vocabulary, max_edits)
            .withColumn("edits", F.levenshtein("word", "term")).where(F.col("edits") <= max_edits))
    todo = q.join(places.hint("merge"), "query")

    def fixes(i: int) -> DataFrame:
        pos = F.get("places", F.lit(i))
        at = todo.where(F.size("places") > i).select("query", pos.alias(f"pos{i}"), F.get("tokens", pos).alias("word"))
        return at.join(near.hint("merge"), "word").select("query", f"pos{i}", F.col("term").alias(f"term{i}"), F.col("edits").alias(f"edits{i}"))

    both = todo.join(fixes(0).hint("merge"), "query").join(fixes(1).hint("merge"), "query", "left").where(
        (F.size("places") == 1) | F.col("term1").isNotNull())
    words = F.transform("tokens", lambda t, i: F.when(i == F.col("pos0"), F.col("term0"))
                        .when(i == F.col("pos1"), F.col("term1")).otherwise(t))
    return both.select("query", words.alias("words"),
                       (F.col("edits0") + F.coalesce("edits1", F.lit(0))).cast("int").alias("distance"))


def possible_bases(word: Column) -> Column:
    """Every ``base`` that a word may be a form of, with the ``ending`` that leads to it.

    One to four last characters give way to nothing, e or y, or to nothing with a doubled consonant made single.
    At least three characters stay, or two before a y.
    """
    def cut(n: int) -> list[Column]:
        stem, ending = F.substring(word, F.lit(1), F.length(word) - n), F.substring(word, -n, n)
        made = lambda base, add, ok: F.when(ok, F.struct(base.alias("base"), F.concat(ending, F.lit(add)).alias("ending")))
        double = F.substring(stem, -1, 1) == F.substring(stem, -2, 1)
        return [made(stem, ">", F.length(stem) >= 3),
                made(F.concat(stem, F.lit("e")), ">e", (F.length(stem) >= 3) & (ending != "e") & (n > 1)),
                made(F.concat(stem, F.lit("y")), ">y", (F.length(stem) >= 2) & (n > 1)),
                made(F.substring(stem, F.lit(1), F.length(stem) - 1), "=>", (F.length(stem) >= 4) & double)]

    return F.array_compact(F.array(*[c for n in range(1, 5) for c in cut(n)]))


def word_bases(words: DataFrame, min_words: int = 3, min_share: float = 0.2) -> DataFrame:
    """``term, base``: the distinct terms of ``words`` and the word that each is a form of, itself if none.

    Which endings make forms is learned from the words themselves: an ending counts if at least ``min_words``
    words and ``min_share`` of all that could carry it lead to another known word. Of several bases the one
    with the most regular ending is taken. Forms of forms end at the same base.
    """
    terms = words.select("term").where(F.col("term").isNotNull()).distinct()
    tried = terms.select("term", F.inline(possible_bases(F.col("term"))))
    led = tried.join(terms.select(F.col("term").alias("base"), F.lit(1).alias("known")), "base", "left")
    share = F.count("known") / F.count(F.lit(1))
    endings = led.groupBy("ending").agg(F.count("known").alias("led"), share.alias("share")).where(
        (F.col("led") >= min_words) & (F.col("share") >= min_share))
    best = led.where(F.col("known").isNotNull()).join(endings, "ending").groupBy("term").agg(
        F.max_by("base", F.struct("share", F.length("base"), "base")).alias("base"))
    path = working_folder(words.sparkSession, "word-bases")
    terms.join(best, "term", "left").select("term", F.coalesce("base", "term").alias("base")).write.parquet(path)
    step = words.sparkSession.read.parquet(path)
    # A base is shorter than its form, so following twice as far each time soon reaches the end.
    for _ in range(3):
        onward = step.select(F.col("term").alias("base"), F.col("base").alias("next"))
        step = step.join(onward, "base").select("term", F.col("next").alias("base"))
    return step


def catalog_word_forms(spark: SparkSession, base: str) -> DataFrame:
    """Each term of the catalog with its base form and the number of products that hold any form of it."""
    held = products(spark, base).select("product_id", F.explode(F.array_distinct(F.concat(
        X.analyze(F.col("name")), X.analyze(F.col("description"))))).alias("term"))
    forms = word_bases(held)
    counts = held.join(forms, "term").select("product_id", "base").distinct().groupBy("base").agg(
        F.count(F.lit(1)).alias("products"))
    return forms.join(counts, "base").select("term", F.col("base").alias("base_form"), "products")


def word_pairs(words: Column) -> Column:
    """Neighbouring words of an array as structs ``a, b``."""
    return F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda b, i: F.struct(F.get(words, i).alias("a"), b.alias("b")))


def in_one_product(phrases: DataFrame, terms: DataFrame, frequency: DataFrame) -> DataFrame:
    """The ``words`` arrays whose words all stand in one product, looked up by the rarest of them."""
    each = phrases.select("words", F.explode("words").alias("term")).join(frequency.hint("merge"), "term")
    rarest = each.groupBy("words").agg(F.min_by("term", F.struct("n", "term")).alias("term"))
    held = terms.select("terms", F.explode("terms").alias("term"))
    return rarest.join(held.hint("merge"), "term").where(F.size(F.array_except("words", "terms")) == 0).select("words").distinct()


def phrase_suggest(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` best corrections of search phrases that hold one or two unknown words.

    A correction scores the times its neighbouring words stand side by side in the catalog, and counts
    only if some product has all its words.
    """
    p = products(spark, base).select("product_id", X.analyze(F.col("name")).alias("name"),
                                     X.analyze(F.col("description")).alias("description"))
    terms = p.select(F.array_distinct(F.concat("name", "description")).alias("terms"))
    frequency = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    corrections = working_folder(spark, "corrections")
    corrected(queries(spark, base).where(F.size("tokens") >= 2), frequency.select("term")).write.parquet(corrections)
    found = spark.read.parquet(corrections)
    phrases = in_one_product(found.select("words").distinct(), terms, frequency)
    seen = (p.select(F.explode(F.concat(word_pairs(F.col("name")), word_pairs(F.col("description")))).alias("pair"))
            .groupBy("pair").agg(F.count(F.lit(1)).alias("times")))
    scores = (phrases.select("words", F.explode(word_pairs(F.col("words"))).alias("pair")).join(seen.hint("merge"), "pair", "left")
              .groupBy("words").agg(F.coalesce(F.sum("times"), F.lit(0)).alias("score")))
    ranked = found.join(scores.hint("merge"), "words").withColumn("suggestion", F.array_join("words", " "))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "distance", "suggestion")
    return ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query", "rank", "suggestion", "score", "distance")


RATING_TERMS_SQL = r"""
WITH p AS (SELECT product_id, any_value(description) AS d, any_value(rating) AS rating FROM product_catalog
           WHERE description IS NOT NULL GROUP BY product_id),
spelled AS (SELECT product_id, rating, replace(replace(replace(replace(replace(regexp_replace(
                regexp_replace(d, '<[^>]*>', '', 'g'), '\b([0-9]{3})-([0-9]{4})-([0-9]{4})\b', '\1\2\3', 'g'),
                '😊', ' happy '), '😢', ' sad '), '❤' || chr(65039), ' love '), '❤', ' love '), '👍', ' good ') AS d FROM p),
terms AS (SELECT product_id, rating, lower(unnest(regexp_extract_all(d, '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*'))) AS term
          FROM spelled),
held AS (SELECT product_id, term, count(*) AS n, any_value(rating) AS rating FROM terms GROUP BY ALL)
SELECT term, count(*) AS products, CAST(sum(n) AS BIGINT) AS occurrences, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM held GROUP BY term
"""
