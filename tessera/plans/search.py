"""Catalog search: analysis, postings, BM25 ranking, phrase, fuzzy, boolean and keyword search,
suggestions, facets and percolation.

Search requests come from the clickstream: every distinct search query typed by
users is run against the catalog at once, which is how Spark ranks at scale.
"""

from __future__ import annotations

import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tessera.functions import text as X
from tessera.operators.best_matches import best_documents, search_blocks
from tessera.operators.buckets import percentile_ranks
from tessera.operators.keyword_matches import keyword_matches
from tessera.operators.quantiles import join_same
from tessera.operators.scoring import bm25, by_document, explain_terms, postings, top_k
from tessera.plans.clickstream import events, search_query
from tessera.session import working_folder
from tessera.sources.tables import read_table


def products(spark: SparkSession, base: str) -> DataFrame:
    """The catalog, one row per product_id (repeated rows are identical copies), spread by product.

    Partitioning by product id first makes the copy removal local and gives
    text analysis and scoring a fixed, full-width partitioning to reuse.
    """
    return by_document(read_table(spark, base, "product_catalog")).dropDuplicates(["product_id"])


def product_terms(p: DataFrame, *more: Column) -> DataFrame:
    """Each product's name tokens followed by its description tokens, and ``more`` columns, partitioned by product."""
    return by_document(p).select("product_id", F.concat(X.analyze(F.col("name")), X.analyze(F.col("description")))
                                 .alias("terms"), *more)


def field_terms(p: DataFrame, field: str) -> DataFrame:
    """One field's tokens per product, partitioned by product."""
    return by_document(p).select("product_id", X.analyze(F.col(field)).alias("terms"))


def queries(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalised search queries typed by users, non-empty, with their analysed tokens."""
    q = read_table(spark, base, "user_events").where(F.col("search_query").isNotNull()).select(
        search_query(F.col("search_query")).alias("query")).where(F.col("query") != "").distinct()
    return q.withColumn("tokens", X.analyze(F.col("query")))


def query_terms(q: DataFrame) -> DataFrame:
    return q.select("query", F.explode(F.array_distinct("tokens")).alias("term"))


def catalog_token_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Token table of product names and descriptions with positions (standard analysis)."""
    p = products(spark, base)
    fields = F.explode(F.array(
        F.struct(F.lit("name").alias("field"), X.split_long(X.analyze(F.col("name"))).alias("t")),
        F.struct(F.lit("description").alias("field"), X.split_long(X.analyze(F.col("description"))).alias("t"))))
    f = p.select("product_id", fields.alias("f")).select("product_id", "f.field", "f.t")
    return f.select("product_id", "field", F.posexplode("t").alias("pos", "term")).select(
        "product_id", "field", F.col("pos").cast("int").alias("pos"), "term")


def postings_build(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index of catalog text: per (term, product) frequency, positions, document frequency and length."""
    post = postings(product_terms(products(spark, base)))
    df = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return post.join(df, "term").select("term", "product_id", "tf", "positions", "df",
                                        F.col("doc_len").cast("int").alias("doc_len"))


def write_postings(index: DataFrame, path: str, partitions: int) -> None:
    """Write postings range-partitioned and sorted by term, so parquet statistics skip row groups."""
    index.repartitionByRange(partitions, "term").sortWithinPartitions("term", "product_id").write.mode(
        "errorifexists").parquet(path)


def bm25_product_search(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` products per distinct search query by BM25 over name and description."""
    return best_documents(query_terms(queries(spark, base)), product_terms(products(spark, base)), k)


def popularity() -> Column:
    """What a product's text score is multiplied by: more for sales, a good rating and a boost."""
    return (F.log(1 + 0.001 * F.col("sales_count")) + F.coalesce(F.pow(1.2 * F.col("rating"), 2), F.lit(0.0))
            + F.coalesce(F.col("boost_score").cast("double"), F.lit(1.0)))


def function_score_ranking(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """BM25 re-ranked by sales, rating and boost; only available products are hits."""
    p = products(spark, base)
    docs = product_terms(p, popularity().alias("factor"), F.col("is_available").alias("shown"))
    return best_documents(query_terms(queries(spark, base)), docs, k)


def multi_field_search(spark: SparkSession, base: str, k: int = 10, name_boost: float = 3.0) -> DataFrame:
    """Best-fields search: max of 3 x name BM25 and description BM25, each field its own corpus."""
    p = products(spark, base)
    qt = query_terms(queries(spark, base))
    # A product among the best by its better field is among the best of that field.
    name = best_documents(qt, field_terms(p, "name").withColumn("factor", F.lit(name_boost)), k)
    desc = best_documents(qt, field_terms(p, "description"), k)
    best = name.unionByName(desc).groupBy("query", "product_id").agg(F.max("score").alias("score"))
    return top_k(best.where(F.col("score") > 0), k)


def phrase_matches(q: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """(query, doc, occurrences): start positions where the query tokens occur consecutively.

    A phrase is looked up by its rarest two neighbouring words, a single word by itself; only there the rest is compared.
    """
    def parts(tokens: str, width: int) -> Column:
        return F.posexplode(F.transform(F.sequence(F.lit(1), F.size(tokens) - width + 1), lambda i: F.slice(tokens, i, width)))

    def possible(asked: DataFrame, width: int) -> DataFrame:
        held = doc_terms.where(F.size("terms") >= width).select("product_id", parts("terms", width).alias("pos", "part"))
        often = held.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
        rarest = asked.select("query", "tokens", parts("tokens", width).alias("i", "part")).join(often.hint("merge"), "part").groupBy(
            "query").agg(F.min_by(F.struct("tokens", "i", "part"), F.struct("n", "i")).alias("r")).select("query", "r.*")
        return rarest.join(held.hint("merge"), "part").select("query", "tokens", "product_id", (F.col("pos") - F.col("i")).alias("start"))

    size = F.size("tokens")
    at = possible(q.where(size >= 2), 2).unionByName(possible(q.where(size == 1), 1)).where(F.col("start") >= 0)
    full = join_same(at, doc_terms.select("product_id", "terms"), ["product_id"]).where(
        F.slice("terms", F.col("start") + 1, size) == F.col("tokens"))
    return full.groupBy("query", "product_id").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))


def phrase_search(spark: SparkSession, base: str) -> DataFrame:
    """Products whose description contains a multi-word search query as an exact phrase."""
    q = queries(spark, base).where(F.size("tokens") >= 2)
    d = products(spark, base).select("product_id", X.analyze(F.col("description")).alias("terms"))
    return phrase_matches(q, d)


@F.pandas_udf(IntegerType())
def _edits(a: pd.Series, b: pd.Series) -> pd.Series:
    return X.edit_distances(a, b)


def fuzzy_candidates(words: DataFrame, vocab: DataFrame, max_edits: int = 2) -> DataFrame:
    """(word, term) pairs sharing a deletion variant and the first character (complete for distance <= max_edits)."""
    wv = words.select("word", F.explode(X.deletions(F.col("word"), max_edits)).alias("v"))
    tv = vocab.select("term", F.explode(X.deletions(F.col("term"), max_edits)).alias("v"))
    # Merged: there are far more variants than the size of the texts lets expect.
    j = wv.join(tv.hint("merge"), "v").where(F.substring("word", 1, 1) == F.substring("term", 1, 1))
    return j.select("word", "term").distinct()


def fuzzy_term_search(spark: SparkSession, base: str) -> DataFrame:
    """Single-word queries matched to catalog name terms within 1 or 2 edits (adjacent swaps count as one)."""
    q = queries(spark, base).where((F.size("tokens") == 1) & (F.col("tokens")[0] == F.col("query"))
                                   & (F.length("query") >= 3)).select(F.col("query").alias("word"))
    p = products(spark, base)
    name_terms = p.select("product_id", F.explode(X.analyze(F.col("name"))).alias("term")).distinct()
    vocab = name_terms.select("term").distinct()
    cand = fuzzy_candidates(q, vocab).withColumn("distance", _edits(F.col("word"), F.col("term")))
    limit = F.when(F.length("word") > 5, 2).otherwise(1)
    m = cand.where(F.col("distance") <= limit)
    counts = name_terms.groupBy("term").agg(F.count(F.lit(1)).alias("products"))
    return m.join(counts, "term").select(F.col("word").alias("query"), "term", "distance", "products")


def spelling_suggest(spark: SparkSession, base: str, max_edits: int = 2) -> DataFrame:
    """Search words missing from the catalog vocabulary, each with its best known correction."""
    q = queries(spark, base)
    words = q.select(F.explode("tokens").alias("word")).where(F.length("word") >= 4).distinct()
    terms = product_terms(products(spark, base))
    vocab = terms.select("product_id", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"))
    missing = words.join(vocab.withColumnRenamed("term", "word"), "word", "left_anti")
    cand = fuzzy_candidates(missing, vocab.select("term"), max_edits).withColumn(
        "distance", F.levenshtein("word", "term"))
    cand = cand.where(F.col("distance") <= max_edits).join(vocab, "term")
    best = cand.groupBy("word").agg(F.min_by(F.struct("distance", "doc_freq", "term"),
                                             F.struct("distance", (-F.col("doc_freq")).alias("nd"), "term")).alias("b"))
    return best.select("word", F.col("b.term").alias("suggestion"), F.col("b.distance").cast("int").alias("distance"),
                       F.col("b.doc_freq").alias("doc_freq"))


def boolean_product_search(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Bool search per query: first token must, others should, refurbished excluded, price and stock filters."""
    p = products(spark, base)
    q = queries(spark, base).where(F.size("tokens") >= 2)
    # A first word that occurs again is a should term as well.
    clauses = q.select("query", F.posexplode("tokens").alias("pos", "term")).select(
        "query", "term", F.when(F.col("pos") == 0, 0).otherwise(1).alias("clause"))
    ok = (F.col("is_available") & F.col("price").between(10, 500)
          & ~F.coalesce(F.array_contains("tags", "refurbished"), F.lit(False)))
    return best_documents(clauses, product_terms(p, ok.alias("shown")), k)


def keyword_search(spark: SparkSession, base: str) -> DataFrame:
    """Query strings with +required, -excluded and optional words, matched against name and description.

    A product holds a word of several parts, such as wi-fi, if it holds all of them.
    """
    q = read_table(spark, base, "user_events").where(F.col("search_query").isNotNull()).select(
        search_query(F.col("search_query")).alias("query")).where(F.col("query") != "").distinct()
    words = q.select("query", F.explode(F.split("query", " ")).alias("w")).where(F.col("w") != "")
    kind = F.when(F.col("w").startswith("+"), "required").when(F.col("w").startswith("-"), "excluded").otherwise(
        "optional")
    words = words.select("query", kind.alias("kind"), F.array_sort(F.array_distinct(
        X.analyze(F.regexp_replace("w", r"^[+-]", "")))).alias("tokens")).where(F.size("tokens") > 0).distinct()
    return keyword_matches(words, product_terms(products(spark, base))).withColumnRenamed("optional", "matched_optional")


def saved_query_percolate(spark: SparkSession, base: str, min_users: int = 5,
                          since: datetime.datetime = datetime.datetime(2026, 3, 20)) -> DataFrame:
    """For each new product, the saved search queries whose every term it contains."""
    e = events(spark, base, F.col("search_query").isNotNull()).withColumn("query", search_query(F.col("search_query")))
    e = e.where(F.col("query") != "")
    saved = e.groupBy("query").agg(F.countDistinct("user_id").alias("users")).where(F.col("users") >= min_users)
    saved = saved.withColumn("tokens", F.array_distinct(X.analyze(F.col("query")))).where(F.size("tokens") >= 2)
    rules = saved.select("query", F.size("tokens").alias("n"), F.explode("tokens").alias("term"))
    p = products(spark, base).where(F.col("created_at") >= F.lit(since))
    terms = product_terms(p).select("product_id", F.explode(F.array_distinct("terms")).alias("term"))
    hits = rules.join(terms, "term").groupBy("product_id", "query", "n").agg(F.count(F.lit(1)).alias("m"))
    return hits.where(F.col("m") == F.col("n")).select("product_id", "query")


def autocomplete_suggest(spark: SparkSession, base: str, k: int = 5, min_len: int = 2,
                         max_len: int = 10) -> DataFrame:
    """Top ``k`` distinct product names completing each typed prefix, by total sales."""
    q = read_table(spark, base, "user_events").where(F.col("search_query").isNotNull()).select(
        search_query(F.col("search_query")).alias("prefix")).where(F.length("prefix").between(min_len, max_len)).distinct()
    names = products(spark, base).groupBy("name").agg(F.sum("sales_count").cast("bigint").alias("weight"))
    names = names.where(F.col("name").isNotNull()).withColumn("lname", F.lower("name"))
    pre = names.select("name", "lname", "weight", F.explode(F.transform(
        F.sequence(F.lit(min_len), F.least(F.length("lname"), F.lit(max_len))),
        lambda n: F.substring("lname", 1, n))).alias("prefix")).distinct()
    j = q.join(pre, "prefix")
    w = Window.partitionBy("prefix").orderBy(F.col("weight").desc_nulls_last(), "lname", "name")
    r = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("prefix", F.col("rank").cast("int").alias("rank"), F.col("name").alias("suggestion"), "weight")


def significant_terms(spark: SparkSession, base: str, category: str = "electronics", k: int = 20,
                      min_fg: int = 3) -> DataFrame:
    """Description terms over-represented in one category against the whole catalog."""
    p = products(spark, base).select("product_id", (F.lower(F.trim("category")) == category).alias("fg"),
                                     F.array_distinct(X.analyze(F.col("description"))).alias("t"))
    n_all = p.select(F.count(F.lit(1))).scalar()
    n_fg = p.select(F.count_if(F.col("fg"))).scalar()
    t = p.select("fg", F.explode("t").alias("term")).groupBy("term").agg(
        F.count_if(F.col("fg")).alias("fg_docs"), F.count(F.lit(1)).alias("bg_docs"))
    fg_share = F.col("fg_docs") / n_fg
    bg_share = F.col("bg_docs") / n_all
    s = t.where(F.col("fg_docs") >= min_fg).withColumn("score", (fg_share - bg_share) * fg_share / bg_share)
    top = s.orderBy(F.col("score").desc(), "term").limit(k)
    w = Window.orderBy(F.col("score").desc(), "term")
    return top.select(F.row_number().over(w).alias("rank"), "term", "fg_docs", "bg_docs", "score")


def fingerprint(text: Column) -> Column:
    """Sorted distinct ASCII-folded tokens joined by spaces."""
    toks = F.transform(X.analyze(text), lambda t: X.ascii_fold(t))
    return F.array_join(F.array_sort(F.array_distinct(toks)), " ")


def fingerprint_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of products whose descriptions have the same normalised token set."""
    p = products(spark, base).where(F.col("description").isNotNull())
    f = p.select("product_id", fingerprint(F.col("description")).alias("fingerprint")).where(F.col("fingerprint") != "")
    g = f.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("products"),
                                     F.array_sort(F.collect_list("product_id")).alias("product_ids"))
    return g.where(F.col("products") >= 2)


def price_extended_stats(spark: SparkSession, base: str, sigma: float = 2.0) -> DataFrame:
    """Per category: count, min, max, mean, sum, sum of squares, population variance and sigma bounds of price."""
    p = products(spark, base).where(F.col("price").isNotNull()).select(
        F.lower(F.trim("category")).alias("category"), F.col("price").cast("double").alias("x"))
    g = p.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"),
        F.sum("x").alias("sum"), F.sum(F.col("x") * F.col("x")).alias("sum_of_squares"),
        F.var_pop("x").alias("var_pop"), F.stddev_pop("x").alias("std_pop"))
    return g.withColumn("upper", F.col("mean") + sigma * F.col("std_pop")).withColumn(
        "lower", F.col("mean") - sigma * F.col("std_pop"))


def ingest_catalog(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ingest pipeline: (passing rows, failed rows with reason)."""
    price = F.col("price").cast("double")
    reason = (F.when(F.coalesce(F.trim(F.col("name")), F.lit("")) == "", "missing_name")
               .when(F.col("price").isNull(), "missing_price"))
    r = p.withColumn("reason", reason)
    cls = F.when(price > 1_000_000, "premium").when(price > 100_000, "standard").otherwise("budget")
    ok = r.where(F.col("reason").isNull()).select("product_id", F.lower("category").alias("category"),
                                                  price.alias("price_value"), cls.alias("price_category"))
    failed = r.where(F.col("reason").isNotNull()).select("product_id", "reason")
    return ok, failed


def run_catalog_ingest(p: DataFrame, out_path: str, failure_path: str,
                       dry_run: bool = False) -> tuple[DataFrame, DataFrame]:
    """Run the ingest pipeline; write passing rows and failures (with reason) unless ``dry_run``."""
    ok, failed = ingest_catalog(p)
    if not dry_run:
        ok.write.mode("errorifexists").parquet(out_path)
        failed.write.mode("errorifexists").parquet(failure_path)
    return ok, failed


def catalog_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Products that pass ingest, with lower-cased category, numeric price and price class."""
    return ingest_catalog(products(spark, base))[0]


PRICE_RANGES = (("<50", 0, 50), ("50-200", 50, 200), ("200-1000", 200, 1000), ("1000+", 1000, None))


def product_facets(spark: SparkSession, base: str, top_brands: int = 20) -> DataFrame:
    """Independent facet counts over available products: category, top brands, price range, rating band."""
    p = products(spark, base).where(F.col("is_available"))
    price = F.col("price").cast("double")
    rng = None
    for name, lo, hi in PRICE_RANGES:
        c = (price >= lo) if hi is None else (price >= lo) & (price < hi)
        rng = F.when(c, F.lit(name)) if rng is None else rng.when(c, F.lit(name))
    long = p.select(F.explode(F.array(
        F.struct(F.lit("category").alias("facet"), F.lower(F.trim("category")).alias("value")),
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")),
        F.struct(F.lit("price").alias("facet"), rng.alias("value")),
        F.struct(F.lit("rating").alias("facet"), F.floor("rating").cast("string").alias("value")))).alias("f"))
    c = long.select("f.*").where(F.col("value").isNotNull()).groupBy("facet", "value").agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("facet").orderBy(F.col("count").desc(), "value")
    c = c.withColumn("rk", F.row_number().over(w))
    return c.where((F.col("facet") != "brand") | (F.col("rk") <= top_brands)).select("facet", "value", "count")


def highlight(text: Column, tokens: Column, pre: str = "<em>", post: str = "</em>", fragments: int | None = None) -> Column:
    """The sentences of ``text`` that hold a query token (the first ``fragments``, if given), matches wrapped in tags."""
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])("), F.array_join(tokens, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    sentences = F.split(X.strip_html(F.coalesce(text, F.lit(""))), r"(?<=[.!?])\s+")
    hits = F.filter(sentences, lambda s: F.regexp_like(s, pattern))
    return F.transform(F.slice(hits, 1, fragments) if fragments else hits,
                       lambda s: F.regexp_replace(s, pattern, F.lit(f"{pre}$1{post}")))


def highlight_snippets(spark: SparkSession, base: str, hits: int = 3) -> DataFrame:
    """Tagged description fragments around query matches for the top BM25 hits of each query."""
    q = queries(spark, base)
    p = products(spark, base)
    top = best_documents(query_terms(q), product_terms(p), hits)
    j = top.join(q, "query").join(p.select("product_id", "description"), "product_id")
    return j.select("query", "rank", "product_id", highlight(F.col("description"), F.col("tokens")).alias("fragments"))


def more_like_this(spark: SparkSession, base: str, max_query_terms: int = 10, k: int = 5,
                   min_doc_freq: int = 2) -> DataFrame:
    """For each product, the catalog products most similar in text.

    Each product's most distinctive terms (highest tf-idf, in at least two
    products) become a query that is BM25-scored against the catalog; the
    product itself is excluded.
    """
    docs = product_terms(products(spark, base))
    post = postings(docs).drop("positions")
    n = docs.select(F.count(F.lit(1))).scalar()
    df = post.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_doc_freq)
    seed = post.join(df, "term").withColumn("w", F.col("tf") * F.log(n / F.col("df")))
    w = Window.partitionBy("product_id").orderBy(F.col("w").desc(), "term")
    seed = seed.withColumn("r", F.row_number().over(w)).where(F.col("r") <= max_query_terms).select(
        F.col("product_id").alias("query"), "term")
    # One more than asked for, since a product is like itself.
    s = best_documents(seed, docs, k + 1).where(F.col("query") != F.col("product_id"))
    return top_k(s, k).select(F.col("query").alias("product_id"), "rank", F.col("product_id").alias("similar_id"),
                              "score")


def faceted_product_search(spark: SparkSession, base: str, page_size: int = 10) -> DataFrame:
    """The shop search per request: BM25 match, available filter, popularity boost, first page, facets, highlights.

    One row per distinct query: total hits, the first page of hits (boosted
    score, product, highlighted fragments) and category and price-range facet
    counts over all hits.
    """
    q = queries(spark, base)
    p = products(spark, base)
    price, rng = F.col("price").cast("double"), None
    for name, lo, hi in PRICE_RANGES:
        c = (price >= lo) if hi is None else (price >= lo) & (price < hi)
        rng = F.when(c, F.lit(name)) if rng is None else rng.when(c, F.lit(name))
    labels = F.array_compact(F.array(F.lit("total:"), F.concat(F.lit("category:"), F.lower(F.trim("category"))),
                                     F.concat(F.lit("price:"), rng)))
    docs = product_terms(p, popularity().alias("factor"), F.col("is_available").alias("shown"), labels.alias("labels"))
    found = working_folder(spark, "shop-search")
    search_blocks(query_terms(q), docs, page_size).write.parquet(found)
    m = spark.read.parquet(found)
    kind = F.substring_index("label", ":", 1)
    counts = m.where(F.col("label").isNotNull()).groupBy("query", kind.alias("kind"), F.expr("substr(label, instr(label, ':') + 1)").alias(
        "value")).agg(F.sum("n").alias("n"))
    facet = lambda name: F.collect_list(F.when(F.col("kind") == name, F.struct("value", "n")))
    filled = lambda entries: F.when(F.size(entries) > 0, F.map_from_entries(entries))
    facets = counts.groupBy("query").agg(F.max(F.when(F.col("kind") == "total", F.col("n"))).alias("total"),
                                         filled(facet("category")).alias("category_facets"), filled(facet("price")).alias("price_facets"))
    page = top_k(m.where(F.col("label").isNull()), page_size).join(p.select("product_id", "description"), "product_id")
    page = page.join(q, "query").withColumn("fragments", highlight(F.col("description"), F.col("tokens")))
    hits = page.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "product_id", "score", "fragments")))
                                     .alias("hits"))
    return facets.join(hits, "query").select("query", "total", "hits", "category_facets", "price_facets")


def saved_filter_match(spark: SparkSession, base: str) -> DataFrame:
    """The products that meet each of the shop's saved catalog filters."""
    category = F.lower(F.trim("category"))
    filters = {
        "terms": category.isin("electronics", "books", "toys"),
        "range": F.col("price").between(10, 50),
        "exists": F.col("description").isNotNull() & F.col("price").isNotNull() & F.col("rating").isNotNull(),
        "wildcard": F.lower("name").rlike("(?s)^s.*ou..*$"),
        "nested": F.exists("attributes", lambda a: (a["name"] == "color") & a["value"].startswith("c")),
        "bool": F.col("is_available") & (F.col("price") >= 100) & (category != "grocery")
                & (F.coalesce(F.col("rating") >= 4.5, F.lit(False)) | F.coalesce(F.col("sales_count") >= 1000, F.lit(False))),
    }
    met = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in filters.items()]))
    p = read_table(spark, base, "product_catalog").dropDuplicates(["product_id"])
    return p.select(F.explode(met).alias("filter"), "product_id")


def catalog_reindex(spark: SparkSession, base: str) -> DataFrame:
    """The catalog as its next version holds it: chosen fields, prices up by a tenth, a new update time."""
    p = read_table(spark, base, "product_catalog").dropDuplicates(["product_id"])
    return p.select("product_id", F.col("name").alias("title"), "category",
                    F.round(F.col("price") * F.lit(1.1).cast("decimal(2,1)"), 2).cast("decimal(18,2)").alias("price"),
                    F.lit("2024-01-15T10:00:00Z").cast("timestamp").alias("updated_at"))


def write_catalog_version(spark: SparkSession, base: str, table_dir: str, version: str) -> str:
    """Write the reindexed catalog as a new version beside the others, which stay as they are."""
    path = f"{table_dir.rstrip('/')}/version={version}"
    catalog_reindex(spark, base).write.mode("errorifexists").parquet(path)
    return path


def product_search_pages(spark: SparkSession, base: str, size: int = 20) -> DataFrame:
    """One page of products for every search request, filtered and sorted as it asks, with the total of its hits.

    A product is a hit if it holds a word of the query and meets every option given. Ties in the sort order,
    and products without the value sorted by, follow by score, then by id.
    """
    r = read_table(spark, base, "search_requests").dropDuplicates(["request_id"]).withColumn(
        "query", search_query(F.col("query"))).where(F.col("query") != "").withColumnRenamed("category", "wanted")
    asked = r.select("query").distinct().withColumn("tokens", X.analyze(F.col("query")))
    p = products(spark, base)
    shown = p.select("product_id", F.lower(F.trim("category")).alias("category"), "brand", F.col("price").cast("double").alias("price"),
                     "stock", "created_at", "sales_count", "rating")
    off = lambda option, test: F.col(option).isNull() | F.coalesce(test, F.lit(False))
    hits = bm25(query_terms(asked), product_terms(p)).select("query", "product_id", "score").join(r, "query").join(
        shown, "product_id").where(
        off("wanted", F.col("category") == F.lower(F.trim("wanted"))) & off("brands", F.array_contains("brands", F.col("brand")))
        & off("price_min", F.col("price") >= F.col("price_min")) & off("price_max", F.col("price") <= F.col("price_max"))
        & (~F.coalesce("in_stock", F.lit(False)) | F.coalesce(F.col("stock") > 0, F.lit(False))))
    orders = {"price_asc": -F.col("price"), "price_desc": F.col("price"), "newest": F.unix_micros("created_at"),
              "bestseller": F.col("sales_count"), "rating": F.col("rating")}
    value = F.coalesce(*[F.when(F.col("sort_by") == name, by.cast("double")) for name, by in orders.items()])
    score = F.round("score", 9)
    best = Window.partitionBy("request_id").orderBy(value.desc_nulls_last(), score.desc(), "product_id")
    total = hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("total"))
    length, page = F.coalesce("size", F.lit(size)), F.coalesce("page", F.lit(1))
    found = hits.withColumn("rank", F.row_number().over(best)).where(
        (F.col("rank") > (page - 1) * length) & (F.col("rank") <= page * length))
    return found.join(total, "request_id").select("request_id", "rank", "product_id", "score", "price", "total")


# Reference SQL (DuckDB) for some of the jobs above; tests compare the jobs with it.
PRODUCTS_SQL = r"""
WITH p AS (SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id) = 1),
t AS (
  SELECT product_id,
         list_transform(regexp_extract_all(regexp_replace(coalesce(name, ''), '<[^>]*>', '', 'g'),
                                           '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*'), lambda x: lower(x)) AS nt,
         list_transform(regexp_extract_all(regexp_replace(coalesce(description, ''), '<[^>]*>', '', 'g'),
                                           '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*'), lambda x: lower(x)) AS dt
  FROM p
), d AS (SELECT product_id, list_concat(nt, dt) AS terms FROM t)
"""

PRICE_EXTENDED_STATS_SQL = PRODUCTS_SQL + """
, x AS (SELECT lower(trim(category)) AS category, CAST(price AS DOUBLE) AS v FROM p WHERE price IS NOT NULL)
SELECT category, count(*) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean, sum(v) AS sum,
       sum(v * v) AS sum_of_squares, var_pop(v) AS var_pop, stddev_pop(v) AS std_pop,
       avg(v) + 2 * stddev_pop(v) AS upper, avg(v) - 2 * stddev_pop(v) AS lower
FROM x GROUP BY category
"""

CATALOG_INGEST_SQL = PRODUCTS_SQL + """
SELECT product_id, lower(category) AS category, CAST(price AS DOUBLE) AS price_value,
       CASE WHEN CAST(price AS DOUBLE) > 1000000 THEN 'premium' WHEN CAST(price AS DOUBLE) > 100000 THEN 'standard'
            ELSE 'budget' END AS price_category
FROM p WHERE coalesce(trim(name), '') <> '' AND price IS NOT NULL
"""

PRODUCT_FACETS_SQL = PRODUCTS_SQL + """
, a AS (SELECT * FROM p WHERE is_available),
f AS (
  SELECT 'category' AS facet, lower(trim(category)) AS value FROM a
  UNION ALL SELECT 'brand', brand FROM a
  UNION ALL SELECT 'price', CASE WHEN price >= 0 AND price < 50 THEN '<50' WHEN price >= 50 AND price < 200 THEN '50-200'
                                 WHEN price >= 200 AND price < 1000 THEN '200-1000' WHEN price >= 1000 THEN '1000+' END
            FROM a
  UNION ALL SELECT 'rating', CAST(CAST(floor(rating) AS BIGINT) AS VARCHAR) FROM a
), c AS (SELECT facet, value, count(*) AS count FROM f WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT facet, value, count FROM c
QUALIFY facet <> 'brand' OR row_number() OVER (PARTITION BY facet ORDER BY count DESC, value) <= 20
"""

POSTINGS_BUILD_SQL = PRODUCTS_SQL + """
, x AS (SELECT product_id, len(terms) AS doc_len, unnest(terms) AS term, generate_subscripts(terms, 1) - 1 AS pos
        FROM d),
g AS (SELECT term, product_id, CAST(count(*) AS INTEGER) AS tf, list_sort(list(CAST(pos AS INTEGER))) AS positions,
             CAST(any_value(doc_len) AS INTEGER) AS doc_len FROM x GROUP BY 1, 2)
SELECT term, product_id, tf, positions, count(*) OVER (PARTITION BY term) AS df, doc_len FROM g
"""

BM25_PRODUCT_SEARCH_SQL = PRODUCTS_SQL + r"""
, q AS (SELECT DISTINCT lower(trim(search_query)) AS query FROM user_events
        WHERE search_query IS NOT NULL AND lower(trim(search_query)) <> ''),
qt AS (SELECT DISTINCT query, unnest(list_transform(regexp_extract_all(regexp_replace(query, '<[^>]*>', '', 'g'),
                                     '[\p{L}\p{N}]+(?:''[\p{L}\p{N}]+)*'), lambda x: lower(x))) AS term FROM q),
x AS (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM d),
post AS (SELECT term, product_id, count(*) AS tf, any_value(dl) AS dl FROM x GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM post GROUP BY 1),
st AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM d),
s AS (SELECT query, product_id,
             sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (1 - 0.75 + 0.75 * dl / avgdl))) AS score
      FROM qt JOIN post USING (term) JOIN df USING (term), st GROUP BY 1, 2)
SELECT query, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, product_id) AS rank FROM s)
WHERE rank <= 10
"""

ANALYZE_SQL = r"list_transform(regexp_extract_all(regexp_replace(coalesce({x}, ''), '<[^>]*>', '', 'g'), '[\p{{L}}\p{{N}}]+(?:''[\p{{L}}\p{{N}}]+)*'), lambda t: lower(t))"
QUERIES_SQL = """
, q AS (SELECT DISTINCT lower(trim(search_query)) AS query FROM user_events
        WHERE search_query IS NOT NULL AND lower(trim(search_query)) <> ''),
qa AS (SELECT query, """ + ANALYZE_SQL.format(x="query") + """ AS tokens FROM q)
"""

PHRASE_SEARCH_SQL = PRODUCTS_SQL + QUERIES_SQL + """
, qq AS (SELECT * FROM qa WHERE len(tokens) >= 2),
starts AS (SELECT product_id, dt, unnest(range(1, len(dt) + 1)) AS s FROM t)
SELECT qq.query, starts.product_id, CAST(count(*) AS INTEGER) AS occurrences
FROM qq JOIN starts ON starts.dt[starts.s] = qq.tokens[1] AND starts.dt[starts.s:starts.s + len(qq.tokens) - 1] = qq.tokens
GROUP BY 1, 2
"""

KEYWORD_SEARCH_SQL = PRODUCTS_SQL + """
, q AS (SELECT DISTINCT lower(trim(search_query)) AS query FROM user_events
        WHERE search_query IS NOT NULL AND lower(trim(search_query)) <> ''),
w AS (SELECT query, unnest(string_split(query, ' ')) AS w FROM q),
k AS (SELECT DISTINCT query, CASE WHEN starts_with(w, '+') THEN 'required' WHEN starts_with(w, '-') THEN 'excluded'
                                  ELSE 'optional' END AS kind,
             list_sort(list_distinct(""" + ANALYZE_SQL.format(x="regexp_replace(w, '^[+-]', '')") + """)) AS tokens
      FROM w WHERE w <> ''),
need AS (SELECT query, count(*) FILTER (WHERE kind = 'required') AS nreq FROM k WHERE len(tokens) > 0 GROUP BY 1),
pt AS (SELECT DISTINCT product_id, unnest(terms) AS term FROM d),
kt AS (SELECT *, unnest(tokens) AS term FROM k),
held AS (SELECT query, product_id, kind, tokens FROM kt JOIN pt USING (term) GROUP BY ALL HAVING count(*) = len(tokens)),
m AS (SELECT query, product_id, count(*) FILTER (WHERE kind = 'required') AS req,
             count(*) FILTER (WHERE kind = 'excluded') AS exc, count(*) FILTER (WHERE kind = 'optional') AS opt
      FROM held GROUP BY 1, 2)
SELECT query, product_id, CAST(opt AS INTEGER) AS matched_optional FROM m JOIN need USING (query)
WHERE exc = 0 AND req = nreq AND (nreq > 0 OR opt > 0)
"""

AUTOCOMPLETE_SUGGEST_SQL = PRODUCTS_SQL + """
, q AS (SELECT DISTINCT lower(trim(search_query)) AS prefix FROM user_events
        WHERE length(lower(trim(search_query))) BETWEEN 2 AND 10),
n AS (SELECT name, CAST(sum(sales_count) AS BIGINT) AS weight FROM p WHERE name IS NOT NULL GROUP BY name),
m AS (SELECT prefix, name, weight FROM q JOIN n ON starts_with(lower(n.name), q.prefix))
SELECT prefix, CAST(rank AS INTEGER) AS rank, name AS suggestion, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY weight DESC NULLS LAST, lower(name), name) AS rank FROM m)
WHERE rank <= 5
"""

SIGNIFICANT_TERMS_SQL = PRODUCTS_SQL + """
, x AS (SELECT product_id, lower(trim(category)) = 'electronics' AS fg, list_distinct(dt) AS ts FROM t JOIN p USING (product_id)),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE fg) AS nf FROM x),
g AS (SELECT term, count(*) FILTER (WHERE fg) AS fg_docs, count(*) AS bg_docs
      FROM (SELECT fg, unnest(ts) AS term FROM x) GROUP BY term),
s AS (SELECT term, fg_docs, bg_docs,
             (fg_docs / nf - bg_docs / n) * (fg_docs / nf) / (bg_docs / n) AS score FROM g, tot WHERE fg_docs >= 3)
SELECT CAST(row_number() OVER (ORDER BY score DESC, term) AS INTEGER) AS rank, term, fg_docs, bg_docs, score
FROM s ORDER BY score DESC, term LIMIT 20
"""

SPELLING_SUGGEST_SQL = PRODUCTS_SQL + QUERIES_SQL + """
, words AS (SELECT DISTINCT unnest(tokens) AS word FROM qa),
vocab AS (SELECT term, count(*) AS doc_freq FROM (SELECT DISTINCT product_id, unnest(terms) AS term FROM d) GROUP BY 1),
miss AS (SELECT word FROM words WHERE length(word) >= 4 AND word NOT IN (SELECT term FROM vocab)),
c AS (SELECT word, term, levenshtein(word, term) AS distance, doc_freq FROM miss JOIN vocab
      ON substr(word, 1, 1) = substr(term, 1, 1) AND abs(length(word) - length(term)) <= 2
      WHERE levenshtein(word, term) <= 2)
SELECT word, arg_min(term, (distance, -doc_freq, term)) AS suggestion,
       CAST(min(distance) AS INTEGER) AS distance, arg_min(doc_freq, (distance, -doc_freq, term)) AS doc_freq
FROM c GROUP BY word
"""

FUZZY_TERM_SEARCH_SQL = PRODUCTS_SQL + QUERIES_SQL + """
, qs AS (SELECT query FROM qa WHERE len(tokens) = 1 AND tokens[1] = query AND length(query) >= 3),
nt AS (SELECT DISTINCT product_id, unnest(nt) AS term FROM t),
v AS (SELECT term, count(*) AS products FROM nt GROUP BY 1)
SELECT query, term, CAST(damerau_levenshtein(query, term) AS INTEGER) AS distance, products
FROM qs JOIN v ON substr(query, 1, 1) = substr(term, 1, 1) AND abs(length(query) - length(term)) <= 2
WHERE damerau_levenshtein(query, term) <= CASE WHEN length(query) > 5 THEN 2 ELSE 1 END
"""

SAVED_QUERY_PERCOLATE_SQL = PRODUCTS_SQL + """
, s AS (SELECT lower(trim(search_query)) AS query FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
sv AS (SELECT query FROM (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)
       , LATERAL (SELECT lower(trim(search_query)) AS query)
       WHERE query IS NOT NULL AND query <> '' GROUP BY query HAVING count(DISTINCT user_id) >= 5),
r AS (SELECT query, list_distinct(""" + ANALYZE_SQL.format(x="query") + """) AS toks FROM sv),
np AS (SELECT d.product_id, d.terms FROM d JOIN p USING (product_id) WHERE p.created_at >= TIMESTAMPTZ '2026-03-20 00:00:00+00')
SELECT np.product_id, r.query FROM r JOIN np ON list_has_all(np.terms, r.toks) WHERE len(r.toks) >= 2
"""

CATALOG_TOKEN_ANALYSIS_SQL = PRODUCTS_SQL + """
SELECT product_id, 'name' AS field, CAST(generate_subscripts(nt, 1) - 1 AS INTEGER) AS pos, unnest(nt) AS term FROM t
UNION ALL
SELECT product_id, 'description', CAST(generate_subscripts(dt, 1) - 1 AS INTEGER), unnest(dt) FROM t
"""


def _bm25_sql(docs: str, name: str) -> str:
    """CTEs scoring query terms ``qt`` against the (product_id, terms) relation ``docs`` into ``name``."""
    return f"""
, {name}_x AS (SELECT product_id, len(terms) AS dl, unnest(terms) AS term FROM {docs}),
{name}_post AS (SELECT term, product_id, count(*) AS tf, any_value(dl) AS dl FROM {name}_x GROUP BY 1, 2),
{name}_df AS (SELECT term, count(*) AS df FROM {name}_post GROUP BY 1),
{name}_st AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM {docs}),
{name} AS (SELECT query, product_id,
                  sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (1 - 0.75 + 0.75 * dl / avgdl))) AS score
           FROM qt JOIN {name}_post USING (term) JOIN {name}_df USING (term), {name}_st GROUP BY 1, 2)
"""


TOP10_SQL = """
SELECT query, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, product_id) AS rank FROM hits)
WHERE rank <= 10
"""

QUERY_TERMS_SQL = QUERIES_SQL + ", qt AS (SELECT DISTINCT query, unnest(tokens) AS term FROM qa)\n"

MULTI_FIELD_SEARCH_SQL = (PRODUCTS_SQL + QUERY_TERMS_SQL
                          + ", nd AS (SELECT product_id, nt AS terms FROM t), dd AS (SELECT product_id, dt AS terms FROM t)"
                          + _bm25_sql("nd", "ns") + _bm25_sql("dd", "ds") + """
, hits AS (SELECT query, product_id, max(s) AS score FROM (
    SELECT query, product_id, 3 * score AS s FROM ns UNION ALL SELECT query, product_id, score FROM ds)
  GROUP BY 1, 2 HAVING max(s) > 0)
""" + TOP10_SQL)

FUNCTION_SCORE_RANKING_SQL = PRODUCTS_SQL + QUERY_TERMS_SQL + _bm25_sql("d", "b") + """
, hits AS (SELECT b.query, b.product_id,
                  b.score * (ln(1 + 0.001 * p.sales_count) + coalesce(pow(1.2 * CAST(p.rating AS DOUBLE), 2), 0)
                             + coalesce(CAST(p.boost_score AS DOUBLE), 1.0)) AS score
           FROM b JOIN p USING (product_id) WHERE p.is_available)
""" + TOP10_SQL

BOOLEAN_PRODUCT_SEARCH_SQL = PRODUCTS_SQL + QUERIES_SQL + """
, qq AS (SELECT query, tokens[1] AS must, tokens[2:] AS rest, list_distinct(tokens) AS toks FROM qa WHERE len(tokens) >= 2),
qt AS (SELECT query, unnest(toks) AS term FROM qq)
""" + _bm25_sql("d", "b") + """
, pt AS (SELECT DISTINCT product_id, unnest(terms) AS term FROM d),
pres AS (SELECT qq.query, pt.product_id, bool_or(pt.term = qq.must) AS has_must,
                count(*) FILTER (WHERE list_contains(qq.rest, pt.term)) AS shoulds
         FROM qq JOIN qt USING (query) JOIN pt USING (term) GROUP BY 1, 2),
ok AS (SELECT product_id FROM p WHERE is_available AND price BETWEEN 10 AND 500
       AND NOT coalesce(list_contains(tags, 'refurbished'), false)),
hits AS (SELECT b.query, b.product_id, b.score FROM b JOIN pres USING (query, product_id) JOIN ok USING (product_id)
         WHERE has_must AND shoulds >= 1)
""" + TOP10_SQL


def phrase_prefix_matches(q: DataFrame, doc_terms: DataFrame, vocab: DataFrame, max_expansions: int = 50) -> DataFrame:
    """(query, doc, occurrences) where the query occurs as a phrase whose last token is a prefix.

    The last token is expanded against the vocabulary (the ``max_expansions``
    first terms in order) before touching the documents.
    """
    last = q.select("query", "tokens", F.element_at("tokens", -1).alias("p"))
    exp = last.join(vocab, F.col("term").startswith(F.col("p")))
    w = Window.partitionBy("query").orderBy("term")
    exp = exp.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_expansions)
    full = exp.select(F.concat_ws(" ", "query", "term").alias("_key"), "query",
                      F.concat(F.slice("tokens", 1, F.size("tokens") - 1), F.array("term")).alias("tokens"))
    m = phrase_matches(full.select(F.col("_key").alias("query"), "tokens"), doc_terms)
    return m.join(full.select(F.col("_key").alias("query"), F.col("query").alias("q")), "query").groupBy(
        F.col("q").alias("query"), "product_id").agg(F.sum("occurrences").cast("int").alias("occurrences"))


def bm25_explain(spark: SparkSession, base: str, hits: int = 3) -> DataFrame:
    """Each matched term's contribution (idf, tf, length norm) to the top BM25 hits of every query."""
    qt = query_terms(queries(spark, base))
    docs = product_terms(products(spark, base))
    found = working_folder(spark, "explained-hits")
    best_documents(qt, docs, hits).select("query", "rank", "product_id").write.parquet(found)
    top = spark.read.parquet(found)
    return explain_terms(qt, docs, hits=top).join(top, ["query", "product_id"]).select(
        "query", "rank", "product_id", "term", "tf", "df", "idf", "length_norm", "contribution")


def price_percentile_ranks(spark: SparkSession, base: str, points: tuple[float, ...] = (10.0, 50.0, 100.0, 500.0,
                                                                                         1000.0)) -> DataFrame:
    """Share of priced catalog products at or below each price point."""
    p = products(spark, base).select(F.col("price").cast("double").alias("price"))
    return percentile_ranks(p, "price", points)

PRICE_PERCENTILE_RANKS_SQL = PRODUCTS_SQL + """
, x AS (SELECT CAST(price AS DOUBLE) AS v FROM p)
SELECT pt AS value, count(*) FILTER (WHERE v <= pt) / count(v) * 100 AS percent
FROM x, (VALUES (10.0), (50.0), (100.0), (500.0), (1000.0)) t(pt) GROUP BY pt
"""

SAVED_FILTER_MATCH_SQL = """
WITH p AS (SELECT *, lower(trim(category)) AS cat FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id) = 1)
SELECT 'terms' AS filter, product_id FROM p WHERE cat IN ('electronics', 'books', 'toys')
UNION ALL SELECT 'range', product_id FROM p WHERE price BETWEEN 10 AND 50
UNION ALL SELECT 'exists', product_id FROM p WHERE description IS NOT NULL AND price IS NOT NULL AND rating IS NOT NULL
UNION ALL SELECT 'wildcard', product_id FROM p WHERE name ILIKE 's%ou_%'
UNION ALL SELECT 'nested', product_id FROM p
  WHERE len(list_filter(attributes, lambda a: a.name = 'color' AND a.value LIKE 'c%')) > 0
UNION ALL SELECT 'bool', product_id FROM p
  WHERE is_available AND price >= 100 AND cat <> 'grocery' AND (rating >= 4.5 OR sales_count >= 1000)
"""

CATALOG_REINDEX_SQL = """
SELECT product_id, name AS title, category, CAST(round(price * 1.1, 2) AS DECIMAL(18, 2)) AS price,
       TIMESTAMPTZ '2024-01-15 10:00:00+00' AS updated_at
FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id) = 1
"""
