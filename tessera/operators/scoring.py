"""BM25 relevance scoring as joins: query terms meet postings on the term.

Scores for many queries are computed at once. Corpus statistics (document
count, mean length, document frequency) always come from the whole corpus, even
when hits are later filtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import scalar

K1 = 1.2
B = 0.75


def by_document(docs: DataFrame, doc: str = "product_id") -> DataFrame:
    """Spread documents over a fixed number of partitions by id, before any text analysis.

    Analysis is the costly step, and a text table often arrives in few files;
    hashing raw documents (smaller than their tokens) spreads the work. The
    partition count is fixed rather than coalesced at run time because scoring
    later multiplies these rows by the matching queries. Every later per-document
    step (postings, scores) reuses this partitioning without another shuffle.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartition(parts, doc)


def postings(doc_terms: DataFrame, doc: str = "product_id", terms: str = "terms") -> DataFrame:
    """(term, doc, doc_len, tf, positions) from an array of analysed terms per document.

    When ``doc_terms`` is partitioned by document (``by_document``), each task
    holds every term of its documents, so a document's full score is computed
    without a shuffle.
    """
    x = doc_terms.select(doc, F.size(terms).alias("doc_len"), F.posexplode(terms).alias("pos", "term"))
    return x.groupBy(doc, "term", "doc_len").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"))


# Query-term tables up to this many rows are broadcast to the postings; larger ones are shuffled.
BROADCAST_QUERY_TERMS = 2_000_000


def bm25(query_terms: DataFrame, doc_terms: DataFrame, doc: str = "product_id", terms: str = "terms",
         k1: float = K1, b: float = B, query: str = "query") -> DataFrame:
    """Per (query, document) BM25 score of the distinct query terms found in the document.

    ``query_terms`` holds (query, term) rows; ``doc_terms`` one row per
    document with its analysed ``terms`` array (possibly empty). Returns
    (query, doc, score, matched) where matched counts the query terms found.

    The query terms, with their document frequencies, are broadcast when their
    row count (checked first) is within ``BROADCAST_QUERY_TERMS``; the postings
    then never move, and the scores come out partitioned by document. Beyond
    that bound both sides are shuffled on the term.
    """
    n = scalar(doc_terms.select(doc), F.count(F.lit(1)))
    post = postings(doc_terms, doc, terms).drop("positions")
    avgdl = scalar(post, F.sum("tf")) / n
    qt = query_terms.select(query, "term").distinct()
    df = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    qdf = qt.join(df, "term")
    side = F.broadcast(qdf) if qt.count() <= BROADCAST_QUERY_TERMS else qdf
    j = post.join(side, "term")
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    tfn = F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b + b * F.col("doc_len") / avgdl))
    return j.groupBy(query, doc).agg(F.sum(idf * tfn).alias("score"), F.count(F.lit(1)).alias("matched"))


def top_k(scores: DataFrame, k: int = 10, query: str = "query", doc: str = "product_id",
          score: str = "score") -> DataFrame:
    """Best ``k`` documents per query by score (rounded to 9 places for ties), then document id."""
    w = Window.partitionBy(query).orderBy(F.round(F.col(score), 9).desc(), F.col(doc))
    r = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select(query, F.col("rank").cast("int").alias("rank"), doc, score)


def explain_terms(query_terms: DataFrame, doc_terms: DataFrame, doc: str = "product_id", terms: str = "terms",
                  k1: float = K1, b: float = B, query: str = "query", hits: DataFrame | None = None) -> DataFrame:
    """Each matched term's BM25 contribution per (query, document): idf, tf, length norm and the product.

    With ``hits``, distinct (query, document) pairs, only these are explained and no others are formed.
    """
    n = scalar(doc_terms.select(doc), F.count(F.lit(1)))
    post = postings(doc_terms, doc, terms).drop("positions")
    avgdl = scalar(post, F.sum("tf")) / n
    df = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    asked = query_terms.select(query, "term").distinct().join(df, "term")
    # Merged: a compressed text table looks small enough to send whole to every task, its postings are not.
    j = asked.join(post, "term") if hits is None else hits.select(query, doc).join(asked.hint("merge"), query).join(
        post.hint("merge"), [doc, "term"])
    idf = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = 1 - b + b * F.col("doc_len") / avgdl
    tfn = F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * norm)
    return j.select(query, doc, "term", "tf", "df", idf.alias("idf"), norm.alias("length_norm"),
                    (idf * tfn).alias("contribution"))


def boosting(scores: DataFrame, negative: DataFrame, factor: float = 0.5, query: str = "query",
             doc: str = "product_id") -> DataFrame:
    """Demote, without dropping, documents that also match a negative query: score times ``factor``."""
    neg = negative.select(query, doc).distinct().withColumn("_neg", F.lit(True))
    j = scores.join(neg, [query, doc], "left")
    return j.withColumn("score", F.when(F.col("_neg"), F.col("score") * factor).otherwise(F.col("score"))).drop("_neg")


def gauss_decay(value: Column, origin: float, scale: float, offset: float = 0.0, decay: float = 0.5) -> Column:
    """Gaussian decay: 1 within ``offset`` of ``origin``, ``decay`` at ``offset + scale``."""
    d = F.greatest(F.abs(value - origin) - offset, F.lit(0.0))
    return F.pow(F.lit(decay), F.pow(d / scale, 2))
