import os

from pyspark.sql import functions as F

from tessera.functions import text as X
from tessera.operators.windows import sliding
from tessera.plans import search


def test_synonyms_share_positions(spark):
    toks = spark.createDataFrame([(1, 0, "tv"), (1, 1, "stand")], "doc_id int, pos int, term string")
    syn = spark.createDataFrame([("tv", "television"), ("television", "tv")], "term string, synonym string")
    got = sorted(tuple(r) for r in X.expand_synonyms(toks, syn).collect())
    assert got == [(1, 0, "television"), (1, 0, "tv"), (1, 1, "stand")]


def test_phrase_prefix(spark):
    docs = spark.createDataFrame([("d1", ["red", "shoes", "now"]), ("d2", ["red", "shirt"]), ("d3", ["shoes", "red"])],
                                 "product_id string, terms array<string>")
    vocab = docs.select(F.explode("terms").alias("term")).distinct()
    q = spark.createDataFrame([("red sh", ["red", "sh"])], "query string, tokens array<string>")
    got = sorted(tuple(r) for r in search.phrase_prefix_matches(q, docs, vocab).collect())
    assert got == [("red sh", "d1", 1), ("red sh", "d2", 1)]


def test_sliding_window_includes_recent_rows_only(spark):
    import datetime

    t0 = datetime.datetime(2026, 3, 1)
    rows = [("u", t0), ("u", t0 + datetime.timedelta(seconds=30)), ("u", t0 + datetime.timedelta(seconds=100))]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = [r.n for r in sliding(df, ["k"], "ts", 60, {"n": F.count(F.lit(1))}).orderBy("ts").collect()]
    assert got == [1, 2, 1]
