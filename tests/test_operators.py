"""Small hand-built inputs (with nulls and repeats) for the general operators."""

from pyspark.sql import functions as F

from tessera.functions import predicates as P
from tessera.functions import text as X
from tessera.operators import buckets as B
from tessera.operators import mutations as M


def test_predicates_treat_unknown_as_false(spark):
    df = spark.createDataFrame([(1, "Apple", ["a", "b"], 5), (2, None, None, None), (3, "apricot", ["c"], 1)],
                               "id int, name string, tags array<string>, n int")
    f = P.bool_filter(must=[P.prefix(F.col("name"), "A")], must_not=[P.terms(F.col("tags"), ["c"], multi_valued=True)])
    assert [r.id for r in df.where(f).collect()] == [1]
    keep = df.where(P.bool_filter(must_not=[P.term(F.col("name"), "apple", case_insensitive=True)])).orderBy("id")
    assert [r.id for r in keep.collect()] == [2, 3]
    assert [r.id for r in df.where(P.wildcard(F.col("name"), "a?r*")).collect()] == [3]
    assert [r.id for r in df.where(P.regexp(F.col("name"), "[A-Z].*")).collect()] == [1]
    assert [r.id for r in df.where(P.terms_set(F.col("tags"), ["a", "b", "c"], F.lit(2))).collect()] == [1]
    assert [r.id for r in df.where(P.in_range(F.col("n"), gte=1, lt=5)).collect()] == [3]
    assert [r.id for r in df.where(P.exists(F.col("tags"), is_array=True)).orderBy("id").collect()] == [1, 3]
    should = P.bool_filter(should=[P.term(F.col("id"), 1), P.term(F.col("id"), 3)])
    assert [r.id for r in df.where(should).orderBy("id").collect()] == [1, 3]


def test_nested_filter_needs_one_element(spark):
    df = spark.createDataFrame([(1, [("x", 1), ("y", 5)]), (2, [("x", 5)])], "id int, it array<struct<k:string,v:int>>")
    got = df.where(P.nested(F.col("it"), lambda e: (e["k"] == "x") & (e["v"] > 3))).collect()
    assert [r.id for r in got] == [2]


def test_bucket_operators(spark):
    df = spark.createDataFrame([(v, k) for v, k in [(1.0, "a"), (2.5, "a"), (7.0, "b"), (None, None), (30.0, "a")]],
                               "x double, k string")
    r = {row.key: row.doc_count for row in B.range_buckets(df, "x", [("lo", None, 3.0), ("mid", 3.0, 10.0),
                                                                   ("hi", 10.0, 20.0), ("all", None, None)]).collect()}
    assert r == {"lo": 2, "mid": 1, "hi": 0, "all": 4}
    h = [(row.key, row.doc_count) for row in B.histogram(df, "x", 10.0).orderBy("key").collect()]
    assert h == [(0.0, 3), (10.0, 0), (20.0, 0), (30.0, 1)]
    t = [(row.key, row.doc_count) for row in B.terms_buckets(df, "k", size=5, missing="none").collect()]
    assert t == [("a", 3), ("b", 1), ("none", 1)]
    pr = {row.value: row.percent for row in B.percentile_ranks(df, "x", [2.5, 100.0]).collect()}
    assert pr == {2.5: 50.0, 100.0: 100.0}
    fb = {row.key: row.doc_count for row in B.filter_buckets(df, {"big": F.col("x") > 2, "a": F.col("k") == "a"}).collect()}
    assert fb == {"big": 3, "a": 3}
    s = B.sibling_stats(spark.createDataFrame([("p", 3), ("q", 3), ("r", 1)], "key string, m int"), "key", "m").first()
    assert s.max_keys == ["p", "q"] and s.min_keys == ["r"] and s["count"] == 3


def test_pages_concatenate_to_the_full_sort(spark):
    df = spark.range(0, 53).select((F.col("id") % 7).alias("a"), F.col("id"))
    full = [tuple(r) for r in df.orderBy("a", "id").collect()]
    pages, after = [], None
    while True:
        page = [tuple(r) for r in B.search_after(df, ["a", "id"], after, 10).collect()]
        if not page:
            break
        pages += page
        after = page[-1]
    assert pages == full
    off = []
    for i in range(6):
        off += [tuple(r) for r in B.offset_page(df, [F.col("a"), F.col("id")], 10 * i, 10).collect()]
    assert off == full


def test_token_filters(spark):
    df = spark.createDataFrame([("the quick brown fox jumped", "/usr/local/bin", "mail bob@shop.example or https://x.io/a")],
                               "t string, p string, m string")
    toks = X.analyze(F.col("t"))
    r = df.select(X.drop_stop_words(toks).alias("s"), X.shingles(toks, 2, 2).alias("sh"),
                  X.edge_ngrams(F.lit("quick"), 2, 4).alias("e"), X.char_ngrams(F.lit("abcd"), 3, 4).alias("c"),
                  X.path_hierarchy(F.col("p")).alias("ph"), X.email_url_tokens(F.col("m")).alias("em"),
                  F.transform(toks, X.light_stem).alias("st"), X.length_filter(toks, 4, 5).alias("lf")).first()
    assert r.s == ["quick", "brown", "fox", "jumped"]
    assert r.sh == ["the quick", "quick brown", "brown fox", "fox jumped"]
    assert r.e == ["qu", "qui", "quic"]
    assert r.c == ["abc", "abcd", "bcd"]
    assert r.ph == ["/usr", "/usr/local", "/usr/local/bin"]
    assert r.em == ["bob@shop.example", "bob", "shop.example", "https://x.io/a"]
    assert r.st == ["the", "quick", "brown", "fox", "jump"]
    assert r.lf == ["quick", "brown", "jumped"][:2]


def test_bulk_apply_orders_actions_per_id(spark):
    base = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y")], "id string, f string, g string")
    acts = spark.createDataFrame([("1", 1, "update", None, "z"), ("1", 2, "create", "c", "c"), ("2", 1, "delete", None, None),
                                  ("3", 1, "update", "q", None), ("3", 2, "create", "n", "m")],
                                 "id string, seq int, action string, f string, g string")
    state, status = M.bulk_apply(base, acts, "id", ["f", "g"])
    assert sorted(tuple(r) for r in state.collect()) == [("1", "a", "z"), ("3", "n", "m")]
    assert sorted(tuple(r) for r in status.collect()) == [("1", 1, "ok"), ("1", 2, "conflict"), ("2", 1, "ok"),
                                                          ("3", 1, "not_found"), ("3", 2, "ok")]


def test_scripted_upsert(spark):
    base = spark.createDataFrame([("a", 10), ("b", 1)], "k string, v int")
    deltas = spark.createDataFrame([("a", 2), ("a", 3), ("c", 7)], "k string, v int")
    got = sorted(tuple(r) for r in M.scripted_upsert(base, deltas, "k", "v", F.lit(1)).collect())
    assert got == [("a", 15), ("b", 1), ("c", 1)]
