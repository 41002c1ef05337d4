from tessera.operators.quantiles import nearest_ranks
from tessera.plans import search, wording


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_percentiles_of_many_groups_stay_off_the_driver(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 3.0)], "name string, value double")
    ranks = nearest_ranks(df, ["name"], "value", {"p50": 0.5})
    assert "Broadcast" not in plan(ranks)
    assert sorted(map(tuple, ranks.collect()), key=str) == [("a", 1.0), (None, 3.0)]


def test_phrases_meet_only_where_their_rarest_pair_stands(spark):
    docs = spark.createDataFrame([("p1", ["a", "b", "a", "b", "c"]), ("p2", ["b", "a"]), ("p3", ["c"]), ("p4", [])],
                                 "product_id string, terms array<string>")
    asked = spark.createDataFrame([(q, q.split()) for q in ("a b", "a b c", "b a c", "c", "a b a b", "a x")], "query string, tokens array<string>")
    found = search.phrase_matches(asked, docs)
    assert sorted(map(tuple, found.collect())) == [("a b", "p1", 2), ("a b a b", "p1", 1), ("a b c", "p1", 1), ("c", "p1", 1), ("c", "p3", 1)]
    assert "Broadcast" not in plan(found)


def test_corrections_stay_off_the_driver(spark):
    queries = spark.createDataFrame([("red shoo", ["red", "shoo"])], "query string, tokens array<string>")
    found = wording.corrected(queries, spark.createDataFrame([("red",), ("shoe",), ("shop",)], "term string"))
    assert sorted(map(tuple, found.collect())) == [("red shoo", ["red", "shoe"], 1), ("red shoo", ["red", "shop"], 1)]
    assert "Broadcast" not in plan(found)
