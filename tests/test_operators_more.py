import json
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from tessera.functions import predicates as P
from tessera.operators import scoring as SC
from tessera.sources import files


def test_json_lines_keep_malformed_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events.jsonl")
    with open(path, "w") as f:
        # Made-up collector output: two events and one truncated line.
        f.write(json.dumps({"id": "e1", "v": 1.5}) + "\n" + json.dumps({"id": "e2", "v": 2}) + "\n" + '{"id": "e3", "v"\n')
    schema = StructType([StructField("id", StringType()), StructField("v", DoubleType())])
    rows = files.json_lines(spark, path, schema, "tcp").orderBy("id").collect()
    assert [(r.id, r.v, r.origin) for r in rows if r._corrupt is None] == [("e1", 1.5, "tcp"), ("e2", 2.0, "tcp")]
    assert sum(1 for r in rows if r._corrupt is not None) == 1


def test_multi_table_tags_source(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "y")], "x int, y string")
    got = sorted(tuple(r) for r in files.multi_table([("a", a), ("b", b)]).select("x", "y", "_index").collect())
    assert got == [(1, None, "a"), (2, "y", "b")]


def test_branch_first_match(spark):
    df = spark.createDataFrame([(5,), (50,), (None,)], "x int")
    got = [r[0] for r in df.select(P.branch([("small", F.col("x") < 10), ("any", F.col("x") > 0)], "other")).collect()]
    assert got == ["small", "any", "other"]


def test_explain_sums_to_score_and_boosting(spark):
    docs = spark.createDataFrame([("d1", ["red", "shoe", "red"]), ("d2", ["blue", "shoe"]), ("d3", [])],
                                 "product_id string, terms array<string>")
    qt = spark.createDataFrame([("q", "red"), ("q", "shoe")], "query string, term string")
    s = {r.product_id: r.score for r in SC.bm25(qt, docs).collect()}
    e = SC.explain_terms(qt, docs).groupBy("product_id").agg(F.sum("contribution").alias("s")).collect()
    assert all(abs(s[r.product_id] - r.s) < 1e-12 for r in e)
    neg = spark.createDataFrame([("q", "d2")], "query string, product_id string")
    b = {r.product_id: r.score for r in SC.boosting(SC.bm25(qt, docs), neg, 0.5).collect()}
    assert abs(b["d2"] - s["d2"] * 0.5) < 1e-12 and b["d1"] == s["d1"]
    g = spark.createDataFrame([(0.0,), (10.0,)], "x double").select(SC.gauss_decay(F.col("x"), 0.0, 10.0)).collect()
    assert g[0][0] == 1.0 and abs(g[1][0] - 0.5) < 1e-12


def test_sizes_round_trip(spark):
    from tessera.functions import units

    df = spark.createDataFrame([("512mb",), ("1.5 GB",), ("42",), ("12 parsecs",)], "s string")
    got = [r[0] for r in df.select(units.parse_size(F.col("s"))).collect()]
    assert got == [512 * 1024 ** 2, int(1.5 * 1024 ** 3), 42, None]
    txt = [r[0] for r in spark.createDataFrame([(1536,), (10,), (3 * 1024 ** 3,)], "n long").select(
        units.format_bytes(F.col("n"))).collect()]
    assert txt == ["1.50 KB", "10.00 B", "3.00 GB"]
