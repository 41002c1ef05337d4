"""Word forms, sound-alike names, relative times, tagged snippets and small reports, on rows written out by hand."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import phonetic_code
from tessera.plans import  search, wording
from tessera.sources.tables import read_table, table_path


def small_table(spark, like, folder, name, rows):
    """A table of made-up ``rows`` with the columns of the landed one; fields left out are null."""
    schema = read_table(spark, like, name).schema
    spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema).write.parquet(table_path(folder, name))


def test_word_forms_meet(spark):
    words = ("house houses run running runs stop stopping stops sit sitting sits walk walking walks walked talk talking talked "
             "jump jumping jumped bake baking make making take taking city cities lady ladies berry berries this glass ring car "
             "carpet card").split()
    df = spark.createDataFrame([(w,) for w in [*words, "house", None]], "term string")
    base = {r.term: r.base for r in wording.word_bases(df).collect()}
    assert set(base) == set(words)
    for group in ("house houses", "run running runs", "walk walking walked", "bake baking", "city cities", "sit sitting"):
        assert {base[w] for w in group.split()} == {group.split()[0]}
    assert all(base[w] == w for w in ("this", "glass", "ring", "car", "carpet", "card"))


def test_names_that_sound_alike(spark):
    df = spark.createDataFrame([("재현", "제현"), ("박민석", "빡민썩"), ("김 민수", "김민수"), ("Robert", "Rupert")], "a string, b string")
    assert all(r.a == r.b for r in df.select(phonetic_code(F.col("a")).alias("a"), phonetic_code(F.col("b")).alias("b")).collect())
    other = spark.createDataFrame([("김민수", "김민지"), ("이영", "이연")], "a string, b string")
    assert other.where(phonetic_code(F.col("a")) == phonetic_code(F.col("b"))).count() == 0


def test_snippets_tag_every_match(spark):
    long = "A red chair " + "and more " * 40 + "and red again."
    df = spark.createDataFrame([(f"No match here. <b>Red</b> lamps! Redder ones? {long}", ["red", "lamps"])], "d string, t array<string>")
    got = df.select(search.highlight(F.col("d"), F.col("t")).alias("all"), search.highlight(F.col("d"), F.col("t"), fragments=1).alias("one")).first()
    assert [" ".join(s.split()) for s in got["all"]] == ["<em>Red</em> <em>lamps</em>!", long.replace("red", "<em>red</em>")]
    assert len(got.one) == 1


def test_shop_search_similar_products_and_snippets(spark, sf, scratch_dir):
    item = lambda i, name, text, **more: {"product_id": i, "name": name, "description": text, "category": " Home", "price": 20,
                                          "is_available": True, "sales_count": 0, **more}
    products = [item("p1", "oak table", "Solid oak. Seats six."), item("p2", "oak chair", "Solid oak. Seats one."),
                item("p3", "steel lamp", "Bright steel light", category="Light"), item("p4", "steel lamp two", "Dim steel light"),
                item("p5", "oak shelf", "Plain oak", is_available=False)]
    products = [p | {"price": decimal.Decimal(p["price"])} for p in products]
    small_table(spark, sf, scratch_dir, "product_catalog", products + products[:1])
    small_table(spark, sf, scratch_dir, "user_events", [{"event_id": "e1", "search_query": " OAK "}, {"event_id": "e2", "search_query": "none"}])
    found = search.faceted_product_search(spark, scratch_dir).collect()
    assert [(r["query"], r["total"], r["category_facets"]) for r in found] == [("oak", 2, {"home": 2})]
    assert {h.product_id for h in found[0]["hits"]} == {"p1", "p2"} and sum(found[0]["price_facets"].values()) == 2
    assert all(h.fragments == ["Solid <em>oak</em>."] for h in found[0]["hits"])
    similar = {r.product_id: r.similar_id for r in search.more_like_this(spark, scratch_dir).where("rank = 1").collect()}
    assert similar == {"p1": "p2", "p2": "p1", "p3": "p4", "p4": "p3", "p5": similar["p5"]} and similar["p5"] in ("p1", "p2")
    tagged = {r.product_id: r.fragments for r in search.highlight_snippets(spark, scratch_dir).collect()}
    assert tagged == {"p1": ["Solid <em>oak</em>."], "p2": ["Solid <em>oak</em>."], "p5": ["Plain <em>oak</em>"]}


def test_search_words_of_several_parts(spark, sf, scratch_dir):
    names = {"p1": "Wi-Fi router", "p2": "Wi router", "p3": "Fi lamp wi"}
    small_table(spark, sf, scratch_dir, "product_catalog", [{"product_id": i, "name": n} for i, n in names.items()])
    asked = ["wi-fi", "+wi-fi router", "router -wi-fi", "+!! lamp"]
    small_table(spark, sf, scratch_dir, "user_events", [{"event_id": q, "search_query": q} for q in asked])
    got = sorted(map(tuple, search.keyword_search(spark, scratch_dir).collect()))
    assert got == [("+!! lamp", "p3", 1), ("+wi-fi router", "p1", 1), ("+wi-fi router", "p3", 0), ("router -wi-fi", "p2", 1),
                   ("wi-fi", "p1", 1), ("wi-fi", "p3", 1)]
