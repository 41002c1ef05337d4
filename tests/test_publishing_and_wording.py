"""Order messages, month summaries, container logs, rated terms and phrase corrections."""

import datetime
import json
import os
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as X
from tessera.plans import customers, messaging, search, wording
from tessera.sources import topics as T
from tests.oracle import assert_matches

CASES = [(customers.customer_month_summary, customers.CUSTOMER_MONTH_SUMMARY_SQL),
         (wording.rating_terms, wording.RATING_TERMS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, size):
    base = os.path.join(data_root, size)
    assert_matches(job(spark, base), sql, base)


def test_terms_of_emoji_and_phone_numbers(spark):
    df = spark.createDataFrame([("<b>Happy</b> 😊x ❤️❤ 010-1234-5678",)], ["d"])
    found = df.select(X.analyze(wording.spelled_out(F.col("d")))).first()[0]
    assert found == ["happy", "happy", "x", "love", "love", "01012345678"]


def test_refreshing_a_month_summary_equals_a_full_run(spark, sf, scratch_dir):
    orders = T.created_orders(T.topic_records(spark, sf)).cache()
    late = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    before = customers.month_summary(orders.where(~late))
    refreshed = customers.refreshed_month_summary(before, orders, orders.where(late))
    rows = lambda df: sorted((r.user_id, r.month, r.order_count, r.unique_products, round(r.total_spent or 0, 6)) for r in df.collect())
    full = customers.month_summary(orders)
    assert rows(refreshed) == rows(full)
    last = full.agg(F.max("month")).first()[0]
    customers.write_month_summary(full, f"{scratch_dir}/summary", last + datetime.timedelta(days=5), keep_days=40)
    months = [r.month for r in spark.read.parquet(f"{scratch_dir}/summary").select("month").distinct().collect()]
    assert months and min(months) >= last - datetime.timedelta(days=35)


def test_orders_are_published_once_and_read_back(spark, sf, scratch_dir):
    orders = T.created_orders(T.topic_records(spark, sf))
    messages = messaging.order_topic_publish(spark, sf)
    path = f"{scratch_dir}/topic"
    messaging.publish_new(messages.where("key < 'm'"), None, path)
    messaging.publish_new(messages, spark.read.parquet(path), path)
    messaging.publish_new(messages, spark.read.parquet(path), path)
    back = {r.key.decode(): json.loads(r.value.decode()) for r in spark.read.parquet(path).collect()}
    assert spark.read.parquet(path).count() == orders.count() == len(back)
    for o in orders.collect():
        v = back[o.order_id]
        assert (v.get("userId"), v.get("productId"), v.get("quantity"), v.get("price"), v.get("orderStatus")) == (
            o.user_id, o.product_id, o.quantity, o.price, o.status)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_phrase_corrections_equal_brute_force(spark, sf):
    analyzed = search.products(spark, sf).select(X.analyze(F.col("name")), X.analyze(F.col("description"))).collect()
    held = [set(n) | set(d) for n, d in analyzed]
    vocabulary = set().union(*held)
    pairs = Counter(p for fields in analyzed for f in fields for p in zip(f, f[1:]))
    expected, near = [], {}
    for q in search.queries(spark, sf).where("size(tokens) >= 2").collect():
        unknown = [t for t in q.tokens if t not in vocabulary]
        if not 1 <= len(unknown) <= 2:
            continue
        for w in unknown:
            if w not in near:
                near[w] = [(t, e) for t in vocabulary if t[0] == w[0] and abs(len(t) - len(w)) < 3 and (e := edits(w, t)) <= 2]
        found = []
        for choice in product(*[near[t] if t not in vocabulary else [(t, 0)] for t in q.tokens]):
            words = [t for t, _ in choice]
            if any(h.issuperset(words) for h in held):
                found.append((-sum(pairs[p] for p in zip(words, words[1:])), sum(e for _, e in choice), " ".join(words)))
        expected += [(q.query, i, s, -n, e) for i, (n, e, s) in enumerate(sorted(found)[:3], 1)]
    assert expected
    assert sorted(map(tuple, wording.phrase_suggest(spark, sf).collect())) == sorted(expected)
