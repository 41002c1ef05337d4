"""Synonyms and unfinished words in product names against plain Python; orders with odd numbers or no items."""

import itertools
import json
import random

from tests.oracle import assert_matches

from tessera.operators.dedup import first_by_key
from tessera.plans import lifecycle, order_flow, orders, product_names
from tessera.sources import topics


def names_and_requests(seed):
    rng = random.Random(seed)
    words = ["ace", "acme", "box", "b", "cup", "it's", "Éclat"]
    some = lambda n: " ".join(rng.choice(words) for _ in range(rng.randrange(1, n)))
    names = [(f"p{i}", some(6)) for i in range(60)] + [("none", "!"), ("p1x", "ace-box, CUP")]
    asked = [(some(5), [some(3) for _ in range(rng.randrange(4))] if rng.random() < 0.5 else None) for _ in range(25)]
    return names, asked + [(None, ["ace"]), (" ?", ["ace"]), ("cup", ["", "Box"]), (" CUP ", ["box", "box!"])]


def fits(piece, name, same, replaced):
    holds = lambda text: any(name[i:i + len(text)] == text for i in range(len(name) - len(text) + 1))
    others = [b for rule in same if piece in rule for b in rule if b != piece] + [b for a, b in replaced if a == piece]
    return any(map(holds, others)) or (holds(piece) and all(a != piece for a, _ in replaced))


def test_synonyms_equal_plain_search(spark):
    tokens = lambda text: tuple("".join(c if c.isalnum() or c == "'" else " " for c in (text or "").lower()).split())
    for seed in range(3):
        names, asked = names_and_requests(seed)
        rules = [(tokens(q), {tokens(b) for b in brands or [] if tokens(b)}) for q, brands in asked if tokens(q)]
        same = [{q, *brands} for q, brands in rules if len(brands) > 1]
        replaced = {(q, next(iter(brands))) for q, brands in rules if len(brands) == 1}
        whole = set().union(*same) | {text for pair in replaced for text in pair}
        want = set()
        for query in {q.strip().lower() for q, _ in asked if tokens(q)}:
            words = tokens(query)
            for product, name in names:
                for cuts in itertools.product([0, 1], repeat=len(words) - 1):
                    ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(words)]
                    pieces = [words[a:b] for a, b in zip([0, *ends], ends)]
                    if all((len(p) == 1 or p in whole) and fits(p, tokens(name), same, replaced) for p in pieces):
                        want.add((query, product, set(words) <= set(tokens(name))))
        catalog = spark.createDataFrame(names + names[:3], "product_id string, name string")
        requests = spark.createDataFrame(asked, "query string, brands array<string>")
        found = product_names.synonym_matches(product_names.product_names(catalog), product_names.typed_queries(requests),
                                              *product_names.synonym_rules(requests))
        assert sorted(map(tuple, found.collect())) == sorted(want) and want


def test_unfinished_words(spark, sf, odd):
    catalog = spark.createDataFrame([("a", "Red fox den"), ("b", "fox foxglove red"), ("c", None)], "product_id string, name string")
    requests = spark.createDataFrame([("red f",), ("FO",), ("fox fox",), ("x",), (None,)], "query string")
    found = product_names.prefix_matches(product_names.product_names(catalog), product_names.typed_queries(requests))
    assert sorted(map(tuple, found.collect())) == [("fo", "a", "fox"), ("fo", "b", "fox"), ("fox fox", "b", "foxglove"), ("red f", "a", "fox")]
    for base in (sf, odd):
        assert_matches(product_names.phrase_prefix_search(spark, base), product_names.PHRASE_PREFIX_SEARCH_SQL, base)


def landed_orders(spark, folder, values):
    """A message log that holds ``values``, made up for the test, on the orders topic."""
    schema = "topic string, partition int, offset long, key binary, value binary, headers array<struct<key:string,value:binary>>, timestamp timestamp"
    rows = [("orders", 0, i, None, bytearray(v if isinstance(v, bytes) else json.dumps(v).encode()), [], None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/topic_records.parquet")
    spark.createDataFrame([("p", "Toys ")], "product_id string, category string").write.parquet(f"{folder}/product_catalog.parquet")
    return folder


def order(order_id, **fields):
    return {"eventType": "ORDER_CREATED", "orderId": order_id, "userId": "u", "orderTime": 60_000, **fields}


def test_orders_without_items_or_status(spark, scratch_dir):
    item = {"productId": "p", "quantity": 2, "price": "5.5"}
    base = landed_orders(spark, scratch_dir, [
        order("a", items=[item], totalAmount=11, status=" new"), order("b", items=[], totalAmount=True),
        order("c", orderTime=360_000, totalAmount="NaN"), order("d", orderTime=None, items=[item], status="NEW", totalAmount="4")])
    got = {(r.window_minutes, r.window_start.minute): (r.revenue, r.orders, r.avg_order, r.category_revenue, r.top_products)
           for r in orders.sales_dashboard(spark, base).collect()}
    full, none = (11.0, 2, 5.5, {"toys": 11.0}, ["p"]), (0.0, 1, 0.0, {}, [])
    assert got == {(1, 1): full, (1, 6): none, (5, 0): full, (5, 5): none, (15, 0): (11.0, 3, 11 / 3, {"toys": 11.0}, ["p"])}
    stats = {(r.status, r.is_total): (r.orders, r.revenue) for r in lifecycle.order_read_model_stats(spark, base).collect()}
    assert stats == {("NEW", False): (2, 15.0), (None, False): (2, None), (None, True): (4, 15.0)}


def test_numbers_that_are_none(spark, scratch_dir):
    base = landed_orders(spark, scratch_dir, [order("a", quantity=True, price=2), order("b", quantity="2", price="NaN"), order("c", quantity="3", price="1e1")])
    rows = first_by_key(topics.created_orders(topics.topic_records(spark, base)), ["order_id"], ["offset"]).collect()
    assert {r.order_id: (r.quantity, r.price) for r in rows} == {"a": (None, 2.0), "b": (2, None), "c": (3, 10.0)}


def test_order_flow(spark, scratch_dir):
    base = landed_orders(spark, scratch_dir, [
        b"{", b"[1]", {"eventType": "ORDER_CANCELLED"}, {}, order("a", totalAmount=1), order("b", totalAmount="0"), order("", totalAmount=1), order("c", totalAmount="2.5")])
    counts = order_flow.process_orders(topics.topic_records(spark, base), f"{scratch_dir}/out")
    assert counts == {"parse": (8, 6, 2), "select": (6, 4, 0), "validate": (4, 2, 2)}
    out = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted((r.outcome, r.order_id or "", r.error or "") for r in out) == [
        ("failed", "", "parse"), ("failed", "", "parse"), ("failed", "", "validate"), ("failed", "b", "validate"), ("valid", "a", ""), ("valid", "c", "")]


def test_order_flow_on_landed_tables(spark, sf, odd):
    for base in (sf, odd):
        assert_matches(order_flow.order_flow_counts(spark, base), order_flow.ORDER_FLOW_COUNTS_SQL, base)
