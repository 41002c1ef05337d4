"""Reports with reference SQL, and small made-up cases for faults that data rarely shows."""

import collections
import datetime
import ipaddress

import pytest
from pyspark.sql import functions as F

from tessera.plans import messaging, search


def test_search_pages_follow_their_requests(spark, sf):
    asked = {r["request_id"]: r for r in spark.read.parquet(f"{sf}/search_requests.parquet").collect()}
    pages = collections.defaultdict(list)
    for r in search.product_search_pages(spark, sf).orderBy("request_id", "rank").collect():
        pages[r["request_id"]].append(r)
    assert len(pages) > 100
    for name, hits in pages.items():
        r = asked[name]
        size, page = r["size"] or 20, r["page"] or 1
        assert [h["rank"] for h in hits] == list(range((page - 1) * size + 1, min(page * size, hits[0]["total"]) + 1))
        prices = [h["price"] for h in hits if h["price"] is not None]
        if r["sort_by"] in ("price_asc", "price_desc"):
            assert prices == sorted(prices, reverse=r["sort_by"] == "price_desc")
        assert r["price_min"] is None or min(prices) >= r["price_min"] and len(prices) == len(hits)
        if r["sort_by"] in (None, "relevance"):
            assert [round(h["score"], 6) for h in hits] == sorted((round(h["score"], 6) for h in hits), reverse=True)


def test_order_numbers_are_checked_by_type(spark):
    """Made-up orders: quantity and price as JSON text, with the expected error."""
    cases = [('"2.0"', "1", None), ("2", '"1.5"', None), ("2.5", "1", "bad_quantity"), ("true", "1", "bad_quantity"),
             ("2", '"NaN"', "bad_price"), ("2", "true", "bad_price"), ("-1", "1", "bad_quantity")]
    rows = [(i, f'{{"eventType":"ORDER_CREATED","orderId":"o","userId":"u","quantity":{q},"price":{p}}}')
            for i, (q, p, _) in enumerate(cases)]
    records = spark.createDataFrame(rows, "offset long, v string").select(
        F.lit("orders").alias("topic"), F.lit(0).alias("partition"), "offset", F.col("v").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"))
    checked = messaging.order_validation(records)
    assert [r["error"] for r in checked.orderBy("offset").collect()] == [c[2] for c in cases]
    assert [tuple(r) for r in messaging.typed_orders(checked).orderBy("src_offset").select("quantity", "price").collect()] == [
        (2, 1.0), (2, 1.5)]
