import pytest

from tessera.plans import orders, search
from tests.oracle import assert_matches

CASES = [
    (orders.order_amount_histogram, orders.ORDER_AMOUNT_HISTOGRAM_SQL),
    (orders.order_amount_ranges, orders.ORDER_AMOUNT_RANGES_SQL),
    (search.price_percentile_ranks, search.PRICE_PERCENTILE_RANKS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_explain_contributions_add_up_to_scores(spark, sf):
    from pyspark.sql import functions as F

    e = search.bm25_explain(spark, sf).groupBy("query", "rank").agg(F.sum("contribution").alias("s"))
    top = search.bm25_product_search(spark, sf).where("rank <= 3")
    j = top.join(e, ["query", "rank"])
    assert j.count() == top.count()
    assert j.where(F.abs(F.col("s") - F.col("score")) > 1e-9).count() == 0
