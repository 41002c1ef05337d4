import pytest

from tessera.plans import orders
from tests.oracle import assert_matches

CASES = [
    (orders.hourly_order_sales, orders.HOURLY_ORDER_SALES_SQL),
    (orders.order_value_class, orders.ORDER_VALUE_CLASS_SQL),
    (orders.top_products_by_revenue, orders.TOP_PRODUCTS_BY_REVENUE_SQL),
    (orders.global_order_kpis, orders.GLOBAL_ORDER_KPIS_SQL),
    (orders.large_orders_vs_average, orders.LARGE_ORDERS_VS_AVERAGE_SQL),
    (orders.cart_abandonment, orders.CART_ABANDONMENT_SQL),
    (orders.order_shipment_join, orders.ORDER_SHIPMENT_JOIN_SQL),
    (orders.daily_revenue_trend, orders.DAILY_REVENUE_TREND_SQL),
    (orders.order_item_lines, orders.ORDER_ITEM_LINES_SQL),
    (orders.category_sales, orders.CATEGORY_SALES_SQL),
    (orders.customer_cohorts, orders.CUSTOMER_COHORTS_SQL),
    (orders.order_enrichment, orders.ORDER_ENRICHMENT_SQL),
    (orders.conditional_order_fanout, orders.CONDITIONAL_ORDER_FANOUT_SQL),
    (orders.order_burst_detect, orders.ORDER_BURST_DETECT_SQL),
    (orders.order_channel_merge, orders.ORDER_CHANNEL_MERGE_SQL),
    (orders.order_payment_join, orders.ORDER_PAYMENT_JOIN_SQL),
    (orders.order_user_asof_join, orders.ORDER_USER_ASOF_JOIN_SQL),
    (orders.order_user_product_join, orders.ORDER_USER_PRODUCT_JOIN_SQL),
    (orders.sales_metrics_report, orders.SALES_METRICS_REPORT_SQL),
    (orders.fraud_score, orders.FRAUD_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)
