"""Order lifecycle read models: projections, status tracking, refunds, inventory, KPIs and notifications.

The order service, payments, inventory and shipping publish to separate topics;
these jobs consume the landed events and project them per order or product.
Each projection is a set of mergeable per-key aggregates (``min``, ``max_by``),
so it can be rebuilt in full or advanced incrementally from new offsets.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.operators.joins import scalar
from tessera.plans.orders import catalog_products
from tessera.sources import topics as T

# Status of an order after each kind of lifecycle event.
STATUS_OF = {
    "PAYMENT_SUCCESS": "PAYMENT_COMPLETED",
    "PAYMENT_FAILED": "PAYMENT_FAILED",
    "INVENTORY_RESERVED": "INVENTORY_RESERVED",
    "INVENTORY_INSUFFICIENT": "INVENTORY_INSUFFICIENT",
    "SHIPPING_INITIATED": "SHIPPED",
}
LIFECYCLE_TOPICS = [T.ORDERS, T.PAYMENTS, T.INVENTORY, T.SHIPPING]


def order_events(records: DataFrame, dedup: str = "value") -> DataFrame:
    """Parsed events of the four order topics with a non-null orderId and their event time."""
    e = T.topic_events(records, LIFECYCLE_TOPICS, dedup=dedup)
    et = F.when(F.col("event_type") == "ORDER_CREATED", J.get_millis(F.col("v"), "orderTime")).otherwise(
        F.col("event_time"))
    return e.withColumn("event_time", et).withColumn("user_id", J.get_str(F.col("v"), "userId")).withColumn(
        "total_amount", J.get_double(F.col("v"), "totalAmount")).where(F.col("order_id").isNotNull())


def projection_state(events: DataFrame) -> DataFrame:
    """Mergeable per-order projection state over a set of lifecycle events."""
    created = F.col("event_type") == "ORDER_CREATED"

    def first_time(kind: str) -> Column:
        return F.min(F.when(F.col("event_type") == kind, F.col("event_time")))

    return events.groupBy("order_id").agg(
        F.min_by(F.struct("user_id", "total_amount", "event_time"),
                 F.when(created, F.struct("partition", "offset"))).alias("created"),
        F.min(F.when(created, F.struct("partition", "offset"))).alias("created_pos"),
        first_time("PAYMENT_SUCCESS").alias("paid_at"), first_time("ORDER_CANCELLED").alias("cancelled_at"),
        first_time("SHIPPING_INITIATED").alias("shipped_at"), first_time("PAYMENT_REFUNDED").alias("refunded_at"),
        F.max(F.struct("event_time", "topic", "partition", "offset", "event_type")).alias("last"))


def merge_projection_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Advance a projection state with the state of newly arrived events (incremental update)."""
    u = old.unionByName(new)
    return u.groupBy("order_id").agg(
        F.min_by("created", "created_pos").alias("created"), F.min("created_pos").alias("created_pos"),
        *[F.min(c).alias(c) for c in ("paid_at", "cancelled_at", "shipped_at", "refunded_at")],
        F.max("last").alias("last"))


def projection_rows(state: DataFrame) -> DataFrame:
    return state.where(F.col("created_pos").isNotNull()).select(
        "order_id", F.col("created.user_id").alias("user_id"), F.col("created.total_amount").alias("amount"),
        F.col("created.event_time").alias("created_at"), "paid_at", "cancelled_at", "shipped_at", "refunded_at",
        F.col("last.event_type").alias("status"))


def order_projection(spark: SparkSession, base: str) -> DataFrame:
    """One row per order merging its created, paid, cancelled, shipped and refunded times and final status."""
    return projection_rows(projection_state(order_events(T.topic_records(spark, base))))


def order_status_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Order status from its latest payment, inventory or shipping event, with derived follow-up events."""
    rec = T.topic_records(spark, base)
    created = T.created_orders(rec).select("order_id", "order_time")
    ev = T.topic_events(rec, [T.PAYMENTS, T.INVENTORY, T.SHIPPING], dedup=None).where(
        F.col("event_type").isin(*STATUS_OF) & F.col("order_id").isNotNull())
    status_map = F.create_map(*[x for kv in STATUS_OF.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    g = ev.groupBy("order_id").agg(
        F.max(F.struct("event_time", "topic", "partition", "offset", "event_type")).alias("last"),
        F.max(F.col("event_type") == "PAYMENT_FAILED").alias("pay_failed"),
        F.max(F.col("event_type") == "INVENTORY_INSUFFICIENT").alias("no_stock"))
    j = created.join(g, "order_id", "left")
    derived = (F.when(F.coalesce("pay_failed", F.lit(False)), "ORDER_CANCELLED")
                .when(F.coalesce("no_stock", F.lit(False)), "REFUND_REQUESTED"))
    return j.select("order_id",
                    F.coalesce(F.element_at(status_map, F.col("last.event_type")), F.lit("CREATED")).alias("status"),
                    derived.alias("derived_event"),
                    F.coalesce(F.col("last.event_time"), F.col("order_time")).alias("status_time"))


def refund_match(spark: SparkSession, base: str) -> DataFrame:
    """Decide each refund request: refund once for a completed payment, else duplicate or no_payment."""
    rec = T.topic_records(spark, base)
    ev = T.topic_events(rec, T.PAYMENTS).where(F.col("order_id").isNotNull())
    req = ev.where(F.col("event_type") == "REFUND_REQUESTED").withColumn(
        "ord", F.struct("event_time", "partition", "offset"))
    first = req.groupBy("order_id").agg(F.min("ord").alias("first"))
    paid = ev.where(F.col("event_type") == "PAYMENT_SUCCESS").select("order_id").distinct().withColumn(
        "paid", F.lit(True))
    j = req.join(first, "order_id").join(paid, "order_id", "left")
    decision = (F.when(F.col("ord") != F.col("first"), "duplicate")
                 .when(F.coalesce("paid", F.lit(False)), "refund").otherwise("no_payment"))
    return j.select("order_id", F.col("event_time").alias("request_time"), F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"), decision.alias("decision"), "amount")


def inventory_reservation(spark: SparkSession, base: str) -> DataFrame:
    """Stock left per product after reservations, releasing those of cancelled or refunded orders."""
    rec = T.topic_records(spark, base)
    res = T.topic_events(rec, T.INVENTORY).where(
        (F.col("event_type") == "INVENTORY_RESERVED") & F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    undo = T.topic_events(rec, [T.ORDERS, T.PAYMENTS], dedup="record").where(
        ((F.col("topic") == T.ORDERS) & (F.col("event_type") == "ORDER_CANCELLED"))
        | ((F.col("topic") == T.PAYMENTS) & (F.col("event_type") == "PAYMENT_REFUNDED"))).where(
        F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("released", F.lit(True))
    j = res.join(undo, "order_id", "left").withColumn("released", F.coalesce("released", F.lit(False)))
    g = j.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(~F.col("released"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("reserved"),
        F.coalesce(F.sum(F.when(F.col("released"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("released"))
    stock = catalog_products(spark, base).select("product_id", F.col("stock").alias("initial_stock"))
    out = g.join(stock, "product_id", "left").withColumn("initial_stock", F.coalesce("initial_stock", F.lit(0)))
    return out.select("product_id", F.col("initial_stock").cast("int").alias("initial_stock"), "reserved", "released",
                      (F.col("initial_stock") - F.col("reserved")).cast("bigint").alias("remaining"))


def order_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Created, cancelled and shipped order counts, revenue, mean order value and success rate."""
    rec = T.topic_records(spark, base)
    ev = T.topic_events(rec, [T.ORDERS, T.SHIPPING], dedup=None).where(F.col("order_id").isNotNull())
    counts = ev.agg(
        F.countDistinct(F.when((F.col("topic") == T.ORDERS) & (F.col("event_type") == "ORDER_CREATED"),
                               F.col("order_id"))).alias("created"),
        F.countDistinct(F.when((F.col("topic") == T.ORDERS) & (F.col("event_type") == "ORDER_CANCELLED"),
                               F.col("order_id"))).alias("cancelled"),
        F.countDistinct(F.when((F.col("topic") == T.SHIPPING) & (F.col("event_type") == "SHIPPING_INITIATED"),
                               F.col("order_id"))).alias("shipped"))
    revenue = scalar(T.created_orders(rec), F.sum("total_amount"))
    return counts.select(
        "created", "cancelled", "shipped", revenue.alias("revenue"),
        F.when(F.col("created") > 0, revenue / F.col("created")).alias("avg_order_value"),
        F.when(F.col("created") > 0, F.col("shipped") / F.col("created") * 100).alias("success_rate"))


def order_read_model_stats(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per normalised status, plus a row that ``is_total``; orders without a status form their own row."""
    o = T.created_orders(T.topic_records(spark, base)).withColumn("status", F.upper(F.trim("status")))
    g = o.rollup("status").agg((F.grouping("status") == 1).alias("is_total"), F.count(F.lit(1)).alias("orders"),
                               F.sum("total_amount").alias("revenue"))
    return g.select("status", "is_total", "orders", "revenue")


def purge_notifications(n: DataFrame, as_of: datetime.datetime, max_age_days: int = 30) -> DataFrame:
    """Rows kept by the purge: neither expired nor older than ``max_age_days`` (unknown tests keep the row)."""
    t = F.lit(as_of)
    expired = F.coalesce(F.col("expires_at") < t, F.lit(False))
    old = F.coalesce(F.col("created_at") < t - F.make_dt_interval(days=F.lit(max_age_days)), F.lit(False))
    return n.where(~(expired | old))


def expired_notification_purge(spark: SparkSession, base: str,
                               as_of: datetime.datetime = datetime.datetime(2026, 3, 31)) -> DataFrame:
    """Notifications that survive the purge of expired and month-old ones."""
    n = T.notifications(T.topic_records(spark, base))
    return purge_notifications(n, as_of).select("notification_id", "user_id", "created_at", "expires_at")


def notification_inbox(spark: SparkSession, base: str, as_of: datetime.datetime = datetime.datetime(2026, 3, 31),
                       latest: int = 5) -> DataFrame:
    """Per user: unexpired notifications, unread count, counts by priority and the latest urgent ones."""
    n = T.notifications(T.topic_records(spark, base))
    n = n.where(F.col("expires_at").isNull() | (F.col("expires_at") >= F.lit(as_of)))
    pr = F.col("priority")
    g = n.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "unread").alias("unread"),
        F.count_if(pr.isin("high", "urgent")).alias("high"), F.count_if(pr == "medium").alias("medium"),
        F.count_if(pr == "low").alias("low"))
    urgent = n.where(pr == "urgent").select("user_id", "notification_id", "created_at")
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_last(), "notification_id")
    top = (urgent.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= latest)
                 .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rk", "notification_id"))).alias("u")))
    j = g.join(top, "user_id", "left")
    return j.select("user_id", "total", "unread", "high", "medium", "low",
                    F.coalesce(F.col("u.notification_id"), F.array().cast("array<string>")).alias("latest_urgent"))


# Reference SQL (DuckDB) for some of the jobs above; tests compare the jobs with it.
EVENTS_SQL = """
WITH v AS (SELECT topic, value, min(("partition", "offset")) AS pos FROM topic_records
           WHERE topic IN ('orders', 'payment-events', 'inventory-events', 'shipping-events') GROUP BY topic, value),
t AS (SELECT topic, pos[1] AS "partition", pos[2] AS "offset", try(decode(value)) AS txt FROM v),
e AS (
  SELECT topic, "partition", "offset", txt::JSON AS j FROM t WHERE json_valid(txt) AND ltrim(txt) LIKE '{%'
), ev AS (
  SELECT topic, "partition", "offset", json_extract_string(j, '$.eventType') AS event_type,
         json_extract_string(j, '$.orderId') AS order_id, json_extract_string(j, '$.userId') AS user_id,
         TRY_CAST(json_extract_string(j, '$.totalAmount') AS DOUBLE) AS total_amount,
         TRY_CAST(json_extract_string(j, '$.amount') AS DOUBLE) AS amount,
         json_extract_string(j, '$.productId') AS product_id,
         TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) AS quantity,
         make_timestamp(TRY_CAST(json_extract_string(j, CASE WHEN json_extract_string(j, '$.eventType') = 'ORDER_CREATED'
                                                             THEN '$.orderTime' ELSE '$.ts' END) AS BIGINT) * 1000)
           AS event_time
  FROM e
)
"""

ORDER_PROJECTION_SQL = EVENTS_SQL + """
, c AS (SELECT * FROM ev WHERE order_id IS NOT NULL)
SELECT order_id,
       arg_min_null(user_id, ("partition", "offset")) FILTER (WHERE event_type = 'ORDER_CREATED') AS user_id,
       arg_min_null(total_amount, ("partition", "offset")) FILTER (WHERE event_type = 'ORDER_CREATED') AS amount,
       arg_min_null(event_time, ("partition", "offset")) FILTER (WHERE event_type = 'ORDER_CREATED') AS created_at,
       min(event_time) FILTER (WHERE event_type = 'PAYMENT_SUCCESS') AS paid_at,
       min(event_time) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled_at,
       min(event_time) FILTER (WHERE event_type = 'SHIPPING_INITIATED') AS shipped_at,
       min(event_time) FILTER (WHERE event_type = 'PAYMENT_REFUNDED') AS refunded_at,
       arg_max_null(event_type, (event_time, topic, "partition", "offset")) AS status
FROM c GROUP BY order_id HAVING count(*) FILTER (WHERE event_type = 'ORDER_CREATED') > 0
"""

REFUND_MATCH_SQL = EVENTS_SQL + """
, rq AS (SELECT * FROM ev WHERE topic = 'payment-events' AND event_type = 'REFUND_REQUESTED' AND order_id IS NOT NULL),
f AS (SELECT order_id, min((event_time, "partition", "offset")) AS first FROM rq GROUP BY 1),
p AS (SELECT DISTINCT order_id FROM ev WHERE topic = 'payment-events' AND event_type = 'PAYMENT_SUCCESS')
SELECT rq.order_id, rq.event_time AS request_time, rq."partition" AS src_partition, rq."offset" AS src_offset,
       CASE WHEN (rq.event_time, rq."partition", rq."offset") <> f.first THEN 'duplicate'
            WHEN p.order_id IS NOT NULL THEN 'refund' ELSE 'no_payment' END AS decision, rq.amount
FROM rq JOIN f USING (order_id) LEFT JOIN p USING (order_id)
"""

INVENTORY_RESERVATION_SQL = EVENTS_SQL + """
, res AS (SELECT * FROM ev WHERE topic = 'inventory-events' AND event_type = 'INVENTORY_RESERVED'
          AND order_id IS NOT NULL AND product_id IS NOT NULL),
und AS (SELECT DISTINCT order_id FROM ev WHERE (topic = 'orders' AND event_type = 'ORDER_CANCELLED')
        OR (topic = 'payment-events' AND event_type = 'PAYMENT_REFUNDED')),
g AS (SELECT res.product_id,
             coalesce(sum(quantity) FILTER (WHERE und.order_id IS NULL), 0) AS reserved,
             coalesce(sum(quantity) FILTER (WHERE und.order_id IS NOT NULL), 0) AS released
      FROM res LEFT JOIN und USING (order_id) GROUP BY 1),
s AS (SELECT product_id, any_value(stock) AS stock FROM product_catalog GROUP BY 1)
SELECT g.product_id, CAST(coalesce(s.stock, 0) AS INTEGER) AS initial_stock, CAST(reserved AS BIGINT) AS reserved,
       CAST(released AS BIGINT) AS released, CAST(coalesce(s.stock, 0) - reserved AS BIGINT) AS remaining
FROM g LEFT JOIN s USING (product_id)
"""

NOTIFICATIONS_SQL = """
WITH n AS (
  SELECT "partition", "offset", txt::JSON AS j FROM (SELECT *, try(decode(value)) AS txt FROM topic_records
  WHERE topic = 'notifications') WHERE json_valid(txt) AND ltrim(txt) LIKE '{%'
), f AS (
  SELECT json_extract_string(j, '$.notificationId') AS notification_id, json_extract_string(j, '$.userId') AS user_id,
         json_extract_string(j, '$.priority') AS priority, json_extract_string(j, '$.status') AS status,
         TRY_CAST(json_extract_string(j, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
         make_timestamp(TRY_CAST(json_extract_string(j, '$.expiresAt') AS BIGINT) * 1000) AS expires_at,
         "partition", "offset"
  FROM n WHERE json_extract_string(j, '$.notificationId') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.notificationId') ORDER BY "partition", "offset") = 1
)
"""

EXPIRED_NOTIFICATION_PURGE_SQL = NOTIFICATIONS_SQL + """
SELECT notification_id, user_id, created_at, expires_at FROM f
WHERE NOT (coalesce(expires_at < TIMESTAMP '2026-03-31 00:00:00', false)
           OR coalesce(created_at < TIMESTAMPTZ '2026-03-01 00:00:00+00', false))
"""

NOTIFICATION_INBOX_SQL = NOTIFICATIONS_SQL + """
, u AS (SELECT * FROM f WHERE expires_at IS NULL OR expires_at >= TIMESTAMP '2026-03-31 00:00:00')
SELECT user_id, count(*) AS total, count(*) FILTER (WHERE status = 'unread') AS unread,
       count(*) FILTER (WHERE priority IN ('high', 'urgent')) AS high, count(*) FILTER (WHERE priority = 'medium') AS medium,
       count(*) FILTER (WHERE priority = 'low') AS low,
       coalesce(list(notification_id ORDER BY created_at DESC NULLS LAST, notification_id)
                  FILTER (WHERE priority = 'urgent')[1:5], []) AS latest_urgent
FROM u GROUP BY user_id
"""

ORDER_KPIS_SQL = EVENTS_SQL + """
, all_ev AS (
  SELECT topic, json_extract_string(j, '$.eventType') AS event_type, json_extract_string(j, '$.orderId') AS order_id
  FROM (SELECT topic, try(decode(value)) AS txt FROM topic_records WHERE topic IN ('orders', 'shipping-events'))
       , LATERAL (SELECT txt::JSON AS j WHERE json_valid(txt) AND ltrim(txt) LIKE '{%')
), firsts AS (
  SELECT arg_min(TRY_CAST(json_extract_string(j, '$.totalAmount') AS DOUBLE), ("partition", "offset")) AS amount
  FROM (SELECT "partition", "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'orders')
       , LATERAL (SELECT txt::JSON AS j WHERE json_valid(txt) AND ltrim(txt) LIKE '{%')
  WHERE json_extract_string(j, '$.eventType') = 'ORDER_CREATED' AND json_extract_string(j, '$.orderId') IS NOT NULL
  GROUP BY json_extract_string(j, '$.orderId')
), k AS (
  SELECT count(DISTINCT order_id) FILTER (WHERE topic = 'orders' AND event_type = 'ORDER_CREATED') AS created,
         count(DISTINCT order_id) FILTER (WHERE topic = 'orders' AND event_type = 'ORDER_CANCELLED') AS cancelled,
         count(DISTINCT order_id) FILTER (WHERE topic = 'shipping-events' AND event_type = 'SHIPPING_INITIATED') AS shipped
  FROM all_ev
)
SELECT created, cancelled, shipped, (SELECT sum(amount) FROM firsts) AS revenue,
       CASE WHEN created > 0 THEN (SELECT sum(amount) FROM firsts) / created END AS avg_order_value,
       CASE WHEN created > 0 THEN shipped / created * 100 END AS success_rate
FROM k
"""

ORDER_STATUS_TRACKING_SQL = EVENTS_SQL + """
, all_ev AS (
  SELECT topic, "partition", "offset", json_extract_string(j, '$.eventType') AS event_type,
         json_extract_string(j, '$.orderId') AS order_id,
         make_timestamp(TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) * 1000) AS ts
  FROM (SELECT topic, "partition", "offset", try(decode(value)) AS txt FROM topic_records
        WHERE topic IN ('payment-events', 'inventory-events', 'shipping-events'))
       , LATERAL (SELECT txt::JSON AS j WHERE json_valid(txt) AND ltrim(txt) LIKE '{%')
), st AS (
  SELECT order_id, arg_max_null(event_type, (ts, topic, "partition", "offset")) AS last_type,
         max((ts, topic, "partition", "offset"))[1] AS last_ts,
         bool_or(event_type = 'PAYMENT_FAILED') AS pay_failed, bool_or(event_type = 'INVENTORY_INSUFFICIENT') AS no_stock
  FROM all_ev WHERE order_id IS NOT NULL AND event_type IN ('PAYMENT_SUCCESS', 'PAYMENT_FAILED', 'INVENTORY_RESERVED',
                                                           'INVENTORY_INSUFFICIENT', 'SHIPPING_INITIATED')
  GROUP BY 1
), c AS (
  SELECT order_id, arg_min(event_time, ("partition", "offset")) AS order_time FROM
    (SELECT json_extract_string(j, '$.orderId') AS order_id, "partition", "offset",
            make_timestamp(TRY_CAST(json_extract_string(j, '$.orderTime') AS BIGINT) * 1000) AS event_time
     FROM (SELECT "partition", "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'orders')
          , LATERAL (SELECT txt::JSON AS j WHERE json_valid(txt) AND ltrim(txt) LIKE '{%')
     WHERE json_extract_string(j, '$.eventType') = 'ORDER_CREATED')
  WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT c.order_id,
       coalesce(CASE st.last_type WHEN 'PAYMENT_SUCCESS' THEN 'PAYMENT_COMPLETED' WHEN 'PAYMENT_FAILED' THEN 'PAYMENT_FAILED'
                     WHEN 'INVENTORY_RESERVED' THEN 'INVENTORY_RESERVED'
                     WHEN 'INVENTORY_INSUFFICIENT' THEN 'INVENTORY_INSUFFICIENT' WHEN 'SHIPPING_INITIATED' THEN 'SHIPPED' END,
                'CREATED') AS status,
       CASE WHEN coalesce(st.pay_failed, false) THEN 'ORDER_CANCELLED'
            WHEN coalesce(st.no_stock, false) THEN 'REFUND_REQUESTED' END AS derived_event,
       coalesce(st.last_ts, c.order_time) AS status_time
FROM c LEFT JOIN st USING (order_id)
"""

ORDER_READ_MODEL_STATS_SQL = """
WITH c AS (
  SELECT json_extract_string(j, '$.orderId') AS order_id, "partition", "offset",
         upper(trim(json_extract_string(j, '$.status'))) AS status,
         TRY_CAST(json_extract_string(j, '$.totalAmount') AS DOUBLE) AS amount
  FROM (SELECT "partition", "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'orders')
       , LATERAL (SELECT txt::JSON AS j WHERE json_valid(txt) AND ltrim(txt) LIKE '{%')
  WHERE json_extract_string(j, '$.eventType') = 'ORDER_CREATED'
), o AS (SELECT * FROM c WHERE order_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "partition", "offset") = 1)
SELECT status, grouping(status) = 1 AS is_total, count(*) AS orders, sum(amount) AS revenue FROM o GROUP BY ROLLUP (status)
"""
