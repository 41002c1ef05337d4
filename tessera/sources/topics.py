"""Decoders for the landed message log (``topic_records``).

The table has the Kafka source's column layout (topic, partition, offset, key,
value, headers, timestamp), so the same decoders serve a batch read of landed
parquet and a ``readStream`` of the live topic. Values are UTF-8 JSON with
camelCase fields and epoch-millisecond times; decoding goes through Spark's
variant type so truncated JSON becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import json as J  # re-exported for plans

from tessera.operators.dedup import first_by_key
from tessera.sources.tables import read_table

RECORD_KEY = ("topic", "partition", "offset")

ORDERS = "orders"
PAYMENTS = "payment-events"
INVENTORY = "inventory-events"
SHIPPING = "shipping-events"
CART = "cart-events"
USERS = "users"
NOTIFICATIONS = "notifications"
COMMITS = "__consumer_offsets"

ITEM_TYPE = "array<struct<productId:string,name:string,quantity:int,price:double>>"


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_records")


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in (topic, partition, offset) are the same record."""
    return df.dropDuplicates(list(RECORD_KEY))


def with_json(df: DataFrame) -> DataFrame:
    """Add ``text`` (value decoded as UTF-8), ``v`` (its variant) and ``is_obj``."""
    text = F.col("value").cast("string")
    return (df.withColumn("text", text)
              .withColumn("v", J.parse(F.col("text")))
              .withColumn("is_obj", J.is_object(F.col("text"), F.col("v"))))


def parsed(df: DataFrame, topics: list[str] | str) -> DataFrame:
    """Records of ``topics`` whose value is a JSON object, with ``v`` and ``event_type``."""
    topics = [topics] if isinstance(topics, str) else topics
    out = with_json(df.where(F.col("topic").isin(*topics)))
    return (out.where("is_obj")
               .withColumn("event_type", J.get_str(F.col("v"), "eventType")))


def _items(v: Column) -> Column:
    """Order items as typed structs; each element cast leniently on its own."""
    arr = F.try_variant_get(v, "$.items", "array<variant>")
    return F.transform(arr, lambda e: F.struct(
        F.try_variant_get(e, "$.productId", "string").alias("productId"),
        F.try_variant_get(e, "$.name", "string").alias("name"),
        J.strict_number(e, "quantity", "int").alias("quantity"),
        J.strict_number(e, "price", "double").alias("price"),
    ))


def order_columns(v: Column) -> list[Column]:
    """Typed ORDER_CREATED fields, as sent (no trimming or case change)."""
    return [
        J.get_str(v, "orderId").alias("order_id"),
        J.get_str(v, "userId").alias("user_id"),
        J.get_str(v, "productId").alias("product_id"),
        J.strict_number(v, "quantity", "int").alias("quantity"),
        J.strict_number(v, "price", "double").alias("price"),
        J.get_millis(v, "orderTime").alias("order_time"),
        J.get_str(v, "status").alias("status"),
        J.get_str(v, "customerTier").alias("customer_tier"),
        J.get(v, "$.expressShipping", "boolean").alias("express_shipping"),
        J.get_str(v, "channel").alias("channel"),
        J.strict_number(v, "totalAmount", "double").alias("total_amount"),
        _items(v).alias("items"),
    ]


def created_order_records(records: DataFrame) -> DataFrame:
    """Every parseable ORDER_CREATED record with its source position (copies kept)."""
    p = parsed(records, ORDERS).where(F.col("event_type") == "ORDER_CREATED")
    return p.select("partition", "offset", "timestamp", *order_columns(F.col("v")))


def created_orders(records: DataFrame) -> DataFrame:
    """One row per orderId: the first ORDER_CREATED by (partition, offset), orderId not null."""
    rows = created_order_records(records).where(F.col("order_id").isNotNull())
    return first_by_key(rows, ["order_id"], ["partition", "offset"])


def order_amount(quantity: Column, price: Column) -> Column:
    """quantity * price as a double; null when either is missing."""
    return quantity.cast("double") * price


def lifecycle_columns(v: Column) -> list[Column]:
    """Fields of payment, inventory and shipping events."""
    return [
        J.get_str(v, "orderId").alias("order_id"),
        J.get_millis(v, "ts").alias("event_time"),
        J.strict_number(v, "amount", "double").alias("amount"),
        J.get_str(v, "method").alias("method"),
        J.get_str(v, "paymentId").alias("payment_id"),
        J.get_str(v, "productId").alias("product_id"),
        J.get_int(v, "quantity").alias("quantity"),
        J.get_str(v, "shippingMethod").alias("shipping_method"),
        J.get_double(v, "shippingCost").alias("shipping_cost"),
    ]


def topic_events(records: DataFrame, topics: list[str] | str, dedup: str = "value") -> DataFrame:
    """Parsed events of ``topics`` with lifecycle fields.

    ``dedup='value'`` counts exact message copies (same topic and value bytes)
    once, keeping the first by (partition, offset); ``'record'`` only drops
    redelivered copies of the same (topic, partition, offset); ``None`` keeps all.
    """
    base = records.where(F.col("topic").isin(*([topics] if isinstance(topics, str) else topics)))
    if dedup == "value":
        base = first_by_key(base.select("topic", "value", "partition", "offset", "timestamp", "key"),
                            ["topic", "value"], ["partition", "offset"])
    elif dedup == "record":
        base = distinct_records(base)
    p = parsed(base, topics)
    return p.select("topic", "partition", "offset", "timestamp", "event_type", "v",
                    *lifecycle_columns(F.col("v")))


def latest_user_records(records: DataFrame) -> DataFrame:
    """The users topic as a changelog: latest record per key by (timestamp, partition, offset).

    Returns the key, the record time and the decoded value fields; ``live`` is
    false when the latest value is null (a delete) or does not parse.
    """
    from tessera.operators.dedup import last_by_key

    u = (records.where((F.col("topic") == USERS) & F.col("key").isNotNull())
                .select(F.col("key").cast("string").alias("user_key"), "timestamp", "partition",
                        "offset", "value"))
    latest = last_by_key(u, ["user_key"], ["timestamp", "partition", "offset"])
    return user_value_columns(latest)


def user_value_columns(df: DataFrame) -> DataFrame:
    j = with_json(df)
    v = F.col("v")
    return j.select(
        "user_key", "timestamp", "partition", "offset",
        F.col("is_obj").alias("live"),
        J.get_str(v, "username").alias("username"),
        J.get_str(v, "email").alias("email"),
        J.get_millis(v, "registeredAt").alias("registered_at"),
        J.get_str(v, "loyaltyLevel").alias("loyalty_level"),
    )


def commits(records: DataFrame) -> DataFrame:
    """Consumer-group commits: last commit per (group, topic, partition) by (timestamp, offset)."""
    from tessera.operators.dedup import last_by_key

    c = records.where(F.col("topic") == COMMITS)
    kv = F.try_parse_json(F.col("key").cast("string"))
    vv = F.try_parse_json(F.col("value").cast("string"))
    rows = c.select(
        J.get_str(kv, "group").alias("group_id"),
        J.get_str(kv, "topic").alias("c_topic"),
        J.get_int(kv, "partition").alias("c_partition"),
        J.get_long(vv, "offset").alias("committed_offset"),
        F.col("timestamp").alias("commit_ts"),
        F.col("offset").alias("commit_record_offset"),
    ).where(F.col("group_id").isNotNull() & F.col("c_topic").isNotNull()
            & F.col("c_partition").isNotNull())
    last = last_by_key(rows, ["group_id", "c_topic", "c_partition"], ["commit_ts", "commit_record_offset"])
    return last.select("group_id", F.col("c_topic").alias("topic"),
                       F.col("c_partition").alias("partition"), "committed_offset")


def notifications(records: DataFrame) -> DataFrame:
    """One row per notificationId (first by partition, offset) from parseable values."""
    p = parsed(records, NOTIFICATIONS)
    v = F.col("v")
    rows = p.select(
        "partition", "offset",
        J.get_str(v, "notificationId").alias("notification_id"),
        J.get_str(v, "userId").alias("user_id"),
        J.get_str(v, "priority").alias("priority"),
        J.get_str(v, "status").alias("status"),
        F.try_to_timestamp(J.get_str(v, "createdAt")).alias("created_at"),
        J.get_millis(v, "expiresAt").alias("expires_at"),
    ).where(F.col("notification_id").isNotNull())
    return first_by_key(rows, ["notification_id"], ["partition", "offset"])
