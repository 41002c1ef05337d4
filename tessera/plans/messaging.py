"""Jobs over the landed message log itself: offsets, lag, replay, dedup, audits and ingest.

These treat ``topic_records`` as a partitioned log. Per-partition positions
(batch numbers, "behind" flags) are computed with a two-level scan: a small
per-block summary is combined across blocks, then each block finishes locally,
so no single task has to walk a whole topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.operators.sequence import position_in_partition, prior_max
from tessera.sources import topics as T
from tessera.sources.folders import next_run

# Ordered validation rules of order ingest; the first failing rule names the error.
ORDER_RULES = ("malformed_json", "missing_order_id", "missing_user_id", "bad_quantity", "bad_price")


def batch_manifest(spark: SparkSession, base: str, size: int = 100) -> DataFrame:
    """Cut each topic partition into batches of ``size`` records by offset."""
    r = T.distinct_records(T.topic_records(spark, base)).select("topic", "partition", "offset")
    n = position_in_partition(r, ["topic", "partition"], "offset")
    b = n.withColumn("batch_no", F.floor((F.col("n") - 1) / size))
    return b.groupBy("topic", "partition", "batch_no").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Lag per consumer group and partition, plus one total row per group."""
    rec = T.topic_records(spark, base)
    ends = rec.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    c = T.commits(rec).join(ends, ["topic", "partition"], "left").withColumn(
        "lag", F.col("end_offset") - F.col("committed_offset"))
    g = c.rollup("group_id", F.struct("topic", "partition").alias("tp")).agg(
        F.sum("end_offset").alias("end_offset"), F.sum("committed_offset").alias("committed_offset"),
        F.sum("lag").alias("lag"), F.grouping_id().alias("gid"))
    g = g.where((F.col("gid") < 3) & F.col("group_id").isNotNull())
    return g.select("group_id", F.col("tp.topic").alias("topic"), F.col("tp.partition").alias("partition"),
                    F.col("end_offset").cast("bigint").alias("end_offset"),
                    F.col("committed_offset").cast("bigint").alias("committed_offset"),
                    F.col("lag").cast("bigint").alias("lag"))


def offset_replay(spark: SparkSession, base: str, group: str = "analytics") -> DataFrame:
    """Records a consumer of ``group`` re-reads when it restarts from its last commits."""
    rec = T.topic_records(spark, base)
    starts = T.commits(rec).where(F.col("group_id") == group).select(
        "topic", "partition", F.col("committed_offset").alias("start"))
    r = T.distinct_records(rec).join(starts, ["topic", "partition"])
    return r.where(F.col("offset") >= F.col("start")).select("topic", "partition", "offset", "key", "value",
                                                             "timestamp")


def message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct message once (same topic, key and value), the first by offset, with its copy count."""
    rec = T.topic_records(spark, base).where(F.col("topic") != T.COMMITS)
    g = rec.groupBy("topic", "key", "value").agg(
        F.min_by(F.struct("partition", "offset", "timestamp"), F.struct("partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"))
    return g.select("topic", "first.partition", "first.offset", "key", "value", "first.timestamp", "copies")


def _event_time(v):
    et = J.get_str(v, "eventType")
    return F.when(et == "ORDER_CREATED", J.get_millis(v, "orderTime")).otherwise(J.get_millis(v, "ts"))


def late_record_audit(spark: SparkSession, base: str, max_delay_ms: int = 3_600_000) -> DataFrame:
    """Records arriving over an hour after their event time, or behind a newer timestamp in their partition."""
    topics = [T.ORDERS, T.PAYMENTS, T.INVENTORY, T.SHIPPING, T.CART]
    r = T.with_json(T.distinct_records(T.topic_records(spark, base)).where(F.col("topic").isin(*topics)))
    r = r.select("topic", "partition", "offset", "timestamp",
                 F.when(F.col("is_obj"), _event_time(F.col("v"))).alias("event_time"))
    r = prior_max(r, ["topic", "partition"], "offset", "timestamp", "seen_max")
    delay = F.unix_millis("timestamp") - F.unix_millis("event_time")
    out = r.select("topic", "partition", "offset", "event_time", "timestamp", delay.alias("delay_ms"),
                   F.coalesce(delay > max_delay_ms, F.lit(False)).alias("late"),
                   F.coalesce(F.col("seen_max") > F.col("timestamp"), F.lit(False)).alias("behind"))
    return out.where(F.col("late") | F.col("behind"))


def load_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Records, bytes and offset range per topic partition, with the partition's share of its topic."""
    r = T.distinct_records(T.topic_records(spark, base))
    size = F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))
    g = r.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum(size).cast("bigint").alias("bytes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic")) * 100
    return g.select("topic", "partition", "records", "bytes", share.alias("share"), "min_offset", "max_offset")


def keyed_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Order, payment and shipping records keyed by order, numbered in event order within each order."""
    rec = T.distinct_records(T.topic_records(spark, base))
    p = T.parsed(rec, [T.ORDERS, T.PAYMENTS, T.SHIPPING])
    p = p.select("topic", "partition", "offset", J.get_str(F.col("v"), "orderId").alias("order_id"),
                 _event_time(F.col("v")).alias("event_time")).where(F.col("order_id").isNotNull())
    w = Window.partitionBy("order_id").orderBy(F.col("event_time").asc_nulls_first(), "topic", "partition", "offset")
    return p.select("order_id", F.row_number().over(w).alias("seq"), "topic",
                    F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))


def write_keyed(df: DataFrame, path: str, key: str, order: str, partitions: int) -> None:
    """Write so that all rows of a key share one output file, in ``order`` within it."""
    (df.repartition(partitions, key).sortWithinPartitions(key, order)
       .write.mode("errorifexists").parquet(path))


def keyed_partition_sink(spark: SparkSession, base: str) -> DataFrame:
    """Order events with their per-order sequence, ready for a keyed, ordered write."""
    return keyed_order_events(spark, base)


def retry_attempt(headers):
    """The integer in header ``x-retry-count`` (0 when absent or not an integer)."""
    hit = F.filter(headers, lambda h: h["key"] == "x-retry-count")
    raw = F.try_element_at(hit, F.lit(1))["value"].cast("string")
    return F.coalesce(raw.try_cast("int"), F.lit(0))


def retry_routing(spark: SparkSession, base: str, max_attempts: int = 3) -> DataFrame:
    """Route order records: succeeded when parseable, else retry after 2^n s or dead-letter after 3 attempts."""
    r = T.with_json(T.distinct_records(T.topic_records(spark, base)).where(F.col("topic") == T.ORDERS))
    att = retry_attempt(F.col("headers"))
    r = r.select("partition", "offset", "is_obj", att.alias("attempt"))
    outcome = (F.when(F.col("is_obj"), "succeeded")
                .when(F.col("attempt") >= max_attempts, "dead_letter").otherwise("retry"))
    return r.select("partition", "offset", "attempt", outcome.alias("outcome"),
                    F.when(outcome == "retry", F.pow(F.lit(2), F.col("attempt")).cast("bigint"))
                     .alias("retry_after_s"))


def order_validation(records: DataFrame) -> DataFrame:
    """Orders-topic records with ``error`` set to the first failing ingest rule (null when valid).

    Only ORDER_CREATED records are checked beyond well-formedness; other event
    types pass unless malformed.
    """
    r = T.with_json(records)
    v = F.col("v")
    created = J.get_str(v, "eventType") == "ORDER_CREATED"
    qty_ok = J.strict_number(v, "quantity", "int") >= 0
    price_ok = J.strict_number(v, "price", "double") >= 0
    err = (F.when(~F.col("is_obj"), "malformed_json")
            .when(created & J.get_str(v, "orderId").isNull(), "missing_order_id")
            .when(created & J.get_str(v, "userId").isNull(), "missing_user_id")
            .when(created & ~F.coalesce(qty_ok, F.lit(False)), "bad_quantity")
            .when(created & ~F.coalesce(price_ok, F.lit(False)), "bad_price"))
    return r.withColumn("error", err).withColumn("is_created", F.coalesce(created, F.lit(False)))


def dead_letters(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("error").isNotNull()).select(
        F.lit(T.ORDERS).alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), "error", F.col("text").alias("raw_value"))


def typed_orders(validated: DataFrame) -> DataFrame:
    v = F.col("v")
    ok = validated.where(F.col("error").isNull() & F.col("is_created"))
    return ok.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        J.get_str(v, "orderId").alias("order_id"), J.get_str(v, "userId").alias("user_id"),
        J.get_str(v, "productId").alias("product_id"), J.strict_number(v, "quantity", "int").alias("quantity"),
        J.strict_number(v, "price", "double").alias("price"), J.get_millis(v, "orderTime").alias("order_time"),
        J.get_str(v, "status").alias("status"), J.get_str(v, "customerTier").alias("customer_tier"),
        J.get(v, "$.expressShipping", "boolean").alias("express_shipping"),
        J.get_str(v, "channel").alias("channel"), J.get_double(v, "totalAmount").alias("total_amount"))


def _orders_topic(spark: SparkSession, base: str) -> DataFrame:
    return T.distinct_records(T.topic_records(spark, base).where(F.col("topic") == T.ORDERS))


def order_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Rejected orders-topic records with their first failing rule and original text."""
    return dead_letters(order_validation(_orders_topic(spark, base)))


def order_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated order rows (the batch form of the streaming order ingest)."""
    return typed_orders(order_validation(_orders_topic(spark, base)))


def lifecycle_event_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Payment, inventory and shipping records decoded into one typed order-lifecycle table."""
    rec = T.distinct_records(T.topic_records(spark, base))
    p = T.parsed(rec, [T.PAYMENTS, T.INVENTORY, T.SHIPPING])
    v = F.col("v")
    is_inv = F.col("topic") == T.INVENTORY
    out = p.select(
        "topic", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        J.get_str(v, "orderId").alias("order_id"), "event_type", J.get_millis(v, "ts").alias("event_time"),
        J.strict_number(v, "amount", "double").alias("amount"),
        F.when(is_inv, J.get_str(v, "productId")).alias("product_id"),
        F.when(is_inv, J.get_int(v, "quantity")).alias("quantity"),
        F.when(F.col("topic") == T.SHIPPING, J.get_str(v, "shippingMethod")).alias("shipping_method"))
    return out.where(F.col("order_id").isNotNull() & F.col("event_type").isNotNull())


def write_lifecycle_events(events: DataFrame, path: str) -> None:
    """Write the typed order-lifecycle table by topic and day of the event; ``latest_run`` finds the newest."""
    (events.withColumn("event_date", F.to_date("event_time")).write.partitionBy("topic", "event_date")
     .parquet(next_run(events.sparkSession, path)))


def json_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Top-level JSON fields per topic with the JSON types seen and how many values carry them."""
    r = T.with_json(T.distinct_records(T.topic_records(spark, base)))
    objs = r.where("is_obj").select("topic", F.explode(
        F.try_variant_get(F.col("v"), "$", "map<string,variant>")).alias("field", "fv"))
    fields = objs.select("topic", "field", J.json_type(F.col("fv")).alias("json_type"))
    bad = r.where(F.col("v").isNull()).select("topic", F.lit(None).cast("string").alias("field"),
                                              F.lit("invalid").alias("json_type"))
    return fields.unionByName(bad).groupBy("topic", "field", "json_type").agg(F.count(F.lit(1)).alias("records"))


def strict_schema_check(spark: SparkSession, base: str, max_keyword: int = 256) -> DataFrame:
    """Flag ORDER_CREATED records with undeclared fields, default the tier, and skip over-long statuses."""
    known = ["eventType", "orderId", "userId", "productId", "quantity", "price", "orderTime", "status",
             "customerTier", "expressShipping", "channel", "totalAmount", "items"]
    p = T.parsed(_orders_topic(spark, base), T.ORDERS).where(F.col("event_type") == "ORDER_CREATED")
    keys = F.map_keys(F.try_variant_get(F.col("v"), "$", "map<string,variant>"))
    unknown = F.array_sort(F.array_except(keys, F.array(*[F.lit(k) for k in known])))
    status = J.get_str(F.col("v"), "status")
    return p.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                    unknown.alias("unknown_fields"), (F.size(unknown) > 0).alias("rejected"),
                    F.coalesce(J.get_str(F.col("v"), "customerTier"), F.lit("standard")).alias("customer_tier"),
                    F.when(F.length(status) <= max_keyword, status).alias("status_kept"))


def users_changelog_table(spark: SparkSession, base: str) -> DataFrame:
    """The users topic as a table: latest value per key, deletes and unparseable values removed."""
    u = T.latest_user_records(T.topic_records(spark, base))
    return u.where("live").select(F.col("user_key").alias("user_id"), "username", "email", "registered_at",
                                  "loyalty_level", F.col("timestamp").alias("updated_at"))


def compacted_log(records: DataFrame) -> DataFrame:
    """The message log with its UTC day, rows unchanged (input to ``compact_files``)."""
    return records.select("topic", "partition", "offset", "key", "value", "timestamp",
                          F.to_date("timestamp").alias("day"))


def compact_small_files(spark: SparkSession, base: str) -> DataFrame:
    """The landed log with its day column, as rewritten by the compaction job."""
    return compacted_log(T.topic_records(spark, base))


def compact_files(df: DataFrame, path: str, max_rows: int = 1_000_000) -> None:
    """Write ``df`` as one folder per day with at most ``max_rows`` rows per file, at a new ``path``.

    The files are written to a staging folder next to ``path`` and renamed into
    place only once the write has committed, so readers never see a partial
    set; readers switch from the old layout to ``path`` afterwards. Nothing
    is deleted.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        raise FileExistsError(f"{path} exists; compact into a new folder")
    staging = path.rstrip("/") + ".staging"
    (df.repartition("day").write.mode("errorifexists").option("maxRecordsPerFile", max_rows)
       .partitionBy("day").parquet(staging))
    fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target)


# Reference SQL (DuckDB) for some of the jobs above; tests compare the jobs with it.
DISTINCT_RECORDS_SQL = """
WITH r AS (SELECT * FROM topic_records QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
rj AS (SELECT *, try(decode(value)) AS txt FROM r),
js AS (SELECT *, txt::JSON AS j FROM rj WHERE json_valid(txt) AND ltrim(txt) LIKE '{%')
"""

BATCH_MANIFEST_SQL = DISTINCT_RECORDS_SQL + """
, n AS (SELECT topic, "partition", "offset",
               row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS n FROM r)
SELECT topic, "partition", CAST((n - 1) // 100 AS BIGINT) AS batch_no, count(*) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM n GROUP BY 1, 2, 3
"""

LOAD_DISTRIBUTION_SQL = DISTINCT_RECORDS_SQL + """
, g AS (SELECT topic, "partition", count(*) AS records,
               CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
               min("offset") AS min_offset, max("offset") AS max_offset FROM r GROUP BY 1, 2)
SELECT topic, "partition", records, bytes, records / sum(records) OVER (PARTITION BY topic) * 100 AS share,
       min_offset, max_offset
FROM g
"""

MESSAGE_DEDUP_SQL = """
SELECT topic, arg_min("partition", ("partition", "offset")) AS "partition", arg_min("offset", ("partition", "offset")) AS "offset",
       key, value, arg_min("timestamp", ("partition", "offset")) AS "timestamp", count(*) AS copies
FROM topic_records WHERE topic <> '__consumer_offsets' GROUP BY topic, key, value
"""

RETRY_ROUTING_SQL = DISTINCT_RECORDS_SQL + """
, o AS (SELECT "partition", "offset", value,
               coalesce(TRY_CAST(decode(list_filter(headers, lambda h: h.key = 'x-retry-count')[1].value) AS INTEGER), 0)
                 AS attempt,
               json_valid(try(decode(value))) AND ltrim(try(decode(value))) LIKE '{%' AS ok
        FROM r WHERE topic = 'orders')
SELECT "partition", "offset", attempt,
       CASE WHEN coalesce(ok, false) THEN 'succeeded' WHEN attempt >= 3 THEN 'dead_letter' ELSE 'retry' END AS outcome,
       CASE WHEN NOT coalesce(ok, false) AND attempt < 3 THEN CAST(pow(2, attempt) AS BIGINT) END AS retry_after_s
FROM o
"""

LATE_RECORD_AUDIT_SQL = DISTINCT_RECORDS_SQL + """
, a AS (
  SELECT r.topic, r."partition", r."offset", r."timestamp",
         CASE WHEN json_extract_string(js.j, '$.eventType') = 'ORDER_CREATED'
              THEN make_timestamp(TRY_CAST(json_extract_string(js.j, '$.orderTime') AS BIGINT) * 1000)
              ELSE make_timestamp(TRY_CAST(json_extract_string(js.j, '$.ts') AS BIGINT) * 1000) END AS event_time,
         max(r."timestamp") OVER (PARTITION BY r.topic, r."partition" ORDER BY r."offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM r LEFT JOIN js ON js.topic = r.topic AND js."partition" = r."partition" AND js."offset" = r."offset"
  WHERE r.topic IN ('orders', 'payment-events', 'inventory-events', 'shipping-events', 'cart-events')
)
SELECT topic, "partition", "offset", event_time, "timestamp",
       (epoch_us("timestamp") - epoch_us(event_time)) // 1000 AS delay_ms,
       coalesce((epoch_us("timestamp") - epoch_us(event_time)) // 1000 > 3600000, false) AS late,
       coalesce(seen > "timestamp", false) AS behind
FROM a
WHERE coalesce((epoch_us("timestamp") - epoch_us(event_time)) // 1000 > 3600000, false) OR coalesce(seen > "timestamp", false)
"""

USERS_CHANGELOG_TABLE_SQL = """
WITH u AS (SELECT decode(key) AS user_id, "timestamp", "partition", "offset", try(decode(value)) AS txt
           FROM topic_records WHERE topic = 'users' AND key IS NOT NULL),
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, "partition" DESC,
                                                  "offset" DESC) = 1)
SELECT user_id, json_extract_string(txt, '$.username') AS username, json_extract_string(txt, '$.email') AS email,
       make_timestamp(TRY_CAST(json_extract_string(txt, '$.registeredAt') AS BIGINT) * 1000) AS registered_at,
       json_extract_string(txt, '$.loyaltyLevel') AS loyalty_level, "timestamp" AS updated_at
FROM l WHERE txt IS NOT NULL AND json_valid(txt) AND ltrim(txt) LIKE '{%'
"""

ORDER_DEAD_LETTERS_SQL = DISTINCT_RECORDS_SQL + """
, o AS (SELECT r."partition", r."offset", r.value, js.j FROM r LEFT JOIN js USING (topic, "partition", "offset")
        WHERE r.topic = 'orders'),
e AS (
  SELECT "partition", "offset", value,
         CASE WHEN j IS NULL THEN 'malformed_json'
              WHEN json_extract_string(j, '$.eventType') = 'ORDER_CREATED' THEN
                CASE WHEN json_extract_string(j, '$.orderId') IS NULL THEN 'missing_order_id'
                     WHEN json_extract_string(j, '$.userId') IS NULL THEN 'missing_user_id'
                     WHEN NOT coalesce(TRY_CAST(json_extract_string(j, '$.quantity') AS DOUBLE) >= 0, false)
                       THEN 'bad_quantity'
                     WHEN NOT coalesce(TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) >= 0, false)
                       THEN 'bad_price' END END AS error
  FROM o)
SELECT 'orders' AS src_topic, "partition" AS src_partition, "offset" AS src_offset, error,
       try(decode(value)) AS raw_value
FROM e WHERE error IS NOT NULL
"""

LIFECYCLE_EVENT_INGEST_SQL = DISTINCT_RECORDS_SQL + """
SELECT topic, "partition" AS src_partition, "offset" AS src_offset, json_extract_string(j, '$.orderId') AS order_id,
       json_extract_string(j, '$.eventType') AS event_type,
       make_timestamp(TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) * 1000) AS event_time,
       TRY_CAST(json_extract_string(j, '$.amount') AS DOUBLE) AS amount,
       CASE WHEN topic = 'inventory-events' THEN json_extract_string(j, '$.productId') END AS product_id,
       CASE WHEN topic = 'inventory-events' THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
       CASE WHEN topic = 'shipping-events' THEN json_extract_string(j, '$.shippingMethod') END AS shipping_method
FROM js WHERE topic IN ('payment-events', 'inventory-events', 'shipping-events')
  AND json_extract_string(j, '$.orderId') IS NOT NULL AND json_extract_string(j, '$.eventType') IS NOT NULL
"""

COMMITS_SQL = """
, cm AS (
  SELECT json_extract_string(decode(key), '$.group') AS group_id, json_extract_string(decode(key), '$.topic') AS c_topic,
         TRY_CAST(json_extract_string(decode(key), '$.partition') AS INTEGER) AS c_partition,
         TRY_CAST(json_extract_string(decode(value), '$.offset') AS BIGINT) AS committed_offset, "timestamp", "offset"
  FROM topic_records WHERE topic = '__consumer_offsets' AND json_valid(decode(key))
), lc AS (
  SELECT group_id, c_topic AS topic, c_partition AS "partition",
         arg_max_null(committed_offset, ("timestamp", "offset")) AS committed_offset
  FROM cm WHERE group_id IS NOT NULL AND c_topic IS NOT NULL AND c_partition IS NOT NULL GROUP BY 1, 2, 3
)
"""

CONSUMER_LAG_SQL = "WITH x AS (SELECT 1)" + COMMITS_SQL + """
, ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY 1, 2),
d AS (SELECT lc.group_id, lc.topic, lc."partition", ends.end_offset, lc.committed_offset,
             ends.end_offset - lc.committed_offset AS lag FROM lc LEFT JOIN ends USING (topic, "partition"))
SELECT group_id, topic, "partition", end_offset, committed_offset, lag FROM d
UNION ALL
SELECT group_id, NULL, NULL, CAST(sum(end_offset) AS BIGINT), CAST(sum(committed_offset) AS BIGINT), CAST(sum(lag) AS BIGINT)
FROM d GROUP BY group_id
"""

OFFSET_REPLAY_SQL = DISTINCT_RECORDS_SQL + COMMITS_SQL + """
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM r JOIN lc ON lc.topic = r.topic AND lc."partition" = r."partition"
WHERE lc.group_id = 'analytics' AND r."offset" >= lc.committed_offset
"""

STRICT_SCHEMA_CHECK_SQL = DISTINCT_RECORDS_SQL + """
, o AS (SELECT "partition", "offset", j,
               list_sort(list_filter(json_keys(j), lambda k: NOT list_contains(['eventType', 'orderId', 'userId',
                 'productId', 'quantity', 'price', 'orderTime', 'status', 'customerTier', 'expressShipping', 'channel',
                 'totalAmount', 'items'], k))) AS unknown_fields
        FROM js WHERE topic = 'orders' AND json_extract_string(j, '$.eventType') = 'ORDER_CREATED')
SELECT "partition" AS src_partition, "offset" AS src_offset, unknown_fields, len(unknown_fields) > 0 AS rejected,
       coalesce(json_extract_string(j, '$.customerTier'), 'standard') AS customer_tier,
       CASE WHEN length(json_extract_string(j, '$.status')) <= 256 THEN json_extract_string(j, '$.status') END AS status_kept
FROM o
"""

ORDER_STREAM_INGEST_SQL = DISTINCT_RECORDS_SQL + """
SELECT "partition" AS src_partition, "offset" AS src_offset, json_extract_string(j, '$.orderId') AS order_id,
       json_extract_string(j, '$.userId') AS user_id, json_extract_string(j, '$.productId') AS product_id,
       CAST(TRY_CAST(json_extract_string(j, '$.quantity') AS DOUBLE) AS INTEGER) AS quantity,
       TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS price,
       make_timestamp(TRY_CAST(json_extract_string(j, '$.orderTime') AS BIGINT) * 1000) AS order_time,
       json_extract_string(j, '$.status') AS status, json_extract_string(j, '$.customerTier') AS customer_tier,
       TRY_CAST(json_extract_string(j, '$.expressShipping') AS BOOLEAN) AS express_shipping,
       json_extract_string(j, '$.channel') AS channel, TRY_CAST(json_extract_string(j, '$.totalAmount') AS DOUBLE) AS total_amount
FROM js WHERE topic = 'orders' AND json_extract_string(j, '$.eventType') = 'ORDER_CREATED'
  AND json_extract_string(j, '$.orderId') IS NOT NULL AND json_extract_string(j, '$.userId') IS NOT NULL
  AND TRY_CAST(json_extract_string(j, '$.quantity') AS DOUBLE) >= 0 AND TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) >= 0
"""

KEYED_PARTITION_SINK_SQL = DISTINCT_RECORDS_SQL + """
, k AS (SELECT topic, "partition", "offset", json_extract_string(j, '$.orderId') AS order_id,
               make_timestamp(TRY_CAST(json_extract_string(j, CASE WHEN json_extract_string(j, '$.eventType') = 'ORDER_CREATED'
                                                                   THEN '$.orderTime' ELSE '$.ts' END) AS BIGINT) * 1000) AS et
        FROM js WHERE topic IN ('orders', 'payment-events', 'shipping-events'))
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY et NULLS FIRST, topic, "partition", "offset")
                      AS INTEGER) AS seq,
       topic, "partition" AS src_partition, "offset" AS src_offset
FROM k WHERE order_id IS NOT NULL
"""

JSON_SCHEMA_PROFILE_SQL = DISTINCT_RECORDS_SQL + """
, f AS (SELECT topic, unnest(json_keys(j)) AS field, j FROM js),
t AS (SELECT topic, field, CASE json_type(j -> ('$."' || field || '"'))
                             WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'long' WHEN 'UBIGINT' THEN 'long'
                             WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS json_type FROM f)
SELECT topic, field, json_type, count(*) AS records FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT topic, NULL, 'invalid', count(*) FROM rj WHERE txt IS NULL OR NOT json_valid(txt) GROUP BY topic
"""


ORDER_EVENTS = "order-events"


def order_messages(orders: DataFrame) -> DataFrame:
    """One message per order: its id as key, a JSON object as value. Fields that are null are left out."""
    price = F.when(~F.isnan("price") & (F.abs("price") < float("inf")), F.col("price"))
    value = F.to_json(F.struct(
        F.col("order_id").alias("orderId"), F.col("user_id").alias("userId"), F.col("product_id").alias("productId"),
        "quantity", price.alias("price"), F.col("status").alias("orderStatus"),
        F.date_format(F.to_utc_timestamp("order_time", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("createdAt")))
    return orders.select(F.lit(ORDER_EVENTS).alias("topic"), F.col("order_id").alias("key"), value.alias("value"),
                         F.create_map(F.lit("source"), F.lit(T.ORDERS)).alias("headers"), F.col("order_time").alias("timestamp"))


def order_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Every order as a keyed JSON message for other consumers."""
    return order_messages(T.created_orders(T.topic_records(spark, base)))


def as_records(messages: DataFrame) -> DataFrame:
    """Messages in the column types of a Kafka topic."""
    headers = F.transform(F.map_entries("headers"), lambda h: F.struct(h.key.alias("key"), h.value.cast("binary").alias("value")))
    return messages.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                           headers.alias("headers"), "timestamp")


def publish_new(messages: DataFrame, published: DataFrame | None, path: str) -> None:
    """Append the messages whose key is not in ``published`` yet to the landed topic at ``path``."""
    records = as_records(messages)
    if published is not None:
        records = records.join(published.select("topic", "key").distinct(), ["topic", "key"], "left_anti").select(records.columns)
    records.write.mode("append").parquet(path)
