"""Order analytics over the message log: sales windows, enrichment, joins and KPIs.

Every job starts from ``created_orders``: parseable ORDER_CREATED values with an
orderId, one per orderId (the first by partition and offset), so producer
retries and redeliveries never double count an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import phonetic_code
from tessera.operators.buckets import histogram, range_buckets
from tessera.operators.joins import asof_join, interval_join, scalar
from tessera.operators.windows import day_spine
from tessera.sources import topics as T
from tessera.sources.folders import next_run
from tessera.sources.tables import read_table

# Order value classes: HIGH above 1000, MEDIUM above 100, else LOW; tax rate 10 %.
HIGH_VALUE = 1000.0
MEDIUM_VALUE = 100.0
TAX_RATE = 0.10


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return T.created_orders(T.topic_records(spark, base))


def _amount(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", T.order_amount(F.col("quantity"), F.col("price")))


def hourly_sales(orders: DataFrame) -> DataFrame:
    """Order count, total and mean amount per UTC clock hour of event time (batch or stream)."""
    o = _amount(orders).where(F.col("order_time").isNotNull())
    agg = o.groupBy(F.window("order_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "order_count", "total_amount", "avg_amount")


def hourly_order_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders per hour of event time with window bounds, count, total and average amount."""
    return hourly_sales(_orders(spark, base))


def value_class(amount):
    return (F.when(amount > HIGH_VALUE, "HIGH").when(amount > MEDIUM_VALUE, "MEDIUM").otherwise("LOW"))


def order_value_class(spark: SparkSession, base: str) -> DataFrame:
    """Re-key orders by user and classify their value, adding 10 % tax and the taxed total."""
    o = _amount(_orders(spark, base))
    tax = F.col("amount") * TAX_RATE
    return o.select("user_id", "order_id", "amount", value_class(F.col("amount")).alias("value_class"),
                    tax.alias("tax"), (F.col("amount") + tax).alias("total"))


def order_item_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per order item keyed orderId-productId with its subtotal.

    An empty items array yields nothing; a missing one passes the order through
    with null item fields.
    """
    o = _orders(spark, base).where(F.col("items").isNull() | (F.size("items") > 0))
    x = o.select("order_id", F.posexplode_outer("items").alias("position", "it"))
    return x.select(
        "order_id", "position",
        F.concat(F.col("order_id"), F.lit("-"), F.col("it.productId")).alias("line_key"),
        F.col("it.productId").alias("product_id"),
        F.col("it.quantity").alias("quantity"),
        F.col("it.price").alias("price"),
        (F.col("it.quantity").cast("double") * F.col("it.price")).alias("subtotal"),
    )


def enrich_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and enrich orders; returns (valid, invalid).

    Valid orders have a user and a positive totalAmount. Discount is 10 % above
    1000 and 5 % above 500; delivery is 2 days after the order day for express
    shipping, else 5.
    """
    amount = F.col("total_amount")
    ok = F.col("user_id").isNotNull() & (amount > 0)
    o = orders.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    discount = F.when(amount > 1000, amount * 0.10).when(amount > 500, amount * 0.05).otherwise(F.lit(0.0))
    days = F.when(F.col("express_shipping"), 2).otherwise(5)
    valid = o.where("_ok").select(
        "order_id", "user_id", amount.alias("amount"), discount.alias("discount"),
        (amount - discount).alias("final_amount"),
        F.date_add(F.to_date("order_time"), days).alias("delivery_date"))
    invalid = o.where(~F.col("_ok")).drop("_ok").withColumn(
        "error", F.when(F.col("user_id").isNull(), "missing_user_id").otherwise("non_positive_amount"))
    return valid, invalid


def order_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Valid orders with discount, final amount and expected delivery date."""
    return enrich_orders(_orders(spark, base))[0]


def refused_orders(records: DataFrame) -> DataFrame:
    """Orders that can't be enriched, with the reason in ``error``; those without an id count once per record."""
    nameless = T.created_order_records(records).where(F.col("order_id").isNull()).dropDuplicates(["partition", "offset"])
    return enrich_orders(T.created_orders(records))[1].unionByName(
        nameless.withColumn("error", F.lit("missing_order_id")), allowMissingColumns=True)


def write_enriched(records: DataFrame, valid_path: str, refused_path: str) -> None:
    """Write the enriched orders and, apart from them, the refused ones; ``latest_run`` finds the newest of each."""
    spark = records.sparkSession
    refused_orders(records).write.parquet(next_run(spark, refused_path))
    enrich_orders(T.created_orders(records))[0].write.parquet(next_run(spark, valid_path))


def order_fanout(orders: DataFrame) -> DataFrame:
    """Route each order to its outputs: failed, or valid plus high_value and vip copies."""
    total = F.aggregate("items", F.lit(0.0),
                        lambda acc, it: acc + F.coalesce(it.quantity.cast("double") * it.price, F.lit(0.0)))
    o = orders.withColumn("total", F.coalesce(total, F.lit(0.0)))
    failed = F.col("items").isNull() | (F.size("items") == 0) | (F.col("total") < 10)
    outputs = F.when(failed, F.array(F.lit("failed"))).otherwise(F.array_compact(F.array(
        F.lit("valid"),
        F.when(F.col("total") > HIGH_VALUE, F.lit("high_value")),
        F.when(F.col("customer_tier") == "vip", F.lit("vip")),
    )))
    return o.select("order_id", F.explode(outputs).alias("output"), "total")


def conditional_order_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Each order's output routes: failed (no items or total under 10), else valid, high-value and VIP."""
    return order_fanout(_orders(spark, base))


def current_users(records: DataFrame) -> DataFrame:
    """Live users: the latest users record per key, dropped when it is a delete or unparseable."""
    u = T.latest_user_records(records)
    return u.where("live").select(F.col("user_key").alias("user_id"), "username", "email",
                                  "registered_at", "loyalty_level", F.col("timestamp").alias("updated_at"))


def catalog_products(spark: SparkSession, base: str) -> DataFrame:
    """product_catalog with repeated rows removed (rows equal in product_id are copies)."""
    return read_table(spark, base, "product_catalog").dropDuplicates(["product_id"])


def order_user_product_join(spark: SparkSession, base: str) -> DataFrame:
    """Left-join each order to the current user and to the catalog product; no order is dropped."""
    rec = T.topic_records(spark, base)
    o = T.created_orders(rec).select("order_id", "user_id", "product_id")
    u = current_users(rec).select("user_id", "username", "loyalty_level")
    p = catalog_products(spark, base).select("product_id", F.col("name").alias("product_name"), "category")
    return (o.join(u, "user_id", "left").join(p, "product_id", "left")
             .select("order_id", "user_id", "product_id", "username", "loyalty_level", "product_name",
                     "category"))


def order_user_asof_join(spark: SparkSession, base: str) -> DataFrame:
    """Each order joined to the user version current at its event time (history replay)."""
    rec = T.topic_records(spark, base)
    o = T.created_orders(rec).select("order_id", "user_id", "order_time")
    versions = T.user_value_columns(
        rec.where((F.col("topic") == T.USERS) & F.col("key").isNotNull())
           .select(F.col("key").cast("string").alias("user_key"), "timestamp", "partition", "offset", "value")
    ).withColumnRenamed("user_key", "user_id")
    j = asof_join(o, versions, ["user_id"], "order_time", "timestamp",
                  ["live", "username", "loyalty_level"], right_order=["partition", "offset"])
    return j.select(
        "order_id", "user_id", "order_time",
        F.when(F.col("match.live"), F.col("match.username")).alias("username"),
        F.when(F.col("match.live"), F.col("match.loyalty_level")).alias("loyalty_level"),
        F.col("match._t").alias("user_version_time"))


def order_shipment_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders paired with shipping events of the same order within 5 minutes either way."""
    rec = T.topic_records(spark, base)
    o = T.created_orders(rec).select("order_id", "order_time")
    s = (T.topic_events(rec, T.SHIPPING).where(F.col("event_type") == "SHIPPING_INITIATED")
          .where(F.col("order_id").isNotNull())
          .select("order_id", F.col("event_time").alias("ship_time"), "shipping_method", "shipping_cost"))
    j = interval_join(o, s, ["order_id"], "order_time", "ship_time", -300, 300)
    return j.select("order_id", "order_time", "ship_time", "shipping_method", "shipping_cost")


def order_payment_join(spark: SparkSession, base: str) -> DataFrame:
    """Orders paired with payment outcomes of the same order within 10 minutes either way."""
    rec = T.topic_records(spark, base)
    o = T.created_orders(rec).select("order_id", "order_time")
    p = (T.topic_events(rec, T.PAYMENTS)
          .where(F.col("event_type").isin("PAYMENT_SUCCESS", "PAYMENT_FAILED") & F.col("order_id").isNotNull())
          .select("order_id", F.col("event_time").alias("pay_time"),
                  F.col("event_type").alias("payment_status"), "amount"))
    j = interval_join(o, p, ["order_id"], "order_time", "pay_time", -600, 600)
    return j.select("order_id", "order_time", "pay_time", "payment_status", "amount")


def cart_abandonment(spark: SparkSession, base: str, within_s: int = 3600) -> DataFrame:
    """Cart additions with no order of the same user covering the product within the next hour.

    The check is a forward as-of join: each add looks up the earliest covering
    order at or after it, which needs one sort per (user, product) and no pairs.
    """
    rec = T.topic_records(spark, base)
    carts = T.parsed(
        T.first_by_key(rec.where(F.col("topic") == T.CART).select("topic", "value", "partition", "offset",
                                                                   "timestamp", "key"),
                       ["topic", "value"], ["partition", "offset"]), T.CART)
    v = F.col("v")
    adds = carts.select(
        T.J.get_str(v, "userId").alias("user_id"), T.J.get_str(v, "productId").alias("product_id"),
        T.J.get_millis(v, "ts").alias("add_time"), T.J.get_str(v, "action").alias("action"),
    ).where((F.col("action") == "add") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
            ).drop("action").distinct()
    o = T.created_orders(rec)
    covered = o.select("user_id", "order_time", F.explode(F.array_distinct(F.array_compact(
        F.concat(F.array("product_id"), F.coalesce(F.col("items.productId"), F.array()))))).alias("product_id"))
    covered = covered.where(F.col("user_id").isNotNull() & F.col("order_time").isNotNull())
    j = asof_join(adds, covered, ["user_id", "product_id"], "add_time", "order_time", [], direction="forward",
                  out="next_order")
    deadline = F.col("add_time") + F.make_dt_interval(secs=F.lit(within_s))
    abandoned = F.col("next_order").isNull() | (F.col("next_order._t") > deadline)
    return j.where(abandoned).select("user_id", "product_id", "add_time")


def large_orders_vs_average(spark: SparkSession, base: str, factor: float = 3.0) -> DataFrame:
    """Orders whose amount exceeds ``factor`` times the mean amount of all orders."""
    o = _amount(_orders(spark, base))
    avg = scalar(o, F.avg("amount"))
    return (o.where(F.col("amount") > F.lit(factor) * avg)
             .select("order_id", "user_id", "amount", avg.alias("avg_amount"),
                     (F.col("amount") / avg).alias("ratio")))


def _item_rows(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_time", F.explode("items").alias("it")).select(
        "order_id", "order_time", F.col("it.productId").alias("product_id"),
        F.col("it.quantity").alias("quantity"), F.col("it.price").alias("price"),
        (F.col("it.quantity").cast("double") * F.col("it.price")).alias("revenue"))


def top_products_by_revenue(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest item revenue, ties by product id."""
    items = _item_rows(_orders(spark, base)).where(F.col("product_id").isNotNull())
    per = items.groupBy("product_id").agg(F.sum("revenue").alias("revenue"),
                                         F.countDistinct("order_id").alias("order_count"))
    top = per.orderBy(F.col("revenue").desc_nulls_last(), "product_id").limit(k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), "product_id")
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "revenue", "order_count")


def category_sales(spark: SparkSession, base: str) -> DataFrame:
    """Item revenue, units and orders per catalog category (null for unknown products)."""
    items = _item_rows(_orders(spark, base))
    cat = catalog_products(spark, base).select("product_id", F.lower(F.trim("category")).alias("category"))
    j = items.join(cat, "product_id", "left")
    return j.groupBy("category").agg(F.sum("revenue").alias("revenue"),
                                     F.sum("quantity").cast("bigint").alias("units"),
                                     F.countDistinct("order_id").alias("orders"))


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Per user: first-purchase month, order count and lifetime value."""
    o = _orders(spark, base).where(F.col("user_id").isNotNull())
    return o.groupBy("user_id").agg(
        F.date_format(F.min("order_time"), "yyyy-MM").alias("cohort_month"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("lifetime_value"))


def global_order_kpis(spark: SparkSession, base: str) -> DataFrame:
    """One row: orders, distinct customers, high-value and express orders, revenue."""
    o = _orders(spark, base)
    return o.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.countDistinct("user_id").alias("distinct_customers"),
        F.count_if(F.col("total_amount") > HIGH_VALUE).alias("high_value_orders"),
        F.count_if(F.coalesce(F.col("express_shipping"), F.lit(False))).alias("express_orders"),
        F.sum("total_amount").alias("total_revenue"))


def daily_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue gap-filled over the data's days, with running total, change and 3-day moving mean.

    The window functions run over the per-day buckets only, whose count is the
    number of days, never over orders.
    """
    o = _orders(spark, base).withColumn("day", F.to_date("order_time")).where(F.col("day").isNotNull())
    daily = o.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    spine = day_spine(daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")), "lo", "hi")
    d = spine.join(daily, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    w = Window.orderBy("day")
    return d.select(
        "day", "orders", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
        (F.col("revenue") - F.lag("revenue").over(w)).alias("derivative"),
        F.avg("revenue").over(w.rowsBetween(-3, -1)).alias("moving_avg"))


def fraud_score(spark: SparkSession, base: str) -> DataFrame:
    """Score successful payments in each 1-hour window (hopping 10 minutes) of their user.

    Within a (user, window) the payments are compared with the ones up to and
    including themselves: amount above mean + 2 population sigma, more than 10
    payments, or a UTC hour from 2 to 5. Each flag adds 30 to the risk.
    """
    rec = T.topic_records(spark, base)
    pay = (T.topic_events(rec, T.PAYMENTS).where(F.col("event_type") == "PAYMENT_SUCCESS")
            .where(F.col("amount").isNotNull() & F.col("event_time").isNotNull() & F.col("order_id").isNotNull())
            .select("order_id", F.col("event_time").alias("pay_time"), "amount", "partition", "offset"))
    users = T.created_orders(rec).select("order_id", "user_id").where(F.col("user_id").isNotNull())
    p = pay.join(users, "order_id")
    p = p.withColumn("w", F.window("pay_time", "1 hour", "10 minutes"))
    w = (Window.partitionBy("user_id", "w").orderBy("pay_time", "partition", "offset")
         .rowsBetween(Window.unboundedPreceding, 0))
    s = p.select("*", F.avg("amount").over(w).alias("mean"), F.stddev_pop("amount").over(w).alias("sd"),
                 F.count(F.lit(1)).over(w).alias("n"))
    reasons = F.array_compact(F.array(
        F.when(F.col("amount") > F.col("mean") + 2 * F.col("sd"), F.lit("UNUSUAL_AMOUNT")),
        F.when(F.col("n") > 10, F.lit("HIGH_FREQUENCY")),
        F.when(F.hour("pay_time").between(2, 5), F.lit("UNUSUAL_TIME"))))
    return (s.withColumn("reasons", reasons).where(F.size("reasons") > 0)
             .select("order_id", "user_id", F.col("w.start").alias("window_start"), "pay_time", "amount",
                     (F.size("reasons") * 30).alias("risk"), "reasons"))


def order_burst_detect(spark: SparkSession, base: str, min_orders: int = 3) -> DataFrame:
    """Users with at least three orders in one 5-minute tumbling window, with the order ids."""
    o = _orders(spark, base).where(F.col("user_id").isNotNull() & F.col("order_time").isNotNull())
    g = o.groupBy("user_id", F.window("order_time", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("order_count"), F.array_sort(F.collect_list("order_id")).alias("order_ids"))
    return g.where(F.col("order_count") >= min_orders).select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "order_count", "order_ids")


def sales_dashboard(spark: SparkSession, base: str, sizes_min: tuple[int, ...] = (1, 5, 15),
                    top_n: int = 5) -> DataFrame:
    """Revenue, orders, mean order, revenue per category and top products per 1, 5 and 15 minutes.

    Orders and items are added up per minute first; the larger windows add up minutes. An order without items counts
    with no revenue.
    """
    orders = _orders(spark, base).where(F.col("order_time").isNotNull())
    minute = F.date_trunc("minute", "order_time").alias("minute")
    cat = catalog_products(spark, base).select("product_id", F.lower(F.trim("category")).alias("category"))
    items = _item_rows(orders).join(cat, "product_id", "left").groupBy(
        minute, "product_id", F.coalesce("category", F.lit("unknown")).alias("category")).agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    per_order = F.aggregate("items", F.lit(0.0), lambda a, i: a + F.coalesce(i.quantity * i.price, F.lit(0.0)))
    head = orders.groupBy(minute).agg(F.sum(F.coalesce(per_order, F.lit(0.0))).alias("revenue"), F.count("*").alias("orders"))

    def windows(df: DataFrame) -> DataFrame:
        sized = df.withColumn("window_minutes", F.explode(F.array(*map(F.lit, sizes_min))))
        width = F.col("window_minutes") * 60
        return sized.withColumn("window_start", F.timestamp_seconds(F.floor(F.unix_timestamp("minute") / width) * width))

    items, keys = windows(items), ["window_minutes", "window_start"]
    head = windows(head).groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    cats = (items.groupBy(*keys, "category").agg(F.sum("revenue").alias("r"))
                 .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("category", "r")))
                                      .alias("category_revenue")))
    prod = items.where(F.col("product_id").isNotNull()).groupBy(*keys, "product_id").agg(
        F.sum("quantity").alias("q"))
    wr = Window.partitionBy(*keys).orderBy(F.col("q").desc_nulls_last(), "product_id")
    top = (prod.withColumn("rk", F.row_number().over(wr)).where(F.col("rk") <= top_n)
               .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("rk", "product_id"))).alias("t"))
               .select(*keys, F.col("t.product_id").alias("top_products")))
    out = head.join(cats, keys, "left").join(top, keys, "left")
    return out.select(F.col("window_minutes").cast("int").alias("window_minutes"), "window_start", "revenue",
                      "orders", F.try_divide("revenue", "orders").alias("avg_order"),
                      F.coalesce("category_revenue", F.create_map().cast("map<string,double>")).alias("category_revenue"),
                      F.coalesce("top_products", F.array().cast("array<string>")).alias("top_products"))


def order_amount_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles 50, 90, 95 and 99 of order totals per channel (rank error 1/accuracy)."""
    o = _orders(spark, base).where(F.col("total_amount").isNotNull())
    g = o.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.95, 0.99], accuracy).alias("p"))
    return g.select("channel", "n", *[F.col("p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p95", "p99"])])


def sales_metrics_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue, orders, mean order, payment-method mix and growth on the previous day."""
    rec = T.topic_records(spark, base)
    o = T.created_orders(rec).withColumn("day", F.to_date("order_time")).where(F.col("day").isNotNull())
    pay = (T.topic_events(rec, T.PAYMENTS).where(F.col("event_type") == "PAYMENT_SUCCESS")
            .where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(*[F.max(F.col("method") == m).alias(m) for m in ("card", "bank", "wallet")]))
    j = o.select("order_id", "day", "total_amount").join(pay, "order_id", "left")
    d = j.groupBy("day").agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.coalesce(F.col(m), F.lit(False))).alias(m) for m in ("card", "bank", "wallet")])
    w = Window.orderBy("day")
    prev_rev = F.lag("revenue").over(w)
    prev_day = F.lag("day").over(w)
    growth = F.when((prev_day == F.date_sub("day", 1)) & (prev_rev != 0),
                    (F.col("revenue") - prev_rev) / prev_rev * 100)
    return d.select("day", "revenue", "orders", F.try_divide("revenue", "orders").alias("avg_order"),
                    "card", "bank", "wallet", growth.alias("growth"))


def order_channel_merge(spark: SparkSession, base: str, channels: tuple[str, ...] = ("online", "offline", "mobile")
                        ) -> DataFrame:
    """Merge the online, offline and mobile order streams into one, duplicates kept."""
    rec = T.topic_records(spark, base)
    o = T.created_order_records(rec).where(F.col("channel").isin(*channels))
    return o.select("order_id", "channel", F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"))


# Reference SQL (DuckDB) for some of the jobs above; tests compare the jobs with it.
# CREATED_ORDERS_SQL defines view-like CTEs ``orders_created`` and ``order_items``.
CREATED_ORDERS_SQL = """
WITH raw AS (
  SELECT "partition", "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'orders'
), parsed AS (
  SELECT "partition", "offset", txt::JSON AS j FROM raw
  WHERE json_valid(txt) AND ltrim(txt) LIKE '{%'
), created AS (
  SELECT "partition", "offset",
         json_extract_string(j, '$.orderId') AS order_id,
         json_extract_string(j, '$.userId') AS user_id,
         json_extract_string(j, '$.productId') AS product_id,
         TRY_CAST(json_extract_string(j, '$.quantity') AS DOUBLE) AS quantity,
         TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS price,
         make_timestamp(TRY_CAST(json_extract_string(j, '$.orderTime') AS BIGINT) * 1000) AS order_time,
         TRY_CAST(json_extract_string(j, '$.totalAmount') AS DOUBLE) AS total_amount,
         json_extract_string(j, '$.customerTier') AS customer_tier,
         json_extract_string(j, '$.channel') AS channel,
         json_extract_string(j, '$.expressShipping') = 'true' AS express,
         json_extract(j, '$.items') AS items
  FROM parsed WHERE json_extract_string(j, '$.eventType') = 'ORDER_CREATED'
), orders_created AS (
  SELECT * FROM created WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "partition", "offset") = 1
), order_items AS (
  SELECT o.order_id, o.order_time, e.pos - 1 AS position,
         json_extract_string(e.it, '$.productId') AS product_id,
         TRY_CAST(json_extract_string(e.it, '$.quantity') AS DOUBLE) AS quantity,
         TRY_CAST(json_extract_string(e.it, '$.price') AS DOUBLE) AS price
  FROM orders_created o,
       LATERAL (SELECT unnest(json_extract(o.items, '$[*]')) AS it,
                       generate_subscripts(json_extract(o.items, '$[*]'), 1) AS pos) e
)
"""

HOURLY_ORDER_SALES_SQL = CREATED_ORDERS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, order_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, order_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS order_count, sum(quantity * price) AS total_amount, avg(quantity * price) AS avg_amount
FROM orders_created WHERE order_time IS NOT NULL GROUP BY 1, 2
"""

ORDER_VALUE_CLASS_SQL = CREATED_ORDERS_SQL + """
SELECT user_id, order_id, quantity * price AS amount,
       CASE WHEN quantity * price > 1000 THEN 'HIGH' WHEN quantity * price > 100 THEN 'MEDIUM' ELSE 'LOW' END
         AS value_class,
       quantity * price * 0.1 AS tax, quantity * price + quantity * price * 0.1 AS total
FROM orders_created
"""

TOP_PRODUCTS_BY_REVENUE_SQL = CREATED_ORDERS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, revenue, order_count
FROM (SELECT product_id, sum(quantity * price) AS revenue, count(DISTINCT order_id) AS order_count
      FROM order_items WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
"""

GLOBAL_ORDER_KPIS_SQL = CREATED_ORDERS_SQL + """
SELECT count(*) AS total_orders, count(DISTINCT user_id) AS distinct_customers,
       count(*) FILTER (WHERE total_amount > 1000) AS high_value_orders,
       count(*) FILTER (WHERE express) AS express_orders,
       sum(total_amount) AS total_revenue
FROM orders_created
"""

LARGE_ORDERS_VS_AVERAGE_SQL = CREATED_ORDERS_SQL + """
SELECT order_id, user_id, quantity * price AS amount, a AS avg_amount, quantity * price / a AS ratio
FROM orders_created, (SELECT avg(quantity * price) AS a FROM orders_created)
WHERE quantity * price > 3 * a
"""

CART_ABANDONMENT_SQL = CREATED_ORDERS_SQL + """
, carts AS (
  SELECT DISTINCT txt FROM (SELECT try(decode(value)) AS txt FROM topic_records WHERE topic = 'cart-events')
  WHERE json_valid(txt) AND ltrim(txt) LIKE '{%'
), adds AS (
  SELECT DISTINCT json_extract_string(txt::JSON, '$.userId') AS user_id,
         json_extract_string(txt::JSON, '$.productId') AS product_id,
         make_timestamp(TRY_CAST(json_extract_string(txt::JSON, '$.ts') AS BIGINT) * 1000) AS add_time
  FROM carts WHERE json_extract_string(txt::JSON, '$.action') = 'add'
), covered AS (
  SELECT user_id, product_id, order_time FROM orders_created
  UNION SELECT o.user_id, i.product_id, o.order_time FROM orders_created o JOIN order_items i USING (order_id)
)
SELECT user_id, product_id, add_time FROM adds a
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM covered c WHERE c.user_id = a.user_id AND c.product_id = a.product_id
    AND c.order_time BETWEEN a.add_time AND a.add_time + INTERVAL 1 HOUR)
"""

ORDER_SHIPMENT_JOIN_SQL = CREATED_ORDERS_SQL + """
, ships AS (
  SELECT DISTINCT txt FROM (SELECT try(decode(value)) AS txt FROM topic_records WHERE topic = 'shipping-events')
  WHERE json_valid(txt) AND ltrim(txt) LIKE '{%'
), s AS (
  SELECT json_extract_string(txt::JSON, '$.orderId') AS order_id,
         make_timestamp(TRY_CAST(json_extract_string(txt::JSON, '$.ts') AS BIGINT) * 1000) AS ship_time,
         json_extract_string(txt::JSON, '$.shippingMethod') AS shipping_method,
         TRY_CAST(json_extract_string(txt::JSON, '$.shippingCost') AS DOUBLE) AS shipping_cost
  FROM ships WHERE json_extract_string(txt::JSON, '$.eventType') = 'SHIPPING_INITIATED'
)
SELECT o.order_id, o.order_time, s.ship_time, s.shipping_method, s.shipping_cost
FROM orders_created o JOIN s ON o.order_id = s.order_id
 AND s.ship_time BETWEEN o.order_time - INTERVAL 5 MINUTE AND o.order_time + INTERVAL 5 MINUTE
"""

DAILY_REVENUE_TREND_SQL = CREATED_ORDERS_SQL + """
, d AS (SELECT CAST(order_time AS DATE) AS day, count(*) AS orders, coalesce(sum(total_amount), 0) AS revenue
        FROM orders_created WHERE order_time IS NOT NULL GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT s.day, coalesce(d.orders, 0) AS orders, coalesce(d.revenue, 0.0) AS revenue
      FROM spine s LEFT JOIN d USING (day))
SELECT day, orders, revenue,
       sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
       revenue - lag(revenue) OVER (ORDER BY day) AS derivative,
       avg(revenue) OVER (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS moving_avg
FROM f
"""


def sound_alike_users(users: DataFrame) -> DataFrame:
    """Users whose names share a Soundex code with other users, with the size of that group.

    Group sizes come from an aggregation joined back, so no pairs are formed.
    """
    u = users.where(F.col("username").isNotNull()).withColumn("phonetic_code", phonetic_code(F.col("username")))
    sizes = u.groupBy("phonetic_code").agg(F.count(F.lit(1)).alias("n"))
    return u.join(sizes, "phonetic_code").where(F.col("n") > 1).select(
        "user_id", "username", "phonetic_code", (F.col("n") - 1).alias("sound_alike_users"))


def phonetic_name_match(spark: SparkSession, base: str) -> DataFrame:
    """Current customers whose names sound alike (Soundex; Hangul by the sounds of its syllables)."""
    return sound_alike_users(current_users(T.topic_records(spark, base)))

ORDER_ITEM_LINES_SQL = CREATED_ORDERS_SQL + """
SELECT order_id, CAST(position AS INTEGER) AS position, order_id || '-' || product_id AS line_key, product_id,
       CAST(quantity AS INTEGER) AS quantity, price, quantity * price AS subtotal
FROM order_items
UNION ALL
SELECT order_id, NULL, NULL, NULL, NULL, NULL, NULL FROM orders_created
WHERE items IS NULL OR json_type(items) = 'NULL'
"""

CATEGORY_SALES_SQL = CREATED_ORDERS_SQL + """
, cat AS (SELECT product_id, lower(trim(any_value(category))) AS category FROM product_catalog GROUP BY 1)
SELECT c.category, sum(quantity * price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders
FROM order_items i LEFT JOIN cat c USING (product_id) GROUP BY c.category
"""

CUSTOMER_COHORTS_SQL = CREATED_ORDERS_SQL + """
SELECT user_id, strftime(min(order_time), '%Y-%m') AS cohort_month, count(*) AS order_count,
       coalesce(sum(total_amount), 0.0) AS lifetime_value
FROM orders_created WHERE user_id IS NOT NULL GROUP BY user_id
"""

ORDER_ENRICHMENT_SQL = CREATED_ORDERS_SQL + """
SELECT order_id, user_id, total_amount AS amount,
       CASE WHEN total_amount > 1000 THEN total_amount * 0.10 WHEN total_amount > 500 THEN total_amount * 0.05
            ELSE 0.0 END AS discount,
       total_amount - CASE WHEN total_amount > 1000 THEN total_amount * 0.10 WHEN total_amount > 500
                           THEN total_amount * 0.05 ELSE 0.0 END AS final_amount,
       CAST(CAST(order_time AS DATE) + CASE WHEN express THEN 2 ELSE 5 END AS DATE) AS delivery_date
FROM orders_created WHERE user_id IS NOT NULL AND total_amount > 0
"""

CONDITIONAL_ORDER_FANOUT_SQL = CREATED_ORDERS_SQL + """
, t AS (SELECT o.order_id, o.customer_tier, json_array_length(o.items) AS n_items,
               coalesce((SELECT sum(coalesce(i.quantity * i.price, 0)) FROM order_items i WHERE i.order_id = o.order_id),
                        0.0) AS total
        FROM orders_created o)
SELECT order_id, 'failed' AS output, total FROM t WHERE coalesce(n_items, 0) = 0 OR total < 10
UNION ALL SELECT order_id, 'valid', total FROM t WHERE NOT (coalesce(n_items, 0) = 0 OR total < 10)
UNION ALL SELECT order_id, 'high_value', total FROM t WHERE NOT (coalesce(n_items, 0) = 0 OR total < 10) AND total > 1000
UNION ALL SELECT order_id, 'vip', total FROM t WHERE NOT (coalesce(n_items, 0) = 0 OR total < 10) AND customer_tier = 'vip'
"""

ORDER_BURST_DETECT_SQL = CREATED_ORDERS_SQL + """
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, order_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, order_time) + INTERVAL 5 MINUTE AS window_end, count(*) AS order_count,
       list_sort(list(order_id)) AS order_ids
FROM orders_created WHERE user_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""

ORDER_CHANNEL_MERGE_SQL = CREATED_ORDERS_SQL + """
SELECT order_id, channel, "partition" AS src_partition, "offset" AS src_offset FROM created
WHERE channel IN ('online', 'offline', 'mobile')
"""

ORDER_PAYMENT_JOIN_SQL = CREATED_ORDERS_SQL + """
, pay AS (
  SELECT DISTINCT txt FROM (SELECT try(decode(value)) AS txt FROM topic_records WHERE topic = 'payment-events')
  WHERE json_valid(txt) AND ltrim(txt) LIKE '{%'
), p AS (
  SELECT json_extract_string(txt::JSON, '$.orderId') AS order_id,
         make_timestamp(TRY_CAST(json_extract_string(txt::JSON, '$.ts') AS BIGINT) * 1000) AS pay_time,
         json_extract_string(txt::JSON, '$.eventType') AS payment_status,
         TRY_CAST(json_extract_string(txt::JSON, '$.amount') AS DOUBLE) AS amount
  FROM pay WHERE json_extract_string(txt::JSON, '$.eventType') IN ('PAYMENT_SUCCESS', 'PAYMENT_FAILED')
)
SELECT o.order_id, o.order_time, p.pay_time, p.payment_status, p.amount
FROM orders_created o JOIN p ON o.order_id = p.order_id
 AND p.pay_time BETWEEN o.order_time - INTERVAL 10 MINUTE AND o.order_time + INTERVAL 10 MINUTE
"""

USER_VERSIONS_SQL = """
, uv AS (
  SELECT decode(key) AS user_id, "timestamp", "partition", "offset", try(decode(value)) AS txt
  FROM topic_records WHERE topic = 'users' AND key IS NOT NULL
), uvp AS (
  SELECT *, txt IS NOT NULL AND json_valid(txt) AND ltrim(txt) LIKE '{%' AS live FROM uv
)
"""

ORDER_USER_ASOF_JOIN_SQL = CREATED_ORDERS_SQL + USER_VERSIONS_SQL + """
, m AS (
  SELECT o.order_id, o.user_id, o.order_time,
         arg_max((u."timestamp", u.live, u.txt), (u."timestamp", u."partition", u."offset")) AS v
  FROM orders_created o LEFT JOIN uvp u ON u.user_id = o.user_id AND u."timestamp" <= o.order_time
  GROUP BY 1, 2, 3
)
SELECT order_id, user_id, order_time,
       CASE WHEN v[2] THEN json_extract_string(v[3], '$.username') END AS username,
       CASE WHEN v[2] THEN json_extract_string(v[3], '$.loyaltyLevel') END AS loyalty_level,
       v[1] AS user_version_time
FROM m
"""

ORDER_USER_PRODUCT_JOIN_SQL = CREATED_ORDERS_SQL + USER_VERSIONS_SQL + """
, cur AS (SELECT * FROM uvp QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, "partition" DESC,
                                                         "offset" DESC) = 1),
u AS (SELECT user_id, json_extract_string(txt, '$.username') AS username,
             json_extract_string(txt, '$.loyaltyLevel') AS loyalty_level FROM cur WHERE live),
p AS (SELECT product_id, any_value(name) AS product_name, any_value(category) AS category FROM product_catalog GROUP BY 1)
SELECT o.order_id, o.user_id, o.product_id, u.username, u.loyalty_level, p.product_name, p.category
FROM orders_created o LEFT JOIN u USING (user_id) LEFT JOIN p USING (product_id)
"""

SALES_METRICS_REPORT_SQL = CREATED_ORDERS_SQL + """
, pay AS (
  SELECT DISTINCT txt FROM (SELECT try(decode(value)) AS txt FROM topic_records WHERE topic = 'payment-events')
  WHERE json_valid(txt) AND ltrim(txt) LIKE '{%'
), p AS (
  SELECT json_extract_string(txt::JSON, '$.orderId') AS order_id,
         bool_or(json_extract_string(txt::JSON, '$.method') = 'card') AS card,
         bool_or(json_extract_string(txt::JSON, '$.method') = 'bank') AS bank,
         bool_or(json_extract_string(txt::JSON, '$.method') = 'wallet') AS wallet
  FROM pay WHERE json_extract_string(txt::JSON, '$.eventType') = 'PAYMENT_SUCCESS' GROUP BY 1
), d AS (
  SELECT CAST(o.order_time AS DATE) AS day, sum(o.total_amount) AS revenue, count(*) AS orders,
         count(*) FILTER (WHERE p.card) AS card, count(*) FILTER (WHERE p.bank) AS bank,
         count(*) FILTER (WHERE p.wallet) AS wallet
  FROM orders_created o LEFT JOIN p USING (order_id) WHERE o.order_time IS NOT NULL GROUP BY 1
)
SELECT d.day, d.revenue, d.orders, d.revenue / d.orders AS avg_order, d.card, d.bank, d.wallet,
       CASE WHEN y.revenue <> 0 THEN (d.revenue - y.revenue) / y.revenue * 100 END AS growth
FROM d LEFT JOIN d y ON y.day = d.day - 1
"""

FRAUD_SCORE_SQL = CREATED_ORDERS_SQL + """
, pay AS (
  SELECT topic, value, min(("partition", "offset")) AS pos FROM topic_records WHERE topic = 'payment-events'
  GROUP BY topic, value
), p AS (
  SELECT pos[1] AS "partition", pos[2] AS "offset", try(decode(value)) AS txt FROM pay
), s AS (
  SELECT "partition", "offset", json_extract_string(txt::JSON, '$.orderId') AS order_id,
         make_timestamp(TRY_CAST(json_extract_string(txt::JSON, '$.ts') AS BIGINT) * 1000) AS pay_time,
         TRY_CAST(json_extract_string(txt::JSON, '$.amount') AS DOUBLE) AS amount
  FROM p WHERE json_valid(txt) AND ltrim(txt) LIKE '{%' AND json_extract_string(txt::JSON, '$.eventType') = 'PAYMENT_SUCCESS'
), j AS (
  SELECT s.*, o.user_id FROM s JOIN orders_created o USING (order_id)
  WHERE o.user_id IS NOT NULL AND s.amount IS NOT NULL AND s.pay_time IS NOT NULL
), w AS (
  SELECT j.*, unnest([0, 1, 2, 3, 4, 5]) AS k FROM j
), ww AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, pay_time) - k * INTERVAL 10 MINUTE AS window_start FROM w
), st AS (
  SELECT *, avg(amount) OVER x AS m, stddev_pop(amount) OVER x AS sd, count(*) OVER x AS n
  FROM ww WINDOW x AS (PARTITION BY user_id, window_start ORDER BY pay_time, "partition", "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), f AS (
  SELECT *, list_filter([CASE WHEN amount > m + 2 * sd THEN 'UNUSUAL_AMOUNT' END,
                         CASE WHEN n > 10 THEN 'HIGH_FREQUENCY' END,
                         CASE WHEN hour(pay_time) BETWEEN 2 AND 5 THEN 'UNUSUAL_TIME' END], lambda r: r IS NOT NULL) AS reasons
  FROM st
)
SELECT order_id, user_id, window_start, pay_time, amount, CAST(len(reasons) * 30 AS INTEGER) AS risk, reasons
FROM f WHERE len(reasons) > 0
"""


def created_orders_frame(spark: SparkSession, base: str) -> DataFrame:
    """The deduplicated ORDER_CREATED rows of a landed message log."""
    return _orders(spark, base)

SALES_DASHBOARD_SQL = CREATED_ORDERS_SQL + """
, cat AS (SELECT product_id, lower(trim(any_value(category))) AS category FROM product_catalog GROUP BY 1),
it AS (SELECT i.*, coalesce(c.category, 'unknown') AS category, i.quantity * i.price AS revenue
       FROM order_items i LEFT JOIN cat c USING (product_id) WHERE i.order_time IS NOT NULL),
r AS (SELECT * FROM (VALUES (1), (5), (15)) t(m)),
w AS (SELECT it.*, r.m, time_bucket(to_minutes(r.m), it.order_time) AS ws FROM it, r),
ow AS (SELECT o.order_id, r.m, time_bucket(to_minutes(r.m), o.order_time) AS ws FROM orders_created o, r WHERE o.order_time IS NOT NULL),
head AS (SELECT ow.m, ow.ws, coalesce(any_value(s.revenue), 0) AS revenue, count(*) AS orders
         FROM ow LEFT JOIN (SELECT m, ws, sum(revenue) AS revenue FROM w GROUP BY 1, 2) s ON s.m = ow.m AND s.ws = ow.ws GROUP BY 1, 2),
cr AS (SELECT m, ws, map_from_entries(list((category, rv))) AS category_revenue
       FROM (SELECT m, ws, category, sum(revenue) AS rv FROM w GROUP BY 1, 2, 3) GROUP BY 1, 2),
tp AS (SELECT m, ws, list(product_id ORDER BY q DESC NULLS LAST, product_id)[1:5] AS top_products
       FROM (SELECT m, ws, product_id, sum(quantity) AS q FROM w WHERE product_id IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT CAST(head.m AS INTEGER) AS window_minutes, head.ws AS window_start, revenue, orders,
       CASE WHEN orders <> 0 THEN revenue / orders END AS avg_order, coalesce(category_revenue, MAP {}) AS category_revenue,
       coalesce(top_products, []) AS top_products
FROM head LEFT JOIN cr USING (m, ws) LEFT JOIN tp USING (m, ws)
"""


def write_fanout(routed: DataFrame, path: str) -> None:
    """Write every output route of the fan-out in one job, one folder per output.

    A single write commits all outputs together: readers that wait for the
    job's success marker see all of them or none.
    """
    routed.write.mode("errorifexists").partitionBy("output").parquet(path)


ORDER_TOTAL_RANGES = (("<50", None, 50.0), ("50-200", 50.0, 200.0), ("200-1000", 200.0, 1000.0), ("1000+", 1000.0, None))


def order_amount_histogram(spark: SparkSession, base: str, width: float = 100.0) -> DataFrame:
    """Orders per fixed-width band of their total, empty bands between the extremes included."""
    return histogram(_orders(spark, base), "total_amount", width)


def order_amount_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Orders per named range of their total, empty ranges included."""
    return range_buckets(_orders(spark, base), "total_amount", ORDER_TOTAL_RANGES)


ORDER_AMOUNT_HISTOGRAM_SQL = CREATED_ORDERS_SQL + """
, b AS (SELECT floor(total_amount / 100) AS i, count(*) AS n FROM orders_created WHERE total_amount IS NOT NULL GROUP BY 1),
s AS (SELECT unnest(range(CAST(min(i) AS BIGINT), CAST(max(i) AS BIGINT) + 1)) AS i FROM b)
SELECT CAST(s.i * 100 AS DOUBLE) AS key, coalesce(b.n, 0) AS doc_count FROM s LEFT JOIN b ON b.i = s.i
"""

ORDER_AMOUNT_RANGES_SQL = CREATED_ORDERS_SQL + """
SELECT r.key, count(o.total_amount) AS doc_count
FROM (VALUES ('<50', NULL, 50.0), ('50-200', 50.0, 200.0), ('200-1000', 200.0, 1000.0), ('1000+', 1000.0, NULL)) r(key, lo, hi)
LEFT JOIN orders_created o ON o.total_amount IS NOT NULL AND (r.lo IS NULL OR o.total_amount >= r.lo)
                          AND (r.hi IS NULL OR o.total_amount < r.hi)
GROUP BY r.key
"""
