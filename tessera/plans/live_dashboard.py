"""The shop minute by minute: orders, visitors and service health in one table that is kept current."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.orders import CREATED_ORDERS_SQL
from tessera.session import working_folder
from tessera.sources import topics as T
from tessera.sources import versioned
from tessera.sources.tables import read_table


def minute_dashboard(records: DataFrame, clicks: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per UTC minute with an order, a click or a request. Each source is added up by itself."""
    minute = lambda at: F.date_trunc("minute", at).alias("minute")
    orders = T.created_orders(records).where(F.col("order_time").isNotNull()).groupBy(minute("order_time")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    clicks = clicks.select("event_id", "ts", "user_id").dropDuplicates(["event_id"]).select("user_id", minute("ts"))
    active = clicks.groupBy("minute").agg(F.countDistinct("user_id").alias("active_users"))
    new = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("minute").alias("minute")).groupBy("minute").agg(
        F.count("*").alias("new_users"))
    requests = logs.where(F.col("http").isNotNull()).select("log_id", "ts", "http.response_time", "http.status_code").dropDuplicates(["log_id"])
    health = requests.groupBy(minute("ts")).agg(
        F.avg(F.col("response_time").cast("double")).alias("avg_response_ms"),
        (F.count_if(F.col("status_code") >= 500) / F.count("*")).alias("error_rate"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [orders, active, new, health])
    none = {"orders": F.lit(0), "revenue": F.lit(0.0), "active_users": F.lit(0), "new_users": F.lit(0)}
    names = [*none, "avg_response_ms", "error_rate"]
    rows = every.groupBy("minute").agg(*[F.max(name).alias(name) for name in names])
    return rows.select("minute", *[F.coalesce(name, none[name]).alias(name) if name in none else F.col(name) for name in names])


def update_dashboard(dashboard: DataFrame, table: str) -> int:
    """Bring the stored table with versions up to date, writing only minutes that are new or have changed."""
    spark = dashboard.sparkSession
    version = versioned.latest(spark, table)
    known = versioned.read_version(spark, table, version)
    changed = dashboard if known is None else dashboard.exceptAll(known.select(dashboard.columns))
    return version if known is not None and changed.isEmpty() else versioned.change(spark, table, "minute", changed)


def shop_minute_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The stored dashboard after an update from all landed orders, clicks and service logs."""
    rows = minute_dashboard(T.topic_records(spark, base), read_table(spark, base, "user_events"), read_table(spark, base, "app_logs"))
    table = working_folder(spark, "dashboard")
    return versioned.read_version(spark, table, update_dashboard(rows, table))


# Reference SQL (DuckDB); tests compare the job with it.
SHOP_MINUTE_DASHBOARD_SQL = CREATED_ORDERS_SQL + """
, o AS (SELECT date_trunc('minute', order_time) AS minute, count(*) AS orders, sum(total_amount) AS revenue
        FROM orders_created WHERE order_time IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT ON (event_id) date_trunc('minute', ts::TIMESTAMP) AS minute, user_id FROM user_events),
f AS (SELECT user_id, min(minute) AS first FROM c WHERE user_id IS NOT NULL GROUP BY 1),
a AS (SELECT minute, count(DISTINCT c.user_id) AS active_users,
             count(DISTINCT c.user_id) FILTER (WHERE f.first = c.minute) AS new_users FROM c LEFT JOIN f USING (user_id) GROUP BY 1),
l AS (SELECT DISTINCT ON (log_id) date_trunc('minute', ts::TIMESTAMP) AS minute, http FROM app_logs WHERE http IS NOT NULL),
h AS (SELECT minute, avg(http.response_time::DOUBLE) AS avg_response_ms,
             count(*) FILTER (WHERE http.status_code >= 500) / count(*) AS error_rate FROM l GROUP BY 1)
SELECT minute, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, coalesce(active_users, 0) AS active_users,
       coalesce(new_users, 0) AS new_users, avg_response_ms, error_rate
FROM o FULL JOIN a USING (minute) FULL JOIN h USING (minute)
"""
