"""Customer profile statistics and purchasing summaries."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.orders import CREATED_ORDERS_SQL
from tessera.sources import topics as T
from tessera.sources.tables import read_table

MATRIX_FIELDS = ("tenure_months", "monthly_spend", "orders_90d", "support_tickets")


def matrix_stats(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Moments of each field and covariance and correlation of each pair, over complete rows, in one pass.

    Skewness and kurtosis are population moments; kurtosis is excess kurtosis.
    """
    rows = df.dropna(subset=list(fields)).select(*[F.col(f).cast("double").alias(f) for f in fields])
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in fields:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.var_samp(f).alias(f"var_{f}"), F.skewness(f).alias(f"skew_{f}"),
                 F.kurtosis(f).alias(f"kurt_{f}")]
    for a in fields:
        for b in fields:
            aggs += [F.covar_samp(a, b).alias(f"cov_{a}__{b}"), F.corr(a, b).alias(f"corr_{a}__{b}")]
    one = rows.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(
        F.lit(a).alias("field"), F.lit(b).alias("other"), F.col(f"mean_{a}").alias("mean"),
        F.col(f"var_{a}").alias("variance"), F.col(f"skew_{a}").alias("skewness"),
        F.col(f"kurt_{a}").alias("kurtosis"), F.col(f"cov_{a}__{b}").alias("covariance"),
        F.col(f"corr_{a}__{b}").alias("correlation")) for a in fields for b in fields]))
    return one.select("n", pairs.alias("p")).select("p.field", "p.other", "n", "p.mean", "p.variance", "p.skewness",
                                                     "p.kurtosis", "p.covariance", "p.correlation")


def customer_matrix_stats(spark: SparkSession, base: str) -> DataFrame:
    """Moments, covariance and correlation of customer features."""
    return matrix_stats(read_table(spark, base, "customer_profiles"), MATRIX_FIELDS)


def row_security(df: DataFrame, entitlements: DataFrame, attribute: str) -> DataFrame:
    """Rows each principal may see: those whose ``attribute`` equals the principal's attribute value.

    ``entitlements`` holds (principal, value); the result is an extract, it
    enforces nothing by itself.
    """
    return entitlements.join(df, entitlements["value"] == df[attribute]).drop("value")


def row_security_extract(spark: SparkSession, base: str) -> DataFrame:
    """The customers that each member of staff may see: those of their own region. Staff without a region see none."""
    staff = read_table(spark, base, "staff_accounts").where(F.col("region").isNotNull()).select(
        "staff_id", "role", F.col("region").alias("value"))
    out = row_security(read_table(spark, base, "customer_profiles"), staff, "region")
    return out.select("staff_id", "role", "customer_id", "region", "plan", "tenure_months", "monthly_spend", "orders_90d")


ROW_SECURITY_EXTRACT_SQL = """
SELECT staff_id, role, customer_id, c.region, plan, tenure_months, monthly_spend, orders_90d
FROM staff_accounts s JOIN customer_profiles c ON s.region = c.region
"""

# Reference SQL (DuckDB): moments written out explicitly, population skewness and excess kurtosis.
CUSTOMER_MATRIX_STATS_SQL = """
WITH c AS (SELECT CAST(tenure_months AS DOUBLE) AS tenure_months, monthly_spend, CAST(orders_90d AS DOUBLE) AS orders_90d,
                  CAST(support_tickets AS DOUBLE) AS support_tickets FROM customer_profiles
           WHERE tenure_months IS NOT NULL AND monthly_spend IS NOT NULL AND orders_90d IS NOT NULL
             AND support_tickets IS NOT NULL),
l AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM c) ON tenure_months, monthly_spend, orders_90d, support_tickets
      INTO NAME field VALUE x),
m AS (SELECT field, count(*) AS n, avg(x) AS mean, var_samp(x) AS variance FROM l GROUP BY field),
d AS (SELECT l.field, avg(pow(x - mean, 2)) AS m2, avg(pow(x - mean, 3)) AS m3, avg(pow(x - mean, 4)) AS m4
      FROM l JOIN m USING (field) GROUP BY l.field),
p AS (SELECT a.field, b.field AS other, covar_samp(a.x, b.x) AS covariance, corr(a.x, b.x) AS correlation
      FROM l a JOIN l b USING (rid) GROUP BY 1, 2)
SELECT p.field, p.other, m.n, m.mean, m.variance, d.m3 / pow(d.m2, 1.5) AS skewness, d.m4 / pow(d.m2, 2) - 3 AS kurtosis,
       p.covariance, p.correlation
FROM p JOIN m ON m.field = p.field JOIN d ON d.field = p.field
"""


def month_summary(orders: DataFrame) -> DataFrame:
    """Orders, spending and distinct products per user and calendar month of the order time."""
    o = orders.where(F.col("user_id").isNotNull() & F.col("order_time").isNotNull()).withColumn(
        "month", F.trunc("order_time", "month"))
    totals = o.groupBy("user_id", "month").agg(
        F.sum("total_amount").alias("total_spent"), F.count(F.lit(1)).alias("order_count"),
        F.avg("total_amount").alias("avg_order_value"), F.max("total_amount").alias("max_order"),
        F.max("order_time").alias("last_order_date"))
    bought = o.select("user_id", "month", F.explode("items.productId").alias("product")).groupBy("user_id", "month").agg(
        F.count_distinct("product").alias("unique_products"))
    return totals.join(bought, ["user_id", "month"], "left").select(
        "user_id", "month", "total_spent", "order_count", "avg_order_value", "max_order",
        F.coalesce("unique_products", F.lit(0)).alias("unique_products"), "last_order_date")


def customer_month_summary(spark: SparkSession, base: str) -> DataFrame:
    """Purchasing summary of every user and month."""
    return month_summary(T.created_orders(T.topic_records(spark, base)))


def refreshed_month_summary(summary: DataFrame, orders: DataFrame, arrived: DataFrame) -> DataFrame:
    """``summary`` with only the user months that the ``arrived`` orders touch computed anew from all ``orders``."""
    key = ["user_id", "month"]
    touched = arrived.select("user_id", F.trunc("order_time", "month").alias("month")).dropna().distinct()
    again = orders.withColumn("month", F.trunc("order_time", "month")).join(touched, key, "left_semi").drop("month")
    return summary.join(touched, key, "left_anti").unionByName(month_summary(again))


def write_month_summary(summary: DataFrame, path: str, today: datetime.date, keep_days: int = 90) -> None:
    """Write the months that began at most ``keep_days`` ago as a new table at ``path``."""
    oldest = today - datetime.timedelta(days=keep_days)
    summary.where(F.col("month") >= F.lit(oldest)).write.partitionBy("month").parquet(path)


CUSTOMER_MONTH_SUMMARY_SQL = CREATED_ORDERS_SQL + """
, o AS (SELECT *, CAST(date_trunc('month', order_time) AS DATE) AS month FROM orders_created
        WHERE user_id IS NOT NULL AND order_time IS NOT NULL),
bought AS (SELECT o.user_id, o.month, count(DISTINCT i.product_id) AS n FROM o JOIN order_items i USING (order_id) GROUP BY ALL)
SELECT o.user_id, o.month, sum(total_amount) AS total_spent, count(*) AS order_count, avg(total_amount) AS avg_order_value,
       max(total_amount) AS max_order, coalesce(any_value(b.n), 0) AS unique_products, max(order_time) AS last_order_date
FROM o LEFT JOIN bought b ON b.user_id = o.user_id AND b.month = o.month GROUP BY o.user_id, o.month
"""
