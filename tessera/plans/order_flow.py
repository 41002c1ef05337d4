"""Order processing with a view inside, and stored tables that answer by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.operators.watch import watch
from tessera.session import working_folder
from tessera.sources import topics as T
from tessera.sources.keyed_table import lookup, store_by_key
from tessera.sources.tables import read_table

STAGES = ("parse", "select", "validate")


def staged_orders(records: DataFrame) -> DataFrame:
    """Records of the orders topic with the stages passed and, if one failed, its name in ``error``.

    ``parse`` needs a JSON object, ``select`` lets new orders through and drops the rest, and ``validate`` needs
    an order id, a user id and an amount above 0.
    """
    rows = T.with_json(T.distinct_records(records.where(F.col("topic") == T.ORDERS)))
    v = F.col("v")
    named = [F.coalesce(J.get_str(v, field) != "", F.lit(False)) for field in ("orderId", "userId")]
    paid = F.coalesce(J.strict_number(v, "totalAmount", "double") > 0, F.lit(False))
    created = F.coalesce(J.get_str(v, "eventType") == "ORDER_CREATED", F.lit(False))
    passed = (F.when(~F.coalesce("is_obj", F.lit(False)), 0).when(~created, 1).when(~(named[0] & named[1] & paid), 2).otherwise(3))
    return rows.withColumn("passed", passed).withColumn(
        "error", F.when(F.col("passed") == 0, "parse").when(F.col("passed") == 2, "validate"))


def process_orders(records: DataFrame, path: str) -> dict[str, tuple[int, int, int]]:
    """Write valid orders to ``path/outcome=valid`` and failed records with their error to ``path/outcome=failed``.

    Returns (received, passed, errors) per stage, counted in the same run.
    """
    rows = staged_orders(records)
    counts = {"records": F.lit(True)}
    for i, stage in enumerate(STAGES):
        counts |= {f"{stage}_passed": F.col("passed") > i, f"{stage}_errors": F.col("error") == stage}
    rows, seen = watch(rows, counts)
    v = F.col("v")
    done = rows.where((F.col("passed") == 3) | F.col("error").isNotNull()).select(
        "partition", "offset", "timestamp", J.get_str(v, "orderId").alias("order_id"), J.get_str(v, "userId").alias("user_id"),
        J.strict_number(v, "totalAmount", "double").alias("total_amount"), "error",
        F.when(F.col("error").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("error").isNull(), "valid").otherwise("failed").alias("outcome"))
    done.write.partitionBy("outcome").parquet(path)
    got, received, out = seen.get, None, {}
    for stage in STAGES:
        received = got["records"] if received is None else received
        out[stage] = (received, got[f"{stage}_passed"], got[f"{stage}_errors"])
        received = got[f"{stage}_passed"]
    return out


def order_flow_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records received, passed on and failed at each stage of order processing."""
    counts = process_orders(T.topic_records(spark, base), working_folder(spark, "order-flow"))
    return spark.createDataFrame([(stage, *n) for stage, n in counts.items()],
                                 "stage string, received long, passed long, errors long")


def user_spending(records: DataFrame) -> DataFrame:
    """``id, value``: the total of quantity times price over each user's orders; amounts that are no numbers add nothing."""
    spent = T.order_amount(F.col("quantity"), F.col("price"))
    orders = T.created_orders(records).where(F.col("user_id").isNotNull())
    return orders.groupBy(F.col("user_id").alias("id")).agg(F.coalesce(F.sum(spent), F.lit(0.0)).alias("value"))


def stored_table_lookup(spark: SparkSession, base: str, users: tuple[str, ...] = ("u-000000001",), products: tuple[str, ...] = (
        "p-000000000", "p-000000001", "p-000000002", "p-unknown")) -> DataFrame:
    """The spending of some users and the stock of some products, looked up in tables stored by key."""
    folder = working_folder(spark, "lookup")
    stock = read_table(spark, base, "product_catalog").dropDuplicates(["product_id"]).select(
        F.col("product_id").alias("id"), F.col("stock").cast("double").alias("value"))
    wanted = {"user_order_counts": (user_spending(T.topic_records(spark, base)), users), "products": (stock, products)}
    found = []
    for name, (rows, keys) in wanted.items():
        store_by_key(rows, "id", f"{folder}/{name}")
        found.append(lookup(spark, f"{folder}/{name}", "id", keys).select(F.lit(name).alias("source"), "id", "value"))
    return found[0].unionByName(found[1])


# Reference SQL (DuckDB); tests compare the job with it.
ORDER_FLOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON ("partition", "offset") try(decode(value)) AS txt FROM topic_records WHERE topic = 'orders'),
j AS (SELECT CASE WHEN json_valid(txt) AND ltrim(txt) LIKE '{%' THEN txt::JSON END AS j FROM r),
f AS (SELECT j IS NOT NULL AS parsed, coalesce(j->>'eventType' = 'ORDER_CREATED', false) AS created,
             coalesce(j->>'orderId' <> '' AND j->>'userId' <> '' AND TRY_CAST(j->>'totalAmount' AS DOUBLE) > 0, false) AS valid
      FROM j)
SELECT 'parse' AS stage, count(*) AS received, count_if(parsed) AS passed, count_if(NOT parsed) AS errors FROM f
UNION ALL SELECT 'select', count_if(parsed), count_if(created), 0 FROM f
UNION ALL SELECT 'validate', count_if(created), count_if(created AND valid), count_if(created AND NOT valid) FROM f
"""
