"""Change data capture: apply a change feed, version checks, snapshot diffs and partial updates.

Changes are ordered per key by (ts, change_id). Each job reduces to per-key
aggregations (``max_by`` over that order), so a hot key combines map-side.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import json as J
from tessera.sources.tables import read_table

# Product fields carried by change images, with their types.
PRODUCT_FIELDS = {"price": "double", "stock": "int", "category": "string", "is_available": "boolean"}


def changes(spark: SparkSession, base: str, table: str | None = "products") -> DataFrame:
    """The change feed, copies removed, with upper-case ``op`` and the order key ``ord``."""
    c = read_table(spark, base, "change_feed").dropDuplicates(["change_id"])
    if table is not None:
        c = c.where(F.col("source_table") == table)
    return c.withColumn("op", F.upper(F.trim("op"))).withColumn("ord", F.struct("ts", "change_id"))


def _image(text: Column) -> Column:
    v = J.parse(text)
    return F.when(J.is_object(text, v), v)


def field_merge(ch: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, each product field from the latest change carrying it; ``carried_<f>`` marks presence."""
    aggs = []
    for f, t in PRODUCT_FIELDS.items():
        has = J.has_field(F.col("img"), f)
        aggs.append(F.max_by(J.get(F.col("img"), f"$.{f}", t), F.when(has, F.col("ord"))).alias(f))
        aggs.append(F.max(has).alias(f"carried_{f}"))
    return ch.groupBy(*keys).agg(*aggs)


def apply_changes(ch: DataFrame) -> DataFrame:
    """Current rows after applying INSERT, UPDATE and DELETE changes in order.

    A delete removes the row; later inserts and updates rebuild it field by
    field from the changes since that delete. Images that are not JSON objects
    are skipped as if the change were absent.
    """
    c = ch.withColumn("img", _image(F.col("after")))
    c = c.where((F.col("op") == "DELETE") | (F.col("op").isin("INSERT", "UPDATE") & F.col("img").isNotNull()))
    head = c.groupBy("doc_id").agg(
        F.max_by(F.struct("op", "change_id"), "ord").alias("last"),
        F.max(F.when(F.col("op") == "DELETE", F.col("ord"))).alias("last_delete"))
    live = head.where(F.col("last.op") != "DELETE")
    since = c.join(live.select("doc_id", "last_delete"), "doc_id").where(
        (F.col("op") != "DELETE") & (F.col("last_delete").isNull() | (F.col("ord") > F.col("last_delete"))))
    merged = field_merge(since, ["doc_id"])
    return merged.join(live, "doc_id").select(
        "doc_id", *PRODUCT_FIELDS.keys(), F.col("last.change_id").alias("last_change_id"))


def cdc_apply(spark: SparkSession, base: str) -> DataFrame:
    """The current products table built from the change feed."""
    return apply_changes(changes(spark, base))


def versioned_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Accept a change only when its version beats every version accepted before it for the key.

    Accepted versions only ever rise, so the highest accepted version before a
    change equals the highest version seen before it: a running maximum.
    """
    c = changes(spark, base, table=None).withColumn("seq", F.struct("ts", "change_id"))
    w = (Window.partitionBy("source_table", "doc_id").orderBy("ts", "change_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.max("version").over(w)
    r = c.withColumn("prev", prev)
    accepted = F.col("prev").isNull() | (F.col("version") > F.col("prev"))
    return r.select("change_id", "source_table", "doc_id", "version", accepted.alias("accepted"),
                    F.greatest(F.col("prev"), F.col("version")).alias("current_version"))


def state_at(ch: DataFrame, t: datetime.datetime) -> DataFrame:
    """Rows present before ``t``: the latest change per doc, unless it is a delete."""
    last = ch.where(F.col("ts") < F.lit(t)).groupBy("doc_id").agg(
        F.max_by(F.struct("op", "after"), "ord").alias("l"))
    return last.where(F.col("l.op") != "DELETE").select("doc_id", F.col("l.after").alias("image"))


def snapshot_diff(spark: SparkSession, base: str, t1: datetime.datetime = datetime.datetime(2026, 3, 15),
                  t2: datetime.datetime = datetime.datetime(2026, 3, 31)) -> DataFrame:
    """Inserts, updates and deletes between the products table as of ``t1`` and as of ``t2``."""
    ch = changes(spark, base)
    a = state_at(ch, t1).withColumnRenamed("image", "before").withColumn("in1", F.lit(True))
    b = state_at(ch, t2).withColumnRenamed("image", "after").withColumn("in2", F.lit(True))
    j = a.join(b, "doc_id", "full")
    change = (F.when(F.col("in1").isNull(), "INSERT").when(F.col("in2").isNull(), "DELETE")
               .when(~F.col("before").eqNullSafe(F.col("after")), "UPDATE"))
    return j.select("doc_id", change.alias("change"), "before", "after").where(F.col("change").isNotNull())


def partial_update(base_rows: DataFrame, ch: DataFrame) -> DataFrame:
    """Overwrite only the fields each update image carries; unknown products are inserted."""
    c = ch.where(F.col("op").isin("INSERT", "UPDATE")).withColumn("img", _image(F.col("after")))
    c = c.where(F.col("img").isNotNull())
    patch = field_merge(c, ["doc_id"]).withColumnRenamed("doc_id", "product_id")
    b = base_rows.select("product_id", F.col("price").cast("double").alias("b_price"), F.col("stock").alias("b_stock"),
                         F.col("category").alias("b_category"), F.col("is_available").alias("b_is_available"))
    j = b.join(patch, "product_id", "full")
    cols = [F.when(F.coalesce(F.col(f"carried_{f}"), F.lit(False)), F.col(f)).otherwise(F.col(f"b_{f}")).alias(f)
            for f in PRODUCT_FIELDS]
    patched = F.coalesce(F.greatest(*[F.col(f"carried_{f}") for f in PRODUCT_FIELDS]), F.lit(False))
    return j.select("product_id", *cols, patched.alias("patched"))


def catalog_partial_update(spark: SparkSession, base: str) -> DataFrame:
    """The catalog after applying partial product updates from the change feed."""
    cat = read_table(spark, base, "product_catalog").dropDuplicates(["product_id"])
    return partial_update(cat, changes(spark, base))


# Reference SQL (DuckDB) for some of the jobs above; tests compare the jobs with it.
CHANGES_SQL = """
WITH c AS (SELECT * EXCLUDE (op), upper(trim(op)) AS op FROM change_feed
           QUALIFY row_number() OVER (PARTITION BY change_id) = 1)
"""

VERSIONED_UPSERT_SQL = CHANGES_SQL + """
, p AS (SELECT *, max(version) OVER (PARTITION BY source_table, doc_id ORDER BY ts, change_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM c)
SELECT change_id, source_table, doc_id, version, prev IS NULL OR version > prev AS accepted,
       CASE WHEN prev IS NULL OR version > prev THEN version ELSE prev END AS current_version
FROM p
"""

SNAPSHOT_DIFF_SQL = CHANGES_SQL + """
, s1 AS (SELECT doc_id, arg_max(op, (ts, change_id)) AS op, arg_max_null(after, (ts, change_id)) AS image FROM c
         WHERE source_table = 'products' AND ts < TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY 1),
s2 AS (SELECT doc_id, arg_max(op, (ts, change_id)) AS op, arg_max_null(after, (ts, change_id)) AS image FROM c
       WHERE source_table = 'products' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00' GROUP BY 1),
a AS (SELECT doc_id, image FROM s1 WHERE op <> 'DELETE'), b AS (SELECT doc_id, image FROM s2 WHERE op <> 'DELETE')
SELECT coalesce(a.doc_id, b.doc_id) AS doc_id,
       CASE WHEN a.doc_id IS NULL THEN 'INSERT' WHEN b.doc_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change,
       a.image AS before, b.image AS after
FROM a FULL OUTER JOIN b ON a.doc_id = b.doc_id
WHERE a.doc_id IS NULL OR b.doc_id IS NULL OR a.image IS DISTINCT FROM b.image
"""

CATALOG_PARTIAL_UPDATE_SQL = CHANGES_SQL + """
, pc AS (SELECT doc_id, ts, change_id, after::JSON AS j FROM c
         WHERE source_table = 'products' AND op IN ('INSERT', 'UPDATE') AND json_valid(after) AND ltrim(after) LIKE '{%'),
pf AS (SELECT doc_id,
              arg_max_null(TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE), (ts, change_id))
                FILTER (WHERE json_exists(j, '$.price')) AS price,
              bool_or(json_exists(j, '$.price')) AS has_price,
              arg_max_null(TRY_CAST(json_extract_string(j, '$.stock') AS INTEGER), (ts, change_id))
                FILTER (WHERE json_exists(j, '$.stock')) AS stock,
              bool_or(json_exists(j, '$.stock')) AS has_stock,
              arg_max_null(json_extract_string(j, '$.category'), (ts, change_id))
                FILTER (WHERE json_exists(j, '$.category')) AS category,
              bool_or(json_exists(j, '$.category')) AS has_category,
              arg_max_null(TRY_CAST(json_extract_string(j, '$.is_available') AS BOOLEAN), (ts, change_id))
                FILTER (WHERE json_exists(j, '$.is_available')) AS is_available,
              bool_or(json_exists(j, '$.is_available')) AS has_is_available
       FROM pc GROUP BY doc_id),
b AS (SELECT product_id, any_value(CAST(price AS DOUBLE)) AS price, any_value(stock) AS stock,
             any_value(category) AS category, any_value(is_available) AS is_available FROM product_catalog GROUP BY 1)
SELECT coalesce(b.product_id, pf.doc_id) AS product_id,
       CASE WHEN coalesce(has_price, false) THEN pf.price ELSE b.price END AS price,
       CASE WHEN coalesce(has_stock, false) THEN pf.stock ELSE b.stock END AS stock,
       CASE WHEN coalesce(has_category, false) THEN pf.category ELSE b.category END AS category,
       CASE WHEN coalesce(has_is_available, false) THEN pf.is_available ELSE b.is_available END AS is_available,
       coalesce(has_price OR has_stock OR has_category OR has_is_available, false) AS patched
FROM b FULL OUTER JOIN pf ON b.product_id = pf.doc_id
"""
