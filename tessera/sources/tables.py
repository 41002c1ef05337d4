"""Parquet table loading.

Every table is one parquet dataset ``<base>/<name>.parquet``. Reading through
``spark.read.parquet`` keeps filter pushdown and column pruning intact; callers
select what they need and Catalyst trims the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "topic_records", "app_logs", "raw_lines", "metric_samples", "account_events", "saga_log",
    "product_catalog", "user_events", "service_areas", "change_feed", "house_listings",
    "customer_profiles",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load table ``name`` from folder ``base``.

    Every job defines its days, hours and calendar buckets in UTC, so the
    session time zone is pinned to UTC here before any plan is built.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(base, name))
