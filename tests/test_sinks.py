"""Sinks write exactly the rows of their jobs, laid out as promised."""

import datetime
import os

import pytest

from pyspark.sql import functions as F

from tessera.plans import messaging, orders
from tessera.sources import topics as T
from tessera.sources.folders import latest_run


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compaction_keeps_rows_and_bounds_files(spark, sf, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    df = messaging.compact_small_files(spark, sf)
    messaging.compact_files(df, path, max_rows=500)
    with pytest.raises(FileExistsError):
        messaging.compact_files(df, path, max_rows=500)
    back = spark.read.parquet(path)
    assert _rows(back.select(*df.columns)) == _rows(df)
    for day in os.listdir(path):
        if day.startswith("day="):
            for f in os.listdir(os.path.join(path, day)):
                if f.endswith(".parquet"):
                    assert spark.read.parquet(os.path.join(path, day, f)).count() <= 500


def test_refused_orders_and_lifecycle_events_are_written(spark, sf, scratch_dir):
    records = T.topic_records(spark, sf)
    created = T.created_order_records(records)
    nameless = created.where("order_id IS NULL").select("partition", "offset").distinct().count()
    valid, refused, events = (os.path.join(scratch_dir, n) for n in ("valid", "refused", "events"))
    for _ in range(2):
        orders.write_enriched(records, valid, refused)
        messaging.write_lifecycle_events(messaging.lifecycle_event_ingest(spark, sf), events)
        good, bad = (spark.read.parquet(latest_run(spark, p)) for p in (valid, refused))
        assert sorted(map(str, good.collect())) == sorted(map(str, orders.order_enrichment(spark, sf).collect()))
        assert bad.where("error = 'missing_order_id'").count() == nameless > 0
        assert good.count() + bad.count() - nameless == T.created_orders(records).count()
        want = messaging.lifecycle_event_ingest(spark, sf)
        got = spark.read.parquet(latest_run(spark, events)).select(want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_keyed_sink_keeps_each_order_in_one_file_in_sequence(spark, sf, scratch_dir):
    path = os.path.join(scratch_dir, "keyed")
    df = messaging.keyed_partition_sink(spark, sf)
    messaging.write_keyed(df, path, "order_id", "seq", 4)
    back = spark.read.parquet(path).withColumn("file", F.input_file_name())
    files = back.groupBy("order_id").agg(F.countDistinct("file").alias("n"))
    assert files.where("n > 1").count() == 0
    for f in [r["file"] for r in back.select("file").distinct().collect()]:
        part = spark.read.parquet(f).collect()
        last = {}
        for r in part:
            assert r["seq"] > last.get(r["order_id"], 0)
            last[r["order_id"]] = r["seq"]


def test_dead_letters_and_valid_rows_cover_created_and_malformed_input(spark, sf):
    valid = messaging.order_stream_ingest(spark, sf).count()
    dead = messaging.order_dead_letters(spark, sf).count()
    r = T.with_json(T.distinct_records(T.topic_records(spark, sf)).where(F.col("topic") == "orders"))
    created_or_bad = r.where(~F.col("is_obj") | (T.J.get_str(F.col("v"), "eventType") == "ORDER_CREATED")).count()
    assert valid + dead == created_or_bad


def test_fanout_outputs_commit_together(spark, sf, scratch_dir):
    from tessera.plans import orders

    path = os.path.join(scratch_dir, "fanout")
    df = orders.conditional_order_fanout(spark, sf)
    orders.write_fanout(df, path)
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
    assert _rows(spark.read.parquet(path).select(*df.columns)) == _rows(df)


def test_catalog_ingest_dry_run_writes_nothing(spark, sf, scratch_dir):
    from tessera.plans import search

    ok_path, bad_path = os.path.join(scratch_dir, "ok"), os.path.join(scratch_dir, "bad")
    ok, bad = search.run_catalog_ingest(search.products(spark, sf), ok_path, bad_path, dry_run=True)
    assert not os.path.exists(ok_path) and not os.path.exists(bad_path)
    search.run_catalog_ingest(search.products(spark, sf), ok_path, bad_path)
    assert _rows(spark.read.parquet(ok_path)) == _rows(ok)
    assert _rows(spark.read.parquet(bad_path)) == _rows(bad)
    assert {r["reason"] for r in bad.collect()} <= {"missing_name", "missing_price"}
