"""Snapshots, ledgers, alert notifications and staff extracts, each kept up to date in several runs."""

import datetime as dt

from pyspark.sql import functions as F
from tests.oracle import assert_matches

from tessera.plans import accounts, customers
from tessera.sources import versioned


def halves(events):
    cut = events.agg(F.percentile_approx(F.unix_micros("ts"), 0.5)).first()[0]
    return events.where(F.unix_micros("ts") <= F.lit(cut))


def test_snapshots_grow_and_restore(spark, sf, scratch_dir):
    events, path = accounts.account_events(spark, sf), f"{scratch_dir}/snapshots"
    for known in (halves(events), events, events):
        accounts.append_snapshots(known, path)
    stored = sorted(map(str, spark.read.parquet(path).collect()))
    assert stored == sorted(map(str, accounts.snapshots(events).collect())) and stored
    full = accounts.replay(events).select("aggregate_id", "balance", "status", "version")
    assert sorted(map(tuple, accounts.restore(events, spark.read.parquet(path)).collect())) == sorted(map(tuple, full.collect()))
    tail, _ = accounts.since_snapshots(events, spark.read.parquet(path))
    assert tail.count() < events.count()


def test_ledger_follows_new_events(spark, sf, scratch_dir):
    events, table = accounts.account_events(spark, sf), f"{scratch_dir}/ledger"
    first = halves(events)
    accounts.update_ledger(first, first, table)
    late = events.join(first.select("event_id"), "event_id", "left_anti")
    for _ in range(2):
        accounts.update_ledger(events, late, table)
    for name, want in zip(("accounts", "ledger"), accounts.ledger_projection(events)):
        got = versioned.read_version(spark, f"{table}/{name}", versioned.latest(spark, f"{table}/{name}"))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_staff_see_their_region(spark, sf, odd):
    for base in (sf, odd):
        assert_matches(customers.row_security_extract(spark, base), customers.ROW_SECURITY_EXTRACT_SQL, base)
