import datetime
from decimal import Decimal

import pytest

from tessera.plans import accounts
from tests.oracle import assert_matches

CASES = [
    (accounts.account_replay, accounts.ACCOUNT_REPLAY_SQL),
    (accounts.account_state_as_of, accounts.ACCOUNT_STATE_AS_OF_SQL),
    (accounts.top_accounts_by_balance, accounts.TOP_ACCOUNTS_BY_BALANCE_SQL),
    (accounts.account_snapshots, accounts.ACCOUNT_SNAPSHOTS_SQL),
    (accounts.transfer_legs, accounts.TRANSFER_LEGS_SQL),
    (accounts.account_ledger_projection, accounts.ACCOUNT_LEDGER_PROJECTION_SQL),
    (accounts.read_model_reconcile, accounts.READ_MODEL_RECONCILE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def _brute_guarded(rows):
    """Plain-Python replay of the guarded command rules, one account at a time."""
    out = {}
    for acc in sorted({r["aggregate_id"] for r in rows}):
        exists, status, bal = False, None, Decimal("0.00")
        for r in sorted((r for r in rows if r["aggregate_id"] == acc), key=lambda r: (r["ts"], r["event_id"])):
            kind, amt = r["event_type"], r["data"]["amount"]
            reason = None
            if kind == accounts.CREATED:
                if exists:
                    reason = accounts.ALREADY_CREATED
                else:
                    exists, status, bal = True, "ACTIVE", r["data"]["initial_balance"] or Decimal("0.00")
            elif kind in (accounts.DEPOSITED, accounts.WITHDRAWN, accounts.TRANSFERRED):
                if status != "ACTIVE":
                    reason = accounts.NOT_ACTIVE
                elif amt is None or amt <= 0:
                    reason = accounts.NOT_POSITIVE
                elif kind != accounts.DEPOSITED and amt > bal:
                    reason = accounts.INSUFFICIENT
                else:
                    bal = bal + amt if kind == accounts.DEPOSITED else bal - amt
            elif kind == accounts.CLOSED:
                if status != "ACTIVE":
                    reason = accounts.NOT_ACTIVE
                else:
                    status = "CLOSED"
            else:
                reason = accounts.UNKNOWN
            out[r["event_id"]] = (reason is None, reason, bal if exists else None)
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_guarded_replay_matches_brute_force(spark, sf, odd, which):
    base = sf if which == "sf" else odd
    raw = spark.read.parquet(f"{base}/account_events.parquet").dropDuplicates(["event_id"]).collect()
    exp = _brute_guarded(raw)
    got = {r["event_id"]: (r["accepted"], r["reason"], r["balance_after"])
           for r in accounts.guarded_account_replay(spark, base).collect()}
    assert got == exp


def test_snapshot_plus_tail_equals_replay(spark, sf):
    e = accounts.account_events(spark, sf)
    full = {r["aggregate_id"]: (r["balance"], r["status"], r["version"]) for r in accounts.replay(e).collect()}
    restored = {r["aggregate_id"]: (r["balance"], r["status"], r["version"])
                for r in accounts.restore(e, accounts.snapshots(e)).collect()}
    assert restored == full


def test_transfer_legs_net_to_zero(spark, sf):
    assert sum(r["net"] for r in accounts.transfer_legs(spark, sf).collect()) == 0


def test_state_as_of_excludes_later_events(spark, odd):
    cut = accounts.account_state_as_of(spark, odd, as_of=datetime.datetime(2000, 1, 1))
    assert cut.count() == 0
