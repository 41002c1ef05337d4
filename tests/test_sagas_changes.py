import pytest

from tessera.plans import changes, sagas
from tests.oracle import assert_matches

CASES = [
    (sagas.saga_compensation_plan, sagas.SAGA_COMPENSATION_PLAN_SQL),
    (sagas.saga_step_timeouts, sagas.SAGA_STEP_TIMEOUTS_SQL),
    (changes.versioned_upsert, changes.VERSIONED_UPSERT_SQL),
    (changes.snapshot_diff, changes.SNAPSHOT_DIFF_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def _brute_saga(events):
    state, applied = "INITIAL", 0
    for seq, ev in events:
        nxt = sagas.TRANSITIONS.get((state, ev))
        if nxt is None:
            return state, applied, seq, ev
        state, applied = nxt, applied + 1
    return state, applied, None, None


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_saga_replay_matches_brute_force(spark, sf, odd, which):
    base = sf if which == "sf" else odd
    rows = spark.read.parquet(f"{base}/saga_log.parquet").dropDuplicates(["saga_id", "sequence"]).collect()
    by = {}
    for r in rows:
        by.setdefault(r["saga_id"], []).append((r["sequence"], r["ts"], r["event_type"]))
    exp = {}
    for sid, evs in by.items():
        st, n, seq, ev = _brute_saga([(s, e) for s, _, e in sorted(evs)])
        exp[sid] = (st, st in sagas.TERMINAL, n, seq, ev)
    got = {r["saga_id"]: (r["final_state"], r["is_terminal"], r["events_applied"], r["illegal_sequence"],
                          r["illegal_event"]) for r in sagas.saga_state_replay(spark, base).collect()}
    assert got == exp


def _brute_cdc(rows):
    import json

    by = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["change_id"])):
        op = r["op"].strip().upper()
        img = None
        if op in ("INSERT", "UPDATE"):
            try:
                img = json.loads(r["after"]) if r["after"] is not None else None
            except ValueError:
                img = None
            if not isinstance(img, dict):
                continue
        elif op != "DELETE":
            continue
        st = by.setdefault(r["doc_id"], {"live": False, "fields": {}, "last": None})
        st["last"] = r["change_id"]
        if op == "DELETE":
            st["live"], st["fields"] = False, {}
        else:
            st["live"] = True
            for f in changes.PRODUCT_FIELDS:
                if f in img:
                    st["fields"][f] = img[f]
    return {d: (s["fields"].get("price"), s["fields"].get("stock"), s["fields"].get("category"),
                s["fields"].get("is_available"), s["last"]) for d, s in by.items() if s["live"]}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cdc_apply_matches_brute_force(spark, sf, odd, which):
    base = sf if which == "sf" else odd
    rows = [r for r in spark.read.parquet(f"{base}/change_feed.parquet").dropDuplicates(["change_id"]).collect()
            if r["source_table"] == "products"]
    exp = _brute_cdc(rows)
    got = {r["doc_id"]: (r["price"], r["stock"], r["category"], r["is_available"], r["last_change_id"])
           for r in changes.cdc_apply(spark, base).collect()}
    assert set(got) == set(exp)
    for k in exp:
        e, g = exp[k], got[k]
        assert (None if e[0] is None else float(e[0])) == g[0] and e[1:] == g[1:], (k, e, g)
