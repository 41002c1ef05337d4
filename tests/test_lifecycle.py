import pytest

from tessera.plans import lifecycle
from tests.oracle import assert_matches

CASES = [
    (lifecycle.order_projection, lifecycle.ORDER_PROJECTION_SQL),
    (lifecycle.refund_match, lifecycle.REFUND_MATCH_SQL),
    (lifecycle.inventory_reservation, lifecycle.INVENTORY_RESERVATION_SQL),
    (lifecycle.expired_notification_purge, lifecycle.EXPIRED_NOTIFICATION_PURGE_SQL),
    (lifecycle.notification_inbox, lifecycle.NOTIFICATION_INBOX_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_incremental_projection_equals_rebuild(spark, sf):
    from pyspark.sql import functions as F

    from tessera.sources import topics as T

    ev = lifecycle.order_events(T.topic_records(spark, sf))
    cut = ev.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    old = lifecycle.projection_state(ev.where(F.unix_micros("timestamp") <= cut))
    new = lifecycle.projection_state(ev.where(F.unix_micros("timestamp") > cut))
    inc = lifecycle.projection_rows(lifecycle.merge_projection_states(old, new))
    full = lifecycle.projection_rows(lifecycle.projection_state(ev))
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
