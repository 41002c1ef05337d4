import pytest

from tessera.plans import messaging
from tests.oracle import assert_matches

CASES = [
    (messaging.consumer_lag, messaging.CONSUMER_LAG_SQL),
    (messaging.offset_replay, messaging.OFFSET_REPLAY_SQL),
    (messaging.strict_schema_check, messaging.STRICT_SCHEMA_CHECK_SQL),
    (messaging.order_stream_ingest, messaging.ORDER_STREAM_INGEST_SQL),
    (messaging.keyed_partition_sink, messaging.KEYED_PARTITION_SINK_SQL),
    (messaging.json_schema_profile, messaging.JSON_SCHEMA_PROFILE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)
