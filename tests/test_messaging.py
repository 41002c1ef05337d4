import pytest

from tessera.plans import messaging
from tests.oracle import assert_matches

CASES = [
    (messaging.batch_manifest, messaging.BATCH_MANIFEST_SQL),
    (messaging.load_distribution, messaging.LOAD_DISTRIBUTION_SQL),
    (messaging.message_dedup, messaging.MESSAGE_DEDUP_SQL),
    (messaging.retry_routing, messaging.RETRY_ROUTING_SQL),
    (messaging.late_record_audit, messaging.LATE_RECORD_AUDIT_SQL),
    (messaging.users_changelog_table, messaging.USERS_CHANGELOG_TABLE_SQL),
    (messaging.order_dead_letters, messaging.ORDER_DEAD_LETTERS_SQL),
    (messaging.lifecycle_event_ingest, messaging.LIFECYCLE_EVENT_INGEST_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_positions_survive_small_blocks(spark, sf):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.operators.sequence import position_in_partition, prior_max

    r = spark.read.parquet(f"{sf}/topic_records.parquet").dropDuplicates(["topic", "partition", "offset"])
    a = position_in_partition(r, ["topic", "partition"], "offset", block=7).select("topic", "partition", "offset", "n")
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    b = r.select("topic", "partition", "offset", F.row_number().over(w).alias("n"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    m = prior_max(r, ["topic", "partition"], "offset", "timestamp", "m", block=5).select("topic", "partition", "offset", "m")
    m2 = r.select("topic", "partition", "offset",
                  F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert m.exceptAll(m2).count() == 0 and m2.exceptAll(m).count() == 0
