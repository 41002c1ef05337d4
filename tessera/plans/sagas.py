"""Order sagas replayed from their log: state machine, compensation plans and step timeouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from tessera.operators.folds import ordered_fold
from tessera.sources.tables import read_table

# Saga state machine: (state, event) -> next state. Unlisted pairs are illegal.
TRANSITIONS = {
    ("INITIAL", "START"): "EXECUTING",
    ("EXECUTING", "SUCCESS"): "EXECUTING",
    ("EXECUTING", "COMPLETE"): "COMPLETED",
    ("EXECUTING", "FAIL"): "COMPENSATING",
    ("EXECUTING", "TIMEOUT"): "COMPENSATING",
    ("COMPENSATING", "COMPENSATE_SUCCESS"): "COMPENSATING",
    ("COMPENSATING", "COMPENSATE_COMPLETE"): "COMPENSATED",
    ("COMPENSATING", "COMPENSATE_FAIL"): "FAILED",
}
TERMINAL = ("COMPLETED", "COMPENSATED", "FAILED")

# Undo command of each completed saga step.
COMPENSATIONS = {
    "PREPARE_SHIPPING": "CancelShipping",
    "RESERVE_INVENTORY": "ReleaseInventory",
    "PROCESS_PAYMENT": "RefundPayment",
    "CREATE_ORDER": "CancelOrder",
}

REPLY_EVENTS = ("SUCCESS", "FAIL", "TIMEOUT")


def saga_rows(spark: SparkSession, base: str) -> DataFrame:
    """The saga log with repeated rows removed (rows equal in saga_id and sequence are copies)."""
    return read_table(spark, base, "saga_log").dropDuplicates(["saga_id", "sequence"])


_REPLAY_SCHEMA = StructType([
    StructField("saga_id", StringType()), StructField("final_state", StringType()),
    StructField("is_terminal", BooleanType()), StructField("events_applied", IntegerType()),
    StructField("illegal_sequence", IntegerType()), StructField("illegal_event", StringType()),
])


def _replay_step(state, row):
    cur, applied, bad_seq, bad_event = state
    if bad_seq is None:
        nxt = TRANSITIONS.get((cur, row["event_type"]))
        if nxt is None:
            bad_seq, bad_event = int(row["sequence"]), row["event_type"]
        else:
            cur, applied = nxt, applied + 1
    return (cur, applied, bad_seq, bad_event), None


def _replay_finish(key, state):
    cur, applied, bad_seq, bad_event = state
    return {"saga_id": key[0], "final_state": cur, "is_terminal": cur in TERMINAL, "events_applied": applied,
            "illegal_sequence": bad_seq, "illegal_event": bad_event}


def replay_sagas(log: DataFrame) -> DataFrame:
    """Each saga's final state, applied event count and first illegal event (replay stops there)."""
    rows = log.select("saga_id", "sequence", "ts", "event_type")
    return ordered_fold(rows, ["saga_id"], ["sequence", "ts"], lambda: ("INITIAL", 0, None, None),
                        _replay_step, _REPLAY_SCHEMA, finish=_replay_finish)


def saga_state_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay every saga through the state machine."""
    return replay_sagas(saga_rows(spark, base))


def compensation_plan(log: DataFrame) -> DataFrame:
    """For failed sagas, the undo command of each completed step, most recent first."""
    fail_at = log.where(F.col("event_type").isin("FAIL", "TIMEOUT")).groupBy("saga_id").agg(
        F.min("sequence").alias("fail_seq"))
    done = (log.where((F.col("event_type") == "SUCCESS") & F.col("step").isNotNull())
               .join(fail_at, "saga_id").where(F.col("sequence") < F.col("fail_seq"))
               .groupBy("saga_id", "step").agg(F.max("sequence").alias("seq")))
    cmd = F.create_map(*[x for kv in COMPENSATIONS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    w = Window.partitionBy("saga_id").orderBy(F.col("seq").desc())
    return done.select("saga_id", F.row_number().over(w).alias("ordinal"), "step",
                       F.element_at(cmd, F.col("step")).alias("command"))


def saga_compensation_plan(spark: SparkSession, base: str) -> DataFrame:
    """Undo commands for failed sagas in reverse completion order."""
    return compensation_plan(saga_rows(spark, base))


def step_timeouts(log: DataFrame, limit_s: int = 30) -> DataFrame:
    """Saga steps never answered, or answered more than ``limit_s`` seconds after they began."""
    w = Window.partitionBy("saga_id").orderBy("sequence")
    r = log.withColumn("began", F.lag("ts").over(w)).where(F.col("step").isNotNull())
    is_reply = F.col("event_type").isin(*REPLY_EVENTS)
    g = r.groupBy("saga_id", "step").agg(
        F.min_by(F.struct(F.col("began").alias("began_at"), F.col("ts").alias("replied_at")),
                 F.when(is_reply, F.col("sequence"))).alias("reply"),
        F.min_by(F.col("began"), F.when(F.col("event_type") == "PENDING", F.col("sequence"))).alias("pending_began"),
        F.max(F.col("event_type") == "PENDING").alias("has_pending"))
    late = (F.unix_micros("reply.replied_at") - F.unix_micros("reply.began_at")) > limit_s * 1_000_000
    unanswered = F.col("reply").isNull() & F.coalesce(F.col("has_pending"), F.lit(False))
    out = g.where(unanswered | (F.col("reply").isNotNull() & F.coalesce(late, F.lit(False))))
    return out.select("saga_id", "step",
                      F.when(F.col("reply").isNull(), F.col("pending_began")).otherwise(F.col("reply.began_at"))
                       .alias("began_at"),
                      F.col("reply.replied_at").alias("replied_at"), F.lit(True).alias("timed_out"))


def saga_step_timeouts(spark: SparkSession, base: str) -> DataFrame:
    """Saga steps still unanswered 30 seconds after they began."""
    return step_timeouts(saga_rows(spark, base))


# Reference SQL (DuckDB) for some of the jobs above; tests compare the jobs with it.
SAGA_ROWS_SQL = "WITH l AS (SELECT DISTINCT * FROM saga_log)\n"

SAGA_COMPENSATION_PLAN_SQL = SAGA_ROWS_SQL + """
, f AS (SELECT saga_id, min(sequence) AS fs FROM l WHERE event_type IN ('FAIL', 'TIMEOUT') GROUP BY 1),
d AS (SELECT l.saga_id, step, max(sequence) AS seq FROM l JOIN f USING (saga_id)
      WHERE event_type = 'SUCCESS' AND step IS NOT NULL AND sequence < fs GROUP BY 1, 2)
SELECT saga_id, CAST(row_number() OVER (PARTITION BY saga_id ORDER BY seq DESC) AS INTEGER) AS ordinal, step,
       CASE step WHEN 'PREPARE_SHIPPING' THEN 'CancelShipping' WHEN 'RESERVE_INVENTORY' THEN 'ReleaseInventory'
                 WHEN 'PROCESS_PAYMENT' THEN 'RefundPayment' WHEN 'CREATE_ORDER' THEN 'CancelOrder' END AS command
FROM d
"""

SAGA_STEP_TIMEOUTS_SQL = SAGA_ROWS_SQL + """
, b AS (SELECT *, lag(ts) OVER (PARTITION BY saga_id ORDER BY sequence) AS began FROM l),
r AS (SELECT saga_id, step, arg_min(began, sequence) AS began_at, arg_min(ts, sequence) AS replied_at
      FROM b WHERE step IS NOT NULL AND event_type IN ('SUCCESS', 'FAIL', 'TIMEOUT') GROUP BY 1, 2),
p AS (SELECT saga_id, step, arg_min(began, sequence) AS began_at FROM b
      WHERE step IS NOT NULL AND event_type = 'PENDING' GROUP BY 1, 2)
SELECT coalesce(r.saga_id, p.saga_id) AS saga_id, coalesce(r.step, p.step) AS step,
       CASE WHEN r.saga_id IS NULL THEN p.began_at ELSE r.began_at END AS began_at, r.replied_at, true AS timed_out
FROM r FULL OUTER JOIN p ON r.saga_id = p.saga_id AND r.step = p.step
WHERE (r.saga_id IS NULL) OR (epoch_us(r.replied_at) - epoch_us(r.began_at) > 30000000)
"""
