"""Event-sourced bank accounts: replay, time travel, snapshots, guarded commands, transfers, read models.

Events arrive as ``account_events``; rows equal in event_id are copies. Within
an account, events apply in (ts, event_id) order, and events before the first
ACCOUNT_CREATED are ignored.

The plain replay is not order dependent beyond resets: the balance is the last
creation's initial balance plus the signed amounts after it, and the status is
decided by the last creation or closure. It is therefore computed with
aggregations and one join, which combine map-side and need no per-account sort.
Guarded replay, where a rejection changes later results, uses an ordered fold.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, StringType, StructField, StructType)

from tessera.operators.dedup import last_by_key
from tessera.operators.folds import ordered_fold
from tessera.sources import versioned
from tessera.sources.folders import folder_names
from tessera.sources.tables import read_table

CREATED = "ACCOUNT_CREATED"
DEPOSITED = "MONEY_DEPOSITED"
WITHDRAWN = "MONEY_WITHDRAWN"
TRANSFERRED = "MONEY_TRANSFERRED"
CLOSED = "ACCOUNT_CLOSED"

MONEY = DecimalType(18, 2)

# Rejection messages of guarded command handling.
ALREADY_CREATED = "Account already created"
NOT_ACTIVE = "Account is not active"
NOT_POSITIVE = "Amount must be positive"
INSUFFICIENT = "Insufficient balance"
UNKNOWN = "Unknown event type"


def account_events(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """Account events with copies removed, flattened, with the (ts, event_id) order key ``ord``.

    ``where`` is applied before copies are removed (copies are identical rows), so it reaches the scan.
    """
    e = read_table(spark, base, "account_events")
    if where is not None:
        e = e.where(where)
    e = e.dropDuplicates(["event_id"])
    return e.select("event_id", "event_type", "aggregate_id", "ts", "version",
                    F.col("data.owner").alias("owner"), F.col("data.initial_balance").alias("initial_balance"),
                    F.col("data.amount").alias("amount"), F.col("data.target_id").alias("target_id"),
                    F.struct("ts", "event_id").alias("ord"))


def signed_amount(event_type: Column, amount: Column) -> Column:
    """Ledger effect of an event: deposits add, withdrawals and transfers subtract, null adds nothing."""
    a = F.coalesce(amount, F.lit(0).cast(MONEY))
    return (F.when(event_type == DEPOSITED, a).when(event_type.isin(WITHDRAWN, TRANSFERRED), -a)
             .otherwise(F.lit(0).cast(MONEY)))


def replay(events: DataFrame) -> DataFrame:
    """Fold each account's events into owner, balance, status, version and last event time."""
    is_created = F.col("event_type") == CREATED
    anchors = events.groupBy("aggregate_id").agg(
        F.min(F.when(is_created, F.col("ord"))).alias("first_created"),
        F.max_by(F.struct(F.col("ord").alias("ord"), "owner", "initial_balance"),
                 F.when(is_created, F.col("ord"))).alias("last_created"),
    ).where(F.col("first_created").isNotNull())
    applied = events.join(anchors, "aggregate_id").where(F.col("ord") >= F.col("first_created"))
    after_last = F.col("ord") > F.col("last_created.ord")
    life = F.col("event_type").isin(CREATED, CLOSED)
    folded = applied.groupBy("aggregate_id").agg(
        F.first("last_created").alias("lc"),
        F.sum(F.when(after_last, signed_amount(F.col("event_type"), F.col("amount")))).alias("delta"),
        F.max_by("event_type", F.when(life, F.col("ord"))).alias("life_event"),
        F.count(F.lit(1)).alias("version"),
        F.max("ord").alias("last"))
    balance = (F.coalesce(F.col("lc.initial_balance"), F.lit(0).cast(MONEY))
               + F.coalesce(F.col("delta"), F.lit(0).cast(MONEY)))
    return folded.select(
        "aggregate_id", F.col("lc.owner").alias("owner"), balance.cast(MONEY).alias("balance"),
        F.when(F.col("life_event") == CLOSED, "CLOSED").otherwise("ACTIVE").alias("status"),
        "version", F.col("last.ts").alias("last_event_time"))


def account_replay(spark: SparkSession, base: str) -> DataFrame:
    """Each account's balance, status and version, applying every event as recorded."""
    return replay(account_events(spark, base))


def account_state_as_of(spark: SparkSession, base: str,
                        as_of: datetime.datetime = datetime.datetime(2026, 3, 15)) -> DataFrame:
    """Time travel: each account's state from the events before ``as_of`` (UTC)."""
    e = account_events(spark, base, F.col("ts") < F.lit(as_of))
    return replay(e).select("aggregate_id", "balance", "status", "version")


def top_accounts_by_balance(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest replayed balance."""
    r = account_replay(spark, base)
    top = r.orderBy(F.col("balance").desc(), "aggregate_id").limit(k)
    w = Window.orderBy(F.col("balance").desc(), "aggregate_id")
    return top.select(F.row_number().over(w).alias("rank"), "aggregate_id", "balance")


def running_states(events: DataFrame) -> DataFrame:
    """Every applied event with the account's version, balance and status right after it."""
    is_created = F.col("event_type") == CREATED
    first = events.groupBy("aggregate_id").agg(F.min(F.when(is_created, F.col("ord"))).alias("first_created"))
    a = events.join(first.where(F.col("first_created").isNotNull()), "aggregate_id").where(
        F.col("ord") >= F.col("first_created"))
    w = Window.partitionBy("aggregate_id").orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    a = (a.withColumn("version", F.count(F.lit(1)).over(w))
          .withColumn("seg", F.sum(is_created.cast("int")).over(w)))
    ws = Window.partitionBy("aggregate_id", "seg").orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    delta = F.when(is_created, F.lit(0).cast(MONEY)).otherwise(signed_amount(F.col("event_type"), F.col("amount")))
    init = F.first(F.when(is_created, F.coalesce("initial_balance", F.lit(0).cast(MONEY)))).over(ws)
    life = F.last(F.when(F.col("event_type").isin(CREATED, CLOSED), F.col("event_type")), True).over(w)
    return a.select("aggregate_id", "event_id", "event_type", "ts", "version",
                    (init + F.sum(delta).over(ws)).cast(MONEY).alias("balance"),
                    F.when(life == CLOSED, "CLOSED").otherwise("ACTIVE").alias("status"))


def snapshots(events: DataFrame, every: int = 10) -> DataFrame:
    """A snapshot row after each applied event whose version is a multiple of ``every``, with that event's id."""
    s = running_states(events).where(F.col("version") % every == 0)
    return s.select("aggregate_id", "version", "balance", "status", F.col("ts").alias("snapshot_time"), "event_id")


def account_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Account snapshots every 10 applied events."""
    return snapshots(account_events(spark, base)).drop("event_id")


def since_snapshots(events: DataFrame, snaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events after each account's latest snapshot, and per account how many versions they leave out.

    The snapshot itself stands before them as a creation with its balance, followed by a closure if it was closed.
    """
    latest = last_by_key(snaps, ["aggregate_id"], ["version"])
    closed = F.col("status") == "CLOSED"
    # The creation sorts before every event of its time, the closure in the place of the snapshot's event.
    created = F.struct(F.lit(CREATED).alias("event_type"), F.lit("").alias("event_id"))
    started = latest.select("aggregate_id", F.col("snapshot_time").alias("ts"), F.col("balance").alias("initial_balance"), F.inline(
        F.when(closed, F.array(created, F.struct(F.lit(CLOSED).alias("event_type"), "event_id"))).otherwise(F.array(created))))
    after = latest.select("aggregate_id", F.struct(F.col("snapshot_time").alias("ts"), "event_id").alias("taken"))
    tail = events.join(after, "aggregate_id", "left").where(F.col("taken").isNull() | (F.col("ord") > F.col("taken"))).drop("taken")
    skipped = latest.select("aggregate_id", (F.col("version") - F.when(closed, 2).otherwise(1)).alias("skipped"))
    return tail.unionByName(started.withColumn("ord", F.struct("ts", "event_id")), allowMissingColumns=True), skipped


def _with_skipped(states: DataFrame, skipped: DataFrame) -> DataFrame:
    joined = states.join(skipped, "aggregate_id", "left")
    return joined.withColumn("version", F.col("version") + F.coalesce("skipped", F.lit(0))).drop("skipped")


def restore(events: DataFrame, snaps: DataFrame) -> DataFrame:
    """Current state from the latest snapshots plus the events after them; accounts without one are replayed in full."""
    tail, skipped = since_snapshots(events, snaps)
    return _with_skipped(replay(tail), skipped).select("aggregate_id", "balance", "status", "version")


def append_snapshots(events: DataFrame, path: str, every: int = 10) -> None:
    """Add the snapshots that are due since the last call to the table at ``path``, replaying only later events."""
    spark = events.sparkSession
    if not folder_names(spark, path, "part-"):
        snapshots(events, every).write.parquet(path)
        return
    tail, skipped = since_snapshots(events, spark.read.parquet(path))
    states = _with_skipped(running_states(tail), skipped).where((F.col("version") % every == 0) & (F.col("event_id") != ""))
    known = spark.read.parquet(path).select("aggregate_id", "version")
    states.select("aggregate_id", "version", "balance", "status", F.col("ts").alias("snapshot_time"), "event_id").join(
        known, ["aggregate_id", "version"], "left_anti").write.mode("append").parquet(path)


def update_ledger(events: DataFrame, arrived: DataFrame, table: str) -> None:
    """Bring the stored read model ``table/accounts`` and its ``table/ledger`` up to date for the accounts of ``arrived``.

    Both are tables with versions. ``events`` holds everything so far; only the touched accounts are worked out again,
    so events may come late, twice or in any order.
    """
    touched = events.join(arrived.select("aggregate_id").distinct(), "aggregate_id", "left_semi")
    accounts, ledger = ledger_projection(touched)
    versioned.change(events.sparkSession, f"{table}/accounts", "aggregate_id", accounts)
    versioned.change(events.sparkSession, f"{table}/ledger", "event_id", ledger)


_GUARD_SCHEMA = StructType([
    StructField("event_id", StringType()), StructField("aggregate_id", StringType()),
    StructField("event_type", StringType()), StructField("accepted", BooleanType()),
    StructField("reason", StringType()), StructField("balance_after", DecimalType(18, 2)),
])


def _guard_step(state, row):
    exists, status, balance = state
    kind, amount = row["event_type"], row["amount"]
    amount = None if amount is None or (isinstance(amount, float) and amount != amount) else Decimal(amount)
    reason = None
    if kind == CREATED:
        if exists:
            reason = ALREADY_CREATED
        else:
            init = row["initial_balance"]
            ok_init = init is not None and not (isinstance(init, float) and init != init)
            exists, status, balance = True, "ACTIVE", Decimal(init) if ok_init else Decimal("0.00")
    elif kind in (DEPOSITED, WITHDRAWN, TRANSFERRED):
        if status != "ACTIVE":
            reason = NOT_ACTIVE
        elif amount is None or amount <= 0:
            reason = NOT_POSITIVE
        elif kind != DEPOSITED and amount > balance:
            reason = INSUFFICIENT
        else:
            balance = balance + amount if kind == DEPOSITED else balance - amount
    elif kind == CLOSED:
        if status != "ACTIVE":
            reason = NOT_ACTIVE
        else:
            status = "CLOSED"
    else:
        reason = UNKNOWN
    out = {"event_id": row["event_id"], "aggregate_id": row["aggregate_id"], "event_type": kind,
           "accepted": reason is None, "reason": reason, "balance_after": balance if exists else None}
    return (exists, status, balance), out


def guarded_replay(events: DataFrame) -> DataFrame:
    """Events replayed as commands: rejected ones (inactive, non-positive, overdrawing) change nothing."""
    e = events.select("aggregate_id", "ts", "event_id", "event_type", "amount", "initial_balance")
    return ordered_fold(e, ["aggregate_id"], ["ts", "event_id"], lambda: (False, None, Decimal("0.00")),
                        _guard_step, _GUARD_SCHEMA)


def guarded_account_replay(spark: SparkSession, base: str) -> DataFrame:
    """Each account event replayed as a guarded command, with its decision and the balance after it."""
    return guarded_replay(account_events(spark, base))


def transfer_legs(spark: SparkSession, base: str) -> DataFrame:
    """Each transfer as a debit and a credit leg that sum to zero, netted per account."""
    e = account_events(spark, base, (F.col("event_type") == TRANSFERRED) & (F.col("data.amount") > 0)
                       & F.col("data.target_id").isNotNull())
    legs = e.select(F.explode(F.array(
        F.struct(F.col("aggregate_id").alias("account_id"), (-F.col("amount")).cast(MONEY).alias("leg")),
        F.struct(F.col("target_id").alias("account_id"), F.col("amount").cast(MONEY).alias("leg")))).alias("l")
    ).select("l.*")
    zero = F.lit(0).cast(MONEY)
    g = legs.groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(F.col("leg") < 0, F.col("leg"))), zero).cast(MONEY).alias("debits"),
        F.coalesce(F.sum(F.when(F.col("leg") > 0, F.col("leg"))), zero).cast(MONEY).alias("credits"),
        F.count(F.lit(1)).alias("legs"))
    return g.select("account_id", "debits", "credits", (F.col("credits") + F.col("debits")).cast(MONEY).alias("net"),
                    "legs")


def ledger_projection(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(read model per account, ledger rows) from events at or after the first creation."""
    is_created = F.col("event_type") == CREATED
    first = events.groupBy("aggregate_id").agg(F.min(F.when(is_created, F.col("ord"))).alias("first_created"))
    a = events.join(first.where(F.col("first_created").isNotNull()), "aggregate_id").where(
        F.col("ord") >= F.col("first_created"))
    entry = F.col("event_type").isin(DEPOSITED, WITHDRAWN, TRANSFERRED) & F.col("amount").isNotNull()
    ledger = a.where(entry).select("aggregate_id", "event_id", "ts", "event_type",
                                   signed_amount(F.col("event_type"), F.col("amount")).alias("entry"))
    model = a.groupBy("aggregate_id").agg(
        F.min_by("initial_balance", F.when(is_created, F.col("ord"))).alias("init"),
        F.sum(F.when(entry, signed_amount(F.col("event_type"), F.col("amount")))).alias("entries"),
        F.count_if(entry).alias("transactions"),
        F.max("ord").alias("last"),
        F.max(F.col("event_type") == CLOSED).alias("closed"))
    zero = F.lit(0).cast(MONEY)
    read_model = model.select(
        "aggregate_id",
        (F.coalesce("init", zero) + F.coalesce("entries", zero)).cast(MONEY).alias("balance"),
        "transactions", F.col("last.ts").alias("last_updated"),
        F.when(F.col("closed"), "CLOSED").otherwise("ACTIVE").alias("status"))
    return read_model, ledger


def account_ledger_projection(spark: SparkSession, base: str) -> DataFrame:
    """Read model per account: balance, transaction count, last update and status."""
    return ledger_projection(account_events(spark, base))[0]


def read_model_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Accounts whose replayed balance differs from the naive ledger sum, or that exist in one model only."""
    e = account_events(spark, base)
    write = replay(e).select("aggregate_id", F.col("balance").alias("write_balance"))
    zero = F.lit(0).cast(MONEY)
    effect = F.coalesce(F.col("initial_balance"), zero) + signed_amount(F.col("event_type"), F.col("amount"))
    read = e.groupBy("aggregate_id").agg(F.sum(effect).cast(MONEY).alias("read_balance"))
    j = write.join(read, "aggregate_id", "full")
    diff = (F.col("read_balance") - F.col("write_balance")).cast(MONEY)
    return j.where(F.col("write_balance").isNull() | F.col("read_balance").isNull() | (diff != 0)).select(
        "aggregate_id", "write_balance", "read_balance", diff.alias("diff"))


# Reference SQL (DuckDB) for some of the jobs above; tests compare the jobs with it.
# The fold is written with running window sums here, independently of the aggregation plan above.
EVENTS_SQL = """
WITH e AS (
  SELECT event_id, event_type, aggregate_id, ts, data.owner AS owner, data.initial_balance AS init,
         data.amount AS amount, data.target_id AS target_id
  FROM account_events {where} QUALIFY row_number() OVER (PARTITION BY event_id) = 1
), o AS (
  SELECT *, sum(CASE WHEN event_type = 'ACCOUNT_CREATED' THEN 1 ELSE 0 END)
              OVER (PARTITION BY aggregate_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS seg,
         CASE WHEN event_type = 'MONEY_DEPOSITED' THEN coalesce(amount, 0)
              WHEN event_type IN ('MONEY_WITHDRAWN', 'MONEY_TRANSFERRED') THEN -coalesce(amount, 0) ELSE 0 END AS signed
  FROM e
), a AS (SELECT * FROM o WHERE seg > 0)
"""

REPLAY_SQL = EVENTS_SQL + """
, f AS (
  SELECT aggregate_id, max(seg) AS ms, count(*) AS version, max(ts) AS last_event_time,
         arg_max(event_type, (ts, event_id)) FILTER (WHERE event_type IN ('ACCOUNT_CREATED', 'ACCOUNT_CLOSED')) AS life
  FROM a GROUP BY aggregate_id
), b AS (
  SELECT a.aggregate_id,
         arg_max(owner, (ts, event_id)) FILTER (WHERE event_type = 'ACCOUNT_CREATED') AS owner,
         coalesce(arg_max(init, (ts, event_id)) FILTER (WHERE event_type = 'ACCOUNT_CREATED'), 0)
           + sum(signed) FILTER (WHERE seg = f.ms) AS balance
  FROM a JOIN f USING (aggregate_id) GROUP BY a.aggregate_id
), r AS (
  SELECT aggregate_id, owner, CAST(balance AS DECIMAL(18, 2)) AS balance,
         CASE WHEN life = 'ACCOUNT_CLOSED' THEN 'CLOSED' ELSE 'ACTIVE' END AS status, version, last_event_time
  FROM b JOIN f USING (aggregate_id)
)
"""

ACCOUNT_REPLAY_SQL = REPLAY_SQL.format(where="") + "SELECT * FROM r"

ACCOUNT_STATE_AS_OF_SQL = (REPLAY_SQL.format(where="WHERE ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'")
                           + "SELECT aggregate_id, balance, status, version FROM r")

TOP_ACCOUNTS_BY_BALANCE_SQL = REPLAY_SQL.format(where="") + """
SELECT CAST(row_number() OVER (ORDER BY balance DESC, aggregate_id) AS INTEGER) AS rank, aggregate_id, balance
FROM r ORDER BY balance DESC, aggregate_id LIMIT 10
"""

ACCOUNT_SNAPSHOTS_SQL = EVENTS_SQL.format(where="") + """
, s AS (
  SELECT *, row_number() OVER (PARTITION BY aggregate_id ORDER BY ts, event_id) AS version,
         sum(CASE WHEN event_type = 'ACCOUNT_CREATED' THEN coalesce(init, 0) ELSE signed END)
           OVER (PARTITION BY aggregate_id, seg ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS balance,
         last_value(CASE WHEN event_type IN ('ACCOUNT_CREATED', 'ACCOUNT_CLOSED') THEN event_type END IGNORE NULLS)
           OVER (PARTITION BY aggregate_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS life
  FROM a
)
SELECT aggregate_id, version, CAST(balance AS DECIMAL(18, 2)) AS balance,
       CASE WHEN life = 'ACCOUNT_CLOSED' THEN 'CLOSED' ELSE 'ACTIVE' END AS status, ts AS snapshot_time
FROM s WHERE version % 10 = 0
"""

TRANSFER_LEGS_SQL = EVENTS_SQL.format(where="") + """
, legs AS (
  SELECT aggregate_id AS account_id, -amount AS leg FROM e
  WHERE event_type = 'MONEY_TRANSFERRED' AND amount > 0 AND target_id IS NOT NULL
  UNION ALL
  SELECT target_id, amount FROM e WHERE event_type = 'MONEY_TRANSFERRED' AND amount > 0 AND target_id IS NOT NULL
)
SELECT account_id, CAST(coalesce(sum(leg) FILTER (WHERE leg < 0), 0) AS DECIMAL(18, 2)) AS debits,
       CAST(coalesce(sum(leg) FILTER (WHERE leg > 0), 0) AS DECIMAL(18, 2)) AS credits,
       CAST(sum(leg) AS DECIMAL(18, 2)) AS net, count(*) AS legs
FROM legs GROUP BY account_id
"""

ACCOUNT_LEDGER_PROJECTION_SQL = EVENTS_SQL.format(where="") + """
SELECT aggregate_id,
       CAST(coalesce(arg_min(init, (ts, event_id)) FILTER (WHERE event_type = 'ACCOUNT_CREATED'), 0)
            + coalesce(sum(signed) FILTER (WHERE event_type IN ('MONEY_DEPOSITED', 'MONEY_WITHDRAWN', 'MONEY_TRANSFERRED')
                                            AND amount IS NOT NULL), 0) AS DECIMAL(18, 2)) AS balance,
       count(*) FILTER (WHERE event_type IN ('MONEY_DEPOSITED', 'MONEY_WITHDRAWN', 'MONEY_TRANSFERRED')
                        AND amount IS NOT NULL) AS transactions,
       max(ts) AS last_updated,
       CASE WHEN bool_or(event_type = 'ACCOUNT_CLOSED') THEN 'CLOSED' ELSE 'ACTIVE' END AS status
FROM a GROUP BY aggregate_id
"""

READ_MODEL_RECONCILE_SQL = REPLAY_SQL.format(where="") + """
, rm AS (SELECT aggregate_id, CAST(sum(coalesce(init, 0) + signed) AS DECIMAL(18, 2)) AS read_balance
         FROM o GROUP BY aggregate_id)
SELECT coalesce(r.aggregate_id, rm.aggregate_id) AS aggregate_id, r.balance AS write_balance, rm.read_balance,
       CAST(rm.read_balance - r.balance AS DECIMAL(18, 2)) AS diff
FROM r FULL OUTER JOIN rm ON r.aggregate_id = rm.aggregate_id
WHERE r.balance IS NULL OR rm.read_balance IS NULL OR rm.read_balance <> r.balance
"""
