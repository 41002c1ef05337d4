"""Table changes on plain parquet: ordered bulk actions per id and scripted upserts.

Each returns the next state as a DataFrame; the caller writes it as a new table version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tessera.operators.folds import ordered_fold


def bulk_apply(base: DataFrame, actions: DataFrame, id_col: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Apply ordered actions per id to ``base``: index replaces, create fails if present, update merges, delete removes.

    ``actions`` has (id, seq, action, <fields>); update merges its non-null
    fields. Returns (next state with ``id`` and ``fields``, per-action status).
    """
    b = base.select(F.col(id_col).alias("id"), F.lit(-1).cast("long").alias("seq"), F.lit("base").alias("action"),
                    *[F.col(f).cast("string").alias(f) for f in fields])
    a = actions.select(F.col(id_col).alias("id"), F.col("seq").cast("long"), "action",
                       *[F.col(f).cast("string").alias(f) for f in fields])
    schema = StructType([StructField("id", StringType()), StructField("seq", StringType()),
                         StructField("status", StringType()), StructField("final", BooleanType()),
                         *[StructField(f, StringType()) for f in fields]])

    def step(state, row):
        doc = state
        kind = row["action"]
        status = "ok"
        if kind == "base":
            doc = {f: row[f] for f in fields}
            status = None
        elif kind == "index":
            doc = {f: row[f] for f in fields}
        elif kind == "create":
            if doc is None:
                doc = {f: row[f] for f in fields}
            else:
                status = "conflict"
        elif kind == "update":
            if doc is None:
                status = "not_found"
            else:
                doc = {f: (row[f] if row[f] is not None else doc[f]) for f in fields}
        elif kind == "delete":
            status = "ok" if doc is not None else "not_found"
            doc = None
        else:
            status = "unknown_action"
        out = None if status is None else {"id": row["id"], "seq": str(row["seq"]), "status": status, "final": False,
                                           **{f: None for f in fields}}
        return doc, out

    def finish(key, doc):
        if doc is None:
            return None
        return {"id": key[0], "seq": None, "status": None, "final": True, **doc}

    folded = ordered_fold(b.unionByName(a), ["id"], ["seq"], lambda: None, step, schema, finish=finish)
    state = folded.where("final").select("id", *fields)
    status = folded.where(~F.col("final")).select("id", F.col("seq").cast("long").alias("seq"), "status")
    return state, status


def scripted_upsert(base: DataFrame, deltas: DataFrame, key: str, value: str, default: Column) -> DataFrame:
    """Add each key's summed deltas to its value; keys not in ``base`` are inserted with ``default`` unchanged."""
    d = deltas.groupBy(key).agg(F.sum(value).alias("_d"))
    j = base.join(d, key, "full")
    return j.select(key, F.when(F.col(value).isNull() & F.col("_d").isNotNull(), default)
                    .otherwise(F.col(value) + F.coalesce(F.col("_d"), F.lit(0))).alias(value))
