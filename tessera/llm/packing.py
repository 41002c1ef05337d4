"""Packing documents into training sequences of a fixed length.

Documents are dealt to shards of about equal size by their hash and packed there, longest first. Open
sequences are ordered by the room they have left; the search starts at the first one with enough room
and goes on until the sequence takes no other document of the same source or of the same group of
duplicates, both kept as bitmaps. Documents longer than a sequence fill whole ones and leave a rest.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.simhash import near_duplicates
from tessera.sources.tables import read_table

CAPACITY, DOCS_PER_SHARD = 8192, 4096
PIECES = "sequence_id long, place int, doc_id long, doc_start long, doc_end long, source string"


def bits(values: pd.Series) -> list[int]:
    """One bit per value that occurs more than once; others and nulls can't conflict and get none."""
    shared = values.where(values.duplicated(keep=False) & values.notna())
    return [0 if code < 0 else 1 << code for code in pd.factorize(shared)[0].tolist()]


def pack(rows: pd.DataFrame, capacity: int) -> list[tuple[int, int, int, int]]:
    """(sequence, row, start, end) of every piece, sequences numbered from 0. ``rows`` needs ``size``,
    ``source`` and ``cluster``."""
    sizes, sources, clusters = rows["size"].tolist(), bits(rows["source"]), bits(rows["cluster"])
    pieces: list[tuple[int, int, int, int]] = []
    room: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    for row in sorted(range(len(sizes)), key=lambda r: -(sizes[r] % capacity)):
        whole, rest = divmod(sizes[row], capacity)
        for k in range(whole):
            pieces.append((len(held), row, k * capacity, (k + 1) * capacity))
            held.append((0, 0))
        if not rest:
            continue
        source, cluster = sources[row], clusters[row]
        at = bisect_left(room, (rest, -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & cluster):
            at += 1
        left, sequence = room.pop(at) if at < len(room) else (capacity, len(held))
        if sequence == len(held):
            held.append((0, 0))
        held[sequence] = held[sequence][0] | source, held[sequence][1] | cluster
        pieces.append((sequence, row, whole * capacity, sizes[row]))
        if left > rest:
            insort(room, (left - rest, sequence))
    return pieces


def pack_documents(docs: DataFrame, doc_id: Column, size: Column, source: Column, cluster: Column,
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: its sequence, its place there and the range it covers.

    Documents of size zero or null are in no sequence. Repeated rows are packed like any others.
    """
    rows = docs.select(doc_id.cast("long").alias("doc_id"), size.cast("long").alias("size"),
                       source.cast("string").alias("source"), cluster.alias("cluster"))
    shards = max(1, -(-docs.count() // DOCS_PER_SHARD))

    def packed(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "doc_id", "cluster"], ascending=False, ignore_index=True)
        found = pd.DataFrame(pack(shard, capacity), columns=["sequence", "row", "doc_start", "doc_end"])
        found["sequence_id"] = key[0] * 2**32 + found["sequence"]
        found["place"] = found.groupby("sequence").cumcount()
        found["doc_id"] = shard["doc_id"].astype("Int64").take(found["row"]).to_numpy()
        found["source"] = shard["source"].take(found["row"]).to_numpy()
        return found[["sequence_id", "place", "doc_id", "doc_start", "doc_end", "source"]]

    shard = F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards))
    return rows.withColumn("shard", shard).where("size > 0").groupBy("shard").applyInPandas(packed, PIECES)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Documents packed as the bytes of their UTF-8 text, the tokens of a byte-level model. Exact copies
    are one group of duplicates."""
    return pack_documents(docs, F.col("doc_id"), F.octet_length("text"), F.col("source"), F.xxhash64("text"))


def pack_raw_texts(docs: DataFrame) -> DataFrame:
    """Like ``pack_texts``, for texts that may hold near copies: these are one group of duplicates, too.

    Texts without words all have the same fingerprint, so only exact copies of them are a group.
    """
    keys = [F.col("doc_id"), F.octet_length("text").alias("size"), F.col("source"), F.xxhash64("text").alias("copy")]
    rows = near_duplicates(docs, keys, F.col("text"), shingle=3, max_bits=3)
    cluster = F.when(F.col("fingerprint") == 0, F.col("copy")).otherwise(F.col("component"))
    return pack_documents(rows, F.col("doc_id"), F.col("size"), F.col("source"), cluster)


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 8,192 bytes."""
    return pack_raw_texts(read_table(spark, base, "documents"))
