"""Removal of passages that an earlier document holds already, word for word.

Every run of ``WINDOW`` words is named after the smallest hash of the ten-word groups inside it, so equal
runs have equal names wherever they stand. Names that occur in one document only are done with. Of the
stretches around the others, one that an earlier document has in full goes at once. The rest, one for
each different content, are sent to the shard of their name, where a compressed full-text index over them
is searched backwards for every run, ten words a step, and tells the earliest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fm_index import FmIndex
from tessera.sources.tables import read_table

WINDOW, GROUP = 50, 10
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NO_ID = 2**63 - 1
KEY = ["_doc", "_text"]


def word_groups(text: str | None) -> np.ndarray:
    """A 64-bit hash for each ``GROUP`` consecutive words; words end at ASCII white space."""
    words = (text or "").encode().split()
    if len(words) < WINDOW:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    groups = np.zeros(len(words) - GROUP + 1, dtype=np.uint64)
    for i in range(GROUP):
        groups = groups * FACTOR + hashes[i:i + len(groups)]
    return (groups ^ groups >> np.uint64(29)) * FACTOR


def window_names(groups: np.ndarray) -> np.ndarray:
    """The smallest group hash inside each window."""
    span, names = 1, groups
    while 2 * span <= WINDOW - GROUP + 1:
        names = np.minimum(names[:-span], names[span:])
        span *= 2
    rest = WINDOW - GROUP + 1 - span
    return np.minimum(names[:len(names) - rest], names[rest:]) if rest else names


def packed(groups: np.ndarray) -> bytes:
    """The lower six bytes of each hash: enough to tell groups apart within one shard."""
    return groups.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(groups: bytes) -> np.ndarray:
    full = np.zeros((len(groups) // 6, 8), dtype=np.uint8)
    full[:, :6] = np.frombuffer(groups, dtype=np.uint8).reshape(-1, 6)
    return full.view("<u8").ravel()


def stretches(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of equal names."""
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    return first, np.append(first[1:], len(names)) - 1


def contents(groups: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash over all groups of each stretch."""
    digests = (xxhash.xxh64_intdigest(groups[a:b + WINDOW - GROUP + 1].tobytes()) for a, b in zip(first, last))
    return np.fromiter(digests, dtype=np.uint64, count=len(first)).view(np.int64)


def repeated_windows(groups: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and offset of every window that also stands in a stretch of a smaller document."""
    lengths = np.array([len(g) for g in groups])
    symbols = np.unique(np.concatenate(groups), return_inverse=True)[1] + 1
    stretch = np.repeat(np.arange(len(groups)), lengths)
    offset = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # Groups that follow each other ten words apart are neighbours in the indexed text.
    lane = np.concatenate([stretch * GROUP + offset % GROUP, np.arange(len(groups) * GROUP)])
    order = np.lexsort((np.concatenate([offset, np.full(len(groups) * GROUP, len(symbols))]), lane))
    text = np.concatenate([symbols, np.zeros(len(groups) * GROUP, dtype=np.int64)])[order]
    steps = WINDOW // GROUP
    index = FmIndex(text, steps)
    starts = np.flatnonzero(offset + WINDOW - GROUP < lengths[stretch])
    low, high = index.search(np.stack([symbols[starts + GROUP * i] for i in range(steps)], axis=1))
    owner = docs[lane[order][index.suffixes] // GROUP]
    ranges, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(ranges), dtype=np.int64)
    ends[which] = high
    earliest = np.minimum.reduceat(np.append(owner, NO_ID), np.stack([ranges, ends], axis=1).ravel())[::2]
    hit = starts[earliest[which] < docs[stretch[starts]]]
    return stretch[hit], offset[hit]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_doc"),
                       F.xxhash64(text_col).alias("_text"), F.col(id_col), F.col(text_col).alias("_body"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``_doc, _text`` and the ``ranges`` of words to remove, for documents that have any."""
    @F.pandas_udf("name array<long>, content array<long>")
    def outline(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            groups = word_groups(text)
            if not len(groups):
                rows.append(([], []))
                continue
            names = window_names(groups)
            first, last = stretches(names)
            rows.append((names[first].view(np.int64), contents(groups, first, last)))
        return pd.DataFrame(rows, columns=["name", "content"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, body, own, copied in zip(*[batch[c] for c in (*KEY, "_body", "own", "copied")]):
                groups = word_groups(body)
                names = window_names(groups)
                first, last = stretches(names)
                content = contents(groups, first, last)
                keep = np.isin(content, own)
                out += [(names[a].view(np.int64), doc, text, a, b + WINDOW, packed(groups[a:b + WINDOW - GROUP + 1]))
                        for a, b in zip(first[keep], last[keep])]
                # Whole copies need no search; the document's id spreads them over the shards.
                gone = np.isin(content, copied)
                out += [(doc, doc, text, a, b + WINDOW, None) for a, b in zip(first[gone], last[gone])]
            yield pd.DataFrame(out, columns=["name", *KEY, "first", "end", "groups"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            unfinished = batch["name"] == batch["name"].iloc[-1]
            if kept and kept[0]["name"].iloc[-1] != batch["name"].iloc[-1]:
                kept.append(batch[~unfinished])
                yield found(pd.concat(kept))
                kept = [batch[unfinished]]
            else:
                kept.append(batch)
        if kept:
            yield found(pd.concat(kept))

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        copied = rows["groups"].isna()
        whole, rows = rows.loc[copied, [*KEY, "first", "end"]], rows[~copied]
        if rows.empty:
            return whole
        stretch, offset = repeated_windows([unpacked(g) for g in rows["groups"]], rows["_doc"].to_numpy())
        first = np.flatnonzero(np.append(True, (np.diff(stretch) != 0) | (np.diff(offset) != 1))) if len(stretch) else stretch
        last = np.append(first[1:], len(stretch)) - 1 if len(stretch) else stretch
        row = rows.iloc[stretch[first]]
        parts = pd.DataFrame({"_doc": row["_doc"], "_text": row["_text"], "first": row["first"] + offset[first],
                              "end": row["first"] + offset[last] + WINDOW})
        return pd.concat([whole, parts])

    listed = (docs.select(*KEY, outline("_body").alias("o"))
              .select(*KEY, F.explode(F.arrays_zip("o.name", "o.content")).alias("s")).select(*KEY, "s.name", "s.content")
              .where("name is not null and content is not null"))
    owners = listed.groupBy("name", "content").agg(F.min("_doc").alias("owner"), F.max("_doc").alias("last"))
    # A name needs a search only if different documents were first with different stretches of it.
    shared = (owners.groupBy("name").agg(F.min("owner").alias("a"), F.max("owner").alias("b"), F.max("last").alias("c"))
              .where("a < c").select("name", F.expr("a < b").alias("searched")))
    found_twice = owners.join(shared, "name").where("searched or owner < last").drop("last")
    is_owner = F.col("owner") == F.col("_doc")
    wanted = (listed.join(found_twice, ["name", "content"]).where("searched or owner < _doc").groupBy(KEY)
              .agg(F.collect_set(F.when(is_owner, F.col("content"))).alias("own"),
                   F.collect_set(F.when(~is_owner, F.col("content"))).alias("copied")))
    # All columns of ``docs`` go along, so that the final join can use the same shuffle of the texts.
    parts = docs.join(wanted, KEY).mapInPandas(
        cut, "name long, _doc long, _text long, first long, end long, groups binary")
    return (parts.repartition("name").sortWithinPartitions("name")
            .mapInPandas(search, "_doc long, _text long, first long, end long")
            .groupBy(KEY).agg(F.collect_set(F.struct("first", "end")).alias("ranges")))


def without_ranges(text: str | None, ranges: list[dict] | None) -> tuple[int, int, str]:
    """Words, removed words and the words left, joined by one space."""
    words = (text or "").encode().split()
    if ranges is None or not len(ranges):
        return len(words), 0, b" ".join(words).decode()
    gone = np.zeros(len(words), dtype=bool)
    for r in ranges:
        gone[r["first"]:r["end"]] = True
    return len(words), int(gone.sum()), b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_words``, ``n_removed`` and ``kept_text``.

    Null and empty texts have no words. Rows without an id come after all others. Rows that share an id
    don't remove each other's words.
    """
    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def rest(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_ranges(t, r) for t, r in zip(texts, ranges)],
                            columns=["n_words", "n_removed", "kept_text"])

    rows = _keyed(docs, id_col, text_col)
    return rows.join(repeated_ranges(rows), KEY, "left").select(id_col, rest("_body", "ranges").alias("r")).select(id_col, "r.*")


def document_passage_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document's word count, how many of its words an earlier document repeats, and the SHA-256
    of what is left."""
    found = remove_repeated_passages(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
