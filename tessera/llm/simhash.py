"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints that differ in at most ``max_bits`` bits agree on at least one of ``max_bits + 1`` blocks
of bits, so each is sent to the places of its blocks and meets all its partners there. At each place
the fingerprints are sorted by their rank in the Gray code, which puts similar ones side by side, and a
tree is built over them: a node holds the bits that all below it share and its parent doesn't. A search
adds up differences on its way down and leaves a whole group once there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.keys import row_key
from tessera.llm.storage import persisted
from tessera.sources.tables import read_table

BITS, SEED = 64, 42
FANOUT = 16
QUERIES_AT_ONCE = 2048


def simhash(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of all shingles; no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of ``text`` as a signed long with the same bits."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return prints(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order; ``levels`` go from the leaves to the top."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        every = np.uint64(2**BITS - 1)
        levels = [(prints, np.full(len(prints), every))]
        while len(levels[-1][0]) > FANOUT:
            pattern, shared = levels[-1]
            first = np.arange(0, len(pattern), FANOUT)
            head = np.repeat(pattern[first], FANOUT)[:len(pattern)]
            same = ~np.bitwise_or.reduceat((pattern ^ head) | ~shared, first)
            levels.append((pattern[first], same))
        # Each node keeps only the shared bits that its parent doesn't hold already.
        own = [shared & ~np.repeat(above, FANOUT)[:len(shared)]
               for (_, shared), (_, above) in zip(levels, levels[1:])] + [levels[-1][1]]
        self.levels = [(pattern, mask) for (pattern, _), mask in zip(levels, own)]

    def within(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, print) of all pairs that differ in at most ``most`` bits."""
        top = len(self.levels[-1][0])
        q = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        off = np.zeros(len(q), dtype=np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, mask = self.levels[depth]
            off = off + np.bitwise_count((queries[q] ^ pattern[node]) & mask[node])
            near = off <= most
            q, node, off = q[near], node[near], off[near]
            if depth:
                size = len(self.levels[depth - 1][0])
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                q, off = np.repeat(q, FANOUT), np.repeat(off, FANOUT)
                if len(node) and node.max() >= size:
                    inside = node < size
                    q, node, off = q[inside], node[inside], off[inside]
        return q, node


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (each position's smallest linked position) after the links ``a``-``b``."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (further := label[label]).tobytes() != label.tobytes():
            label = further


def local_links(prints: np.ndarray, block: np.ndarray, width: int, most: int) -> pd.DataFrame:
    """One link for each fingerprint to the first one of its component among ``prints``."""
    shift = (block * width).astype(np.uint64)
    turned = (prints << shift) | np.where(shift > 0, prints >> (np.uint64(BITS) - np.maximum(shift, 1)), 0)
    prints = prints[np.lexsort((gray_rank(turned), block))]
    index, label = GrayIndex(prints), np.arange(len(prints))
    for at in range(0, len(prints), QUERIES_AT_ONCE):
        q, found = index.within(prints[at:at + QUERIES_AT_ONCE], most)
        label = merge(label, q + at, found)
    links = pd.DataFrame({"node": prints.view(np.int64), "other": prints[label].view(np.int64)})
    return links[links.node != links.other].drop_duplicates()


def similar_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` has the distinct fingerprints as ``node``. A place holds eight bytes per different
    fingerprint sharing a block, and returns at most one link for each, never all pairs.
    """
    width = BITS // (max_bits + 1)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for batch in batches:
            last = batch.iloc[-1]
            open_rows = (batch.block == last.block) & (batch.place == last.place)
            if not open_rows.all():
                kept.append(batch[~open_rows])
                yield linked(kept)
                kept = [batch[open_rows]]
            else:
                first = kept[0].iloc[0] if kept else last
                if kept and (first.block, first.place) != (last.block, last.place):
                    yield linked(kept)
                    kept = []
                kept.append(batch)
        if kept:
            yield linked(kept)

    def linked(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts)
        return local_links(rows.node.to_numpy().view(np.uint64), rows.block.to_numpy(), width, max_bits)

    blocks = F.explode(F.sequence(F.lit(0), F.lit(max_bits)))
    placed = (prints.select("node", blocks.alias("block"))
              .withColumn("place", F.expr(f"shiftrightunsigned(shiftleft(node, block * {width}), {BITS - width})"))
              .repartition("block", "place").sortWithinPartitions("block", "place"))
    return placed.mapInPandas(link, "node long, other long")


def near_duplicates(docs: DataFrame, keys: list[Column], text: Column, shingle: int, max_bits: int) -> DataFrame:
    """The ``keys`` of every row, its ``fingerprint`` and the fingerprint naming its ``component``.

    Null and wordless texts have fingerprint zero and are linked like any other.
    """
    rows = persisted(docs.select(*keys, fingerprint(text, shingle).alias("fingerprint")))
    different = rows.select(F.col("fingerprint").alias("node")).distinct()
    found = connected_components(similar_links(different, max_bits)).withColumnRenamed("node", "fingerprint")
    return rows.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def keep_one_per_group(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each group of near-duplicates, columns unchanged.

    Rows repeating an id and text count as one; rows without an id give way to those with one.
    """
    key = row_key(id_col, text_col)
    rows = near_duplicates(docs, [c.alias(k) for k, c in key.items()], F.col(text_col), shingle, max_bits)
    first = rows.groupBy("component").agg(F.min(F.struct(*key)).alias("k")).select("k.*")
    packed = docs.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in key.items()])
    return packed.join(first, [*key], "left_semi").dropDuplicates([*key]).select("row.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint over three-word shingles of every document, and the smallest id within reach over
    links of at most three differing bits."""
    docs = read_table(spark, base, "documents")
    rows = near_duplicates(docs, [F.col("doc_id")], F.col("text"), shingle=3, max_bits=3)
    names = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
