"""Ranked lexical search: every item of a query set against every document, as blocked matrix products.

The items' vocabulary is cut into tiles, and a product of two dense matrices scores all items against a
block of documents at once: items by words hold the words' weights, words by documents their impact. All
entries are whole numbers. A tile ends before any item's partial sum could reach 2^53, so the products
are exact in float64; the sums over tiles are added as 64-bit integers. Each task keeps the best documents
of every item, equal scores by id, which the global ranking then merges.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# ASCII letters and digits and everything beyond ASCII form words; only A to Z are lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
IMPACT = 1_000_000_000
# An impact is below a million; item weights within a tile add up to less than this.
TILE_WEIGHT = 2**53 // 1_000_000
# Most cells of a block's matrix of items by words, words in a tile, and cells of a matrix of documents by words.
ITEM_CELLS, TILE_WORDS, CELLS = 1 << 23, 4096, 1 << 21
FOUND = "item_id long, doc_id long, score long"


def words(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


def item_blocks(items: DataFrame) -> Iterator[dict[int, Counter]]:
    """The items' word counts by id, in blocks whose matrix of items by words stays bounded."""
    block, vocabulary = {}, set()
    for item_id, text in items.toLocalIterator():
        item = Counter(words(bytes(text)))
        if block and (len(block) + 1) * len(vocabulary | item.keys()) > ITEM_CELLS:
            yield block
            block, vocabulary = {}, set()
        block[item_id] = item
        vocabulary |= item.keys()
    if vocabulary:
        yield block


def document_statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a word, their words in all, and for each word of ``vocabulary`` the documents that hold it."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some, total, holding = 0, 0, np.zeros(len(vocabulary), np.int64)
        for frame in frames:
            for text in frame.text:
                found = words(text)
                some, total = some + bool(found), total + len(found)
                holding[[vocabulary[w] for w in vocabulary.keys() & set(found)]] += 1
        held = np.flatnonzero(holding)
        yield pd.DataFrame({"word": [-2, -1, *held], "n": [some, total, *holding[held]]})

    sums = docs.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    known = {row["word"]: row["n"] for row in sums.collect()}
    return known.get(-2, 0), known.get(-1, 0), np.array([known.get(i, 0) for i in range(len(vocabulary))], np.int64)


def tiles(items: list[Counter], weight: np.ndarray, vocabulary: dict[bytes, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, items by words) of each tile: a word's weight times how often the item has it.

    Words without a weight are left out. One whose weight alone is too large for a tile is spread over several.
    """
    rows = np.zeros((len(items), len(vocabulary)), np.int64)
    for i, item in enumerate(items):
        for word, n in item.items():
            rows[i, vocabulary[word]] = n * weight[vocabulary[word]]
    out, chosen, columns, used = [], [], [], np.zeros(len(items), np.int64)
    for word in np.flatnonzero(rows.any(axis=0)):
        left = rows[:, word].copy()
        while left.any():
            part = np.minimum(left, TILE_WEIGHT - 1)
            if len(chosen) == TILE_WORDS or (used + part >= TILE_WEIGHT).any():
                out.append((np.array(chosen), np.stack(columns, axis=1).astype(np.float64)))
                chosen, columns, used = [], [], np.zeros(len(items), np.int64)
            chosen.append(word)
            columns.append(part)
            used, left = used + part, left - part
    if chosen:
        out.append((np.array(chosen), np.stack(columns, axis=1).astype(np.float64)))
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each row of ``scores`` the ``k`` largest above 0, ties to the smaller id: (row, id, score)."""
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else 0
    row, at = np.nonzero((scores >= least) & (scores > 0))
    ids = ids[row, at] if ids.ndim == 2 else ids[at]
    order = np.lexsort((ids, -scores[row, at], row))
    row, at, ids = row[order], at[order], ids[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], ids[kept], scores[row[kept], at[kept]]


def _search_block(docs: DataFrame, items: dict[int, Counter], k: int) -> DataFrame:
    """The best ``k`` documents for each item in every task."""
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*items.values())))}
    some, total, holding = document_statistics(docs, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    products, at_once = tiles(list(items.values()), weight, vocabulary), max(1, CELLS // max(len(vocabulary), len(items)))
    item_ids = np.array(list(items), np.int64)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = np.zeros((len(item_ids), k), np.int64), np.zeros((len(item_ids), k), np.int64)
        for frame in frames:
            for at in range(0, len(frame), at_once):
                part = frame.iloc[at:at + at_once]
                found = [words(text) for text in part.text]
                places = [np.fromiter((vocabulary[w] for w in text if w in vocabulary), np.int64) + d * len(vocabulary)
                          for d, text in enumerate(found)]
                tf = np.bincount(np.concatenate(places), minlength=len(part) * len(vocabulary)).reshape(len(part), -1)
                # Python's own integers: the product can pass 64 bits.
                m = np.array([75 + 25 * len(text) * some // total if text else 1 for text in found], np.int64)
                impact = (IMPACT * tf // (1000 * tf + 12 * m[:, None])).astype(np.float64)
                scores = np.zeros((len(item_ids), len(part)), np.int64)
                for chosen, rows in products:
                    scores += (rows @ impact[:, chosen].T).astype(np.int64)
                ids = np.broadcast_to(part.doc_id.to_numpy(), scores.shape)
                row, doc, value = best(np.hstack([top[0], scores]), np.hstack([top[1], ids]), k)
                place = np.arange(len(row)) - np.searchsorted(row, row)
                top = np.zeros((len(item_ids), k), np.int64), np.zeros((len(item_ids), k), np.int64)
                top[0][row, place], top[1][row, place] = value, doc
        row, place = np.nonzero(top[0])
        yield pd.DataFrame({"item_id": item_ids[row], "doc_id": top[1][row, place], "score": top[0][row, place]})

    return docs.where("doc_id is not null").mapInPandas(score, FOUND)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (``doc_id, text``) for each item (``item_id, text``).

    A document's impact for a word grows with the word's occurrences and falls with the document's length; a
    word's weight falls with the documents that hold it. Equal scores go by ascending document id, a score of 0
    doesn't count. Null texts have no words. Documents without an id count in the statistics, but can't be
    found; rows that repeat an id are documents of their own. Of items that repeat an id the smallest text counts,
    items without one are left out. Texts are scored whole; a task needs memory for its longest one.

    The items are searched in blocks, each in two passes over the documents, so the driver and the tasks hold
    the vocabulary of one block only.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    asked = items.where("item_id is not null").groupBy(F.col("item_id").cast("long")).agg(
        F.min("text").cast("binary").alias("text")).where("length(text) > 0")
    none = docs.sparkSession.createDataFrame([], FOUND)
    found = reduce(DataFrame.unionByName, (_search_block(texts, block, k) for block in item_blocks(asked)), none)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best, by their words."""
    return ranked_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), k=20)
