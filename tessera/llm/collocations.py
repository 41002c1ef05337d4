"""Phrases of two to four words that occur together more often than their parts would by chance.

Counting every run of words exactly would move most of the corpus. A first pass therefore only sums up:
runs are dealt by hash to parts of bounded size, and each part keeps Misra-Gries counters, more of them
than its mass divided by the threshold, so that no run which reaches the threshold can be lost. The
summaries of single tasks are mergeable, each count cut at the threshold, which decides no differently.
What survives is marked in a filter of fixed size. A second pass counts exactly, by their words, the runs
that the filter lets through; a full filter costs time, never a wrong count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import written
from tessera.sources.tables import read_table

LONGEST, LEAST_COUNT = 4, 30
CONTAINED_PERCENT = 80
# Texts are read in chunks of about this many bytes; each part of the first pass gets the runs of so many bytes of text.
CHUNK_BYTES, PART_BYTES = 4 << 20, 12 << 20
# Counters kept for each one that the guarantee needs: more of them let fewer rare runs through.
SPARE = 4
FILTER_BITS, MAP_BITS = 28, 15

BREAK, SPACE = b".", b" "
LOWER = b"abcdefghijklmnopqrstuvwxyz"
FOLD = bytes.maketrans(LOWER.upper() + b".,;:!?\n\v\f\r\t", LOWER + BREAK * 10 + SPACE)


# A word's hash is the sum of a random number per byte, each times a power that depends on the byte's place.
_random = np.random.default_rng(29)
BYTE_HASHES = _random.integers(0, 2**64, 256, dtype=np.uint64)
PLACES, WORDS_AT_ONCE, ROWS_AT_ONCE = 1 << 12, 1 << 16, 1 << 16
PLACE_HASHES = _random.integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Chunk:
    """Whole texts as a row of words and ends of pieces, each language's texts together.

    ``hashes`` has a hash for each word, never 0, and 0 for each end; ``word`` is the word's place in ``words``.
    """

    def __init__(self, texts: dict[str, list[bytes]]):
        parts = [self._read(lang, own) for lang, own in texts.items()]
        self.langs = list(texts)
        self.lang = np.repeat(np.arange(len(parts)), [len(hashes) for hashes, _ in parts])
        self.hashes = np.concatenate([*(hashes for hashes, _ in parts), np.zeros(LONGEST, np.uint64)])
        self.word = np.cumsum(self.hashes > 0) - 1
        self.words = pa.concat_arrays([words for _, words in parts])

    @staticmethod
    def _read(lang: str, texts: list[bytes]) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        data = np.frombuffer(BREAK.join([*texts, b""]).translate(FOLD), np.uint8)
        ends = data == BREAK[0]
        solid = ~ends & (data != SPACE[0])
        edges = np.flatnonzero(np.diff(solid, prepend=False))
        begins, sizes = edges[::2], edges[1::2] - edges[::2]
        offsets, letters = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)]), data[solid]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [
            None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        ends[begins] = True
        places = np.flatnonzero(ends)
        hashes = np.zeros(len(places), np.uint64)
        own = np.zeros(len(begins), np.uint64)
        for at in range(0, len(begins), WORDS_AT_ONCE):
            first, size = offsets[at:at + WORDS_AT_ONCE], sizes[at:at + WORDS_AT_ONCE]
            first = first[:len(size)] - offsets[at]
            part = letters[offsets[at]:offsets[at] + size.sum()]
            place = np.arange(len(part)) - np.repeat(first, size) & PLACES - 1
            own[at:at + len(size)] = np.add.reduceat(BYTE_HASHES[part] * PLACE_HASHES[place], first)
        hashes[solid[places]] = own ^ np.uint64(xxhash.xxh64_intdigest(lang)) | np.uint64(1)
        return hashes, words

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one to ``LONGEST`` words: the runs' first places and hashes. A choice sent back narrows the longer ones."""
        at = np.flatnonzero(self.hashes)
        hashes = _stirred(self.hashes[at])
        for n in range(1, LONGEST + 1):
            keep = yield at, hashes
            if n == LONGEST:
                return
            if keep is not None:
                at, hashes = at[keep], hashes[keep]
            after = self.hashes[at + n]
            on = after > 0
            at, hashes = at[on], _stirred(hashes[on] + after[on])


def _stirred(hashes: np.ndarray) -> np.ndarray:
    """Spreads each value over all bits, the leading ones above all."""
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def chunks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[Chunk]:
    texts, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            texts.setdefault(lang.as_py(), []).append(text.as_py())
            size += len(texts[lang.as_py()][-1])
            if size >= most_bytes:
                yield Chunk(texts)
                texts, size = {}, 0
    if texts:
        yield Chunk(texts)


class Summary:
    """Misra-Gries counters: a count is too low by at most ``missed``, which stays below mass / capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting = []
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            cut = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            left = self.counts > cut
            self.keys, self.counts, self.missed = self.keys[left], self.counts[left] - cut, self.missed + cut

    def frequent(self, least: int) -> np.ndarray:
        """Keys that may have been counted ``least`` times, all that have among them."""
        self.merge()
        return self.keys[self.counts + self.missed >= least]


def _summaries(part_bits: int, least: int):
    """Of each chunk, the counts of its runs by the 32 hash bits after those that name the part."""
    most_bytes = CHUNK_BYTES

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, most_bytes):
            hashes = np.concatenate([h for _, h in chunk.runs()])
            hashes >>= np.uint64(32 - part_bits)
            keys, counts = np.unique(hashes, return_counts=True)
            counts = np.minimum(counts, least).astype(np.min_scalar_type(least))
            parts, first = np.unique(keys >> np.uint64(32), return_index=True)
            last = [*first[1:], len(keys)]
            yield pa.record_batch({
                "part": parts.astype(np.int64), "mass": [int(counts[a:b].sum(dtype=np.int64)) for a, b in zip(first, last)],
                "keys": pa.array((keys[a:b].astype("<u4").tobytes() for a, b in zip(first, last)), pa.binary()),
                "counts": pa.array((counts[a:b].tobytes() for a, b in zip(first, last)), pa.binary())})

    return read


def _survivors(part_bits: int, least: int):
    """The filter places, from 1, of the runs in one part that may reach the threshold."""
    def merge(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, part = None, 0
        for frame in rows:
            if summary is None:
                part, summary = int(frame.part[0]), Summary(SPARE * int(frame.total[0]) // least + 1)
            for keys, counts in zip(frame["keys"], frame["counts"]):
                summary.add(np.frombuffer(keys, "<u4"), np.frombuffer(counts, np.min_scalar_type(least)).astype(np.int64))
        whole = (part << 32) + summary.frequent(least).astype(np.int64)
        yield pd.DataFrame({"place": np.unique(whole >> (32 + part_bits - FILTER_BITS)) + 1})

    return merge


def _frequent_runs(texts: DataFrame, least: int) -> np.ndarray:
    """First pass: a bitmap of ``2**FILTER_BITS`` bits over the leading hash bits of all runs that may be frequent."""
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    part_bits = min(FILTER_BITS, (size // PART_BYTES).bit_length())
    sums = texts.mapInArrow(_summaries(part_bits, least), "part long, mass long, keys binary, counts binary")
    sums = sums.withColumn("total", F.sum("mass").over(Window.partitionBy("part")))
    places = sums.groupBy("part").applyInPandas(_survivors(part_bits, least), "place long")
    maps = places.groupBy(F.bitmap_bucket_number("place").alias("map")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    out = np.zeros((1 << (FILTER_BITS - MAP_BITS), 1 << (MAP_BITS - 3)), np.uint8)
    for row in maps.collect():
        out[row["map"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _exact_counts(marked: Broadcast):
    """Second pass: of each chunk, the marked runs with their words and counts, and each language's number of words."""
    most_bytes = CHUNK_BYTES

    def counted(chunk: Chunk, lang: np.ndarray, phrases: pa.Array, n: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"lang": pa.array(chunk.langs, pa.string()).take(pa.array(lang)), "phrase": phrases.cast(pa.binary()),
                                "n_words": np.full(len(lang), n, np.int32), "f": counts.astype(np.int64)})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = marked.value
        for chunk in chunks(batches, most_bytes):
            totals = np.bincount(chunk.lang[chunk.hashes[:len(chunk.lang)] > 0], minlength=len(chunk.langs))
            yield counted(chunk, np.arange(len(totals)), pa.nulls(len(totals)), 0, totals)
            number, word, runs = np.zeros(len(chunk.hashes), np.int64), np.zeros(len(chunk.hashes), np.int64), chunk.runs()
            at, hashes = next(runs)
            for n in range(1, LONGEST + 1):
                place = hashes >> np.uint64(64 - FILTER_BITS)
                keep = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                at = at[keep]
                if n == 1:
                    marked_words = chunk.words.take(pa.array(chunk.word[at])).dictionary_encode()
                    names = marked_words.dictionary
                    word[at], number[at] = marked_words.indices.to_numpy() + 1, chunk.lang[at]
                # A run is numbered by its beginning (for one word, its language) and its last word: no two share a number.
                last = word[at + n - 1]
                at, keep, last = at[last > 0], keep[last > 0], last[last > 0]
                which, found = pd.factorize(number[at] * (len(names) + 1) + last)
                number[at] = which
                first = np.zeros(len(found), np.int64)
                first[which] = at
                counts = np.bincount(which, minlength=len(first))
                for i in range(0, len(first), ROWS_AT_ONCE):
                    start = first[i:i + ROWS_AT_ONCE]
                    phrases = pc.binary_join_element_wise(*(names.take(pa.array(word[start + k] - 1)) for k in range(n)),
                                                          pa.scalar(b" ", pa.large_binary()))
                    yield counted(chunk, chunk.lang[start], phrases, n, counts[i:i + ROWS_AT_ONCE])
                if n < LONGEST:
                    at, hashes = runs.send(keep)

    return read


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, phrase, n_words, f``: every run of one to four words that occurs ``least`` times or more in its
    language, and per language one row without a phrase that counts all its words.

    Words are lower-cased (A to Z only) and parted by spaces and tabs; runs don't cross ``. , ; : ! ?`` or line
    ends. A null language is ``und``, a null text is empty, a repeated row counts again. A text of any length is
    read whole, so one task needs memory for its longest text.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("binary").alias("text")).where("length(text) > 0")
    marked = docs.sparkSession.sparkContext.broadcast(_frequent_runs(texts, least))
    counts = texts.mapInArrow(_exact_counts(marked), "lang string, phrase binary, n_words int, f long")
    total = counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "n_words").agg(F.sum("f").alias("f"))
    return total.where((F.col("f") >= least) | F.col("phrase").isNull() & (F.col("f") > 0))


def _wide(value: Column) -> Column:
    return value.cast("decimal(28,0)")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, most: int, least: int = LEAST_COUNT, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language; the
    score is 2,000,000 a / (l + r), rounded down. A phrase goes if a longer frequent one holds it at least
    ``CONTAINED_PERCENT`` times in a hundred. Ties go to the more frequent phrase, then to byte order.
    """
    known = written(frequent_phrases(docs, least, lang_col, text_col))
    part = known.where("n_words > 0")
    phrases = part.where("n_words > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"),
        _part(F.col("k") + 1, F.size("words")).alias("right"))
    sides = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        part.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    # Both operands are whole decimals, so the division is exact and its result fits a long: l + r >= 2 a.
    score = F.expr("(2000000 * cast(a as decimal(28,0))) div (cast(l as decimal(28,0)) + cast(r as decimal(28,0)))")
    weakest = sides.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    size = F.size("words")
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    held = phrases.where(size > 2).select("lang", "a", F.explode(inside).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    free = weakest.join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * _wide(F.col("longer")) < CONTAINED_PERCENT * _wide(F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    words = known.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(read_table(spark, base, "documents").select("lang", "text"), most=2000)
