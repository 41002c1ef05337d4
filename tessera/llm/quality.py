"""Rule-based text quality, compiled from a threshold table into one Spark projection.

Every measure is a built-in expression over the text, so the rules run inside the scan without
user functions. ``RULES`` names a measure and the range it must lie in.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

WINDOW = 8
FEWEST_WORDS, MOST_REPEATED_PERCENT = 20, 30
SYMBOLS = "[#*$%&|<>]"
# Frequent function words of the corpus languages: English, German, French, Spanish.
_LOWER = (
    "the and of to in is that it was for on are as with be at by this from or an not have which "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les des et en un une du est que qui dans pour pas sur au avec plus ce "
    "el los las de y a del se por con para una su al lo como más no es").split()
STOP_WORDS = [*_LOWER, *map(str.capitalize, _LOWER)]
# Measure, lowest and highest accepted value (None: no limit).
RULES = (
    ("chars_per_word", 2.0, 15.0),
    ("symbols_per_word", None, 0.2),
    ("stop_word_share", 0.03, None),
    ("repeated_line_share", None, 0.6),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _paired(hashes: Column, step: int) -> Column:
    """Hash of each entry with the one ``step`` further on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _repeated_words(words: Column) -> Column:
    """Words inside any window of ``WINDOW`` words that occurs twice or more."""
    def covered(s: Column) -> Column:
        # Equal windows stand side by side once sorted.
        same = lambda e, k: F.coalesce(F.get(s, k).h == e.h, F.lit(False))
        starts = F.sort_array(F.transform(F.filter(s, lambda e, k: same(e, k - 1) | same(e, k + 1)), lambda e: e.i))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a.n + F.least(F.lit(WINDOW), i - a.last)).alias("n"), i.alias("last")), lambda a: a.n)

    def counted(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_with(F.sort_array(
            F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered))

    # A hash of eight words is built from hashes of one, two and four.
    eights = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda ones: _with(
        _paired(ones, 1), lambda twos: _with(_paired(twos, 2), lambda fours: _paired(fours, 4))))
    return _with(F.slice(eights, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))), counted)


def measures(text: Column) -> Column:
    """Struct of all counts of ``text``; a null text has no words."""
    def counts(q: Column) -> Column:
        return F.struct(
            F.size(q.words).cast("long").alias("n_words"),
            F.length(F.array_join(q.words, "")).cast("long").alias("word_chars"),
            q.n_symbols.alias("n_symbols"), F.size(q.lines).alias("n_lines"),
            (F.size(q.lines) - F.size(F.array_distinct(q.lines))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(q.words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
            _repeated_words(q.words).cast("long").alias("n_repeat_words"))

    text = F.coalesce(text, F.lit(""))
    return _with(F.struct(
        F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols")), counts)


def _verdict(q: Column, rules: tuple) -> tuple[Column, Column]:
    """Whether the fixed limits fail, and whether the text stays under ``rules`` as well."""
    per_word = lambda c: c / F.greatest(q.n_words, F.lit(1))
    found = {
        "chars_per_word": per_word(q.word_chars), "symbols_per_word": per_word(q.n_symbols),
        "stop_word_share": per_word(q.n_stop_words),
        "repeated_line_share": q.n_dup_lines / F.greatest(q.n_lines, F.lit(1)),
    }
    limits = [found[name] >= low for name, low, _ in rules if low is not None]
    limits += [found[name] <= high for name, _, high in rules if high is not None]
    failed = (q.n_words < FEWEST_WORDS) | (100 * q.n_repeat_words > MOST_REPEATED_PERCENT * q.n_words)
    return failed, reduce(and_, limits, ~failed)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple = RULES) -> DataFrame:
    """Measures and verdict of every row: the id, the counts, ``base_failed`` and ``kept``."""
    q = F.col("_q")
    failed, kept = _verdict(q, rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select(id_col, measures(F.col(text_col)).alias("_q")).select(
        id_col, *[q[c].alias(c) for c in counts], failed.alias("base_failed"), kept.alias("kept"),
        *[q[c].alias(c) for c in ("n_stop_words", "n_lines")])


def keep_good(docs: DataFrame, text_col: str = "text", rules: tuple = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged; null and empty texts fail."""
    return docs.where(_with(measures(F.col(text_col)), lambda q: _verdict(q, rules)[1]))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, base, "documents"))
