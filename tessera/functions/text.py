"""Text analysis as Column expressions: the standard analyzer and its building blocks.

The standard analysis removes HTML tags, takes the maximal matches of
``[\\p{L}\\p{N}]+('[\\p{L}\\p{N}]+)*`` in order and lower-cases them by Unicode
rules, with no stop words and no stemming. Everything runs inside the JVM as
regular-expression and higher-order array functions, so analysis stays within
whole-stage code generation and needs no Python.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*"
TAG_PATTERN = r"<[^>]*>"
MAX_TOKEN = 255


def _fold_table() -> tuple[str, str]:
    """Accented letters whose canonical decomposition is an ASCII letter plus marks, and those letters."""
    src, dst = [], []
    for cp in range(0x80, 0x2000):
        d = unicodedata.normalize("NFD", chr(cp))
        if len(d) > 1 and d[0].isascii() and d[0].isalpha() and all(unicodedata.combining(x) for x in d[1:]):
            src.append(chr(cp))
            dst.append(d[0])
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()


def strip_html(text: Column) -> Column:
    """Remove tags: text from '<' to the next '>'."""
    return F.regexp_replace(text, TAG_PATTERN, "")


def raw_tokens(text: Column) -> Column:
    """Maximal word matches in order, case kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def analyze(text: Column) -> Column:
    """Standard analysis: HTML removed, word tokens in order, Unicode lower case."""
    return F.transform(raw_tokens(strip_html(text)), lambda t: F.lower(t))


def split_long(tokens: Column, width: int = MAX_TOKEN) -> Column:
    """Split tokens longer than ``width`` characters into consecutive pieces of ``width``."""
    return F.flatten(F.transform(tokens, lambda t: F.transform(
        F.sequence(F.lit(0), F.floor((F.length(t) - 1) / width).cast("int")),
        lambda i: F.substring(t, i * width + 1, width))))


def ascii_fold(s: Column) -> Column:
    """Fold accented Latin letters to their ASCII base letter; other characters are kept."""
    return F.translate(s, FOLD_FROM, FOLD_TO)


def deletions(word: Column, max_edits: int = 2) -> Column:
    """The word and every string obtained by deleting up to ``max_edits`` characters.

    Two words within edit distance k (insertions, deletions, substitutions and
    adjacent swaps) always share such a variant, which turns fuzzy matching
    into an equi-join on the variant instead of comparing all pairs.
    """
    level = F.array(word)
    out = level
    for _ in range(max_edits):
        level = F.array_distinct(F.flatten(F.transform(level, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
            lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, 1 << 30))))))
        out = F.concat(out, level)
    return F.array_distinct(out)


# Swaps as characters back in either word, and their cost: of neighbours, and around one added or dropped character.
SWAPS = ((2, 2, 1), (3, 2, 2), (2, 3, 2))


def edit_distances(a: pd.Series, b: pd.Series) -> pd.Series:
    """Damerau-Levenshtein distance of each pair of words: insertions, deletions, substitutions and swaps.

    Distances of 0 to 2 are exact; a larger one may come out larger still. Pairs of equal lengths are
    compared together, a character place at a time.
    """
    def compare(pairs: pd.DataFrame) -> pd.Series:
        codes = [np.fromiter(map(ord, "".join(pairs[c])), np.int64).reshape(len(pairs), -1).T if pairs[c].iloc[0] else ()
                 for c in "ab"]
        one, two = codes
        rows = [[np.full(len(pairs), j) for j in range(len(two) + 1)]]
        for i in range(1, len(one) + 1):
            row = [np.full(len(pairs), i)]
            for j in range(1, len(two) + 1):
                best = np.minimum(np.minimum(rows[-1][j], row[-1]) + 1, rows[-1][j - 1] + (one[i - 1] != two[j - 1]))
                for back, aside, cost in SWAPS:
                    if i >= back and j >= aside:
                        swapped = (one[i - back] == two[j - 1]) & (one[i - 1] == two[j - aside])
                        best = np.where(swapped, np.minimum(best, rows[i - back][j - aside] + cost), best)
                row.append(best)
            rows.append(row)
        return pd.Series(rows[-1][-1], index=pairs.index)

    pairs = pd.DataFrame({"a": a, "b": b})
    found = [compare(same) for _, same in pairs.groupby([a.str.len(), b.str.len()])]
    return pd.concat(found).reindex(pairs.index).astype("int32") if found else pd.Series([], dtype="int32")


# One letter for the sound of each first consonant, vowel and last consonant of Hangul syllables, in the order of
# Unicode; those that are easily taken for each other share a letter, "-" is silent.
FIRST_SOUNDS = "ggnddrmbbss-jjjgdbh"
VOWEL_SOUNDS = "aeAEoeOEvwxxVuWxyUzZi"
LAST_SOUNDS = "-kkknnntlkmlllplmppttqttktpt"


def phonetic_code(name: Column) -> Column:
    """A code that names share if they sound alike: Soundex, or the sounds of all syllables for names in Hangul."""
    def sounds(char: Column) -> Column:
        n = F.ascii(char) - ord("\uac00")
        letter = lambda letters, place: F.substring(F.lit(letters), place.cast("int") + 1, 1)
        return F.when(n.between(0, 11171), F.concat(letter(FIRST_SOUNDS, n / 588), letter(VOWEL_SOUNDS, n % 588 / 28),
                                                    letter(LAST_SOUNDS, n % 28))).otherwise("")

    hangul = name.rlike("[\uac00-\ud7a3]")
    return F.when(hangul, F.array_join(F.transform(F.split(name, ""), sounds), "")).otherwise(F.soundex(name))


# English stop words of the standard English analyzer.
ENGLISH_STOP_WORDS = ("a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
                      "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these", "they",
                      "this", "to", "was", "will", "with")


def drop_stop_words(tokens: Column, stop: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    return F.filter(tokens, lambda t: ~t.isin(*stop))


def length_filter(tokens: Column, min_len: int = 0, max_len: int = 1 << 30) -> Column:
    return F.filter(tokens, lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len))


def unique(tokens: Column) -> Column:
    """Tokens with repeats removed, first occurrence kept."""
    return F.array_distinct(tokens)


def edge_ngrams(token: Column, min_gram: int = 2, max_gram: int = 10) -> Column:
    """Prefixes of ``min_gram`` to ``max_gram`` characters (autocomplete grams)."""
    return F.transform(F.filter(F.sequence(F.lit(min_gram), F.lit(max_gram)), lambda n: n <= F.length(token)),
                       lambda n: F.substring(token, 1, n))


def char_ngrams(token: Column, min_gram: int = 3, max_gram: int = 4) -> Column:
    """Every substring of ``min_gram`` to ``max_gram`` characters, by start then length."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(token), F.lit(1)))
    return F.flatten(F.transform(starts, lambda s: F.transform(
        F.filter(F.sequence(F.lit(min_gram), F.lit(max_gram)), lambda n: s + n - 1 <= F.length(token)),
        lambda n: F.substring(token, s, n))))


def shingles(tokens: Column, min_size: int = 2, max_size: int = 3, unigrams: bool = False) -> Column:
    """Word n-grams of ``min_size`` to ``max_size`` tokens joined by spaces (optionally with single words)."""
    n = F.size(tokens)
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.transform(
        F.filter(F.sequence(F.lit(min_size), F.lit(max_size)), lambda k: i + k - 1 <= n),
        lambda k: F.array_join(F.slice(tokens, i, k), " "))))
    return F.concat(tokens, grams) if unigrams else grams


def path_hierarchy(path: Column, delimiter: str = "/") -> Column:
    """Every ancestor of a path and the path itself: /a, /a/b, /a/b/c."""
    parts = F.split(path, "\\" + delimiter if delimiter in ".|*+?()[]{}^$\\" else delimiter)
    return F.filter(F.transform(F.sequence(F.lit(1), F.size(parts)),
                                lambda i: F.array_join(F.slice(parts, 1, i), delimiter)), lambda p: p != "")


def pattern_tokens(text: Column, pattern: str = r"\W+") -> Column:
    """Split on a pattern, dropping empty pieces."""
    return F.filter(F.split(text, pattern), lambda t: t != "")


EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
URL_PATTERN = r"https?://[^\s]+"


def email_url_tokens(text: Column) -> Column:
    """Whole e-mail addresses and URLs, plus the user and domain part of each address."""
    emails = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(EMAIL_PATTERN), 0)
    parts = F.flatten(F.transform(emails, lambda e: F.split(e, "@")))
    urls = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(URL_PATTERN), 0)
    return F.array_distinct(F.concat(emails, parts, urls))


# Suffix rules of a light English stemmer, longest first: (suffix, replacement, minimum stem length).
STEM_RULES = (("sses", "ss", 1), ("ies", "y", 2), ("ing", "", 3), ("ed", "", 3), ("es", "", 3), ("s", "", 3))


def light_stem(token: Column) -> Column:
    """Conflate common English word forms by suffix rules; not Snowball-exact."""
    out = None
    for suffix, repl, min_stem in STEM_RULES:
        keep = F.length(token) - len(suffix)
        cond = token.endswith(suffix) & (keep >= min_stem)
        if suffix == "s":
            cond = cond & ~token.endswith("ss")
        val = F.concat(token.substr(F.lit(1), keep), F.lit(repl))
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out.otherwise(token)


def expand_synonyms(tokens: DataFrame, synonyms: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add synonym tokens at the same position: ``tokens`` (key, pos, term), ``synonyms`` (term, synonym).

    Equivalent sets list each pair both ways; one-way rewrites list one
    direction.
    """
    extra = tokens.join(synonyms, "term").select(key, "pos", F.col("synonym").alias("term"))
    return tokens.select(key, "pos", "term").unionByName(extra).distinct()
