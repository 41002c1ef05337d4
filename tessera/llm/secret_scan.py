"""Secrets in text: known shapes, plus random strings told apart by how badly they tokenize.

A vocabulary learned from ordinary text covers words with few tokens and random strings with many.
A long string of letters and digits that gets fewer than ``MAX_CHARS_PER_TOKEN`` characters into a
token is reported as ``random``, unless it has the shape of a digest or an identifier, which look
random but give nothing away. Where words are joined to such a string, it is judged without them.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import Span, joined, overlaps, sha256_text
from tessera.llm.tokenization import vocabulary_path
from tessera.sources.tables import read_table

KINDS = {"assign": 0, "access": 1, "hex": 2, "random": 3}
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
# Strings that look random but are no secrets: UUIDs, and digests of the usual lengths with an algorithm's name.
IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                        r"|(sha1|sha256|sha384|sha512|md5)[-=_][A-Za-z0-9+/=]+"
                        r"|([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
INNER_IDENTIFIER = re.compile(rf"(?<![A-Za-z0-9])(?:{IDENTIFIER.pattern})(?![A-Za-z0-9])")
PART = re.compile("[A-Za-z0-9+]+")
# Words and random letters lie closer together than words and random strings with digits.
MAX_CHARS_PER_TOKEN, MAX_CHARS_PER_TOKEN_LETTERS = 2.2, 2.1
SHORTEST, SHORTEST_RANDOM = 16, 20
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def chars_per_token(text: str, path: str) -> float:
    return len(text) / max(1, len(vocabulary(path).encode_ordinary(text)))


def is_random(text: str, path: str) -> bool:
    limit = MAX_CHARS_PER_TOKEN if re.search("[0-9]", text) else MAX_CHARS_PER_TOKEN_LETTERS
    return chars_per_token(text, path) < limit


def random_stretches(run: str, path: str) -> list[tuple[int, int]]:
    """Random strings in ``run`` between the words, numbers and identifiers that are joined to them."""
    skipped = [Span("", *m.span()) for m in INNER_IDENTIFIER.finditer(run)]
    found: list[tuple[int, int]] = []
    start = end = -1
    for m in PART.finditer(run):
        part = m[0]
        if (len(part) == 1 or part.isdigit() or part.isalpha() and not is_random(part, path)
                or skipped and overlaps(*m.span(), skipped)):
            found.append((start, end))
            start = -1
        else:
            start, end = m.start() if start < 0 else start, m.end()
    return [(a, b) for a, b in [*found, (start, end)] if a >= 0 and b - a >= SHORTEST_RANDOM and is_random(run[a:b], path)]


def find_secrets(text: str | None, path: str) -> list[Span]:
    """All secrets of one text, none for a null or empty one; ``random`` spans never overlap others."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if max(map(len, text.split()), default=0) >= SHORTEST:
        if "AKIA" in text:
            found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
        found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
        known = list(found)
        for m in CANDIDATE.finditer(text):
            if IDENTIFIER.fullmatch(m[0]):
                continue
            if re.search("[0-9]", m[0]) and not overlaps(*m.span(), known) and is_random(m[0], path):
                found.append(Span("random", *m.span()))
            else:
                spans = [(m.start() + a, m.start() + b) for a, b in random_stretches(m[0], path)]
                found += [Span("random", *span) for span in spans if not overlaps(*span, known)]
    return found


def secret_spans(text: Column, path: str) -> Column:
    """Struct of counts per known shape, the digest of those spans and all spans as text."""
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        none, rows = (0, 0, 0, sha256_text(""), ""), []
        for text in texts:
            spans = find_secrets(text, path)
            if not spans:
                rows.append(none)
                continue
            kinds = [s.kind for s in spans]
            rows.append((kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                         sha256_text(joined([s for s in spans if s.kind != "random"], KINDS)), joined(spans, KINDS)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return scan(text)


def redact(text: str | None, path: str, mark: str) -> str | None:
    spans = sorted(find_secrets(text, path), key=lambda s: (s.start, -s.end))
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join([*out, text[at:]]) if spans else text


def without_secrets(text: Column, path: str, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; null stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, path, mark) for t in texts], dtype=object)

    return clean(text)


def document_secrets(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts, digest and spans; a text without any has empty spans."""
    path = vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, base, "documents")
    return docs.select("doc_id", secret_spans(F.col("text"), path).alias("s")).select("doc_id", "s.*")
