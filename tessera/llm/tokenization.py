"""Exact byte-pair encoding by dynamic programming over prefixes.

The encoding of every prefix of a piece ends in exactly one token. That token is the longest
vocabulary entry ending there which may follow the last token of what lies before it. An automaton
over the vocabulary lists the entries that end at each position, a table of merge ranks says which
tokens may stand side by side, and following the stored tokens backwards gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.sources.tables import read_table

WORD_END = "</w>"
# The letter, digit and symbol runs of the tokenizer's split pattern, and the printable Latin-1 text
# that this form covers; it needs no normalization but lower case.
LATIN = re.compile("[!-~¡-¬®-ÿ]+")
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼½¾]+")
CACHED_ENTRIES = 600_000
CACHED_LENGTH = 48


def remember(cache: dict, text: str, found: tuple) -> None:
    """Keep short texts, starting anew when the cache is full."""
    if len(text) <= CACHED_LENGTH:
        if len(cache) >= CACHED_ENTRIES:
            cache.clear()
        cache[text] = found


class PrefixEncoder:
    """Encodes text with the vocabulary and merges of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.names = {i: token for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names.update({i: token for token, i in self.special.items()})
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.merge_rank: dict[int, int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.merge_rank[pair[0] << 32 | pair[1]] = rank
            self.halves.setdefault(vocab[left + right], (rank, *pair))
        self.latin_bytes = {i: self.split(chr(i))[0][0] for i in range(0xA1, 0x100) if i != 0xAD}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            symbols = self._symbols(token.removesuffix(WORD_END), token.endswith(WORD_END))
            self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()
        self.edges: dict[int, dict[int, list[tuple[int, float]]]] = {1: {}, 2: {}}
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, tuple[int, bytes, str]] = {}
        self.chunks: dict[str, tuple[int, bytes, str]] = {}

    @staticmethod
    def _symbols(piece: str, ends_word: bool) -> str:
        """One character per starting symbol; the last one of a word has a form of its own."""
        return piece[:-1] + chr(0xE000 + ord(piece[-1])) if ends_word and piece else piece

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of ``token`` that ever touch its left (1) or right (2) edge, smallest first, with
        the rank of the merge that swallows each."""
        parts, swallowed = self.edges[side].get(token), float("inf")
        if parts is None:
            parts, part = [], token
            while True:
                parts.append((part, swallowed))
                made = self.halves.get(part)
                if not made:
                    break
                swallowed, part = made[0], made[side]
            parts.reverse()
            self.edges[side][token] = parts
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens keeps the border between them.

        The parts at the border grow as merges are made by rank, the left one first on equal ranks. The
        border falls if two parts that meet there can merge before either is swallowed.
        """
        lefts, rights, i, j = self._edge(left, 2), self._edge(right, 1), 0, 0
        while True:
            (a, a_gone), (b, b_gone) = lefts[i], rights[j]
            rank = self.merge_rank.get(a << 32 | b)
            if rank is not None and rank < a_gone and rank <= b_gone:
                return False
            if a_gone <= b_gone:
                i += 1
                if i == len(lefts):
                    return True
            else:
                j += 1

    def encode_piece(self, piece: str) -> tuple[int, bytes, str]:
        """Count, packed ids and decoded text of a pre-tokenized piece in the vocabulary's byte alphabet."""
        symbols, pairs = self._symbols(piece, True), self.pairs
        last, begin = [-1] * (len(symbols) + 1), [0] * (len(symbols) + 1)
        for end, (token, length) in self.automaton.iter(symbols):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    fits = pairs.get(before << 32 | token)
                    if fits is None:
                        fits = pairs[before << 32 | token] = self.compatible(before, token)
                    if not fits:
                        continue
                last[end], begin[end] = token, start
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at = begin[at]
        ids.reverse()
        return len(ids), struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)

    def _pieces(self, text: str) -> list[str]:
        if LATIN.fullmatch(text):
            pieces = LATIN_PIECES.findall(text.lower())
            return pieces if text.isascii() else [p.translate(self.latin_bytes) for p in pieces]
        return [piece for piece, _ in self.split(self.normalize(text))]

    def _chunk(self, chunk: str) -> tuple[int, bytes, str]:
        """Count, packed ids and decoded text of a stretch without spaces."""
        found = []
        for part in self.special_split.split(chunk) if self.special_split else [chunk]:
            if part in self.special:
                found.append((1, struct.pack("<I", self.special[part]), part))
            elif part:
                for piece in self._pieces(part):
                    known = self.pieces.get(piece)
                    if known is None:
                        known = self.encode_piece(piece)
                        remember(self.pieces, piece, known)
                    found.append(known)
        if len(found) != 1:
            found = [(sum(n for n, _, _ in found), b"".join(i for _, i, _ in found), " ".join(t for _, _, t in found))]
        remember(self.chunks, chunk, found[0])
        return found[0]

    def chunks_of(self, text: str) -> list[tuple[int, bytes, str]]:
        """No token spans white space, so each stretch between spaces is encoded on its own."""
        known, miss = self.chunks.get, self._chunk
        return [known(c) or miss(c) for c in text.replace("\n", " ").split(" ") if c]

    def encode(self, text: str) -> list[int]:
        packed = b"".join(ids for _, ids, _ in self.chunks_of(text))
        return list(struct.unpack(f"<{len(packed) // 4}I", packed))

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces, which is how this kind of tokenizer file decodes."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(path: str) -> PrefixEncoder:
    """One encoder per worker process and file."""
    return PrefixEncoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(text: Column, path: str) -> Column:
    """Array of token ids of ``text``; a null text has none."""
    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encoder(path).encode(t or "") for t in texts], dtype=object)

    return ids(text)


def token_digests(text: Column, path: str) -> Column:
    """Struct of the token count and the SHA-256 of the packed ids and of the decoded text."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = encoder(path), []
        for text in texts:
            found = own.chunks_of(text or "")
            rows.append((sum([n for n, _, _ in found]),
                         hashlib.sha256(b"".join([ids for _, ids, _ in found])).hexdigest(),
                         hashlib.sha256(" ".join([t for n, _, t in found if n]).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def document_token_digests(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    Null and empty texts have no tokens; repeated rows are each encoded; other columns are ignored.
    """
    path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    docs = read_table(spark, base, "documents")
    return docs.select("doc_id", token_digests(F.col("text"), path).alias("t")).select("doc_id", "t.*")
