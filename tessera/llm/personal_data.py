"""Personal data in text: patterns propose, checksums confirm, words nearby settle the rest.

E-mail and IP addresses, card and phone numbers are reported whenever their pattern and check hold.
Bank accounts (IBAN) need the length of their country and a valid mod-97 remainder. Identity numbers have no checksum; they are
reported if words around them lift their score over ``THRESHOLD``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import Span, joined, overlaps, sha256_text
from tessera.sources.tables import read_table

KINDS = {"email": 0, "ip": 1, "card": 2, "phone": 3, "iban": 4, "identity": 5}
BASE_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
WORD = re.compile("[A-Za-z0-9]")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead only, so that an account is also found in what follows another one.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
# Words that speak for or against an identity number nearby, with what they add to its score.
CONTEXT = {"ssn": 0.5, "social security": 0.5, "identity": 0.3, "taxpayer": 0.4, "born": 0.2, "passport": 0.3,
           "order": -0.2, "part no": -0.3, "invoice": -0.2}
PATTERN_SCORE, THRESHOLD, NEARBY = 0.3, 0.6, 50


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Valid bank accounts without overlap. Words and numbers after one may look like its next groups, so it
    ends where its country's length says; for other countries, at the last word border that makes it valid."""
    floor = 0
    for m in IBAN.finditer(text):
        if m.start() < floor:
            continue
        at = [i for i in range(*m.span(1)) if text[i] != " "]
        length = IBAN_LENGTHS.get(m[1][:2])
        for n in range(len(at), 14, -1) if length is None else [length]:
            end = at[n - 1] + 1 if n <= len(at) else 0
            if end and not WORD.match(text, end) and mod97(text[m.start():end].replace(" ", "")):
                floor = end
                yield m.start(), end
                break


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap, looked up from each ``@`` outwards so that long words cost nothing."""
    at, floor = text.find("@"), 0
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def context_score(text: str, start: int, end: int) -> float:
    around = text[max(0, start - NEARBY):end + NEARBY].lower()
    return PATTERN_SCORE + sum(weight for word, weight in CONTEXT.items() if word in around)


def find_personal_data(text: str | None) -> list[Span]:
    """All spans of one text, none for a null or empty one. The digits of a bank account may also be
    reported as a card; identity numbers never overlap the pattern kinds."""
    if not text:
        return []
    found = [Span("email", *span) for span in emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return found
    found += [Span("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups())]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if len(digits) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    known = list(found)
    found += [Span("iban", *span) for span in accounts(text)]
    found += [Span("identity", *m.span()) for m in IDENTITY.finditer(text)
              if not overlaps(*m.span(), known) and context_score(text, *m.span()) >= THRESHOLD]
    return found


def personal_data_spans(text: Column) -> Column:
    """Struct of counts per pattern kind, the digest of those spans and all spans as text."""
    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        none, rows = (0, 0, 0, 0, sha256_text(""), ""), []
        for text in texts:
            spans = find_personal_data(text)
            if not spans:
                rows.append(none)
                continue
            kinds = [s.kind for s in spans]
            rows.append((*map(kinds.count, BASE_KINDS), sha256_text(joined([s for s in spans if s.kind in BASE_KINDS], KINDS)),
                         joined(spans, KINDS)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return scan(text)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts, digest and spans; a text without any has empty spans."""
    docs = read_table(spark, base, "documents")
    return docs.select("doc_id", personal_data_spans(F.col("text")).alias("p")).select("doc_id", "p.*")
