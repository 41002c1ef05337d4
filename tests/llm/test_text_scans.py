"""Tokenizing, secret and personal-data scans against plain versions of the same rules. All secrets,
addresses and numbers here are made up for the tests."""

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from tessera.llm import personal_data, secret_scan, tokenization

WORDS = tokenization.vocabulary_path("word_bpe_49k.json")
BYTES = tokenization.vocabulary_path("byte_bpe_50k.tiktoken")
ODD = ["", " \n\t ", "It's THE end, isn't it? 3.14", "é́ ſtraße İI ㄱ가 漢字 😀👍", "a\x1cb\x85c\xa0d",
       "x<|endoftext|>y <|startoftext|>", "a" * 5000, "!?" * 400, "deeply-nested" * 30]


def test_encoding_equals_the_library_and_decodes_alike():
    own, library = tokenization.PrefixEncoder(WORDS), Tokenizer.from_file(WORDS)
    rng, names = random.Random(3), sorted(library.get_vocab())
    texts = ODD + ["".join(rng.choice(names).replace("</w>", rng.choice(["", " "])) for _ in range(8)) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def plain_secrets(text):
    words = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = rf"""(?:{words}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return sorted([("assign", *m.span()) for m in re.finditer(assign, text) if len(m[1]) >= 8]
                  + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                  + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_known_secret_shapes_equal_the_plain_patterns():
    rng = random.Random(4)
    parts = ["token", "API_KEY", "ſecret", "secret", "=", ":", " ", '"', "abc12345", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "f" * 20]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert sorted(s for s in secret_scan.find_secrets(text, BYTES) if s.kind != "random") == plain_secrets(text)


def test_random_strings_are_found_and_identifiers_left():
    found = secret_scan.find_secrets("use qX7tPz9KvR2mW4sLbY8h now", BYTES)
    assert [(s.kind, s.start, s.end) for s in found] == [("random", 4, 24)]
    assert secret_scan.find_secrets("id 123E4567-E89B-12D3-A456-426614174000 internationalization2024edition", BYTES) == []
    assert secret_scan.redact("password=abcdefgh1 end", BYTES, "[x]") == "[x] end"
    assert secret_scan.redact(None, BYTES, "[x]") is None


def test_random_strings_without_digits_or_joined_to_words_are_found():
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    for alphabet in (letters, letters + "0123456789"):
        for before, after in (("", ""), ("https-production-service-account-", ""), ("config/production/", "/settings")):
            for _ in range(200):
                key = "".join(rng.choice(alphabet) for _ in range(24))
                spans = secret_scan.find_secrets(f"use {before}{key}{after} now", BYTES)
                assert any(s.start <= 4 + len(before) and s.end >= 28 + len(before) for s in spans), key
    for text in ("internationalization-of-production-services", "a" + "_" * 40, "A-B-C-D-E-F-G-H-I-J-K-L-M",
                 "production/customers/accounts/123E4567-E89B-12D3-A456-426614174000/international/settings"):
        assert secret_scan.find_secrets(text, BYTES) == []


def test_personal_data_checks():
    text = "a.b@c.de 1.2.3.4 999.1.1.1, 4111 1111 1111 1111, +1 (743) 555-3824 DE89 3704 0044 0532 0130 00"
    assert [s.kind for s in personal_data.find_personal_data(text)] == ["email", "ip", "card", "phone", "iban"]
    assert [s.kind for s in personal_data.find_personal_data("her SSN is 123-45-6789")] == ["identity"]
    assert personal_data.find_personal_data("order 123-45-6789") == personal_data.find_personal_data(None) == []


def test_bank_accounts_before_other_words_and_with_card_like_digits():
    account = "DE89370400440532013000"
    for after in ("", " BIC COBADEFFXXX", " EUR 20", " 2024", " GB", ", x"):
        found = personal_data.find_personal_data(f"to {account}{after}")
        assert [(s.start, s.end) for s in found if s.kind == "iban"] == [(3, 25)]
    both = personal_data.find_personal_data(f"{account} GB29 NWBK 6016 1331 9268 19 EUR")
    assert [(s.start, s.end) for s in both if s.kind == "iban"] == [(0, 22), (23, 50)]
    for k in range(10**9, 10**9 + 300):
        digits = f"37040044{k}"
        account = f"DE{98 - int(digits + '131400') % 97:02}{digits}"
        kinds = [s.kind for s in personal_data.find_personal_data(account)]
        assert kinds in (["iban"], ["card", "iban"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scans_keep_every_row(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    n = spark.read.parquet(f"{base}/documents.parquet").count()
    for job in (tokenization.document_token_digests, secret_scan.document_secrets, personal_data.document_personal_data):
        assert len(job(spark, base).collect()) == n
