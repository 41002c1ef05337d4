import functools
import itertools

import pandas as pd
import pytest

from tessera.functions import text as X
from tessera.plans import search
from tests.oracle import assert_matches

CASES = [
    (search.price_extended_stats, search.PRICE_EXTENDED_STATS_SQL),
    (search.catalog_ingest, search.CATALOG_INGEST_SQL),
    (search.product_facets, search.PRODUCT_FACETS_SQL),
    (search.postings_build, search.POSTINGS_BUILD_SQL),
    (search.bm25_product_search, search.BM25_PRODUCT_SEARCH_SQL),
    (search.phrase_search, search.PHRASE_SEARCH_SQL),
    (search.keyword_search, search.KEYWORD_SEARCH_SQL),
    (search.autocomplete_suggest, search.AUTOCOMPLETE_SUGGEST_SQL),
    (search.significant_terms, search.SIGNIFICANT_TERMS_SQL),
    (search.fuzzy_term_search, search.FUZZY_TERM_SEARCH_SQL),
    (search.saved_query_percolate, search.SAVED_QUERY_PERCOLATE_SQL),
    (search.catalog_token_analysis, search.CATALOG_TOKEN_ANALYSIS_SQL),
    (search.multi_field_search, search.MULTI_FIELD_SEARCH_SQL),
    (search.function_score_ranking, search.FUNCTION_SCORE_RANKING_SQL),
    (search.boolean_product_search, search.BOOLEAN_PRODUCT_SEARCH_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), sql, odd)


def test_analyzer_on_odd_text(spark):
    # Made-up product text with markup, accents, Hangul, apostrophes and a very long token.
    rows = [("<b>Crème</b> BRÛLÉE don't 한국어 a1b2", ), ("x" * 600,), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(X.split_long(X.analyze(df["t"]))).collect()]
    assert got[0] == ["crème", "brûlée", "don't", "한국어", "a1b2"]
    assert [len(t) for t in got[1]] == [255, 255, 90]
    assert got[2] == []


def test_deletion_neighbourhood_finds_swaps(spark):
    df = spark.createDataFrame([("abcd", "badc"), ("shoe", "shoes"), ("kitten", "sitting")], "a string, b string")
    got = df.select(F_overlap(df)).collect()
    assert [r[0] for r in got] == [True, True, False]


def F_overlap(df):
    from pyspark.sql import functions as F

    return F.size(F.array_intersect(X.deletions(df["a"], 2), X.deletions(df["b"], 2))) > 0


def whole_distance(a, b):
    """Damerau-Levenshtein distance by its recurrence, one pair at a time."""
    @functools.cache
    def d(i, j):
        if not i or not j:
            return i + j
        best = min(d(i - 1, j) + 1, d(i, j - 1) + 1, d(i - 1, j - 1) + (a[i - 1] != b[j - 1]))
        for k in range(1, i):
            for m in range(1, j):
                if a[k - 1] == b[j - 1] and a[i - 1] == b[m - 1]:
                    best = min(best, d(k - 1, m - 1) + (i - k - 1) + 1 + (j - m - 1))
        return best
    return d(len(a), len(b))


def test_edit_distances():
    words = ["".join(w) for n in range(5) for w in itertools.product("ab가", repeat=n)]
    pairs = pd.DataFrame([(a, b) for a in words for b in words[::3]], columns=["a", "b"])
    want = [min(whole_distance(a, b), 3) for a, b in zip(pairs.a, pairs.b)]
    assert X.edit_distances(pairs.a, pairs.b).clip(upper=3).tolist() == want
    assert X.edit_distances(pd.Series(["ca", "kitten"]), pd.Series(["abc", "sitting"])).tolist() == [2, 3]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_spelling_matches_reference_sql_on_ascii_words(spark, sf, odd, which):
    """DuckDB's levenshtein counts bytes, so the comparison keeps words written in ASCII only."""
    from pyspark.sql import functions as F

    base = sf if which == "sf" else odd
    ascii_only = F.col("word").rlike("^[ -~]*$")
    got = search.spelling_suggest(spark, base).where(ascii_only)
    sql = "SELECT * FROM (" + search.SPELLING_SUGGEST_SQL + ") WHERE regexp_matches(word, '^[ -~]*$')"
    assert_matches(got, sql, base)


def test_fingerprint_groups_reordered_and_accented_copies(spark, scratch_dir):
    import os

    # Made-up product descriptions: the first three share a token set once accents fold and order is ignored.
    rows = [("p1", "Crème brûlée <b>kit</b>"), ("p2", "kit BRULEE creme creme"), ("p3", "brûlée, crème; kit!"),
            ("p4", "crème kit"), ("p5", None), ("p6", "<i></i>")]
    spark.createDataFrame(rows, "product_id string, description string").write.parquet(
        os.path.join(scratch_dir, "product_catalog.parquet"))
    got = [tuple(r) for r in search.fingerprint_duplicates(spark, scratch_dir).collect()]
    assert got == [("brulee creme kit", 3, ["p1", "p2", "p3"])]
