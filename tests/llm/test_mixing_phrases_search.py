"""Source mixing, phrase mining and lexical search against plain Python on small made-up rows."""

import collections
import math
import random
import re

import pytest

from tessera.llm import collocations, lexical_search, mixing

SCHEMA = "doc_id long, text string, lang string, source string, turns string, a int"


def made_up(seed=3, n=90):
    """Texts over few words with set phrases, plus blanks, nulls, repeated rows and one very long text."""
    rng = random.Random(seed)
    names = ["red fox", "Red fox den", "New York City Hall", "x", "ÉTÉ chaud", "a", "b", "c.", "d,", "e\n", "it's", "f\x1fg", "7"]
    texts = [" ".join(rng.choice(names) for _ in range(rng.randrange(60))) for _ in range(n)]
    texts += [None, "", " \t\n", ".", "red fox den " * 4000]
    rows = [(i, t, rng.choice(["en", "en", "de", None]), rng.choice(["s", "s", "big", None, "ü"]), "kept", 1)
            for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4]]


def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def phrases(rows, most, least):
    """All counts in dictionaries."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p for p in f if len(p) > 1 and f[p] >= least}
        held = collections.defaultdict(int)
        for p in found:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    held[p[i:i + n]] = max(held[p[i:i + n]], f[p])
        rows = []
        for p in found:
            if 100 * held[p] < 80 * f[p]:
                score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, most", [(30, 2000), (3, 7)])
def test_phrases_equal_plain_counts(spark, monkeypatch, least, most):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(collocations, "PART_BYTES", 4000)
    rows = made_up()
    got = collocations.collocations(docs(spark, rows), most, least)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == phrases(rows, most, least)


def test_phrases_of_no_rows(spark):
    assert collocations.collocations(docs(spark, []), 5).count() == 0


def test_counters_keep_every_frequent_key():
    """A summary with fewer counters than keys still holds each key that reaches the threshold, in any order."""
    import numpy as np

    rng = np.random.default_rng(2)
    for _ in range(20):
        stream = np.concatenate([rng.zipf(1.3, 6000) % 5000, np.repeat(6000, 30)]).astype(np.uint32)
        rng.shuffle(stream)
        summary = collocations.Summary(len(stream) // 30 + 1)
        for part in np.array_split(stream, 40):
            summary.add(*np.unique(part, return_counts=True))
        keys, counts = np.unique(stream, return_counts=True)
        assert set(keys[counts >= 30]) <= set(summary.frequent(30))
        assert summary.missed < 30 and len(summary.keys) <= summary.capacity


def targets(sizes, weights, most):
    """Shares by weight; what exceeds a source's limit is shared again among the others."""
    out, left, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while free and left > 1e-9:
        unit = left / sum(weights[s] for s in free)
        for s in list(free):
            out[s] += unit * weights[s]
        left = 0.0
        for s in [s for s in free if out[s] >= most * sizes[s]]:
            left += out[s] - most * sizes[s]
            out[s] = float(most * sizes[s])
            free.remove(s)
    return out


def test_mix_meets_its_targets(spark):
    rows = made_up(5)
    sized = docs(spark, rows).selectExpr("*", "coalesce(regexp_count(text, '[^ \\\\t-\\\\r]+'), 0) as size")
    plans = {"s": [1.0, 0.0], "big": [3.0, 1.0, 2.0], None: [0.1, 0.1], "ü": [9.0, 11.0]}
    schedules = spark.createDataFrame(list(plans.items()), "source string, weights array<double>")
    mix = mixing.mixed(sized, schedules).collect()
    assert len(mix) == len(rows) and {r.a for r in mix} == {1}
    sizes, taken = collections.Counter(), collections.Counter()
    for r in mix:
        sizes[r.source] += r["size"]
        taken[r.source] += sum(t.words for t in r.turns)
        assert all(0 <= t.position <= 1 and t.words <= r["size"] for t in r.turns) and len(r.turns) <= 3
    want = targets(sizes, {"s": 0.5, "big": 1.75, None: 0.1, "ü": 10.0}, 3)
    for r in mix:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source], abs_tol=1e-6)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    again = mixing.mixed(sized.repartition(5), schedules).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))


def test_mix_follows_its_schedule(spark):
    """Of equally long documents, the share met at time t is the area under the schedule up to t."""
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id % 4 = 0, 'up', 'down') as source", "10 as size")
    schedules = spark.createDataFrame([("up", [0.0, 2.0]), ("down", [2.0, 1.0, 0.0])], "source string, weights array<double>")
    order = mixing.in_training_order(mixing.mixed(rows, schedules)).collect()
    at = [r.position for r in order]
    assert at == sorted(at) and sum(r.words for r in order) == 40_000
    for source, area in (("up", lambda t: t * t), ("down", lambda t: 2 * t - t * t)):
        own = [r.position for r in order if r.source == source]
        assert all(abs(area(t) - i / len(own)) < 0.001 for i, t in enumerate(own))


def test_mix_of_odd_sources(spark):
    """No rows; a source without words; one without a schedule; one of weight 0."""
    schedules = spark.createDataFrame([("s", [1.0, 1.0]), ("zero", [0.0, 0.0]), ("e", [1.0, 1.0])], "source string, weights array<double>")
    rows = spark.createDataFrame([(1, "s", 5), (2, "zero", 5), (3, "other", 5), (4, "e", 0), (5, "s", None)],
                                 "doc_id long, source string, size long")
    got = {r.doc_id: (r.target, sum(t.words for t in r.turns)) for r in mixing.mixed(rows, schedules).collect()}
    assert got == {1: (5.0, 5), 2: (None, 0), 3: (None, 0), 4: (0.0, 0), 5: (5.0, 0)}
    assert mixing.mixed(rows.limit(0), schedules).count() == 0


def ranking(rows, items, k):
    terms = lambda text: re.findall("[^\x00-/:-@[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(r[0], terms(r[1])) for r in rows]
    some, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    df = collections.Counter(w for _, t in found for w in set(t))
    out = []
    for item, text in items:
        scores = []
        for doc, t in found:
            tf, m = collections.Counter(t), 75 + 25 * len(t) * some // total
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 12 * m))
                        for w in terms(text))
            if score:
                scores.append((-score, doc))
        out += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("cells, weight", [(1 << 21, 2**53 // 10**6), (40, 30_000)])
def test_search_equals_plain_scores(spark, monkeypatch, cells, weight):
    """Also with tiny matrices: several blocks of items, tiles of few words, and weights spread over tiles."""
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "ITEM_CELLS", cells)
    monkeypatch.setattr(lexical_search, "TILE_WEIGHT", weight)
    rows = made_up(7)
    items = [(1, "New York, new fox!"), (2, "den " * 50), (3, None), (4, ""), (5, "unknown"), (6, "été été 7 it's"), (7, "ÉTÉ x")]
    found = lexical_search.ranked_documents(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranking(rows, items, 20)


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs(spark, []), items, 3).count() == 0
    assert lexical_search.ranked_documents(docs(spark, made_up()), items.limit(0), 3).count() == 0
