"""Corpus operators against brute force on small made-up rows: nulls, blanks, ties, repeats, extra columns."""

import collections
import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import extraction, line_dedup, neighbours, packing, passages, quality, simhash

SCHEMA = "doc_id long, text string, source string, node string, _q int"


def made_up(seed=1, n=60):
    """Texts over few words, so that windows, lines and whole texts repeat; plus the odd cases."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(12)] + ["the", "of"]
    passage = " ".join(rng.choice(words) + str(i) for i in range(70))
    texts = []
    for _ in range(n):
        text = "\n".join(" ".join(rng.choice(words) for _ in range(rng.randrange(9))) for _ in range(rng.randrange(8)))
        texts.append(rng.choice([text, text + " " + passage, passage[rng.randrange(40):], rng.choice(texts or [text])]))
    texts += [None, "", " \n ", "one", "the of " * 300, "the of " * 300]
    rows = [(i, t, rng.choice(["a", "a", "b", None]), "x", 1) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, texts[1], "b", None, 2)]


def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_counts(spark):
    rows = made_up()
    got = quality.quality_report(docs(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        lines = [line for line in (text or "").split("\n") if line.strip()]
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {p for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
        want.append((i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert quality.keep_good(docs(spark, rows)).columns == docs(spark, rows).columns
    assert quality.keep_good(docs(spark, [])).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up(2)
    found = simhash.near_duplicates(docs(spark, rows), [F.col("doc_id")], F.col("text"), 3, 3).collect()
    prints = {r["fingerprint"]: r["component"] for r in found}
    label = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if bin((a ^ b) % 2**64).count("1") <= 3 and label[a] is not label[b]:
                label[a] |= label[b]
                for p in label[b]:
                    label[p] = label[a]
    assert {frozenset(v) for v in label.values()} == {
        frozenset(p for p in prints if prints[p] == c) for c in prints.values()}
    kept = simhash.keep_one_per_group(docs(spark, rows), 3, 3)
    assert kept.columns == docs(spark, rows).columns
    assert kept.count() == len(set(prints.values()))


def test_gray_index_finds_all_pairs():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**63, 40, dtype=np.uint64)[rng.integers(0, 40, 900)]
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)
    q, found = simhash.GrayIndex(prints).within(prints, 3)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert len(q) == near.sum() and near[q, found].all()


def test_repeated_lines_go_but_the_first(spark):
    rows = [(2, "a\nb\nc\nd\n\nx", "s", "", 0), (1, "q\na\n\nb\nc", "s", "", 0), (3, "a\nb\nc\nd", None, "", 0),
            (4, None, "s", "", 0), (5, "", "s", "", 0), (6, "a\nb", "s", "", 0), (6, "a\nb", "s", "", 0)]
    got = {r["doc_id"]: (r["text"], r["gone"]) for r in
           line_dedup.remove_repeated_lines(docs(spark, rows), removed_col="gone").collect()}
    assert got == {1: ("q\na\n\nb\nc", 0), 2: ("d\n\nx", 3), 3: ("", 4), 4: (None, 0), 5: ("", 0), 6: ("a\nb", 0)}


def test_repeated_passages_equal_brute_force(spark):
    rows = [r for r in made_up(3) if r[0] is not None][:-1]
    first = {}
    for i, text, *_ in rows:
        words = (text or "").split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    want = {}
    for i, text, *_ in rows:
        words = (text or "").split()
        gone = {p for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for p in range(k, k + 50)}
        want[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    got = passages.remove_repeated_passages(docs(spark, rows)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert any(n for _, n, _ in want.values())


def test_packing_covers_all_and_keeps_conflicts_apart(spark):
    rows = made_up(4)
    pieces = packing.pack_documents(docs(spark, rows), F.col("doc_id"), F.length("text"), F.col("source"),
                                    F.xxhash64("text"), capacity=300).collect()
    assert sum(p["doc_end"] - p["doc_start"] for p in pieces) == sum(len(r[1] or "") for r in rows)
    held = collections.defaultdict(list)
    for p in pieces:
        held[p["sequence_id"]].append(p)
    for sequence in held.values():
        assert sum(p["doc_end"] - p["doc_start"] for p in sequence) <= 300
        sources = [p["source"] for p in sequence if p["source"] is not None]
        assert len(sources) == len(set(sources))
    assert packing.pack_texts(docs(spark, [])).count() == 0


def test_packing_keeps_near_copies_apart(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(i, t, f"s{i}", "x", 1) for i, t in enumerate([text, text.upper(), text.title(), "another text", " ", "\n", None])]
    pieces = packing.pack_raw_texts(docs(spark, rows)).collect()
    assert sorted(p["doc_id"] for p in pieces) == list(range(6))
    sequences = {p["doc_id"]: p["sequence_id"] for p in pieces}
    assert len({sequences[i] for i in range(3)}) == len(set(sequences.values())) == 3


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((800, 16)).astype(np.float32)
    vectors[300:340] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[5], (801, None), (820, [0.0] * 16), (840, [float("nan")] * 16), (860, [1.0] * 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    exact, hits = vectors.astype(np.float64), 0
    for q in range(0, 800, 20):
        score = exact @ exact[q]
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(800), -score))[:10].tolist()) & set(got[q]))
    assert set(got) == set(range(0, 800, 20)) and hits / 400 >= 0.9
    assert got[300] == list(range(301, 311))


def test_page_text_without_template(spark):
    page = ('<html><body><nav><a>Menu</a></nav><div class="note-box">Same for all</div><div id=content><h1>T{0} &amp; co</h1>'
            '<p>Body  of\n{0}<br>goes on<p>Next<form>x</form><div class="comments">me too</div></div><footer>f</footer></body></html>')
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(6)]
    pages += [(7, None, None), (8, "http://b.example/", "<p>only &lt;one&gt;<!-- no --></p><script>if (a<b) x</script>"), (9, "x", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extraction.extract(table, F.col("url"), F.col("html"), [F.col("page_id")]).collect()}
    assert got == {i: f"T{i} & co\n\nBody of {i} goes on\n\nNext" for i in range(6)} | {7: "", 8: "only <one>", 9: ""}


def page_text(spark, pages):
    """Main texts of pages of one host, in order."""
    table = spark.createDataFrame([(i, "http://a.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in extraction.extract(table, F.col("url"), F.col("html"), [F.col("page_id")]).sort("page_id").collect()]


def test_page_text_has_all_equal_siblings(spark):
    parts = "".join(f"<section><p>part {k} of {{0}}</p></section>" for k in range(3))
    want = [f"part 0 of {i}\n\npart 1 of {i}\n\npart 2 of {i}" for i in range(6)]
    for page in (f"<body><article>{parts}</article></body>", f"<body>{parts}</body>", f"<body>{parts}</body>".replace("section", "article")):
        assert page_text(spark, [page.format(i) for i in range(6)]) == want
        assert page_text(spark, [page.format(0)]) == want[:1]


def test_page_text_stays_in_containers_named_like_asides(spark):
    text = "<h1>T{0}</h1><p>Body of {0}, long enough to be most of the page</p>"
    menu, talk = "<div class=sidebar>Menu</div>", "<div id=comments><article class=comment><p>me {0}</p></article></div>"
    for page in (f"<body class='single has-sidebar'>{menu}{text}</body>", f"<body>{menu}<form>{text}</form></body>",
                 f"<body><main>{menu}<article class='post comments-open'>{text}</article>{talk}</main></body>",
                 f"<body><div class='page with-sidebar'><main>{text}</main></div>{menu}</body>"):
        want = [f"T{i}\n\nBody of {i}, long enough to be most of the page" for i in range(6)]
        assert page_text(spark, [page.format(i) for i in range(6)]) == want
        assert page_text(spark, [page.format(0)]) == want[:1]


def test_page_text_has_what_stands_beside_a_long_body(spark):
    body = "".join(f"<p>paragraph {k} of {{0}}</p>" for k in range(30))
    page = f"<body><div class=head>Shop</div><div><h1>T{{0}}</h1><p>lead {{0}}</p><div class=body>{body}</div><p>postscript {{0}}</p></div></body>"
    for html in (page, page.replace("<div><h1>", "<article><h1>").replace("</div></body>", "</article></body>")):
        for i, text in enumerate(page_text(spark, [html.format(i) for i in range(6)])):
            lines = text.split("\n\n")
            assert lines[:3] == [f"T{i}", f"lead {i}", f"paragraph 0 of {i}"] and lines[-1] == f"postscript {i}" and len(lines) == 33


def test_page_text_loses_only_what_is_equal_on_all_pages(spark):
    page = "<body><div class=box>Same</div><div><p class=byline>By {1}</p><p>Text {0}</p><p class=legal>All rights</p></div></body>"
    pages = [page.format(i, "Ann" if i else "Bo") for i in range(40)]
    assert page_text(spark, pages) == [f"By {'Ann' if i else 'Bo'}\n\nText {i}" for i in range(40)]


def test_pipeline_stages_keep_columns(spark, data_root):
    base = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    left = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left.count(), stage(spark, left, base)
        assert left.columns == documents.columns
        assert 0 < left.count() <= before, name
    assert corpus_pipeline.run(spark, base).count() > 0


def test_columns_named_like_working_ones_stay(spark):
    """Input columns keep their values whatever they are called."""
    names = ["_id", "_text", "_no_id", "_cut", "_lines", "_solid", "_kept", "row", "component", "fingerprint", "k"]
    texts = ["a\nb\nc\nd", "x\na\nb\nc", "one two three four", "one two three four", None]
    rows = [(i, text, *[f"{name}{i}" for name in names]) for i, text in enumerate(texts)]
    wide = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{name} string" for name in names]]))
    cut = line_dedup.remove_repeated_lines(wide).collect()
    assert sorted((r[0], *r[2:]) for r in cut) == [(r[0], *r[2:]) for r in rows] and {r.doc_id: r.text for r in cut}[1] == "x"
    kept = simhash.keep_one_per_group(wide, 3, 3)
    assert kept.columns == wide.columns
    assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] != 3]
