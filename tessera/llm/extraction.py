"""Main text of web pages by wrapper induction.

A few pages of each host are aligned by simple tree matching. Places whose text is the same on all of
them, and differs on no other page of the host, are the host's template. On every page, the content is the
smallest element outside of which there is nothing but template. Parts that by their name are menus,
adverts, comments and the like are left out everywhere, unless they hold the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)"
                   r"|[^<]+|<", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
# Opening one of these ends an open element of the same kind beside it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
NEVER = frozenset("aside button footer form head iframe menu nav noscript object script select style svg template "
                  "textarea title".split())
# Words in class, id and role that mark what is not part of an article.
ASIDES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                   "footer menu nav navbar navigation newsletter notice notification popup promo promoted related "
                   "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
EXEMPLARS, MOST = 4, 0.8
# The share of a page's text from which an element holds the article, whatever its name: for elements
# without an article element inside, with one, and with a main element.
SHARES = (MOST, 0.5, 0.0)


class Node:
    """An element: its label, and its children, where plain strings are text. ``core`` elements hold the article.

    ``place`` stands for the labels from the root down to the element; equal siblings share it.
    """

    __slots__ = ("tag", "label", "parts", "parent", "core", "aside", "place")

    def __init__(self, tag: str, names: str = "", parent: Node | None = None):
        words = re.findall(r"[a-z]+", names.lower())
        self.tag, self.parts, self.parent = tag, [], parent
        self.label = ".".join([tag, *sorted(set(words))])
        self.place = xxhash.xxh64_intdigest(self.label, parent.place if parent else 0) >> 1
        self.core, self.aside = False, tag in NEVER or not ASIDES.isdisjoint(words)


def settle(nodes: list[Node]) -> None:
    """Decides which of a page's elements, parents first, hold the article and so are no asides."""
    shown: dict[int, bool] = {}
    sizes, holds = dict.fromkeys(map(id, nodes), 0), dict.fromkeys(map(id, nodes), 0)
    for node in nodes:
        shown[id(node)] = (node.tag not in NEVER or node.tag == "form") and (node.parent is None or shown[id(node.parent)])
    for node in reversed(nodes):
        if shown[id(node)]:
            key, up = id(node), id(node.parent)
            sizes[key] += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
            holds[key] = max(holds[key], ("article", "main").index(node.tag) + 1 if node.tag in ("article", "main") else 0)
            if node.parent is not None:
                sizes[up] += sizes[key]
                holds[up] = max(holds[up], holds[key])
    inside: set[int] = set()
    for node in nodes:
        if shown[id(node)]:
            size = sizes[id(node)]
            node.core = size > 0 and size >= SHARES[holds[id(node)]] * sizes[id(nodes[0])]
            # The name of an article tells its subject, that of an article inside another one its part in it.
            if node.core or node.tag in ("html", "body") or node.tag == "article" and id(node.parent) not in inside:
                node.aside = False
            if node.tag == "article" or id(node.parent) in inside:
                inside.add(id(node))


def parse(html: str) -> Node:
    """The element tree of a page; unclosed elements end with their parent, cut tags are dropped."""
    root = Node("")
    nodes, stack, at = [root], [root], 0
    while m := TOKEN.match(html, at):
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            if m[0][0] != "<" or len(m[0]) == 1:
                stack[-1].parts.append(m[0])
        elif m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
        else:
            if tag in BLOCKS and any(n.tag == "p" for n in stack[-4:]):
                del stack[next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == "p"):]
            while stack[-1].tag in CLOSES.get(tag, ()):
                stack.pop()
            node = Node(tag, " ".join("".join(g) for g in NAMES.findall(m[3])) if m[3] else "", stack[-1])
            stack[-1].parts.append(node)
            nodes.append(node)
            if tag in RAW:
                end = re.compile(f"</{tag}", re.I).search(html, at)
                at = end.start() if end else len(html)
            if tag not in VOID and not m[3].endswith("/"):
                stack.append(node)
    settle(nodes)
    return root


def blocks(node: Node) -> list[str]:
    """Texts of the blocks below ``node`` in page order, without asides."""
    found, line = [], []

    def end() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            found.append(text)

    todo: list[Node | str | None] = list(reversed(node.parts))
    while todo:
        part = todo.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.aside:
            if part.tag in BLOCKS:
                end()
                todo.append(None)
            todo += reversed(part.parts)
    end()
    return found


class Shape:
    """A node for alignment: siblings with the same label are one, as repeats of a list are."""

    __slots__ = ("label", "place", "text", "children")

    def __init__(self, nodes: list[Node]):
        self.label, self.place = nodes[0].label, nodes[0].place
        self.text = "\n".join(t for n in nodes for t in blocks(n))
        by_label: dict[str, list[Node]] = {}
        for node in nodes:
            for part in node.parts:
                if isinstance(part, Node) and not part.aside and part.tag in BLOCKS:
                    by_label.setdefault(part.label, []).append(part)
        self.children = [Shape(group) for group in by_label.values()]


def matched(a: Shape, b: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the most pairs of equal nodes that keep order and parents, with the pairs."""
    if a.label != b.label:
        return 0, []
    row: list[tuple[int, list]] = [(0, [])] * (len(b.children) + 1)
    for x in a.children:
        above, row = row, [(0, [])]
        for j, y in enumerate(b.children):
            n, pairs = matched(x, y)
            both = above[j][0] + n, above[j][1] + pairs
            row.append(max(both, above[j + 1], row[j], key=lambda found: found[0]))
    return row[-1][0] + 1, [(a, b), *row[-1][1]]


def induce(pages: list[str]) -> list[int]:
    """Places whose text is the same on all the given pages of one host, without those inside others."""
    shapes = list({s.text: s for s in (Shape([parse(p)]) for p in pages)}.values())
    if len(shapes) < 2:
        return []
    constant = set.intersection(*({id(a) for a, b in matched(shapes[0], other)[1] if a.text and a.text == b.text}
                                  for other in shapes[1:]))
    found, todo = [], [shapes[0]]
    while todo:
        shape = todo.pop()
        if id(shape) in constant:
            found.append(shape.place)
        else:
            todo += shape.children
    return found


def shown(root: Node) -> list[Node]:
    """``root`` and all elements below it that are in no aside, parents first, in page order."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo += [p for p in reversed(node.parts) if isinstance(p, Node) and not p.aside]
    return found


def place_texts(html: str) -> dict[int, int]:
    """A hash of the text at each place of a page that has any."""
    nodes = shown(parse(html))
    hashes: dict[int, int] = {}
    for node in reversed(nodes):
        parts = [" ".join(p.split()) if isinstance(p, str) else str(hashes.get(id(p), "")) for p in node.parts]
        if any(parts):
            hashes[id(node)] = xxhash.xxh64_intdigest("\n".join(filter(None, parts)))
    found: dict[int, int] = {}
    for node in nodes:
        if node.tag in BLOCKS and id(node) in hashes:
            found[node.place] = xxhash.xxh64_intdigest(str(hashes[id(node)]), found.get(node.place, 0)) >> 1
    return found


def content(root: Node, template: frozenset[int]) -> Node:
    """The smallest element with all text of the page that is neither template nor in asides."""
    at = root
    while at.tag not in ("article", "main"):
        left = [p for p in at.parts if (p.strip() if isinstance(p, str) else not p.aside and (p.core or p.place not in template))]
        if len(left) > 1:
            left = [p for p in left if isinstance(p, str) or blocks(p)]
        if len(left) != 1 or isinstance(left[0], str) or not any(isinstance(p, Node) and p.tag in BLOCKS for p in left[0].parts):
            break
        at = left[0]
    return at


def articles(node: Node) -> list[Node]:
    """The outermost article and main elements below ``node`` in page order, without those in asides."""
    found, todo = [], [node]
    while todo:
        at = todo.pop()
        if at is not node and at.tag in ("article", "main"):
            found.append(at)
        else:
            todo += [p for p in reversed(at.parts) if isinstance(p, Node) and not p.aside]
    return found


def main_text(html: str | None, template: Iterable[int] = ()) -> str:
    """The article's blocks joined by blank lines; empty for a null or empty page.

    ``template`` has the places whose text is the same all over the host. Below the content only those with
    a class, id or role are left out: a bare heading or paragraph belongs to the article even if it recurs.
    Article and main elements are the content if they have most of its text.
    """
    root, template = parse(html or ""), frozenset(template)
    place = content(root, template)
    for node in shown(place) if template else ():
        node.parts = [p for p in node.parts if isinstance(p, str) or p.core or "." not in p.label or p.place not in template]
    text = "\n\n".join(blocks(place))
    if place.tag not in ("article", "main"):
        inside = "\n\n".join(t for node in articles(place) for t in blocks(node))
        if 2 * len(inside) >= len(text):
            return inside
    return text


def extract(pages: DataFrame, url: Column, html: Column, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` of every page and its main ``text``.

    Pages are compared within a host; those without a host count as one. At most ``EXEMPLARS`` pages of a
    host, chosen by hash, are aligned to propose its template; what differs on any page of the host is none.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(*keep, html.alias("_html"), host.alias("_host"))
    mark = F.xxhash64("_html")
    chosen = (rows.where("_html is not null").groupBy("_host", F.pmod(mark, F.lit(EXEMPLARS)).alias("slot"))
              .agg(F.min_by("_html", mark).alias("page")).groupBy("_host").agg(F.collect_list("page").alias("pages")))

    @F.pandas_udf("array<long>")
    def proposed(hosts: pd.Series) -> pd.Series:
        return pd.Series([induce(sorted(h)) for h in hosts], dtype=object)

    @F.pandas_udf("place array<long>, hash array<long>")
    def places(htmls: pd.Series) -> pd.DataFrame:
        found = [place_texts(h) for h in htmls]
        return pd.DataFrame({"place": [list(f) for f in found], "hash": [list(f.values()) for f in found]}, dtype=object)

    @F.pandas_udf("string")
    def texts(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, () if t is None else t.tolist()) for h, t in zip(htmls, templates)], dtype=object)

    same = (rows.where("_html is not null").select("_host", places("_html").alias("p"))
            .select("_host", F.explode(F.arrays_zip("p.place", "p.hash")).alias("p"))
            .groupBy("_host", F.col("p.place").alias("place")).agg(F.min("p.hash").alias("a"), F.max("p.hash").alias("b"))
            .where("a = b"))
    found = (chosen.select("_host", F.explode(proposed("pages")).alias("place")).join(same, ["_host", "place"])
             .groupBy("_host").agg(F.collect_set("place").alias("_template")))
    return rows.join(found, "_host", "left").withColumn("_text", texts("_html", "_template")).drop(
        "_html", "_host", "_template").withColumnRenamed("_text", "text")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    pages = read_table(spark, base, "pages")
    found = extract(pages, F.col("url"), F.col("html"), [F.col("page_id"), F.col("url")])
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
