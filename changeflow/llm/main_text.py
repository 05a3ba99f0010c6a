"""The main text of web pages, by what the pages of one host have in common.

Pages of a host come from the same template.  Their element trees are aligned by simple
tree matching and merged into one tree per host, which remembers how many pages have a
node and whether its text is always the same.  Text that never changes belongs to the
template; text that does fills a slot.  Slots that are menus, adverts and the like by
their own markup are no content either.
"""

from __future__ import annotations

import functools
import itertools
import json
import operator
import re
import zlib
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import frames

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split())
#: Their content is never shown as text, or is no part of an article.
SILENT = frozenset("script style head title noscript template iframe object svg math canvas audio video select "
                   "textarea button datalist".split())
#: All that can stand in a head; anything else ends it.
HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
ASIDE = frozenset("nav footer aside form dialog menu search".split())
#: Words in class, id and role that tell what a block is for.
PURPOSE = frozenset("""ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice popup promo
    related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say nothing else when they stand beside those.
PARTS = frozenset("""area bar block body box button buttons container content form inner item items link links list
    main outer page post posts section site slot top bottom unit wrap wrapper""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Starting one of these ends an open one of the same group.
GROUPS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}


#: Browsers limit nesting too; text below this depth belongs to the element at it.
DEPTH = 200
#: A template forgets nodes that fewer pages than one in this many have.
RARE = 64


def _serves(tag: str, named: dict[str, str]) -> bool:
    """Whether class, role or a section's id tell that an element is no content.

    A mark must say nothing else: "sidebar" and "cookie-bar" do, "with-sidebar" and
    "share-price" do not.  Ids of other elements are often made from a heading."""
    marks = f"{named.get('class', '')} {named.get('role', '')}".lower().split()
    if tag in ("section", "div", "ul"):
        marks += named.get("id", "").lower().split()
    found = [set(re.findall("[a-z]+", mark)) for mark in marks]
    return any(w <= PURPOSE | PARTS and w & PURPOSE for w in found)


def _label_of(tag: str, named: dict[str, str]) -> str:
    """Tag and classes; classes with digits are often made for one page."""
    return ".".join([tag, *(c for c in named.get("class", "").split() if not re.search("[0-9]", c))])


class Node:
    __slots__ = ("tag", "content")

    def __init__(self, tag: str, label: str):
        self.tag, self.content = tag, [label, []]


class Tree(HTMLParser):
    """Block elements of a page with the runs of text in them, as [label, children] and plain
    strings.  Inline markup and what is no content by its own markup leave no trace, unless it
    holds an article or most of the text.  Elements left open are closed as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open, self.words, self.silent, self.doubtful = [Node("#root", "#root")], [], [], []
        self.root = self.open[0].content
        self.feed(html)
        self.close()
        self.end_run()
        whole = sum(text_size(content) for content in (self.root, *(content for _, _, content in self.doubtful)))
        # Inner elements come later, so they are back in place before those around them are weighed.
        for around, place, content in reversed(self.doubtful):
            if 2 * text_size(content) > whole or holds_article(content):
                around.insert(place, content)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)  # as browsers read them

    def end_run(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            self.open[-1].content[1].append(text)

    def leave(self, tags, within=("table", "ul", "ol", "dl", "#root")) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if self.silent == ["head"] and tag not in HEAD:
            self.silent.clear()
        if tag in SILENT and tag not in VOID:
            self.silent.append(tag)
        elif self.silent:
            if tag == "body":  # a head that was left open
                self.silent.clear()
        if self.silent:
            return
        if tag == "br":
            self.words.append(" ")
        if tag not in BLOCKS:
            return
        self.end_run()
        self.leave(("p",), ("table", "td", "li", "div", "article", "#root"))
        if tag in GROUPS:
            self.leave(GROUPS[tag].split())
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs}
        inside_article = any(n.tag in ("article", "main") for n in self.open)
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", "")
        aside = (tag in ASIDE or tag == "header" and not inside_article
                 or tag not in ("html", "body", "article", "main") and _serves(tag, named))
        node, around = Node(tag, _label_of(tag, named)), self.open[-1].content
        if aside and not hidden:
            self.doubtful.append((around[1], len(around[1]), node.content))
        elif not aside and not hidden:
            if len(self.open) > DEPTH:
                node.content = around
            else:
                around[1].append(node.content)
        self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
            return
        if tag in BLOCKS:
            self.end_run()
            if any(n.tag == tag for n in self.open):
                self.leave((tag,), ("#root",))

    def handle_data(self, data):
        if self.silent == ["head"] and data.strip():
            self.silent.clear()
        if not self.silent:
            self.words.append(data)


def text_size(content: list) -> int:
    """Characters of text in an element."""
    return sum(len(x) if isinstance(x, str) else text_size(x) for x in content[1])


def holds_article(content: list) -> bool:
    return any(not isinstance(x, str) and (x[0].partition(".")[0] in ("article", "main") or holds_article(x)) for x in content[1])


def _label(node: list | str) -> str:
    return "#text" if isinstance(node, str) else node[0]


# A template node is [label, pages, text, children].  Text is a checksum of all text in the
# node while all pages agree, None once they differ.  Neighbours with the same label count as
# one node.
def outline(node: list | str) -> list:
    """A page as a template of one page."""
    if isinstance(node, str):
        return ["#text", 1, zlib.crc32(node.encode("utf-8", "surrogatepass")), []]
    children: list[list] = []
    for new in map(outline, node[1]):
        if children and children[-1][0] == new[0]:
            last = children[-1]
            last[2:] = zlib.crc32(b"%d %d" % (last[2], new[2])), merge(last, new, max)[3]
        else:
            children.append(new)
    return [node[0], 1, zlib.crc32(repr([(x[0], x[2]) for x in children]).encode("utf-8", "surrogatepass")), children]


def matching(left: list, right: list) -> tuple[int, list[tuple]]:
    """Simple tree matching: how many nodes the best alignment in order pairs, and the
    children it pairs, each as (place on the left, place on the right, their own matching)."""
    a, b = left[3], right[3]
    if [x[0] for x in a] == [x[0] for x in b] and len({x[0] for x in a}) == len(a):
        pairs = [(i, i, matching(x, y)) for i, (x, y) in enumerate(zip(a, b))]
        return 1 + sum(below[0] for *_, below in pairs), pairs
    size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    below = [[matching(x, y) if x[0] == y[0] else (0, []) for y in b] for x in a]
    for i in range(len(a)):
        for j in range(len(b)):
            size[i + 1][j + 1] = max(size[i][j + 1], size[i + 1][j], size[i][j] + below[i][j][0])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j, below[i][j]))
    return 1 + size[-1][-1], pairs[::-1]


def merge(left: list, right: list, pages: Callable[[int, int], int] = operator.add, pairs: list[tuple] | None = None) -> list:
    """One template for the pages of both, aligned by ``pairs`` if these are known."""
    children, i, j = [], 0, 0
    for x, y, below in matching(left, right)[1] if pairs is None else pairs:
        children += [*left[3][i:x], *right[3][j:y], merge(left[3][x], right[3][y], pages, below[1])]
        i, j = x + 1, y + 1
    children += left[3][i:] + right[3][j:]
    return [left[0], pages(left[1], right[1]), left[2] if left[2] == right[2] else None, children]


def common(node: list) -> list:
    """A template without the nodes that few pages have, so that it stays small."""
    node[3] = [common(child) for child in node[3] if RARE * child[1] >= node[1]]
    return node


def main_text(root: list, template: list | None) -> str:
    """Blocks of the page's content, joined by blank lines.

    Where a page marks articles, the larger part of its text counts: that in articles, or that
    around them if these are mere teasers.

    Left out is what says the same on all pages that have it, if these are at least two and
    most of those that have the element around it, and if that element changes."""
    out: list[tuple[bool, str]] = []

    def articles(node: list) -> Iterator[list]:
        for child in node[1]:
            if not isinstance(child, str):
                if child[0].partition(".")[0] in ("article", "main"):
                    yield child
                else:
                    yield from articles(child)

    marked = {id(node) for node in articles(root)}

    def walk(node: list, own: list | None, known: list | None, pairs: list[tuple] | None, inside: bool) -> None:
        inside = inside or id(node) in marked
        pairs = {i: (j, below) for i, j, below in pairs or ()}
        for place, (_, run) in enumerate(itertools.groupby(node[1], key=_label)):
            run = list(run)
            at, below = pairs.get(place, (0, None))
            part = known[3][at] if below else None
            if part and part[1] < 2:
                part = None
            if part and known[2] is None and part[2] == own[3][place][2] and 2 * part[1] > known[1]:
                continue
            for child in run:
                if isinstance(child, str):
                    out.append((inside, child))
                elif part and len(run) == 1:
                    walk(child, own[3][place], part, below[1], inside)
                elif part:
                    single = outline(child)
                    walk(child, single, part, matching(single, part)[1], inside)
                else:
                    walk(child, None, None, None, inside)

    template = template if template and template[1] > 1 else None
    own = outline(root) if template else None
    walk(root, own, template, matching(own, template)[1] if template else None, False)
    sizes = [sum(len(text) for inside, text in out if inside == part) for part in (False, True)]
    return "\n\n".join(text for inside, text in out if inside == (bool(marked) and sizes[1] >= sizes[0]))


def _host(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def trees(pages: DataFrame, url: str = "url", html: str = "html", page_id: str = "page_id") -> DataFrame:
    """page_id, url, host, and the element tree and outline of every page as JSON."""
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), _host(url).alias("host"), F.col(html).alias("html"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in frames.slices(batches, "html"):
            roots = [Tree(text).root if text else None for text in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array([root and json.dumps(root) for root in roots], pa.string()),
                 pa.array([root and json.dumps(outline(root)) for root in roots], pa.string())],
                ["page_id", "url", "host", "tree", "outline"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(parse, f"page_id {kind}, url string, host string, tree string, outline string")


def templates(found: DataFrame) -> DataFrame:
    """One merged tree per host (host, template as JSON), from the outlines of all its pages.

    Pages with the same content count once, or what an often copied article says would look
    like a part of the template."""

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[str, list] = {}
        for batch in batches:
            for host, text in zip(batch.column("host").to_pylist(), batch.column("outline").to_pylist()):
                new = json.loads(text)
                merged[host] = merge(merged[host], new) if host in merged else new
                if merged[host][1] % RARE == 0:
                    common(merged[host])
        yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.string()), pa.array(map(json.dumps, merged.values()), pa.string())],
                                         ["host", "template"])

    def join(rows):
        out = rows.iloc[:1].copy()
        out["template"] = json.dumps(common(functools.reduce(merge, map(json.loads, sorted(rows["template"])))))
        return out

    distinct = found.where("outline IS NOT NULL").select("host", "outline").distinct()
    parts = distinct.mapInArrow(induce, "host string, template string")
    # A host with pages in every task is merged in two steps.
    parts = parts.withColumn("lane", F.pmod(F.hash("template"), F.lit(32)))
    parts = parts.groupBy("host", "lane").applyInPandas(join, "host string, template string, lane int")
    return parts.groupBy("host").applyInPandas(join, "host string, template string, lane int").drop("lane")


@functools.lru_cache(maxsize=256)
def _template(text: str | None) -> list | None:
    return json.loads(text) if text else None


def extract(pages: DataFrame, url: str = "url", html: str = "html", page_id: str = "page_id") -> DataFrame:
    """page_id, url, text and n_chars of every page.  A NULL or empty page has an empty text,
    and pages without a host share one template."""
    found = frames.stored(trees(pages, url, html, page_id), "trees")
    known = frames.stored(templates(found), "templates")
    rows = found.drop("outline").join(known, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in frames.slices(batches, "tree"):
            texts = [main_text(json.loads(tree), _template(template)) if tree else "" for tree, template in
                     zip(part.column("tree").to_pylist(), part.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract(frames.table(spark, folder, "pages"))
