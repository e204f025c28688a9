"""Main text of web pages by wrapper induction.

Pages of a host share a template. The blocks of text of all its pages are aligned by their place in the tree:
what most of the different articles say in the same place belongs to the template, what varies is article text.
Every page is read without what the template repeats and without parts that are marked as menus, adverts,
forms or comments. Such a mark counts for nothing where the article itself lies in the marked element. A host may have several layouts, so text is also compared among the pages whose longest
block lies in the same kind of element.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import read_table, text_chunks, written
from .word_hashes import run_hashes, word_hashes

RUN = 4  # words; near copies of a text share most runs of this length
PARSED = "layout long, texts array<string>, keys array<long>, runs array<long>, headings array<boolean>, inside array<boolean>"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NOT_TEXT = frozenset("button canvas datalist head iframe input label noscript object option script select style svg template textarea title".split())
FURNITURE = frozenset("aside dialog footer form header menu nav".split())
# has-sidebar and no-sidebar tell what a page has, not what the element is
MARKED = re.compile(r"(?:^|[\s_-])(?<!has[_-])(?<!no[_-])(?<!with[_-])(?<!without[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)", re.I)
HEADER = re.compile(r"header|masthead", re.I)
NUMBER = re.compile(r"\d+")
CLOSED_BY_OWN_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element: its kind (tag and class without numbers), what marks it as something else than article text, and its children and texts in order."""

    __slots__ = ("tag", "kind", "mark", "parts")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        marks = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
        self.tag, self.kind = tag, f"{tag}.{NUMBER.sub('', attributes.get('class') or '')}"
        found = MARKED.search(marks) if tag not in ("html", "body", "article", "main") else None
        self.mark = tag if tag in FURNITURE else found.group() if found else ""
        self.parts: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; tags that were left open are closed where the next one implies it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("", {})
        self.open = [self.root]
        self.feed(html)
        self.close()

    def close_to(self, tags: set[str], within: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.close_to({"p"}, BLOCKS)
        if tag in CLOSED_BY_OWN_KIND:
            self.close_to(CLOSED_BY_OWN_KIND[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        node = Node(tag, dict(attrs))
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.close_to({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


class Place(NamedTuple):
    """Where a block lies: hashes of the path to its element and to the one around that, and if in an article or main."""

    path: bytes = b""
    around: bytes = b""
    article: bool = False
    main: bool = False
    heading: bool = False

    def within(self, node: Node) -> Place:
        path = blake2b(self.path + node.kind.encode(), digest_size=8).digest()
        return Place(path, self.path, self.article or node.tag == "article", self.main or node.tag == "main", node.tag in HEADINGS)


def marks_around_article(root: Node) -> tuple[set[Node], bool]:
    """The marked elements that the article lies in, and whether the page's headline must be looked for in headers.

    Most pages have their article, main element or headline outside all marked elements. In others, each text
    belongs to the innermost marked element around it, and the one with the most text, links apart, holds the article.
    """
    around: dict[Node, Node | None] = {}
    sizes: dict[Node | None, int] = {None: 0}
    plain = False
    todo: list[tuple[Node, Node | None]] = [(root, None)]
    for node, mark in todo:  # grows on the way, so that a headline near the top ends the search early
        if node.mark:
            around[node] = mark
            mark = node
        elif mark is None:
            if node.tag == "h1":
                return set(), False
            plain = plain or node.tag in ("article", "main")
        for part in node.parts:
            if isinstance(part, str):
                sizes[mark] = sizes.get(mark, 0) + len(part.strip())
            elif part.tag not in NOT_TEXT and part.tag != "a" and not COMMENTS.search(part.mark):
                todo.append((part, mark))
    holder = None if plain else max(sizes, key=sizes.__getitem__)
    opened = set()
    while holder is not None:
        opened.add(holder)
        holder = around[holder]
    return opened, True


def headlines(header: Node) -> list[Node]:
    """The main headings in a header."""
    found, todo = [], [header]
    while todo:
        node = todo.pop()
        if node.tag == "h1":
            found.append(node)
        elif node.tag not in NOT_TEXT:
            todo += [p for p in reversed(node.parts) if isinstance(p, Node)]
    return found


def blocks(root: Node) -> list[tuple[Place, str]]:
    """The blocks of a page that may be article text, in page order, white space in each as one space."""
    opened, headless = marks_around_article(root)
    out: list[tuple[Place, list[str]]] = [(Place(), [])]
    todo: list[tuple[Node | str | None, Place]] = [(root, Place())]
    while todo:  # a page may be nested too deeply for recursion
        part, place = todo.pop()
        if part is None:
            out.append((place, []))
        elif isinstance(part, str):
            out[-1][1].append(part)
        elif part.mark and part not in opened:
            if headless and HEADER.search(part.mark):
                todo += [(h, place.within(part)) for h in reversed(headlines(part)) if not h.mark]
        elif part.tag not in NOT_TEXT:
            block = part.tag in BLOCKS
            inner = place.within(part) if block else place
            todo += [(None, place)] if block else [(" ", place)] if part.tag == "br" else []
            todo += [(p, inner) for p in reversed(part.parts)]
            todo += [(None, inner)] if block else []
    return [(place, text) for place, b in out if (text := " ".join("".join(b).split()))]


def number(digest: bytes) -> int:
    return int.from_bytes(digest, "little", signed=True)


def lowest_runs(texts: list[str]) -> np.ndarray:
    """The lowest hash among all runs of RUN words of each text; shorter texts have one hash. No text is empty."""
    hashes, sizes = word_hashes(texts)
    ends = np.cumsum(sizes)
    runs = run_hashes(np.concatenate([hashes, np.zeros(RUN - 1, np.uint64)]), RUN)
    runs[np.arange(len(runs)) > np.repeat(ends, sizes) - RUN] = np.iinfo(np.int64).max
    return np.where(sizes < RUN, np.add.reduceat(hashes, ends - sizes).view(np.int64), np.minimum.reduceat(runs, ends - sizes))


def parse(pages: list[str]) -> pd.DataFrame:
    """For each page its layout and its blocks: text, key (hash of place and text), lowest run, if a heading, and if in the marked article."""
    rows, texts = [], []
    for html in pages:
        found = blocks(TreeBuilder(html).root)
        longest = max(found, key=lambda b: len(b[1]), default=(Place(b"", bytes(8)), ""))[0]
        keys = [number(blake2b(p.path + t.encode(), digest_size=8).digest()) for p, t in found]
        inside = [p.article for p, _ in found]
        if not any(inside):
            inside = [p.main for p, _ in found]
        if not any(inside):
            inside = [True] * len(found)
        rows.append([number(longest.around), [t for _, t in found], keys, None, [p.heading for p, _ in found], inside])
        texts += rows[-1][1]
    runs = lowest_runs(texts) if texts else np.empty(0, np.int64)
    for row, own in zip(rows, np.split(runs, np.cumsum([len(r[1]) for r in rows])[:-1])):
        row[3] = own
    return pd.DataFrame(rows, columns=["layout", "texts", "keys", "runs", "headings", "inside"])


def in_layout(key: Column) -> Column:
    """The key of a block among pages of the same layout only."""
    return F.xxhash64("layout", key)


def most(count: str, of: str) -> Column:
    """Whether a count is more than half, as if one more had been seen that does not agree."""
    return F.col(count) > (F.col(of) + 1) / 2


def templates(pages: DataFrame) -> DataFrame:
    """Keys of the blocks that belong to the template, for every host with at least two different articles.

    ``pages`` has the host, a hash of the html, and what ``parse`` gives. Equal pages count once. Near copies of an
    article share text too, so a block must also stand beside different articles: pages are told apart by the lowest
    run of words in what no majority repeats, and a page with less than its share of such text does not count.
    """
    pages = written(pages.where("host <> '' and size(keys) > 0").select("host", "page", "layout", "keys", "runs", F.transform("texts", F.length).alias("sizes")).dropDuplicates(["host", "page"]), "different_pages")
    groups = F.explode(F.array(F.lit(0).cast("long"), "layout")).alias("group")
    sizes = written(pages.select("host", groups).groupBy("host", "group").agg(F.count("*").alias("pages")), "hosts")
    every = F.array_distinct("keys")
    both = F.concat(F.transform(every, lambda k: F.struct(F.lit(0).cast("long").alias("group"), k.alias("key"))),
                    F.transform(every, lambda k: F.struct(F.col("layout").alias("group"), in_layout(k).alias("key"))))
    counts = pages.select("host", F.inline(both)).groupBy("host", "group", "key").agg(F.count("*").alias("n")).where("n > 1")
    repeated = counts.join(sizes, ["host", "group"]).where(most("n", "pages")).groupBy("host").agg(F.collect_list(F.struct("group", "key")).alias("repeated"))
    hosts = written(sizes.where("group = 0").drop("group").join(repeated, "host", "left"), "repeated")

    known = F.coalesce(F.col("repeated.key"), F.array().cast("array<long>"))
    total = lambda blocks: F.aggregate(blocks, F.lit(0).cast("long"), lambda a, b: a + b["sizes"])
    zipped = F.arrays_zip("keys", "runs", "sizes")
    rest = pages.join(hosts, "host").withColumn("rest", F.filter(zipped, lambda b: ~F.array_contains(known, b["keys"]) & ~F.array_contains(known, in_layout(b["keys"]))))
    rest = rest.where(total(F.col("rest")) * F.col("pages") > total(zipped)).withColumn("article", F.array_min("rest.runs"))
    articles = written(rest.select("host", groups, "article").groupBy("host", "group").agg(F.countDistinct("article").alias("articles")), "articles")
    own = F.filter("repeated", lambda r: F.array_contains("keys", r["key"]) | F.array_contains(F.transform("keys", in_layout), r["key"]))
    beside = rest.select("host", "article", F.inline(own)).groupBy("host", "group", "key").agg(F.countDistinct("article").alias("n"))
    template = beside.join(articles, ["host", "group"]).where(most("n", "articles")).groupBy("host").agg(F.collect_list("key").alias("template"))
    found = articles.where("group = 0 and articles > 1").select("host").join(template, "host", "left")
    return written(found.select("host", F.coalesce("template", F.array().cast("array<long>")).alias("template")), "templates")


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each, one line for each block; null or empty html gives an empty text. A ``to`` column there is replaced.

    All pages of a host teach its template. A page without a host, or of a host with fewer than two different
    articles, is read at its article or main element, or else as a whole. A heading that all articles have stays if it
    leads on to text of the page's own and has such text before it.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))

    @F.pandas_udf(PARSED)
    def parsed(texts: pd.Series) -> pd.DataFrame:
        parts = [parse(chunk) for _, chunk in text_chunks(texts, 1 << 22)]
        return pd.concat(parts, ignore_index=True) if parts else parse([])

    kept = [c for c in pages.columns if c != to]
    read = written(pages.select(*kept, F.struct(host.alias("host"), F.xxhash64(html).alias("page")).alias("__page"), parsed(F.col(html)).alias("__parsed")), "blocks")
    wrappers = templates(read.select("__page.*", "__parsed.*")).select(F.col("host").alias("__host"), F.col("template").alias("__template"))

    layout, template = F.col("__parsed.layout"), F.col("__template")
    repeats = lambda key: F.array_contains(template, key) | F.array_contains(template, F.xxhash64(layout, key))
    own = F.when(template.isNull(), F.col("__parsed.inside")).otherwise(F.transform("__parsed.keys", lambda key: ~repeats(key)))
    joined = read.join(wrappers, F.col("__page.host") == F.col("__host"), "left").withColumn("__own", own)
    leads = lambda i: F.get("__parsed.headings", i) & F.get("__own", i + 1) & (F.array_position("__own", F.lit(True)) <= i) & (F.array_position("__own", F.lit(True)) > 0)
    blocks_read = F.filter("__parsed.texts", lambda text, i: F.get("__own", i) | (template.isNotNull() & leads(i)))
    return joined.select(*kept, F.array_join(blocks_read, "\n").alias(to))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    # the text takes the place of the html, which is then not written along
    found = extract_articles(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), to="html")
    return found.select("page_id", "url", F.col("html").alias("text"), F.length("html").cast("long").alias("n_chars"))
