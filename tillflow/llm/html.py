"""Main text of web pages, told from the template by a wrapper inferred for each host.

Pages of one host come from one template. A page is read as a tree of its
elements and texts, and the trees of a host are aligned one after the other.
What results is a regular expression without alternatives, the wrapper.
Within an element it has three parts:

- the children that all pages begin with,
- a repeated group for those that differ from page to page, each optional
  within it,
- the children that all pages end with.

A text that is equal on all pages belongs to the template. One that changes
becomes a slot, and the slots tell where the article is: in the element that
holds most of their text.

Ids and class names with digits differ from page to page, so wrappers leave
them out. Pages of a host are aligned in small groups, then the results of
these groups, and so on, so no task aligns all pages of a large host.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillflow.operators.joins import join_dimension
from tillflow.sources.sinks import write_table

# One task aligns about as many pages of a host at most.
PARTS = 32
# Elements nested deeper count as part of the one around them when pages are aligned.
DEPTH = 60
# Pages that must have a text before it counts as part of the template; two can be copies of one article.
TEMPLATE_PAGES = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)"
    r"|<[!?/][^>]*(?:>|$)"
    r"|(?P<text>[^<]+|<)", re.I | re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_DIGIT = re.compile(r"\d")

# Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end where the next one of their kind begins.
UNCLOSED = frozenset("dd dt li option p td th tr".split())
HEADINGS = frozenset("h1 h2 h3".split())
# Elements that hold no article text, and names that mark others as such.
ASIDE = frozenset("nav aside footer form button select dialog menu head".split())
COMMENT_NAMES = frozenset("comment comments comment-body comment-content comment-list comments-area commentlist "
                          "disqus disqus_thread".split())
ASIDE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies cookie-banner "
    "cookie-consent cookie-notice footer form main-menu main-nav menu nav navbar navigation newsletter "
    "newsletter-signup notice notices page-footer popup promo promoted promotion related related-articles "
    "related-posts search search-form share share-buttons sharing sidebar site-footer site-nav social social-links "
    "social-share sponsor sponsored subscribe".split())
# Names of site headers. An article can have a header of its own, so they count only outside of articles.
HEADER_NAMES = frozenset("header masthead site-branding site-header site-info site-title".split())
MAIN_NAMES = frozenset(("article", "main"))
# Elements that can be an article by name, or by what they hold.
CONTAINERS = frozenset("div section td".split())
LAYOUT = CONTAINERS | frozenset("html body main center table tbody tr".split())


def tokens(html: str) -> list[tuple[str, str, frozenset[str], str]]:
    """Tags and texts of a page: (kind, tag or text, names, written), with kind ``<``, ``/`` or ``#``.

    The names are the whole names in the attributes class, id and role. The
    last entry is how wrappers write it: with the names that pages of a host
    share. Comments, scripts, styles and the like are left out.
    """
    found = []
    for m in _TOKEN.finditer(html):
        if m["text"] is not None:
            found.append(("#", m["text"], frozenset(), "#"))
        elif m["close"]:
            found.append(("/", m["tag"].lower(), frozenset(), ""))
        elif m["tag"]:
            tag, names, shown = m["tag"].lower(), set(), set()
            for attribute, *values in _NAMES.findall(m["rest"]):
                some = "".join(values).lower().split()
                names.update(some)
                shown.update(x for x in some if x in ASIDE_NAMES or attribute.lower() != "id" and not _DIGIT.search(x))
            found.append(("<", tag, frozenset(names), " ".join([tag, *sorted(shown)])))
    return found


def _is_article(tag: str, names: frozenset[str]) -> bool:
    return tag == "article" and not names & COMMENT_NAMES


def _is_aside(tag: str, names: frozenset[str]) -> bool:
    return tag not in ("body", "main") and (tag in ASIDE or bool(names & ASIDE_NAMES))


class Page:
    """The tokens of a page, and where its elements end."""

    def __init__(self, html: str) -> None:
        self.tokens = tokens(html)
        # An element without its end tag runs to the end of the page.
        self.ends = [len(self.tokens)] * len(self.tokens)
        self.mains, self.articles, self.headings = [], [], []
        opened = defaultdict(list)
        for i, (kind, tag, names, _) in enumerate(self.tokens):
            if kind == "/" and opened[tag]:
                self.ends[opened[tag].pop()] = i + 1
            elif kind == "<" and tag in VOID:
                self.ends[i] = i + 1
            elif kind == "<":
                opened[tag].append(i)
                if tag == "main":
                    self.mains.append(i)
                elif _is_article(tag, names):
                    self.articles.append(i)
                elif tag in HEADINGS:
                    self.headings.append(i)

    def holds(self, start: int, places: list[int]) -> bool:
        """True if the element that begins at ``start`` is or holds one of the sorted ``places``."""
        at = bisect_left(places, start)
        return at < len(places) and places[at] < self.ends[start]

    def aside_end(self, start: int, keep_articles: bool = False) -> int | None:
        """Index after the aside that begins at ``start``; None for other elements.

        What holds the main element, and a form around an article, are the
        layout of a page. With ``keep_articles``, so is all that is an aside
        by name only.
        """
        _, tag, names, _ = self.tokens[start]
        if not _is_aside(tag, names) or self.holds(start, self.mains):
            return None
        layout = tag == "form" or keep_articles and tag not in ASIDE and not names & COMMENT_NAMES
        return None if layout and self.holds(start, self.articles) else self.ends[start]

    def header_end(self, start: int, keep_headings: bool) -> int | None:
        """Index after the site header that begins at ``start``; None for other elements."""
        _, tag, names, _ = self.tokens[start]
        if tag != "header" and not (tag in CONTAINERS and names & HEADER_NAMES):
            return None
        kept = self.holds(start, self.mains) or self.holds(start, self.articles)
        return None if kept or keep_headings and self.holds(start, self.headings) else self.ends[start]

    def marked_articles(self) -> list[int]:
        """Where articles outside asides begin, and main elements without one; else containers so named."""
        articles, mains, named = [], [], []
        i = named_to = 0
        while i < len(self.tokens):
            kind, tag, names, _ = self.tokens[i]
            if kind == "<":
                if end := self.aside_end(i):
                    i = end
                    continue
                if tag == "article":
                    articles.append(i)
                    i = self.ends[i]
                    continue
                if tag == "main":
                    mains.append(i)
                elif i >= named_to and tag in CONTAINERS and names & MAIN_NAMES:
                    named.append(i)
                    named_to = self.ends[i]
            i += 1
        alone, to = [], 0
        for i in mains:
            if i >= to and not self.holds(i, articles):
                alone.append(i)
                to = self.ends[i]
        return sorted(articles + alone) or named


def tree(page: list, places: bool = False) -> list:
    """A page as the wrapper that fits it alone.

    An element is ``[written, first children, repeated group or None, last
    children, repeated]``, and a text ``["#", hash or 0 for a slot, length,
    pages, repeated]``. With ``places``, their places in ``page`` follow.
    """
    root = ["", [], None, [], False, *[[]] * places]
    stack, tags = [root], [""]
    opened, deeper = Counter(), Counter()
    for i, (kind, value, _, written) in enumerate(page):
        inside = stack[-1][1]
        if kind == "#":
            if text := " ".join(value.split()):
                if not inside or inside[-1][0] != "#":
                    inside.append(["#", 0, 0, 1, False, *[[]] * places])
                last = inside[-1]
                last[1], last[2] = crc32(text.encode("utf-8", "replace"), last[1]), last[2] + len(text)
                if places:
                    last[5].append(i)
        elif value in INLINE or value in VOID:
            continue
        elif kind == "<":
            if value in UNCLOSED and tags[-1] == value:
                stack.pop()
                opened[tags.pop()] -= 1
            if len(stack) > DEPTH:
                deeper[value] += 1
                continue
            stack[-1][1].append([written, [], None, [], False, *[[i]] * places])
            stack.append(stack[-1][1][-1])
            tags.append(value)
            opened[value] += 1
        elif deeper[value]:
            deeper[value] -= 1
        elif opened[value]:
            while True:
                stack.pop()
                tag = tags.pop()
                opened[tag] -= 1
                if tag == value:
                    break
    return root


def _equal_start(a: list, b: list) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x[0] != y[0]), min(len(a), len(b)))


def _group(items: list, group: dict | None) -> dict:
    # Children of one element as a repeated group: each kind once, and itself repeated if there are several of it.
    group = dict(group or {})
    for x in items:
        if known := group.get(x[0]):
            both = align(known, x)
            # The pages of a text are not more for its being there twice.
            x = [*both[:3], max(known[3], x[3]) if x[0] == "#" else both[3], True]
        group[x[0]] = x
    return group


def align(a: list, b: list) -> list:
    """The wrapper for all that either ``a`` or ``b`` fits; both are the same kind of element, or texts."""
    repeated = a[4] or b[4]
    if a[0] == "#":
        return ["#", a[1] if a[1] == b[1] else 0, a[2] + b[2], a[3] + b[3], repeated]
    n = _equal_start(a[1], b[1])
    first = [align(x, y) for x, y in zip(a[1][:n], b[1])]
    rest = a[1][n:], b[1][n:]
    if a[2] is None and b[2] is None and not any(rest):
        return [a[0], first, None, [], repeated]
    # Without a repeated group, the last children are still among the first ones.
    ends = [r if x[2] is None else x[3] for x, r in zip((a, b), rest)]
    m = _equal_start(ends[0][::-1], ends[1][::-1])
    last = [align(x, y) for x, y in zip(ends[0][len(ends[0]) - m:], ends[1][len(ends[1]) - m:])]
    one, other = (_group(e[:len(e) - m] if x[2] is None else r + e[:len(e) - m], x[2])
                  for x, r, e in zip((a, b), rest, ends))
    group = one | {k: align(one[k], x) if k in one else x for k, x in other.items()}
    return [a[0], first, group, last, repeated]


def _children(item: list) -> list:
    return [*item[1], *(item[2] or {}).values(), *item[3]]


def _slot_text(item: list) -> int:
    # Length of the texts in slots, over all pages, without those in asides.
    if item[0] == "#":
        return 0 if item[1] else item[2]
    tag, *names = item[0].split(" ")
    return 0 if _is_aside(tag, frozenset(names)) else sum(map(_slot_text, _children(item)))


def _has_heading(item: list) -> bool:
    return item[0] != "#" and _slot_text(item) > 0 and (
        item[0].split(" ")[0] in HEADINGS or any(map(_has_heading, _children(item))))


def article_elements(wrapper: list) -> list:
    """The elements of a wrapper that hold the article; none if that is the whole page.

    From the top, the way leads to the one element with two thirds of the
    changing text, as long as no changing heading stands beside it.
    """
    at = wrapper
    while True:
        kinds = defaultdict(list)
        for x in _children(at):
            if x[0] != "#" and _slot_text(x):
                kinds[x[0]].append(x)
        total = _slot_text(at)
        articles = [x for kind, some in kinds.items() if kind.split(" ")[0] == "article" for x in some]
        if articles and 2 * sum(map(_slot_text, articles)) >= total:
            return articles
        tag = at[0].split(" ")[0]
        best = max(kinds.values(), key=lambda some: sum(map(_slot_text, some)), default=[])
        beside = [x for some in kinds.values() if some is not best for x in some]
        if (tag == "main" or len(best) != 1 or best[0][4] or best[0][0].split(" ")[0] not in LAYOUT
                or 3 * _slot_text(best[0]) < 2 * total or any(map(_has_heading, beside))):
            return [] if tag in ("", "html", "body") else [at]
        at = best[0]


@lru_cache(maxsize=256)
def _read(wrapper: str) -> tuple[list, frozenset[int]]:
    read = json.loads(wrapper)
    if not _slot_text(read):
        # Pages that differ in menus only: what is equal can be copies of one article.
        read = tree([])
    return read, frozenset(map(id, article_elements(read)))


def fit(page: list, wrapper: str) -> tuple[list[int], set[int]]:
    """Where the articles of a page begin by its host's wrapper, and the places of the template's texts."""
    whole, wanted = _read(wrapper)
    starts, template = [], set()
    pairs = [(tree(page, places=True), whole)]
    while pairs:
        item, form = pairs.pop()
        if item[0] == "#":
            if form[1] == item[1] and form[3] >= TEMPLATE_PAGES:
                template.update(item[5])
            continue
        if id(form) in wanted:
            starts += item[5]
        inside, group = item[1], form[2] or {}
        n = _equal_start(inside, form[1])
        m = _equal_start(inside[n:][::-1], form[3][::-1])
        pairs += zip(inside[:n], form[1])
        pairs += zip(inside[len(inside) - m:], form[3][len(form[3]) - m:])
        pairs += [(x, group[x[0]]) for x in inside[n:len(inside) - m] if x[0] in group]
    return sorted(starts), template


def _host(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)), F.lit(""))


def wrappers(pages: DataFrame) -> DataFrame:
    """One row per ``host`` with two different pages or more: its ``wrapper``, as JSON."""
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [json.dumps(tree(tokens(x)), separators=(",", ":")) for x in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(found, pa.string())], ["host", "wrapper"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged = reduce(align, map(json.loads, sorted(rows["wrapper"])))
        return rows[:1].assign(wrapper=json.dumps(merged, separators=(",", ":")), pages=rows["pages"].sum())

    hosts = pages.where("html <> ''").select(_host("url").alias("host"), "html")
    # A host is dealt to parts by its number of pages, and these to fewer parts again until one is left.
    sizes = hosts.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / PARTS).alias("parts"))
    most = sizes.agg(F.max("parts")).first()[0] or 1
    merged = (hosts.mapInArrow(trees, "host string, wrapper string").distinct()
              .select("host", "wrapper", F.xxhash64("wrapper").alias("part"), F.lit(1).cast("long").alias("pages")))
    merged = join_dimension(merged, sizes, "host").select("host", "wrapper", "part", "pages", "parts")
    while True:
        merged = (merged.withColumn("part", F.pmod("part", "parts")).groupBy("host", "part")
                  .applyInPandas(merge, "host string, wrapper string, part long, pages long, parts long"))
        if most == 1:
            break
        most = -(-most // PARTS)
        merged = merged.withColumn("parts", F.ceil(F.col("parts") / PARTS))
    return merged.where("pages > 1").select("host", "wrapper")


def main_text(html: str, wrapper: str | None) -> str:
    """The text of a page's articles: their blocks in order, joined by one space.

    The wrapper tells where the article is, and article elements beside it
    count too, but for comments. Outside of article elements, texts of the
    template are left out. A page whose article the wrapper does not tell is
    searched for article and main elements, and without one all of the page
    counts, but for headers, menus, forms and other asides.
    """
    page = Page(html)
    starts, template = fit(page.tokens, wrapper) if wrapper else ([], set())
    marked = page.marked_articles()
    if starts:
        marked = [i for i in marked if page.tokens[i][1] == "article"
                  and not any(s <= i < page.ends[s] or i < s < page.ends[i] for s in starts)]
    blocks = [""]
    for start in sorted(starts + marked) or [None]:
        i, stop = (0, len(page.tokens)) if start is None else (start + 1, page.ends[start])
        in_article = start is not None and page.tokens[start][1] == "article"
        article_to = 0
        blocks.append("")
        while i < stop:
            kind, value, names, _ = page.tokens[i]
            inside = in_article or i < article_to
            if kind == "#":
                if inside or i not in template:
                    blocks[-1] += value
            elif kind == "<" and (end := page.aside_end(i, not inside)
                                  or not inside and page.header_end(i, start is not None)):
                blocks.append("")
                i = end
                continue
            elif value not in INLINE:
                blocks.append("")
                if kind == "<" and _is_article(value, names):
                    article_to = max(article_to, page.ends[i])
            i += 1
    return " ".join(" ".join(unescape(b).split()) for b in blocks if b and not b.isspace())


def extract_text(pages: DataFrame, work_dir: str) -> DataFrame:
    """Replace the column ``html`` by ``text``, the article text of each page.

    ``pages`` needs the columns ``url`` and ``html``; other columns stay,
    whatever their names, but for one named ``text``. Pages without a URL
    form one host. A NULL or empty page has an empty text. The wrappers are
    written below ``work_dir``.
    """
    rest = [f for f in pages.schema.fields if f.name not in ("html", "text")]
    names = [f.name for f in rest]
    write_table(wrappers(pages), f"{work_dir}/wrappers")
    known = pages.sparkSession.read.parquet(f"{work_dir}/wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", wrapper) for html, wrapper in zip(
                batch["html"].to_pylist(), batch["wrapper"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch["rest"].flatten(), pa.array(texts, pa.string())], [*names, "text"])

    packed = pages.select(F.struct(*names).alias("rest"), "html", _host("url").alias("host"))
    return join_dimension(packed, known, "host", "left").select("rest", "html", "wrapper").mapInArrow(
        extract, StructType([*rest, StructField("text", StringType())]))
