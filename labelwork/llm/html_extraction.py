"""The article text of web pages, by the template that pages of a host share.

Elements and texts of a page are its tokens, told apart by their place in
the page. Tokens that occur equally often on every page of a host form a class;
classes that stand once on nearly every page make up the host's template. Nested
by their places, they show which element holds the articles. What its slots hold
on a page, without the template's own texts, is the page's article.

Occurrence vectors are compared by a sum over pages, which Spark adds up in
parts, so a host of any size needs no task of its own.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SUPPORT = 0.8  # share of a host's pages that a template token stands on
TEXT_SUPPORT, TEXT_PAGES = 0.9, 10  # the same for fixed texts inside articles, and the fewest pages that prove one

# Elements that never hold article text.
CHROME = {"nav", "header", "footer", "aside", "button", "select", "dialog", "menu", "template", "noscript", "iframe",
          "svg", "canvas", "object", "head"}
# Words in a class, id or role that mark an element of another purpose, unless it holds most of the page's text.
CHROME_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                "cookie", "cookies", "disclaimer", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
                "popup", "promo", "promotion", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
                "subscribe", "widget"}
# Comments can be longer than the article: these words also count then, but for an element around the article itself.
COMMENT_WORDS = {"comment", "comments"}
ARTICLE = ("article", "main")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that end when one of their kind begins.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>|(?P<text>[^<]+|<)""",
                    re.I | re.S | re.X)
_MARK = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    name: str
    place: str
    words: frozenset[str]
    parent: int | None
    chrome: bool = False


@dataclass
class Page:
    """Elements, and blocks of text with the places in ``elements`` of those around them."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[str, tuple[int, ...]]] = field(default_factory=list)


def _open(page: Page, name: str, rest: str, parent: int | None) -> None:
    words = _WORD.findall(" ".join(a or b or c for _, a, b, c in _MARK.findall(rest)).lower())
    place = f"{page.elements[parent].place if parent is not None else ''}/{name}" + (f".{'-'.join(words)}" if words else "")
    page.elements.append(Element(name, place, frozenset(words), parent))


def _mark_chrome(page: Page) -> None:
    """Tell which elements are page furniture: by name, or by a word or as a form if they hold less than half of the text."""
    chars, around_article = [0] * len(page.elements), set()
    for text, around in page.blocks:
        for i in around:
            chars[i] += len(text)
    for i, element in enumerate(page.elements):
        while element.name in (*ARTICLE, "h1") and i is not None and i not in around_article:
            around_article.add(i)
            i = page.elements[i].parent
    whole = sum(len(text) for text, _ in page.blocks)
    for i, element in enumerate(page.elements):
        marked = element.name == "form" or not CHROME_WORDS.isdisjoint(element.words)
        if marked and 2 * chars[i] > whole:
            marked = i not in around_article and not COMMENT_WORDS.isdisjoint(element.words)
        element.chrome = marked or element.name in CHROME or (element.parent is not None and page.elements[element.parent].chrome)


def read_page(source: str | None) -> Page:
    """Read HTML as found in the wild: unclosed, wrongly nested or cut off."""
    page, stack, parts = Page(), [], []

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            page.blocks.append((text, tuple(i for _, i in stack)))
        parts.clear()

    for m in _TOKEN.finditer(source or ""):
        if m["text"]:
            parts.append(m["text"])
        name = (m["name"] or "").lower()
        if not name or name in INLINE:
            continue
        if name in VOID and name != "hr":
            parts.append(" " if name == "br" else "")
            continue
        end_block()
        if name == "hr":
            continue
        names = [n for n, _ in stack]
        if m["end"]:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name):]
            continue
        if name in SELF_CLOSING and names and names[-1] == name:
            stack.pop()
        elif name != "p" and names and names[-1] == "p":
            stack.pop()  # a paragraph holds no other block
        _open(page, name, m["rest"], stack[-1][1] if stack else None)
        if not m["rest"].endswith("/"):
            stack.append((name, len(page.elements) - 1))
    end_block()
    _mark_chrome(page)
    return page


def _text_token(place: str, text: str) -> str:
    return f"={xxh3_64_intdigest(f'{place}={text}'.encode('utf-8', 'replace')):016x}"


def _tokens(page: Page) -> dict[str, list[int]]:
    """How often each token occurs on the page, and how much article-like text it holds."""
    tokens: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for element in page.elements:
        if element.name not in SELF_CLOSING:
            tokens["<" + element.place][0] += 1
    for text, around in page.blocks:
        if around and not (inner := page.elements[around[-1]]).chrome:
            tokens[_text_token(inner.place, text)][0] += 1
            for i in around:
                if page.elements[i].name not in SELF_CLOSING:
                    tokens["<" + page.elements[i].place][1] += len(text)
    return tokens


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: tokens of the classes that stand once on nearly every page of a host.

    Each has the sum that stands for its class's occurrence vector and the
    characters of article-like text inside it. Their number is bounded by what one
    page holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
            for page_id, url, source in zip(*(c.to_pylist() for c in batch.columns)):
                weight, host = xxh3_64_intdigest(f"{page_id} {url}".encode("utf-8", "replace")) >> 24, host_of(url)
                for token, (n, chars) in [("", (1, 0)), *_tokens(read_page(source)).items()]:
                    total = totals[host, token]
                    for i, value in enumerate((weight * n, 1, n, chars)):
                        total[i] += value
            rows = [(h, t, v % (1 << 62), p, n, c) for (h, t), (v, p, n, c) in totals.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] or [pa.array([])] * 6,
                                             names=["host", "token", "vector", "pages", "n", "chars"]) if rows else \
                pa.RecordBatch.from_pylist([], pa.schema([("host", pa.string()), ("token", pa.string()), *(
                    (c, pa.int64()) for c in ("vector", "pages", "n", "chars"))]))

    vector = F.sum(F.col("vector").cast("decimal(38,0)")) % F.lit(1 << 62)
    tokens = (pages.select("page_id", "url", "html").mapInArrow(
        count, "host string, token string, vector long, pages long, n long, chars long")
        .groupBy("host", "token").agg(vector.cast("long").alias("vector"), F.sum("pages").alias("pages"),
                                      F.sum("n").alias("n"), F.sum("chars").alias("chars")))
    often = F.max(F.when(F.col("token") == "", F.col("pages")))
    hosts = tokens.where("token = ''").groupBy("host").agg(often.alias("host_pages"))
    fixed_text = F.col("token").startswith("=")
    valid = (F.col("n") == F.col("pages")) & (F.col("token") != "") & F.when(
        fixed_text, (F.col("pages") >= TEXT_SUPPORT * F.col("host_pages")) & (F.col("host_pages") >= TEXT_PAGES)).otherwise(
        F.col("pages") >= SUPPORT * F.col("host_pages"))
    return tokens.join(hosts, "host").where(valid).groupBy("host").agg(
        F.collect_list(F.struct("token", "vector", "chars")).alias("template"))


@lru_cache(maxsize=1000)
def nest_template(tokens: tuple[tuple[str, int, int], ...]) -> tuple[str | None, frozenset[str]]:
    """The place of the element that holds the articles, and the template's own texts inside it.

    From the outermost element on, go into the one that holds most of the text. An
    article element ends the search. Classes are taken whole: the deepest element
    stands for those that occur together with it.
    """
    elements = {t[1:]: (vector, chars) for t, vector, chars in tokens if t[0] == "<"}
    named = [p for p in elements if p.rsplit("/", 1)[-1].split(".")[0] in ARTICLE and elements[p][1]]
    place = max(named, key=lambda p: (elements[p][1], -len(p)), default=None)
    if place is None:
        inner = [p for p in elements if elements[p][1]]
        whole = max((elements[p][1] for p in inner), default=0)
        place = max((p for p in inner if elements[p][1] >= 0.9 * whole), key=len, default=None)
    return place, frozenset(t for t, _, _ in tokens if t[0] == "=")


def article_blocks(page: Page, place: str | None, fixed: frozenset[str] = frozenset()) -> list[str]:
    """Texts of the blocks inside the article element, in page order.

    A page without that element is read by its own article or main element, or
    else as a whole. Texts that the template repeats are left out, unless they make up half of the article:
    then the host's pages are copies of each other.
    """
    inside = {i for i, e in enumerate(page.elements) if e.place == place}
    for name in ARTICLE:
        inside = inside or {i for i, e in enumerate(page.elements) if e.name == name and not e.chrome}
    blocks, repeated = [], []
    for text, around in page.blocks:
        inner = page.elements[around[-1]] if around else None
        if not (inner and inner.chrome) and (not inside or not inside.isdisjoint(around)):
            blocks.append(text)
            repeated.append(bool(inner) and _text_token(inner.place, text) in fixed)
    if 2 * sum(len(t) for t, r in zip(blocks, repeated) if r) >= sum(map(len, blocks)):
        return blocks
    return [t for t, r in zip(blocks, repeated) if not r]


def extract_articles(pages: DataFrame) -> DataFrame:
    """``(page_id, url, blocks)`` for every row of ``pages``: the article's text, block by block.

    Character references are decoded and white space is single. ``html`` that is
    null, empty or without article text has no blocks. Pages without a host share a
    template. Repeated rows each get their result; other columns are ignored.
    """
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))

    @F.arrow_udf("string")
    def host(urls: pa.Array) -> pa.Array:
        return pa.array([host_of(u) for u in urls.to_pylist()], pa.string())

    @F.arrow_udf("array<string>")
    def extract(sources: pa.Array, templates: pa.Array) -> pa.Array:
        out = []
        for source, template in zip(sources.to_pylist(), templates.to_pylist()):
            tokens = tuple(sorted((t["token"], t["vector"], t["chars"]) for t in template or ()))
            out.append(article_blocks(read_page(source), *nest_template(tokens)))
        return pa.array(out, pa.list_(pa.string()))

    placed = pages.withColumn("host", host(F.col("url"))).join(deduce_templates(pages), "host", "left")
    return placed.select("page_id", "url", extract(F.col("html"), F.col("template")).alias("blocks"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every stored page and its length in characters."""
    articles = extract_articles(spark.read.parquet(f"{root}/pages.parquet"))
    text = F.array_join("blocks", " ")
    return articles.select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))
