"""Extracts the main text of web pages with container paths that the pages of a host agree on.

Each page's containers are scored by the text of their own paragraphs, less that of links. The
best container's path, made of tags and classes without numbers, is the page's vote. Spark
counts the votes per host, and every page is extracted again under its host's winning path. A
page without that path, or without a host, uses its own best container.

Menus, headers, footers, side bars, notices, adverts, forms, scripts, styles and comments are
left out by tag, class, id and role. A form, or an element with such a class, id or role, stays if
it wraps the article: if it holds the main element, a headline with paragraphs, or all text. Null and empty pages give an empty text. Text is kept by
block, in page order; line breaks inside a block count as spaces.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from driftline.sources.tables import read_table
from driftline.storage import checkpoint_root

# Elements without content of their own, elements that start a new block, and elements never read.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
LEFT_OUT = frozenset("aside button dialog footer form head iframe menu nav noscript select svg template textarea title".split())
LEFT_OUT_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
# Classes and ids that mark something beside the article: listed words, alone or with words that only say where or what kind of box.
_BESIDE = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo[a-z]*|recommend[a-z]*|related|replies|responses|share|sharing|side-?bar|signup|social|sponsor[a-z]*|"
    r"subscribe|toolbar|widgets?)"
)
_BOX = (
    r"(?:area|articles|bar|block|body|bottom|box|buttons?|container|content|form|global|header|icons|inner|item|left|links?|list|main|media|outer|"
    r"page|panel|posts?|primary|right|secondary|section|site|slot|stories|text|thread|top|unit|wrap|wrapper)"
)
# Words that say enough whatever stands before them, as in reader-comments.
_SURELY_BESIDE = r"(?:comments|notices?)"
LEFT_OUT_NAMES = re.compile(rf"(?<!\S)[^a-z\s]*(?:(?:{_BOX}[^a-z\s]+)*{_BESIDE}|(?:[a-z]+[^a-z\s]+)+{_SURELY_BESIDE})(?:[^a-z\s]+(?:{_BESIDE}|{_BOX}))*[^a-z\s]*(?!\S)")
# Tags whose start closes an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Share of a page's paragraphs that an article without headline holds.
MOST_PARAGRAPHS = 0.8
# Hosts up to which their paths are broadcast; beyond, a host's pages are spread over so many tasks.
MOST_BROADCAST_HOSTS = 1_000_000
SPREAD = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
# Quotes count only where a value starts.
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Block(NamedTuple):
    """A run of text with the paths of all elements around it, outermost first."""

    paths: tuple[str, ...]
    text: str
    linked: int


class _Element(NamedTuple):
    tag: str
    path: str
    left_out: bool
    # Where the element starts, if it is left out but would stay as a wrapper of the article.
    wrapper: int | None


def _open(tag: str, attributes: str, parent: _Element | None, at: int, wrappers: frozenset[int]) -> _Element:
    found = {a.lower(): x or y or z or "" for a, x, y, z in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = _CAMEL.sub("-", f"{found.get('class', '')} {found.get('id', '')}").lower()
    inside_article = parent is not None and re.search(r"/(?:article|main)\b", parent.path) is not None
    always = tag in LEFT_OUT and tag != "form" or tag == "header" and not inside_article or "hidden" in found
    beside = not always and at not in wrappers and (
        tag == "form"
        or found.get("role", "").lower() in LEFT_OUT_ROLES
        or tag not in ("html", "body", "article", "main") and LEFT_OUT_NAMES.search(names) is not None
    )
    kind = ".".join([tag, *sorted(re.sub(r"\d+", "", found.get("class", "").lower()).split())])
    left_out = always or beside or parent is not None and parent.left_out
    return _Element(tag, f"{parent.path if parent else ''}/{kind}", left_out, at if beside else None)


def read_blocks(page: str | None, wrappers: frozenset[int] = frozenset()) -> list[Block]:
    """The page's text blocks, without those that belong to no article; elements that start at `wrappers` stay."""
    holds: dict[str, set[int]] = {"main": set(), "h1": set(), "p": set()}
    stack: list[_Element] = []
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append(Block(tuple(e.path for e in stack if e.tag in BLOCKS), text, linked))
            parts.clear()
            linked = 0

    def pop_to(depth: int) -> None:
        if any(e.tag in BLOCKS for e in stack[depth:]):
            close_block()
        del stack[depth:]

    at, page = 0, page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > at and not (stack and stack[-1].left_out):
            parts.append(page[at : token.start()])
            if any(e.tag == "a" for e in stack):
                linked += token.start() - at
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag == tag:
                    pop_to(depth)
                    break
            continue
        closes = CLOSES.get(tag, {"p"} if tag in BLOCKS else set())
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag in closes:
                pop_to(depth)
                break
            if stack[depth].tag in BLOCKS and stack[depth].tag != "p":
                break
        if tag in BLOCKS:
            close_block()
        if tag in VOID or tag in ("td", "th"):
            parts.append(" ")
        if tag not in VOID and not token[4].endswith("/"):
            stack.append(_open(tag, token[4], stack[-1] if stack else None, token.start(), wrappers))
            if tag in holds and stack[-1].left_out and all(e.wrapper is not None for e in stack if e.left_out and e.tag in LEFT_OUT):
                holds[tag].update(e.wrapper for e in stack if e.wrapper is not None)
    if at < len(page) and not (stack and stack[-1].left_out):
        parts.append(page[at:])
    close_block()
    found = holds["main"] | holds["h1"] & holds["p"] or (set() if blocks else holds["p"])
    return read_blocks(page, wrappers | found) if found else blocks


def best_path(blocks: list[Block]) -> str | None:
    """The container whose paragraphs hold most text, widened to the article; the container around it gets half of that."""
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        own = max(0, len(block.text) - 2 * block.linked)
        around = [p for p in block.paths if not re.search(r"/(?:p|h[1-6]|li|pre|blockquote|ul|ol|dl|dd|dt|tr|tbody|table)(?:\.[^/]*)?$", p)]
        for share, path in zip((1.0, 0.5), reversed(around)):
            scores[path] += share * own
    best = max(scores, key=lambda p: (scores[p], -len(p), p), default=None)
    return best and _whole_article(blocks, best)


def _whole_article(blocks: list[Block], path: str) -> str:
    """The innermost article or main element around `path`, or else the smallest container that also holds the headline.

    Without any of these, it is the smallest container that holds most paragraphs.
    """
    around = next(b.paths[: b.paths.index(path) + 1] for b in blocks if path in b.paths)
    headlines = [b.paths for b in blocks if re.search(r"/h1(?:\.[^/]*)?$", b.paths[-1] if b.paths else "")]
    articles = [p for p in around if re.search(r"/(?:article|main)(?:\.[^/]*)?$", p)]
    with_headline = [p for p in articles or around if any(p in paths for paths in headlines)]
    paragraphs = [b.paths for b in blocks if 2 * b.linked < len(b.text)]
    with_most = [p for p in around if sum(p in paths for paths in paragraphs) >= MOST_PARAGRAPHS * len(paragraphs)]
    return (with_headline or articles or with_most or [path])[-1]


def text_under(blocks: list[Block], path: str | None) -> str:
    """All blocks inside the elements with `path`, one to a line."""
    inside = [b.text for b in blocks if path in b.paths]
    if not inside:
        own = best_path(blocks)
        inside = [b.text for b in blocks if own is None or own in b.paths]
    return "\n".join(inside)


@F.pandas_udf(StringType())
def _vote(pages: pd.Series) -> pd.Series:
    return pd.Series([best_path(read_blocks(p)) for p in pages], dtype=object)


@F.pandas_udf(StringType())
def _extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([text_under(read_blocks(p), path) for p, path in zip(pages, paths)], dtype=object)


def main_text(pages: DataFrame, most_broadcast: int = MOST_BROADCAST_HOSTS) -> DataFrame:
    """One row per page: page_id, url, text, n_chars."""
    checkpoint_root(pages.sparkSession)
    host = F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    votes = pages.filter("host is not null").select("host", _vote("html").alias("path")).filter("path is not null")
    counts = votes.groupBy("host", "path").count()
    winners = counts.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path")).checkpoint()
    if winners.count() <= most_broadcast:
        found = pages.join(F.broadcast(winners), "host", "left")
    else:
        spread = pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)))
        found = spread.join(winners.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))), ["host", "part"], "left")
    text = found.select("page_id", "url", _extract("html", "path").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, data_dir, "pages"))
