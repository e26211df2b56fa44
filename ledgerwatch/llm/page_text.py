"""Main text of web pages by markup and by differencing neighbouring pages.

A page is cut into blocks of text. Its markup settles most of them: menus,
headers, footers, sidebars, notices, adverts, forms and comments are out, and the
contents of an ``article`` or ``main`` element are in. For pages without such an
element, each is compared with the page of nearest URL on its host: their blocks
are aligned by longest common subsequence, and what both share is the site's
frame and is deleted.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.ordering import numbered
from ledgerwatch.plans.tables import table_path
from ledgerwatch.session import Stages

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+>",
                    re.DOTALL)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)

# Elements whose contents are no text of the page, or are raw text up to their end tag.
RAW = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "math", "object", "canvas"}
# Elements that hold other things than the main text.
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
# Elements within a line of text; every other tag ends the block before it.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in a class, id or role that mark a part as something else than the main text.
FRAME_WORDS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal",
               "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "related",
               "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
               "widget"}
# Of these, words that also name wrappers of a whole page.
WRAPPER_WORDS = {"header", "menu", "nav", "navbar", "sidebar", "footer", "banner"}

OUT, OPEN, IN = 0, 1, 2


def _mark(tag: str, attributes: str, current: int, in_article: bool) -> tuple[int, bool]:
    """What an element's contents are, and whether an article inside may overrule it."""
    if tag in ("html", "body"):
        return current, True
    words, hidden = set(), False
    for name, value in _ATTRIBUTE.findall(attributes):
        value = value.strip("\"'").lower()
        if name.lower() in ("class", "id", "role"):
            words.update(re.split(r"[\s_-]+", value))
        elif name.lower() == "style":
            hidden |= "display:none" in value.replace(" ", "")
        else:
            hidden |= value != "false"
    found = words & FRAME_WORDS
    if in_article:
        found -= {"header"}  # holds the article's heading
    if hidden or tag in FRAME and not (tag == "header" and in_article):
        return OUT, False
    if tag in ("article", "main") and not found - WRAPPER_WORDS:
        return IN, True
    return (OUT, found <= WRAPPER_WORDS) if found else (current, True)


def page_blocks(html: str) -> list[tuple[str, int]]:
    """Text blocks in page order, each ``IN``, ``OUT`` or still ``OPEN``.

    Where the page has an article with text, everything outside it is out.
    """
    blocks: list[tuple[str, int]] = []
    parts: list[str] = []
    # Open elements: tag, mark of the contents, whether an article may overrule it, whether inside an article.
    stack = [("", OPEN, True, False)]

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, stack[-1][1]))
        parts.clear()

    at = 0
    while match := _TOKEN.search(html, at):
        parts.append(html[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in RAW and not match[1]:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close_block()
        if tag in VOID or tag == "p":
            continue
        if match[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                if stack[depth][1] != stack[depth - 1][1]:
                    close_block()
                del stack[depth:]
        else:
            _, current, may_change, in_article = stack[-1]
            mark, overruled = _mark(tag, match[3], current, in_article)
            if not may_change and mark != OUT:
                mark, overruled = OUT, False
            elif current == OUT and mark == OPEN:
                mark = OUT
            if mark != current:
                close_block()
            stack.append((tag, mark, may_change and overruled, in_article or mark == IN))
    parts.append(html[at:])
    close_block()
    if any(mark == IN for _, mark in blocks):
        return [(text, IN if mark == IN else OUT) for text, mark in blocks]
    return blocks


def shared_blocks(mine: list[int], other: list[int]) -> list[int]:
    """Indexes of ``mine`` on a longest common subsequence with ``other``.

    The k-th occurrence of a block can only meet the other's k-th one, which
    keeps the work near-linear however often a line repeats.
    """
    seen: Counter = Counter()
    places = {}
    for at, value in enumerate(other):
        places[value, seen[value]] = at
        seen[value] += 1
    seen.clear()
    ends, chain, before = [], [], {}
    for at, value in enumerate(mine):
        place = places.get((value, seen[value]))
        seen[value] += 1
        if place is None:
            continue
        length = bisect_left(ends, place)
        before[at] = chain[length - 1] if length else None
        ends[length:length + 1], chain[length:length + 1] = [place], [at]
    found, at = [], chain[-1] if chain else None
    while at is not None:
        found.append(at)
        at = before[at]
    return found[::-1]


def _blocks(html: pa.Array) -> pa.Array:
    pages = [page_blocks(page or "") for page in html.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([[t for t, _ in p] for p in pages], pa.list_(pa.string())),
                                       pa.array([[m for _, m in p] for p in pages], pa.list_(pa.int32()))],
                                      ["texts", "marks"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared = [shared_blocks(mine, other or []) for mine, other in
                  zip(batch.column("blocks").to_pylist(), batch.column("other").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("neighbour_id"),
                                          pa.array(shared, pa.list_(pa.int32()))], ["key", "neighbour_id", "shared"])


def _neighbours(pages: DataFrame) -> DataFrame:
    """Each page's key with the id and blocks of the page whose URL path is nearest on its host.

    ``pages`` is numbered by host and path, so the nearest page is the one before
    or after; the longer common start of the paths decides, then the one before.
    """
    near = pages.select(F.explode(F.array(F.col("position") - 1, F.col("position") + 1)).alias("to"),
                        F.col("host").alias("host_2"), F.col("path").alias("path_2"), F.col("position").alias("from"))
    common = F.length(F.regexp_extract(F.concat_ws("\n", "path", "path_2"), r"(?s)^(.*).*\n\1", 1))
    best = pages.select("position", "host", "path").join(near, F.col("position") == F.col("to")).filter("host = host_2").groupBy(
        "position").agg(F.max_by("from", F.struct(common, -F.col("from"))).alias("partner"))
    other = pages.select(F.col("position").alias("partner"), F.col("page_id").alias("neighbour_id"), F.col("blocks").alias("other"))
    return pages.join(best, "position", "left").join(other, "partner", "left").select("key", "neighbour_id", "blocks", "other")


def extract_page_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars, neighbour_id, n_shared`` of each row of ``pages (page_id, url, html)``.

    ``text`` is the main text: its blocks in page order with an empty line between
    them, character references decoded and white space inside a block reduced to
    single spaces. It is empty for null or empty html. ``neighbour_id`` is the
    page compared with, null where the host has no other, and ``n_shared`` the
    number of blocks both have. Rows that repeat a page give equal texts.
    """
    stages = Stages(pages.sparkSession, "page-text")
    cut = F.arrow_udf(_blocks, "struct<texts: array<string>, marks: array<int>>")
    blocks = pages.select("page_id", "url", F.xxhash64("page_id", "url", "html").alias("key"), cut("html").alias("b"))
    place = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 2)
    slim = blocks.select("page_id", "key", F.lower(place).alias("host"), path.alias("path"),
                         F.transform("b.texts", lambda t: F.hash(t)).alias("blocks"))
    ordered = numbered(slim, ["host", "path", "page_id", "key"], stages)
    aligned = _neighbours(ordered).mapInArrow(
        _align, f"key bigint, neighbour_id {pages.schema['page_id'].dataType.simpleString()}, shared array<int>")
    aligned = aligned.groupBy("key").agg(F.min_by("neighbour_id", F.struct("neighbour_id", "shared")).alias("neighbour_id"),
                                         F.min_by("shared", F.struct("neighbour_id", "shared")).alias("shared"))
    aligned = stages.put(aligned)
    # Only text that may stay is moved to the alignments.
    numbers = F.sequence(F.lit(0), F.greatest(F.size("b.texts"), F.lit(1)) - 1)
    cells = F.filter(F.arrays_zip(F.col("b.texts").alias("text"), F.col("b.marks").alias("mark"), numbers.alias("at")),
                     lambda x: x["mark"] != OUT)
    left = F.filter("cells", lambda x: (x["mark"] == IN) | ~F.array_contains("shared", x["at"]))
    text = F.array_join(F.transform(left, lambda x: x["text"]), "\n\n")
    found = blocks.select("page_id", "url", "key", cells.alias("cells")).join(aligned, "key").select(
        "page_id", "url", text.alias("text"), "neighbour_id", F.size("shared").alias("n_shared"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "neighbour_id", "n_shared")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_page_text(spark.read.parquet(table_path(data_dir, "pages")))
