"""Main text of web pages by differencing, checked against the marks of the article.

A page is read into lines (one per block element) without menus, headers, footers,
sidebars, notices, adverts, forms, scripts and comments, as far as tags, roles
and class names tell.

Every page is compared with its nearest neighbour: pages of a host are put in order of
their URL path, and the lines that a longest common subsequence finds in both pages are
taken for the site's frame.  If the page marks its article, the marks check that: lines
outside go, and of the shared lines inside only those made of links do, as menus are.
Shared prose stays there, because articles quote and repeat each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakepipe
from lakepipe.llm.steps import Steps
from lakepipe.session import ship_package

# What becomes of a line: it goes, it stays, or it goes if the neighbour has it too.
OUTSIDE, STAYS, COMPARED = range(3)

# Elements whose text is never read, and void elements, which hold none.
SILENT = {"script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button",
          "select", "textarea", "svg", "canvas", "iframe", "object", "title", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
NESTING = {"article", "main", "section", "div", "header", "table", "ul", "ol", "dl", "blockquote"}

# Words in class, id and role that mark what surrounds an article.
FRAME_WORDS = {"ad", "ads", "advert", "advertisement", "advertising", "alert", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo",
               "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal",
               "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
               "promotion", "recommended", "related", "replies", "search", "share", "sharing",
               "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar",
               "widget"}


class PageLines(HTMLParser):
    """Collects ``(line, marked, linked)``.

    Marked inside an article or a main part; linked if all its words are in links and it is no heading.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool, bool]] = []
        self._open: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, marked, silent
        self._text: list[str] = []
        self._in_link = self._own_words = False
        self.feed(html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        line = " ".join("".join(self._text).split())
        if line:
            self.lines.append((line, self._open[-1][1], not (self._in_link or self._own_words)))
        self._text.clear()
        self._in_link = self._own_words = False

    def _is_frame(self, tag: str, attrs: dict[str, str | None], marked: bool) -> bool:
        if tag in SILENT or (tag == "header" and not marked) or "hidden" in attrs:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        if marked and re.fullmatch("h[1-6]", tag):
            return False
        # Ids in an article name its topics (related-work), so there they count only as a whole.
        own_id = (attrs.get("id") or "").lower()
        names = " ".join(attrs.get(name) or "" for name in ("class", "role")).lower()
        words = set(re.split(r"[^a-z]+", names)) | ({own_id.strip()} if marked else set(re.split(r"[^a-z]+", own_id)))
        return bool(words & FRAME_WORDS) or (not marked and "header" in words)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
            self._own_words = re.fullmatch("h[1-6]", tag) is not None
        elif tag == "a":
            self._in_link = True
        if tag in VOID:
            return
        above, marked, silent = self._open[-1]
        if above == tag and tag in ("p", "li"):  # their end tags may be left out
            self._open.pop()
            _, marked, silent = self._open[-1]
        named = dict(attrs)
        frame = self._is_frame(tag, named, marked)
        marked = (marked or tag in ("article", "main") or named.get("itemprop") == "articleBody"
                  or named.get("role") == "main")
        if frame or tag in NESTING or tag == self._open[-1][0] or marked != self._open[-1][1]:
            self._open.append((tag, marked, silent or frame))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        elif tag == "a":
            self._in_link = False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)
            self._own_words = self._own_words or not self._in_link and any(map(str.isalnum, data))


def judged_lines(html: str | None) -> list[tuple[str, int]]:
    """All visible lines of a page, each with what its marks say: OUTSIDE, STAYS or COMPARED."""
    lines = PageLines(html or "").lines
    if not any(marked for _, marked, _ in lines):
        return [(line, COMPARED) for line, _, _ in lines]
    return [(line, OUTSIDE if not marked else COMPARED if linked else STAYS) for line, marked, linked in lines]


def main_lines(html: str | None) -> list[str]:
    """Lines of all articles and main parts of a page; of the whole page if none is marked."""
    return [line for line, fate in judged_lines(html) if fate != OUTSIDE]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``.

    Matching positions of ``other`` are threaded into the longest rising chain.
    """
    places: dict[str, list[int]] = {}
    for at, line in enumerate(other):
        places.setdefault(line, []).append(at)
    ends: list[int] = []  # smallest last position of a chain, by length
    chains: list[tuple | None] = []
    for at, line in enumerate(own):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            chain = (at, chains[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                chains.append(chain)
            elif place < ends[length]:
                ends[length], chains[length] = place, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _read_lines(pages: DataFrame) -> DataFrame:
    """The other columns of ``pages`` with the ``lines`` of ``html`` and their ``fates``."""
    others = [name for name in pages.columns if name != "html"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judged_lines(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in others]
                + [pa.array([[line for line, _ in page] for page in judged], pa.list_(pa.string())),
                   pa.array([[fate for _, fate in page] for page in judged], pa.list_(pa.int32()))],
                [*others, "lines", "fates"])

    schema = ", ".join(f"`{n}` {pages.schema[n].dataType.simpleString()}" for n in others)
    return pages.mapInArrow(read, f"{schema}, lines array<string>, fates array<int>")


def _nearest_pages(outlines: DataFrame, steps: Steps) -> DataFrame:
    """``host, digest, first_key, near_key``: each page with the one before it in URL order, else the one after.

    Pages of a host with the same lines count as one page, since a copy cannot tell frame from
    text.  The order is a distributed sort, so a host of any size is spread over tasks.
    """
    single = outlines.groupBy("host", "digest").agg(F.min("path").alias("path"), F.min("row_key").alias("first_key"))
    ordered = single.sort("host", "path", "first_key").select("first_key", "host", "digest")
    placed = steps.write(outlines.sparkSession.createDataFrame(
        ordered.rdd.zipWithIndex().map(lambda x: (*x[0], x[1])),
        "first_key long, host string, digest string, place long"), "url-order")
    near = placed.select("host", F.col("first_key").alias("near_key"), "place")
    before = near.withColumn("place", F.col("place") + 1).withColumnRenamed("near_key", "before")
    after = near.withColumn("place", F.col("place") - 1).withColumnRenamed("near_key", "after")
    return (placed.join(before, ["host", "place"], "left").join(after, ["host", "place"], "left")
            .select("host", "digest", "first_key", F.coalesce("before", "after").alias("near_key")))


def _lines_left(lined: DataFrame, steps: Steps) -> DataFrame:
    """``row_key, left``: for pages that lose lines to differencing, whether each line stays.

    Lines are compared by their hashes, so no text is moved.
    """
    outlines = steps.write(lined.where("size(lines) > 0").select(
        "row_key", "fates", F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1).alias("host"),
        F.regexp_extract("url", "^[^/]*//[^/?#]*([^?#]*)", 1).alias("path"),
        F.md5(F.array_join("lines", "\n")).alias("digest"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes")).where("host != ''"), "page-outlines")

    @F.pandas_udf("array<boolean>")
    def shared(own: pd.Series, near: pd.Series) -> pd.Series:
        out = []
        for lines, others in zip(own, near):
            frame = shared_lines(lines.tolist(), others.tolist())
            out.append([at in frame for at in range(len(lines))])
        return pd.Series(out, dtype=object)

    hashes = outlines.select("row_key", "hashes")
    compared = (_nearest_pages(outlines, steps).join(hashes.toDF("first_key", "own"), "first_key")
                .join(hashes.toDF("near_key", "near"), "near_key")
                .select("host", "digest", shared("own", "near").alias("shared")))
    lost = F.zip_with("fates", "shared", lambda fate, both: (fate == COMPARED) & both)
    left = F.zip_with("fates", "lost", lambda fate, gone: (fate != OUTSIDE) & ~gone)
    return (outlines.join(compared, ["host", "digest"]).select("row_key", "fates", lost.alias("lost"))
            .where(F.array_contains("lost", True)).select("row_key", left.alias("left")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A NULL or empty page has the text ``""``.  Pages without a usable URL, or alone on
    their host, have no neighbour and lose no line to differencing.
    """
    ship_package(pages.sparkSession, lakepipe)
    steps = Steps(pages.sparkSession)
    lined = steps.write(_read_lines(pages.select(
        "page_id", "url", "html", F.monotonically_increasing_id().alias("row_key"))), "page-lines")
    # Written first: Spark then knows how few they are, and need not shuffle the texts.
    left = steps.write(_lines_left(lined, steps), "lines-left")
    stays = F.filter("lines", lambda _, at: F.coalesce(F.get("left", at), F.get("fates", at) != OUTSIDE))
    return (lined.join(left, "row_key", "left").select("page_id", "url", F.array_join(stays, " ").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
