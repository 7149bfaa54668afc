"""Main text of web pages by removal of site templates.

Pages are parsed once into text blocks and element subtrees, menus and footers
included, each subtree with a hash of its structure and text. Spark counts, for
every host, the different pages that hold a subtree; subtrees that recur on many
pages of a host belong to its template and are deleted, whatever they are called.
Counting cannot settle parts that few pages share, such as adverts, comments and
the menus of small sites. Those go by their mark-up: what stands beside a marked
article, and elements whose kind, role or name says that they are no part of it,
unless one is wrapped around the article or the whole page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.llm.common import stored

#: Elements whose content is never part of the article.
DROPPED = frozenset(
    "script style noscript template head title nav header footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: First words of class and id names, and roles, that mark such content on other elements.
DROPPED_NAMES = re.compile(
    r"(ads?|adverts?|advertisement|banner|sponsor(ed)?|promo|cookies?|consent|gdpr|notice|notification|alert|popup|modal|newsletter|subscribe"
    r"|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|header|footer|masthead|comments?|respond|disqus|related|share|social|pagination)([-_].*)?",
    re.IGNORECASE,
)
#: Of these, elements and names of parts that often hold articles of their own, such as comments and teasers.
BESIDE = frozenset("nav header footer aside dialog menu".split())
BESIDE_NAMES = re.compile(
    r"(ads?|adverts?|advertisement|banner|sponsor(ed)?|promo|widget|comments?|respond|disqus|related|share|social|newsletter)([-_].*)?", re.IGNORECASE
)
#: Why an element is dropped: it may be a wrapper of the whole page, stands beside the article, or never holds readable text.
WRAPPER, PART, NO_TEXT = 1, 2, 3
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may form a template subtree, also inside an article; its paragraphs may not.
CONTAINERS = frozenset("div section ul ol dl table figure details".split())
ARTICLE = ("article", "main")
#: Open elements that a start tag closes, and where the search for them stops.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LIMITS = frozenset("ul ol dl table body div section article main aside nav header footer form blockquote td th select".split())


class _Page(HTMLParser):
    """Collects text blocks and the subtrees around them while a page is parsed.

    Elements are numbered in order; those in ``wrappers`` are not dropped.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.elements = 0
        self.open: list[tuple[str, bool, int, object]] = []  # tag, dropped, first block, hash of the content
        self.dropping: list[tuple[int, int]] = []  # number of each open dropped element, and the strongest reason so far
        self.shown = 0  # characters outside dropped elements
        self.hidden: dict[str, tuple[int, set[int]]] = {}  # dropped elements around the outermost articles and main parts
        self.hidden_article = 0  # characters of such articles
        self.around: list[int] | None = None  # dropped elements that hold all dropped text
        self.inside = {tag: 0 for tag in ARTICLE}
        self.parts: list[str] = []
        self.beside: list[str] = []  # readable text of dropped elements
        self.blocks: list[tuple[str, bool, bool, bool]] = []  # text, inside article, inside main, dropped
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first block, end

    def _end_block(self) -> None:
        for parts, dropped in (self.parts, False), (self.beside, True):
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                self.blocks.append((text, self.inside["article"] > 0, self.inside["main"] > 0, dropped))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes = CLOSES.get(tag, {"p"} if tag in BLOCKS else ())
        if closes:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in closes:
                    self._close(at)
                    break
                if self.open[at][0] in LIMITS:
                    break
        if tag in BLOCKS:
            self._end_block()
        elif tag == "br":
            self.parts.append(" ")
            self.beside.append(" ")
        if tag in VOID:
            return
        self.elements += 1
        reason = self._reason(tag, attrs) if self.elements not in self.wrappers else 0
        dropped = reason > 0
        if tag in self.inside:
            if self.dropping and not any(self.inside.values()) and self.dropping[-1][1] <= (PART if tag == "main" else WRAPPER):
                depth, around = self.hidden.get(tag, (len(self.dropping), set()))
                if len(self.dropping) <= depth:
                    found = {number for number, _ in self.dropping}
                    self.hidden[tag] = len(self.dropping), found | around if len(self.dropping) == depth else found
            self.inside[tag] += 1
        if dropped:
            self.dropping.append((self.elements, max(reason, self.dropping[-1][1] if self.dropping else 0)))
        self.open.append((tag, dropped, len(self.blocks), xxhash.xxh64(tag.encode())))

    def _reason(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """Why an element is dropped; 0 if it is not. A name such as ``sidebar`` marks a part, one such as ``sidebar-right`` also a page that has it."""
        if tag in DROPPED:
            return WRAPPER if tag in ("form", "head") else PART if tag in BESIDE else NO_TEXT
        if tag in ("html", "body", "main"):
            return 0
        words = [word for name, value in attrs if name in ("class", "id") for word in (value or "").split() if DROPPED_NAMES.fullmatch(word)]
        if any(name == "role" and (value or "").lower() in DROPPED_ROLES for name, value in attrs) or any(word.isalpha() or BESIDE_NAMES.fullmatch(word) for word in words):
            return PART
        return WRAPPER if words else 0

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def _close(self, at: int) -> None:
        """Close the open elements from ``at`` on."""
        while len(self.open) > at:
            tag, dropped, first, content = self.open[-1]
            if tag in BLOCKS:
                self._end_block()
            self.open.pop()
            if dropped:
                self.dropping.pop()
            if tag in self.inside:
                self.inside[tag] -= 1
            if self.open:  # dropped text, which may differ from page to page, does not tell the elements around it apart
                self.open[-1][3].update(tag.encode() if dropped and not self.dropping else content.digest())
            if len(self.blocks) > first and (tag in CONTAINERS or tag in BLOCKS and not any(self.inside.values()) and tag not in ("body", "html", *ARTICLE)):
                self.subtrees.append((content.intdigest() - (1 << 63), first, len(self.blocks)))

    def handle_data(self, data: str) -> None:
        reason = self.dropping[-1][1] if self.dropping else 0
        if reason == NO_TEXT:
            return
        (self.beside if reason else self.parts).append(data)
        if data.isspace():
            return
        if self.open:
            self.open[-1][3].update(" ".join(data.split()).encode(errors="replace"))
        if reason == WRAPPER:
            self.hidden_article += len(data) if self.inside["article"] else 0
            now = [number for number, _ in self.dropping]
            self.around = now if self.around is None else [a for a, b in zip(self.around, now) if a == b]
        elif not reason:
            self.shown += len(data)

    def page_wrappers(self) -> frozenset[int]:
        """Dropped elements that hold the page's article or main part or, on a page without either, all its text."""
        if any((in_article or in_main) and not dropped for _, in_article, in_main, dropped in self.blocks):
            return frozenset()
        if "main" in self.hidden:
            return frozenset(self.hidden["main"][1])
        if "article" in self.hidden and self.hidden_article > self.shown:
            return frozenset(self.hidden["article"][1])
        return frozenset(() if self.shown else self.around or ())

    def done(self) -> dict:
        """Main text, one block a line, and all subtrees with the lines they span; a menu or footer may span none.

        Blocks stand beside the text if dropped, or outside the article if the page marks one, else outside its main part.
        """
        self.close()
        self._close(0)
        self._end_block()
        part = next((i for i in (1, 2) if any(b[i] and not b[3] for b in self.blocks)), None)
        beside = [b[3] or part is not None and not b[part] for b in self.blocks]
        before = [0, *accumulate(int(not out) for out in beside)]
        subtrees = [
            {"hash": digest, "first": before[first], "end": before[end]} for digest, first, end in self.subtrees
            if before[end] == before[first] or before[end] - before[first] < before[-1]
        ]
        return {"text": "\n".join(b[0] for b, out in zip(self.blocks, beside) if not out), "subtrees": subtrees}


def parse_page(html: str | None) -> dict:
    page = _Page()
    page.feed(html or "")
    found = page.done()
    if wrappers := page.page_wrappers():
        page = _Page(wrappers)
        page.feed(html or "")
        found = page.done()
    return found


PARSED = "text string, subtrees array<struct<hash:long,first:int,end:int>>"
_KIND = pa.struct([
    ("text", pa.string()),
    ("subtrees", pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))),
])


def _parsed(html: Column) -> Column:
    return F.arrow_udf(lambda pages: pa.array([parse_page(p) for p in pages.to_pylist()], _KIND), PARSED)(html)


def page_host(url: Column) -> Column:
    """Host of a URL in lower case, without port; empty for none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def site_templates(parsed: DataFrame, least_pages: int, share: float, most_pages: int) -> DataFrame:
    """``host`` and ``hash`` of the subtrees that recur on many pages of a host with different main texts."""
    seen = parsed.select("host", F.xxhash64("text").alias("content"), F.explode(F.array_distinct("subtrees.hash")).alias("hash")).distinct()
    counts = seen.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    sizes = parsed.groupBy("host").agg(F.least(F.count("*") * share, F.lit(most_pages)).alias("limit"))
    return counts.join(sizes, "host").where("n >= limit").select("host", "hash")


def extract_main_text(pages: DataFrame, least_pages: int = 5, share: float = 0.01, most_pages: int = 500) -> DataFrame:
    """Main text of every page: its columns but ``html``, and ``text``, blocks joined by newlines.

    A subtree is template if at least ``least_pages`` pages of its host, and
    ``share`` of them or ``most_pages``, hold it; pages with equal main text count once.
    Paragraphs directly in an article and subtrees that are the whole text are never
    removed. NULL and empty pages have empty text; pages without a host are
    counted together.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    parsed = pages.select(F.struct(*others).alias("page"), page_host(F.col("url")).alias("host"), _parsed(F.col("html")).alias("parsed"))
    parsed = stored(parsed.select("page", "host", "parsed.*", F.monotonically_increasing_id().alias("row")), "parsed-pages")
    template = stored(site_templates(parsed, least_pages, share, most_pages), "page-templates")
    # A subtree that spans no line of the text has nothing to delete there, so its page need not be joined.
    held = parsed.select("row", "host", F.explode("subtrees").alias("s")).select("row", "host", "s.*").where("first < end")
    gone = stored(held.join(template, ["host", "hash"]).groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("gone")), "page-templates")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.exists("gone", lambda s: (s["first"] <= i) & (i < s["end"])))
    found = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return parsed.join(gone, "row", "left").select("page", found.alias("text")).select("page.*", "text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
