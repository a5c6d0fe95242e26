"""The main text of web pages, by deducing each site's template from its pages.

Pages of one host come from a template: markup and fixed wording that repeat, with
slots that differ. Elements (by their path) and texts are counted on every page.
Those with the same counts on the same pages form an equivalence class. A text in
one class with the element around it is always there when the element is, so it is
wording of the template; classes nest as their elements do. What is left are the
slots. The one with most text holds the article, unless the page marks its article
itself.

How often a token occurs on each page of a host is a vector as long as the host has
pages. It is never built: the sum of page hashes, each times the token's count there,
is equal for equal vectors, and sums add up across tasks. So a host with a third of
all pages needs no more memory than a small one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import staged
from rivulet.sources.tables import load

#: Pages on which a text must occur to count as wording of a template.
LEAST_PAGES = 10

#: Share of a host's text (in tenths) that its main element holds at least.
MAIN_TENTHS = 6

#: Tokens a task gathers before it hands them on; results don't depend on it.
MOST_TOKENS = 200_000

#: Elements that end a block of text, that have no content, and that a new element of the listed kinds closes.
BLOCKS = set("""html body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol option p pre search section select summary
    table tbody td tfoot th thead title tr ul""".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
             "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
             "tr": {"tr", "tbody", "tfoot"}, "title": BLOCKS}

#: Elements whose text is no part of an article.
ASIDE = set("""aside audio button canvas dialog footer iframe menu nav noscript object script search select style svg
    template textarea title video""".split())

#: Words in class names, ids and roles of menus, headers and footers, sidebars, notices, adverts, forms and comments.
PARTS = set("""menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar
    header masthead footer colophon copyright contentinfo
    sidebar widget widgets aside complementary related recommended trending
    cookie cookies consent gdpr notice notices banner popup modal newsletter subscribe alert disclaimer
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion
    share sharing social search login signup
    comment comments reply replies respond disqus discussion""".split())
HEADERS = {"header", "banner"}
#: First words of class names that describe the layout and not the element.
LAYOUT = {"has", "with", "without", "no", "is", "show", "hide", "type"}
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LONG_NUMBER = re.compile(r"[0-9]{3,}")

#: A tag that a page was cut off in.
CUT_TAG = re.compile(r"<[a-zA-Z/][^<>]*\Z")

#: How sure it is that an element's text isn't wanted. A form may also wrap a whole page.
KEPT, IN_FORM, DROPPED = 0, 1, 2

TOKENS = "host string, token long, within long, depth long, pages long, times long, vector long, chars long"


def hashed(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def part_names(names: list[str]) -> set[str]:
    """The words of ``PARTS`` that these class names, ids and roles consist of."""
    words = [[w.lower() for w in NAME_WORDS.findall(name)] for name in names]
    return {w for found in words if found and found[0] not in LAYOUT for w in found} & PARTS


class Element:
    """An open element: ``path`` names its place by tags and classes, ``marked`` is 2 in an article and 1 in a main element."""

    __slots__ = ("tag", "above", "path", "depth", "state", "marked")

    def __init__(self, tag: str, above: Element | None, names: list[str]):
        self.tag, self.above = tag, above
        self.state, self.marked = (above.state, above.marked) if above else (KEPT, 0)
        self.path, self.depth = (above.path, above.depth) if above else (0, 0)
        article = tag == "article" or "articleBody" in names or "article" in names
        if article or tag == "main" or "main" in names:
            self.marked = max(self.marked, 2 if article else 1)
            self.state = KEPT if self.state == IN_FORM else self.state
        parts = part_names(names) if tag not in ("html", "body", "main") else set()
        if self.marked:
            parts -= HEADERS
        if article:
            parts &= {"comment", "reply", "ad", "promo", "sponsored", "related"}
        if tag in ASIDE or parts or tag == "header" and not self.marked:
            self.state = DROPPED
        elif tag == "form":
            self.state = max(self.state, IN_FORM)
        if above and tag in BLOCKS:
            # Long numbers in class names often belong to one page alone.
            self.path = hashed(f"{above.path} {tag} {' '.join(sorted(LONG_NUMBER.sub('', n) for n in names))}")
            self.depth = above.depth + 1

    def around(self) -> Iterator[Element]:
        """The element and those around it, from the inside out."""
        here: Element | None = self
        while here:
            yield here
            here = here.above


class Page(HTMLParser):
    """Reads a page into blocks of text, each with the element that it stands in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, [])]
        self.elements: Counter[int] = Counter()
        self.depths: dict[int, int] = {}
        self.blocks: list[tuple[str, Element]] = []
        self.parts: list[str] = []
        self.feed(CUT_TAG.sub("", html))
        self.close()
        self.end_block()
        self.found, self.marked = self.candidates()

    def end_block(self) -> None:
        """Finish a block; any white space in it becomes one space."""
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        self.parts.clear()
        if text:
            self.blocks.append((text, self.block()))

    def block(self) -> Element:
        return next(e for e in reversed(self.open) if e.tag in BLOCKS or not e.above)

    def close_from(self, at: int) -> None:
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            while tag in CLOSED_BY.get((last := self.block()).tag, ()):
                self.close_from(self.open.index(last))
        elif tag == "br":
            self.parts.append(" ")
        if tag in EMPTY:
            return
        names = [n for key, value in attrs if key in ("class", "id", "role", "itemprop") and value for n in value.split()]
        element = Element(tag, self.open[-1], names)
        self.open.append(element)
        if tag in BLOCKS and element.state != DROPPED:
            self.elements[element.path] += 1
            self.depths[element.path] = element.depth

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.close_from(at)
                break
            if tag not in BLOCKS and self.open[at].tag in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1].state != DROPPED:
            self.parts.append(data)

    def candidates(self) -> tuple[list[tuple[str, Element]], bool]:
        """Blocks that can be part of the article, and whether the page marks it: then they are those in its article or main element."""
        state = min((e.state for _, e in self.blocks), default=KEPT)
        found = [(t, e) for t, e in self.blocks if e.state == state]
        marked = max((e.marked for _, e in found), default=0)
        return with_heading([b for b in found if b[1].marked == marked], found), marked > 0

    def within(self, element: Element) -> int:
        """The path of the nearest element around a text that occurs once on the page."""
        return next((e.path for e in element.around() if self.elements[e.path] == 1), 0)


def with_heading(chosen: list[tuple[str, Element]], found: list[tuple[str, Element]]) -> list[tuple[str, Element]]:
    """``chosen`` and, if it has no main heading, those among ``found``, in page order."""
    if any(e.tag == "h1" for _, e in chosen):
        return chosen
    ours = {id(e) for _, e in chosen}
    return [b for b in found if id(b[1]) in ours or b[1].tag == "h1"]


def page_tokens(page: Page) -> Iterator[tuple[int, int | None, int, int, int]]:
    """Elements and texts of a page: token, element around it (for a text), depth, occurrences and characters.

    The page itself is token 0, all text that may be its article is token 1. Characters
    of elements are counted only where the page doesn't mark its article.
    """
    chars: Counter[int] = Counter()
    if not page.marked:
        for text, element in page.found:
            for path in {e.path for e in element.around()}:
                chars[path] += len(text)
    yield 0, None, 0, 1, chars[0]
    yield 1, None, 0, 1, sum(len(t) for t, _ in page.found)
    for path, times in page.elements.items():
        yield path, None, page.depths[path], times, chars[path]
    texts = Counter((page.within(e), t) for t, e in page.found)
    for (within, text), times in texts.items():
        yield hashed(f"{within} {text}"), within, 0, times, len(text)


def main_text(page: Page, main: int | None, fixed: list[int] | None) -> str:
    """The article of a page, given the main element and the wording of its host's template."""
    found = page.found
    if main and not page.marked:
        inside = [b for b in found if any(e.path == main for e in b[1].around())]
        found = with_heading(inside, found) if inside else found
    return "\n".join(t for t, e in found if not fixed or hashed(f"{page.within(e)} {t}") not in fixed)


def with_host(pages: DataFrame) -> DataFrame:
    """Pages with their ``host``; a page without one is a host of its own."""
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.xxhash64("html").cast("string"))
    return pages.select(F.col("page_id").cast("long"), "url", F.col("html"), host.alias("host"))


def templates(pages: DataFrame) -> DataFrame:
    """Per ``host`` its ``main`` element and the hashes of its ``fixed`` texts.

    A template holds no more than one of the host's pages does, as all of it occurs there.
    """

    def count(batches):
        found: dict[tuple, list[int]] = {}

        def take() -> pa.RecordBatch:
            rows = [(*key, *sums) for key, sums in found.items()]
            found.clear()
            names = [c.split()[0] for c in TOKENS.split(", ")]
            kinds = [pa.string()] + [pa.int64()] * (len(names) - 1)
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                number = hashed(html or "")
                for token, within, depth, times, chars in page_tokens(Page(html or "")):
                    sums = found.setdefault((host, token, within, depth), [0, 0, 0, 0])
                    sums[0] += 1
                    sums[1] += times
                    sums[2] = (sums[2] + number * times) & (1 << 62) - 1
                    sums[3] += chars
                if len(found) > MOST_TOKENS:
                    yield take()
        yield take()

    counted = pages.select("host", "html").mapInArrow(count, TOKENS).groupBy("host", "token", "within", "depth").agg(
        F.sum("pages").alias("pages"), F.sum("times").alias("times"),
        F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector"), F.sum("chars").alias("chars"))
    tokens = staged(counted.filter(F.col("within").isNull() | (F.col("pages") >= LEAST_PAGES)), "page-tokens")
    elements, texts = tokens.filter("within is null"), tokens.filter("within is not null")
    whole = elements.filter("token = 0 and chars > 0").select("host", F.col("chars").alias("all_chars"))
    main = elements.filter("depth > 0 and times = pages").join(whole, "host") \
        .filter(F.col("chars") * 10 >= F.col("all_chars") * MAIN_TENTHS) \
        .groupBy("host").agg(F.max_by("token", F.struct("depth", "chars", "token")).alias("main"))
    around = elements.select("host", F.col("token").alias("within"), "vector")
    wording = texts.join(around, ["host", "within", "vector"]).groupBy("host").agg(
        F.collect_list("token").alias("fixed"), F.sum("chars").alias("fixed_chars"))
    # Where most text would be wording, the host's pages are copies of one article.
    fixed = wording.join(elements.filter("token = 1").select("host", "chars"), "host") \
        .filter("2 * fixed_chars < chars").select("host", "fixed")
    return main.join(fixed, "host", "full")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``text`` has the article's blocks in page order, joined by line feeds, with
    character references decoded and white space inside a block turned into single
    spaces. Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out, by their elements and names and by the
    host's template. A null, empty or textless page has an empty text. A page
    without a host in its ``url`` is judged on its own. Repeated rows have a result each.
    """
    hosted = with_host(pages)
    # Written down first, so that its size is known: Spark sends a small table to all tasks and shuffles for a large one.
    known = staged(templates(hosted), "templates").withColumnRenamed("host", "known_host")

    def run(batches):
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("html", "main", "fixed"))
            texts = [main_text(Page(html or ""), main, fixed) for html, main, fixed in zip(*columns)]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                              "text": pa.array(texts, pa.string()), "n_chars": [len(t) for t in texts]})

    return hosted.join(known, F.col("host") == F.col("known_host"), "left").select("page_id", "url", "html", "main", "fixed") \
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each row of the ``pages`` table."""
    return extract_text(load(spark, folder, "pages"))
