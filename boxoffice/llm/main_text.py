"""The main text of web pages as a maximum-scoring run of words and tags.

A page is read as a sequence in which words score positive and tags
negative; one linear scan finds the contiguous stretch with the highest sum.
What a tag costs is learned from labelled pages, those that mark their text
as one ``article`` element: tags that stand outside of it, or bound it, cost
many words, tags within it almost nothing.

Elements that say by name, class or role that they hold menus, notices,
adverts, forms or reader comments neither score nor appear in the text,
wherever they stand. If an ``article`` (or else a ``main``) element has any
words left, these alone score, and no tag within it costs anything, so it is
taken whole. On other pages an element of which only part of a class or id says
so, as in ``related-work``, must hold enough words to make up for that and for
its tags, and if next to nothing is left, texts under classes for menus and the
like are read as well.

A null page counts as empty; a page without words has an empty text. Repeated
rows each get their own text, and an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.statistics import share_of
from boxoffice.tables import load

# Elements that never hold main text.
ASIDE = set("""nav aside footer form script style noscript template title svg annotation annotation-xml iframe object canvas audio video
    select button textarea input dialog menu datalist fieldset""".split())
# Words in a class, id or role that mark an element as no main text.
MARKS = set("""ad ads advert adverts advertisement sponsor sponsored promo promotion banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager sidebar aside widget related recommended share sharing social footer
    contentinfo complementary masthead toolbar cookie cookies consent gdpr notice alert popup modal overlay newsletter
    subscribe subscription signup login search comment comments reply replies disqus respond""".split())
REPLIES = {"comment", "comments", "reply", "replies"}
# Those that hold no main text even on a page with next to no other text.
NEVER = REPLIES | set("ad ads advert adverts advertisement cookie cookies consent gdpr disqus respond".split())
# Words that leave the meaning of a mark beside them as it is.
NEUTRAL = set("""area articles bar block bottom box button buttons container form icon icons inner item items left link links
    list outer post posts right section site slot stories top unit wrap wrapper""".split())
LAYOUT = re.compile(r"(?i)(?:has|with|without|no|is)[-_]")  # such a class describes what stands beside the text
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong
    strike sub sup time tt u var wbr
    math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub
    msubsup msup mtable mtd mtext mtr munder munderover semantics""".split())
UNSEEN = INLINE | set("script style template annotation annotation-xml".split())  # left out, these part no words
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose end tag may be missing: a start tag closes open ones of the first tags, unless one of the others is between.
CELLS, SECTIONS = ("td", "th"), ("thead", "tbody", "tfoot")
CLOSES = {
    tag: [(("p",), ("table", *CELLS, "caption", "button", "object"))]
    for tag in """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul""".split()
}
CLOSES["li"].append((("li",), ("ul", "ol", "menu", "dir")))
for group, parent in ((("dd", "dt"), "dl"), (CELLS, "table"), (("tr",), "table"), (SECTIONS, "table")):
    for tag in group:
        CLOSES.setdefault(tag, []).append((group, (parent,)))
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_TAGS = HEADINGS | INLINE | set("p li dd dt td th pre blockquote".split())
BLOCK = "block"  # stands for every element that is not inline
CLASS_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
TAG_START = re.compile(r"<[A-Za-z/!?]")
UNSEEN_COST = 0.5
LEFT_OUT = "left out"  # stands for an element without main text
DOUBTED = "doubted"  # stands before an element that is partly marked
DOUBT_COST, DOUBTED_TAG_COST = 5, 2  # words that such an element must hold, in all and for each tag
FEW_WORDS, FAR_MORE = 20, 4  # a text below the first gives way to one so many times as long


class PageReader(HTMLParser):
    """Turns a page into ``items``: ``(tag, "")`` or ``(None, text)``, asides left out."""

    def __init__(self, marks: set[str] = MARKS):
        super().__init__(convert_charrefs=True)
        self.marks, self.items, self.worth = marks, [], 0
        self.doubted = []  # place, first item and worth before it of open elements that are partly marked
        self.open, self.places = [], defaultdict(lambda: [-1])  # tags of open elements; by tag, where they stand there
        self.aside = None  # place of the open element that is left out

    def is_aside(self, tag, attrs) -> bool | None:
        """Whether an element holds no main text; None if only part of a class or id says so."""
        if tag in ASIDE:
            return True
        values = {k: v or "" for k, v in attrs}
        if "hidden" in values:
            return True
        if tag == "header" and not self.in_article():
            return True
        if tag in ("html", "body", "main"):
            return False
        marks = self.marks & REPLIES if tag == "article" else self.marks
        if marks and not self.in_article():
            marks = marks | {"header"}
        partly = False
        for kind in ("class", "id", "role"):
            if kind == "id" and tag in HEADINGS:  # names what the heading is about
                continue
            for name in values.get(kind, "").split():
                words = {w.lower() for w in CLASS_WORD.findall(name)}
                if words & marks and not LAYOUT.match(name):
                    if words <= MARKS | NEUTRAL | {"header"}:
                        return True
                    partly |= tag not in TEXT_TAGS and (kind, tag) != ("id", "section")
        return None if partly and not self.in_article() else False

    def in_article(self) -> bool:
        return max(self.places["article"][-1], self.places["main"][-1]) >= 0

    def close_from(self, place: int) -> None:
        """Close the open element at ``place`` and all within it."""
        while len(self.open) > place:
            tag = self.open.pop()
            if self.doubted and self.doubted[-1][0] == len(self.open):
                _, first, before = self.doubted.pop()
                if self.worth - before < DOUBT_COST:
                    self.items[first:], self.worth = [(LEFT_OUT, "")], before
            self.places[tag].pop()
            if tag not in INLINE:
                self.places[BLOCK].pop()
        if self.aside is not None and self.aside >= place:
            self.aside = None

    def handle_starttag(self, tag, attrs):
        for closed, bounds in CLOSES.get(tag, ()):
            last = max(self.places[t][-1] for t in closed)
            if last > max(self.places[t][-1] for t in bounds):
                self.close_from(last)
        aside = self.is_aside(tag, attrs)
        if tag in ("article", "main", "body") and not aside:  # an aside around it was never closed
            self.aside = None
        if self.aside is None:
            if aside is None:
                self.doubted.append((len(self.open), len(self.items), self.worth))
                self.items.append((DOUBTED, ""))
            if not aside or tag not in UNSEEN:
                self.items.append((LEFT_OUT if aside else tag, ""))
            self.worth -= DOUBTED_TAG_COST
            if aside and tag not in VOID:
                self.aside = len(self.open)
        if tag not in VOID:
            for kind in (tag,) if tag in INLINE else (tag, BLOCK):
                self.places[kind].append(len(self.open))
            self.open.append(tag)

    def handle_endtag(self, tag):
        aside, place = self.aside, self.places[tag][-1]
        if place >= 0 and (tag not in INLINE or place > self.places[BLOCK][-1]):  # inline tags end no block
            self.close_from(place)
        if self.aside is None and (aside is None or place < aside):
            self.items.append((f"/{tag}", ""))

    def handle_startendtag(self, tag, attrs):
        if self.aside is None:
            self.items.append((tag, ""))

    def handle_data(self, data):
        if self.aside is None:
            self.items.append((None, data))
            self.worth += len(data.split())

    def close(self):
        super().close()
        self.close_from(0)


def read_page(html: str, marks: set[str] = MARKS) -> list[tuple[str | None, str]]:
    reader = PageReader(marks)
    unfinished = TAG_START.search(html, html.rfind(">") + 1)  # a page may break off within a tag
    reader.feed(html[: unfinished.start()] if unfinished else html)
    reader.close()
    return reader.items


def places_within(items: list[tuple[str | None, str]]) -> list[bool] | None:
    """Which items stand within an article, or else a main element, that has words; None without one."""
    for home in ("article", "main"):
        depth, within, words = 0, [], False
        for tag, text in items:
            depth = max(0, depth - (tag == f"/{home}"))
            within.append(depth > 0)
            words |= depth > 0 and not text.isspace() and text != ""
            depth += tag == home
        if words:
            return within
    return None


def best_run(items: list[tuple[str | None, str]], costs: dict[str, float]) -> tuple[float, int, int]:
    """The highest sum of a stretch of items, and where that starts and ends.

    A word counts 1 and a tag minus its cost. On a page whose article has words, those outside count against
    a stretch and tags within it nothing.
    """
    best, run, start, found = 0.0, 0.0, 0, (0.0, 0, 0)
    home = places_within(items)
    for i, (tag, text) in enumerate(items):
        if tag is None:
            run += len(text.split()) * (1 if home is None or home[i] else -1)
        elif home is None or not home[i]:
            run -= costs.get(tag, DOUBT_COST if tag == DOUBTED else UNSEEN_COST)
        if run > best:
            best, found = run, (run, start, i + 1)
        if run <= 0:
            run, start = 0.0, i + 1
    return found


def main_text(html: str, costs: dict[str, float]) -> str:
    items = read_page(html)
    score, start, end = best_run(items, costs)
    for marks, few in ((NEVER, FEW_WORDS), (set(), 0)):  # a page may put even its text under a class for asides
        if score <= few and places_within(items) is None:
            others = read_page(html, marks)
            found = best_run(others, costs)
            if found[0] > FAR_MORE * score:
                items, (score, start, end) = others, found
    parts = [text if tag is None else "" if tag.lstrip("/") in INLINE else " " for tag, text in items[start:end]]
    return " ".join("".join(parts).split())


def tag_places(html: str) -> list[dict]:
    """How often each tag stands within and outside the page's one article; empty without one."""
    items = read_page(html)
    tags = [None if tag in (LEFT_OUT, DOUBTED) else tag for tag, _ in items]
    if tags.count("article") != 1 or "/article" not in tags:
        return []
    start, end = tags.index("article"), tags.index("/article")
    places = [Counter(filter(None, tags[start + 1 : end])), Counter(filter(None, tags[: start + 1] + tags[end:]))]
    return [{"tag": t, "within": places[0][t], "outside": places[1][t]} for t in {**places[0], **places[1]}]


def learn_tag_costs(pages: DataFrame, rows: int = 2_000, scale: float = 6.0) -> dict[str, float]:
    """What each tag costs, in words, from about ``rows`` pages that mark their article.

    The cost grows with the log of how much oftener a tag stands outside
    the article than within it.
    """

    @F.arrow_udf("array<struct<tag:string,within:bigint,outside:bigint>>")
    def count_places(sampled: pa.Array) -> pa.Array:
        kind = pa.struct([("tag", pa.string()), ("within", pa.int64()), ("outside", pa.int64())])
        return pa.array([tag_places(html or "") for html in sampled.to_pylist()], pa.list_(kind))

    share = rows / max(pages.count(), 1)
    sample = pages.where(share_of(F.col("page_id"), 31) < share).limit(2 * rows)
    places = sample.select(F.explode(count_places("html")).alias("p")).groupBy("p.tag")
    counts = places.agg(F.sum("p.within").alias("within"), F.sum("p.outside").alias("outside"))
    return {r["tag"]: max(0.1, scale * math.log((r["outside"] + 1) / (r["within"] + 1))) for r in counts.collect()}


def extracted(html: Column, costs: dict[str, float]) -> Column:
    """The main text of a column of pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", costs) for page in pages.to_pylist()], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = load(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extracted(F.col("html"), learn_tag_costs(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
