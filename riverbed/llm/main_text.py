"""Main text of web pages by removing each site's template.

Menus, footers and notices recur on many pages of a site, its articles do not. Every
element's subtree is hashed, Spark counts on how many pages of a host each hash occurs,
and subtrees found on many of them are deleted. Elements that HTML itself sets apart from
the content (scripts, navigation, forms, adverts and the like) go at once. Where a page
marks its article, only that is kept, and it is no part of the template even if a site
publishes it many times.
"""

from __future__ import annotations

import html as markup
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.batches import by_bytes
from riverbed.llm.url_filter import url_host
from riverbed.operators.components import stored
from riverbed.session import load_table, new_work_dir

#: A subtree belongs to the template if it is on this many pages of its host, and on this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.2

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe template".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Never part of the content.
SET_ASIDE = RAW | frozenset("head nav footer aside form button select svg dialog menu object canvas".split())
#: Words in a class, id or role that say the same.
ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies footer menu nav navbar navigation newsletter notice notices popup promo related "
                        "share sharing sidebar social sponsor sponsored subscribe".split())
#: Words that may stand beside them, as in ``cookie-notice-box``. With any other (``share-price``, ``has-sidebar``), a name
#: says something else.
BESIDE_WORDS = frozenset("area bar block bottom box button buttons container content footer form global header inner item "
                         "items links list main mobile outer page post posts primary section secondary signup site slot top "
                         "widget wrapper".split())
#: A start tag that ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: An end tag or a nested list or table keeps the start tags above from ending what is outside of it.
SCOPES = frozenset("ul ol dl table article section main div body html".split())


@dataclass
class Element:
    """``hidden``: it lies in an element that is set aside."""

    name: str
    start: int
    aside: bool = False
    hidden: bool = False
    end: int = 0


class Spans:
    """Stretches of a page that don't overlap, in order."""

    def __init__(self, elements: list[Element]):
        self.starts, self.ends = [e.start for e in elements], [e.end for e in elements]

    def __contains__(self, place: int) -> bool:
        at = bisect_right(self.starts, place)
        return at > 0 and place < self.ends[at - 1]

    def touch(self, element: Element) -> bool:
        """Whether a stretch overlaps the element."""
        at = bisect_right(self.ends, element.start)
        return at < len(self.starts) and self.starts[at] < element.end

    def within(self, element: Element) -> bool:
        """Whether a whole stretch lies inside the element, behind its start tag."""
        at = bisect_right(self.starts, element.start)
        return at < len(self.starts) and self.ends[at] <= element.end


@dataclass
class Page:
    """Elements in the order of their start tags, and text pieces with their places; None is a block's edge."""

    source: str
    elements: list[Element] = field(default_factory=list)
    pieces: list[tuple[int, str | None]] = field(default_factory=list)

    def content(self) -> list[Element]:
        """The outermost articles outside of what is set aside (comments and teasers may be articles too), or else main elements."""
        for name in ("article", "main"):
            found: list[Element] = []
            for e in self.elements:
                if e.name == name and not e.aside and not e.hidden and not (found and e.start < found[-1].end):
                    found.append(e)
            if found:
                return found
        return []

    def candidates(self) -> list[Element]:
        """Elements that may belong to the template: those that neither hold the content nor lie in it."""
        content = Spans(self.content())
        return [e for e in self.elements if not content.touch(e)]

    def subtree_hash(self, element: Element) -> int:
        return xxhash.xxh64_intdigest(self.source[element.start:element.end].encode()) - (1 << 63)


def says_aside(names: str) -> bool:
    """Whether one of the names in a class, id or role is that of something beside the content."""
    for name in names.lower().split():
        words = [word for word in re.split(r"[\W\d_]+", name) if word]
        if not ASIDE_WORDS.isdisjoint(words) and BESIDE_WORDS.union(ASIDE_WORDS).issuperset(words):
            return True
    return False


def parse(source: str) -> Page:
    """Read the markup leniently: missing end tags are implied, stray ones ignored."""
    page, open_, at, find = Page(source), [], 0, TAG.search

    def close(level: int, place: int) -> None:
        for element in open_[level:]:
            element.end = place
        del open_[level:]

    while match := find(source, at):
        if match.start() > at:
            page.pieces.append((at, source[at:match.start()]))
        at = match.end()
        ending, name, rest = match.groups()
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            page.pieces.append((match.start(), None))
        if ending:
            level = next((i for i in range(len(open_) - 1, -1, -1) if open_[i].name == name), None)
            if level is not None:
                close(level, at)
            continue
        ended = ENDS.get(name, {"p"} if name not in INLINE else ())
        if ended and name not in VOID:
            for level in range(len(open_) - 1, -1, -1):
                if open_[level].name in ended:
                    close(level, match.start())
                    break
                if open_[level].name in SCOPES:
                    break
        if name in VOID:
            continue
        named = " ".join(filter(None, (x for found in NAMED.findall(rest) for x in found))) if "=" in rest else ""
        aside = name in SET_ASIDE or bool(named) and name not in ("html", "body") and says_aside(named)
        element = Element(name, match.start(), aside, bool(open_) and (open_[-1].aside or open_[-1].hidden))
        page.elements.append(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(source, at)
            at = element.end = end.end() if end else len(source)
        else:
            open_.append(element)
    if at < len(source):
        page.pieces.append((at, source[at:]))
    close(0, len(source))
    return page


def main_text(source: str, template: frozenset[int] = frozenset()) -> str:
    """Text of a page's content without the subtrees whose hashes are in ``template``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one space.
    """
    page = parse(source)
    marked = page.content()
    content = Spans(marked)
    gone = [(e.start, e.end) for e in page.elements
            if (e.aside or e.name == "header" and e.start not in content) and not content.within(e)]
    if template:
        gone += [(e.start, e.end) for e in page.candidates() if page.subtree_hash(e) in template]
    gone.sort()
    ends, furthest = [], 0
    for _, end in gone:
        furthest = max(furthest, end)
        ends.append(furthest)
    starts = [start for start, _ in gone]
    blocks: list[list[str]] = [[]]
    for place, piece in page.pieces:
        if piece is None:
            blocks.append([])
        elif not marked or place in content:
            before = bisect_right(starts, place)
            if not before or ends[before - 1] <= place:
                blocks[-1].append(piece)
    return " ".join(word for block in blocks for word in markup.unescape("".join(block)).split())


def site_templates(pages: DataFrame, *, html_col: str = "html", least_pages: int = TEMPLATE_PAGES,
                   least_share: float = TEMPLATE_SHARE) -> DataFrame:
    """(host, template): hashes of the subtrees that recur on many pages of each host.

    ``pages`` has a ``host`` column. Counts are added up before they are shuffled, and a host
    has few templates: at most the subtrees of a page divided by ``least_share``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, html_col):
            hosts, hashes = [], []
            for host, source in zip(*(batch.column(c).to_pylist() for c in ("host", html_col))):
                page = parse(source)
                found = {page.subtree_hash(e) for e in page.candidates() if not e.aside}
                hashes += [None, *found]                 # None counts the page
                hosts += [host] * (len(found) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(hashes, pa.int64())],
                                             names=["host", "subtree"])

    counts = (pages.where(f"host <> '' AND `{html_col}` IS NOT NULL").select("host", html_col)
              .mapInArrow(run, "host string, subtree long").groupBy("host", "subtree").agg(F.count("*").alias("n"))
              .where(F.col("n") >= least_pages))
    sizes = counts.where("subtree IS NULL").select("host", F.col("n").alias("pages"))
    return (counts.where("subtree IS NOT NULL").join(sizes, "host").where(F.col("n") >= least_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def extract_main_text(pages: DataFrame, *, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, '' if it has none.

    A NULL page is empty. A page without a URL or host keeps what only its site's template
    would remove. Other columns stay as they are; one named ``text`` is replaced.
    """
    kept = [f for f in pages.schema.fields if f.name != "text"]
    schema = T.StructType([*kept, T.StructField("text", T.StringType())])
    row = pages.select(F.struct(*(F.col(f"`{f.name}`") for f in kept)).alias("page"),
                       F.col(html_col).alias("html"), url_host(F.col(url_col)).alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "html"):
            texts = [main_text(source or "", frozenset(template or ()))
                     for source, template in zip(*(batch.column(c).to_pylist() for c in ("html", "template")))]
            yield pa.RecordBatch.from_arrays([*batch.column("page").flatten(), pa.array(texts, pa.string())],
                                             names=schema.names)

    # Written first, so that Spark knows its size before it plans the join and leaves the pages where they are.
    templates = stored(site_templates(row.select("host", "html")), new_work_dir(pages.sparkSession, "templates"))
    return row.join(templates, "host", "left").select("page", "html", "template").mapInArrow(run, schema)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page, with its length in code points."""
    pages = extract_main_text(load_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
