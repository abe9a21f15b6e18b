"""The main text of web pages, without what their sites put around it.

What a site repeats on its pages is its template: menus, notices, footers, adverts between the
paragraphs of its articles.  Elements are hashed with all they contain, and those that many pages
of a host share are deleted.  Pages count once for each main text that they have beside the
element, so that copies of a page do not make its text a template.  Elements whose tag or name
says that they are no main text go as well, on sites of any size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.common import free_name, read
from tablelens.output import write_result

#: An element is part of the template if so many different pages of the host, and this share of them, have it.
LEAST_PAGES = 5
LEAST_SHARE = 0.02
#: What this share of a host's pages have is deleted from all; what fewer have, only where ``LEAST_LEFT`` of the text stays:
#: else the page is one of several versions of one text.
USUAL_SHARE = 0.5
LEAST_LEFT = 0.25
#: Hashes of template elements that are sent to every task; more are joined by host instead.
MOST_SENT = 1_000_000

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/><]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.DOTALL)
#: Where a tag or comment begins that the page does not end.
UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that an element of the same kind ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Inside an article, these stay or go as a whole: a word in bold or a table's cell is no template, however common.
WHOLE = frozenset("dl h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
NO_TEXT = frozenset("aside button dialog footer form head header iframe menu nav noscript script select style svg template textarea title".split())
#: A class, id or role that is one of these marks what is no main text, and so does a compound that ends with one.
NO_TEXT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsored subscribe widget".split()
)
#: A compound that begins with one of ``NO_TEXT_NAMES`` marks it too if it ends with one of these.
FRAMES = frozenset("area bar block box buttons container content form inner items links list section slot wrapper".split())
#: These begin names that only say what a page has beside its text.
REMARKS = frozenset("has hide is no show with without".split())


@lru_cache(maxsize=100_000)
def marks_extra(name: str) -> bool:
    """True if a class, id or role says that an element holds no main text: ``site-footer``, but not ``has-sidebar`` or ``notice-period``."""
    words = [w for w in re.split(r"[_-]+", name) if w]
    if not words or words[0] in REMARKS:
        return False
    return words[-1] in NO_TEXT_NAMES or (words[0] in NO_TEXT_NAMES and words[-1] in FRAMES)


@dataclass
class Element:
    tag: str
    names: frozenset[str] = frozenset()
    inside: list[Element | str] = field(default_factory=list)

    def is_extra(self) -> bool:
        """True if its tag or name says that it holds no main text."""
        return self.tag in NO_TEXT or (self.tag not in ("html", "body", "main") and any(map(marks_extra, self.names)))


@lru_cache(maxsize=10_000)
def ended_by(tag: str) -> frozenset[str]:
    """The elements that end where one with this tag begins."""
    return frozenset({"p"} if tag in BLOCK else ()) | SIBLINGS.get(tag, set())


def parse(html: str | None) -> Element:
    """The elements of a page.  Missing end tags are made up for; end tags without a start are skipped."""
    html = html or ""
    root = Element("html")
    open_, at = [root], 0
    tags: dict[str, int] = defaultdict(int)  # those of the open elements

    def close(first: int) -> None:
        for x in open_[first:]:
            tags[x.tag] -= 1
        del open_[first:]

    last = html.rfind(">") + 1  # no tag ends after it
    while token := TOKEN.search(html, at, last):
        if token.start() > at:
            open_[-1].inside.append(html[at : token.start()])
        at = token.end()
        if at == last and token[0].startswith("<!--") and not token[0].endswith("-->"):
            at = len(html)
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            for i in range(len(open_) - 1, 0, -1) if tags[tag] > 0 else ():
                if open_[i].tag == tag:
                    close(i)
                    break
            continue
        ends = ended_by(tag)
        for i in range(len(open_) - 1, 0, -1) if ends and any([tags[e] for e in ends]) else ():
            if open_[i].tag in ends:
                close(i)
                break
            if open_[i].tag in BLOCK:
                break
        names = " ".join(a or b or c for a, b, c in NAMES.findall(token[3])) if token[3] else ""
        element = Element(tag, frozenset(names.lower().split()) if names else frozenset())
        open_[-1].inside.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not token[3].endswith("/"):
            open_.append(element)
            tags[tag] += 1
    if at < len(html):
        open_[-1].inside.append(UNFINISHED.split(html[at:], maxsplit=1)[0])
    return root


def _walk(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        yield element
        stack += [x for x in element.inside if isinstance(x, Element)]


def articles(page: Element) -> list[Element]:
    """The outermost article elements in page order; else the outermost main elements; else none."""
    for tag in ("article", "main"):
        found, stack = [], [page]
        while stack:
            element = stack.pop()
            if element.tag == tag and not element.is_extra():
                found.append(element)
            elif not element.is_extra():
                stack += reversed([x for x in element.inside if isinstance(x, Element)])
        if found:
            return found
    return []


def hashes(page: Element) -> dict[int, int]:
    """A hash of each element that holds text, by the element's ``id()``, from its tag and all inside."""
    found: dict[int, int] = {}
    for element in reversed(list(_walk(page))):  # what is inside comes first
        parts = [" ".join(x.split()) if isinstance(x, str) else f"<{found.get(id(x), x.tag)}>" for x in element.inside]
        if any(parts):
            found[id(element)] = xxhash.xxh64_intdigest(f"{element.tag}\x1f" + "\x1f".join(p for p in parts if p)) >> 1
    return found


def _repeatable(page: Element) -> list[Element]:
    """The elements that may be part of a template: all outside the articles, and those in them that are no part of a sentence, list or table."""
    main = articles(page)
    found, stack = [], [(page, False)]
    starts = {id(x) for x in main}
    while stack:
        element, inside = stack.pop()
        inside = inside or id(element) in starts
        if element.tag not in ("html", "body"):
            found.append(element)
        if inside and element.tag in WHOLE:
            continue
        in_text = inside and any(isinstance(x, str) and x.strip() for x in element.inside)
        stack += [(x, inside) for x in element.inside if isinstance(x, Element) and (not in_text or x.tag in BLOCK)]
    return found


def _contents(page: Element) -> dict[int, int]:
    """A sum of hashes of the main text in each element, by the element's ``id()``, and that of the page at -1."""
    main, stack = [], list(articles(page) or [page])
    while stack:
        element = stack.pop()
        if not element.is_extra():
            main.append(element)
            stack += [x for x in element.inside if isinstance(x, Element)]
    found: dict[int, int] = {}
    for element in reversed(main):  # what is inside comes first
        found[id(element)] = sum(xxhash.xxh64_intdigest(" ".join(x.split())) if isinstance(x, str) else found.get(id(x), 0) for x in element.inside if not isinstance(x, str) or x.strip())
    return found | {-1: sum(found.get(id(x), 0) for x in articles(page) or [page])}


def page_hashes(html: str | None) -> dict[int, int]:
    """The hashes of a page's elements, each with a hash of the main text beside it; at -1, a hash of all main text."""
    page = parse(html)
    known, contents = hashes(page), _contents(page)
    beside = {-1: contents[-1]}
    for x in _repeatable(page):
        if id(x) in known:
            h = known[id(x)]
            beside[h] = beside.get(h, contents[-1]) - contents.get(id(x), 0)
    return {h: (rest & (2**64 - 1)) >> 1 for h, rest in beside.items()}


def _text(page: Element, dropped: set[int]) -> str:
    blocks: list[list[str]] = [[]]
    stack: list[Element | str | None] = list(reversed(articles(page) or [page]))
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif id(part) not in dropped and not part.is_extra():
            around = [None] if part.tag in BLOCK else []
            stack += [*around, *reversed(part.inside), *around]
    texts = (" ".join(unescape("".join(block)).split()) for block in blocks)
    return "\n".join(t for t in texts if t)


def main_text(html: str | None, template: frozenset[int] = frozenset(), usual: frozenset[int] = frozenset()) -> str:
    """A page's blocks of main text, one on each line, without elements whose hash is in ``usual`` or ``template``.

    Those in ``template`` alone stay if little else would be left.
    """
    page = parse(html)
    if not template and not usual:
        return _text(page, set())
    known = hashes(page)
    found = [(id(x), known[id(x)]) for x in _repeatable(page) if id(x) in known]
    always = {x for x, h in found if h in usual}
    dropped = always | {x for x, h in found if h in template}
    text = _text(page, dropped)
    if len(dropped) > len(always) and len(text) < LEAST_LEFT * len(more := _text(page, always)):
        return more
    return text


def templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``host``, ``template`` and ``usual``, from ``host`` and ``html``: hashes of the elements that many, and that most, of its different pages share.

    A host has at most ``1 / least_share`` times as many as one page has elements.
    """

    def list_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {(host, h, rest) for host, html in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True) for h, rest in page_hashes(html.as_py()).items()}
            hosts, found, beside = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(found, pa.int64()), pa.array(beside, pa.int64())], names=["host", "hash", "beside"])

    found = pages.select("host", "html").mapInArrow(list_, "host string, hash long, beside long").distinct()
    counts = found.groupBy("host", "hash").agg(F.count("*").alias("n"))
    counts = write_result(pages.sparkSession, counts.where((F.col("n") >= least_pages) | (F.col("hash") == -1)), "page-elements")
    sizes = counts.where("hash = -1").select("host", F.col("n").alias("pages"))
    shared = counts.where("hash <> -1").join(sizes, "host").where(F.col("n") >= least_share * F.col("pages"))
    usual = F.col("n") >= USUAL_SHARE * F.col("pages")
    return shared.groupBy("host").agg(F.collect_list(F.when(~usual, F.col("hash"))).alias("template"), F.collect_list(F.when(usual, F.col("hash"))).alias("usual"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without its html, with the main text in ``text`` and its length in ``n_chars``, which replace any of these names.

    A null or empty page has an empty text.  Pages whose url is null or names no host share one
    template.
    """
    kept = [c for c in pages.columns if c != html_col and c.lower() not in ("text", "n_chars")]
    host_, html_, template, usual = (free_name(pages, c) for c in ("host", "html", "template", "usual"))
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    html = F.col(html_col).cast("string")
    found = write_result(pages.sparkSession, templates(pages.select(host.alias("host"), html.alias("html"))), "page-templates")
    few = (found.agg(F.sum(F.size("template") + F.size("usual"))).first()[0] or 0) <= MOST_SENT
    found = found.select(F.col("host").alias(host_), F.col("template").alias(template), F.col("usual").alias(usual))
    slim = pages.select(*(F.col(f"`{c}`") for c in kept), host.alias(host_), html.alias(html_))
    joined = slim.join(F.broadcast(found) if few else found, host_, "left").select(*(F.col(f"`{c}`") for c in kept), html_, template, usual)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(batch.column(c) for c in (html_, template, usual)), strict=True)
            texts = [main_text(h.as_py(), frozenset(t.as_py() or ()), frozenset(u.as_py() or ())) for h, t, u in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*kept, "text", "n_chars"])

    return joined.mapInArrow(extract, slim.drop(host_, html_).schema.add("text", "string").add("n_chars", "long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, sf_dir, "pages")).select("page_id", "url", "text", "n_chars")
