"""Main text of HTML pages by container paths that each host's pages agree on.

First pass: every page's containers are scored by the running text they hold,
and the best one votes for its generalised path of tags and classes.  Spark
counts the votes per host.  Second pass: each page's text is taken from the
containers on its host's winning path, or from its own best container if it has
none there.  Menus, adverts and other furniture are left out in both passes.  A form
is furniture, too, unless it is wrapped around the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import text_slices, text_values
from lakeshore.session import cut_lineage, read_table

#: Winning paths up to this size are sent to every executor; larger tables are joined by a shuffle.
BROADCAST_BYTES = 8 << 20

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
ROLE = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)\b", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
#: Elements whose text is never part of an article.
FURNITURE_TAGS = frozenset("head nav footer aside button select dialog menu object".split())
#: An open element of the second kind ends where the first begins.
IMPLIED_END = {"p": "p", "li": "li", "td": "td", "th": "td", "tr": "tr", "dt": "dd", "dd": "dt", "option": "option", "body": "head"}
CONTAINERS = frozenset("html body main article section div td center blockquote".split())
#: The path of an article or main element.
ARTICLE_PATH = re.compile(r">(?:article|main)(?:\.[^>]*)?$")
#: The path of the page itself.
PAGE_PATH = re.compile(r">(?:html|body)(?:\.[^>]*)?$")
#: First or last part of a class or id that marks furniture.
FURNITURE_NAME = re.compile(
    r"ads?|adverts?|advertisement|adsense|banner|sponsor(?:ed|s)?|promos?|promotion|cookies?|consent|gdpr|notices?|alert|nav|navbar|navigation"
    r"|menu|breadcrumbs?|sidebar|widgets?|footer|comments?|respond|disqus|share|sharing|social|related|recommended|newsletter|subscribe"
    r"|signup|login|popup|modal|overlay|search|pagination|pager|toolbar|copyright|disclaimer"
)
#: Parts of a class or id that say nothing about what an element holds.
PLAIN_NAME = re.compile(
    r"article|post|posts|entry|story|stories|page|site|content|text|body|main|box|block|area|section|wrap|wrapper|container|inner|outer|bar|list"
    r"|items?|links?|buttons?|icons?|forms?|thread|slot|unit|top|bottom|left|right|inline|header|title|reader|user|c|js|[a-z]*\d\w*"
)
PAGE_HEADER_NAME = re.compile(r"header|masthead|topbar")
#: A paragraph has this many characters outside links at least; shorter blocks may be labels or bylines.
PARAGRAPH = 40
#: The containers on the winning path must hold this part of the running text in the page's own best container.
LEAST_ON_PATH = 0.25
#: A form with this much text outside links, or with half of the page's, holds an article.
ARTICLE = 500


@dataclass
class Element:
    tag: str
    path: str
    hidden: bool
    in_article: bool
    form: int = 0


@dataclass
class Block:
    """A paragraph-like run of text with the containers around it, outermost first."""

    text: str
    linked: int
    containers: list[int] = field(default_factory=list)
    #: The number of the form around it; 0 outside forms.
    form: int = 0

    @property
    def running(self) -> int:
        """Characters of running text: linked ones count against it."""
        return max(len(self.text) - 2 * self.linked, 0)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for found in NAMES.finditer(attributes):
        for name in next(filter(None, found.groups()), "").lower().split():
            parts = re.split(r"[-_]+", name)
            if parts[0] in ("has", "with", "no"):
                continue
            if in_article and not all(FURNITURE_NAME.fullmatch(p) or PLAIN_NAME.fullmatch(p) for p in parts):
                continue  # an article may have a section on share prices or related work
            if any(FURNITURE_NAME.fullmatch(p) or (not in_article and PAGE_HEADER_NAME.fullmatch(p)) for p in (parts[0], parts[-1])):
                return True
    return bool(ROLE.search(attributes))


def _label(tag: str, attributes: str) -> str:
    """The tag with its classes; numbers in them stand for any number."""
    found = CLASS.search(attributes)
    names = sorted(set(next(filter(None, found.groups()), "").lower().split())) if found else []
    return ".".join([tag, *(re.sub(r"\d+", "0", n) for n in names)])


def read_blocks(page: str) -> tuple[list[Block], list[str]]:
    """The page's text blocks outside furniture, and the paths of its containers."""
    blocks: list[Block] = []
    paths: list[str] = []
    open_elements = [Element("", "", False, False)]
    open_containers: list[tuple[int, int]] = []  # depth in open_elements, number in paths
    pieces: list[str] = []
    linked = at = links = forms = 0

    def end_block() -> None:
        nonlocal linked
        if pieces and (text := " ".join(html.unescape("".join(pieces)).split())):
            blocks.append(Block(text, linked, [number for _, number in open_containers], open_elements[-1].form))
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal links
        links -= sum(e.tag == "a" for e in open_elements[depth:])
        del open_elements[depth:]
        while open_containers and open_containers[-1][0] >= depth:
            open_containers.pop()

    def take(text: str) -> None:
        nonlocal linked
        if text and not open_elements[-1].hidden:
            pieces.append(text)
            linked += len(text) if links else 0

    for found in MARKUP.finditer(page):
        take(page[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            take(" ")
        if found["end"]:
            depth = next((d for d in range(len(open_elements) - 1, 0, -1) if open_elements[d].tag == tag), 0)
            if depth and not (tag in INLINE and any(e.tag not in INLINE for e in open_elements[depth + 1 :])):
                close(depth)
            continue
        if ended := IMPLIED_END.get(tag):
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].tag in (tag, ended):
                    close(depth)
                    break
                if open_elements[depth].tag in CONTAINERS or open_elements[depth].tag in ("ul", "ol", "table"):
                    break
        if tag in VOID:
            continue
        parent, attributes = open_elements[-1], found["attributes"] or ""
        hidden = parent.hidden or (tag not in INLINE and _is_furniture(tag, attributes, parent.in_article))
        path = f"{parent.path}>{_label(tag, attributes)}" if tag in CONTAINERS else parent.path
        form = parent.form
        if tag == "form" and not form:
            forms += 1
            form = forms
        open_elements.append(Element(tag, path, hidden, parent.in_article or tag in ("article", "main"), form))
        links += tag == "a"
        if tag in CONTAINERS and not hidden:
            open_containers.append((len(open_elements) - 1, len(paths)))
            paths.append(path)
    take(page[at:])
    end_block()
    return without_forms(blocks), paths


def without_forms(blocks: list[Block]) -> list[Block]:
    """Leaves out the blocks of forms that hold no article."""
    held: dict[int, int] = defaultdict(int)
    for block in blocks:
        held[block.form] += block.running
    least = min(ARTICLE, sum(held.values()) / 2)
    return [b for b in blocks if not b.form or held[b.form] >= least]


def whole_article(best: int, blocks: list[Block], paths: list[str]) -> int:
    """The innermost container around ``best`` that holds all paragraphs of the article, and its headline.

    An article or main element bounds the article; without one, the page does.
    Short lines beside the text, such as a headline above its container, belong
    to it as long as no links lie beside them.
    """
    around = next(b.containers[: b.containers.index(best) + 1] for b in blocks if best in b.containers)
    bounds = [i for i, number in enumerate(around) if ARTICLE_PATH.search(paths[number])]
    around = around[bounds[-1] if bounds else 0 :]
    paragraphs = [b.containers for b in blocks if b.running >= PARAGRAPH and around[0] in b.containers]
    found = next((number for number in reversed(around) if all(number in c for c in paragraphs)), best)
    for wider in reversed(around[: around.index(found)]):
        added = [b for b in blocks if wider in b.containers and found not in b.containers]
        if PAGE_PATH.search(paths[wider]) or not all(b.running for b in added):
            break
        found = wider
    return found


def best_container(blocks: list[Block], paths: list[str]) -> tuple[int | None, float]:
    """The container of the article, and its score.

    The search starts from the container with the most running text, where text
    deeper inside counts half per level, and widens to the whole article.
    """
    scores: dict[int, float] = defaultdict(float)
    for block in blocks:
        weight = block.running
        for number in reversed(block.containers):
            scores[number] += weight * (2.0 if ARTICLE_PATH.search(paths[number]) else 1.0)
            weight *= 0.5
    best = max(scores, key=lambda number: (scores[number], -number), default=None)
    return (None, 0.0) if best is None else (whole_article(best, blocks, paths), scores[best])


def main_text(page: str, winning_path: str | None) -> str:
    """Blocks inside the containers on the winning path.

    Where these hold little of the page's text, its article lies elsewhere, and
    the page's own best container is taken.
    """
    blocks, paths = read_blocks(page)
    inside = lambda chosen: [b for b in blocks if chosen.intersection(b.containers)]
    running = lambda found: sum(b.running for b in found)
    on_path = inside({number for number, path in enumerate(paths) if path == winning_path})
    best, _ = best_container(blocks, paths)
    own = blocks if best is None else inside({best})
    return "\n".join(b.text for b in (on_path if on_path and running(on_path) >= LEAST_ON_PATH * running(own) else own))


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        hosts, voted, scores = [], [], []
        for host, page in zip(batch.column("host").to_pylist(), text_values(batch, "html")):
            blocks, paths = read_blocks(page)
            best, score = best_container(blocks, paths)
            if best is not None:
                hosts.append(host)
                voted.append(paths[best])
                scores.append(score)
        yield pa.RecordBatch.from_pydict({"host": hosts, "path": voted, "score": scores}, schema=pa.schema([("host", pa.string()), ("path", pa.string()), ("score", pa.float64())]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = [main_text(page, path) for page, path in zip(text_values(batch, "html"), batch.column("path").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def winning_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: per host the container path with the most votes; among equals the higher score, then the first by name."""
    votes = pages.mapInArrow(_vote, "host string, path string, score double")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score"))
    ahead = F.struct(-F.col("votes"), -F.col("score"), "path")
    return counted.groupBy("host").agg(F.min_by("path", ahead).alias("path"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page.

    A null or empty page has an empty text; a page with a null URL belongs to the
    host without a name.  Repeated rows are extracted each; other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    winners = cut_lineage(winning_paths(pages))
    size = winners.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 32)).first()[0] or 0
    placed = pages.join(F.broadcast(winners) if size <= BROADCAST_BYTES else winners, "host", "left")
    kind = pages.select("page_id", "url", F.lit("").alias("text")).schema
    return placed.select("page_id", "url", "html", "path").mapInArrow(_extract, kind)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
