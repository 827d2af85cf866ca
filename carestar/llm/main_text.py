"""The main text of web pages, by scoring the tree of elements.

Each paragraph passes points for its length and its commas to the elements
around it, fewer the further out they are.  Points count less the more of an
element's text lies in links.  Points choose the article; what it holds is then
kept however short it is, without menus, adverts, forms and the like.
A class such as "has-sidebar" may also stand on the element around the whole
article, so what a class marks is only left out once the page's text is known.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"<]*"|'[^'<]*')*+|[^>]*)>""", re.S)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that are never part of the main text.
ASIDE = frozenset("script style textarea title noscript template iframe xmp head nav footer aside form "
                  "button select option svg canvas audio video object dialog menu".split())
#: Elements that run inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var br wbr img".split())
#: An element that ends when one of the others begins beside it.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Words in a class, id or role that mark what surrounds an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices pagination pager popup promo promoted related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Those of them that also name subjects ("share-price"), so every other word beside
#: them must name a part of a page ("share-buttons").
AMBIGUOUS = frozenset("banner consent menu notice notices related search share social sponsor subscription".split())
PAGE_PARTS = frozenset(
    "area articles bar block body bottom box button buttons container content footer form group header icon icons inner "
    "item items left link links list main media outer page posts right section site slot stories text top wrapper".split())
MAIN = frozenset({"article", "main"})
#: Elements whose text belongs to the story beside it even if it is short and no sentence.
STORY_PARTS = frozenset("ul ol dl figure figcaption blockquote pre table".split())
#: Elements that hold one paragraph, so their points go to the element around them.
PARAGRAPHS = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 pre blockquote figcaption".split())


HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 header hgroup".split())
#: Points of a block that is a paragraph and not a date, a name or a link to skip the menu.
PARAGRAPH_POINTS = 2
#: Beside the best element, a paragraph of so many characters counts by itself
#: if a smaller share than this of it is links; a shorter one needs to be a sentence without links.
LONG_PARAGRAPH, MOST_LINKS = 80, 0.25


class Element:
    """aside: never main text; around: the nearest element, itself included,
    whose class, id or role marks surroundings."""
    __slots__ = ("name", "parent", "aside", "around", "points", "size", "linked", "first")

    def __init__(self, name: str, parent: Element | None, aside: bool, first: int, marked: bool = False) -> None:
        self.name, self.parent, self.aside, self.first = name, parent, aside, first
        self.around: Element | None = self if marked else parent and parent.around
        self.points, self.size, self.linked = 0.0, 0, 0


class Block(NamedTuple):
    holder: Element
    text: str
    linked: int
    points: float


def _is_aside(name: str, parent: Element) -> bool:
    if name == "header":
        while parent is not None and parent.name not in MAIN:
            parent = parent.parent
        return parent is None
    return name in ASIDE


def _is_marked(name: str, attributes: str) -> bool:
    if name in ("html", "body", *MAIN) or "=" not in attributes:
        return False
    for label in " ".join("".join(x) for x in LABELS.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", label))
        if words & (AROUND - AMBIGUOUS) or (words & AMBIGUOUS and words <= AMBIGUOUS | PAGE_PARTS):
            return True
    return False


def _marked(element: Element | None) -> Iterator[Element]:
    """The marked elements around this one, itself included, from the inside out."""
    at = element and element.around
    while at is not None:
        yield at
        at = at.parent and at.parent.around


def _without_surroundings(blocks: list[Block], leads: list[Element]) -> list[Block]:
    """The blocks outside of marked elements.

    A marked element counts as a part of the article when it holds most of the
    page's points and either one of ``leads`` (where the article begins) or
    every real paragraph that isn't in other surroundings.
    """
    inside: dict[Element, float] = {}
    for block in blocks:
        for x in _marked(block.holder):
            inside[x] = inside.get(x, 0.0) + block.points
    half, article = sum(block.points for block in blocks) / 2, set()
    leading = {x for lead in leads for x in _marked(lead)}
    for x in sorted((x for x in inside if inside[x] > half), key=lambda x: sum(1 for _ in _marked(x))):
        if x in leading or not any(block.points >= PARAGRAPH_POINTS and article.issuperset(_marked(block.holder))
                                   for block in blocks):
            article.add(x)
    return [block for block in blocks if article.issuperset(_marked(block.holder))]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one to a line.

    White space inside a block becomes one space.  A page without markup is
    one block; a missing or empty page gives an empty text.
    """
    root = here = Element("", None, False, 0)
    blocks: list[Block] = []
    leads: dict[str, Element] = {}
    parts: list[str] = []
    in_link = linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text and not here.aside:
            holder = here
            while holder.name in INLINE:
                holder = holder.parent
            blocks.append(Block(holder, text, min(linked, len(text)), 1 + text.count(",") + min(len(text) / 100, 3)))
        parts.clear()
        linked = 0

    def leave(element: Element) -> Element:
        nonlocal in_link
        in_link -= element.name == "a"
        return element.parent

    html, position = html or "", 0
    while position < len(html):
        token = TOKEN.search(html, position)
        text = html[position:token.start() if token else len(html)]
        if not here.aside and text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if not token:
            break
        position = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close_block()
        elif name == "br":
            parts.append(" ")
        if token["end"]:
            at = here
            while at is not None and at.name != name:
                at = at.parent
            if at is not None and (name not in INLINE or _same_line(here, at)):
                while here is not at:
                    here = leave(here)
                here = leave(here)
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            while here.name in INLINE or (here.name in ENDED_BY and (
                    ENDED_BY[here.name] is None or name in ENDED_BY[here.name])):
                here = leave(here)
        aside = here.aside or _is_aside(name, here)
        here = Element(name, here, aside, len(blocks), not aside and _is_marked(name, token["attributes"]))
        if not aside and (name in MAIN or name == "h1"):
            leads.setdefault("h1" if name == "h1" else "article", here)
        in_link += name == "a"
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b", re.I).search(html, position)
            position = end.start() if end else len(html)
    close_block()
    return "\n".join(_best(root, _without_surroundings(blocks, list(leads.values()))))


def _same_line(inner: Element, outer: Element) -> bool:
    """Whether only inline elements lie between the two."""
    while inner is not outer:
        if inner.name not in INLINE:
            return False
        inner = inner.parent
    return True


def _add_points(blocks: list[Block]) -> None:
    for holder, text, linked, points in blocks:
        at = holder
        if holder.name in PARAGRAPHS:
            holder.size += len(text)
            holder.linked += linked
            at = holder.parent
        while at is not None:
            at.size += len(text)
            at.linked += linked
            at.points += points
            points *= 0.6
            at = at.parent


def _in_article(x: Element) -> bool:
    """Whether a part of an article element is text and not a list of links."""
    if x.name in ("figure", "figcaption"):
        return True
    return x.linked < (x.size if x.name in PARAGRAPHS else MOST_LINKS * x.size)


def _beside_story(x: Element, last: str) -> bool:
    """Whether an element beside the story belongs to it, where no article element
    says so; ``last`` is the element's last block."""
    if x.size >= LONG_PARAGRAPH or x.name in STORY_PARTS:
        return x.linked < MOST_LINKS * x.size
    return not x.linked and last.endswith((".", "!", "?", "…", "。"))


def _best(root: Element, blocks: list[Block]) -> list[str]:
    if not blocks:
        return []
    _add_points(blocks)
    known: dict[int, Element] = {}
    children: dict[int, list[Element]] = {}
    for block in blocks:
        holder = block.holder
        while holder is not None and id(holder) not in known:
            known[id(holder)] = holder
            children.setdefault(id(holder.parent), []).append(holder)
            holder = holder.parent
    last: dict[int, str] = {}
    for block in reversed(blocks):
        holder = block.holder
        while holder is not None and id(holder) not in last:
            last[id(holder)] = block.text
            holder = holder.parent

    def score(x: Element) -> float:
        return x.points * (1 - x.linked / max(x.size, 1)) * (1.5 if x.name in MAIN else 1)

    best = max((x for x in known.values() if x.name not in PARAGRAPHS),
               key=lambda x: (score(x), -x.first), default=root)
    least = max(10.0, 0.2 * score(best))
    kept = {id(best)}

    def keep_siblings(of: Element, belongs: Callable[[Element], bool]) -> None:
        """Siblings that belong to the text, and headings of something kept."""
        follows = False
        for x in sorted(children[id(of.parent)], key=lambda x: x.first, reverse=True):
            if x is of:
                follows = True
                continue
            good = follows and x.linked < MOST_LINKS * x.size if x.name in HEADINGS else belongs(x)
            follows = good or (follows and x.first < of.first)
            if good:
                kept.add(id(x))

    article = best
    while article is not None and article.name not in MAIN:
        article = article.parent
    if article is None:
        while best.parent is not None and best.parent.size == best.size:
            best = best.parent  # the same text, but its siblings may hold the headline
    while article is not None and best is not article:
        keep_siblings(best, _in_article)
        best = best.parent
    if best.parent is not None:
        keep_siblings(best, lambda x: (
            _beside_story(x, last.get(id(x), "")) if x.name in PARAGRAPHS or (article is None and x.name not in MAIN)
            else score(x) >= least))
    out = []
    for block in blocks:
        holder = block.holder
        while holder is not None and id(holder) not in kept:
            holder = holder.parent
        if holder is not None:
            out.append(block.text)
    return out


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()), pa.array(texts, pa.string()),
             pa.array([len(x) for x in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (its code points).

    Pages without html have an empty text; nulls in the other columns stay.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
