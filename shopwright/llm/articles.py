"""The main text of web pages: the article without what surrounds it.

Each page becomes a tree of its block elements. Every block of text passes points for
its length and commas to the elements around it, fewer the further they are and fewer
if much of the text is links. The element with the most points holds the article;
siblings that hold a part of it stay too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: The start of a tag, a comment or another declaration; the attributes up to the tag's end; one attribute.
MARKUP = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*+)|!--|[!?/])")
ATTRIBUTES = re.compile(r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?+""")
#: Elements whose content has no tags.
RAW = set("script style title textarea noscript iframe noembed noframes xmp".split())
#: Elements whose content is no text of the page.
SILENT = set("head title script style noscript template svg math iframe object audio video canvas map select option datalist button textarea".split())
#: Elements that surround an article, by the standard's own meaning.
AROUND = set("nav footer aside form dialog menu".split())
#: Elements without content and end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup"
             " time tt u var".split())
#: Open elements that the start of an item ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
            "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "tbody"}}
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in the class or id of elements that surround an article.
LABELS = set(
    "ad ads adsense advert adverts advertisement advertising adbox sponsor sponsored sponsors promo promotion banner"
    " cookie cookies consent gdpr notice notices notification alert popup modal overlay"
    " sidebar rail widget widgets related recommended recommendations teaser newsletter subscribe subscription signup login"
    " comment comments commentlist disqus replies respond discussion"
    " share sharing social menu nav navbar navigation breadcrumb breadcrumbs pagination pager"
    " footer masthead topbar toolbar copyright hidden".split())
#: Names such as has-sidebar describe the rest of the page, not the element.
ABOUT_OTHERS = ("has", "no", "with", "without", "is")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HEADINGS = {"h1", "h2"}
#: A sibling of the best element stays from this share of its points on.
SIBLING_SHARE = 0.2
#: From this share of linked text on, a list of three links or more is a menu.
MENU_SHARE = 0.8


def surrounds(tag: str, source: str) -> bool:
    """Whether an element's name or attributes say that it is not part of an article."""
    if tag in SILENT or tag in AROUND:
        return True
    if tag in ("html", "body", "main") or not source:
        return False
    attributes = {name.lower(): unescape(one or other or bare) for name, one, other, bare in ATTRIBUTE.findall(source)}
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    if attributes.get("role", "").lower() in ROLES:
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        if parts and parts[0] not in ABOUT_OTHERS and not LABELS.isdisjoint(parts):
            return True
    return False


class Page:
    """The block elements of a page and its blocks of text, in page order.

    Element 0 is the page itself. Missing and misplaced end tags are borne as browsers do,
    and what follows a tag or comment that never ends is part of it.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.dropped = [""], [-1], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, linked characters
        self.links = [0]
        self.open, self.count = [0], Counter()
        self.pieces: list[str] = []
        self.linked, self.link_depth = 0, 0
        self.read(html)
        self.end_block()

    def read(self, html: str) -> None:
        at = 0
        while found := MARKUP.search(html, at):
            self.text(html[at : found.start()])
            ending, tag = found.groups()
            if not tag:
                close = "-->" if found[0] == "<!--" else ">"
                at = html.find(close, found.start() + 2)
                if at < 0:
                    return
                at += len(close)
                continue
            tag, attributes = tag.lower(), ATTRIBUTES.match(html, found.end())
            at = attributes.end() + 1
            if at > len(html):
                return
            if ending:
                self.end(tag)
                continue
            self.start(tag, attributes[0])
            if tag in RAW:
                stop = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(html, at)
                if not stop:
                    return
                at = stop.start()
        self.text(html[at:])

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text and not self.dropped[self.open[-1]]:
                self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
            self.pieces, self.linked = [], 0

    def pop(self) -> str:
        tag = self.tags[self.open[-1]]
        if tag not in INLINE:
            self.end_block()
        elif self.pieces:
            self.pieces.append("")
        self.open.pop()
        self.count[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            self.pieces.append(" " if tag == "br" else "")
            return
        if tag == "a":
            self.link_depth = len(self.open)
            self.links[self.open[-1]] += 1
        away = surrounds(tag, attributes)
        if tag in INLINE:
            if not away and not self.count[tag]:
                return
        else:
            if self.count["p"]:
                while self.pop() != "p":
                    pass
            while self.tags[self.open[-1]] in ENDED_BY.get(tag, ()):
                self.pop()
            if tag not in ("td", "th"):
                self.end_block()
        if tag == "header" and not (self.count["article"] or self.count["main"]):
            away = True
        parent = self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(away or self.dropped[parent])
        self.links.append(0)
        self.open.append(len(self.tags) - 1)
        self.count[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if self.count[tag]:
            while self.pop() != tag:
                pass

    def text(self, source: str) -> None:
        if source and not self.dropped[self.open[-1]]:
            text = unescape(source) if "&" in source else source
            self.pieces.append(text)
            if self.link_depth:
                self.linked += len(text.strip())


def main_text(html: str | None) -> str:
    """The blocks of a page's article, one to a line; empty if the page has no text outside its surroundings."""
    page = Page(html or "")
    n = len(page.tags)
    points, size, linked, links = [0.0] * n, [0] * n, [0] * n, page.links
    for element, text, in_links in page.blocks:
        size[element] += len(text)
        linked[element] += in_links
        worth = (len(text) / 100 + text.count(",")) * (1 - in_links / len(text))
        for distance in range(1, 6):  # beyond, little would be left to pass
            points[element] += worth / distance
            element = page.parents[element]
            if element < 0:
                break
    for element in range(n - 1, 0, -1):
        parent = page.parents[element]
        size[parent] += size[element]
        linked[parent] += linked[element]
        links[parent] += links[element]
    menu = [False] * n
    for element in range(1, n):
        lists = page.tags[element] not in ("html", "body", "main", "article")
        menu[element] = menu[page.parents[element]] or (lists and links[element] > 2 and linked[element] > MENU_SHARE * size[element])
    texts = [block for block in page.blocks if not menu[block[0]]]
    if not texts:
        return ""
    worth = [points[k] * (1 - linked[k] / size[k]) if size[k] else 0.0 for k in range(n)]
    candidates = {parent for element, *_ in texts for parent in (element, max(page.parents[element], 0))}
    best = max(candidates | {page.parents[k] for k in candidates if k}, key=lambda k: (worth[k], -k))
    # a paragraph is no container, and an article element holds all of its article
    if page.tags[best] in {"p", "li", "pre", "blockquote", *ENDED_BY, *HEADINGS}:
        best = max(page.parents[best], 0)
    around = best
    while around > 0 and page.tags[around] != "article":
        around = page.parents[around]
    best = around if around > 0 else best
    kept = [False] * n
    for element in range(n):
        parent = page.parents[element]
        beside = best > 0 and element > 0 and parent == page.parents[best] and (
            worth[element] >= SIBLING_SHARE * worth[best] or page.tags[element] in HEADINGS or (page.tags[element] == "p" and size[element] > 0))
        kept[element] = element == best or beside or (element > 0 and kept[parent])
    return "\n".join(text for element, text, _ in texts if kept[element])


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per page: its id, the columns `keep`, and `text`.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds. A null or empty page, and one that is all menus,
    forms and scripts, has an empty text. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [main_text(html.as_py()) for html in part.column(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names)

    names = [f"c{k}" for k in range(len(keep) + 1)] + ["text"]
    columns = [pages[name].alias(alias) for name, alias in zip((id_column, *keep), names, strict=False)]
    kinds = ", ".join(f"{alias} {pages.schema[name].dataType.simpleString()}" for name, alias in zip((id_column, *keep), names, strict=False))
    out = pages.select(*columns, pages[html_column].alias("html")).mapInArrow(run, f"{kinds}, text string")
    return out.toDF(id_column, *keep, "text")
