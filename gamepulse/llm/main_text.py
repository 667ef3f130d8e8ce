"""The main text of web pages by composite text density.

For every element of a page the characters per tag are computed and lowered by the share of links.
The element whose blocks have the largest sum of densities is the core of the article. The least density on the
path from there up to the body is the threshold at which the blocks beside that path belong to the article too.
An ``article`` or ``main`` element around the core bounds the search; inside it only lists of links are left out.

Density cannot tell an advert or a reader's comment from a short paragraph, so boxes named as such are left out
before. A name counts on boxes only, never on paragraphs, headings and the like, and not if nothing else has text.

A page without text, null or empty html gives an empty text. Time grows with a page's length, however deep its
elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.corpus import read

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on inside a line of text; all others part blocks.
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset("head title nav footer aside script style noscript template iframe svg button select textarea object "
                  "dialog menu".split())
#: Elements that can stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta title style script noscript noframes template".split())
ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
#: Elements whose class names and ids can name a box around the article.
NAMED = frozenset("div section ul ol dl table header details figure".split())
#: Last words of such names.
BOXES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related "
                  "share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words that may follow them.
_PARTS = frozenset("area bar block body box buttons container content form inner items label links list main outer panel "
                   "section signup slot text top unit wrap wrapper".split())
_NOT_A_BOX = frozenset("has no with".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WHOLE = frozenset("html body main article".split())


class Element:
    __slots__ = ("tag", "parent", "skip", "begin", "end", "chars", "tags", "link_chars", "link_tags", "density", "total", "article")

    def __init__(self, tag: str, parent: Element | None, skip: bool, begin: int):
        self.tag, self.parent, self.skip, self.begin, self.end = tag, parent, skip, begin, begin
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.article = tag in ("article", "main", "h1")


def _names_a_box(name: str) -> bool:
    """Whether a class name or id speaks of an advert, a menu or the like: ``post-comments``, ``ad-box``, not ``share-price``."""
    words = re.split("[-_]+", name)
    while len(words) > 1 and (words[-1] in _PARTS or words[-1].isdigit()):
        words.pop()
    return words[-1] in BOXES and words[0] not in _NOT_A_BOX


class PageParser(HTMLParser):
    """Collects a page's elements, and its text outside menus, adverts and the like."""

    def __init__(self, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.text: list[str] = []
        self.count = Counter()  # open elements per tag
        self.open = [Element("", None, False, 0)]
        self.elements = [self.open[0]]

    def _beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in _WHOLE:
            return False
        if tag in ASIDE or tag == "header" and not self.count["article"] + self.count["main"]:
            return True
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
                return True
            if name in ("class", "id") and value and self.by_name and tag in NAMED:
                if any(map(_names_a_box, value.lower().split())):
                    return True
        return False

    def _end_head(self) -> None:
        if self.count["head"]:
            self.handle_endtag("head")

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._end_head()
        block = tag not in INLINE
        if block:
            self.text.append(" ")
            if tag != "br" and self.count["p"]:  # a new block ends an open paragraph
                self.handle_endtag("p")
        if tag in VOID:
            self.open[-1].tags += 1
            return
        above = self.open[-1]
        element = Element(tag, above, above.skip or self._beside(tag, attrs), len(self.text))
        self.open.append(element)
        self.count[tag] += 1
        self.elements.append(element)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.text.append(" ")
        if self.count[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._end_head()
        top = self.open[-1]
        if not top.skip:
            self.text.append(data)
            top.chars += len(data.strip())

    def _leave(self) -> str:
        own = self.open.pop()
        self.count[own.tag] -= 1
        own.end = len(self.text)
        if own.tag == "form" and not own.article and not own.skip:
            self.text[own.begin :] = [" "]
            own.skip, own.end = True, own.begin
        if own.skip:
            return own.tag
        if own.tag == "a":
            own.link_chars, own.link_tags = own.chars, own.tags + 1
        above = own.parent
        above.chars += own.chars
        above.tags += own.tags + 1
        above.link_chars += own.link_chars
        above.link_tags += own.link_tags
        above.article |= own.article
        return own.tag

    def finish(self) -> None:
        self.close()
        while self.open:
            if len(self.open) == 1:
                self.open.pop().end = len(self.text)
            else:
                self._leave()


def _density(x: Element, link_share: float) -> float:
    """Characters per tag, lowered by links; ``link_share`` is that of the whole body."""
    if not x.chars:
        return 0.0
    plain = max(x.chars - x.link_chars, 1)
    base = log(x.chars / plain * x.link_chars + link_share * x.chars + e)
    links = x.chars / max(x.link_chars, 1) * max(x.tags, 1) / max(x.link_tags, 1)
    return x.chars / max(x.tags, 1) * max(log(links), 0.0) / log(max(base, 1.0) + e - 1)


def _beside_the_core(path: list[Element], kept: list[Element], in_article: bool) -> Iterator[Element]:
    """The blocks next to the path from the core of the article (its first element) that don't belong to the article."""
    threshold = min(x.density for x in path)
    on_path = set(map(id, path))
    blocks = defaultdict(list)
    for x in kept:
        if id(x.parent) in on_path and x.parent is not path[0] and x.tag not in INLINE:
            blocks[id(x.parent)].append(x)
    for beside in blocks.values():
        follows = False  # whether the next block belongs to the article, and so does a heading before it
        for x in reversed(beside):
            if in_article:
                belongs = 2 * x.link_chars < x.chars or x.link_tags < 3
            else:
                belongs = x.tag in _HEADINGS and follows
            follows = id(x) in on_path or x.density >= threshold or belongs
            if not follows:
                yield x


def _main_text(html: str, by_name: bool) -> str:
    page = PageParser(by_name)
    page.feed(html)
    page.finish()
    kept = [x for x in page.elements if not x.skip]
    body = next((x for x in kept if x.tag == "body"), kept[0])
    for x in kept:
        x.density = _density(x, body.link_chars / max(body.chars, 1))
        if x.parent is not None and x.tag not in INLINE:
            x.parent.total += x.density
    path = [max(kept, key=lambda x: x.total or x.density / 2)]
    while path[-1] is not body and path[-1].parent is not None:
        path.append(path[-1].parent)
    around = [x for x in path if x.tag == "article"] or [x for x in path if x.tag == "main"]
    bound = around[-1] if around else path[-1]
    for x in _beside_the_core(path[: path.index(bound) + 1] if around else path, kept, bool(around)):
        page.text[x.begin : x.end] = [" "] * (x.end - x.begin)
    return " ".join("".join(page.text[bound.begin : bound.end]).split())


def main_text(html: str | None) -> str:
    """The article's text: white space in blocks is one space, and so is the gap between blocks."""
    return _main_text(html or "", by_name=True) or _main_text(html or "", by_name=False)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, url and main ``text`` of every page, which is empty if there is none or the html is null."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({id_col: frame[id_col], url_col: frame[url_col], "text": frame[html_col].map(main_text)})

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in (id_col, url_col))
    return pages.select(id_col, url_col, html_col).mapInPandas(run, schema + ", text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the crawl and its length."""
    return extract(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
