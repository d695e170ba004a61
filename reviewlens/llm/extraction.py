"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks. Each block is described by its
number of words, its share of linked words, the same for its two neighbours,
and whether page landmarks put it inside or outside the article. A decision
tree trained on a small labelled table tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import ship_package

#: Elements whose text is never shown as part of the page's text.
SILENT = {"script", "style", "noscript", "template", "title", "select", "button", "textarea", "svg", "iframe", "object",
          "annotation", "annotation-xml", "canvas", "audio", "video"}
#: Silent elements that pages leave unclosed; the next paragraph, or the end of what holds them, ends them too.
SOFTLY_SILENT = {"select", "button", "object", "canvas", "audio", "video"}
#: Elements that run on within a line; every other one starts and ends a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr",
          "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup",
          "mtext", "munder", "munderover", "semantics"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Paragraph-like elements, which pages often leave unclosed; they hold no landmark open.
LOOSE = {"p", "li", "dt", "dd", "td", "th", "tr", "option", "h1", "h2", "h3", "h4", "h5", "h6"}
SURROUNDING = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Parts of class, id and role names that mark what surrounds an article.
SURROUNDING_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "sponsor", "promo", "banner", "cookie", "cookies",
    "consent", "gdpr", "notice", "alert", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
    "footer", "masthead", "comment", "comments", "disqus", "replies", "share", "sharing", "social", "related",
    "recommended", "newsletter", "subscribe", "signup", "login", "popup", "modal", "overlay", "widget", "pagination"}

#: Those of them that stay what they are within an article, and on an article element. An article's own
#: sections may well be called login or social-history.
FOREIGN_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "sponsor", "comment", "comments", "disqus", "replies",
                 "share", "sharing", "related", "recommended", "newsletter", "subscribe", "signup"}

#: Whole class, id and role names that mark an article; main-menu and the like are no articles.
ARTICLE_NAMES = {"main", "main-content", "main_content"}

FEATURES = ("article", "surrounding", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Made-up pages that train the tree. Blocks that begin with + are main text, those with - are not.
LABELLED_PAGES = (
    "<header>-Daily Post</header><nav><a>-Home</a><li><a>-World</a><li><a>-Sport</a></nav><article><h1>+Bridge opens</h1>"
    "<p>+The new bridge over the river opened on Monday after three years of work.</p><p>+It rained.</p></article>"
    "<div class=ad>-Buy two and get the third free this week only in all our shops</div><footer>-All rights reserved</footer>",
    "<ul><li><a>-Start</a></li><li><a>-About us</a></li></ul><h1>+How to bake bread</h1><p>+Mix flour, water, salt and yeast in "
    "a large bowl and let the dough rest for an hour.</p><p>+Bake it for forty minutes and leave it to cool on a rack before "
    "you cut it.</p><ul><li><a>-Cakes</a></li><li><a>-Pies and tarts</a></li></ul><div>-Legal</div><div><a>-Contact</a></div>",
    "<div class=cookie-notice>-We use cookies to make this page work and to measure how often it is read</div><main><p>+Yes.</p>"
    "<p>+The council has <a>voted</a> for the plan, and building will begin in the spring of next year.</p>"
    "<aside>-Read also what the mayor had to say about it in our long talk last week</aside><p>+Done.</p></main>"
    "<div class=comments>-I do not agree with this at all and would like to see the figures first</div>",
    "<div>-Welcome to our page, please take a seat</div><article><p>+One.</p><p><a>+The full report</a></p><p>+It has nine parts "
    "and took two years to write, as its authors say.</p><form>-Your name and address please</form></article>"
    "<div>-Our offices are open from nine to five on all days of the week except on Sunday</div>",
    "<nav><a>-News</a></nav><aside>-The weather stays dry and warm until the end of the week in most of the country</aside><article>"
    "<h1>+A long road</h1><p>+She left the village on foot with nothing but a coat and a loaf of bread for the way.</p></article>"
    "<footer>-Printed and published by the harbour press, which is not liable for what its readers write</footer>",
    "<div class=sidebar>-The ten most read stories of the month, chosen by our readers and by nobody else</div><p>+The old mill by "
    "the lake burned down last night, and nobody knows yet how the fire began.</p><footer>-This page is kept by volunteers who "
    "are glad of every letter that they get</footer>",
    "<header>-The only paper in town that comes out twice a day, in the morning and at night</header><article><p>+Snow.</p><p>+It "
    "fell all night and covered the fields, the roads and the roofs of the town.</p><p>+No.</p></article><div>-Readers of this "
    "page have also bought boots, gloves and a sledge for their children</div><div>-Call us now</div>",
    "<div>-You have read all of your free stories for this month and can buy more of them here</div><article><h1>+Tides</h1><ul>"
    "<li><a>+High water</a></li><li><a>+Low water</a></li></ul><p>+Both come twice a day.</p></article><footer>-Imprint</footer>",
    "<div><a>-Log in</a></div><div><a>-Help</a></div><p>+Owls hunt at night and sleep through most of the day in a hollow tree.</p>"
    "<p>+They hear far better than they see, and find mice under snow by ear alone.</p><div><a>-More birds</a></div><div>-Top</div>",
    "<h1>+Plums</h1><p>+This year the trees along the road to the mill carry more fruit than anyone can remember.</p><p>+Help "
    "yourself.</p><p>+The owners moved away ten years ago and left the keys and the garden to the whole street.</p><p>+Bring a bag.</p>",
    "<div>+The choir sings on Friday at eight in the old town hall, and whoever wants to join them is welcome to stay for tea and cake "
    "and a short talk about the songs.</div>",
    "<p>+Foxes have moved into the park behind the station and are seen there nearly every evening.</p>",
    "<div><a>-Start</a></div><h2>+A new roof</h2><p>+The school gets a new roof this summer, six years after the storm that tore off "
    "the old one.</p><p>+At last.</p><p>+Lessons will be held in the gym until the work is done and the rooms are dry.</p><p>+Good luck."
    "</p><div><a>-Contact</a></div>",
    "<div><a>-Home</a> <a>-Shop</a></div><div>+The lighthouse keeper climbs the two hundred steps every night, lights the lamp and writes "
    "down the weather in a thick green book.</div><div><a>-Imprint</a></div>",
)


@dataclass(frozen=True)
class Block:
    text: str
    words: int
    links: float
    article: int
    surrounding: int


class BlockParser(HTMLParser):
    """Collects the text blocks of a page in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[list] = []
        self.open: list[tuple[str, bool, int, int]] = []  # element, surrounding, numbers of an article and of a surrounding name
        self.opened = 0
        self.articles: dict[int, tuple[int, ...]] = {}  # the surrounding names around each article
        self.silent = self.in_link = self.has_article = False
        self.depth = 0  # the number of open elements when the silence began
        self.parts: list[str] = []
        self.words = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append([text, self.linked / max(1, self.words), any(s for _, s, _, _ in self.open),
                               tuple(a for _, _, a, _ in self.open if a), self.names_around()])
        self.parts, self.words, self.linked = [], 0, 0

    def names_around(self) -> tuple[int, ...]:
        return tuple(n for _, _, _, n in self.open if n)

    def layout_names(self) -> set[int]:
        """Surrounding names, such as has-sidebar, of elements that hold the main article, or most words if the page marks none.

        The main article is the one inside the fewest surrounding names, of several the longest.
        """
        words: Counter[int] = Counter()
        for text, _, _, articles, names in self.found:
            for number in (0, *articles, *names):
                words[number] += len(text.split())
        held = [a for a in self.articles if words[a]]
        if held:
            return set(self.articles[min(held, key=lambda a: (len(self.articles[a]), -words[a]))])
        return {n for n, count in words.items() if 2 * count > words[0]}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent in SOFTLY_SILENT and (tag in LOOSE and tag != "option" or tag in ("article", "section")):
            self.silent = False
        if tag in SILENT:
            if not self.silent:
                self.silent, self.depth = tag, len(self.open)
            return
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID or tag in LOOSE:
            return
        names = {name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()}
        parts = {part for name in names for part in re.split("[_-]+", name)}
        within = any(a for _, _, a, _ in self.open)
        article = (tag in ("article", "main") and not parts & FOREIGN_NAMES) or bool(names & ARTICLE_NAMES) and tag != "body"
        surrounding = tag in SURROUNDING or tag == "header" and not within
        telling = FOREIGN_NAMES if within and tag == "section" else SURROUNDING_NAMES
        named = not article and tag not in ("html", "body") and bool(parts & telling)
        self.has_article |= article
        self.opened += 1
        if article:
            self.articles[self.opened] = self.names_around()
        self.open.append((tag, surrounding, self.opened * article, self.opened * named))

    def handle_endtag(self, tag: str) -> None:
        if tag == self.silent:
            self.silent = False
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE and tag not in SILENT:
            self.end_block()
            if self.silent in SOFTLY_SILENT and tag in LOOSE:
                self.silent = False
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    if self.silent in SOFTLY_SILENT and k < self.depth:
                        self.silent = False
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            n = len(data.split())
            self.words += n
            self.linked += n * self.in_link


#: A tag that the end of the page cut off.
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


def text_blocks(html: str | None) -> list[Block]:
    """The blocks of a page. ``article`` is 1 inside the page's article, -1 outside it, 0 if the page marks none."""
    parser = BlockParser()
    parser.feed(CUT_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    layout = parser.layout_names()
    return [Block(text, len(text.split()), round(links, 3), (1 if articles else -1) if parser.has_article else 0,
                  int(around or not layout.issuperset(names)))
            for text, links, around, articles, names in parser.found]


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """``FEATURES`` of every block; beyond the first and the last there are no words."""
    sizes = [(0, 0.0), *((b.words, b.links) for b in blocks), (0, 0.0)]
    return [(b.article, b.surrounding, *sizes[k + 1], *sizes[k], *sizes[k + 2]) for k, b in enumerate(blocks)]


def labelled_blocks(pages: tuple[str, ...] = LABELLED_PAGES) -> list[tuple[tuple[float, ...], bool]]:
    """The training table: features of each block of the labelled pages, and whether it is main text."""
    return [(x, b.text.startswith("+")) for blocks in map(text_blocks, pages)
            for b, x in zip(blocks, block_features(blocks), strict=True)]


@dataclass(frozen=True)
class Split:
    """An inner node: rows with ``feature`` up to ``cut`` go left. Leaves are booleans."""

    feature: int
    cut: float
    left: Split | bool
    right: Split | bool

    def decide(self, x: tuple[float, ...]) -> bool:
        node: Split | bool = self
        while isinstance(node, Split):
            node = node.left if x[node.feature] <= node.cut else node.right
        return node


def impurity(rows: list[tuple[tuple[float, ...], bool]]) -> float:
    """Gini impurity times the number of rows."""
    yes = Counter(y for _, y in rows)[True]
    return 2 * yes * (len(rows) - yes) / len(rows) if rows else 0.0


def train_tree(rows: list[tuple[tuple[float, ...], bool]], depth: int = 6) -> Split | bool:
    """A decision tree by Gini impurity; of equal splits the one on the earlier feature wins."""
    majority = 2 * sum(y for _, y in rows) >= len(rows)
    best, least = None, impurity(rows) - 1e-9
    for f in range(len(FEATURES)) if depth and least > 0 else ():
        values = sorted({x[f] for x, _ in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            parts = [r for r in rows if r[0][f] <= cut], [r for r in rows if r[0][f] > cut]
            if (total := sum(map(impurity, parts))) < least - 1e-9:
                best, least = (f, cut, parts), total
    if best is None:
        return majority
    return Split(best[0], best[1], train_tree(best[2][0], depth - 1), train_tree(best[2][1], depth - 1))


def main_text(html: str | None, tree: Split) -> str:
    blocks = text_blocks(html)
    return "\n\n".join(b.text for b, x in zip(blocks, block_features(blocks), strict=True) if tree.decide(x))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with its html replaced by ``text``, the main text of each page.

    Blocks follow page order with an empty line between them. White space
    inside a block becomes one space and character references are decoded.
    NULL, empty and text-free pages have an empty text.
    """
    ship_package(pages.sparkSession)
    tree = train_tree(labelled_blocks())

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: main_text(page, tree)).astype(object)

    return pages.withColumn("text", texts(F.coalesce(F.col(html), F.lit("")))).select(*(c for c in pages.columns if c not in (html, "text")), "text")
