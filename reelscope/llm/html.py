"""Main text of web pages by tag-path ratios.

Text nodes are grouped by their path of structural tags from the root. Articles
repeat a few paths with much text and punctuation, navigation repeats others
with little; length per node and punctuation per node are fused into one ratio
per path, smoothed along the page, and thresholded. All blocks on the chosen
paths are kept. So are all others, short ones too, in the smallest element that
holds every path chosen for its own text, or in the <article> or <main> around it.

Elements named like menus, adverts or comments are left out, unless they hold an
article or most of the text on the chosen paths: themes name wrappers like that too.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>", re.S
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")

#: Elements whose content is not markup; only their own end tag closes them.
_RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
#: Elements without content.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run inside a line of text and neither start a block nor count in a path.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: A new element of this kind ends an open one of these kinds.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements that hold a part of an article, never all of it.
_TEXT_ONLY = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "dd"}
#: Elements that never hold an article's text.
_ASIDE = {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", "noscript", "template", "svg", "canvas", "object", "audio", "video", *_RAW}
#: Words in a class, id or role that speak against an article.
_ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    aside: bool
    path: str
    named_aside: bool = False
    holds_article: bool = False


@dataclass
class _Block:
    element: _Element
    #: Texts with the element inside the line that is named aside, if any.
    parts: list[tuple[str, _Element | None]] = field(default_factory=list)
    text: str = ""

    def join(self) -> None:
        self.text = " ".join("".join(text for text, _ in self.parts).split())


def _is_aside(tag: str, parent: _Element) -> bool:
    if tag in _ASIDE:
        return True
    if tag == "header":  # a page's header, but not an article's own
        while parent.parent is not None:
            if parent.tag in ("article", "main"):
                return False
            parent = parent.parent
        return True
    return False


def _is_named_aside(attributes: str) -> bool:
    names = (next(filter(None, m.groups()[1:]), "") for m in _ATTRIBUTE.finditer(attributes))
    return any(part.lower() in _ASIDE_NAMES for name in names for part in _NAME_PART.findall(name))


def _blocks(page: str) -> list[_Block]:
    """Blocks of text in page order, without those in elements that never hold an article's text."""
    root = _Element("", None, False, "")
    element, at, blocks = root, 0, [_Block(root)]
    inline_aside: list[str] = []
    inline: _Element | None = None

    def text(end: int) -> None:
        if end > at and not element.aside:
            blocks[-1].parts.append((unescape(page[at:end]), inline if inline_aside else None))

    while match := _MARKUP.search(page, at):
        text(match.start())
        at = match.end()
        close, tag, attributes = (match[1], match[2], match[3]) if match[2] else (match[4], match[5], match[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in _RAW and not close:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag in _INLINE:
            if tag == "br":
                blocks[-1].parts.append((" ", None))
            elif close and inline_aside and inline_aside[-1] == tag:
                inline_aside.pop()
            elif not close and tag not in _VOID and (inline_aside and tag == inline_aside[-1] or _is_named_aside(attributes)):
                if not inline_aside:
                    inline = _Element(tag, element, False, element.path, named_aside=True)
                inline_aside.append(tag)
            continue
        inline_aside.clear()
        if close:
            open_ = element
            while open_.parent is not None and open_.tag != tag:
                open_ = open_.parent
            if open_.parent is not None:
                element = open_.parent
        elif tag not in _VOID:
            ends = _CLOSES.get(tag, {"p"})
            while element.tag in ends:
                element = element.parent
            element = _Element(tag, element, element.aside or _is_aside(tag, element), f"{element.path}/{tag}")
            named = _is_named_aside(attributes)
            if tag == "main" or tag == "article" and not named:  # comments and teasers can be articles of their own
                for outer in _upwards(element):
                    outer.holds_article = True
            # Some frameworks wrap the whole page in a form, so a form is judged by what it holds, like a name.
            element.named_aside = tag == "form" or named and tag not in ("html", "body", "main", "article")
        blocks.append(_Block(element))
    text(len(page))
    for block in blocks:
        block.join()
    return [b for b in blocks if b.text]


def _without_named_asides(blocks: list[_Block]) -> list[_Block]:
    """Leave out what is named aside and holds no article.

    Inside an article, and on pages without one, that must not be most of the text on the chosen paths.
    """
    if not any(e.named_aside for b in blocks for e in (*_upwards(b.element), *(i for _, i in b.parts if i))):
        return blocks
    chosen, held = _main_paths(blocks)
    total = max(held.values())
    for block in blocks:
        if block.element.path in chosen:
            for text, inline in block.parts:
                if inline:
                    held[inline] += len(text)

    def is_beside_article(element: _Element) -> bool:
        *inner, page = _upwards(element)
        return page.holds_article and not any(e.tag in ("article", "main") for e in inner)

    def is_left_out(element: _Element) -> bool:
        return any(e.named_aside and not e.holds_article and (2 * held[e] <= total or is_beside_article(e)) for e in _upwards(element))

    for block in blocks:
        block.parts = [] if is_left_out(block.element) else [(t, i) for t, i in block.parts if not (i and is_left_out(i))]
        block.join()
    return [b for b in blocks if b.text]


def _main_paths(blocks: list[_Block]) -> tuple[set[str], Counter[_Element]]:
    """The chosen paths, and how many characters each element holds on those chosen for more than their neighbours."""
    paths: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for block in blocks:
        paths[block.element.path].append((len(block.text), len(_PUNCTUATION.findall(block.text))))
    ratio = {p: sum(n for n, _ in own) / len(own) * (1 + sum(k for _, k in own) / len(own)) for p, own in paths.items()}
    along = [ratio[b.element.path] for b in blocks]
    padded = [along[0], *along, along[-1]]
    smoothed: dict[str, list[float]] = defaultdict(list)
    for i, block in enumerate(blocks):
        smoothed[block.element.path].append((padded[i] + 2 * padded[i + 1] + padded[i + 2]) / 4)
    level = {p: sum(v) / len(v) for p, v in smoothed.items()}
    threshold = sum(level.values()) / len(level) / 2
    chosen = {p for p in level if level[p] >= threshold}
    held: Counter[_Element] = Counter()
    for block in blocks:
        if block.element.path in chosen and ratio[block.element.path] >= threshold:
            for element in _upwards(block.element):
                held[element] += len(block.text)
    return chosen, held


def _upwards(element: _Element | None) -> Iterator[_Element]:
    while element is not None:
        yield element
        element = element.parent


def main_text(page: str | None) -> str:
    """The article's blocks, one to a line, with white space inside a block as single spaces."""
    blocks = _without_named_asides(_blocks(page or ""))
    if not blocks:
        return ""
    chosen, held = _main_paths(blocks)
    best = max(blocks, key=lambda b: held[b.element]).element
    around = list(_upwards(best))
    around = [e for e in around if held[e] == held[around[-1]]]
    article = next((e for e in around if e.tag in ("article", "main")), None) or next(
        e for e in around if e.tag not in _TEXT_ONLY or e.tag == "td" and e is not best
    )
    return "\n".join(b.text for b in blocks if b.element.path in chosen or article in _upwards(b.element))


def extract_text(pages: DataFrame, html_col: str = "html", *, text_col: str = "text") -> DataFrame:
    """Add the main text of every page, replacing a column of the same name.

    Null, empty and text-free pages get an empty text. Pages are read whole and
    one by one; all rows and other columns stay, an empty table stays empty.
    """

    @pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    names = [c for c in pages.columns if c.lower() != text_col.lower()]
    return pages.select(*[F.col(f"`{c}`") for c in names], extracted(html_col).alias(text_col))
