"""Main text of web pages by tag-path ratios.

Text nodes with the same path of tags from the root belong together: article
paragraphs share a path, menu entries share another.  Each path gets the text
per node, and the punctuation per character, of all its nodes.  Both are
smoothed between neighbouring paths of one container, fused into one value and
compared with the page's threshold.  Markup only shifts that value: an element
that is usually no article (menu, footer, form, comments and the like) lowers
it, unless it holds a marked article or most of the page's text; a marked
article raises it by the share of the page's text that it holds.  Lists,
tables and short lines go with the chosen text of their container (lists of links
only inside a marked article), short sentences also with that of one around it,
and headings with the text below them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose content is no text of the page; a script or style sheet that never ends takes the rest.
RAW = "noscript|template|title|textarea|svg|iframe|object|select|annotation|annotation-xml"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<({RAW})(?=[\s/>])[^>]*(?<!/)>.*?</\2\s*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub "
                   "msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                   "hr main menu nav ol pre section table ul".split())
SELDOM = frozenset("head nav footer aside form button menu dialog".split())
PARTS = frozenset("ad ads advert advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice pagination popup "
                  "promo promotion related respond share sharing sidebar social sponsor sponsored subscribe toolbar "
                  "contentinfo complementary search widget".split())
# Outside an article these name reader comments, inside one they may be its sections.
DEBATES = frozenset("discussion discussions replies responses".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW = HEADINGS | frozenset("p ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th "
                            "details summary header hgroup".split())
PENALTY = 0.005
PUNCTUATION = re.compile(r"[.,;:!?。，；：！？、]")


def _has_name(attributes: str, words: frozenset) -> bool:
    """Whether a class, id or role has one of these words."""
    if "=" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    return not words.isdisjoint(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))


@dataclass(slots=True)
class Element:
    """An element of the page, and what its path is worth."""

    tag: str
    parent: int
    doubtful: bool
    marked: bool
    size: int = 0
    holds_article: bool = False
    path: int = 0
    container: int = 0
    share: float = 0.0
    inside: bool = False


def text_nodes(html: str) -> tuple[list[Element], list[tuple[int, str, bool]]]:
    """The elements of a page, parents first, and (element, text, inside a
    link) of the text of each block, in page order.  A block ends at every tag
    that is not inline."""
    elements, nodes, stack, link, at = [Element("", 0, False, False)], [], [0], 0, 0
    article = 0
    block: list[str] = []
    linked = 0

    def close():
        nonlocal linked
        text = " ".join(unescape("".join(block)).split())
        if text:
            nodes.append((stack[-1], text, 2 * linked > len(text)))
        block.clear()
        linked = 0

    def pop(k):
        nonlocal article
        article -= sum(elements[i].marked for i in stack[k:])
        del stack[k:]

    for token in TOKEN.finditer(html):
        if token.start() > at:
            piece = html[at : token.start()]
            block.append(piece)
            linked += len(piece) if link else 0
        at = token.end()
        tag = token[4]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                link = int(not token[3])
            continue
        close()
        if token[3]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if elements[stack[k]].tag == tag), None)
            if k is not None:
                pop(k)
                link = 0
        elif tag not in VOID and not token[5].endswith("/"):
            ends = CLOSES.get(tag, {"p"} if tag in ENDS_P else ())
            if elements[stack[-1]].tag in ends:
                pop(len(stack) - 1)
            if tag == "body":
                pop(next((k for k, i in enumerate(stack) if elements[i].tag == "head"), len(stack)))
            named = tag not in ("html", "body") and _has_name(token[5], PARTS if article else PARTS | DEBATES)
            marked = tag in ("article", "main")
            doubtful = not marked and (named or tag in SELDOM or (tag == "header" and not article))
            elements.append(Element(tag, stack[-1], doubtful, marked, holds_article=marked and not named))
            stack.append(len(elements) - 1)
            article += marked
    if at < len(html):
        block.append(html[at:])
    close()
    return elements, nodes


def number_paths(elements: list[Element], nodes: list[tuple[int, str, bool]]) -> dict[int, float]:
    """Give every element its path and container, and return the factor by
    which markup changes the value of each path."""
    for i, text, linked in nodes:
        elements[i].size += 0 if linked else len(text)
    for e in reversed(elements[1:]):
        elements[e.parent].size += e.size
        elements[e.parent].holds_article |= e.holds_article and e.size > 0
    total = max(elements[0].size, 1)
    numbers: dict[tuple[int, str, bool], int] = {}
    factor = {0: 1.0}
    lowered = {0: False}
    for e in elements[1:]:
        above = elements[e.parent]
        # Where an article is marked, a footer or the like may outweigh a short one.
        most = 2 * e.size > total and not (e.tag in SELDOM and elements[0].holds_article)
        low = e.doubtful and not e.holds_article and not most
        e.path = numbers.setdefault((above.path, e.tag, low), len(numbers) + 1)
        e.container = above.container if e.tag in FLOW and not low else e.path
        e.share = max(above.share, e.size / total if e.marked else 0.0)
        lowered[e.path] = low or lowered[above.path]
        factor[e.path] = max(factor.get(e.path, 0.0), (PENALTY if lowered[e.path] else 1.0) * (1 + 4 * e.share))
    return factor


def content_paths(elements: list[Element], nodes: list[tuple[int, str, bool]], factor: dict[int, float],
                  smooth: float = 0.25, share: float = 0.2) -> set[int]:
    """Paths whose fused and smoothed ratios reach the page's threshold."""
    length: dict[int, int] = {}
    marks: dict[int, int] = {}
    count: dict[int, int] = {}
    container: dict[int, int] = {}
    for i, text, linked in nodes:
        path = elements[i].path
        length[path] = length.get(path, 0) + (0 if linked else len(text))
        marks[path] = marks.get(path, 0) + len(PUNCTUATION.findall(text))
        count[path] = count.get(path, 0) + 1
        container[path] = elements[i].container
    order = list(count)

    def smoothed(values):
        out = []
        for k, own in enumerate(values):
            beside = [values[j] if 0 <= j < len(order) and container[order[j]] == container[order[k]] else own for j in (k - 1, k + 1)]
            out.append(smooth * sum(beside) + (1 - 2 * smooth) * own)
        return out

    per_node = smoothed([length[p] / count[p] for p in order])
    per_char = smoothed([marks[p] / max(length[p], 1) for p in order])
    fused = [a * (0.01 + min(b, 0.1)) * factor[p] for a, b, p in zip(per_node, per_char, order)]
    threshold = share * max(fused)
    return {p for p, v in zip(order, fused) if v >= threshold and length[p]}


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by single spaces."""
    elements, nodes = text_nodes(html or "")
    if not nodes:
        return ""
    factor = number_paths(elements, nodes)
    chosen = content_paths(elements, nodes, factor)
    containers = {elements[i].container for i, _, _ in nodes if elements[i].path in chosen}
    for e in elements:
        e.inside = e.container in containers or (elements[e.parent].inside and factor[e.path] >= 1)
    kept = []
    heads = below_heading = False
    for i, text, linked in reversed(nodes):
        e = elements[i]
        keep = e.path in chosen or (
            not linked or (e.share > 0 and factor[e.path] >= 1) if e.container in containers
            else e.inside and not linked and PUNCTUATION.search(text) is not None)
        if e.tag in HEADINGS:
            keep = keep or (heads and not linked and factor[e.path] >= 1)
            below_heading = True
        else:
            heads = keep or (heads and not below_heading)
            below_heading = False
        if keep:
            kept.append(text)
    return " ".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    A page without content, or without html, has an empty text.  Repeated rows
    are extracted alike; other columns are ignored.
    """
    def scan(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(scan, "page_id long, url string, text string, n_chars long")
