"""Find the main text of web pages by the density of their text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from enerlake.sources.tables import read_table

#: Comments, declarations and tags. Quotes matter only after an equals sign; elsewhere they are part of an attribute's name.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.DOTALL)
_SPACE = re.compile(r"\s+")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
#: Attributes that say what an element is for.
NAMING = ("class", "id", "role", "aria-label")
#: Elements whose content is not markup, or never text of the page.
RAW = set("script style noscript template iframe svg math object textarea title xmp".split())
#: Elements that stand beside the text.
ASIDE = set("nav footer aside form button select dialog menu head".split())
#: Words in an element's class, id or role that say the same.
BESIDE = set("""ad ads advert advertisement advertising banner sponsored sponsor promo promotion nav navigation navbar menu breadcrumb
    breadcrumbs header masthead footer sidebar aside cookie cookies consent notice gdpr popup modal newsletter subscribe signup login
    share sharing social related recommended comment comments disqus replies reply respond toolbar pagination pager widget complementary
    contentinfo search""".split())
#: Words that make a name speak of an element's surroundings, as in "with-sidebar".
ABOUT_OTHERS = set("with has no without".split())
#: What a page's head may hold; any other element ends it.
HEAD = set("title meta link base script style noscript template".split())
#: A form with one of these is wrapped around the whole page.
LANDMARKS = set("h1 article main header footer nav".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: An opening tag of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: An element with so many characters outside links is text, even beside paragraphs that are much longer.
PART_CHARS = 80
#: Elements that hold a paragraph, and those that hold an item of a list or table.
PARAGRAPH = set("p pre blockquote figcaption".split())
ITEM = set("li dt dd tr td th".split())
#: Words beside "header" that make it an article's.
ARTICLE = set("article entry post story".split())
#: A letter or digit that is not part of a character reference.
_WORD = re.compile(r"(?:&#?\w+;|[\W_])*+\w")


class Node:
    """An element: its own text by block, and figures of the whole subtree."""

    __slots__ = ("name", "parent", "children", "beside", "chars", "link_chars", "tags", "link_tags", "density_sum", "prose", "parts")

    def __init__(self, name: str, parent: Node | None, beside: bool):
        self.name, self.parent, self.beside = name, parent, beside
        self.children: list[Node] = []
        self.parts: list[str | Node | None] = []  # text, elements and, as None, ends of blocks
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density_sum = 0.0
        self.prose = False  # whether a paragraph has words outside links
        if parent:
            parent.children.append(self)
            parent.parts.append(self)


def _beside(name: str, attributes: str, parent: Node) -> bool:
    given = {x[0].lower(): "".join(x[1:]).lower() for x in _ATTRIBUTE.findall(attributes)} if attributes else {}
    if name in ASIDE or "hidden" in given or given.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", given.get("style", "")):
        return True
    if name == "header":  # a page's header, not an article's
        return not _in_article(parent)
    if name in ("html", "body", "article", "main", "a"):
        return False
    names = [re.split(r"[^a-z]+", x) for key in NAMING for x in given.get(key, "").split()]
    words = {word for parts in names if parts[0] not in ABOUT_OTHERS for word in parts}
    found = words & BESIDE
    return bool(found) and (found != {"header"} or not (words & ARTICLE or _in_article(parent)))


def _in_article(node: Node) -> bool:
    return any(n.name in ("article", "main") for n in _up(node))


def _up(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def parsed(html: str) -> tuple[Node, list[Node]]:
    """The page's tree and all its elements, parents first. Unclosed elements end with their parent."""
    root = at = Node("html", None, False)
    nodes, end = [root], 0
    last = html.rfind(">") + 1  # no tag is looked for behind it, or each "<" there would be followed to the end
    for tag in _MARKUP.finditer(html, 0, last):
        if tag.start() < end:
            continue
        if tag.start() > end:
            at.parts.append(html[end:tag.start()])
        end, name = tag.end(), (tag[2] or "").lower()
        if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            end = len(html)
        if not name:
            continue
        if at.name == "head" and not tag[1] and name not in HEAD:
            at = at.parent
        if name in INLINE and name != "a":
            continue
        if tag[1]:
            found = next((n for n in _up(at) if n.name == name), None)
            if found and found.parent:
                at = found.parent
            elif name == "p":
                at.parts.append(None)
        elif name in ("svg", "math") and tag[3].endswith("/"):
            continue
        elif name in RAW:
            closing = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, end)
            end = closing.end() if closing else len(html)
        elif name in VOID:
            at.parts.append(" " if name == "br" else None)
        elif name not in ("html", "body"):
            if name not in INLINE:
                while at.name == "p":
                    at = at.parent
            if name in ENDS and at.name in ENDS[name]:
                at = at.parent
            nodes.append(node := Node(name, at, _beside(name, tag[3], at)))
            if not tag[3].endswith("/") or name == "a":
                at = node
    if end < len(html):
        at.parts.append(html[end:].partition("<!--")[0])
    for node in nodes:
        if node.name in LANDMARKS:
            for form in _up(node):
                form.beside &= form.name != "form"
    return root, nodes


def main_text(html: str | None) -> str:
    """The text of the article around the subtree with the greatest sum of text densities; see ``extracted``."""
    root, nodes = parsed(html or "")
    for node in nodes:  # parents come first, so this passes on from the top
        node.beside |= node.parent is not None and node.parent.beside
    for node in reversed(nodes):
        if node.beside:
            continue
        node.chars += sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, 1
        elif node.name in PARAGRAPH:
            node.prose |= any(isinstance(p, str) and _WORD.match(p) for p in node.parts)
        if up := node.parent:
            up.prose |= node.prose
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
            up.density_sum += density(node)
    if not root.chars:
        return ""
    best = max(nodes, key=lambda n: -1 if n.beside else n.density_sum + own_density(n))
    # The least density on the way from the body to the best subtree is what a part has to reach to be text, not links.
    threshold = min(density(n) for n in _up(best))
    blocks: list[str] = []
    _collect(_whole(best, nodes, threshold), threshold, blocks)
    return "\n\n".join(blocks)


def _whole(best: Node, nodes: list[Node], threshold: float) -> Node:
    """The smallest element around ``best`` that holds its <article> (or <main>), the page's title and all other parts that are text."""
    path = list(_up(best))
    names = [n.name for n in path]
    top = next((len(path) - 1 - names[::-1].index(name) for name in ("article", "main") if name in names), 0)
    least = min(threshold, PART_CHARS)
    place = {id(n): i for i, n in enumerate(path)}  # of each element, the lowest one on the path that holds it
    for node in nodes:
        on_path = id(node) in place
        at = place.setdefault(id(node), place[id(node.parent)] if node.parent else len(path) - 1)
        if at > top and not node.beside and node.name != "a":
            chars = own_density(node) if on_path else node.chars - node.link_chars
            if node.name == "h1" or chars >= least and node.link_chars <= 0.5 * node.chars:
                top = at
    return path[top]


def density(node: Node) -> float:
    """Characters per tag, less the share of them that are links."""
    return max(0, node.chars - node.link_chars) / max(1, node.tags - node.link_tags + 1) * (1 - node.link_chars / max(1, node.chars))


def own_density(node: Node) -> float:
    """Density of the text that stands in the element itself, as if in a child of its own."""
    return float(sum(len(p.strip()) for p in node.parts if isinstance(p, str)) if node.name != "a" else 0)


def _made_of_links(node: Node, threshold: float) -> bool:
    """Whether the element is a list or group of links, not a sentence or an item that has some."""
    return (node.link_tags > 1 and node.link_chars > 0.5 * node.chars and not node.prose
            and node.name != "a" and node.name not in ITEM and density(node) < threshold)


def _collect(top: Node, threshold: float, blocks: list[str]) -> None:
    """Append the blocks of text below ``top`` in page order, without lists and groups of links."""
    block: list[str] = []

    def close() -> None:
        text = _SPACE.sub(" ", unescape("".join(block))).strip()
        block.clear()
        if text:
            blocks.append(text)

    stack: list = [top]
    while stack:
        part = stack.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            block.append(part)
        elif part.beside or _made_of_links(part, threshold):
            stack.append(None)
        elif part.name == "a":
            stack.extend(reversed(part.parts))
        else:
            stack.extend([None, *reversed(part.parts), None])


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text), one row per input row.

    Each element has a density: its characters per tag, less those of links. The
    element whose children have the greatest densities in total is the core of the article.
    The article is the smallest element that holds this core and every other part that is text:
    the rest of its <article> or <main>, the page's title, and whatever has as many characters
    outside links as the sparsest element on the way from the body to the core, or PART_CHARS.
    Elements that say they stand beside the text (menus, adverts, forms, comments)
    count for nothing. Inside the article, lists and groups of links stay only if
    they are as dense as that sparsest element; paragraphs with links always stay.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. A null or empty page, or one
    without text, gives an empty text. Pages are independent, so nothing is shuffled.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.selectExpr("CAST(page_id AS LONG) AS page_id", "CAST(url AS STRING) AS url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extracted(read_table(spark, data_dir, "pages")).selectExpr("*", "CAST(char_length(text) AS LONG) AS n_chars")
