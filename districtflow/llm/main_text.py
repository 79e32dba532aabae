"""Main text of web pages by minimum-cut labelling of text blocks.

A page is read into blocks of text, each with its place in the element tree. A classifier of tags, names,
links and length says what it costs to call a block boilerplate or content; calling neighbours differently
costs extra, the more the closer they are in the page and in the tree. The labelling with the least total cost
is a minimum cut. So a one-word paragraph follows the article around it, and a well-written advert doesn't.

A class or id such as "sidebar" marks what is in the container as boilerplate, unless most of the page's prose is
in there: then the name describes the layout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from districtflow.llm.min_cut import cheapest_labels

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is no text of the page.
SILENT_TAGS = frozenset("script style title noscript template textarea select button svg iframe object video audio canvas".split())
VOID_TAGS = frozenset({"hr"})
#: An element that starts ends an open one of the second group, unless one of the third lies between.
IMPLIED_ENDS = {
    **dict.fromkeys(BLOCK_TAGS, ({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote"})),
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog search".split())
ARTICLE_TAGS = frozenset({"article", "main"})
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|header|legal|login|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo\w*|recommended|related|replies|respond|share|sharing|sidebar"
    r"|signup|social|sponsor\w*|subscribe|teaser|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Names that tell what a page has or lacks, not what the element is.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:[^\s_-]+[_-]+)*(?:has|no|with|without)[_-]\S*", re.IGNORECASE)
#: Readers may well write more than the author, so their part of a page is never taken for an article beside other prose.
DISCUSSION_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Costs; a plain sentence of ten words counts for about 30.
MARKED_BOILERPLATE, IN_ARTICLE, LINKS, PER_WORD, MOST_FOR_WORDS, ANY_BLOCK, SENTENCE = 160, 40, 60, 3, 60, 3, 6
#: What links cost instead once their article has begun: a list of links or a link of its own is part of the text there.
LINKS_IN_TEXT = 30
NEXT_BLOCK, SAME_PARENT = 8, 5
#: Blocks of so many words with few links are prose; a name gives way to so many words of prose at least.
PROSE_BLOCK, LEAST_PROSE = 10, 50


@dataclass
class NamedContainer:
    """A container with a boilerplate name: its prose outside and with further ones in it, and whether the name counts."""
    outer: NamedContainer | None
    discussion: bool
    own_prose: int = 0
    prose: int = 0
    marks: bool = True


@dataclass
class Element:
    tag: str
    parent: Element | None
    in_boilerplate: bool = False
    in_article: bool = False
    named: NamedContainer | None = None

    @property
    def marked(self) -> bool:
        return self.in_boilerplate or self.named is not None and self.named.marks

    def ancestors(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    parent: Element
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def text_blocks(html: str) -> list[Block]:
    """Blocks with their text: references decoded, white space joined to one space, empty ones left out."""
    top = element = Element("", None)
    containers: list[NamedContainer] = []
    blocks = [Block(top)]
    in_link, position = False, 0
    while match := TOKEN.match(html, position):
        position = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            if match[0][0] != "<" or match[0] == "<":
                blocks[-1].parts.append(match[0])
                blocks[-1].link_chars += in_link * len(match[0].strip())
            continue
        tag = name.lower()
        if tag in SILENT_TAGS and not closing and not attributes.endswith("/"):
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(html, position)
            position = end.end() if end else len(html)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            blocks[-1].parts.append(" ")
        elif tag in BLOCK_TAGS:
            if closing:
                found = next((e for e in element.ancestors() if e.tag == tag), None)
                element = found.parent if found else element
            else:
                element = _opened(element, tag, attributes)
                if element.named and element.named is not element.parent.named:
                    containers.append(element.named)
            if not closing and tag in VOID_TAGS:
                element = element.parent
            blocks.append(Block(element))
    for block in blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
    blocks = [block for block in blocks if block.text]
    _weigh_names(containers, blocks)
    return blocks


def _is_prose(block: Block) -> bool:
    """A block of many words and few links that no element marks as boilerplate."""
    return block.text.count(" ") + 1 >= PROSE_BLOCK and 4 * block.link_chars < len(block.text) and not block.parent.in_boilerplate


def _weigh_names(containers: list[NamedContainer], blocks: list[Block]) -> None:
    """Decide which names count; ``containers`` are in page order, so outer ones come first."""
    elsewhere = 0
    for block in blocks:
        n_words = block.text.count(" ") + 1
        if _is_prose(block):
            if block.parent.named:
                block.parent.named.own_prose += n_words
            else:
                elsewhere += n_words
    for container in reversed(containers):
        container.prose += container.own_prose
        if container.outer:
            container.outer.prose += container.prose
    for container in containers:
        if not (container.outer and container.outer.marks):
            most = elsewhere == 0 if container.discussion else container.prose > elsewhere
            container.marks = container.prose < LEAST_PROSE or not most
            elsewhere += 0 if container.marks else container.own_prose


def _opened(element: Element, tag: str, attributes: str) -> Element:
    ended, kept_in = IMPLIED_ENDS[tag]
    for open_element in element.ancestors():
        if open_element.tag in ended:
            element = open_element.parent
            break
        if open_element.tag in kept_in:
            break
    names = LAYOUT_NAMES.sub("", " ".join("".join(groups) for groups in NAMES.findall(attributes)))
    in_article = element.in_article or tag in ARTICLE_TAGS
    in_boilerplate = element.in_boilerplate or tag in BOILERPLATE_TAGS or tag == "header" and not in_article
    named = element.named
    if tag in ARTICLE_TAGS and not any(e.tag in BOILERPLATE_TAGS or e.tag in ARTICLE_TAGS for e in element.ancestors()):
        in_boilerplate, named = False, None  # a name around the article says nothing about it
    elif tag not in ("html", "body") and BOILERPLATE_NAMES.search(names):
        named = NamedContainer(named, bool(DISCUSSION_NAMES.search(names)))
    return Element(tag, element, in_boilerplate, in_article, named)


def content_score(block: Block, links: int = LINKS) -> int:
    """What it costs to drop the block, or if negative, to keep it; ``links`` is the cost of text that is all links."""
    n_words = block.text.count(" ") + 1
    score = min(PER_WORD * n_words, MOST_FOR_WORDS) + SENTENCE * (block.text[-1] in ".!?…。:\"'”») ") - ANY_BLOCK
    score -= links * min(block.link_chars, len(block.text)) // len(block.text)
    return score + IN_ARTICLE * block.parent.in_article - MARKED_BOILERPLATE * block.parent.marked


def main_text(html: str | None) -> str:
    """The blocks of the article in page order, joined by line feeds; empty if the page has none."""
    blocks = text_blocks(html or "")
    ties, last_child = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, NEXT_BLOCK // (1 + _steps(blocks[i - 1].parent, block.parent))))
        container = id(block.parent.parent)
        if last_child.get(container, i) < i - 1:
            ties.append((last_child[container], i, SAME_PARENT))
        last_child[container] = i
    scores, begun = [], False
    for block in blocks:
        scores.append(content_score(block, LINKS_IN_TEXT if begun and block.parent.in_article else LINKS))
        begun = begun or block.parent.in_article and not block.parent.marked and _is_prose(block)
    content = cheapest_labels(scores, ties)
    return "\n".join(block.text for block, kept in zip(blocks, content) if kept)


def _steps(a: Element, b: Element) -> int:
    """Containers to leave and enter on the way between two blocks' elements, up to where a tie costs nothing."""
    around = {id(e): i for i, e in enumerate(islice(a.ancestors(), NEXT_BLOCK))}
    return next((max(0, around[id(e)] - 1) + max(0, i - 1) for i, e in enumerate(islice(b.ancestors(), NEXT_BLOCK)) if id(e) in around),
                NEXT_BLOCK)


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """Replace the html of every page by its main text in column ``into``; other columns and all rows stay.

    Null or empty html, and pages without an article, give an empty text.
    """
    kept = [c for c in pages.columns if c not in (html_col, into)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch[html_col]], pa.string())
            yield pa.record_batch([*(batch[c] for c in kept), texts], names=[*kept, into])

    pages = pages.select(*kept, F.col(html_col).cast("string").alias(html_col))
    return pages.mapInArrow(extract, StructType([pages.schema[c] for c in kept]).add(into, "string"))
