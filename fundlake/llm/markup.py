"""Lenient single-pass HTML parser that extracts text blocks and their positions in the element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tag categories: void (no content), raw (no prose), container (groups blocks) and block (starts a block).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "script style title textarea noscript iframe template".split()
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li menu "
    "ol p pre summary table th tr ul".split()
)

# Boilerplate is identified by its tag or by keywords in its class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

TOKEN_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(RAW_TAGS)})(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Modifier names such as has-sidebar or tag-social do not identify the element's role, so they yield no keyword.
NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block``, ``container`` and ``article`` refer to the nearest ancestor-or-self of that kind.

    ``depth`` is the container nesting depth, and ``blocks`` is the index range of the text blocks in the element.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    furniture: bool = False
    in_link: bool = False
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    depth: int = 0
    holds_article: bool = False
    blocks: range = range(0)


class TextBlock(NamedTuple):
    """The text between block tags, with its link character count and enclosing block element."""

    text: str
    linked: int
    element: Element


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    is_hidden = (
        "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return (
        tag in BOILERPLATE_TAGS
        or is_hidden
        or not BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, NAME_WORD_PATTERN.findall(names))
        )
    )


def _merge_ranges(left: range, right: range) -> range:
    return (
        range(min(left.start, right.start), max(left.stop, right.stop))
        if left and right
        else left or right
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating long numeric references to stay within Python's int parsing limit."""
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


class _BlockParser:
    """Tracks open elements, handling missing and unmatched end tags as a browser would."""

    def __init__(self) -> None:
        self.open = Element("body", holds_article=True)
        self.open.block = self.open.container = self.open
        self.open_tags: Counter[str] = Counter()
        self.elements: list[Element] = []
        self.blocks: list[list[tuple[str, Element]]] = [[]]

    def text(self, text: str) -> None:
        self.blocks[-1].append((text, self.open))

    def tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in BLOCK_TAGS and self.blocks[-1]:
            self.blocks.append([])
        if tag in ("html", "body"):
            return
        if is_end_tag:
            self._close(tag)
        elif tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            if tag in BLOCK_TAGS:
                self._close("p")
            if tag == "a" or tag == self.open.tag and tag in ("li", "td", "dd", "dt"):
                self._close(tag)
            self._start(tag, attributes)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            closed_tag, self.open = self.open.tag, self.open.parent
            self.open_tags[closed_tag] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        parent = self.open
        parsed_attrs = {
            name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        inherited = (
            parent.in_link or tag == "a",
            parent.block,
            parent.container,
            parent.article,
            parent.depth,
        )
        self.open = Element(
            tag,
            parent,
            parsed_attrs.get("class", ""),
            _is_boilerplate(tag, parsed_attrs),
            *inherited,
        )
        self.open_tags[tag] += 1
        self.elements.append(self.open)
        if tag in BLOCK_TAGS:
            self.open.block = self.open
        if tag in CONTAINER_TAGS:
            self.open.container, self.open.depth = self.open, parent.depth + 1
        if tag == "article":
            self.open.article = self.open
        if tag == "main" or tag == "h1" and parent.article:
            # Ancestors of the article are layout, not boilerplate, even if they are forms or have sidebar-like names.
            element = self.open
            while not element.holds_article:
                element.holds_article, element = True, element.parent


def extract_text_blocks(page: str) -> list[TextBlock]:
    """Return a page's text blocks in order, with boilerplate removed, entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for token in TOKEN_PATTERN.finditer(page):
        if token.start() > position:
            parser.text(page[position : token.start()])
        position = token.end()
        if token[3]:
            parser.tag(token[3].lower(), bool(token[2]), token[4])
    parser.text(page[position:])

    for element in parser.elements:
        element.furniture = not element.holds_article and (
            element.furniture or element.parent.furniture
        )
    blocks = []
    for runs in parser.blocks:
        runs = [
            (_decode_entities(text), element)
            for text, element in runs
            if not element.furniture
        ]
        if text := " ".join("".join(text for text, _ in runs).split()):
            link_chars = sum(
                len(run.strip()) for run, element in runs if element.in_link
            )
            block_element = runs[0][1].block
            block_element.blocks = _merge_ranges(
                block_element.blocks, range(len(blocks), len(blocks) + 1)
            )
            blocks.append(TextBlock(text, link_chars, block_element))
    for element in reversed(parser.elements):
        element.parent.blocks = _merge_ranges(element.parent.blocks, element.blocks)
    return blocks
