"""Split a web page into leaf blocks (runs of text between block-level tags) and extract features for each."""

import re
import sys
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, void elements, and elements whose content is never rendered as page text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Elements with optional end tags, mapped to the start tags that close them. Any block element closes a paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "head": {"body"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, and keywords in a class, id or role, that indicate article content or boilerplate.
ARTICLE_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
CONTAINER_TAGS = ARTICLE_TAGS | BOILERPLATE_TAGS | {"div", "form", "section", "td"}
FEATURE_TAGS = CONTAINER_TAGS | set(
    "address blockquote dl figcaption figure h1 h2 h3 h4 li ol p pre table ul".split()
)
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
MODIFIER_WORDS = frozenset("category has layout no open tag with".split())
ARTICLE_END_PATTERN = re.compile(
    r"(?i)(?:\w+ ){0,2}(?:comments?|replies|reply|related (?:articles|links|posts|stories))[\W\d]*"
)
NOTICE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|cookies|log in|privacy|sign up|sponsored|subscribe)\b"
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Container:
    """A container element and the range of block indices it spans."""

    def __init__(self, parent: "Container | None", start_index: int):
        self.parent = parent
        self.blocks = range(start_index, sys.maxsize)


class Element(NamedTuple):
    """An open element. ``marks`` holds its own and inherited features, which apply to the text inside it."""

    tag: str
    marks: frozenset[str]
    container: Container
    unseen: bool

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies this element as boilerplate."""
        return "furniture" in self.marks or "in:form" in self.marks


class Block(NamedTuple):
    """A leaf block: its text, its link character count, and its innermost enclosing block element."""

    text: str
    linked: int
    element: Element


def _extract_element_features(
    tag: str, attributes: dict, inherited: frozenset[str]
) -> frozenset[str]:
    """Merge own and inherited features. Page-level names and modifiers like ``has-sidebar`` do not mark boilerplate."""
    features = {f"in:{tag}"} if tag in FEATURE_TAGS else set()
    if tag in BOILERPLATE_TAGS:
        features.add("furniture")
    elif tag in ARTICLE_TAGS:
        features.add("article")
    if attributes and tag not in ("html", "body"):
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role")
        ).split():
            words = {word.lower() for word in NAME_TOKEN_PATTERN.findall(name)}
            if words & BOILERPLATE_WORDS and not words & MODIFIER_WORDS:
                features.add("furniture")
            elif words & ARTICLE_WORDS:
                features.add("named_article")
    # Some sites wrap the whole page in a form.
    return features | (
        inherited - {"in:form"}
        if features & {"article", "named_article"}
        else inherited
    )


class _BlockParser(HTMLParser):
    """Track open block elements roughly as a browser would. Inline elements matter only if they are links or hidden."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("", frozenset(), Container(None, 0), False)]
        self._depths = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
            return
        attributes = dict(attrs)
        is_hidden = (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        if tag in INLINE_TAGS or tag in HIDDEN_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            if is_hidden and tag not in VOID_TAGS:
                self._push(self._open[-1]._replace(tag=tag, unseen=True))
            return
        self.end_block()
        while (
            current_tag := self._open[-1].tag
        ) == "p" or tag in IMPLICITLY_CLOSED_BY.get(current_tag, ()):
            self._pop()
        if tag not in VOID_TAGS:
            parent = self._open[-1]
            container = (
                Container(parent.container, len(self.blocks))
                if tag in CONTAINER_TAGS
                else parent.container
            )
            self._push(
                Element(
                    tag,
                    _extract_element_features(tag, attributes, parent.marks),
                    container,
                    is_hidden or parent.unseen,
                )
            )

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS and tag != "br":
            self.end_block()
        if tag == "a" or (self._depths[tag] and tag in ("p", "li", "td", "nav")):
            self._in_link = False
        if self._depths[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += self._in_link * len(data.strip())

    def parse_marked_section(self, i, report=True):
        """Skip ``<![...>`` like a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        """Flush the buffered text as a block, unless the current element is hidden."""
        if self._pieces and not self._open[-1].unseen:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._linked, self._open[-1]))
            self._pieces, self._linked = [], 0

    def close(self):
        super().close()
        while self._open[-1].unseen:
            self._pop()
        self.end_block()

    def _push(self, element: Element):
        self._open.append(element)
        self._depths[element.tag] += 1

    def _pop(self) -> str:
        tag, _, container, _ = self._open.pop()
        if container is not self._open[-1].container:
            container.blocks = range(container.blocks.start, len(self.blocks))
        self._depths[tag] -= 1
        return tag


def leaf_blocks(html: str | None) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def _assign_zones(blocks: list[Block]) -> list[str]:
    """Assign each block a zone from markup and headings, using the strongest article marker on the page."""
    content_features = set().union(
        *(element.marks for *_, element in blocks if not element.is_furniture)
    )
    article_marker = next(
        (
            marker
            for marker in ("in:article", "article", "named_article")
            if marker in content_features
        ),
        None,
    )
    zones, post_article_range = [], range(0)
    for index, (text, _, element) in enumerate(blocks):
        if (
            index
            and element.tag in ("h2", "h3", "h4")
            and len(text) < 40
            and ARTICLE_END_PATTERN.fullmatch(text)
        ):
            post_article_range = element.container.blocks
        if element.is_furniture or index in post_article_range:
            zones.append("furniture")
        else:
            zones.append(
                "unmarked"
                if not article_marker
                else article_marker if article_marker in element.marks else "outside"
            )
    return zones


def _find_multi_block_container(container: Container) -> Container:
    """Return the nearest container that spans more than one block."""
    while len(container.blocks) < 2:
        container = container.parent
    return container


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return each block's feature names, based on its ancestors, text and position relative to the main content."""
    zones = _assign_zones(blocks)
    containers = [
        _find_multi_block_container(block.element.container) for block in blocks
    ]
    prose_chars = Counter()
    link_chars = Counter()
    scores = Counter()
    for (text, link_length, element), zone, container in zip(
        blocks, zones, containers, strict=True
    ):
        prose_length = max(len(text) - link_length, 0) * (
            zone not in ("furniture", "outside")
        )
        prose_chars[container] += prose_length
        link_chars[container] += link_length
        scores[container] += prose_length + 200 * (
            prose_length > 0 and element.tag == "h1"
        )
        scores[container.parent or container] += (
            0.6 * prose_length * bool(container.parent)
        )
    main_container = max(scores, key=scores.get, default=None)
    features = []
    for index, ((text, link_length, element), zone, container) in enumerate(
        zip(blocks, zones, containers, strict=True)
    ):
        position = (
            "core"
            if container is main_container
            else "within" if index in main_container.blocks else "beyond"
        )
        base_features = [
            f"zone:{zone}",
            f"place:{position}",
            f"place:{position}:{zone}",
            f"place:{position}:tag:{element.tag}",
            f"words:{min(text.count(' ').bit_length(), 6)}",
            f"links:{min(3 * link_length // len(text), 2)}:{zone == 'in:article'}",
            f"sentence:{text[-1] in '.!?。'}",
            f"prose_around:{min(int(4 * prose_chars[container] / (scores[main_container] or 1)), 3)}",
            f"links_around:{link_chars[container] > prose_chars[container]}",
            f"notice:{len(text) < 300 and bool(NOTICE_PATTERN.search(text.lower()))}:{zone == 'in:article'}",
        ]
        features.append(
            [
                *base_features,
                *(element.marks | {zone} if zone == "furniture" else element.marks),
            ]
        )
    return features
