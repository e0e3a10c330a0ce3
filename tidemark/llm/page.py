"""Parse a web page into text blocks and score their containers for main content extraction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements grouped by layout and nesting rules.
CONTAINER_TAGS = frozenset("body main article section div center td form".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption details "
        "summary fieldset hgroup header footer nav aside menu dialog br hr".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head".split()
)
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# Tags, roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label svg object video audio canvas".split()
)
BOILERPLATE_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ad|adv|advert\w*|adsbygoogle|sponsor\w*|promo\w*|banner|nav|navbar|"
    r"navigation|menu|menubar|breadcrumb|pagination|pager|masthead|footer|contentinfo|sidebar|side|aside|complementary|"
    r"widget|related|recommended|share|sharing|social|comment|reply|replies|discussion|cookie|consent|notice|alert|"
    r"dialog|modal|popup|newsletter|subscribe|signup|login|search)s?(?![a-z])"
)

MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a container's weight added to its parent, so the parent needs substantial extra text to score higher.
WEIGHT_PROPAGATION_FACTOR = 0.6
ARTICLE_BONUS = 2.0
# Blocks above this link density are not prose, and a list or div with only such blocks is treated as a menu.
MAX_LINK_DENSITY = 0.8


class TagFeatures(NamedTuple):
    """Features extracted from a start tag. ``step`` is its DOM path segment, with page-specific parts removed."""

    step: str
    classes: str
    furniture: bool
    suspect: bool
    header: bool
    article: bool


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    marks: TagFeatures
    parent: Element | None
    path: int
    first_block: int
    end_block: int = 0
    characters: int = 0
    weight: float = 0
    holds_links: bool = False
    holds_prose: bool = False
    holds_landmark: bool = False
    holds_headline: bool = False
    dropped: bool = False
    in_header: bool = False

    @property
    def score(self) -> float:
        is_article = self.marks.article or self.holds_headline and self.tag != "body"
        return self.weight * (ARTICLE_BONUS if is_article else 1)


class Page:
    """A parsed HTML page. Parsing runs in linear time and tolerates unclosed, unmatched and truncated tags."""

    def __init__(self, html: str) -> None:
        self._elements = [
            Element("body", _extract_tag_features("body", ""), None, 0, 0)
        ]
        self._blocks: list[tuple[Element, str, int]] = []
        self._read(html)
        self._gather()
        self._drop_furniture()
        self._weigh()
        self._containers = [
            elem
            for elem in self._elements
            if elem.tag in CONTAINER_TAGS and not elem.dropped
        ]

    def best_path(self) -> int | None:
        """Return the hash of the top-scoring container's normalized DOM path, or None if the page has no content."""
        best = self._best(self._containers)
        return best.path if best.score else None

    def main_text(self, preferred_paths: Iterable[int] = ()) -> str:
        """Return the text of the top-scoring container on the first matching preferred path, or else on any path."""
        matches = (
            [elem for elem in self._containers if elem.path == path]
            for path in preferred_paths
        )
        best = self._best(next(filter(None, matches), self._containers))
        blocks = self._blocks[best.first_block : best.end_block]
        return "\n".join(text for element, text, _ in blocks if _is_content(element))

    @staticmethod
    def _best(containers: list[Element]) -> Element:
        return max(containers, key=lambda container: container.score)

    def _read(self, html: str) -> None:
        """Parse the HTML into text blocks. Inline tags are ignored unless they mark links or boilerplate."""
        stack, open_tags = self._elements[:], dict.fromkeys(BLOCK_TAGS, 0)
        text_buffer: list[str] = []
        link_chars, in_link, skip_tag, skip_depth, skip_stack_size = 0, False, "", 0, 0

        def flush_block() -> None:
            nonlocal link_chars
            if text := " ".join("".join(text_buffer).split()):
                self._blocks.append((stack[-1], text, min(link_chars, len(text))))
            text_buffer.clear()
            link_chars = 0

        def close_element() -> str:
            element = stack.pop()
            element.end_block = len(self._blocks)
            open_tags[element.tag] -= 1
            return element.tag

        parts = [*MARKUP_PATTERN.split(html), None, None, None, None]
        for text, closing, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
        ):
            if len(stack) < skip_stack_size:
                skip_depth = skip_stack_size = 0
            if text and not skip_depth:
                text_buffer.append(_decode_entities(text))
                link_chars += len(text) * in_link
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            if tag not in BLOCK_TAGS:
                if skip_depth:
                    skip_depth += (tag == skip_tag) * (-1 if closing else 1)
                elif not closing and _is_boilerplate_tag(tag, attributes):
                    skip_tag, skip_depth, skip_stack_size = tag, 1, len(stack)
                continue
            if text_buffer:
                flush_block()
            if closing:
                in_link = False
                while open_tags[tag] and close_element() != tag:
                    pass
                continue
            while tag in IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
                close_element()
            if tag not in VOID_TAGS:
                features, parent = _extract_tag_features(tag, attributes), stack[-1]
                path = xxh3_64_intdigest(features.step.encode(), parent.path) >> 1
                stack.append(Element(tag, features, parent, path, len(self._blocks)))
                self._elements.append(stack[-1])
                open_tags[tag] += 1
        flush_block()
        while stack:
            close_element()

    def _gather(self) -> None:
        """Aggregate character counts and content flags over each element's subtree."""
        for element, text, link_chars in self._blocks:
            is_link = link_chars > MAX_LINK_DENSITY * len(text)
            element.characters += len(text)
            element.holds_links |= is_link
            element.holds_prose |= not is_link and element.tag not in HEADING_TAGS
        for element in reversed(self._elements[1:]):
            parent = element.parent
            parent.characters += element.characters
            parent.holds_links |= element.holds_links
            parent.holds_prose |= element.holds_prose
            parent.holds_landmark |= element.holds_landmark or element.tag in (
                "h1",
                "main",
            )

    def _drop_furniture(self) -> None:
        """Mark boilerplate elements as dropped.

        Suspected boilerplate is kept if it contains an ``h1`` or ``main`` and is an article or most of the page's text.
        """
        root, *descendants = self._elements
        for element in descendants:
            features, parent = element.marks, element.parent
            is_main = element.holds_landmark and (
                features.article or 2 * element.characters > root.characters
            )
            is_menu = element.tag in ("ul", "ol", "div") and element.holds_links
            is_menu &= not element.holds_prose and not element.holds_landmark
            is_suspect = (
                features.suspect or is_menu or features.header and parent is root
            )
            element.dropped = (
                parent.dropped or features.furniture or is_suspect and not is_main
            )
            element.in_header = parent.in_header or features.header and not is_main

    def _weigh(self) -> None:
        """Weight each element by its non-link text. Siblings sharing a tag and class propagate their full weight."""
        elements = self._elements[1:]
        counts = Counter(
            (elem.parent, elem.tag, elem.marks.classes)
            for elem in elements
            if elem.tag in CONTAINER_TAGS
        )
        for element, text, link_chars in self._blocks:
            element.weight += (len(text) - link_chars) * _is_content(element)
        for element in reversed(elements):
            parent = element.parent
            tag = element.tag
            classes = element.marks.classes
            is_container = tag in CONTAINER_TAGS and not element.in_header
            is_part_of_parent = (
                not is_container
                or counts[parent, tag, classes] > 1
                and (classes or tag == "section")
            )
            parent.weight += element.weight * (
                1 if is_part_of_parent else WEIGHT_PROPAGATION_FACTOR
            )
            if not is_container and not element.dropped:
                parent.holds_headline |= element.holds_headline or tag == "h1"


def _is_content(element: Element) -> bool:
    """Return whether the element's own text is article content. Inside a header, only headings count."""
    return not element.dropped and (
        not element.in_header or element.tag in HEADING_TAGS
    )


def _decode_entities(text: str) -> str:
    """Decode HTML character references. Oversized numeric references, which Python can reject, become U+FFFD."""
    return (
        unescape(re.sub(r"&#0*[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _is_boilerplate_tag(tag: str, attributes: str) -> bool:
    if (
        tag in VOID_TAGS
        or attributes.endswith("/")
        or not (attributes or tag in BOILERPLATE_TAGS)
    ):
        return False
    features = _extract_tag_features(tag, attributes)
    return features.furniture or features.suspect


def _extract_tag_features(tag: str, attributes: str) -> TagFeatures:
    if not attributes or tag == "body":
        return TagFeatures(
            tag,
            "",
            tag in BOILERPLATE_TAGS,
            tag == "form",
            tag == "header",
            tag == "article",
        )
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    names = re.sub(
        "(?<=[a-z])(?=[A-Z])",
        "-",
        f"{classes} {attrs.get('id', '')} {attrs.get('role', '')}",
    ).lower()
    stable_names = {
        re.sub(r"\d+", "", name)
        for name in (classes or attrs.get("id", "")).lower().split()
    }
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return TagFeatures(
        step=".".join([tag, *sorted(stable_names)]),
        classes=classes,
        furniture=tag in BOILERPLATE_TAGS or hidden,
        suspect=tag == "form"
        or tag != "main"
        and bool(BOILERPLATE_PATTERN.search(names)),
        header=tag == "header" or "header" in names,
        article=tag == "article" or attrs.get("itemprop") == "articleBody",
    )
