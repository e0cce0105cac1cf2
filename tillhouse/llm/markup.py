"""Tokenize HTML into tags and text runs, with structural features for each token.

Pages are often malformed, so parsing never fails: an unmatched end tag is just a token, and an
unclosed element ends with its parent. Running time is linear in the page size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PARTS_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integers with thousands of digits, and no valid code point has eight or more.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*+[1-9]\d{7,};?")
_LEADING_ZEROS_PATTERN = re.compile(r"(?<=&#)0+(?=\d)")

# HTML tags grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote br caption dd dl dt figcaption figure hr li ol p pre table tbody tfoot th thead tr "
    "ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav noscript select svg template".split()
)
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe widget".split()
)

# A container with direct text may be the whole article or a single paragraph. Its words also count
# towards the enclosing container at this weight, so one with several such paragraphs scores higher.
_OUTER_CONTAINER_RATIO = 0.75


class Feature(NamedTuple):
    """Token features used for scoring. There are at most a few hundred distinct combinations."""

    # "words" or "tag".
    kind: str
    # Whether the token is in boilerplate, such as a menu, footer, advert or comment section.
    furniture: bool
    # "inside" or "outside" the page's content landmark, or "unmarked" if there is none.
    landmark: str
    # Whether the token is in the container whose own paragraphs have the highest word count.
    densest: bool
    # For words "link", "headline", "short" or "long"; for tags "link", "inline", "prose" or "box".
    shape: str


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: _Element | None
    furniture: bool = False
    landmark: bool = False
    # `block` is the nearest non-inline element; `box` is the nearest that is also not a prose tag.
    block: _Element | None = None
    box: _Element | None = None
    link: bool = False
    in_landmark: bool = False
    words: int = 0


def tokenize(page: str) -> tuple[list[Feature], list[str]]:
    """Return the features and text of each token. A block-level tag's text is a single space."""
    elements, tokens = _parse(page)
    _propagate_boilerplate(elements)
    block_word_counts = Counter()
    container_scores = Counter()
    for element in elements:
        block_word_counts[element.block] += element.words
        word_count = 0 if element.link or element.furniture else element.words
        container_scores[element.box] += word_count
        if element.block is element.box and element.box.parent:
            container_scores[element.box.parent.box] += (
                _OUTER_CONTAINER_RATIO * word_count
            )
    landmark_subtree = _descendants(elements, _find_content_landmark(elements))
    densest_subtree = _descendants(
        elements, max(container_scores, key=container_scores.get)
    )

    features = []
    for element, tag, _ in tokens:
        landmark = (
            "inside"
            if element in landmark_subtree
            else "outside" if landmark_subtree else "unmarked"
        )
        if tag:
            kind = "tag"
            shape = (
                "link"
                if tag == "a"
                else "inline" if tag in _INLINE_TAGS else _classify_block(tag)
            )
        else:
            kind = "words"
            shape = (
                "link"
                if element.link
                else _classify_text(element.block, block_word_counts)
            )
        features.append(
            Feature(
                kind, element.furniture, landmark, element in densest_subtree, shape
            )
        )
    return features, [text for _, _, text in tokens]


def _classify_block(tag: str) -> str:
    return "prose" if tag in _PROSE_TAGS else "box"


def _classify_text(block: _Element, block_word_counts: Counter) -> str:
    return (
        "headline"
        if block.name == "h1"
        else "short" if block_word_counts[block] < 10 else "long"
    )


def _parse(page: str) -> tuple[list[_Element], list[tuple[_Element, str, str]]]:
    """Parse a page into elements in document order and (element, tag name, text) tokens."""
    current = _Element("", None)
    current.block = current.box = current
    elements, tokens, open_tag_counts, position = [current], [], Counter(), 0

    def add_text(raw: str) -> None:
        if "&#" in raw:
            raw = _LEADING_ZEROS_PATTERN.sub(
                "", _OVERSIZED_CHAR_REF_PATTERN.sub("�", raw)
            )
        if raw:
            text = html.unescape(raw)
            current.words += len(text.split())
            tokens.append((current, "", text))

    def close_element(name: str) -> _Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for match in _MARKUP_PATTERN.finditer(page):
        add_text(page[position : match.start()])
        position = match.end()
        if not (name := (match["name"] or "").lower()):
            continue
        token_element = current
        if match["end"]:
            token_element = close_element(name) if open_tag_counts[name] else current
        elif name not in _VOID_TAGS and not match["attributes"].endswith(
            ('"/', "'/", " /")
        ):
            enclosing_tag = current.block.name
            if name not in _INLINE_TAGS and (
                enclosing_tag == "p" or enclosing_tag == name == "li"
            ):
                close_element(enclosing_tag)
            token_element = current = _open(name, match["attributes"], current)
            elements.append(current)
            open_tag_counts[name] += 1
        tokens.append((token_element, name, "" if name in _INLINE_TAGS else " "))
    add_text(page[position:])
    return elements, tokens


def _open(name: str, raw_attrs: str, parent: _Element) -> _Element:
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    hint_text = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    keywords = {name, *map(str.lower, _NAME_PARTS_PATTERN.findall(hint_text))}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )

    element = _Element(name, parent, link=parent.link or name == "a")
    element.block = parent.block if name in _INLINE_TAGS else element
    element.box = parent.box if name in _INLINE_TAGS or name in _PROSE_TAGS else element
    element.landmark = name in ("article", "main") or attrs.get("role") in (
        "article",
        "main",
    )
    element.in_landmark = element.landmark or parent.in_landmark
    # A header inside an article holds its headline; any other is treated as the site header.
    is_site_header = "header" in keywords and not element.in_landmark
    has_boilerplate_hint = not keywords.isdisjoint(
        _BOILERPLATE_KEYWORDS
    ) and name not in ("html", "body", "main")
    element.furniture = (
        is_hidden or is_site_header or has_boilerplate_hint or name in _BOILERPLATE_TAGS
    )
    return element


def _subtree_totals(elements: list[_Element], values: list[int]) -> Counter:
    """Sum `values` over each element and its descendants."""
    totals = Counter(dict(zip(elements, values)))
    for element in reversed(elements):
        totals[element.parent] += totals[element]
    return totals


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants, ignoring wrappers like class="page with-sidebar"."""
    word_counts = _subtree_totals(elements, [element.words for element in elements])
    content_tag_counts = _subtree_totals(
        elements, [element.name in ("h1", "main") for element in elements]
    )
    for element in elements[1:]:
        is_wrapper = (
            content_tag_counts[element]
            and 2 * word_counts[element] > word_counts[elements[0]]
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not is_wrapper
        )


def _find_content_landmark(elements: list[_Element]) -> _Element | None:
    """Return the innermost landmark with over half of the largest one's non-boilerplate words."""
    word_counts = _subtree_totals(
        elements, [0 if element.furniture else element.words for element in elements]
    )
    landmarks = [
        element for element in elements if element.landmark and word_counts[element]
    ]
    max_words = max((word_counts[element] for element in landmarks), default=0)
    largest = next(
        (element for element in landmarks if word_counts[element] == max_words), None
    )
    subtree = _descendants(elements, largest)
    return next(
        (
            e
            for e in reversed(landmarks)
            if e in subtree and 2 * word_counts[e] > max_words
        ),
        None,
    )


def _descendants(elements: list[_Element], root: _Element | None) -> set[_Element]:
    subtree = {root} if root else set()
    subtree.update(element for element in elements if element.parent in subtree)
    return subtree
