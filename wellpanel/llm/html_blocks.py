"""Parse a web page into a flat list of visible text blocks with structural features."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

BLOCK_TYPE = "struct<text: string, words: int, link_density: double, heading_level: int, zone: int>"

# HTML tags, grouped by how they affect text flow.
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PARAGRAPH_TAGS = {"address", "blockquote", "p", "pre"}
_ITEM_TAGS = {"dd", "dt", "li", "td", "th"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_ROOT_TAGS = {"", "body", "html"}
_CONTAINER_TAGS = {
    *_ROOT_TAGS,
    "article",
    "center",
    "div",
    "form",
    "header",
    "main",
    "section",
    "td",
}
_OTHER_BLOCK_TAGS = set(
    "caption details dl fieldset figcaption figure hr ol summary table tr ul".split()
)
_BLOCK_TAGS = {
    *_HEADING_LEVELS,
    *_PARAGRAPH_TAGS,
    *_ITEM_TAGS,
    *_BOILERPLATE_TAGS,
    *_CONTAINER_TAGS,
    *_OTHER_BLOCK_TAGS,
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)

# Keywords in class, id or role attributes that indicate an element's purpose.
_BOILERPLATE_NAMES = (
    "ad adsbygoogle advert advertisement advertising aside banner breadcrumb comment complementary consent contentinfo "
    "cookie copyright dialog discussion disqus foot footer gdpr login masthead menu modal nav navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond search share sharing side signup "
    "social sponsor sponsored subscribe toolbar topbar widget"
).split()
_BOILERPLATE_NAME_PATTERN = re.compile(
    f"(?:main|side|site|sub|top)?(?:{'|'.join(_BOILERPLATE_NAMES)})s?(?:bar|box|list|slot)?"
)
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}
# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![^\s_-])(?:category|has|no|tag|with)[_-]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python's int() raises on strings with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Content score (``_Element.claim``): how strongly markup signals main content. A class name alone scores 1.
_CONTENT_TAG_SCORES = {"main": 2, "article": 3}
# Weight for text in a container with the page title, so that long comments do not outweigh a short article.
_TITLE_BONUS = 10


class Zone(IntEnum):
    """The page region of a block, ordered from least to most likely to be main content."""

    FURNITURE = 0
    BESIDE_CONTENT = 1
    BESIDE_CLUSTER = 2
    UNSTRUCTURED = 3
    CLUSTER = 4
    ARTICLE = 5


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    is_block: bool = True
    invisible: bool = False
    linked: bool = False
    furniture: bool = False
    header: bool = False
    claim: int = 0
    holds_title: bool = False
    all_blocks: int = 0
    all_chars: int = 0
    own_chars: int = 0
    in_cluster: bool = False


def page_blocks(html: str) -> list[tuple]:
    """Return a page's blocks in document order, as ``BLOCK_TYPE`` tuples. Malformed HTML is parsed leniently."""
    parser = _BlockParser()
    # The space terminates a trailing character reference. Closing the parser would emit a truncated tag as text.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html) + " ")
    parser.end_block()
    _mark_boilerplate(parser.elements)
    has_cluster = _mark_content_cluster(parser.elements, parser.blocks)
    candidates = [
        elem
        for _, link_density, elem in parser.blocks
        if link_density < 1 and not elem.furniture
    ]
    clustered = [elem for elem in candidates if has_cluster and elem.in_cluster]
    titles = [
        elem
        for elem in clustered
        if elem.tag == "h1" and (elem.claim or not elem.header)
    ]
    # Teasers and user comments often use <article> too, so a title in the cluster overrides content scores elsewhere.
    best_score = max((elem.claim for elem in titles or candidates), default=0)

    def classify_zone(elem: _Element) -> Zone:
        if elem.furniture or (
            elem.header
            and not (elem.tag in _HEADING_LEVELS and (elem.claim or elem.in_cluster))
        ):
            return Zone.FURNITURE
        if titles and not elem.in_cluster:
            return Zone.FURNITURE if elem.tag == "h1" else Zone.BESIDE_CLUSTER
        if elem.claim < best_score:
            return Zone.BESIDE_CONTENT
        if elem.claim == _CONTENT_TAG_SCORES["article"]:
            return Zone.ARTICLE
        if not has_cluster:
            return Zone.UNSTRUCTURED
        return Zone.CLUSTER if elem.in_cluster else Zone.BESIDE_CLUSTER

    return [
        (
            text,
            text.count(" ") + 1,
            link_density,
            _HEADING_LEVELS.get(elem.tag, 0),
            classify_zone(elem),
        )
        for text, link_density, elem in parser.blocks
    ]


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag (``furniture``) to descendants.

    Wrappers around both the title and the article, such as a form or a "sidebar-layout", are not boilerplate.
    """
    for elem in reversed(elements[1:]):
        elem.parent.all_blocks += elem.all_blocks
        elem.parent.all_chars += elem.all_chars
        elem.parent.holds_title |= elem.holds_title
    for elem in elements[1:]:
        contains_article = (
            elem.tag in _CONTENT_TAG_SCORES
            or 2 * elem.all_chars > elements[0].all_chars
        )
        is_wrapper = (
            elem.holds_title and contains_article and elem.tag not in _BOILERPLATE_TAGS
        )
        elem.furniture = elem.parent.furniture or (elem.furniture and not is_wrapper)


def _mark_content_cluster(
    elements: list[_Element], blocks: list[tuple[str, float, _Element]]
) -> bool:
    """Mark the container with the most non-link text of its own, and return whether it is a distinct page region.

    The cluster expands to a parent or grandparent that contains the title or is marked up as content, and then to
    any enclosing article.
    """
    for text, link_density, elem in blocks:
        if not (elem.furniture or elem.header):
            elem.own_chars += round(len(text) * (1 - link_density))
    for elem in reversed(elements[1:]):
        if elem.tag not in _CONTAINER_TAGS or (
            elem.all_blocks == 1 and elem.parent.tag not in _ROOT_TAGS
        ):
            elem.parent.own_chars += elem.own_chars
    best = max(
        elements,
        key=lambda elem: elem.own_chars
        * (_TITLE_BONUS if _is_titled_container(elem) else 1),
    )
    candidates = filter(None, (best, best.parent, best.parent and best.parent.parent))
    cluster = next(
        (
            e
            for e in candidates
            if _is_titled_container(e) or (e.parent and e.claim > e.parent.claim)
        ),
        best,
    )
    while cluster.parent and cluster.parent.claim == _CONTENT_TAG_SCORES["article"]:
        cluster = cluster.parent
    cluster.in_cluster = True
    for elem in elements[1:]:
        elem.in_cluster |= elem.parent.in_cluster
    return cluster.all_blocks < len(blocks) or cluster.claim > 0


def _is_titled_container(elem: _Element) -> bool:
    return (
        elem.holds_title
        and elem.all_blocks > 1
        and not elem.header
        and elem.tag not in _ROOT_TAGS
    )


class _BlockParser(HTMLParser):
    """Collects all ``elements``, and the ``blocks`` as (text, link density, enclosing block element)."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("", None)]
        self.blocks: list[tuple[str, float, _Element]] = []
        self._open, self._open_blocks = self.elements.copy(), self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._inside_widget():
            self.handle_endtag("p")
            if tag in _ITEM_TAGS and self._open_blocks[-1].tag in _ITEM_TAGS:
                self.handle_endtag(self._open_blocks[-1].tag)
            self.end_block()
        if tag == "a":
            self.handle_endtag("a")
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            elem = self._element(tag, {name: value or "" for name, value in attrs})
            self.elements.append(elem)
            self._open.append(elem)
            self._open_tags[tag] += 1
            if elem.is_block:
                self._open_blocks.append(elem)

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            # A misnested inline end tag does not close blocks opened after its start tag.
            if (
                self._open[-1].tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _INVISIBLE_TAGS
                and tag != "a"
            ):
                return
            if self._open[-1].is_block:
                self.end_block()
                self._open_blocks.pop()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].invisible and (self._pieces or data.strip()):
            self._pieces.append(data)
            if self._open[-1].linked:
                self._linked_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush the buffered text as a block."""
        if self._pieces:
            words = "".join(self._pieces).split()
            text = " ".join(words)
            elem = self._open_blocks[-1]
            self.blocks.append(
                (text, self._linked_chars / (len(text) - len(words) + 1), elem)
            )
            elem.all_blocks += 1
            elem.all_chars += len(text)
            self._pieces, self._linked_chars = [], 0

    def _inside_widget(self) -> bool:
        return self._open[-1].invisible and any(
            self._open_tags[tag] for tag in _INVISIBLE_TAGS
        )

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        names = set()
        is_hidden = tag in _INVISIBLE_TAGS
        if attributes:
            # A heading's id usually repeats its text, and syntax-highlighted code has classes such as "comment".
            if (
                tag not in _HEADING_LEVELS
                and tag not in _ROOT_TAGS
                and not self._open_tags["pre"]
            ):
                attr_text = " ".join(
                    attributes.get(name, "") for name in ("class", "id", "role")
                )
                names = set(
                    map(
                        str.lower,
                        _NAME_TOKEN_PATTERN.findall(
                            _MODIFIER_CLASS_PATTERN.sub("", attr_text)
                        ),
                    )
                )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or any(map(_BOILERPLATE_NAME_PATTERN.fullmatch, names))
        )
        content_score = _CONTENT_TAG_SCORES.get(
            tag, int(not names.isdisjoint(_CONTENT_NAMES))
        )
        return _Element(
            tag,
            parent,
            is_block=(tag in _BLOCK_TAGS or (is_boilerplate and not self._pieces))
            and not self._inside_widget(),
            invisible=parent.invisible or is_hidden,
            linked=parent.linked or (tag == "a" and "href" in attributes),
            furniture=is_boilerplate,
            header=parent.header or tag == "header" or "header" in names,
            claim=max(parent.claim, content_score if tag in _CONTAINER_TAGS else 0),
            holds_title=tag in ("h1", "main"),
        )
