"""Split HTML into text blocks and record each block's position in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

ARTICLE, CHROME = "article", "chrome"

# Block-level elements, void elements (no end tag), and elements never rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements implicitly closed by each start tag. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar "
    "topbar trending widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASSES = re.compile(r"(?<![\w-])(?:has|no|with|tag|category)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# A boilerplate element is treated as a page wrapper if it contains an h1, at least this many
# non-link characters, and at least half of the page's non-link text.
_FRAME_CHARS = 200


class TextBlock(NamedTuple):
    """A contiguous run of text between block element boundaries."""

    text: str
    tag: str
    link_share: float
    region: str | None
    """`CHROME` or `ARTICLE`, if it can be inferred from the markup."""
    steps: int
    """The tree distance from the previous block."""
    sibling: int | None
    """The index of the previous block in the same container."""


@dataclass(slots=True)
class _Element:
    """An open element and the state it inherits from its ancestors."""

    tag: str
    number: int
    block: _Element | None = None
    """The nearest block-level ancestor, or None if this element is itself a block."""
    container: int = 0
    depth: int = 0
    chrome: int = 0
    """The `number` of the innermost enclosing boilerplate element, or zero if there is none."""
    in_article: bool = False
    in_lead: bool = False
    in_link: bool = False
    unseen: bool = False

    @property
    def block_tag(self) -> str:
        return (self.block or self).tag


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [_Element("html", 0)]
        self.open_tags = Counter()
        self.elements = self.lowest = 0
        self.parts: list[tuple[str, _Element]] = []
        self.found: list[tuple[str, float, _Element, int]] = []

    def end_block(self) -> None:
        if not self.parts:
            return
        parts, self.parts = self.parts, []
        if text := " ".join("".join([part for part, _ in parts]).split()):
            lengths = [len(part.strip()) for part, _ in parts]
            link_chars = sum(
                length
                for length, (_, element) in zip(lengths, parts)
                if element.in_link
            )
            main_element = parts[lengths.index(max(lengths))][1]
            self.found.append(
                (text, link_chars / sum(lengths), main_element, self.lowest)
            )
            self.lowest = main_element.depth

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if is_block := tag in _BLOCK_TAGS and not self.open[-1].unseen:
            self.end_block()
        if tag in _BLOCK_TAGS and (is_block or not self.open[-1].block):
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self.open[-1].block_tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in tags_to_close
            ):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self.open.append(self._child(self.open[-1], tag, dict(attrs), is_block))
            self.open_tags[tag] += 1

    def _child(
        self, parent: _Element, tag: str, attributes: dict, is_block: bool
    ) -> _Element:
        self.elements += 1
        keywords = set()
        is_hidden = parent.unseen or tag in _NON_TEXT_TAGS
        if attributes and tag not in ("html", "body"):
            if names := " ".join(
                filter(None, map(attributes.get, ("class", "id", "role")))
            ):
                keywords = set(
                    map(str.lower, _NAME_PARTS.findall(_STATE_CLASSES.sub("", names)))
                )
            style = attributes.get("style")
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(style and _HIDDEN_STYLE.search(style))
            )
        boilerplate_hints = keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
        is_article_header = parent.in_article and boilerplate_hints == {"header"}
        is_boilerplate = (
            boilerplate_hints and not is_article_header and tag not in HEADING_TAGS
        )
        parent_block = parent.block or parent
        return _Element(
            tag,
            self.elements,
            block=None if is_block else parent_block,
            container=parent_block.number if is_block else parent.container,
            depth=parent.depth + is_block,
            chrome=self.elements if is_boilerplate else parent.chrome,
            in_article=parent.in_article
            or not boilerplate_hints
            and bool(_ARTICLE_KEYWORDS & (keywords | {tag})),
            in_lead=parent.in_lead or is_article_header,
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            unseen=is_hidden,
        )

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            element = self.open.pop()
            self.open_tags[element.tag] -= 1
            if not element.block:
                self.end_block()
                self.lowest = min(self.lowest, element.depth - 1)
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append((data, self.open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a comment, as browsers do. Older `HTMLParser` versions raise instead."""
        return self.parse_bogus_comment(i, report)


def extract_text_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order, tolerating malformed input.

    Within an article's header, only headings count as article content.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    char_counts = Counter()
    for text, link_share, element, _ in parser.found:
        char_counts[element.chrome] += len(text) * (1 - link_share)
    ids_with_h1 = {
        element.chrome for _, _, element, _ in parser.found if element.block_tag == "h1"
    }
    wrapper_ids = {0} | {
        element_id
        for element_id in ids_with_h1
        if char_counts[element_id] >= max(_FRAME_CHARS, char_counts.total() / 2)
    }

    blocks = []
    last_index_by_container = {}
    prev_depth = 0
    for index, (text, link_share, element, min_depth) in enumerate(parser.found):
        tag = element.block_tag
        is_boilerplate = (
            element.chrome not in wrapper_ids
            or element.in_lead
            and tag not in HEADING_TAGS
        )
        region = CHROME if is_boilerplate else ARTICLE if element.in_article else None
        tree_distance = prev_depth + element.depth - 2 * min_depth
        prev_depth = element.depth
        blocks.append(
            TextBlock(
                text,
                tag,
                link_share,
                region,
                tree_distance,
                last_index_by_container.get(element.container),
            )
        )
        last_index_by_container[element.container] = index
    return blocks
