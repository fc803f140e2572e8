"""Parse HTML into leaf blocks: runs of text uninterrupted by block-level elements."""

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body button center details dialog div fieldset footer form header hgroup hr legend main "
    "menu nav section summary".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Landmarks: tags and class, id or role keywords that identify article content or boilerplate.
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate keywords in compound names such as "topnav" or "commentlist".
_BOILERPLATE_COMPOUND = re.compile(
    r"(?:bottom|left|main|page|right|site|sub|top|user)?"
    r"(?:ads?|advert(?:s|ising)?|banner|comments?|cookies?|footer|menu|nav|notices?|share|sidebar)"
    r"(?:area|banner|bar|block|box|form|links|list|notice|slot|unit|wrap|wrapper)?"
)
LANDMARK_TAGS = _ARTICLE_TAGS | _BOILERPLATE_TAGS

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" describe a wrapper's context or topic, not its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with context inherited from its ancestors. Spans blocks ``first`` to ``stop - 1``."""

    tag: str
    number: int = 0
    classes: str = ""
    parent: "Element | None" = None
    ancestor_tags: frozenset[str] = frozenset()
    landmark: str | None = None
    container: "Element | None" = None
    first: int = 0
    stop: int = 0

    def upwards(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent

    def holds(self, *block_indices: int) -> bool:
        return all(self.first <= index < self.stop for index in block_indices)

    def landmark_of_child(self, tag: str, names: str, is_wrapper: bool) -> str | None:
        """Classify a child as ``article``, ``heading`` (article header), ``chrome`` (boilerplate) or None (unknown)."""
        words = (
            {
                word.lower()
                for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
            }
            if names
            else set()
        )
        boilerplate_hints = {
            word
            for word in words
            if word in _BOILERPLATE_WORDS or _BOILERPLATE_COMPOUND.fullmatch(word)
        }
        boilerplate_hints = (
            ({tag} & _BOILERPLATE_TAGS) - {"form"}
            if is_wrapper
            else boilerplate_hints | ({tag} & _BOILERPLATE_TAGS)
        )
        if tag == "body":
            return None
        if tag == "main" or (
            tag == "article" and not boilerplate_hints and "form" in self.ancestor_tags
        ):
            return "article"
        if self.landmark in ("article", "heading") and boilerplate_hints == {"header"}:
            return "heading"
        if boilerplate_hints:
            return "chrome"
        return self.landmark or (
            "article" if tag in _ARTICLE_TAGS or words & _ARTICLE_WORDS else None
        )


@dataclass(slots=True)
class Block:
    text: str
    linked_chars: int
    element: Element
    is_in_title: bool

    @property
    def landmark(self) -> str | None:
        """``article``, ``chrome`` or None if unknown. Within an article header, only headings count as ``article``."""
        if self.element.landmark == "heading":
            return "article" if self.is_heading else "chrome"
        return self.element.landmark

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS

    @property
    def has_full_stop(self) -> bool:
        return self.text[-1] in ".!?。"

    @property
    def unlinked_chars(self) -> int:
        return len(self.text) - self.linked_chars

    @property
    def is_link(self) -> bool:
        return self.linked_chars >= self.unlinked_chars

    @property
    def is_paragraph(self) -> bool:
        return self.has_full_stop and not self.is_heading and not self.is_link


def leaf_blocks(html: str, wrappers: Container[int] = ()) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed. Accepts malformed HTML.

    Elements whose indices are in ``wrappers`` are not marked as boilerplate by their class, id, role or ``form`` tag.
    """
    parser = _BlockParser(wrappers)
    # The standard parser rejects unknown marked sections, which browsers skip like comments.
    parser.feed(html.replace("<![", "<!_"))
    parser.close()
    _assign_containers(parser.elements, parser.blocks)
    return parser.blocks


def _assign_containers(elements: list[Element], blocks: list[Block]) -> None:
    """Assign each element its container: the nearest element that groups blocks.

    Prose markup and wrappers around a single heading are not containers. Siblings that have matching markup and
    contain only paragraphs share one container, represented by the first sibling.
    """
    root, *descendants = elements
    root.container, containers_by_signature = root, {}
    paragraphs_before = [0, *accumulate(block.is_paragraph for block in blocks)]
    for element in descendants:
        num_blocks, element.container = (
            element.stop - element.first,
            element.parent.container,
        )
        if not num_blocks or (
            element.tag in _PROSE_TAGS and (element.tag != "td" or num_blocks == 1)
        ):
            continue
        first_block = blocks[element.first]
        is_trivial_wrapper = num_blocks == 1 and (
            first_block.element is element or first_block.is_heading
        )
        if is_trivial_wrapper and element.landmark == element.parent.landmark:
            continue
        element.container = element
        only_paragraphs = (
            paragraphs_before[element.stop] - paragraphs_before[element.first]
            == num_blocks
        )
        if only_paragraphs and (element.classes or num_blocks == 1):
            signature = (
                element.parent,
                element.tag,
                element.classes,
                element.landmark,
                first_block.element.tag,
            )
            element.container = containers_by_signature.setdefault(signature, element)


class _BlockParser(HTMLParser):
    def __init__(self, wrappers: Container[int]):
        super().__init__()
        self.blocks: list[Block] = []
        self._element = Element("html")
        self.elements = [self._element]
        self._wrappers = wrappers
        self._title = ""
        self._open: list[tuple[str, bool]] = []
        self._open_tags = Counter()
        self._hiding = 0
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
            while tag != "br" and (
                self._element.tag == "p"
                or self._element.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.handle_endtag(self._element.tag)
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        hidden = tag in _SKIPPED_TAGS or (
            tag not in ("html", "body") and _is_hidden(attributes)
        )
        self._open.append((tag, hidden))
        self._open_tags[tag] += 1
        self._hiding += hidden
        if tag in _BLOCK_TAGS:
            self._enter(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, hidden = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._hiding -= hidden
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                self._element.stop = len(self.blocks)
                self._element = self._element.parent

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._open_tags["a"] else 0
            self._after_break = self._after_break and data.isspace()
        elif self._open_tags["title"] and not self._open_tags["svg"]:
            self._title = self._title or " ".join(data.split())

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, discard the incomplete markup.
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_block()
        for element in self._element.upwards():
            element.stop = len(self.blocks)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent, index = self._element, len(self.elements)
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        landmark = parent.landmark_of_child(tag, names, index in self._wrappers)
        classes = attributes.get("class", "")
        ancestor_tags = parent.ancestor_tags | {tag}
        self._element = Element(
            tag, index, classes, parent, ancestor_tags, landmark, first=len(self.blocks)
        )
        self.elements.append(self._element)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            # The page title is typically the headline with the site name as a prefix or suffix.
            is_in_title = self._title.startswith(text) or self._title.endswith(text)
            self.blocks.append(
                Block(text, self._linked_chars, self._element, is_in_title)
            )
        self._pieces, self._linked_chars, self._after_break = [], 0, False


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))
    )
