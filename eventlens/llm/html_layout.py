"""Classify a page's blocks by their position relative to its headline and main content."""

import re
from collections import Counter

from eventlens.llm.html_blocks import Block, Element, leaf_blocks

# Score multipliers for the container directly after the headline, indexed by its paragraph count (0, 1, 2, 3 or more).
# A single paragraph there may be just a summary; several indicate the article, however long the comment section is.
_INITIAL_ANCESTOR_WEIGHTS = (1, 1, 3, 9)

_STORY_CONTAINER_PATTERN = re.compile("article|entry|post|story")


def extract_page_blocks(html: str) -> list[Block]:
    """Extract leaf blocks, treating a form or chrome-like wrapper as content if it has the headline and most text."""
    blocks = leaf_blocks(html)
    if any(block.landmark == "article" for block in blocks):
        return blocks
    story = Layout(blocks, with_landmarks=False).story
    wrappers = (
        [element for element in story.upwards() if element.landmark == "chrome"]
        if story
        else []
    )
    if wrappers and 2 * _count_unlinked_chars(
        blocks[wrappers[-1].first : wrappers[-1].stop]
    ) > _count_unlinked_chars(blocks):
        return leaf_blocks(html, {element.number for element in wrappers})
    return blocks


class Layout:
    """Page layout: ``core`` is the container with the most non-link text; ``story`` encloses it and ``headline``."""

    def __init__(self, blocks: list[Block], with_landmarks: bool = True):
        self._blocks = blocks
        eligible = {
            i: block
            for i, block in enumerate(blocks)
            if not with_landmarks or block.landmark != "chrome"
        }
        paragraphs = {
            i: block.element.container
            for i, block in eligible.items()
            if block.is_paragraph
        }
        self._n_paragraphs = Counter(paragraphs.values())
        scores = Counter()
        for block in eligible.values():
            scores[block.element.container] += block.unlinked_chars
        self.headline = _find_headline(eligible)
        self.story = None
        if self.headline is not None:
            lead_index = next((i for i in paragraphs if i > self.headline), None)
            if lead_index is not None and blocks[self.headline].element.container.holds(
                lead_index
            ):
                scores[paragraphs[lead_index]] *= _INITIAL_ANCESTOR_WEIGHTS[
                    min(self._n_paragraphs[paragraphs[lead_index]], 3)
                ]
        self.core = max(scores, key=scores.get, default=None)
        self._is_inside = {None: False, self.core: True}
        body = [
            i
            for i, block in eligible.items()
            if block.element.container is self.core and not block.is_heading
        ]
        if body and self.headline is not None and self._heads(body[0]):
            ancestors = [
                element
                for element in self.core.upwards()
                if element.holds(self.headline, body[0], body[-1])
            ]
            story_candidates = (
                element
                for element in ancestors
                if _STORY_CONTAINER_PATTERN.search(f"{element.tag} {element.classes}")
            )
            self.story = next(story_candidates, ancestors[0])

    def place(self, index: int) -> str:
        """Label a block ``headline``, ``core``, ``under_core``, ``like_core``, ``outside`` or ``beyond_story``."""
        element = self._blocks[index].element
        container = element.container
        if self.story and index == self.headline:
            return "headline"
        if container is self.core:
            return "core"
        if self.core is None:
            return "outside"
        if self._is_under_core(container):
            return "under_core"
        is_in_story = self.story and self.story.holds(index)
        is_subheading = (
            is_in_story and index > self.headline and self._blocks[index].is_heading
        )
        is_sibling_section = (
            container.tag == "section" and container.parent is self.core.parent
        )
        if is_sibling_section or (is_subheading and element.parent is self.core.parent):
            return "like_core"
        is_beyond_story = (
            self.story and not is_in_story and self._n_paragraphs[container] < 2
        )
        return "beyond_story" if is_beyond_story else "outside"

    def _heads(self, body_start: int) -> bool:
        """Return whether the headline belongs to the body at block ``body_start``, rather than being the site name."""
        headline = self._blocks[self.headline]
        between = self._blocks[self.headline + 1 : body_start]
        has_menu = sum(block.is_link for block in between) > 1
        has_other_headline = not headline.landmark and any(
            block.is_heading and block.landmark == "article" for block in between
        )
        return headline.element.container is self.core or not (
            has_menu or has_other_headline
        )

    def _is_under_core(self, container: Element) -> bool:
        path, ancestor = [], container
        while ancestor not in self._is_inside:
            path.append(ancestor)
            ancestor = ancestor.parent and ancestor.parent.container
        self._is_inside.update(dict.fromkeys(path, self._is_inside[ancestor]))
        return self._is_inside[ancestor]


def _find_headline(blocks: dict[int, Block]) -> int | None:
    """Return the index of the longest heading that is an ``h1`` or in the page title. Ties go to the first ``h1``."""
    headings = [
        i
        for i, block in blocks.items()
        if block.element.tag == "h1" or (block.is_heading and block.is_in_title)
    ]
    return max(
        headings,
        key=lambda i: (len(blocks[i].text), blocks[i].element.tag == "h1"),
        default=None,
    )


def _count_unlinked_chars(blocks: list[Block]) -> int:
    return sum(block.unlinked_chars for block in blocks)
