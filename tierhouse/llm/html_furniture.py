"""Detect boilerplate blocks in an HTML page using only the page structure.

User comments are prose like the article, so text statistics cannot identify them. They are detected
by their markup, their section heading, or their structure: a sequence of entries with bylines.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

from tierhouse.llm.html_blocks import HEADINGS, Block, Element

# Headings of comment or related-content sections in English, German, French and Spanish.
_TRAILING_SECTION_HEADING = re.compile(
    r"""[\W\d]*(
        (readers?'?\ |user\ )?comments|\d\ (comment|replies|responses)|leave\ a\ (comment|reply)
        |related\ (articles|posts|stories)|you\ (may|might)\ also\ like
        |(leser)?kommentare|commentaires|comentarios
    )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
# Maximum heading or byline length and minimum article length, in characters.
_LABEL_LENGTH, _ARTICLE_LENGTH = 60, 200
_COMMENT_TAGS = ("article", "div", "li")


def detect_boilerplate(blocks: Sequence[Block]) -> list[bool]:
    """Flag each block that is part of a menu, footer, notice, comment or similar boilerplate."""
    markup_flags = _flag_by_markup(blocks)
    search_start = _find_article_body_threshold(blocks, markup_flags)
    deltas = [0] * (len(blocks) + 1)
    for start, end in chain(
        _find_trailing_sections(blocks, search_start),
        _find_comment_threads(blocks, search_start),
    ):
        deltas[start] += 1
        deltas[end] -= 1
    return [
        is_flagged or depth > 0
        for is_flagged, depth in zip(markup_flags, accumulate(deltas))
    ]


def _flag_by_markup(blocks: Sequence[Block]) -> list[bool]:
    """Flag blocks as boilerplate based on the tag, role, class or id of an enclosing element.

    Elements containing the main heading and most of the page text are exempt. These are layout
    wrappers, like ``<div class="sidebar-left">`` or a form around the whole page.
    """
    cum_chars = list(
        accumulate((len(block.text) - block.link_chars for block in blocks), initial=0)
    )
    cum_h1_counts = list(
        accumulate((block.element.tag == "h1" for block in blocks), initial=0)
    )
    content_flags = (
        block.element.tag == "h1" or block.element.article is not None
        for block in blocks
    )
    content_start = next(
        (i for i, is_content in enumerate(content_flags) if is_content), None
    )

    def is_wrapper(element: Element) -> bool:
        text_ratio = (cum_chars[element.end] - cum_chars[element.first]) / max(
            cum_chars[-1], 1
        )
        if content_start is None:
            return (
                element.tag == "form"
                and element.end - element.first > 3
                and text_ratio > 0.9
            )
        has_title = cum_h1_counts[element.end] > cum_h1_counts[element.first]
        return text_ratio > 0.5 and (
            has_title or element.first <= content_start < element.end
        )

    candidates = {block.furniture for block in blocks} - {None}
    boilerplate = {candidate for candidate in candidates if not is_wrapper(candidate)}
    return [block.furniture in boilerplate for block in blocks]


def _find_article_body_threshold(
    blocks: Sequence[Block], markup_flags: Sequence[bool]
) -> int:
    """Return the first block index past the title, if any, and the minimum article length."""
    content_indices = [i for i, is_flagged in enumerate(markup_flags) if not is_flagged]
    title_idx = max(
        (i for i in content_indices if blocks[i].element.tag == "h1"), default=-1
    )
    body_length = 0
    for i in content_indices:
        if i > title_idx and len(blocks[i].text) > _LABEL_LENGTH:
            body_length += len(blocks[i].text) - blocks[i].link_chars
            if body_length >= _ARTICLE_LENGTH:
                return i + 1
    return len(blocks)


def _find_trailing_sections(
    blocks: Sequence[Block], search_start: int
) -> Iterator[tuple[int, int]]:
    """Yield block ranges that start with a heading like "3 comments".

    A range ends at the next heading of the same or higher level, or at the end of its section.
    """
    end = search_start
    for start, block in enumerate(blocks):
        heading = block.element
        is_candidate = (
            start >= end
            and heading.tag in HEADINGS
            and len(block.text) <= _LABEL_LENGTH
        )
        if is_candidate and _TRAILING_SECTION_HEADING.fullmatch(block.text):
            section = heading
            while section.parent and section.end == start + 1:
                section = section.parent
            remaining = range(start + 1, section.end)
            boundaries = (
                i for i in remaining if "h1" <= blocks[i].element.tag <= heading.tag
            )
            end = next(boundaries, section.end)
            yield start, end


def _find_comment_threads(
    blocks: Sequence[Block], search_start: int
) -> Iterator[tuple[int, int]]:
    """Yield block ranges of non-article elements containing only bylined entries and a heading.

    Entries must have no section heading, which distinguishes them from page layout columns.
    """
    cum_h2_counts = list(
        accumulate((block.element.tag == "h2" for block in blocks), initial=0)
    )
    entry_sizes_by_thread = defaultdict(list)
    for i in range(search_start, len(blocks) - 1):
        if _is_byline(blocks[i], blocks[i + 1]):
            entry = blocks[i].element
            while entry.end == i + 1 and entry.first == i:
                entry = entry.parent
            has_no_heading = cum_h2_counts[entry.end] == cum_h2_counts[i]
            if entry.first == i and entry.tag in _COMMENT_TAGS and has_no_heading:
                entry_sizes_by_thread[entry.parent].append(entry.end - i)
    for thread, sizes in entry_sizes_by_thread.items():
        in_article = thread.article is not None and thread.article.tag != "main"
        has_only_entries = (
            len(sizes) > 1 and sum(sizes) >= thread.end - thread.first - 1
        )
        if has_only_entries and thread.first >= search_start and not in_article:
            yield thread.first, thread.end


def _is_byline(block: Block, next_block: Block) -> bool:
    """Check whether a block looks like an author or date line: short, not a heading or sentence."""
    return (
        len(block.text) <= min(_LABEL_LENGTH, len(next_block.text))
        and block.element.tag in (*_COMMENT_TAGS, "p", "header", "footer")
        and not block.text.endswith((".", "!", "?"))
    )
