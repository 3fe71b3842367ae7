"""Main text extraction from web pages using two-pass block classification (Pomikalek, 2011).

The first pass classifies each block independently by length, link density and stop word density:
prose has many stop words, while lists and labels have few. The second pass resolves short or
ambiguous blocks using their nearest good or bad neighbours.

Semantic markup adjusts the rules when present. Boilerplate blocks (menus, footers, comments, etc.)
are bad. Within the article, blocks with few stop words are ambiguous rather than bad, and the
article boundaries count as good neighbours.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tierhouse.llm.html_blocks import HEADINGS, Block, Element, split_blocks
from tierhouse.llm.html_furniture import detect_boilerplate
from tierhouse.llm.rows import unwrap_columns, wrap_columns
from tierhouse.llm.runtime import configure_workers

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by can for from had has have he her his i if in is it its not of on
    or she that the their there they this to was we were which will with would you
    aber als am auch auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit
    nach nicht sich sie sind und von war wie wir zu zum
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour
    que qui se son sont sur un une
    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())

# Minimum fraction of a page's prose in a marked article, and its maximum distance in blocks from
# a preceding title.
_FAIR_SHARE, _BLOCKS_UNDER_TITLE = 0.25, 3


class BlockLabel(Enum):
    """First-pass classification of a block. Only ``GOOD`` and ``BAD`` are conclusive."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text``, the main text of each row's full ``html``, and its length ``n_chars``.

    Existing columns with these names are replaced. Null pages, empty pages and pages without main
    text yield an empty string. Malformed markup is parsed on a best-effort basis. Rows are
    processed independently without a shuffle, so duplicate rows get the same text and empty input
    produces empty output.
    """
    configure_workers(pages.sparkSession)

    @arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        html_pages = (
            (page.as_py() or b"").decode(errors="replace") for page in documents
        )
        return pa.array(
            [extract_main_text(page, rules) for page in html_pages], pa.string()
        )

    wrapped = wrap_columns(
        pages, text=extract(col("html").cast("string").cast("binary"))
    )
    return unwrap_columns(
        wrapped, text=col("text"), n_chars=F.length("text").cast("long")
    )


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks in document order, separated by blank lines."""
    blocks = split_blocks(html)
    boilerplate_mask = detect_boilerplate(blocks)
    initial_labels = [
        BlockLabel.BAD if is_boilerplate else classify_block(block, rules)
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    ]
    article = _find_article(blocks, initial_labels, boilerplate_mask)
    if article is None:
        content_blocks = _select_by_context(blocks, initial_labels, BlockLabel.BAD)
    else:
        article_indices = [
            i for i in range(article.first, article.end) if not boilerplate_mask[i]
        ]
        labels = [
            _reclassify_in_article(blocks[i], initial_labels[i], rules)
            for i in article_indices
        ]
        content_blocks = _select_by_context(
            [blocks[i] for i in article_indices], labels, BlockLabel.GOOD
        )
    return "\n\n".join(block.text for block in content_blocks)


def classify_block(block: Block, rules: BlockRules) -> BlockLabel:
    """Classify a block independently of its neighbours (first pass)."""
    length = len(block.text)
    is_copyright = "©" in block.text[: rules.short_length]
    if is_copyright or block.link_chars > rules.max_link_density * length:
        return BlockLabel.BAD
    if length < rules.short_length:
        return BlockLabel.SHORT
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and length > rules.long_length:
        return BlockLabel.GOOD
    return (
        BlockLabel.NEAR_GOOD
        if stop_density >= rules.low_stop_density
        else BlockLabel.BAD
    )


def _reclassify_in_article(
    block: Block, label: BlockLabel, rules: BlockRules
) -> BlockLabel:
    """Relabel a block inside an article, where only high link density makes it bad.

    Tables, code and text in other languages are left for the second pass to resolve.
    """
    if (
        label is BlockLabel.BAD
        and block.link_chars <= rules.max_article_link_density * len(block.text)
    ):
        return (
            BlockLabel.SHORT
            if len(block.text) < rules.short_length
            else BlockLabel.NEAR_GOOD
        )
    return (
        BlockLabel.NEAR_GOOD
        if block.element.tag == "h1" and label is not BlockLabel.GOOD
        else label
    )


def _select_by_context(
    blocks: Sequence[Block], labels: Sequence[BlockLabel], boundary_label: BlockLabel
) -> Iterator[Block]:
    """Resolve ambiguous labels from their neighbours and return the good blocks (second pass).

    A near-good block needs one good neighbour. A short block needs two, or one that is structurally
    related: the short block is its heading, or is text of the same kind in the same parent element.
    """
    if BlockLabel.GOOD not in labels:
        labels = [
            BlockLabel.GOOD if label is BlockLabel.NEAR_GOOD else label
            for label in labels
        ]
    for ambiguous_label in (BlockLabel.NEAR_GOOD, BlockLabel.SHORT):
        is_resolved = [label in (BlockLabel.GOOD, BlockLabel.BAD) for label in labels]
        prev_resolved = _nearest(is_resolved, range(len(labels)))
        next_resolved = _nearest(is_resolved, range(len(labels))[::-1])
        updated_labels = list(labels)
        for i, label in enumerate(labels):
            if label is ambiguous_label:
                neighbours = (prev_resolved[i], next_resolved[i])
                good_neighbours = [
                    j
                    for j in neighbours
                    if (boundary_label if j is None else labels[j]) is BlockLabel.GOOD
                ]
                is_content = len(good_neighbours) >= (
                    1 if label is BlockLabel.NEAR_GOOD else 2
                ) or any(
                    _belongs_with(blocks[i], blocks[j], j > i)
                    for j in good_neighbours
                    if j is not None
                )
                updated_labels[i] = BlockLabel.GOOD if is_content else BlockLabel.BAD
        labels = updated_labels
    return (block for block, label in zip(blocks, labels) if label is BlockLabel.GOOD)


def _nearest(is_resolved: Sequence[bool], scan_order: range) -> list[int | None]:
    """Return, for each block, the index of the last resolved block before it in ``scan_order``."""
    nearest = [None] * len(is_resolved)
    last_resolved = None
    for i in scan_order:
        nearest[i] = last_resolved
        last_resolved = i if is_resolved[i] else last_resolved
    return nearest


def _belongs_with(block: Block, neighbour: Block, precedes_neighbour: bool) -> bool:
    element = block.element
    if element.tag in HEADINGS:
        return precedes_neighbour
    if element.tag == "li":
        element = element.parent.container
    elif element.tag not in ("p", "blockquote", "pre"):
        return element is neighbour.element
    return element.parent is neighbour.element.parent


def _find_article(
    blocks: Sequence[Block],
    labels: Sequence[BlockLabel],
    boilerplate_mask: Sequence[bool],
) -> Element | None:
    """Return the element containing the article, or None if the markup does not identify one.

    This is the marked article with the most prose or, failing that, the smallest ancestor of the
    main heading that contains a large enough fraction of the prose.
    """
    weights = [
        (
            0
            if is_boilerplate
            else (len(block.text) - block.link_chars)
            * (1 if label is BlockLabel.BAD else 4)
        )
        for block, label, is_boilerplate in zip(blocks, labels, boilerplate_mask)
    ]
    prefix_sums = list(accumulate(weights, initial=0))

    def prose_ratio(element: Element) -> float:
        return (prefix_sums[element.end] - prefix_sums[element.first]) / max(
            prefix_sums[-1], 1
        )

    content_elements = [
        block.element
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
        if not is_boilerplate
    ]
    headings = [element for element in content_elements if element.tag == "h1"]
    title = min(headings, key=lambda heading: heading.article is None, default=None)
    if title and title.article and title.article.end - title.article.first > 1:
        is_article_tag = title.article.tag == "article"
        return (
            title.article
            if is_article_tag
            else _find_heading_container(
                title, prose_ratio(title.article) / 2, prose_ratio
            )
        )

    candidates = dict.fromkeys(
        element.article for element in content_elements if element.article
    )
    if (
        candidates
        and prose_ratio(best := max(candidates, key=prose_ratio)) >= _FAIR_SHARE
    ):
        while best.parent.article and best.tag != "article":
            best = best.parent.article
        follows_title = title and 0 <= best.first - title.first <= _BLOCKS_UNDER_TITLE
        if best.tag == "article" or not follows_title:
            is_ambiguous = (
                sum(map(prose_ratio, candidates)) - prose_ratio(best) >= _FAIR_SHARE
            )
            return None if is_ambiguous else best
    container = title and _find_heading_container(title, 0.5, prose_ratio)
    return (
        container
        if container and container.end - container.first < len(blocks)
        else None
    )


def _find_heading_container(
    title: Element, min_ratio: float, prose_ratio: Callable[[Element], float]
) -> Element | None:
    """Find a heading's smallest ancestor with other blocks and at least ``min_ratio`` of the prose."""
    element = title
    while element and (
        prose_ratio(element) < min_ratio or element.end - element.first < 2
    ):
        element = element.parent
    while (
        element and element.tag in ("header", "hgroup", "section") and element.article
    ):
        if element is element.article:
            break
        element = element.parent
    return element
