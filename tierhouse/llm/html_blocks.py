"""Split an HTML page into text blocks annotated with markup metadata."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = HEADINGS | _name_set(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul"""
)
# Void elements, which have no end tag.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Elements whose content is never body text.
_SKIPPED_TAGS = _name_set(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video"""
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav search")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer discussion foot footer gdpr legal login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond responses share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget"""
)
# Tags, roles and names that indicate article content. Names must match an entire class or id.
_ARTICLE_TAGS = _name_set("article main")
_ARTICLE_NAME = re.compile(
    r"(article|entry|post|story)([-_]*(body|content|text))?|main[-_]?content"
)

# Modifier classes, like ``tag-social`` or ``has-comments``, describe a topic or state, not a role.
_MODIFIER = re.compile(r"(?<!\S)(category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the half-open range of block indices ``[first, end)``."""

    tag: str
    parent: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    unread: bool = False
    link: bool = False
    first: int = 0
    end: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block boundaries and its innermost enclosing block-level element.

    ``furniture`` is a boilerplate element, possibly inline. It is set only if all of the text is
    inside such elements.
    """

    text: str
    link_chars: int
    element: Element
    furniture: Element | None


def split_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    """Tracks open elements, tolerating missing and unmatched end tags as a browser does."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.container = root
        self.blocks: list[Block] = []
        self._open, self._open_tags = [root], Counter()
        self._start_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._texts.append(" ")
            self._after_break = True
        elif tag == "br" or tag in _BLOCK_TAGS:
            if not self._open[-1].unread:
                self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._open[-1].container.tag
            ) == "p" or open_tag in tags_to_close:
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unread:
            return
        self._texts.append(data)
        if data.isspace():
            return
        self._after_break = False
        self._marks.append(element.furniture)
        if element.link:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment start, as browsers do, since HTML has no marked sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        element = Element(
            tag, parent, parent.container, parent.article, parent.furniture
        )
        element.first = len(self.blocks)
        element.link = parent.link or tag == "a" and "href" in attributes
        element.unread = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        role = attributes.get("role")
        words = {
            word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", class_and_id))
        }
        has_boilerplate_hint = role in _BOILERPLATE_ROLES or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        has_boilerplate_hint = (
            has_boilerplate_hint or "header" in words and not parent.article
        )
        if tag not in _BLOCK_TAGS:
            if has_boilerplate_hint and parent.container.tag != "pre":
                element.furniture = element
            return element

        element.container = element
        if tag in ("html", "body"):
            return element
        if (
            has_boilerplate_hint
            or tag in _BOILERPLATE_TAGS
            or tag == "header"
            and not parent.article
        ):
            element.furniture = element
        if (
            tag in _ARTICLE_TAGS
            or role in _ARTICLE_TAGS
            or attributes.get("itemprop") == "articleBody"
            or any(map(_ARTICLE_NAME.fullmatch, class_and_id.lower().split()))
        ):
            element.article = element
        return element

    def _close_innermost(self) -> str:
        element = self._open[-1]
        if element.container is element and not element.unread:
            self._end_block()
        element.end = len(self.blocks)
        self._open.pop()
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            boilerplate = None if None in self._marks else self._marks[0]
            self.blocks.append(
                Block(text, self._link_chars, self._open[-1].container, boilerplate)
            )
        self._start_block()

    def _start_block(self) -> None:
        self._texts, self._marks, self._link_chars, self._after_break = [], [], 0, False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
