"""Tokenize a web page into tags and text runs, each annotated with its structural context."""

import html
import itertools
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s="']++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
MODIFIER = re.compile(r"(?<![a-z])(category|has|no|tag|with|without)[-_]\S*")

# Tag names grouped by how HTML treats them.
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
PARAGRAPH_TAGS = set("dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
GROUPING_TAGS = set("blockquote dl figure ol table tbody thead tr ul".split())
CONTAINER_TAGS = set("article body div header html main section td th".split())
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS
KNOWN_TAGS = VOID_TAGS | INLINE_TAGS | BLOCK_TAGS
IMPLIED_END_TAGS = set("a dd dt li p td th tr".split())

# Containers that can separate the article from other text. Sections and headers only subdivide it.
LAYOUT_TAGS = set("article div main td th".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# Tags that can hold a list of links, and tags that can hold a single user comment.
LINK_CONTAINER_TAGS = set("div ol section ul".split())
REPLY_TAGS = set("article blockquote div li section".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Boilerplate keywords inside compound names, such as "cookiebar" or "topnav".
BOILERPLATE_COMPOUND = re.compile(
    "^(adbox|adsby|advert|comment(?!ar)|cookie|footer|sidebar)|(banner|footer|menu|nav|sidebar)$"
)
# Keywords that identify the article itself, whose header counts as content.
ENTRY_KEYWORDS = set("article entry post story".split())

# Maximum words in a byline (name and date) and in a link. Longer links are assumed to be unclosed.
BYLINE_WORDS = 8
LINK_WORDS = 60

# Maximum words in a blurb. Longer text outweighs the penalty for a break next to the article.
BLURB_WORDS = 30


class Token(NamedTuple):
    """A tag (``words`` is None) or a text run, starting at ``offset`` in the page.

    ``zone`` is ``furniture`` for boilerplate such as menus and adverts, ``thread`` for user
    comments and ``text`` otherwise. A ``break`` is a synthetic tag inserted before text that the
    layout separates from the preceding text. ``name`` is the name of the tag, or of the element
    enclosing the text. ``text`` is what the token adds to the output.
    """

    offset: int
    zone: str
    name: str
    words: int | None
    text: str


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    announced: bool = False
    linked: bool = False
    in_article: bool = False
    in_entry: bool = False
    headed: bool = False
    titled: bool = False
    has_block: bool = False
    signed: bool = False
    in_thread: bool = False
    words: int = 0
    linked_words: int = 0
    byline_words: int = 0
    replies: int = 0
    reply_words: int = 0
    prose: int = 0
    leads: bool = False
    is_entry: bool = False
    entry: int = 0
    box: int = 0
    nesting: int = 0
    paragraph: str = ""
    zone: str = "text"


def tokenize(page: str) -> list[Token]:
    """Tokenize a page, tolerating malformed markup. Skip HTML comments, scripts and styles."""
    elements, raw_tokens = _read(page)
    _mark_boilerplate(elements)
    _mark_comment_threads(elements)
    runs = _get_text_runs(elements, raw_tokens)
    _mark_layout(elements)
    breaks, tokens = _find_layout_breaks(runs), []
    for i, (offset, element, n_words, text) in enumerate(raw_tokens):
        if i in breaks:
            tokens.append(Token(offset, "break", "other", None, ""))
        name = element.name if element.name in KNOWN_TAGS else "other"
        tokens.append(Token(offset, element.zone, name, n_words, text))
    return tokens


def _read(page: str) -> tuple[list[_Element], list[tuple]]:
    """Return elements in document order and raw tokens ``(offset, element, n_words, text)``."""
    current = _Element("html", None)
    elements, raw_tokens, open_counts, pos = [current], [], defaultdict(int), 0

    def close_element(name: str) -> _Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    while pos < len(page):
        tag = MARKUP.search(page, pos)
        if text := html.unescape(page[pos : tag.start() if tag else None]):
            raw_tokens.append((pos, current, len(text.split()), text))
            current.words += raw_tokens[-1][2]
        if not tag:
            break
        pos, name = tag.end(), (tag[2] or "").lower()
        separator = "" if name in INLINE_TAGS else " "
        if not name:
            continue
        if tag[1]:
            raw_tokens.append(
                (
                    tag.start(),
                    close_element(name) if open_counts[name] else current,
                    None,
                    separator,
                )
            )
        elif name in RAW_TEXT_END_PATTERNS:
            if not tag[3].endswith("/"):
                end_tag = RAW_TEXT_END_PATTERNS[name].search(page, pos)
                pos = end_tag.end() if end_tag else len(page)
        else:
            if name in IMPLIED_END_TAGS and current.name == name:
                close_element(name)
            elif open_counts["p"] and name in BLOCK_TAGS:
                close_element("p")
            element = _create_element(name, tag[3], current)
            elements.append(element)
            raw_tokens.append((tag.start(), element, None, separator))
            if name not in VOID_TAGS and not (tag[3].endswith("/") and name != "a"):
                current = element
                open_counts[name] += 1
    return elements, raw_tokens


def _create_element(name: str, raw_attrs: str, parent: _Element) -> _Element:
    element = _Element(name, parent, headed=name in ("h1", "main"))
    element.in_article = parent.in_article or name in ("article", "main")
    element.in_entry = parent.in_entry or element.in_article
    if name in ("html", "body", "main") or not (raw_attrs or name in BOILERPLATE_TAGS):
        return element

    attributes = {
        key.lower(): "".join(values) for key, *values in ATTRIBUTE.findall(raw_attrs)
    }
    names = MODIFIER.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    parts = set(map(str.lower, NAME_PART.findall(names)))
    boilerplate_hints = {
        part
        for part in parts
        if part in BOILERPLATE_KEYWORDS or BOILERPLATE_COMPOUND.search(part)
    }
    boilerplate_hints |= BOILERPLATE_TAGS & {name}
    element.in_entry |= bool(parts & ENTRY_KEYWORDS)
    if element.in_entry:
        boilerplate_hints.discard("header")
    style = attributes.get("style", "").replace(" ", "")
    element.announced = (
        bool(boilerplate_hints) or "hidden" in attributes or "display:none" in style
    )
    element.linked = name == "a" and "href" in attributes
    return element


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark elements as boilerplate based on markup hints or high link density.

    An element containing the main heading and most of the words is treated as a page wrapper,
    regardless of its name.
    """
    for element in reversed(elements[1:]):
        element.linked &= element.words <= LINK_WORDS
        element.parent.words += element.words
        element.parent.linked_words += (
            element.words if element.linked else element.linked_words
        )
        element.parent.headed |= element.headed
    for element in elements[1:]:
        element.linked |= element.parent.linked
        if element.headed:
            is_boilerplate = (
                element.announced and 2 * element.words <= elements[0].words
            )
        else:
            is_link_dense = 5 * element.linked_words > 4 * element.words
            is_boilerplate = element.announced or (
                is_link_dense and element.name in LINK_CONTAINER_TAGS
            )
        if is_boilerplate or element.parent.zone == "furniture":
            element.zone = "furniture"


def _mark_comment_threads(elements: list[_Element]) -> None:
    """Mark unlabelled user comments: siblings that each start with a byline, not a heading."""
    for element in reversed(elements[1:]):
        parent = element.parent
        if not element.words or element.zone == "furniture":
            continue
        if (
            element.name in REPLY_TAGS
            and element.has_block
            and not (element.titled or element.headed)
        ):
            element.signed = (
                0 < element.byline_words <= min(BYLINE_WORDS, element.words / 2)
            )
        # The first child is visited last, so these two fields describe how the parent starts.
        parent.byline_words = 0 if element.name == "p" else element.words
        parent.titled = element.titled or element.name in ("h1", "h2", "h3")
        parent.has_block |= element.name in ("blockquote", "div", "p")
        parent.replies += element.signed
        parent.reply_words += element.signed * element.words
    for element in elements[1:]:
        is_reply = element.signed and element.parent.replies > 1
        has_text = element.headed or element.words - element.reply_words > BYLINE_WORDS
        is_thread = element.replies > 1 and not has_text
        element.in_thread = element.parent.in_thread or is_reply or is_thread


def _get_text_runs(
    elements: list[_Element], raw_tokens: list[tuple]
) -> list[tuple[int, _Element]]:
    """Return ``(token index, element)`` for each run in the ``text`` zone.

    User comments are moved to the ``thread`` zone unless the page has no other text.
    """
    runs = [
        (i, parent) for i, (_, parent, n_words, _) in enumerate(raw_tokens) if n_words
    ]
    if any(
        parent.zone == "text" and not (parent.in_thread or parent.linked)
        for _, parent in runs
    ):
        for element in elements:
            if element.in_thread and element.zone == "text":
                element.zone = "thread"
    runs = [(i, parent) for i, parent in runs if parent.zone == "text"]
    for i, parent in runs:
        parent.prose += raw_tokens[i][2]
    return runs


def _mark_layout(elements: list[_Element]) -> None:
    """Assign entry, layout container and nesting path ids to each element in the ``text`` zone.

    An entry is an ``article``, a ``main``, or the smallest layout container with a main heading and
    more than ``BLURB_WORDS`` words. Entries nest only when an article with that heading is inside
    ``main``.
    """
    text_elements = [el for el in elements[1:] if el.zone == "text"]
    for element in reversed(text_elements):
        if element.name == "h1":
            element.leads, element.prose = element.prose > 0, 0
        elif element.leads and element.name in LAYOUT_TAGS:
            element.is_entry = element.prose > BLURB_WORDS
        element.parent.prose += element.prose
        element.parent.leads |= element.leads and not element.is_entry
    has_lead_article = any(el.headed and el.name == "article" for el in text_elements)
    nesting_ids = {}
    for element_id, element in enumerate(text_elements, 1):
        name, parent = element.name, element.parent
        element.entry, element.box, element.nesting = (
            parent.entry,
            parent.box,
            parent.nesting,
        )
        element.paragraph = name if name in PARAGRAPH_TAGS else parent.paragraph
        if name not in LAYOUT_TAGS:
            continue
        element.box = element_id
        element.nesting = nesting_ids.setdefault(
            (parent.nesting, name), len(nesting_ids) + 1
        )
        if not parent.in_article:
            if element.in_article or element.is_entry:
                element.entry = element_id
        elif (
            name == "article"
            and has_lead_article
            and text_elements[parent.entry - 1].name == "main"
        ):
            element.entry = element_id


def _find_layout_breaks(runs: list[tuple[int, _Element]]) -> set[int]:
    """Return the token indices of text runs that the layout separates from the previous run.

    There is no break within an entry, after a heading, or between similar containers. Content
    between two paragraphs of the same container, such as a table, also counts as continuous text.
    """
    last_paragraph = {parent.box: i for i, parent in runs if parent.paragraph}
    breaks, seen, enclosed_until = set(), set(), -1
    for (_, prev), (i, curr) in itertools.pairwise(runs):
        seen.add((prev.box, bool(prev.paragraph)))
        if prev.paragraph:
            enclosed_until = max(enclosed_until, last_paragraph[prev.box])
        if prev.entry != curr.entry:
            is_continuation = prev.paragraph == "h1"
        else:
            same_layout = (
                prev.nesting == curr.nesting
                and (prev.box, bool(curr.paragraph)) in seen
            )
            same_container = prev.box == curr.box or i <= enclosed_until
            is_continuation = (
                prev.entry
                or same_layout
                or same_container
                or prev.paragraph in HEADING_TAGS
            )
        if not is_continuation:
            breaks.add(i)
    return breaks
