"""Parse HTML into a flat sequence of text blocks, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Matches comments, non-content elements (script, style, etc.), tags and declarations.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<opaque>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=opaque)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Truncate to eight digits: that already exceeds the highest code point, and Python rejects very long integer strings.
_NUMERIC_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta source track".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("p blockquote pre li dd dt figcaption".split())
_ASIDE_TAGS = frozenset("nav aside footer menu dialog button select svg".split())
# Elements that belong to the text flow of their enclosing container. Any other element starts a new container.
_TEXT_FLOW_TAGS = (
    _HEADING_TAGS | _PROSE_TAGS | frozenset("ul ol dl figure header hgroup".split())
)
# Elements that are implicitly closed by the next start tag of the same name.
_OPTIONAL_END_TAGS = frozenset("p li dd dt td th tr option".split())

# Keywords in class, id and role attributes that identify article content or the boilerplate around it.
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:article|content|entry|main|post|story)(?![a-z])"
)
_ASIDE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent"
    r"|contentinfo|cookies?|copyright|foot|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager"
    r"|popup|promo|related|repl(?:y|ies)|share|side|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:head|header)(?![a-z])")
_HIDDEN_PATTERN = re.compile(r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none""")

NO_ASIDE, SURELY_ASIDE = 0, -1


class BlockContext(NamedTuple):
    """Context that a block inherits from its ancestors. ``container`` and ``outer_container`` are element ids.

    A form, or an element with an aside-like name, may just be a wrapper around the article. ``aside`` therefore
    holds the id of the nearest such ancestor, unless it is ``NO_ASIDE`` or ``SURELY_ASIDE``.
    """

    tag: str = ""
    container: int = 0
    outer_container: int = 0
    in_article: bool = False
    aside: int = NO_ASIDE
    in_header: bool = False

    def within(self, tag: str, attributes: str, element_id: int) -> BlockContext:
        attributes = "" if tag in ("html", "body") else attributes.lower()
        names = (
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)) if attributes else ""
        )
        aside = self.aside
        if tag == "main":
            aside = NO_ASIDE
        elif (
            aside == SURELY_ASIDE
            or tag in _ASIDE_TAGS
            or (attributes and _HIDDEN_PATTERN.search(attributes))
        ):
            aside = SURELY_ASIDE
        elif tag == "form" or (names and _ASIDE_NAME_PATTERN.search(names)):
            aside = element_id
        opens_article = tag in ("article", "main") or bool(
            names and _ARTICLE_NAME_PATTERN.search(names)
        )
        return BlockContext(
            tag,
            *(
                (self.container, self.outer_container)
                if tag in _TEXT_FLOW_TAGS
                else (element_id, self.container)
            ),
            opens_article or (self.in_article and aside != element_id),
            aside,
            self.in_header
            or tag == "header"
            or bool(names and _HEADER_NAME_PATTERN.search(names)),
        )


class Block(NamedTuple):
    """Text between two non-inline tags. ``link_density`` is the fraction of its characters inside links."""

    text: str
    n_words: int
    link_density: float
    is_title: bool
    is_heading: bool
    is_prose: bool
    container: int
    outer_container: int
    in_article: bool
    aside: int
    in_header: bool


def _tokenize_html(page: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield ``(text, tag, is_closing, attributes)`` for each text fragment and the tag that follows it."""
    position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        _, closing, tag, attributes = match.groups()
        yield page[position : match.start()], tag and tag.lower(), bool(
            closing
        ), attributes
        position = match.end()
    yield page[position:], "html", True, ""


def extract_text_blocks(page: str) -> Iterator[Block]:
    """Yield non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    stack, open_count = [BlockContext()], Counter()
    fragments, link_chars, in_link = [], 0, False
    for element_id, (text, tag, is_closing, attributes) in enumerate(
        _tokenize_html(page), start=1
    ):
        if text:
            fragments.append(
                text := (
                    html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            )
            link_chars += len(" ".join(text.split())) if in_link else 0
        if tag == "a":
            in_link = not is_closing and "href" in attributes.lower()
        if tag is None or tag in _INLINE_TAGS:
            continue

        if words := "".join(fragments).split():
            text, (parent_tag, *context) = " ".join(words), stack[-1]
            tag_flags = (
                parent_tag == "h1",
                parent_tag in _HEADING_TAGS,
                parent_tag in _PROSE_TAGS,
            )
            yield Block(text, len(words), link_chars / len(text), *tag_flags, *context)
        fragments, link_chars = [], 0

        if open_count[tag] and (
            is_closing or (tag in _OPTIONAL_END_TAGS and stack[-1].tag == tag)
        ):
            in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag = stack.pop().tag
                open_count[closed_tag] -= 1
        if not is_closing and tag not in _VOID_TAGS and not attributes.endswith("/"):
            stack.append(stack[-1].within(tag, attributes, element_id))
            open_count[tag] += 1
