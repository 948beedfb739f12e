"""Parse HTML into blocks of visible text, each labelled with a role derived from its markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML element categories: inline, void (no content) and boilerplate.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
_SIBLING_CLOSED_TAGS = {"li", "dt", "dd", "td", "th", "tr", "option"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Truncate numeric character references to eight digits, which is already outside the Unicode
# range, because `int` rejects strings with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


def extract_text_blocks(html: str) -> list[tuple[int, str]]:
    """Return (role, text) blocks in page order, with entities decoded and whitespace collapsed.

    Any input is parsed as HTML: unmatched end tags are ignored, and unclosed elements end with
    their parent. Numeric character references outside the Unicode range decode to U+FFFD.
    """
    parts = _MARKUP_PATTERN.split(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    stack = _OpenElementStack()
    blocks = []
    buffer = [parts[0]]

    def flush_block(role: int) -> None:
        if text := " ".join("".join(map(unescape, buffer)).split()):
            blocks.append((role, text))
        buffer.clear()

    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tag, role = tag.lower(), stack.role
            if closing:
                stack.close(tag)
            elif tag not in _VOID_TAGS and not attributes.endswith("/"):
                stack.open(tag, attributes)
            if buffer and (tag not in _INLINE_TAGS or stack.role != role):
                flush_block(role)
        if text:
            buffer.append(text)
    flush_block(stack.role)
    return blocks


class _OpenElementStack:
    """Stack of open HTML elements that tracks the role of the current text."""

    def __init__(self) -> None:
        self.role = UNMARKED
        self._stack: list[tuple[str, int]] = []
        self._open: Counter = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._stack and self._stack[-1][0] == tag:
            self.close(tag)
        self._stack.append((tag, self.role))
        self._open[tag] += 1
        self.role = _classify_element(tag, attributes, self.role)

    def close(self, tag: str) -> None:
        while self._open.get(tag):
            closed_tag, self.role = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return


def _classify_element(tag: str, attributes: str, parent_role: int) -> int:
    if tag in ("html", "body"):
        return parent_role
    matches = _ATTRIBUTE_PATTERN.findall(attributes.lower()) if attributes else ()
    attr_values = {key: value.strip("\"'") for key, value in matches}
    if tag == "main" or attr_values.get("role") == "main":
        return max(parent_role, MAIN)
    boilerplate_markers = (
        _find_boilerplate_keywords(attr_values) if attr_values else set()
    )
    if tag in _BOILERPLATE_TAGS:
        boilerplate_markers.add(tag)
    if parent_role == ARTICLE:
        # A header inside an article holds its title, so it is not boilerplate.
        boilerplate_markers.discard("header")
    if parent_role == FURNITURE or boilerplate_markers or "hidden" in attr_values:
        return FURNITURE
    return ARTICLE if tag == "article" else parent_role


def _find_boilerplate_keywords(attr_values: dict[str, str]) -> set[str]:
    """Return the boilerplate keywords that start or end a class, id or role name.

    Modifier names such as `has-sidebar` are ignored.
    """
    names = (
        name
        for key in ("class", "id", "role")
        for name in attr_values.get(key, "").split()
    )
    tokenized_names = (re.split(r"[-_]+", name) for name in names)
    non_modifiers = (
        words for words in tokenized_names if {"has", "with", "no"}.isdisjoint(words)
    )
    return {
        word for words in non_modifiers for word in (words[0], words[-1])
    } & _BOILERPLATE_KEYWORDS
