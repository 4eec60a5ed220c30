"""Parse HTML into an element tree, resolving implied tags and element visibility."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from tillwise.llm.html_style import (
    StyleSheet,
    matches_screen_media,
    get_simple_selectors,
)

# Tag names grouped by their role in the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | (PREFORMATTED_TAGS - {"textarea"})
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p search section summary table""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style xmp".split()
)
_RCDATA_TAGS = frozenset("textarea title".split())
_UNRENDERED_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript rp script style template title
    video""".split()
)
_FOREIGN_TAGS = frozenset("math svg".split())
_UNRENDERED_FOREIGN_TAGS = frozenset(
    "annotation annotation-xml defs desc metadata symbol".split()
)
_TEXTLESS_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
_SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}

# Maps an ordered list's ``type`` attribute to its CSS list style.
_LIST_STYLE_BY_TYPE = {
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_CLOSED_BY = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, _SCOPE_TAGS | _BLOCK_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"optgroup", "option"}, _SCOPE_TAGS | {"select"}),
    "tr": (CELL_TAGS | {"caption", "tr"}, {"table", "template"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table", "template"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, {"table", "template"})
    ),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | _BLOCK_TAGS)),
}
_CLOSED_BY_BLOCKS = (
    _FOREIGN_TAGS | {"p"},
    _SCOPE_TAGS | {"annotation-xml", "desc", "foreignobject"},
)

# As in browsers, elements nested deeper than this become siblings. No text is lost.
_MAX_DEPTH = 128

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMERIC_CHARREF_RE = re.compile(r"&#0*(\d{1,8})\d*")

Token = tuple[str, str, str]


@dataclass
class Element:
    """A node in the element tree. ``display`` is ``none``, ``inline`` or ``block``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    display: str = "block"
    shows_text: bool = True
    white_space: str = "normal"
    list_style: str = "disc"
    traits: set[str] = field(default_factory=set)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> tuple[Element, str | None]:
    """Parse possibly malformed HTML and return the root element and the page title, if any."""
    tokens = list(
        _tokenize(html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", ""))
    )
    builder = _TreeBuilder(StyleSheet(_iter_style_sheets(tokens)))
    for kind, tag, text in tokens:
        if kind == "text":
            builder.add_text(text)
        elif kind == "start":
            builder.start(tag, text)
        else:
            builder.end(tag)
    return builder.root, builder.title


class _TreeBuilder:
    def __init__(self, sheet: StyleSheet) -> None:
        self.root, self.title = Element("root"), None
        self._sheet, self._open = sheet, [self.root]

    def add_text(self, text: str) -> None:
        parent = self._open[-1]
        if (
            parent.tag == "title"
            and self.title is None
            and not self._is_within({"svg"})
        ):
            self.title = " ".join(text.split())
        if parent.tag in PREFORMATTED_TAGS and not parent.children:
            text = text.removeprefix("\n")
        # Invisible text still occupies layout space, so it separates adjacent words.
        parent.children.append(text if parent.shows_text else " ")

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if (
            tag in ("head", "colgroup")
            or tag in _TABLE_PART_TAGS
            and not self._is_within({"table"})
        ):
            return
        if tag in _BLOCK_TAGS:
            self._close_all(*_CLOSED_BY_BLOCKS)
        if tag in _CLOSED_BY:
            self._close_all(*_CLOSED_BY[tag])
        if tag in _TABLE_PART_TAGS:
            while self._open[-1].tag not in {
                "table",
                "template",
                "tr",
                *ROW_GROUP_TAGS,
            }:
                self._open.pop()
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self.start("tr")

        element = self._element(tag, raw_attributes)
        if len(self._open) > _MAX_DEPTH and self._open.pop().display == "none":
            element.display = "none"
        self._open[-1].children.append(element)
        self._open.append(element)
        if tag == "input":
            self.add_text(_input_text(element.attributes))
        if (
            tag in _VOID_TAGS
            or raw_attributes.endswith("/")
            and self._is_within(_FOREIGN_TAGS)
        ):
            self._open.pop()

    def end(self, tag: str) -> None:
        if tag in ("body", "html"):
            return
        scope_tags = (
            {"table", "template"}
            if tag in _TABLE_PART_TAGS or tag == "table"
            else _SCOPE_TAGS
        )
        matching_tags = HEADING_TAGS if tag in HEADING_TAGS else {tag}
        index = self._find(matching_tags, set() if tag == "template" else scope_tags)
        if index is None:
            if tag in ("br", "p"):
                self.start(tag)
                self._close_all({tag}, _SCOPE_TAGS)
        elif tag in _BLOCK_TAGS or tag in _TABLE_PART_TAGS or tag in _UNRENDERED_TAGS:
            del self._open[index:]
        else:
            # Closing an inline element leaves any block elements nested inside it open.
            self._open[index:] = [
                element for element in self._open[index:] if element.tag in _BLOCK_TAGS
            ]

    def _element(self, tag: str, raw_attributes: str) -> Element:
        """Build an element, applying inherited styles, then tag defaults, then page styles."""
        attributes = _parse_attributes(raw_attributes)
        selectors = get_simple_selectors(tag, attributes)
        path = [ancestor.traits for ancestor in self._open] + [selectors]
        style = self._sheet.style_of(path, attributes.get("style", ""))

        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        is_block = tag in _BLOCK_TAGS or tag in _TABLE_PART_TAGS or tag == "option"
        display = style.get(
            "display", "none" if is_hidden else "block" if is_block else "inline"
        )
        if (
            tag in _UNRENDERED_TAGS
            or tag in _UNRENDERED_FOREIGN_TAGS
            and self._is_within(_FOREIGN_TAGS)
        ):
            display = "none"
        elif display != "none":
            display = (
                "inline" if display.startswith(("inline", "contents")) else "block"
            )

        parent = self._open[-1]
        shows_text = parent.shows_text
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            shows_text = style["visibility"] == "visible"
        white_space = style.get(
            "white-space", "pre" if tag in PREFORMATTED_TAGS else parent.white_space
        )
        list_style = style.get(
            "list-style", _list_style(tag, attributes) or parent.list_style
        )
        return Element(
            tag, attributes, display, shows_text, white_space, list_style, selectors
        )

    def _find(self, tags: set[str], scope_tags: set[str]) -> int | None:
        """Return the stack index of the innermost matching open element in scope, or None."""
        for index in range(len(self._open) - 1, 0, -1):
            if self._open[index].tag in tags:
                return index
            if self._open[index].tag in scope_tags:
                break
        return None

    def _is_within(self, tags: set[str]) -> bool:
        return self._find(tags, set()) is not None

    def _close_all(self, tags: set[str], scope_tags: set[str]) -> None:
        while index := self._find(tags, scope_tags):
            del self._open[index:]


def _tokenize(html: str) -> Iterator[Token]:
    """Yield start tags with attributes, end tags, and text with its raw-text/RCDATA tag, if any."""
    pos = foreign_depth = 0
    while match := _MARKUP_RE.search(html, pos):
        if pos < match.start():
            yield "text", "", _unescape(html[pos : match.start()])
        pos = match.end()
        is_end, tag, raw_attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        yield "end" if is_end else "start", tag, raw_attributes
        if raw_attributes.endswith("/") and (foreign_depth or tag in _FOREIGN_TAGS):
            continue
        if tag in _FOREIGN_TAGS:
            foreign_depth = max(0, foreign_depth + (-1 if is_end else 1))
        elif not is_end and (tag in _RAW_TEXT_TAGS or tag in _RCDATA_TAGS):
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, pos)
                .start()
            )
            yield "text", tag, (
                html[pos:end] if tag in _RAW_TEXT_TAGS else _unescape(html[pos:end])
            )
            pos = end
    yield "text", "", _unescape(html[pos:])


def _unescape(text: str) -> str:
    """Decode character references. Eight digits suffice to detect an out-of-range code point."""
    return unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value for duplicate names."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_RE.findall(raw_attributes))
    }


def _iter_style_sheets(tokens: list[Token]) -> Iterator[str]:
    """Yield the active style sheets, skipping those for non-screen media or inside a template."""
    template_depth = 0
    for index, (kind, tag, text) in enumerate(tokens):
        if tag == "template":
            template_depth = max(0, template_depth + (1 if kind == "start" else -1))
        elif tag == "style" and kind == "text" and not template_depth:
            _, _, raw_attributes = tokens[index - 1]
            if matches_screen_media(_parse_attributes(raw_attributes).get("media", "")):
                yield text


def _list_style(tag: str, attributes: dict[str, str]) -> str | None:
    if tag == "ol":
        return _LIST_STYLE_BY_TYPE.get(attributes.get("type", ""), "decimal")
    return "disc" if tag in LIST_TAGS else None


def _input_text(attributes: dict[str, str]) -> str:
    """Return an input's visible text, padded because its border separates it from adjacent words."""
    visible_text = attributes.get("value") or attributes.get("placeholder")
    if not visible_text or attributes.get("type", "").lower() in _TEXTLESS_INPUT_TYPES:
        return ""
    return f" {_unescape(visible_text)} "
