"""Parse and apply the subset of a page's own CSS that controls visibility and layout.

Supports tag, class, id and attribute selectors on an element and its ancestors. Selectors with a
pseudo-class or sibling combinator are ignored, as are rules that depend on the device or its size.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

Style = dict[str, str]

_DECLARATION_RE = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|list-style)(?:-type)?\s*+:\s*+([a-z-]++)"
    r"[^;!]*+(!\s*important)?"
)
_SIMPLE_SELECTOR_RE = re.compile(
    r"""(\s*+>\s*+|\s*+)
      (?: (\*|[\w-]++) | ([.#][\w-]++)
        | \[\s*+([\w-]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|[\w-]++)\s*+)?\] )""",
    re.VERBOSE,
)
_SCREEN_MEDIA_RE = re.compile(
    r"(?:^|,)\s*+(?:(?:only\s++)?(?:all|screen))?\s*+(?:,|$)", re.IGNORECASE
)


class _CompoundSelector(NamedTuple):
    """The simple selectors one element must match, and whether a child combinator precedes them."""

    traits: set[str]
    is_child: bool


@dataclass(frozen=True)
class _Rule:
    """A selector and its declarations. The rule with the higher ``rank`` takes precedence."""

    steps: list[_CompoundSelector]
    rank: tuple[int, ...]
    declarations: list[tuple[str, str, str]]

    def matches(self, path: Sequence[set[str]]) -> bool:
        """Match the selector against the path, tracking all candidate positions to avoid backtracking."""
        candidates: Iterable[int] = [len(path) - 1]
        for compound in reversed(self.steps):
            matched = [
                pos for pos in candidates if pos >= 0 and compound.traits <= path[pos]
            ]
            if not matched:
                return False
            candidates = (
                [pos - 1 for pos in matched]
                if compound.is_child
                else range(matched[-1])
            )
        return True


class StyleSheet:
    """A page's CSS rules, each indexed by one simple selector of its target element."""

    def __init__(self, sheets: Iterable[str]) -> None:
        self._rules: dict[str, list[_Rule]] = defaultdict(list)
        blocks = (block for sheet in sheets for block in _iter_rule_blocks(sheet))
        for order, (selectors, body) in enumerate(blocks):
            if declarations := _DECLARATION_RE.findall(body.lower()):
                for compounds in filter(
                    None, map(_parse_selector, _split_selector_list(selectors))
                ):
                    key = max(sorted(compounds[-1].traits), key=_specificity)
                    self._rules[key].append(
                        _Rule(compounds, _rule_priority(compounds, order), declarations)
                    )

    def style_of(self, path: Sequence[set[str]], inline_style: str) -> Style:
        """Resolve the style of the last element in a root-first path of `get_simple_selectors` sets.

        ``!important`` declarations take precedence. Ties are broken by inline style, then by
        selector specificity, then by source order, with later rules winning.
        """
        candidates = (
            rule for key in path[-1] & self._rules.keys() for rule in self._rules[key]
        )
        rules = sorted(
            (rule for rule in candidates if rule.matches(path)),
            key=lambda rule: rule.rank,
        )
        declarations = [
            declaration for rule in rules for declaration in rule.declarations
        ]
        declarations += _DECLARATION_RE.findall(inline_style.lower())
        important = {
            name: value for name, value, is_important in declarations if is_important
        }
        return {name: value for name, value, _ in declarations} | important


def get_simple_selectors(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return every simple selector that matches an element."""
    selectors = {"*", tag}
    for name, value in attributes.items():
        selectors |= {f"[{name}]", f"[{name}={value}]"}
        if name == "id":
            selectors.add(f"#{value}")
        elif name == "class":
            selectors.update(f".{class_name}" for class_name in value.split())
    return selectors


def matches_screen_media(media: str) -> bool:
    """Check whether a media query list matches every screen. An empty list always matches."""
    return _SCREEN_MEDIA_RE.search(media) is not None


def _iter_rule_blocks(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and body of each rule whose enclosing conditions are all met."""
    condition_stack, selectors = [True], None
    parts = re.split(r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)|<!--|-->", "", sheet))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{":
            selectors = text.rpartition(";")[2].strip()
            media = re.match(r"(?is)@media\b(.*)", selectors)
            condition_stack.append(
                condition_stack[-1]
                and media is not None
                and matches_screen_media(media[1])
            )
        elif len(condition_stack) > 1:
            condition_stack.pop()
            if selectors and condition_stack[-1]:
                yield selectors, text
            selectors = None


def _split_selector_list(selectors: str) -> Iterator[str]:
    """Split a selector list on commas. A comma inside brackets does not start a new selector."""
    depth = 0
    for part in selectors.split(","):
        if not depth:
            yield part
        depth += sum(map(part.count, "([")) - sum(map(part.count, ")]"))


def _parse_selector(selector: str) -> list[_CompoundSelector]:
    """Parse a selector into compound selectors, outermost first. Return an empty list if unsupported."""
    selector, compounds, pos = selector.strip(), [], 0
    while match := _SIMPLE_SELECTOR_RE.match(selector, pos):
        combinator, tag, class_or_id, attribute, value = match.groups("")
        if combinator or not compounds:
            compounds.append(_CompoundSelector(set(), ">" in combinator))
        value_suffix = value and "=" + value.strip("\"'")
        compounds[-1].traits.add(
            tag.lower() or class_or_id or f"[{attribute.lower()}{value_suffix}]"
        )
        pos = match.end()
    return compounds if pos == len(selector) else []


def _rule_priority(compounds: list[_CompoundSelector], order: int) -> tuple[int, ...]:
    specificities = [
        _specificity(selector) for compound in compounds for selector in compound.traits
    ]
    return *map(sum, zip(*specificities)), order


def _specificity(trait: str) -> tuple[bool, bool, bool]:
    """Return a simple selector's specificity as (id, class or attribute, tag) flags."""
    return trait[0] == "#", trait[0] in ".[", trait[0] not in "#.[*"
