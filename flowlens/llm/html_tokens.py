"""Tokenizes arbitrary HTML into a balanced stream of block-level open, close and text tokens."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

OPEN, CLOSE, TEXT = "open", "close", "text"

# Label suffixes that encode an element's role: article, boilerplate, likely boilerplate or none.
ARTICLE = "!"
FURNITURE = "-"
LIKELY_FURNITURE = "~"
PLAIN = ""

# Outermost and innermost levels to preserve. Elements in between are kept only if they add a role.
_MAX_DEPTH = 60
_INNERMOST_LEVELS = 20

_SKIPPED_TAGS = "script|style|title|textarea|select|noscript|template|iframe|svg"
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | [!?][^>]*+>?
        | ({_SKIPPED_TAGS})(?=[\s/>]) (?: [^>]*+(?<=/)> | .*?(?:</\1\s*>|\Z) )
        | (/?)([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*+(\d{1,8})\d*|&#0+")

_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
# Maps a start tag to the open elements it implicitly closes, where HTML allows omitted end tags.
_IMPLIED_END_TAGS = {
    "button": (),
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_BOILERPLATE_TAGS = frozenset("aside button dialog footer header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split()
)
# Classes like "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Inline tags that may be boilerplate depending on their attributes, and those that always are.
_INLINE_TAGS = frozenset("a b cite em font i ins small span strong sup time".split())
_INLINE_BOILERPLATE_TAGS = frozenset("audio canvas datalist label object video".split())
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|hidden|id|role|style)\b", re.IGNORECASE
)


def tokenize(page_html: str) -> Iterator[tuple[str, str, int]]:
    """Yield (OPEN, label, 0), (CLOSE, "", 0) and (TEXT, text, link character count) tokens.

    Inline markup, comments, scripts, styles and inline boilerplate are stripped. Entities are
    decoded and whitespace is collapsed. Missing end tags are inserted; unmatched ones only end the
    current text token. Very deep nesting is flattened, preserving each text token's ancestor roles.
    """
    depth, deep_tokens = 0, []
    for token in _iter_nested_tokens(page_html):
        depth += token[0] == OPEN
        if depth > _MAX_DEPTH:
            deep_tokens.append(token)
        else:
            yield token
        depth -= token[0] == CLOSE
        if deep_tokens and depth == _MAX_DEPTH:
            yield from _flatten_tokens(deep_tokens)
            deep_tokens = []


def _iter_nested_tokens(page_html: str) -> Iterator[tuple[str, str, int]]:
    open_tags = _OpenTagStack()
    fragments: list[str] = []
    pos = link_chars = 0
    in_link = False
    boilerplate = _InlineBoilerplateTracker()
    for match in _MARKUP_PATTERN.finditer(page_html):
        if match.start() > pos and not boilerplate.unclosed:
            fragments.append(_decode_entities(page_html[pos : match.start()]))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        pos = match.end()
        _, closing_slash, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            boilerplate.follow(tag, bool(closing_slash), attributes, open_tags)
            continue
        if fragments:
            yield from _build_text_token(fragments, link_chars)
            fragments, link_chars = [], 0
        if closing_slash and tag in open_tags:
            in_link = False
            while True:
                yield CLOSE, "", 0
                if open_tags.pop() == tag:
                    break
            boilerplate.end_with_block(open_tags)
        elif not closing_slash and tag in _BLOCK_TAGS:
            while open_tags and open_tags[-1] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                open_tags.pop()
                yield CLOSE, "", 0
            boilerplate.end_with_block(open_tags)
            open_tags.append(tag)
            yield OPEN, _build_label(tag, attributes), 0
    yield from _build_text_token(
        [*fragments, "" if boilerplate.unclosed else _decode_entities(page_html[pos:])],
        link_chars,
    )
    yield from [(CLOSE, "", 0)] * len(open_tags)


def get_tag_name(label: str) -> str:
    """Extract the tag name from an element's label."""
    return label.rstrip(ARTICLE + FURNITURE + LIKELY_FURNITURE).partition(".")[0]


@dataclass
class _Element:
    """An element and its subtree ``height``. ``leads`` is true if it is or contains h1 or main."""

    label: str
    leads: bool = False
    height: int = 0

    def role(self) -> tuple[str, bool] | None:
        """Return the content role, if any. The same role on a descendant is redundant."""
        if self.label.endswith(ARTICLE):
            return ARTICLE, get_tag_name(self.label) == "article"
        is_boilerplate = self.label.endswith((FURNITURE, LIKELY_FURNITURE))
        return (self.label[-1], self.leads) if is_boilerplate else None


def _flatten_tokens(
    tokens: list[tuple[str, str, int]],
) -> Iterator[tuple[str, str, int]]:
    """Flatten a subtree, keeping its text, innermost levels and any elements that add a role."""
    elements, stack = {}, [_Element("")]
    for i, (kind, label, _) in enumerate(tokens):
        if kind == OPEN:
            elements[i] = _Element(label, get_tag_name(label) in ("h1", "main"))
            stack.append(elements[i])
        elif kind == CLOSE:
            child = stack.pop()
            stack[-1].height = max(stack[-1].height, child.height + 1)
            stack[-1].leads |= child.leads
    ancestors = [(True, {None})]
    for i, token in enumerate(tokens):
        should_emit = True
        if token[0] == OPEN:
            role = elements[i].role()
            ancestor_roles = ancestors[-1][1]
            should_emit = (
                elements[i].height < _INNERMOST_LEVELS or role not in ancestor_roles
            )
            ancestors.append((should_emit, ancestor_roles | {role}))
        elif token[0] == CLOSE:
            should_emit, _ = ancestors.pop()
        if should_emit:
            yield token


class _OpenTagStack(list):
    """A stack of open tags with O(1) membership checks."""

    def __init__(self) -> None:
        self._counts: Counter[str] = Counter()

    def append(self, tag: str) -> None:
        self._counts[tag] += 1
        super().append(tag)

    def pop(self) -> str:
        self._counts[self[-1]] -= 1
        return super().pop()

    def __contains__(self, tag: object) -> bool:
        return self._counts[tag] > 0


class _InlineBoilerplateTracker:
    """Tracks an open inline ad, label or hidden element so that its text can be skipped."""

    def __init__(self) -> None:
        self.unclosed, self._tag, self._depth = 0, "", 0

    def follow(
        self, tag: str | None, is_end_tag: bool, attributes: str, open_blocks: list[str]
    ) -> None:
        """Update the state for an inline tag found inside ``open_blocks``."""
        if self.unclosed:
            if tag == self._tag:
                self.unclosed += -1 if is_end_tag else 1
        elif not is_end_tag and _is_inline_boilerplate(tag, attributes, open_blocks):
            self.unclosed, self._tag, self._depth = 1, tag, len(open_blocks)

    def end_with_block(self, open_blocks: list[str]) -> None:
        """Implicitly close the tracked element if its enclosing block has ended."""
        if len(open_blocks) < self._depth:
            self.unclosed = 0


def _is_inline_boilerplate(
    tag: str | None, attributes: str, open_blocks: list[str]
) -> bool:
    """Check for inline boilerplate, ignoring keyword hints in code blocks and paragraph links."""
    if not tag or attributes.endswith("/"):
        return False
    if tag not in _INLINE_TAGS or not _HINT_ATTRIBUTE_PATTERN.search(attributes):
        return tag in _INLINE_BOILERPLATE_TAGS
    ignore_keywords = "pre" in open_blocks or (tag == "a" and "p" in open_blocks)
    roles = FURNITURE if ignore_keywords else (FURNITURE, LIKELY_FURNITURE)
    return _build_label(tag, attributes).endswith(roles)


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate to eight digits (already outside Unicode) to avoid Python's int parsing limit.
        text = _NUMERIC_ENTITY_PATTERN.sub(lambda match: f"&#{match[1] or 0}", text)
    return html.unescape(text)


def _build_text_token(
    fragments: list[str], link_chars: int
) -> list[tuple[str, str, int]]:
    text = " ".join("".join(fragments).split())
    return [(TEXT, text, min(link_chars, len(text)))] if text else []


def _build_label(tag: str, attributes: str) -> str:
    """Build a label like ``div.sidebar~`` from the tag, first class or id (no digits) and role."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    )
    names = _MODIFIER_CLASS_PATTERN.sub("", names)
    words = (
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
        if names
        else set()
    )
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        role = FURNITURE
    elif tag == "form" or not words.isdisjoint(_BOILERPLATE_KEYWORDS):
        role = LIKELY_FURNITURE
    elif tag in ("article", "main") or attrs.get("role") in ("article", "main"):
        role = ARTICLE
    else:
        role = PLAIN
    name = re.sub(r"[^a-z]", "", names.split()[0].lower()) if words else ""
    return f"{tag}.{name}{role}" if name else tag + role
