"""Main content extraction: selects the wrapper slots that contain the article.

The wrapper identifies where a host's pages have variable, non-link text. The article is the region
with the most such text averaged across pages, so a short article still outranks a long sidebar.
Markup that labels elements as articles, menus or comments is also taken into account.
"""

from __future__ import annotations

from itertools import takewhile

from flowlens.llm.html_tokens import ARTICLE, FURNITURE, LIKELY_FURNITURE, get_tag_name
from flowlens.llm.wrappers import GROUP, PAGE, SLOT, Pattern

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = (
    _HEADING_TAGS | frozenset("blockquote dl figure ol p pre ul".split()) | {SLOT}
)
_MENU_LINK_DENSITY = 0.75
# Record lists next to an article are usually comments or teasers, regardless of their length.
_RECORD_DISCOUNT = 0.1
# Score multiplier for body text in a container that has a headline.
_HEADLINE_BONUS = 5
# A comment starts with an author name: a small fraction of its text, not a heading or paragraph.
_AUTHOR_NAME_RATIO = 0.25
_NON_AUTHOR_TAGS = _PROSE_TAGS - {SLOT}
_COMMENT_RATIO = 0.75


def extract_article_text(page: Pattern) -> str:
    """Return the article text in page order. ``page`` must already be merged with its wrapper."""
    return _join_slot_texts(_find_article_slots(page))


def extract_non_boilerplate_text(page: Pattern) -> str:
    """Return all page text except menus and elements marked as boilerplate."""
    return _join_slot_texts(_find_content_slots(page))


def _join_slot_texts(slots: list[Pattern]) -> str:
    blocks = {block for slot in slots for block in slot.blocks}
    return " ".join([text for _, text in sorted(blocks)])


def _find_article_slots(region: Pattern) -> list[Pattern]:
    """Recurse while one container outweighs its sibling prose, collecting headlines on the way."""
    if _is_boilerplate(region):
        return []
    parts = [
        part for part in region.parts if part.on_page and not _is_boilerplate(part)
    ]
    containers = [part for part in parts if not _is_prose(part)]
    if not containers or get_tag_name(region.label) == "article":
        return _find_content_slots(region)
    best = _select_best_container(containers)
    headline_slots = _find_headline_slots(region)
    has_article = _contains_article(best)
    if headline_slots or not has_article:
        prose_weight = sum(_content_weight(part) for part in parts if _is_prose(part))
        if _content_weight(best) <= prose_weight or (
            headline_slots and not has_article and _has_paragraphs(parts)
        ):
            return _find_content_slots(region)
    sections = _find_matching_sections(best, parts)
    if not headline_slots and region.label != PAGE and not _starts_with_heading(best):
        preceding = takewhile(
            lambda part: part is not best and part is not sections[0], region.parts
        )
        headline_slots = [
            slot
            for part in preceding
            for slot in _find_headline_slots(part)
            if slot.varies()
        ]
    return headline_slots + [
        slot for section in sections for slot in _find_article_slots(section)
    ]


def _select_best_container(containers: list[Pattern]) -> Pattern:
    """Return the highest-scoring container.

    If any has article markup, only those with article markup or a headline are considered.
    """
    if any(map(_contains_article, containers)):
        containers = [
            part
            for part in containers
            if _contains_article(part) or _find_headlines(part)
        ]
    if len(containers) == 1:
        return containers[0]

    def score_container(container: Pattern) -> float:
        headlines = _find_headlines(container)
        body_weight = _content_weight(container) - sum(map(_content_weight, headlines))
        return body_weight * (_HEADLINE_BONUS if headlines else 1)

    return max(containers, key=score_container)


def _find_matching_sections(best: Pattern, parts: list[Pattern]) -> list[Pattern]:
    """Return the best container and same-label siblings, as ads or images may split an article."""
    if best.label == GROUP:
        best = max(
            best.parts,
            key=lambda part: (_contains_article(part), _content_weight(part)),
        )
    if best.label != "section" and "." not in best.label:
        return [best]
    groups = (part.parts if part.label == GROUP else [part] for part in parts)
    return [
        member for group in groups for member in group if member.label == best.label
    ]


def _is_headline(pattern: Pattern) -> bool:
    """Return whether this is an ``h1`` that is not just static text, such as the site name."""
    return get_tag_name(pattern.label) == "h1" and not all(
        p.is_template_text() for p in pattern.parts
    )


def _find_headlines(region: Pattern) -> list[Pattern]:
    """Recursively find headlines known to vary between pages, skipping boilerplate."""
    if _is_boilerplate(region):
        return []
    if _is_headline(region):
        return [region] if any(slot.varies() for slot in region.parts) else []
    return [headline for part in region.parts for headline in _find_headlines(part)]


def _find_headline_slots(region: Pattern) -> list[Pattern]:
    headlines = (
        part
        for part in region.parts
        if _is_headline(part) and not _is_boilerplate(part)
    )
    return [slot for part in headlines for slot in part.parts if slot.label == SLOT]


def _starts_with_heading(region: Pattern) -> bool:
    first = next(
        (part for part in region.parts if part.on_page and not _is_boilerplate(part)),
        None,
    )
    return first is not None and (
        get_tag_name(first.label) in _HEADING_TAGS or _starts_with_heading(first)
    )


def _find_content_slots(region: Pattern, in_prose: bool = False) -> list[Pattern]:
    """Return a region's slots, excluding boilerplate, menus, template text and comment sections.

    Paragraphs and headings labelled only by their tag are never treated as template text, since
    different articles may start with the same text.
    """
    slots = []
    for index, part in enumerate(region.parts):
        if part.label == SLOT:
            slots += [part] if in_prose or not part.is_template_text() else []
        elif get_tag_name(part.label) == "header" and region.label.endswith(ARTICLE):
            slots += _find_headline_slots(part)
        elif part.on_page and not (
            _is_boilerplate(part)
            or _is_menu(part)
            or _is_comment_section(region, index)
        ):
            slots += _find_content_slots(
                part, in_prose or part.label in _PROSE_TAGS or part.label == "table"
            )
    return slots


def _is_comment_section(region: Pattern, index: int) -> bool:
    """Return whether a part follows the region's last paragraph and is mostly authored records."""
    part = region.parts[index]
    if get_tag_name(part.label) in _PROSE_TAGS:
        return False
    authored_chars = max(
        (_count_characters(node) for node in part.walk() if _is_authored_record(node)),
        default=0,
    )
    return (
        authored_chars > _COMMENT_RATIO * _count_characters(part)
        and _has_paragraphs(region.parts[:index])
        and not _has_paragraphs(region.parts[index + 1 :])
    )


def _is_authored_record(record: Pattern) -> bool:
    """Return whether this is a repeated element with a short author name followed by text."""
    tag = get_tag_name(record.label)
    if (
        not record.repeated
        or tag not in ("article", "div", "li")
        or len(record.parts) < 2
    ):
        return False
    author = record.parts[0]
    is_name = author.label == SLOT or not any(
        get_tag_name(p.label) in _NON_AUTHOR_TAGS for p in author.walk()
    )
    return is_name and 0 < _count_characters(
        author
    ) <= _AUTHOR_NAME_RATIO * _count_characters(record)


def _count_characters(pattern: Pattern) -> int:
    return sum(part.characters for part in pattern.walk())


def _has_paragraphs(parts: list[Pattern]) -> bool:
    return any(
        _content_weight(part)
        for part in parts
        if _is_prose(part) and get_tag_name(part.label) != "h1"
    )


def _content_weight(pattern: Pattern) -> float:
    """Return the mean count of variable, non-link characters per page, discounting record lists."""
    if pattern.label == SLOT:
        content_chars = (
            0 if pattern.is_template_text() else pattern.characters - pattern.linked
        )
        return content_chars / max(pattern.pages, 1)
    if _is_boilerplate(pattern):
        return 0.0
    is_record_list = (
        pattern.repeated and len(pattern.parts) > 1 and not _is_prose(pattern)
    )
    return sum(map(_content_weight, pattern.parts)) * (
        _RECORD_DISCOUNT if is_record_list else 1
    )


def _is_prose(pattern: Pattern) -> bool:
    if pattern.label == GROUP:
        return any(map(_is_prose, pattern.parts))
    is_repeated_text = pattern.repeated and [part.label for part in pattern.parts] == [
        SLOT
    ]
    return is_repeated_text or get_tag_name(pattern.label) in _PROSE_TAGS


def _contains_article(pattern: Pattern) -> bool:
    if _is_boilerplate(pattern):
        return False
    return pattern.label.endswith(ARTICLE) or any(map(_contains_article, pattern.parts))


def _is_boilerplate(pattern: Pattern) -> bool:
    """Return whether an element is marked as boilerplate.

    Class hints such as "sidebar-left" are ignored if it contains a headline or ``main`` element.
    """
    if pattern.label.endswith(LIKELY_FURNITURE):
        return not any(
            _is_headline(p) or get_tag_name(p.label) == "main" for p in pattern.walk()
        )
    return pattern.label.endswith(FURNITURE)


def _is_menu(pattern: Pattern) -> bool:
    if pattern.label == "p" or get_tag_name(pattern.label) in _HEADING_TAGS:
        return False
    parts = pattern.walk()
    link_chars = sum(part.linked for part in parts)
    return link_chars > _MENU_LINK_DENSITY * sum(part.characters for part in parts)
