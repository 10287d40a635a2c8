"""Wrapper induction by aligning union-free regular expressions over page tokens.

See Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web
Sites" (VLDB 2001). Aligning two expressions resolves each mismatch: differing texts become a slot,
nodes found on only one side become optional, and consecutive repeats of a sequence become a
repeated group. There is no alternation. Expressions follow the nesting of HTML elements, so every
group is balanced.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from functools import reduce
from itertools import accumulate, pairwise
from operator import itemgetter

from flowlens.llm.html_tokens import CLOSE, OPEN

SLOT, GROUP, PAGE = "#text", "#group", "#page"

# Text is treated as template text once it is identical on this many distinct pages and never varies.
_MAX_PAGE_CHECKSUMS = 3
_MAX_GROUP_LENGTH = 4
# Above this many sibling pairs, lists are first split in two along their optimal alignment.
_MAX_DIRECT_ALIGNMENT_PAIRS = 10_000
_VARIES = -1

# Indices of two matching nodes in their respective sibling lists.
_Pair = tuple[int, int]


@dataclass
class Pattern:
    """A pattern tree node: an HTML element, a group of adjacent siblings, or a text slot.

    ``pages`` counts the pages containing the node. A slot also tracks its total ``characters``
    across those pages, how many of them are ``linked``, the checksum of its ``text`` as long as
    it is constant, and ``witnesses``, the checksums of a few distinct pages. Nodes from the page
    being processed have ``on_page`` set, and its slots hold their ``blocks`` as (position, text).
    """

    label: str
    parts: list[Pattern] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    characters: int = 0
    linked: int = 0
    text: int = _VARIES
    witnesses: tuple[int, ...] = ()
    on_page: bool = False
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def varies(self) -> bool:
        """Return whether this slot has been seen with different texts."""
        return self.text == _VARIES

    def is_template_text(self) -> bool:
        """Return whether this slot is constant across enough pages to count as template text."""
        return not self.varies() and len(self.witnesses) >= _MAX_PAGE_CHECKSUMS

    def walk(self) -> list[Pattern]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.parts
        return nodes

    def notation(self) -> str:
        """The expression as text, such as ``<ul>(<li>#text</>)+</>(<p>#const</>)?``."""
        body = "".join([child.notation() for child in self.parts])
        if self.label == SLOT:
            body = "#const" if self.is_template_text() else SLOT
        elif self.label not in (GROUP, PAGE):
            body = f"<{self.label}>{body}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def build_page_pattern(tokens: Iterable[tuple[str, str, int]]) -> Pattern:
    """Build the pattern tree for one page, collapsing consecutive repeats."""
    stack = [Pattern(PAGE, on_page=True)]
    for position, (token_type, value, link_chars) in enumerate(tokens):
        if token_type == OPEN:
            stack.append(Pattern(value, on_page=True))
            continue
        if token_type == CLOSE:
            node = stack.pop()
        else:
            node = Pattern(SLOT, characters=len(value), linked=link_chars, on_page=True)
            node.text, node.blocks = zlib.crc32(value.encode()), [(position, value)]
        _append_and_collapse_repeats(stack[-1].parts, node)
    return stack[0]


def absorb(wrapper: Pattern, other: Pattern) -> Pattern:
    """Generalise ``wrapper`` in place so that it also matches everything ``other`` matches."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.pages += other.pages
    if wrapper.label != SLOT:
        wrapper.parts = _align(wrapper.parts, other.parts)
        return wrapper
    wrapper.characters += other.characters
    wrapper.linked += other.linked
    wrapper.blocks += other.blocks
    if wrapper.text != other.text:
        wrapper.text, wrapper.witnesses = _VARIES, ()
    elif wrapper.text != _VARIES:
        wrapper.witnesses = tuple(
            sorted({*wrapper.witnesses, *other.witnesses})[:_MAX_PAGE_CHECKSUMS]
        )
    return wrapper


def merge_wrappers(wrappers: Iterable[Pattern]) -> Pattern:
    """Merge wrappers by tree reduction, to avoid traversing the growing result for each input."""
    stack: list[Pattern] = []
    for count, wrapper in enumerate(wrappers, 1):
        stack.append(wrapper)
        while len(stack) > count.bit_count():
            stack[-2:] = [absorb(*stack[-2:])]
    return reduce(absorb, stack)


class WrapperIndex:
    """Index for finding the wrapper nodes relevant to a page without scanning other layouts."""

    def __init__(self, wrapper: Pattern) -> None:
        self._pattern = wrapper
        self._parts = [WrapperIndex(child) for child in wrapper.parts]
        self._usual: list[int] = []
        self._places: dict[str, list[int]] = {}
        for i, child in enumerate(wrapper.parts):
            if wrapper.label == GROUP or 2 * child.pages >= wrapper.pages:
                self._usual.append(i)
            else:
                labels = (
                    _label_signature(child)[1:]
                    if child.label == GROUP
                    else [child.label]
                )
                self._places.setdefault(max(labels, key=len), []).append(i)

    def excerpt(self, page: Pattern) -> Pattern:
        """Return the wrapper pruned to nodes the page could match and nodes common to most pages.

        The remaining nodes belong to other pages, and on a large host their combined text would
        outweigh any article.
        """
        return self._along(_collect_label_paths(page, {}))

    def _along(self, paths: dict) -> Pattern:
        if not self._parts:
            return self._pattern
        if self._pattern.label not in (GROUP, PAGE):
            paths = paths.get(self._pattern.label, {})
        shared_labels = self._places.keys() & paths.keys()
        indices = self._usual + [
            i for label in shared_labels for i in self._places[label]
        ]
        children = [self._parts[i]._along(paths) for i in sorted(indices)]
        return replace(self._pattern, parts=children)


def _collect_label_paths(pattern: Pattern, paths: dict) -> dict:
    """Add a pattern's descendant labels to the ``paths`` trie. Groups add no nesting level."""
    for child in pattern.parts:
        child_paths = paths.setdefault(child.label, {})
        _collect_label_paths(child, paths if child.label == GROUP else child_paths)
    return paths


def dumps(wrapper: Pattern) -> str:
    """Serialize a wrapper to JSON, omitting per-page text blocks."""

    def encode(node: Pattern) -> list:
        fields = [
            node.optional,
            node.repeated,
            node.pages,
            node.characters,
            node.linked,
            node.text,
        ]
        return [
            node.label,
            [encode(child) for child in node.parts],
            fields,
            node.witnesses,
        ]

    return json.dumps(encode(wrapper), separators=(",", ":"))


def loads(text: str) -> Pattern:
    """Deserialize a wrapper from the JSON produced by ``dumps``."""

    def decode(label: str, children: list, fields: list, checksums: list) -> Pattern:
        return Pattern(
            label, [decode(*child) for child in children], *fields, tuple(checksums)
        )

    return decode(*json.loads(text))


def mark_as_single_page(pattern: Pattern, page_checksum: int) -> Pattern:
    """Mark every node, in place, as seen on a single page with the given checksum."""
    for node in pattern.walk():
        node.pages = 1
        if node.text != _VARIES:
            node.witnesses = (page_checksum,)
    return pattern


def _label_signature(pattern: Pattern) -> tuple[str, ...]:
    """Return the node and child labels, which distinguish unnamed elements with the same tag."""
    return (pattern.label, *[child.label for child in pattern.parts])


def _label_key(pattern: Pattern) -> str | tuple[str, ...]:
    return _label_signature(pattern) if pattern.label == GROUP else pattern.label


def _name_key(pattern: Pattern) -> str | tuple[str, ...]:
    return pattern.label if "." in pattern.label else _label_signature(pattern)


def _have_same_signatures(first: list[Pattern], second: list[Pattern]) -> bool:
    return list(map(_label_signature, first)) == list(map(_label_signature, second))


def _group(nodes: list[Pattern], repeated: bool = False) -> Pattern:
    page_count = max(node.pages for node in nodes)
    return Pattern(
        GROUP, nodes, repeated=repeated, pages=page_count, on_page=nodes[0].on_page
    )


def _append_and_collapse_repeats(nodes: list[Pattern], node: Pattern) -> None:
    """Append a node and collapse the tail of the list if it repeats the preceding nodes."""
    if nodes and _label_signature(nodes[-1]) == _label_signature(node):
        absorb(nodes[-1], node).repeated = True
        return
    nodes.append(node)
    for width in range(2, min(_MAX_GROUP_LENGTH, len(nodes) - 1) + 1):
        prev_node = nodes[-width - 1]
        tail = nodes[-width:]
        if prev_node.label == GROUP and _have_same_signatures(prev_node.parts, tail):
            nodes[-width - 1 :] = [absorb(prev_node, _group(tail))]
            return
        if prev_node.label == node.label and _have_same_signatures(
            body := nodes[-2 * width : -width], tail
        ):
            nodes[-2 * width :] = [absorb(_group(body, repeated=True), _group(tail))]
            return


def _align(base: list[Pattern], other: list[Pattern]) -> list[Pattern]:
    if len(base) == len(other) and _have_same_signatures(base, other):
        return list(map(absorb, base, other))
    base, other = _group_by_model(base, other), _group_by_model(other, base)
    pairs = _match_by_keys(base, other, (_label_signature, _label_key))
    matches = dict([*pairs, *_match_unordered(base, other, pairs)])
    for i, j in matches.items():
        absorb(base[i], other[j])
    matched, aligned = set(matches.values()), []
    for base_gap, other_gap in _iter_gaps(pairs, base, other):
        gap_nodes = [base[i] for i in base_gap] + [
            other[j] for j in other_gap if j not in matched
        ]
        aligned += [
            node if node.optional else replace(node, optional=True)
            for node in gap_nodes
        ]
        aligned += base[base_gap.stop : base_gap.stop + 1]
    return aligned


def _iter_gaps(
    pairs: list[_Pair], base: list, other: list
) -> Iterator[tuple[range, range]]:
    """Yield both lists' index ranges for the gap before each pair and after the last one."""
    for before, after in pairwise([(-1, -1), *pairs, (len(base), len(other))]):
        yield range(before[0] + 1, after[0]), range(before[1] + 1, after[1])


def _match_by_keys(
    base: list[Pattern], other: list[Pattern], key_funcs: tuple
) -> list[_Pair]:
    """Match nodes in order by the first key function, then match the gaps by the remaining ones."""
    if not (key_funcs and base and other):
        return []
    pairs = _match_equal_keys([*map(key_funcs[0], base)], [*map(key_funcs[0], other)])
    gap_pairs = []
    for base_gap, other_gap in _iter_gaps(pairs, base, other):
        gaps = [base[i] for i in base_gap], [other[j] for j in other_gap]
        gap_pairs += [
            (base_gap[i], other_gap[j]) for i, j in _match_by_keys(*gaps, key_funcs[1:])
        ]
    return sorted(pairs + gap_pairs)


def _match_equal_keys(base: list, other: list) -> list[_Pair]:
    """Match equal keys across both lists: anchors first, then the longest runs between them."""
    anchors = _find_anchors(base, other)
    gap_pairs = []
    for base_gap, other_gap in _iter_gaps(anchors, base, other):
        if base_gap and other_gap:
            gaps = [base[i] for i in base_gap], [other[j] for j in other_gap]
            gap_pairs += [
                (base_gap[i], other_gap[j]) for i, j in _match_longest_runs(*gaps)
            ]
    return sorted(anchors + gap_pairs)


def _match_longest_runs(base: list, other: list) -> list[_Pair]:
    """Match the longest runs of equal keys.

    Long lists are first split as in Hirschberg (CACM 1975), which preserves an optimal alignment.
    """
    if len(base) == 1 or len(base) * len(other) <= _MAX_DIRECT_ALIGNMENT_PAIRS:
        runs = SequenceMatcher(None, base, other, autojunk=False).get_matching_blocks()
        return [
            (i + offset, j + offset)
            for i, j, length in runs
            for offset in range(length)
        ]
    mid = len(base) // 2
    prefix_lcs = _lcs_lengths(base[:mid], other)
    suffix_lcs = _lcs_lengths(base[mid:][::-1], other[::-1])[::-1]
    split = max(range(len(other) + 1), key=lambda j: prefix_lcs[j] + suffix_lcs[j])
    suffix_pairs = [
        (mid + i, split + j) for i, j in _match_longest_runs(base[mid:], other[split:])
    ]
    return _match_longest_runs(base[:mid], other[:split]) + suffix_pairs


def _lcs_lengths(base: list, other: list) -> list[int]:
    """Return the longest common subsequence length of ``base`` and each prefix of ``other``.

    Uses a bit-parallel algorithm with one bit per key in ``other``.
    """
    masks = dict.fromkeys(base, 0)
    for j, key in enumerate(other):
        if key in masks:
            masks[key] |= 1 << j
    unmatched = full_mask = (1 << len(other)) - 1
    for key in base:
        matches = unmatched & masks[key]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return [
        *accumulate(
            (bit == "0" for bit in f"{unmatched:0{len(other)}b}"[::-1]), initial=0
        )
    ]


def _find_anchors(base: list, other: list) -> list[_Pair]:
    """Find the longest common subsequence of keys unique in each list, as in patience diff."""
    base_counts = Counter(base)
    other_counts = Counter(other)
    indices = {
        key: j
        for j, key in enumerate(other)
        if base_counts[key] == other_counts[key] == 1
    }
    tails: list[_Pair] = []
    predecessors: dict[_Pair, _Pair | None] = {}
    for pair in ((i, indices[key]) for i, key in enumerate(base) if key in indices):
        length = bisect(tails, pair[1], key=itemgetter(1))
        predecessors[pair] = tails[length - 1] if length else None
        tails[length : length + 1] = [pair]
    anchors = tails[-1:]
    while anchors and (pair := predecessors[anchors[-1]]):
        anchors.append(pair)
    return anchors[::-1]


def _match_unordered(
    base: list[Pattern], other: list[Pattern], pairs: list[_Pair]
) -> list[_Pair]:
    """Match the remaining equivalent nodes between required nodes, ignoring order.

    Layout variants are stored in first-seen order, which can differ between wrappers.
    """
    required = [(i, j) for i, j in pairs if not (base[i].optional or other[j].optional)]
    base_matched = {i for i, _ in pairs}
    other_matched = {j for _, j in pairs}
    new_pairs = []
    for base_gap, other_gap in _iter_gaps(required, base, other):
        for key_func in (_label_signature, _name_key) if base_gap and other_gap else ():
            candidates = defaultdict(deque)
            for i in base_gap:
                if i not in base_matched:
                    candidates[key_func(base[i])].append(i)
            for j in other_gap:
                if j not in other_matched and (
                    indices := candidates.get(key_func(other[j]))
                ):
                    base_matched.add(indices[0])
                    other_matched.add(j)
                    new_pairs.append((indices.popleft(), j))
    return new_pairs


def _group_by_model(nodes: list[Pattern], reference: list[Pattern]) -> list[Pattern]:
    """Group each sequence of nodes that matches one repetition of a group in ``reference``."""
    bodies = {_label_signature(node)[1:] for node in reference if node.label == GROUP}
    widths = {len(body) for body in bodies}
    grouped: list[Pattern] = []
    for node in nodes:
        grouped.append(node)
        body: tuple[str, ...] = ()
        while widths:
            tails = {
                tuple(sibling.label for sibling in grouped[-width:]) for width in widths
            }
            if not (
                body := min(
                    (tail for tail in tails & bodies if tail > body), default=()
                )
            ):
                break
            grouped[-len(body) :] = [_group(grouped[-len(body) :])]
    return grouped
