"""Wrapper induction with union-free regular expressions over tags and text (Crescenzi, Mecca and Merialdo, 2001).

A page is an expression that matches only itself. Aligning two expressions generalises them:

- On a text mismatch, the text becomes a slot. Text that never varies is part of the template.
- On a tag mismatch, the extra terms are a repetition if their labels match their neighbours', and otherwise optional.

The result is also an expression, so partial wrappers from many tasks merge in the same way as pages.
"""

from __future__ import annotations

import heapq
import json
import sys
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from netweir.llm.html_blocks import HEADINGS, Block, Element

TEXT, LINKS, PROSE, FURNITURE = "#text", "#links", "#prose", "!"
# These tags appear in any order in prose, so a run of them is modelled as one repeated group of optional members.
PROSE_TAGS = (HEADINGS - {"h1"}) | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
    TEXT,
    LINKS,
}
# This many consecutive repetitions are treated as a list, even if the count never varies between pages.
_MIN_REPETITIONS = 4
_MIN_TEMPLATE_PAGES = 3


@dataclass(slots=True)
class Term:
    """An element, a group or a text slot. `digest` is the hash of the slot's text, or None if it varies by page."""

    label: str
    parts: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0
    digest: int | None = None
    blocks: list[Block] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0].partition(">")[0]

    @property
    def is_template_text(self) -> bool:
        return self.digest is not None and self.seen >= _MIN_TEMPLATE_PAGES

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.parts

    def __str__(self) -> str:
        inner = " ".join(map(str, self.parts))
        if self.label in (TEXT, LINKS):
            text = "#fixed" if self.is_template_text else self.label
        else:
            text = (
                f"({inner})"
                if self.label.startswith(("(", PROSE))
                else f"{self.label.partition('>')[0]}[{inner}]"
            )
        return text + ("", "?", "+", "*")[self.optional + 2 * self.repeated]

    def to_bytes(self) -> bytes:
        def to_list(term: Term) -> list:
            attrs = term.optional, term.repeated, term.seen, term.chars, term.digest
            return [term.label, list(map(to_list, term.parts)), *attrs]

        return zlib.compress(json.dumps(to_list(self)).encode(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> Term:
        def build_term(label: str, parts: list, *attrs) -> Term:
            return cls(label, [build_term(*part) for part in parts], *attrs)

        return build_term(*json.loads(zlib.decompress(data)))


def build_page_expression(root: Element) -> Term:
    """Build the expression for one page, storing its blocks in the slots. Boilerplate elements become leaf terms."""

    def build_term(node: Element | Block) -> Term:
        if isinstance(node, Block):
            return Term(LINKS if node.links else TEXT, blocks=[node])
        if node.is_furniture_of(root):
            return Term(FURNITURE + node.name)
        visible_children = [
            child
            for child in node.children
            if isinstance(child, Block) or child.chars or child.leads
        ]
        parts = []
        for is_prose, run in groupby(
            map(build_term, visible_children), lambda term: term.label in PROSE_TAGS
        ):
            parts += (
                [_build_prose_term(run)]
                if is_prose and node.name not in PROSE_TAGS
                else run
            )
        # Generic containers can only be distinguished by their child tags.
        is_generic = node.name in ("div", "section", "td", "tr")
        child_tags = sorted(
            {
                inner.tag
                for part in parts
                for inner in (part.parts if part.label == PROSE else [part])
            }
        )
        return Term(
            f"{node.name}>{','.join(child_tags)}" if is_generic else node.name,
            _fold(parts),
        )

    page = build_term(root)
    for term in page.walk():
        term.seen = 1
        if term.blocks:
            text = " ".join(block.text for block in sorted(term.blocks))
            term.chars, term.digest = len(text), xxh3_64_intdigest(text.encode())
    return page


def _build_prose_term(run: Iterable[Term]) -> Term:
    by_label: dict[str, Term] = {}
    for term in run:
        by_label[term.label] = (
            merge(by_label[term.label], term) if term.label in by_label else term
        )
        by_label[term.label].optional = True
    return Term(PROSE, [by_label[label] for label in sorted(by_label)], repeated=True)


def _labels(terms: Iterable[Term]) -> tuple[str, ...]:
    return tuple(term.label for term in terms)


def _get_repeated_bodies(terms: Iterable[Term]) -> set[tuple[str, ...]]:
    return {
        _labels(term.parts if term.label[0] == "(" else [term])
        for term in terms
        if term.repeated
    }


def _find_repeat_periods(encoded_labels: str, start: int) -> Iterator[int]:
    """Yield candidate repeat periods at `start` in ascending order: those where over half of the pattern recurs."""
    min_period = 1
    while start + 2 * min_period <= len(encoded_labels):
        prefix = encoded_labels[start : start + min_period]
        pos = start + min_period - 1
        while (
            pos := encoded_labels.find(prefix, pos + 1, start + 3 * min_period - 1)
        ) >= 0:
            yield pos - start
        min_period *= 2


def _fold(terms: list[Term], known: Collection[tuple[str, ...]] = ()) -> list[Term]:
    """Collapse runs of a pattern into repeated terms if they are long, match a `known` list body or vary in length."""
    labels, folded, start = _labels(terms), [], 0
    last_pos = {label: pos for pos, label in enumerate(labels)}
    if len(last_pos) == len(labels) and not known:
        return terms
    encoded = "".join(chr(last_pos[label] % sys.maxunicode) for label in labels)
    known_periods = defaultdict(set)
    for body in known:
        known_periods[body[0]].add(len(body))
    while start < len(terms):
        periods = sorted(
            period
            for period in known_periods[labels[start]]
            if start + period <= len(terms)
        )
        for period in (
            heapq.merge(periods, _find_repeat_periods(encoded, start))
            if last_pos[labels[start]] > start
            else periods
        ):
            body, stop = labels[start : start + period], start + period
            while labels[stop : stop + period] == body:
                stop += period
            run = terms[start:stop]
            length_varies = len(run) > period and any(
                term.optional or (period == 1 and term.repeated) for term in run
            )
            if body in known or length_varies or len(run) >= _MIN_REPETITIONS * period:
                # A member is optional only if it is optional in every repetition.
                for pos in range(period):
                    optional = all(term.optional for term in run[pos::period])
                    for term in run[pos::period]:
                        term.optional = optional
                repeats = (
                    run
                    if period == 1
                    else [
                        Term(f"({' '.join(body)})", list(chunk))
                        for chunk in batched(run, period)
                    ]
                )
                folded.append(reduce(merge, repeats))
                folded[-1].repeated, start = True, stop
                break
        else:
            folded.append(terms[start])
            start += 1
    return folded


def _align(
    known: Sequence[Term], new: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences in order. On a mismatch, advance the side that needs fewer skips to resynchronise."""
    known_labels = _labels(known)
    new_labels = _labels(new)
    last_known, last_new = (
        {label: pos for pos, label in enumerate(labels)}
        for labels in (known_labels, new_labels)
    )
    known_pos = 0
    for new_pos, term in enumerate(new):
        if last_known.get(term.label, -1) >= known_pos:
            match_pos = known_labels.index(term.label, known_pos)
            required = [
                skipped
                for skipped in known[known_pos:match_pos]
                if not skipped.optional
            ]
            occurs_later = required and last_new.get(required[0].label, -1) > new_pos
            if not occurs_later or new_labels.index(
                required[0].label, new_pos
            ) - new_pos >= len(required):
                yield from ((skipped, None) for skipped in known[known_pos:match_pos])
                yield known[match_pos], term
                known_pos = match_pos + 1
                continue
        yield None, term
    yield from ((unmatched, None) for unmatched in known[known_pos:])


def merge(known: Term, new: Term) -> Term:
    """Generalise `known` in place to also match everything `new` matches. `new` must not be reused afterwards."""
    known.optional |= new.optional
    known.repeated |= new.repeated
    known.seen += new.seen
    known.chars += new.chars
    known.blocks += new.blocks
    if known.digest != new.digest:
        known.digest = None
    if _labels(known.parts) == _labels(new.parts):
        known.parts = list(map(merge, known.parts, new.parts))
    elif known.label == PROSE:
        known.parts = _build_prose_term(known.parts + new.parts).parts
    else:
        list_bodies = _get_repeated_bodies(known.parts + new.parts)
        parts = []
        for left, right in _align(
            _fold(known.parts, list_bodies), _fold(new.parts, list_bodies)
        ):
            parts.append(merge(left, right) if left and right else left or right)
            parts[-1].optional |= not (left and right)
        known.parts = _fold(parts, list_bodies)
    return known


def layout_hash(page: Term) -> int:
    """Return a structural hash shared by all pages with the same layout."""
    return (
        xxh3_64_intdigest(
            repr([(term.label, len(term.parts)) for term in page.walk()]).encode()
        )
        >> 1
    )


class TermStats(NamedTuple):
    """Statistics observed at a term's `path`. `lists` holds the JSON-encoded list bodies that start with its label."""

    path: int
    seen: int
    chars: int
    digest: str | None
    lists: list[str]


def iter_term_stats(layout: Term) -> Iterator[tuple[Term, TermStats]]:
    """Yield each term with its statistics, keyed by a path that identifies its position across a host's layouts.

    Siblings with the same label are numbered. Each term is yielded twice, numbered from the start and from
    the end, so that it still matches across layouts when there is an optional sibling on one side.
    """
    stack = [(layout, direction % 3, direction, []) for direction in (-1, 1)]
    while stack:
        term, path, direction, list_bodies = stack.pop()
        yield term, TermStats(
            path,
            term.seen,
            term.chars,
            None if term.digest is None else str(term.digest),
            list_bodies,
        )
        label_counts = Counter()
        bodies_by_label = defaultdict(list)
        for body in _get_repeated_bodies(term.parts):
            bodies_by_label[body[0]].append(json.dumps(body))
        for part in _flatten_groups(term.parts)[::direction]:
            label_counts[part.label] += 1
            child_path = (
                xxh3_64_intdigest(
                    f"{path} {label_counts[part.label]} {part.label}".encode()
                )
                >> 1
            )
            stack.append(
                (part, child_path, direction, bodies_by_label.pop(part.label, []))
            )


def _flatten_groups(terms: Iterable[Term]) -> list[Term]:
    return [
        member
        for term in terms
        for member in (_flatten_groups(term.parts) if term.label[0] == "(" else [term])
    ]


def layout_wrapper(layout: Term, totals: Mapping[int, TermStats]) -> Term:
    """Generalise a layout's expression in place into the wrapper for its pages, using host-level `totals` by path."""
    stats_by_term = defaultdict(list)
    for term, term_stats in iter_term_stats(layout):
        stats_by_term[id(term)].append(totals[term_stats.path])

    def score_purity(stats: TermStats) -> tuple[bool, int]:
        # The less frequent of a term's two paths includes fewer observations from other siblings.
        return (
            stats.digest is not None and stats.seen >= _MIN_TEMPLATE_PAGES,
            -stats.seen,
        )

    def generalise(term: Term) -> Term:
        if best := max(stats_by_term[id(term)], key=score_purity, default=None):
            term.seen, term.chars, term.digest = (
                best.seen,
                best.chars,
                best.digest and int(best.digest),
            )
        parts = list(map(generalise, term.parts))
        list_bodies = {
            body
            for part in _flatten_groups(parts)
            for stats in stats_by_term[id(part)]
            for body in stats.lists
        }
        is_group = term.label.startswith(("(", PROSE))
        term.parts = (
            parts
            if is_group
            else _fold(parts, {tuple(json.loads(body)) for body in list_bodies})
        )
        return term

    return generalise(layout)


def apply(wrapper: Term, page: Term) -> None:
    """Match a page's expression against a wrapper and copy the host-level statistics onto its terms."""
    page.repeated |= wrapper.repeated
    page.seen, page.chars = wrapper.seen, wrapper.chars
    if page.digest != wrapper.digest:
        page.digest = None
    if _labels(wrapper.parts) != _labels(page.parts):
        page.parts = _fold(page.parts, _get_repeated_bodies(wrapper.parts))
    for wrapper_term, page_term in (
        _align(wrapper.parts, page.parts) if page.parts else ()
    ):
        if wrapper_term and page_term:
            apply(wrapper_term, page_term)
