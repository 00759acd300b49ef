"""Selecting elements, attributes and text from HTML.

The rules are those of a forgiving parser. Names ignore case; attributes take either quote or none.
Nothing inside a comment, script or style is an element. An end tag closes the nearest open element
of its name and everything still open inside it, and is ignored if there is none. What is never
closed ends with the page.

An element is represented by its content, which is HTML again, so selections nest. One pattern
finds nearly all elements. Where it reports that it can't tell an element's end, a slower fold over
the page's tags, with a stack of the open ones, takes over.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from homesift.functions import markup_patterns as patterns
from homesift.functions.entities import (
    CHARACTER_REFERENCE,
    decode_attribute,
    decode_reference,
)
from homesift.functions.sql import let, quote
from homesift.functions.text import extract, extract_all, extract_or_null
from homesift.site_profile import Selector

_MIN_TAGS_PER_SEGMENT = 16
_TOKENS_PER_BLOCK = 64
# The places of the first token of an element's content, and of the one after its last.
_SPAN_START = "int(shiftright(span, 32) + 1)"
_SPAN_STOP = f"int(span % {2**32})"


def select_elements(html: str, selector: Selector, outermost: bool = False) -> str:
    """The content of every element that ``selector`` matches, in document order.

    With ``outermost``, those inside another match are left out, so that no markup appears twice.
    """

    def contents(page: str, found: str) -> str:
        return f"""if(array_contains({found}, ''),
                      {_select_elements_by_stack(page, selector, outermost)},
                      transform({found}, content -> substr(content, 2)))"""

    def search(page: str) -> str:
        found = extract_all(page, patterns.each_element(selector), 2)
        return let("found", found, partial(contents, page))

    return let("page", html, search)


def element_pieces(html: str, selector: Selector) -> str:
    """``elements`` as a struct in which no markup appears twice, however deeply they nest.

    If ``spans`` is null, each of the ``pieces`` is an element. Else the elements are these pieces
    ``joined`` by the spans, and so are the elements' texts the pieces' texts.
    """

    def by_stack(tokens: str) -> str:
        return f"named_struct('pieces', {tokens}, 'spans', {_find_element_spans(tokens, selector)})"

    def pieces(page: str, found: str) -> str:
        contents = f"transform({found}, content -> substr(content, 2))"
        return f"""if(array_contains({found}, ''), {let("tokens", _tokenize(page), by_stack)},
                      named_struct('pieces', {contents}, 'spans', NULL))"""

    def search(page: str) -> str:
        found = extract_all(page, patterns.each_element(selector), 2)
        return let("found", found, partial(pieces, page))

    return let("page", html, search)


def joined(pieces: str, spans: str) -> str:
    """The pieces of each span as one text. A long span takes whole blocks, each joined once."""
    size = _TOKENS_PER_BLOCK
    first = f"int(({_SPAN_START} + {size - 1}) DIV {size})"
    last = f"int({_SPAN_STOP} DIV {size})"
    block = _join_slice(pieces, f"n * {size}", f"(n + 1) * {size}")
    text = f"""if({first} >= {last}, {_join_slice(pieces, _SPAN_START, _SPAN_STOP)}, concat(
        {_join_slice(pieces, _SPAN_START, f"{first} * {size}")}, {_join_slice("blocks", first, last)},
        {_join_slice(pieces, f"{last} * {size}", _SPAN_STOP)}))"""
    blocks = f"transform(sequence(0, int(size({pieces}) DIV {size})), n -> {block})"
    return let("blocks", blocks, lambda _: f"transform({spans}, span -> {text})")


def first_element(html: str, selector: Selector) -> str:
    """The content of the first element that ``selector`` matches, or null."""

    def content(page: str, found: str) -> str:
        return f"""CASE
            WHEN {found} != '' THEN substr({found}, 2)
            WHEN {page} RLIKE {quote(patterns.selected_tag(selector))}
                THEN get({_select_elements_by_stack(page, selector)}, 0) END"""

    def search(page: str) -> str:
        found = extract(page, patterns.first_element(selector), 2)
        return let("found", found, partial(content, page))

    return let("page", html, search)


def first_attribute(
    html: str, selector: Selector, name: str, inside: Selector | None = None
) -> str:
    """The attribute ``name`` of the first element that ``selector`` matches, or null.

    With ``inside``, only the first element that it matches is searched.
    """
    return decode_attribute(_encoded_attribute(html, selector, name, inside))


def select_attribute_per_element(
    html: str,
    each: Selector,
    selector: Selector,
    name: str,
    inside: Selector | None = None,
) -> str:
    """The ``first_attribute`` in each of some ``elements``, mostly read in the same pass."""
    path = [selector] if inside is None else [inside, selector]
    search = _encoded_attribute("item", selector, name, inside)
    value = decode_attribute(
        f"if(left(item, 1) IN ('>', '/'), {search}, substr(item, 2))"
    )

    def items(page: str) -> str:
        found = extract_all(page, *patterns.each_attribute(each, path, name))
        by_stack = f"transform({_select_elements_by_stack(page, each)}, content -> '>' || content)"
        return let(
            "found", found, lambda it: f"if(array_contains({it}, ''), {by_stack}, {it})"
        )

    return f"transform({let('page', html, items)}, item -> {value})"


def extract_text(html: str) -> str:
    """All text outside tags, joined without separators and with references decoded once."""

    def without_markup(source: str) -> str:
        return f"regexp_replace({source}, {quote(patterns.markup())}, '$1$2')"

    def text(source: str) -> str:
        pieces = extract_all(
            source, f"(?:[^<&]+|{patterns.markup()}|<)++|{CHARACTER_REFERENCE}", 0
        )
        read = f"if(startswith(piece, '&'), {decode_reference('piece')}, {without_markup('piece')})"
        return f"""CASE
            WHEN contains({source}, '&') THEN array_join(transform({pieces}, piece -> {read}), '')
            WHEN contains({source}, '<') THEN {without_markup(source)}
            ELSE {source} END"""

    return let("source", html, text)


@dataclass(frozen=True)
class MultiSelectorScan:
    """Several selections that share one pass over a page, instead of reading it once each.

    The column ``parts`` must hold the value of ``scan``. That is null where the selected elements
    nest or their ends are unclear, and each selection then reads that page on its own.
    """

    html: str
    parts: str
    # The selector with the most elements, whose start tags are not kept.
    main: Selector
    others: Sequence[Selector]

    def scan(self) -> str:
        """All selected elements of the page."""
        found = extract_all(self.html, patterns.each_part(self.main, self.others), 2)
        return let(
            "found", found, lambda it: f"if(array_contains({it}, ''), NULL, {it})"
        )

    def element_pieces(self) -> str:
        """``element_pieces`` for the main selector."""
        found = f"filter({self.parts}, part -> startswith(part, '>'))"
        pieces = f"transform({found}, part -> substr(part, 2))"
        alone = element_pieces(self.html, self.main)
        return self._or_else(f"named_struct('pieces', {pieces}, 'spans', NULL)", alone)

    def outermost_elements(self, selector: Selector) -> str:
        """The outermost ``elements`` for one of the other selectors."""
        contents = f"transform({self._of(selector)}, part -> {self._content('part')})"
        return self._or_else(
            contents, select_elements(self.html, selector, outermost=True)
        )

    def first_element(self, selector: Selector) -> str:
        """``first_element`` for one of the other selectors."""
        content = self._content(f"get({self._of(selector)}, 0)")
        return self._or_else(content, first_element(self.html, selector))

    def first_attribute(self, selector: Selector, name: str) -> str:
        """``first_attribute`` for one of the other selectors."""
        source = self._or_else(f"get({self._of(selector)}, 0)", self.html)
        return first_attribute(source, selector, name)

    def _of(self, selector: Selector) -> str:
        # A pattern decodes the whole part first, so most are ruled out by their names.
        starts = [f"<{tag}" for tag in selector.tags.split()]
        named = " OR ".join(
            f"lower(left(part, {len(it)})) = lower({quote(it)})" for it in starts
        )
        is_selected = (
            f"({named}) AND part RLIKE {quote(patterns.selected_start(selector))}"
        )
        return f"filter({self.parts}, part -> startswith(part, '<') AND {is_selected})"

    def _or_else(self, shared: str, alone: str) -> str:
        return f"if({self.parts} IS NULL, {alone}, {shared})"

    @staticmethod
    def _content(part: str) -> str:
        return f"regexp_replace({part}, {quote(patterns.leading_tag())}, '')"


def _encoded_attribute(
    html: str, selector: Selector, name: str, inside: Selector | None
) -> str:
    anywhere = patterns.first_attribute(selector, name)
    if inside is None:
        return extract_or_null(html, anywhere)
    # Whatever comes before any end tag is certainly inside, which mostly saves finding the end.
    early = extract_or_null(html, patterns.leading_attribute(inside, selector, name))
    return (
        f"coalesce({early}, {extract_or_null(first_element(html, inside), anywhere)})"
    )


def _select_elements_by_stack(
    html: str, selector: Selector, outermost: bool = False
) -> str:
    """``elements`` for any markup at all."""

    def contents(tokens: str) -> str:
        content = _join_slice(tokens, _SPAN_START, _SPAN_STOP)
        return f"transform({_find_element_spans(tokens, selector, outermost)}, span -> {content})"

    return let("tokens", _tokenize(html), contents)


def _tokenize(html: str) -> str:
    return extract_all(html, f"[^<]+|{patterns.markup()}|<", 0)


def _join_slice(pieces: str, start: str, stop: str) -> str:
    return f"array_join(slice({pieces}, {start} + 1, {stop} - {start}), '')"


def _find_element_spans(
    tokens: str, selector: Selector, outermost: bool = False
) -> str:
    spans = partial(_spans, n_tokens=f"size({tokens})", outermost=outermost)
    return let("tags", _parse_tags(tokens, selector), spans)


def _parse_tags(tokens: str, selector: Selector) -> str:
    """The tokens that matter. An end tag's name keeps its slash; a self-closed tag has none."""
    name = extract("token", patterns.tag_name())
    return f"""filter(
        transform({tokens}, (token, place) -> named_struct(
            'name', translate({name}, '{ascii_uppercase}', '{ascii_lowercase}'),
            'place', place,
            'selected', token RLIKE {quote(patterns.selected_tag(selector))})),
        tag -> tag.name != '' OR tag.selected)"""


def _spans(tags: str, n_tokens: str, outermost: bool) -> str:
    """For each selected element, the places of its start tag and of whatever ends it.

    A fold copies its state at every step. So the two places share one long, and the tags are folded
    in stretches of about the root of their number. A stretch has only the innermost open tags in
    its state, and counts how many of the ``outer`` ones it has closed.
    """

    def spans_with(closed: str, until: str) -> str:
        return f"""state.spans || transform(
            filter({closed}, opened -> opened.selected),
            opened -> shiftleft(bigint(opened.place), 32) + {until})"""

    def state(
        open_tags: str, spans: str = "state.spans", n_gone: str = "state.n_gone"
    ) -> str:
        return (
            f"named_struct('open', {open_tags}, 'spans', {spans}, 'n_gone', {n_gone})"
        )

    length = f"greatest(int(sqrt(size({tags})) / 2), {_MIN_TAGS_PER_SEGMENT})"
    no_spans = "CAST(array() AS array<bigint>)"
    outer = "slice(so_far.open, state.n_gone + 1, size(so_far.open))"
    is_inside = (
        "array_contains(state.open.selected, true) OR known.selected_at > state.n_gone"
    )
    new = f"struct(tag.name, tag.place, tag.selected AND NOT ({is_inside}) AS selected)"
    new = new if outermost else "tag"

    n_inner = "int(array_position(state.open.name, substr(tag.name, 2)))"
    n_outer = f"""if(array_contains(known.names, substr(tag.name, 2)),
                     int(array_position({outer}.name, substr(tag.name, 2))), 0)"""
    closed_inner = spans_with(f"slice(state.open, 1, {n_inner})", "tag.place")
    closed_outer = spans_with(
        f"state.open || slice({outer}, 1, {n_outer})", "tag.place"
    )
    stretch = f"""aggregate(
        slice({tags}, first_tag, {length}),
        {state(f"slice(so_far.open, 1, {length})", no_spans, length)},
        (state, tag) -> CASE
            WHEN tag.name = ''
                THEN {state("state.open", spans_with(f"array({new})", "tag.place + 1"))}
            WHEN NOT startswith(tag.name, '/') THEN {state(f"array({new}) || state.open")}
            WHEN {n_inner} > 0
                THEN {state(f"slice(state.open, {n_inner} + 1, size(state.open))", closed_inner)}
            WHEN {n_outer} > 0 THEN {state("array()", closed_outer, f"state.n_gone + {n_outer}")}
            ELSE state END,
        state -> {state(f"state.open || {outer}", "so_far.spans || state.spans")})"""
    known = """struct(array_distinct(so_far.open.name) AS names,
                      array_position(so_far.open.selected, true) AS selected_at)"""
    return f"""aggregate(
        sequence(1, size({tags}) + 1, {length}),
        {state(f"slice({tags}, 1, 0)", no_spans, "0")},
        (so_far, first_tag) -> {let("known", known, lambda _: stretch)},
        state -> sort_array({spans_with("state.open", n_tokens)}))"""
