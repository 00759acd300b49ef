"""Java regular expressions for parsing HTML.

Repeated groups use possessive quantifiers, so they neither backtrack nor grow the stack on long
pages. Character runs use greedy quantifiers, which Java matches several times faster, and are
either atomic or followed by a pattern that can't fail.
"""

import re
from collections.abc import Sequence

from homesift.site_profile import Selector

# Elements that have no content and no end tag.
_VOID_TAGS = "area base br col embed hr img input link meta param source track wbr"
# Elements whose content is raw text.
_RAW_TEXT_TAGS = "script style"
_CHILDLESS_TAGS = f"{_VOID_TAGS} {_RAW_TEXT_TAGS}"
# Maximum nesting depth that a pattern can match inside a selected element.
_MAX_DEPTH = 6
# Maximum nesting depth of the elements skipped while searching for an attribute.
_MAX_SKIPPED_DEPTH = 2

_TAG_NAME = r"(?>[a-zA-Z][^\s/>]*)"
_NAME_END = r"(?![^\s/>])"
_ATTRIBUTE_VALUE = r"""(?>\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))"""
# Everything between the name of a start tag and its closing ">" or "/>".
_ATTRIBUTES = rf"(?:[^>=/]+|={_ATTRIBUTE_VALUE}|/(?!>))*+"

# The following patterns start after the opening "<".
_END_TAG = r"/[^>]*>?"
_START_TAG = rf"[a-zA-Z][^\s/>]*[^>=]*(?:={_ATTRIBUTE_VALUE}[^>=]*)*+>?"
_COMMENT = r"!--(?s:-?>|.*?(?:--!?>|\z))|(?:[!?]|/(?![a-zA-Z]))[^>]*>?"
_LONE_BRACKET = r"(?![a-zA-Z/!?])"


def markup() -> str:
    """Match a tag, comment, script or style. Groups 1 and 2 capture script and style text."""
    return f"<(?:{_after_bracket(verbatim_content='(.*?)')})"


def tag_name() -> str:
    """Capture the name of a single tag in group 1, including the leading slash of an end tag.

    Start tags that leave no element open don't match.
    """
    return f"^<(/{_TAG_NAME}|(?!{_any_tag_name(_CHILDLESS_TAGS)}){_TAG_NAME}(?={_ATTRIBUTES}>))"


def selected_tag(selector: Selector) -> str:
    """Match text that contains a selected start tag."""
    return f"^{_skip_to_selected_tag(selector)}{_TAG_NAME}{_ATTRIBUTES}/?>"


def first_element(selector: Selector) -> str:
    """Match the first selected element. Group 2 is one start tag character plus the content.

    The group is empty when the regex can't determine where the element ends: the nesting is too
    deep, or the content stops at a mismatched end tag, which may close an ancestor or nothing.
    """
    return f"^{_next_element(selector)}"


def each_element(selector: Selector) -> str:
    """Like ``first_element``, with one match per element.

    Matches can't overlap, so the group is also empty if the element may contain a nested match.
    """
    return r"\G" + _next_element(selector, guard=f"(?!{_any_tag_name(selector.tags)})")


def each_part(main: Selector, others: Sequence[Selector]) -> str:
    """Like ``each_element``, for multiple selectors. For ``others``, group 2 has the full start tag.

    The group is also empty if an element is self-closing, contains a selected element, or matches
    both ``main`` and one of ``others``.
    """
    content = _element_content(guard=f"(?!{_selected_tag_name(main, *others)})")
    tag = _TAG_NAME + _ATTRIBUTES
    skipped, captured = (
        f"(?:<(?!{_selected_tag_name(*excluded)}){tag})?+"
        for excluded in (others, [main])
    )
    return rf"\G{_content_before(main, *others)}(?=<({_TAG_NAME})){skipped}({captured}{content}|)"


def selected_start(selector: Selector) -> str:
    """Match text that starts with a selected tag."""
    return f"^<{_selected_tag_name(selector)}"


def leading_tag() -> str:
    """Match a start tag at the beginning of the text."""
    return f"^<{_START_TAG}"


def first_attribute(selector: Selector, name: str) -> str:
    """Capture the value of attribute ``name`` of the first selected start tag in group 1."""
    return f"^{_skip_to_selected_tag(selector)}{_tag_with_attribute(name)}"


def leading_attribute(container: Selector, selector: Selector, name: str) -> str:
    """Match ``first_attribute`` in the first container, if no end tag precedes the selected tag."""
    container_start = f"^{_skip_to_selected_tag(container)}{_TAG_NAME}{_ATTRIBUTES}>"
    return f"{container_start}{_skip_to_selected_tag(selector, guard='(?!/)')}{_tag_with_attribute(name)}"


def each_attribute(
    selector: Selector, path: Sequence[Selector], name: str
) -> tuple[str, int]:
    """Return a pattern like ``each_element`` with an attribute fast path, and its group index.

    Each selector in ``path`` selects its first match inside the previous one. If all skipped
    elements are closed and the target attribute is quoted, the group captures the opening quote and
    the value instead of the element's content.
    """
    guard = f"(?!{_any_tag_name(selector.tags)})"

    def descend_into(index: int, step: Selector) -> str:
        tag = f"<(?={_selected_tag_name(step)})"
        skipped = _content(
            _MAX_SKIPPED_DEPTH,
            f"{guard}(?!{_selected_tag_name(step)})",
            f"step{index}tag",
        )
        return f">(?>(?>[^<]*){tag}|{skipped}{tag}){guard}{_TAG_NAME}"

    steps = _ATTRIBUTES.join(
        descend_into(index, step) for index, step in enumerate(path)
    )
    fast_path = rf"""(?:{steps}{_attribute_named(name, "(?!=)")}=(?=["']))?+"""
    tag_suffix = f"""["']{_ATTRIBUTES}/?>"""
    capture = f"""((?>"[^"]*|'[^']*)(?={tag_suffix})|{_element_content(guard)}|/|)(?:{tag_suffix})?+"""
    pattern = rf"\G{_skip_to_selected_tag(selector)}({_TAG_NAME}){_ATTRIBUTES}{fast_path}{capture}"
    return pattern, 2 + _MAX_SKIPPED_DEPTH * len(path)


def _regex_alternation(words: str) -> str:
    return "|".join(map(re.escape, words.split()))


def _any_tag_name(tags: str) -> str:
    return f"(?i:{_regex_alternation(tags)}){_NAME_END}"


def _tag_letter_class(tags: str, index: int) -> str:
    """Build a case-insensitive character class from the letter at ``index`` of each tag name."""
    letters = "".join(sorted({tag[index] for tag in tags.lower().split()}))
    return f"[{letters}{letters.upper()}]"


def _raw_text_element(content: str = ".*?") -> str:
    return "|".join(
        rf"{_any_tag_name(tag)}{_ATTRIBUTES}>(?s:{content})(?:</{_any_tag_name(tag)}[^>]*>?|\z)"
        for tag in _RAW_TEXT_TAGS.split()
    )


def _after_bracket(verbatim_content: str = ".*?") -> str:
    return f"{_END_TAG}|{_raw_text_element(verbatim_content)}|{_START_TAG}|{_COMMENT}"


def _attribute_named(name: str, guard: str = "") -> str:
    """Match from the end of a tag name through the name of its first ``name`` attribute.

    Every skipped attribute must satisfy the lookahead ``guard``.
    """
    other_attribute = (
        rf"{guard}(?!(?i:{name})[\s/>=])[^\s/>][^\s/>=]*(?:\s*={_ATTRIBUTE_VALUE})?"
    )
    return rf"(?:[\s/]+|{other_attribute})*+(?i:{name})"


def _tag_with_attribute(name: str) -> str:
    value = r"""(?:\s*=\s*["']?)?((?<=")[^"]*|(?<=')[^']*|(?<=[=\s])[^\s>]*|)"""
    return f"{_TAG_NAME}(?={_ATTRIBUTES}/?>){_attribute_named(name)}{value}"


def _literal_or_numeric_references(text: str) -> str:
    """Match ``text``, allowing any character to be written as a numeric character reference."""
    return "".join(f"(?:{re.escape(c)}|&#(?i:0*{ord(c)}|x0*{ord(c):x});)" for c in text)


def _class_name(words: str) -> str:
    return f"(?:{'|'.join([_regex_alternation(words), *map(_literal_or_numeric_references, words.split())])})"


def _class_lookaheads(selector: Selector) -> str:
    """Build lookaheads that test a tag's class attribute from the end of the tag name."""
    conditions = []
    if selector.any_class:
        class_name = _class_name(selector.any_class)
        quoted = [rf"{q}(?:[^{q}]*\s)??{class_name}[\s{q}]" for q in "\"'"]
        conditions.append([*quoted, rf"{class_name}[\s>]"])
    if selector.exact_classes:
        class_names = [
            _class_name(class_name) for class_name in selector.exact_classes.split()
        ]
        quoted = [rf"{q}\s*" + r"\s+".join(class_names) + rf"\s*{q}" for q in "\"'"]
        conditions.append(
            quoted if len(class_names) > 1 else [*quoted, rf"{class_names[0]}[\s>]"]
        )
    if selector.class_contains:
        substring = _literal_or_numeric_references(selector.class_contains)
        quoted = [f"{q}[^{q}]*?{substring}" for q in "\"'"]
        conditions.append([*quoted, rf"""(?!["'])[^\s>]*?{substring}"""])
    assignment = rf"{_attribute_named('class')}\s*=\s*+"
    return "".join(
        f"(?={assignment}(?:{'|'.join(variants)}))" for variants in conditions
    )


def _selected_tag_name(*selectors: Selector) -> str:
    """Match the name of a start tag that satisfies any of the selectors."""
    return "|".join(
        _any_tag_name(sel.tags) + _class_lookaheads(sel) for sel in selectors
    )


def _skip_to_selected_tag(selector: Selector, guard: str = "") -> str:
    """Match everything up to and including the "<" of the next selected start tag.

    Every tag encountered must satisfy the lookahead ``guard``.
    """
    return f"{_content_before(selector, guard=guard)}<{guard}"


def _content_before(*selectors: Selector, guard: str = "") -> str:
    tags = " ".join([*(sel.tags for sel in selectors), _RAW_TEXT_TAGS])
    # Most tags can be skipped based on their first letter, without trying the longer alternatives.
    unrelated = f"{_END_TAG}|(?!{_tag_letter_class(tags, 0)}){_START_TAG}"
    skipped = f"{unrelated}|(?!{_selected_tag_name(*selectors)})(?:{_after_bracket()}|)"
    return f"(?>[^<]*)(?:<{guard}(?:{skipped})[^<]*)*+"


def _content(depth: int, guard: str, group: str = "tag") -> str:
    """Match text and elements nested up to ``depth`` levels, stopping at an unmatched end tag.

    Matching also stops before a tag that fails the lookahead ``guard``. Each level defines one
    named capture group prefixed with ``group``.
    """
    # Checking the first two letters rules out most tags without trying each name.
    prefix = _tag_letter_class(_CHILDLESS_TAGS, 0) + _tag_letter_class(
        _CHILDLESS_TAGS, 1
    )
    children = [
        f"(?={prefix})(?:{_raw_text_element()}|{_any_tag_name(_VOID_TAGS)}{_ATTRIBUTES}>)"
    ]
    if depth:
        end = rf"</(?i:\k<{group}{depth}>){_NAME_END}[^>]*>?|(?=</[a-zA-Z])|\z"
        rest = f">{_content(depth - 1, guard, group)}(?:{end})|/>"
        children.append(f"(?<{group}{depth}>{_TAG_NAME}){_ATTRIBUTES}(?:{rest})")
    child = "|".join([*children, _COMMENT, _LONE_BRACKET])
    return f"(?>[^<]*)(?:<(?!/[a-zA-Z]){guard}(?:{child})[^<]*)*+"


def _element_content(guard: str) -> str:
    """Match from the end of a start tag to the end of its element. Group 1 must be the tag name."""
    return rf">{_content(_MAX_DEPTH, guard)}(?=</(?i:\1){_NAME_END}|\z)"


def _next_element(selector: Selector, guard: str = "") -> str:
    return f"{_skip_to_selected_tag(selector)}({_TAG_NAME}){_ATTRIBUTES}({_element_content(guard)}|/|)"
