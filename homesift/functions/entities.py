"""SQL expressions for decoding HTML5 character references, such as ``&euro;`` and ``&#932;``."""

from functools import cache
from html.entities import html5

from homesift.functions.sql import collection_literal, let, quote
from homesift.functions.text import extract, extract_all

_NUMERIC_REFERENCE = r"&#(?:[0-9]++|[xX][0-9a-fA-F]++);?"
# Matches an ampersand and the longest following text that could be part of a reference.
CHARACTER_REFERENCE = rf"{_NUMERIC_REFERENCE}|&(?:[a-zA-Z0-9]++;?)?"
# Inside an attribute, a name followed by "=" is a query parameter, as in "?a=1&copy=2". Including
# the "=" in the token prevents it from matching an entity name.
_ATTRIBUTE_TOKEN = rf"{_NUMERIC_REFERENCE}|&(?:[a-zA-Z0-9]++[;=]?)?|[^&]++"

# Lengths (including the ampersand) of legacy entity names that need no semicolon, longest first.
_LEGACY_ENTITY_LENGTHS = sorted(
    {len(name) + 1 for name in html5 if not name.endswith(";")}, reverse=True
)

# HTML5 interprets code points 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([point]).decode("cp1252", "ignore") or chr(point) for point in range(128, 160)
)


def decode_reference(reference: str) -> str:
    """Decode a ``CHARACTER_REFERENCE`` match. Unknown references are returned unchanged."""
    return _decode(reference, _LEGACY_ENTITY_LENGTHS)


def decode_attribute(value: str) -> str:
    """Decode the character references in an attribute value in a single pass."""

    def decode_tokens(encoded: str) -> str:
        tokens = extract_all(encoded, _ATTRIBUTE_TOKEN, 0)
        decoded_token = f"if(startswith(piece, '&'), {_decode('piece', [])}, piece)"
        joined = f"array_join(transform({tokens}, piece -> {decoded_token}), '')"
        return f"if(contains({encoded}, '&'), {joined}, {encoded})"

    return let("encoded", value, decode_tokens)


def _decode(reference: str, prefix_lengths: list[int]) -> str:
    """Decode a numeric reference, or look up the full name and then prefixes of the given lengths."""
    lengths = ", ".join([f"length({reference})", *map(str, prefix_lengths)])
    entity_map = (
        f"try_element_at({_entity_map_by_initial()}, substr({reference}, 2, 1))"
    )
    decoded_entity = f"try_element_at({entity_map}, left({reference}, n)) || substr({reference}, n + 1)"
    return f"""if(
        startswith({reference}, '&#'),
        {_decode_numeric_reference(reference)},
        aggregate(array({lengths}), string(NULL),
                  (known, n) -> coalesce(known, {decoded_entity}),
                  known -> coalesce(known, {reference})))"""


@cache
def _entity_map_by_initial() -> str:
    """Build a map of all named references, nested by first letter because Spark map lookups are linear."""
    by_initial: dict[str, dict[str, str]] = {}
    for name, characters in html5.items():
        by_initial.setdefault(name[0], {})[f"&{name}"] = characters
    return collection_literal(by_initial, "map<string,map<string,string>>")


def _decode_numeric_reference(reference: str) -> str:
    # Eight significant digits already exceed the Unicode range in either base, so ignore the rest.
    digits = extract(reference, "^&#[xX]?0*([0-9a-fA-F]{1,8})")
    base = f"if(substr({reference}, 3, 1) IN ('x', 'X'), 16, 10)"
    return let("point", f"bigint(conv({digits}, {base}, 10))", _decode_code_point)


def _decode_code_point(point: str) -> str:
    # Prepend a byte order mark so that the decoder does not strip a reference to U+FEFF.
    return f"""CASE
        WHEN {point} = 0 OR {point} > {0x10FFFF} OR ({point} >= {0xD800} AND {point} <= {0xDFFF})
            THEN '\N{REPLACEMENT CHARACTER}'
        WHEN {point} >= 128 AND {point} < 160
            THEN substr({quote(_WINDOWS_1252)}, int({point}) - 127, 1)
        ELSE decode(unhex('0000FEFF' || lpad(hex({point}), 8, '0')), 'UTF-32') END"""
