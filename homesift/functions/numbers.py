"""Reading numbers from text. Whatever can't be read gives null."""

from collections.abc import Mapping

from homesift.functions.sql import collection_literal, quote
from homesift.functions.text import extract_or_null, strip
from homesift.wording import CELL_TRIM_CHARS, NEGOTIABLE_MARKER, ORDINAL_SUFFIX

# Narrower than a cast, which also takes "1e3", "NaN" and "1d".
DECIMAL_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+"

# A price is short by a factor if unit price x area / price lies within the factor's bounds. They
# leave 5% for unit prices that the advertiser rounded.
ABBREVIATION_BANDS = {10: (9.5, 10.5), 100: (95, 105), 1000: (950, 1050)}


def parse_decimal(text: str) -> str:
    """A plain decimal with a dot, such as ``-12.5``."""
    digits = extract_or_null(text, rf"^({DECIMAL_PATTERN})\z")
    return f"try_cast({digits} AS double)"


def parse_integer(text: str) -> str:
    """A whole number that fits 32 bits, with any white space around it."""
    digits = extract_or_null(strip(text), r"^([+-]?[0-9]++)\z")
    return f"try_cast({digits} AS int)"


def parse_greek_number(text: str) -> str:
    """A number with dots between thousands and a decimal comma, such as ``1.234,50``."""
    return parse_decimal(f"translate({strip(text)}, ',.', '.')")


def is_negotiable(price_text: str) -> str:
    """Whether the advertiser marked the price as open to offers."""
    return f"coalesce(contains({price_text}, {quote(NEGOTIABLE_MARKER)}), false)"


def price(text: str) -> str:
    """An amount in euros, with or without the currency sign and the negotiable marker."""
    return parse_greek_number(
        strip(f"replace({text}, {quote(NEGOTIABLE_MARKER)})", CELL_TRIM_CHARS)
    )


def parse_area(text: str) -> str:
    """An area; a range such as ``80-100`` gives its middle."""
    low, high = (
        parse_greek_number(f"split_part({text}, '-', {part})") for part in (1, 2)
    )
    return (
        f"if(contains({text}, '-'), ({low} + {high}) / 2, {parse_greek_number(text)})"
    )


def parse_floor_level(text: str, named_floors: Mapping[str, str]) -> str:
    """The level of a floor that is given by its name or as an ordinal."""
    named = f"try_element_at({collection_literal(dict(named_floors), 'map<string,string>')}, {text})"
    ordinal = parse_decimal(strip(f"replace({text}, {quote(ORDINAL_SUFFIX)})"))
    return f"coalesce(try_cast({named} AS double), {ordinal})"


def scale_factor(ratio: str, bands: Mapping[float, tuple[float, float]]) -> str:
    """The factor whose band holds ``ratio``, bounds included; null if there is none."""
    cases = " ".join(
        f"WHEN {ratio} >= {low}D AND {ratio} <= {high}D THEN {factor}D"
        for factor, (low, high) in bands.items()
    )
    return f"CASE {cases} END"
