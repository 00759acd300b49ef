"""SQL expressions for translating category values to English."""

from collections.abc import Mapping

from homesift.functions.sql import collection_literal, quote
from homesift.wording import (
    ENERGY_PHRASES,
    GREEK_ENERGY_GRADES,
    LATIN_ENERGY_GRADES,
    HOMOGLYPH_ENERGY_GRADES,
)

# Matches the Unicode blocks "Greek and Coptic" and "Greek Extended".
_GREEK_LETTER = "[\u0370-\u03ff\u1f00-\u1fff]"


def translate_terms(text: str, terms: Mapping[str, str]) -> str:
    """Replace all occurrences of each term in ``text``, applying the terms in order.

    Terms match as substrings, so multi-valued fields are translated in place. An exact-match lookup
    would miss them.
    """
    replacements = collection_literal(list(terms.items()), "array<array<string>>")
    return f"aggregate({replacements}, {text}, (so_far, step) -> replace(so_far, step[0], step[1]))"


def energy_class(text: str) -> str:
    """Map an energy grade to the Latin grade of the same rank, or a status phrase to English.

    Not idempotent, so apply it only once: the eighth grade maps to H, but a Latin H maps to G.
    """
    source_chars = GREEK_ENERGY_GRADES + "".join(HOMOGLYPH_ENERGY_GRADES)
    target_chars = LATIN_ENERGY_GRADES + "".join(HOMOGLYPH_ENERGY_GRADES.values())
    phrase = f"try_element_at({collection_literal(ENERGY_PHRASES, 'map<string,string>')}, {text})"
    return f"""if(substr({text}, 2) IN ('', '+'),
                  translate({text}, {quote(source_chars)}, {quote(target_chars)}),
                  coalesce({phrase}, {text}))"""


def has_greek(text: str) -> str:
    """Check whether ``text`` contains any Greek character."""
    return f"{text} RLIKE {quote(_GREEK_LETTER)}"
