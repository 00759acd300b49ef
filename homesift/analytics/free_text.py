"""Extract structured field values from an ad's title and description.

A wrong value is worse than a null, so a value is extracted only if the text has exactly one, as a
whole word. Ranges, negations, future plans and clauses not about the property are ignored.
"""

import unicodedata
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from homesift.functions.sql import (
    collection_literal,
    let,
    quote,
    with_columns,
    with_columns_evaluated_once,
)
from homesift.functions.text import extract_all
from homesift.schemas import FIELD_TYPES

# The vocabulary below matches ``_normalize_text`` output: lowercase, no accents or final sigma.
_ACCENTED_LETTERS = "άέήίόύώϊϋΐΰ"
_UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
)

# Greek terms for property types, small numbers and floors, as they appear in free text.
_PROPERTY_TYPES = {
    **dict.fromkeys(["γκαρσονιερα", "στουντιο"], "Studio"),
    **dict.fromkeys(["δυαρι", "2αρι"], "Two Room"),
    **dict.fromkeys(["τριαρι", "3αρι"], "Three Room"),
    **dict.fromkeys(
        ["μεγαλο διαμερισμα", "τεσσαρι", "4αρι", "πενταρι"], "Bigger Appartment"
    ),
    **dict.fromkeys(["μονοκατοικια", "αυτονομο κτιριο"], "Condo"),
    **dict.fromkeys(["εξοχικη κατοικια", "εξοχικο σπιτι", "εξοχικο"], "Cottage"),
}
_NUMBER_WORDS = {
    word: n for n, word in enumerate("ενα δυο τρια τεσσερα πεντε εξι".split(), 1)
}
_ORDINAL_STEMS = {
    stem: n
    for n, stem in enumerate("πρωτ δευτερ τριτ τεταρτ πεμπτ εκτ εβδομ".split(), 1)
}
_FLOOR_LEVELS = {"υπογειο": -1, "ημιυπογειο": -0.5, "ισογειο": 0, "ημιωροφο": 0.5}

# Words for the property or its building, and words that introduce something nearby, separate or planned.
_PROPERTY_WORDS = (
    "ακινητο σπιτι διαμερισμα κατοικια μεζονετα κτιριο οικοδομη πολυκατοικια ετοσ"
)
_OFF_TOPIC_WORDS = (
    "διπλα απεναντι κοντα χωριστα σχεδιαζεται προβλεπεται προβλεπονται δυνατοτητα θα"
)
_ANNEX_WORDS = "αποθηκη παρκινγκ γκαραζ σταθμευσησ καταστημα"
_NEGATION_WORDS = "δεν δε οχι ουτε"

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"


def _regex_alternation(words: Iterable[str]) -> str:
    return "|".join(words.split() if isinstance(words, str) else words)


# Match a clause whose subject is not the property, or the rest of one from a negation or off-topic word.
_OTHER_SUBJECT = (
    rf"(?<![\p{{L}}\p{{N}}] )(?:ο|η|το|οι|τα) (?![0-9])"
    rf"(?!(?:\p{{L}}+ )?(?:{_regex_alternation(_PROPERTY_WORDS)}|{_regex_alternation(_PROPERTY_TYPES)}){_WORD_END})"
)
_OFF_TOPIC_MARKER = rf"(?:{_regex_alternation(_OFF_TOPIC_WORDS)}|{_regex_alternation(_NEGATION_WORDS)}){_WORD_END}|(?:{_regex_alternation(_ANNEX_WORDS)}) στ"
_OFF_TOPIC_CLAUSE = rf"{_WORD_START}(?:{_OTHER_SUBJECT}|{_OFF_TOPIC_MARKER})[^.,!;\n]*"

_NUMBER = rf"[0-9]{{1,2}}|{_regex_alternation(_NUMBER_WORDS)}"
_RANGE_SEPARATOR = r" ?[-–/] ?| (?:η|εωσ|ωσ) "
_NO_RANGE_BEFORE = (
    rf"(?<!{_WORD_START}(?:{_NUMBER})(?:ο|οσ|ου)?(?:{_RANGE_SEPARATOR}))(?<![0-9][.,])"
)
_NO_RANGE_AFTER = rf"(?!(?:{_RANGE_SEPARATOR})(?:{_NUMBER})|[.,][0-9]|\+)"


class _ExtractionRule(NamedTuple):
    field: str
    # Group 1 of each pattern captures the value, either as digits or as a key of ``words``.
    patterns: list[str]
    words: Mapping[str, object]

    def read(self, text: str) -> str:
        """Return SQL that extracts the distinct values from ``_strip_off_topic_clauses`` output."""
        matches = " || ".join(
            extract_all(text, f"{_WORD_START}{p}{_WORD_END}") for p in self.patterns
        )
        word_map = collection_literal(
            {word: str(v) for word, v in self.words.items()}, "map<string,string>"
        )
        value = f"try_cast(coalesce(try_element_at({word_map}, it), it) AS {FIELD_TYPES[self.field]})"
        return f"array_distinct(transform({matches}, it -> {value}))"


def _room_count_patterns(room_pattern: str) -> list[str]:
    return [
        rf"(?=(?:{_NUMBER}) ?(?:{room_pattern})(?![:\p{{L}}])){_NO_RANGE_BEFORE}({_NUMBER}) ?(?:{room_pattern})",
        rf"(?:{room_pattern}): ?({_NUMBER}){_NO_RANGE_AFTER}(?! ?τ\.?μ)",
    ]


def _year_patterns(keyword_pattern: str) -> list[str]:
    filler = "(?:πληρωσ |ριζικα )?(?:το |του )?"
    return [
        rf"(?:{keyword_pattern}):? {filler}((?:18|19|20)[0-9]{{2}}){_NO_RANGE_AFTER}"
    ]


_ORDINAL = rf"([0-9]{{1,2}}|{_regex_alternation(_ORDINAL_STEMS)})(?:οσ|ου|ο)"
# On its own, "εξοχικό" means a holiday home. Before another noun it only means "rural".
_TYPE_RULE = _ExtractionRule(
    "type",
    [
        rf"(?!εξοχικο (?!σπιτι|με |σε |στ)\p{{L}})({_regex_alternation(_PROPERTY_TYPES)})"
    ],
    _PROPERTY_TYPES,
)
_EXTRACTION_RULES = (
    _TYPE_RULE,
    _ExtractionRule(
        "floor",
        [
            rf"{_NO_RANGE_BEFORE}{_ORDINAL} οροφ(?:οσ|ου|ο)",
            rf"οροφοσ: ?{_ORDINAL}?{_NO_RANGE_AFTER}",
            rf"(?:οροφοσ: ?|στον? )({_regex_alternation(_FLOOR_LEVELS)})σ?",
        ],
        {**_ORDINAL_STEMS, **_FLOOR_LEVELS},
    ),
    _ExtractionRule(
        "bedrooms", _room_count_patterns("υ/δ|υπνοδωματι[οα]|υπνοδωμ"), _NUMBER_WORDS
    ),
    _ExtractionRule(
        "bathrooms", _room_count_patterns("μπανι[οα]|λουτρ[οα]"), _NUMBER_WORDS
    ),
    _ExtractionRule(
        "construction_year",
        _year_patterns("χτιστηκε|κατασκευαστηκε|κατασκευησ?|οικοδομη"),
        {},
    ),
    _ExtractionRule(
        "renovation_year",
        _year_patterns("ανακαινιστηκε|ανακαινισμεν[οη]|ανακαινισησ?"),
        {},
    ),
)
TEXT_FIELDS = tuple(rule.field for rule in _EXTRACTION_RULES)


def extract_property_type(text: str) -> str:
    """Return SQL for the property type in a text, or null unless exactly one is mentioned."""
    return _single_value_or_null(
        let("plain", _strip_off_topic_clauses(text), _TYPE_RULE.read)
    )


def fill_from_text(listings: DataFrame) -> DataFrame:
    """Fill null ``TEXT_FIELDS`` from the title, falling back to the description.

    Existing values are never overwritten. ``filled_fields`` lists the fields that were filled.
    """
    filled_names = (
        f"if({f} IS NULL AND _{f} IS NOT NULL, '{f}', NULL)" for f in TEXT_FIELDS
    )
    return with_columns(
        _with_text_values(listings),
        **{field: f"coalesce({field}, _{field})" for field in TEXT_FIELDS},
        filled_fields=f"concat_ws(',', {', '.join(filled_names)})",
    ).drop(*(f"_{field}" for field in TEXT_FIELDS))


def find_text_conflicts(listings: DataFrame) -> DataFrame:
    """Return one row per listing and ``field`` where ``form_value`` differs from ``text_value``."""
    stack_args = (
        f"'{field}', string({field}), string(_{field})" for field in TEXT_FIELDS
    )
    stack_expr = f"stack({len(TEXT_FIELDS)}, {', '.join(stack_args)}) AS (field, form_value, text_value)"
    unpivoted = _with_text_values(listings).selectExpr("listing_id", stack_expr)
    return unpivoted.filter("form_value != text_value")


def _with_text_values(listings: DataFrame) -> DataFrame:
    """Add a ``_<field>`` column with the value extracted from the text for each field."""
    text_exprs = {
        "_heading": _strip_off_topic_clauses("name"),
        "_body": _strip_off_topic_clauses("description"),
    }
    value_exprs = {
        f"_{rule.field}": f"coalesce({_single_value_or_null(rule.read('_heading'))}, {_single_value_or_null(rule.read('_body'))})"
        for rule in _EXTRACTION_RULES
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(listings, **text_exprs), **value_exprs
    ).drop(*text_exprs)


def _normalize_text(text: str) -> str:
    unaccented = (
        f"translate(lower({text}), '{_ACCENTED_LETTERS}ς', '{_UNACCENTED_LETTERS}σ')"
    )
    without_marks = f"regexp_replace({unaccented}, {quote(r'\p{M}')}, '')"
    return f"regexp_replace({without_marks}, {quote(r'\h{2,}|[\h&&[^ ]]')}, ' ')"


def _strip_off_topic_clauses(text: str) -> str:
    return f"regexp_replace({_normalize_text(text)}, {quote(_OFF_TOPIC_CLAUSE)}, '.')"


def _single_value_or_null(values: str) -> str:
    return let("stated", values, lambda arr: f"if(size({arr}) = 1, {arr}[0], NULL)")
