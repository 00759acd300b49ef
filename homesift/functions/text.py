"""Trimming, matching and splitting of text."""

from itertools import chain

from homesift.functions.sql import quote, quote_all

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str, characters: str = WHITE_SPACE) -> str:
    """``text`` without any run of ``characters`` at either end."""
    return f"btrim({text}, {quote(characters)})"


def extract(text: str, pattern: str, group: int = 1) -> str:
    """A group of the first match of ``pattern``; the empty string if there is none."""
    return f"regexp_extract({text}, {quote(pattern)}, {group})"


def extract_all(text: str, pattern: str, group: int = 1) -> str:
    """A group of every match of ``pattern``."""
    return f"regexp_extract_all({text}, {quote(pattern)}, {group})"


def extract_or_null(text: str, pattern: str, group: int = 1) -> str:
    """A group of the first match of ``pattern``; null if there is none.

    This is what to cast: ``try_cast`` builds an exception for every text that it can't read.
    """
    return f"get({extract_all(text, pattern, group)}, 0)"


def parse_json(text: str, data_type: str, **options: str) -> str:
    """``from_json`` without its default limit of 20 million characters per string."""
    settings = chain.from_iterable({"maxStringLen": str(2**31 - 1), **options}.items())
    return f"from_json({text}, {quote(data_type)}, map({quote_all(settings)}))"


def split_comma_separated(text: str) -> str:
    """The distinct, stripped and non-empty pieces of a comma-separated list."""
    pieces = f"transform(split({text}, ','), piece -> {strip('piece')})"
    return f"array_remove(array_distinct({pieces}), '')"
