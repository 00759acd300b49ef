"""SQL expressions for parsing CSV stored in a string column, where the schema varies by row.

``from_csv`` is unsuitable because it requires one schema for all rows and parses one record per row.
"""

from homesift.functions.sql import quote
from homesift.functions.text import extract, extract_all

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
# A carriage return is treated as data unless it is followed by a line feed.
_UNQUOTED_CONTENT = r"(?:[^,\r\n]+|\r(?!\n))*+"
# A quote is special only at the start of a value. An unclosed quote consumes the rest of the text.
_VALUE = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_UNCLOSED_RECORD = rf'^(?:{_VALUE},)*+"{_QUOTED_CONTENT}\z'


def split_records(text: str) -> str:
    """Split CSV text into records, dropping line terminators and empty lines."""
    records = extract_all(text, rf"({_VALUE}(?:,{_VALUE})*+)(?:\r?\n|\z)")
    return f"array_remove({records}, '')"


def split_raw_values(record: str) -> str:
    """Split a record into raw values, preserving quotes."""
    return extract_all(f"',' || {record}", f",({_VALUE})")


def values(record: str) -> str:
    """Split a record into unquoted values."""
    content, suffix = (
        extract("written", rf'^"({_QUOTED_CONTENT})"?(?s:(.*))', group)
        for group in (1, 2)
    )
    unquoted = f"""if(startswith(written, '"'), replace({content}, '""', '"') || {suffix}, written)"""
    return f"transform({split_raw_values(record)}, written -> {unquoted})"


def quote_value(value: str) -> str:
    """Quote a value for CSV output, escaping embedded quotes."""
    return f"""concat('"', replace({value}, '"', '""'), '"')"""


def has_unclosed_quote(record: str) -> str:
    """Check whether the record ends inside a quoted value, as can happen in a truncated file."""
    return f"{record} RLIKE {quote(_UNCLOSED_RECORD)}"
