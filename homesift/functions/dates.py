"""SQL expressions for parsing Greek or English dates. Unparseable and invalid dates return null."""

from collections.abc import Mapping
from itertools import product

from homesift.functions.sql import collection_literal, quote
from homesift.functions.text import extract_or_null
from homesift.wording import TODAY_MARKER

_ENGLISH_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

_DAY = "([0-9]{1,2})"
_YEAR = "((?!0000)[0-9]{4})"
_WORDED_DATE = rf"(?U)^\s*+(?:\S++\s++)?{_DAY}\s++(\S++)\s++{_YEAR}\s*+\z"
_SLASHED_DATE = rf"^(?:(?:{_DAY}/)?([^/]++)/)?{_YEAR}\z"
_ISO_DATE = r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?: 00:00:00)?\z"


def parse_posting_date(text: str, today: str, months: Mapping[str, str]) -> str:
    """A date such as ``Δευτέρα, 4 Ιαν 2021``. The word for today gives the date ``today``."""
    cleaned_text = f"replace({text}, ',')"
    day, month, year = (
        extract_or_null(cleaned_text, _WORDED_DATE, group) for group in (1, 2, 3)
    )
    parsed_date = _try_make_date(
        year, f"try_element_at({_month_number_map(months)}, {month})", day
    )
    return f"if(contains({text}, {quote(TODAY_MARKER)}), {today}, {parsed_date})"


def parse_availability_date(text: str, months: Mapping[str, str]) -> str:
    """Parse ``5/Ιαν/2021``, ``Mar/2021`` or ``2021``. A missing day or month defaults to 1."""
    day, month, year = (
        extract_or_null(text, _SLASHED_DATE, group) for group in (1, 2, 3)
    )
    month_numbers = _month_number_map({**months, "": _ENGLISH_MONTHS[0]})
    return _try_make_date(
        year, f"try_element_at({month_numbers}, {month})", f"if({day} = '', '1', {day})"
    )


def parse_year_start(text: str) -> str:
    """Return January 1 of the single four-digit year in text such as ``περίπου 1995``."""
    year = extract_or_null(f"regexp_replace({text}, '[^0-9.-]', '')", rf"^{_YEAR}\z")
    return f"try_cast({year} AS date)"


def parse_iso_date(text: str) -> str:
    """Parse an ISO date such as ``2021-01-04``, optionally followed by ``00:00:00``."""
    return f"try_cast({extract_or_null(text, _ISO_DATE)} AS date)"


def month_start(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'MONTH')"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS timestamp_ntz))"


def format_minute_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``DD-MM-YYYY HH:MM``, independent of the session time zone."""
    parts = ", ".join(
        f"{part}({timestamp})" for part in ("day", "month", "year", "hour", "minute")
    )
    return f"if({timestamp} IS NULL, NULL, format_string('%02d-%02d-%04d %02d:%02d', {parts}))"


def _try_make_date(year: str, month: str, day: str) -> str:
    return f"try_cast(concat({year}, '-', {month}, '-', {day}) AS date)"


def _month_number_map(months: Mapping[str, str]) -> str:
    """Build a map literal from month terms and English abbreviations (any case) to month numbers."""
    english_numbers = {
        "".join(letters): str(number)
        for number, name in enumerate(_ENGLISH_MONTHS, start=1)
        for letters in product(*zip(name, name.upper()))
    }
    term_numbers = {
        term: english_numbers.get(abbreviation) for term, abbreviation in months.items()
    }
    return collection_literal({**term_numbers, **english_numbers}, "map<string,string>")
