"""Building and reading the URLs of a site."""

import re

from homesift.functions.numbers import DECIMAL_PATTERN
from homesift.functions.sql import let, quote
from homesift.functions.text import extract_or_null
from homesift.site_profile import SiteProfile


def build_index_url(region: str, page_no: str, site: SiteProfile) -> str:
    """The URL of one page of a region's list of ads."""
    query = f"format_string({quote(site.index_query)}, {region}, {page_no})"
    return f"concat({quote(f'{site.base_url}{site.index_path}?')}, {query})"


def parse_index_page_no(url: str, site: SiteProfile) -> str:
    """The positive page number of an index page; null for any other URL."""
    parameter = re.escape(site.page_parameter)
    pattern = (
        rf"^(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?+(?://[^/?#]*+)?+{re.escape(site.index_path)}\?"
        rf"(?:(?!{parameter}[=&])[^&#]*+&)*+{parameter}=(?=0*+[1-9])([0-9]{{1,9}})(?![^&#])"
    )
    return f"int({extract_or_null(url, pattern)})"


def parse_map_position(url: str, site: SiteProfile) -> str:
    """The ``struct<lat, lon>`` that a map link points at; null for any other link."""

    def point(degrees: str) -> str:
        fields = f"'lat', double({degrees}[0]), 'lon', double({degrees}[1])"
        return f"if({degrees} IS NULL, NULL, named_struct({fields}))"

    position = extract_or_null(
        url, f"{re.escape(site.map_path)}({DECIMAL_PATTERN},{DECIMAL_PATTERN})"
    )
    return let("degrees", f"split({position}, ',')", point)
