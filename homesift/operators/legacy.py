"""Import CSV tables and text logs from the legacy single-machine installations."""

from pyspark.sql import DataFrame

from homesift.functions import csv_text, dates, numbers
from homesift.functions.sql import (
    exprs,
    quote,
    quote_all,
    with_columns,
    with_columns_evaluated_once,
)
from homesift.functions.text import extract_or_null, strip
from homesift.operators.cleaning import date_conversions
from homesift.operators.sequences import prepare_ordered_rows
from homesift.operators.skew import lookup_join
from homesift.schemas import CLEAN_AD
from homesift.wording import GREEK_VOCABULARY, Vocabulary

# An installation's table files, keyed by role.
_FILE_NAMES = {"data": "data.csv", "backup": "data_backup.csv"}
_IS_TABLE_FILE = f"file_name IN ({quote_all(_FILE_NAMES.values())})"
_KNOWN_HEADERS = [column for column in CLEAN_AD if column != "extra_attrs"]

# Matches the two lines logged per run: one after URL discovery and one after saving.
_LOG_LINE_PATTERN = (
    r"^([0-9]{2})-([0-9]{2})-((?!0000)[0-9]{4}) ([0-9]{2}:[0-9]{2}) : "
    r"(?:Got ([0-9]{1,18}) new urls|Scraped ([0-9]{1,18}) entities)\.\z"
)

# The legacy cleaning multiplied some integer prices by ten and did not expand abbreviated ones.
_SCALE_ERROR_BANDS = {0.1: (0.095, 0.105), **numbers.ABBREVIATION_BANDS}


def get_file_states(files: DataFrame) -> DataFrame:
    """Return each table file's ``state`` (``missing``, ``corrupt`` or ``ok``) and ``n_rows``."""
    tables = files.filter(_IS_TABLE_FILE)
    tables = with_columns_evaluated_once(
        tables, records=csv_text.split_records("coalesce(csv_text, '')")
    )
    field_counts = (
        f"transform(records, record -> size({csv_text.split_raw_values('record')}))"
    )
    state = f"""CASE
        WHEN size(records) = 0 THEN 'missing'
        WHEN {csv_text.has_unclosed_quote("try_element_at(records, -1)")}
            OR size(array_distinct({field_counts})) > 1 THEN 'corrupt'
        ELSE 'ok' END"""
    n_rows = "if(state = 'ok', size(records) - 1L, NULL) AS n_rows"
    validated = with_columns_evaluated_once(tables, state=state)
    return validated.selectExpr("pref", "file_id", "file_name", "state", n_rows)


def get_file_states_from_records(records: DataFrame) -> DataFrame:
    """Like ``get_file_states``, from one row per ``record``. Files without records are omitted."""
    field_count = f"size({csv_text.split_raw_values('record')})"
    files = with_columns(records.filter(_IS_TABLE_FILE), width=field_count)
    files = files.groupBy("pref", "file_id", "file_name").agg(
        *exprs(
            "count(record) = count(*) AND min(width) = max(width) AS is_ok",
            "count(*) AS n",
        )
    )
    state = "if(is_ok, 'ok', 'corrupt') AS state"
    n_rows = "if(is_ok, n - 1, NULL) AS n_rows"
    return files.selectExpr("pref", "file_id", "file_name", state, n_rows)


def choose_restore_sources(files: DataFrame, states: DataFrame) -> DataFrame:
    """Return each installation's data and backup file states, and the file to restore from.

    The data file takes precedence over the backup. If file names repeat, the latest file is used.
    """
    latest_file_aggs = [
        f"max_by(struct(file_id, state, n_rows), if(file_name = {quote(name)}, file_id, NULL))"
        f" AS {role}"
        for role, name in _FILE_NAMES.items()
    ]
    installations = states.unionByName(files.select("pref"), allowMissingColumns=True)
    return (
        installations.groupBy("pref")
        .agg(*exprs(*latest_file_aggs))
        .selectExpr(
            "pref",
            "coalesce(data.state, 'missing') AS data_state",
            "data.n_rows AS data_rows",
            "coalesce(backup.state, 'missing') AS backup_state",
            "backup.n_rows AS backup_rows",
            """CASE WHEN data.state = 'ok' THEN data.file_id
                    WHEN backup.state = 'ok' THEN backup.file_id END AS chosen_file_id""",
        )
    )


def import_listings(
    files: DataFrame, choices: DataFrame, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> DataFrame:
    """Parse the chosen files into typed listings for run 0, using each file's own header.

    Values are only cast, since they were already translated and repaired when first stored.
    """
    tables = with_columns_evaluated_once(
        _filter_chosen_files(files, choices), records=csv_text.split_records("csv_text")
    )
    tables = _with_column_positions(tables, header="get(records, 0)")
    rows = tables.selectExpr("*", "posexplode(records) AS (row_no, record)")
    return _cast_columns(rows.filter("row_no > 0"), vocabulary)


def import_listings_from_records(
    records: DataFrame, choices: DataFrame, vocabulary: Vocabulary = GREEK_VOCABULARY
) -> DataFrame:
    """Like ``import_listings``, from one row per ``record``, so a file is parsed in parallel."""
    headers = _with_column_positions(
        _filter_chosen_files(records.filter("row_no = 0"), choices), header="record"
    )
    headers = headers.select("file_id", "known_places", "extra_columns")
    return _cast_columns(
        lookup_join(records.filter("row_no > 0"), headers, ["file_id"]), vocabulary
    )


def find_misscaled_prices(imported: DataFrame) -> DataFrame:
    """Return imported rows whose price is off by a power of ten, with a ``proposed_price``."""
    ratio = "try_divide(price_per_sqm * area, price)"
    amounts = with_columns_evaluated_once(
        imported, amounts="struct(price, area, price_per_sqm)"
    )
    rows = amounts.selectExpr("pref", "row_no", "code", "amounts.*")
    rows = with_columns(
        rows.filter("price > 0 AND area > 0 AND price_per_sqm > 0"),
        factor=numbers.scale_factor(ratio, _SCALE_ERROR_BANDS),
    )
    return rows.filter("factor IS NOT NULL").selectExpr(
        "pref", "row_no", "code", "price", "factor", "price * factor AS proposed_price"
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``logged_at`` (null for malformed lines) and the ``new_urls`` or ``accepted`` count."""
    day, month, year, time, new_urls, accepted = (
        extract_or_null(strip("log_text"), _LOG_LINE_PATTERN, group)
        for group in range(1, 7)
    )
    timestamp_text = f"concat({year}, '-', {month}, '-', {day}, ' ', {time})"
    return with_columns_evaluated_once(
        lines,
        logged_at=f"try_cast({timestamp_text} AS timestamp_ntz)",
        new_urls=f"try_cast({new_urls} AS bigint)",
        accepted=f"try_cast({accepted} AS bigint)",
    )


def extract_logged_runs(parsed_lines: DataFrame) -> DataFrame:
    """Return a run per start line, finished if its installation's next valid line is an end line."""
    valid_lines = parsed_lines.filter("logged_at IS NOT NULL").drop("log_text")
    reversed_lines = prepare_ordered_rows(valid_lines, ["pref"], ["~line_id"])
    lines = reversed_lines.with_previous(
        "following", "struct(logged_at, accepted)"
    ).rows
    return lines.filter("new_urls IS NOT NULL").selectExpr(
        "line_id",
        "pref",
        "logged_at AS started_at",
        "new_urls",
        "following.accepted IS NOT NULL AS finished",
        "if(following.accepted IS NOT NULL, following.logged_at, NULL) AS finished_at",
        "following.accepted AS accepted",
    )


def format_log_lines(runs: DataFrame) -> DataFrame:
    """Format each of a store's runs as two ``log_text`` lines in the legacy log format."""
    messages = "array('Got ' || new_urls || ' new urls.', 'Scraped ' || accepted || ' entities.')"
    lines = runs.selectExpr(
        "run_id", "run_stamp", f"posexplode({messages}) AS (place, message)"
    )
    return lines.selectExpr(
        "run_id",
        "place + 1 AS line_no",
        "concat_ws(' : ', run_stamp, message) AS log_text",
    )


def _filter_chosen_files(files: DataFrame, choices: DataFrame) -> DataFrame:
    chosen_ids = choices.filter("chosen_file_id IS NOT NULL").selectExpr(
        "chosen_file_id AS file_id"
    )
    return lookup_join(files, chosen_ids, ["file_id"], "left_semi")


def _with_column_positions(files: DataFrame, header: str) -> DataFrame:
    known_headers = f"array({quote_all(_KNOWN_HEADERS)})"
    return with_columns_evaluated_once(
        with_columns_evaluated_once(files, header=csv_text.values(header)),
        known_places=f"transform({known_headers}, known -> int(array_position(header, known)) - 1)",
        extra_columns=f"""filter(transform(header, (label, place) -> struct(label, place)),
                                 extra -> NOT array_contains({known_headers}, extra.label))""",
    )


def _cast_columns(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    pair = "named_struct('label', extra.label, 'value', cells[extra.place])"
    extra_attrs = (
        f"filter(transform(extra_columns, extra -> {pair}), pair -> pair.value != '')"
    )
    raw_listings = with_columns_evaluated_once(
        rows, cells=csv_text.values("record")
    ).selectExpr(
        "pref",
        "bigint(row_no) AS row_no",
        "file_id",
        "0L AS run_id",
        *(
            f"nullif(get(cells, known_places[{index}]), '') AS {column}"
            for index, column in enumerate(_KNOWN_HEADERS)
        ),
        f"{extra_attrs} AS extra_attrs",
    )
    return with_columns(raw_listings, **_conversion_exprs(vocabulary))


def _conversion_exprs(vocabulary: Vocabulary) -> dict[str, str]:
    """Build SQL expressions that parse values serialized by the legacy dataframe library."""
    item_pattern = rf"'({numbers.DECIMAL_PATTERN})'"
    list_pattern = rf"^\[{item_pattern}, *{item_pattern}(?s:,.*)?\]\z"
    lat, lon = (
        f"double({extract_or_null('coordinates', list_pattern, group)})"
        for group in (1, 2)
    )
    count_pattern = r"^([0-9]{1,9})(?:\.0)?\z"
    return {
        **{
            name: numbers.parse_decimal(name)
            for name in ("area", "price", "price_per_sqm", "floor")
        },
        **{
            name: f"try_cast({extract_or_null(name, count_pattern)} AS int)"
            for name in ("bedrooms", "bathrooms")
        },
        **{
            name: f"coalesce({dates.parse_iso_date(name)}, {page_date_expr})"
            for name, page_date_expr in date_conversions(
                vocabulary, today="NULL"
            ).items()
        },
        "name": "nullif(name, 'None')",
        "negotiable": "CASE negotiable WHEN 'True' THEN true WHEN 'False' THEN false END",
        "coordinates": f"""if(coordinates RLIKE {quote(list_pattern)},
                              named_struct('lat', {lat}, 'lon', {lon}), NULL)""",
    }
