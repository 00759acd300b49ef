"""Reference implementation of the legacy CSV import, using the standard library's CSV reader.

Each public method returns the expected result of the query with the same name.
"""

import ast
import csv
import io
import re
from datetime import date

from homesift import schemas
from homesift.queries.statements import load_statement
from tests.helpers import Row, create_arrow_table, run_duckdb_sql, read_parquet_rows
from tests.plain.crawls import select_columns

_KNOWN_COLUMNS = [*schemas.FIELDS, "name", "description", "coordinates", "negotiable"]
_DATE_COLUMNS = [
    name for name, data_type in schemas.FIELD_TYPES.items() if data_type == "date"
]
_RATIO_BANDS = {
    0.1: (0.095, 0.105),
    10.0: (9.5, 10.5),
    100.0: (95, 105),
    1000.0: (950, 1050),
}


def _read(file: Row | None) -> tuple[str, list[list[str]]]:
    buffer = io.StringIO(file and file["csv_text"] or "", newline="")
    try:
        records = [record for record in csv.reader(buffer, strict=True) if record]
    except csv.Error:
        return "corrupt", []
    return {0: "missing", 1: "ok"}.get(len(set(map(len, records))), "corrupt"), records


def _parse_decimal(text: str | None) -> float | None:
    return float(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text or "") else None


def _parse_count(text: str | None) -> int | None:
    return int(float(text)) if re.fullmatch(r"[0-9]{1,9}(\.0)?", text or "") else None


def _parse_iso_date(text: str | None) -> date | None:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?: 00:00:00)?", text or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def _parse_coordinates(text: str | None) -> Row:
    try:
        lat, lon = map(_parse_decimal, ast.literal_eval(text or "")[:2])
    except (SyntaxError, TypeError, ValueError):
        lat = lon = None
    return (
        {"lat": None, "lon": None} if None in (lat, lon) else {"lat": lat, "lon": lon}
    )


class ReferenceLegacy:
    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._files = {
            row["file_id"]: row for row in read_parquet_rows(folder, "legacy_files")
        }

    def check_legacy_files(self) -> list[Row]:
        files_by_key = {
            (f["pref"], f["file_name"]): f for _, f in sorted(self._files.items())
        }
        rows = []
        for pref in {pref for pref, _ in files_by_key}:
            row = {"pref": pref, "chosen_file_id": None}
            for role, name in (("backup", "data_backup.csv"), ("data", "data.csv")):
                state, records = _read(files_by_key.get((pref, name)))
                row[f"{role}_state"] = state
                row[f"{role}_rows"] = len(records) - 1 if state == "ok" else None
                if state == "ok":
                    row["chosen_file_id"] = files_by_key[pref, name]["file_id"]
            rows.append(row)
        return rows

    def import_legacy_csv(self) -> list[Row]:
        raw_rows = self._texts()
        raw_dates = (
            {"record_id": record_id, **select_columns(row, *_DATE_COLUMNS)}
            for record_id, row in enumerate(raw_rows)
        )
        records = create_arrow_table(schemas.RAW_LISTINGS, raw_dates)
        normalized_dates = run_duckdb_sql(
            load_statement("normalize_dates"), self._folder, raw_listings=records
        )
        normalized_dates = {row["record_id"]: row for row in normalized_dates}
        return [
            {
                **{name: value for name, value in row.items() if name != "coordinates"},
                **{
                    name: _parse_decimal(row[name])
                    for name in ("area", "price", "price_per_sqm", "floor")
                },
                **{name: _parse_count(row[name]) for name in ("bedrooms", "bathrooms")},
                **{
                    name: _parse_iso_date(row[name])
                    or normalized_dates[record_id][name]
                    for name in _DATE_COLUMNS
                },
                **_parse_coordinates(row["coordinates"]),
                "name": None if row["name"] == "None" else row["name"],
                "negotiable": {"True": True, "False": False}.get(row["negotiable"]),
            }
            for record_id, row in enumerate(raw_rows)
        ]

    def legacy_price_damage(self) -> list[Row]:
        return [
            {
                **select_columns(row, "pref", "row_no", "code", "price"),
                "factor": factor,
                "proposed_price": row["price"] * factor,
            }
            for row in self.import_legacy_csv()
            if all((row[name] or 0) > 0 for name in ("price", "area", "price_per_sqm"))
            for factor, (low, high) in _RATIO_BANDS.items()
            if low <= row["price_per_sqm"] * row["area"] / row["price"] <= high
        ]

    def migrate_installations(self) -> list[Row]:
        imported = sorted(
            self.import_legacy_csv(), key=lambda row: (row["pref"], row["row_no"])
        )
        unique_ads = {}
        for listing_id, row in enumerate(imported, start=1):
            ad = select_columns(row, *(row.keys() - {"pref", "row_no", "file_id"}))
            unique_ads.setdefault(
                row["code"] or listing_id, {**ad, "listing_id": listing_id, "run_id": 0}
            )
        return list(unique_ads.values())

    def _texts(self) -> list[Row]:
        rows = []
        chosen_file_ids = [
            report["chosen_file_id"] for report in self.check_legacy_files()
        ]
        for file in filter(None, map(self._files.get, chosen_file_ids)):
            header, *records = _read(file)[1]
            for row_no, record in enumerate(records, start=1):
                cells = list(zip(header, record))
                first_value_by_column = dict(reversed(cells))
                rows.append(
                    {
                        **select_columns(file, "pref", "file_id"),
                        "row_no": row_no,
                        **{
                            name: first_value_by_column.get(name) or None
                            for name in _KNOWN_COLUMNS
                        },
                        "n_extra": sum(
                            name not in _KNOWN_COLUMNS and text != ""
                            for name, text in cells
                        ),
                    }
                )
        return rows
