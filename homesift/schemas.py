"""Column lists and declared schemas of the tables that the jobs read and write."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# The labelled fields of an ad and their data types after cleaning.
FIELD_TYPES = {
    "code": "string",
    "report_code": "string",
    "transaction": "string",
    "type": "string",
    "location": "string",
    "area": "double",
    "price": "double",
    "price_per_sqm": "double",
    "stone": "string",
    "type_of_type": "string",
    "floor": "double",
    "bedrooms": "int",
    "bathrooms": "int",
    "wc": "string",
    "heating": "string",
    "energy_performance_index": "string",
    "orientation": "string",
    "view": "string",
    "other": "string",
    "upload_date": "date",
    "available_date": "date",
    "visits": "string",
    "condition": "string",
    "construction_year": "date",
    "renovation_year": "date",
}
FIELDS = tuple(FIELD_TYPES)

CATEGORY_FIELDS = (
    "transaction",
    "type",
    "type_of_type",
    "stone",
    "heating",
    "orientation",
    "view",
    "condition",
)

# Deduplication key: snapshot rows that match on these columns come from the same fetch.
SNAPSHOT_KEY = ("crawl_id", "url", "fetched_at")
# Optional partition column that splits a snapshot archive into index pages and ad pages.
PAGE_KIND = "page_kind"

_AD_DETAILS = {
    "name": "string",
    "description": "string",
    "coordinates": "struct<lat:double,lon:double>",
}
_EXTRA_ATTRS = {"extra_attrs": "array<struct<label:string,value:string>>"}
_FETCH_FIELDS = {"url": "string", "fetched_at": "timestamp_ntz"}

RAW_AD = {**dict.fromkeys(FIELDS, "string"), **_AD_DETAILS, **_EXTRA_ATTRS}
CLEAN_AD = {**FIELD_TYPES, **_AD_DETAILS, "negotiable": "boolean", **_EXTRA_ATTRS}

PAGE_SNAPSHOTS = {
    "crawl_id": "bigint",
    "url": "string",
    "status": "int",
    "html": "string",
    "fetched_at": "timestamp_ntz",
}
CRAWL_PLAN = {
    "crawl_id": "bigint",
    "pref": "bigint",
    "planned_at": "timestamp_ntz",
    "max_pages": "int",
}
URL_LEDGER = {"url": "string", "outcome": "string", "run_id": "bigint"}
RAW_LISTINGS = {"record_id": "bigint", **_FETCH_FIELDS, **RAW_AD}
CLEAN_RECORDS = {"record_id": "bigint", **_FETCH_FIELDS, **CLEAN_AD}
REJECTED_RECORDS = {**RAW_LISTINGS, "reject_reason": "string"}
LISTINGS = {"listing_id": "bigint", "run_id": "bigint", **_FETCH_FIELDS, **CLEAN_AD}
REJECTED_PAGES = {
    "run_id": "bigint",
    "page_crawl_id": "bigint",
    **_FETCH_FIELDS,
    "status": "int",
    "reject_reason": "string",
    **RAW_AD,
}
RUNS = {
    "run_day": "date",
    "run_id": "bigint",
    "run_stamp": "string",
    "new_urls": "bigint",
    "pending": "bigint",
    "rejected": "bigint",
    "accepted": "bigint",
    "inserted": "bigint",
}
LEGACY_FILES = {
    "file_id": "bigint",
    "pref": "bigint",
    "file_name": "string",
    "csv_text": "string",
}
LOG_LINES = {"line_id": "bigint", "pref": "bigint", "log_text": "string"}
DESCRIBED_LISTINGS = {
    "listing_id": "bigint",
    "name": "string",
    "description": "string",
    "type": "string",
    "floor": "double",
    "bedrooms": "int",
    "bathrooms": "int",
    "construction_year": "date",
    "renovation_year": "date",
}
FIELD_LABELS = {"label": "string", "field": "string", "precedence": "int"}
VOCABULARY = {
    "term": "string",
    "field": "string",
    "step_no": "int",
    "replacement": "string",
}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

INPUT_TABLES = {
    "page_snapshots": PAGE_SNAPSHOTS,
    "crawl_plan": CRAWL_PLAN,
    "url_ledger": URL_LEDGER,
    "raw_listings": RAW_LISTINGS,
    "listings": LISTINGS,
    "legacy_files": LEGACY_FILES,
    "log_lines": LOG_LINES,
    "described_listings": DESCRIBED_LISTINGS,
    "field_labels": FIELD_LABELS,
    "vocabulary": VOCABULARY,
    "pages": PAGES,
}
# Files without these columns belong to a different table. Other missing columns are read as null.
REQUIRED_COLUMNS = {
    "page_snapshots": SNAPSHOT_KEY,
    "crawl_plan": ("crawl_id", "pref", "planned_at"),
    "url_ledger": ("url", "run_id"),
    "raw_listings": ("record_id", "fetched_at"),
    "listings": ("listing_id", "run_id", "fetched_at", "transaction", "price", "area"),
    "legacy_files": ("file_id", "pref", "file_name"),
    "log_lines": ("line_id", "pref"),
    "described_listings": ("listing_id",),
    "field_labels": tuple(FIELD_LABELS),
    "vocabulary": tuple(VOCABULARY),
    "pages": ("page_id",),
}


def to_ddl(schema: Schema) -> str:
    """Render a schema as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
