"""Flattened column projections for ads in query results."""

from homesift.schemas import FIELDS

COORDINATE_COLUMNS = ("coordinates.lat AS lat", "coordinates.lon AS lon")
RAW_AD_COLUMNS = (*FIELDS, "name", "description", *COORDINATE_COLUMNS)
CLEAN_AD_COLUMNS = (*RAW_AD_COLUMNS, "negotiable")
EXTRA_ATTR_COUNT_COLUMN = "coalesce(array_size(extra_attrs), 0) AS n_extra"
STORED_LISTING_COLUMNS = (
    "listing_id",
    "run_id",
    "url",
    "fetched_at",
    *CLEAN_AD_COLUMNS,
    EXTRA_ATTR_COUNT_COLUMN,
)
MERGED_LISTING_COLUMNS = (
    "ad_key",
    "listing_id",
    "run_id",
    "record_id",
    "url",
    "fetched_at",
    *CLEAN_AD_COLUMNS,
)
