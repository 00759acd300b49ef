"""Ad keys, and the rules for deduplicating and merging rows of the same ad."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from homesift.functions.sql import exprs, with_columns
from homesift.operators.sequences import prepare_ordered_rows
from homesift.operators.skew import (
    HistorySource,
    MaterializedFrame,
    first_per_key,
    get_candidate_keys,
    materialize_with_stats,
)

# Columns that identify an ad, in priority order, mapped to their key prefixes.
_AD_KEY_PREFIXES = {
    "code": "code",
    "url": "url",
    "listing_id": "listing",
    "record_id": "record",
}


def with_ad_key(rows: DataFrame) -> DataFrame:
    """Add ``ad_key`` from the ad's code, falling back to its URL and then the row's own id.

    The fallbacks prevent ads without a code from collapsing into a single key.
    """
    key_exprs = [
        f"'{prefix}:' || {column}"
        for column, prefix in _AD_KEY_PREFIXES.items()
        if column in rows.columns
    ]
    return with_columns(rows, ad_key=f"coalesce({', '.join(key_exprs)})")


def first_per_ad(rows: DataFrame, order: Sequence[str] = ("listing_id",)) -> DataFrame:
    """Return the first row of each ad, with all its columns and ``ad_key``."""
    return first_per_key(with_ad_key(rows), ["ad_key"], order)


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate stored listings like ``first_per_ad``, shuffling only rows of duplicated ads.

    Duplicates are detected by key hash. If there are too many to broadcast, all rows are shuffled.
    """
    ads = with_columns(with_ad_key(listings), _ad_hash="xxhash64(ad_key)")
    duplicate_hashes = materialize_with_stats(
        ads.groupBy("_ad_hash").count().filter("count > 1").drop("count")
    )
    if not duplicate_hashes.fits_broadcast:
        return first_per_ad(listings)
    unique_ads, duplicate_ads = (
        ads.join(duplicate_hashes.rows.hint("broadcast"), "_ad_hash", how).drop(
            "_ad_hash"
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_ads.unionByName(first_per_ad(duplicate_ads))


def first_per_ad_with_counts(listings: DataFrame) -> DataFrame:
    """Return the first row of each ad, with its row count before deduplication as ``n_rows``."""
    row_struct = f"struct({', '.join(listings.columns)})"
    return (
        with_ad_key(listings)
        .groupBy("ad_key")
        .agg(
            *exprs(
                f"min_by({row_struct}, listing_id) AS first_row", "count(*) AS n_rows"
            )
        )
        .selectExpr("ad_key", "first_row.*", "n_rows")
    )


def find_new_ads(
    batch: DataFrame | MaterializedFrame, order: Sequence[str], history: HistorySource
) -> DataFrame:
    """Return the first row of each ad in ``batch`` that is not in ``history``.

    The merge is insert-only: stored rows take precedence, so the result only needs to be appended.
    ``history`` is a DataFrame of listings, or a function that reads the ``ad_key`` of those that
    may match.
    """
    batch = batch if isinstance(batch, MaterializedFrame) else materialize_ads(batch)
    ads = with_ad_key(batch.rows)
    history = history if callable(history) else with_ad_key(history)
    stored_keys = get_candidate_keys(history, batch._replace(rows=ads), ["ad_key"])
    candidates = ads.unionByName(
        with_columns(stored_keys, _is_stored="true"), allowMissingColumns=True
    )
    deduplicated = first_per_key(
        candidates, ["ad_key"], ["_is_stored NULLS LAST", *order]
    )
    return deduplicated.filter("_is_stored IS NULL").drop("_is_stored")


def materialize_ads(ads: DataFrame) -> MaterializedFrame:
    """Checkpoint ``ads`` and check whether their key columns are small enough to broadcast."""
    return materialize_with_stats(
        ads,
        broadcast_columns=[name for name in _AD_KEY_PREFIXES if name in ads.columns],
    )


def with_listing_ids(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Fill null ``listing_id`` values sequentially in ``order``, after the current maximum."""
    max_id = rows.selectExpr("coalesce(max(listing_id), 0)").first()[0]
    new_rows = with_columns(rows.filter("listing_id IS NULL"), listing_id=f"{max_id}L")
    numbered = (
        prepare_ordered_rows(new_rows, ["listing_id"], order)
        .with_running_count("turn")
        .rows
    )
    assigned = with_columns(numbered, listing_id="listing_id + turn").drop("turn")
    return rows.filter("listing_id IS NOT NULL").unionByName(assigned)


def to_ad_states(rows: DataFrame) -> DataFrame:
    """Convert each stored listing or cleaned record to an ad state with a single observation."""
    return with_columns(
        with_ad_key(rows), first_seen="fetched_at", was_stored="listing_id IS NOT NULL"
    )


def merge_ad_states(states: DataFrame) -> DataFrame:
    """Merge each ad's states, keeping the latest fetched row. Ties prefer records over listings.

    The merge is associative, commutative and idempotent, so batches can be reordered or replayed.
    """
    state_columns = ("ad_key", "first_seen", "was_stored")
    row_struct = f"struct({', '.join(column for column in states.columns if column not in state_columns)})"
    recency = (
        "struct(fetched_at, record_id IS NOT NULL, coalesce(record_id, listing_id))"
    )
    merged = states.groupBy("ad_key").agg(
        *exprs(
            "min(first_seen) AS first_seen",
            "bool_or(was_stored) AS was_stored",
            f"max_by({row_struct}, {recency}) AS latest",
        )
    )
    return merged.selectExpr(*state_columns, "latest.*")
