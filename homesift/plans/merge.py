"""Merge cleaned ads into a store. The caller commits, so a failed write changes nothing."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from homesift.operators.merging import (
    to_ad_states,
    merge_ad_states,
    materialize_ads,
    find_new_ads,
    deduplicate_listings,
)
from homesift.operators.skew import MaterializedFrame, materialize_with_stats
from homesift.session import run_concurrently
from homesift.sources.listing_store import (
    LATEST_LISTINGS,
    LISTINGS,
    LISTINGS_DEDUPLICATED_KEY,
    update_ad_keys,
    read_ad_keys,
)
from homesift.sources.store import Store
from homesift.sources.tables import conform_to_schema


def merge_ads(store: Store, ads: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Append and return ads not yet in the listings, keeping the first row per ad by ``order_by``.

    The first merge stores the keys of all listings. Later merges skip the listings and read only
    the key files that may contain a key from the batch.
    """
    batch, _ = run_concurrently(
        store.spark,
        partial(materialize_ads, ads),
        partial(deduplicate_stored_listings, store),
    )
    inserted = append_new_ads(store, batch, order_by)
    update_ad_keys(store)
    return inserted


def deduplicate_stored_listings(store: Store) -> None:
    """Deduplicate the stored listings once, since inherited history may contain duplicate ads."""
    if store.folders(LISTINGS) and not store.notes.get(LISTINGS_DEDUPLICATED_KEY):
        store.replace(LISTINGS, deduplicate_listings(store.read(LISTINGS)))
    store.notes[LISTINGS_DEDUPLICATED_KEY] = True


def append_new_ads(
    store: Store, ads: MaterializedFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append new ads to the listings and return them.

    This is the step of ``merge_ads`` between ``deduplicate_stored_listings`` and ``update_ad_keys``.
    """
    return store.add(
        LISTINGS, find_new_ads(ads, order_by, partial(read_ad_keys, store))
    )


def upsert_latest(store: Store, ads: DataFrame) -> None:
    """Upsert stored listings or cleaned records into the table of each ad's latest state.

    Only the ads in the batch are shuffled and written.
    """
    states = conform_to_schema(
        to_ad_states(conform_to_schema(ads, LISTINGS.schema)), LATEST_LISTINGS.schema
    )
    if store.has(LATEST_LISTINGS):
        batch_keys = materialize_with_stats(states.select("ad_key").distinct())
        states = states.unionByName(store.read_matching(LATEST_LISTINGS, batch_keys))
    store.add(LATEST_LISTINGS, merge_ad_states(states))
