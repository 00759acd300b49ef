"""Resolve ad locations to canonical places, so spelling variants don't split markets or drop ads."""

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from homesift.functions.geo import haversine_distance_m, is_valid_position
from homesift.functions.sql import exprs, with_columns
from homesift.functions.text import strip
from homesift.operators.medians import compute_grouped_medians
from homesift.operators.proximity import find_pairs_within_radius
from homesift.operators.skew import first_per_key, lookup_join, saved

# Expand the search radius in steps: most points match a nearby centre and skip the wider joins.
_SEARCH_RADIUS_FRACTIONS = (1 / 64, 1 / 8, 1)


def build_place_lookup(listings: DataFrame) -> DataFrame:
    """Return one row per ``spelling`` of a ``place``, with its ``n_ads`` and the place's centre.

    Spellings of a place differ only in accents, case, Unicode form and surrounding whitespace. The
    most frequent is the canonical name. The centre is the median ``lat`` and ``lon`` of geolocated ads.
    """
    counts = listings.filter("location IS NOT NULL").groupBy("location")
    counts = counts.agg(*exprs("count(*) AS n_ads"))
    spellings = saved(_with_normalized_spelling(counts)).filter("plain_form != ''")
    canonical_name_expr = "min(struct(-n_ads, location)).location AS place"
    canonical_names = spellings.groupBy("plain_form").agg(*exprs(canonical_name_expr))
    spellings = saved(lookup_join(spellings, canonical_names, ["plain_form"]))

    geolocated = _select_coordinates(listings).filter("lat IS NOT NULL")
    geolocated = lookup_join(
        geolocated, spellings.select("location", "place"), ["location"]
    )
    centres = compute_grouped_medians(
        geolocated, ["place"], {"centre_lat": "lat", "centre_lon": "lon"}
    )
    return lookup_join(spellings, centres, ["place"], "left").selectExpr(
        "place", "location AS spelling", "n_ads", "centre_lat", "centre_lon"
    )


def resolved_locations(
    listings: DataFrame, place_lookup: DataFrame, radius_m: int = 5000
) -> DataFrame:
    """Resolve each ad to a ``place`` in ``place_lookup``, with its ``distance_m`` from the centre.

    ``source`` is ``stated`` if the location matches a known spelling. Otherwise it is ``map`` if a
    centre lies within the radius: the nearest in whole metres is used, with ties broken by name.
    """
    place_cols = ("place", "centre_lat", "centre_lon")
    spellings = place_lookup.selectExpr("spelling AS location", *place_cols)
    ads = lookup_join(_select_coordinates(listings), spellings, ["location"], "left")
    needs_geocoding = "place IS NULL AND lat IS NOT NULL"
    unmatched = ads.filter(needs_geocoding).drop(*place_cols)
    nearest = _find_nearest_centres(
        unmatched.select("lat", "lon").distinct(), place_lookup, radius_m
    )
    geocoded = with_columns(
        lookup_join(unmatched, nearest, ["lat", "lon"], "left"), source="'map'"
    )
    stated = with_columns(ads.filter(f"NOT ({needs_geocoding})"), source="'stated'")
    return stated.unionByName(geocoded).selectExpr(
        *("listing_id", "place", "if(place IS NULL, NULL, source) AS source"),
        f"if(lat IS NULL OR centre_lat IS NULL, NULL, {haversine_distance_m('lat', 'lon', *place_cols[1:])})"
        " AS distance_m",
    )


def _select_coordinates(listings: DataFrame) -> DataFrame:
    is_valid = is_valid_position("coordinates.lat", "coordinates.lon")
    coord_exprs = (
        f"if({is_valid}, coordinates.{axis}, NULL) AS {axis}" for axis in ("lat", "lon")
    )
    return listings.selectExpr("listing_id", "location", *coord_exprs)


def _with_normalized_spelling(spellings: DataFrame) -> DataFrame:
    """Add ``plain_form``. Spark lacks Unicode decomposition, so a UDF runs once per distinct spelling."""

    @arrow_udf("string")
    def unaccented_upper(texts: pa.Array) -> pa.Array:
        def normalize(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(
                char for char in decomposed if unicodedata.category(char)[0] != "M"
            ).upper()

        return pa.array(list(map(normalize, texts.to_pylist())), pa.string())

    normalized = spellings.withColumn(
        "plain_form", unaccented_upper(make_valid_utf8("location"))
    )
    return with_columns(normalized, plain_form=strip("plain_form"))


def _find_nearest_centres(
    points: DataFrame, place_lookup: DataFrame, radius_m: int
) -> DataFrame:
    centres = place_lookup.filter("centre_lat IS NOT NULL")
    centres = centres.groupBy(*exprs("centre_lat AS lat", "centre_lon AS lon"))
    centres = centres.agg(
        *exprs("min(place) AS place", "xxhash64(min(place)) AS listing_id")
    )
    centres = saved(centres)
    points = saved(points)
    matches = []
    for search_radius_m in (
        int(fraction * radius_m) for fraction in _SEARCH_RADIUS_FRACTIONS
    ):
        candidates = find_pairs_within_radius(
            points, centres, [], search_radius_m + 1
        ).filter(f"round(distance_m) <= {search_radius_m}")
        nearest = first_per_key(
            candidates, ["lat", "lon"], ["round(distance_m)", "other.place"]
        )
        place_exprs = (
            "other.place",
            "other.lat AS centre_lat",
            "other.lon AS centre_lon",
        )
        matches.append(saved(nearest.selectExpr("lat", "lon", *place_exprs)))
        points = points.join(matches[-1], ["lat", "lon"], "left_anti")
    return reduce(DataFrame.union, matches)
