"""Tests for place name normalization and coordinate-based lookup of missing locations."""

from math import degrees

import pytest

from homesift import schemas
from homesift.analytics.places import build_place_lookup, resolved_locations
from homesift.functions.geo import EARTH_RADIUS_M
from homesift.sources.tables import write_table
from tests.helpers import create_df, collect_rows


def make_point_north(metres: float | None) -> dict | None:
    return (
        None
        if metres is None
        else {"lat": 35 + degrees(metres / EARTH_RADIUS_M), "lon": 25.0}
    )


def test_location_resolution_handles_spelling_variants_ties_and_radius_boundary(
    spark, tmp_path
):
    decomposed_name = "Λο\N{COMBINING ACUTE ACCENT}φος"
    cases = [
        # Input location and offset north in metres, then expected place, source and distance.
        ("Λόφος", -10, "Λόφος", "stated", 10),
        ("Λόφος", None, "Λόφος", "stated", None),
        ("\xa0ΛΟΦΟΣ ", 0, "Λόφος", "stated", 0),
        (decomposed_name, 90_000, "Λόφος", "stated", 90_000),
        ("ακτή", 200.4, "Ακτή", "stated", 0),
        ("Ακτή", None, "Ακτή", "stated", None),
        ("Πουθενά", None, "Πουθενά", "stated", None),
        (None, 30, "Λόφος", "map", 30),
        ("", 100, "Ακτή", "map", 100.4),
        (" \N{COMBINING ACUTE ACCENT}", -5000.4, "Λόφος", "map", 5000.4),
        (None, -5000.6, None, None, None),
        (None, None, None, None, None),
    ]
    ads = (
        {
            "listing_id": listing_id,
            "location": location,
            "coordinates": make_point_north(metres),
        }
        for listing_id, (location, metres, *_) in enumerate(cases)
    )
    listings_df = create_df(spark, schemas.LISTINGS, ads)
    lookup_df = write_table(build_place_lookup(listings_df), f"{tmp_path}/places")
    spelling_counts = {
        row["spelling"]: row["n_ads"]
        for row in collect_rows(lookup_df.filter("place = 'Λόφος'"))
    }
    assert spelling_counts == {"Λόφος": 2, "\xa0ΛΟΦΟΣ ": 1, decomposed_name: 1}

    actual = (
        resolved_locations(listings_df, lookup_df)
        .sort("listing_id")
        .drop("listing_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        pytest.approx(case[2:], abs=1e-6) for case in cases
    ]
