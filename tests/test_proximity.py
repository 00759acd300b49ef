"""Tests that nearest-neighbour search matches brute force across point densities."""

import numpy as np
import pytest

from homesift.functions.geo import EARTH_RADIUS_M
from homesift.operators.proximity import nearest
from tests.helpers import create_df

POINTS_SCHEMA = {
    "listing_id": "bigint",
    "kind": "string",
    "lat": "double",
    "lon": "double",
}


def compute_pairwise_distances(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    y, x = np.radians(lat), np.radians(lon)
    lon_term = np.cos(y[:, None]) * np.cos(y) * np.sin((x[:, None] - x) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((y[:, None] - y) / 2) ** 2 + lon_term))
    )


@pytest.mark.usefixtures("at_any_scale")
def test_nearest_neighbours_match_brute_force_in_multiscale_clusters(spark):
    rng = np.random.default_rng(4)
    std_devs = rng.choice([0, 1e-8, 1e-6, 4e-6, 2e-5, 1e-3, 3e-2], size=2500)
    lat, lon = (rng.normal(centre, std_devs) for centre in (35.3, 25.1))
    rows = [
        {"listing_id": n, "kind": "a", "lat": lat[n], "lon": lon[n]}
        for n in range(len(lat))
    ]

    expected = set()
    for point_id, distances in enumerate(compute_pairwise_distances(lat, lon)):
        order = np.argsort(np.round(distances), kind="stable")
        neighbours = order[(distances[order] <= 1000) & (order != point_id)][:5]
        expected |= {
            (point_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(neighbours, start=1)
        }

    actual_df = nearest(create_df(spark, POINTS_SCHEMA, rows), ["kind"], 5, 1000)
    actual_df = actual_df.select("listing_id", "rank", "other.listing_id")
    assert set(map(tuple, actual_df.collect())) == expected
