"""Geospatial analytics based on ad coordinates rather than advertiser-supplied place names."""

from itertools import product

from pyspark.sql import DataFrame

from homesift.analytics.market import is_positive_finite, priced_ads
from homesift.functions.geo import is_valid_position
from homesift.functions.sql import exprs, with_columns
from homesift.operators.components import with_components
from homesift.operators.medians import compute_grouped_medians
from homesift.operators.merging import first_per_ad
from homesift.operators.proximity import find_pairs_within_radius, nearest
from homesift.operators.skew import lookup_join, saved

_CELL_COLUMNS = ("cell_y", "cell_x")
_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def filter_geolocated(ads: DataFrame) -> DataFrame:
    """Keep ads with valid coordinates, adding them as ``lat`` and ``lon`` columns."""
    return ads.selectExpr("*", "coordinates.*").filter(is_valid_position("lat", "lon"))


def find_nearest_comparables(
    listings: DataFrame, n: int = 5, radius_m: float = 1000
) -> DataFrame:
    """Find each ad's ``n`` nearest priced ads with the same transaction and property type."""
    join_keys = ["transaction", "type"]
    ads = filter_geolocated(priced_ads(listings)).filter("type IS NOT NULL")
    points = saved(ads.select("listing_id", *join_keys, "lat", "lon", "unit_price"))
    return nearest(points, join_keys, n, radius_m).selectExpr(
        "listing_id",
        "rank AS comparable_rank",
        "other.listing_id AS comparable_id",
        "distance_m",
        "other.unit_price AS comparable_unit_price",
    )


def find_duplicate_ad_pairs(
    listings: DataFrame, radius_m: float = 50, max_area_diff: float = 1
) -> DataFrame:
    """Find pairs of ads with the same transaction, type and floor, and similar area and position.

    Both area and position are bucketed, so the cost is proportional to the number of matching pairs.
    """
    ads = filter_geolocated(first_per_ad(listings)).filter(is_positive_finite("area"))
    # Wrapping the columns in a struct makes the join null-safe.
    join_key = "struct(transaction, type, floor) AS kind"
    points = saved(
        ads.selectExpr("listing_id", join_key, "lat", "lon", "area", "price")
    )

    def area_bucket(area: str) -> str:
        return f"floor(({area}) / {4 * max_area_diff}D)"

    # Each pair is matched from the ad with the smaller area, so only probe upward.
    probe_buckets = f"array_distinct(array({area_bucket('area')}, {area_bucket(f'area + {1.001 * max_area_diff}D')}))"
    pairs = find_pairs_within_radius(
        with_columns(points, band=f"explode({probe_buckets})"),
        with_columns(points, band=area_bucket("area")),
        ["kind", "band"],
        radius_m,
    ).filter(
        f"""(area, listing_id) < (other.area, other.listing_id)
            AND other.area - area <= {max_area_diff}D"""
    )
    return pairs.selectExpr(
        "least(listing_id, other.listing_id) AS first_id",
        "greatest(listing_id, other.listing_id) AS second_id",
        "distance_m",
        "if(listing_id < other.listing_id, price, other.price) AS first_price",
        "if(listing_id < other.listing_id, other.price, price) AS second_price",
    )


def compute_price_grid(listings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute the median unit price of each grid cell and of its 3x3 neighbourhood."""
    ads = filter_geolocated(priced_ads(listings))
    ads = saved(
        ads.selectExpr("transaction", "unit_price", *_grid_cell_exprs(cells_per_degree))
    )
    exploded = with_columns(
        _explode_cell_offsets(ads, _NEIGHBOUR_OFFSETS),
        own_price="if(dy = 0 AND dx = 0, unit_price, NULL)",
    )
    cells = compute_grouped_medians(
        exploded,
        ["transaction", *_CELL_COLUMNS],
        {"median_unit_price": "own_price", "nearby_median": "unit_price"},
        ["count(own_price) AS n_ads", "count(*) AS n_nearby"],
    )
    return cells.filter("n_ads > 0").select(
        "transaction",
        *_CELL_COLUMNS,
        "n_ads",
        "median_unit_price",
        "n_nearby",
        "nearby_median",
    )


def find_supply_hotspots(
    listings: DataFrame, cells_per_degree: int = 200, min_ads: int = 3
) -> DataFrame:
    """Group dense grid cells into connected components of cells that share an edge or a corner."""
    cells = (
        filter_geolocated(first_per_ad(listings))
        .groupBy(*exprs(*_grid_cell_exprs(cells_per_degree)))
        .agg(*exprs("count(*) AS n_ads", "min(listing_id) AS first_id"))
    )
    dense_cells = saved(cells.filter(f"n_ads >= {min_ads}"))
    # Checking four of the eight directions finds each adjacent pair exactly once.
    neighbours = _explode_cell_offsets(
        dense_cells, [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]
    )
    edges = neighbours.selectExpr(*_CELL_COLUMNS, "first_id AS a").join(
        dense_cells.selectExpr(*_CELL_COLUMNS, "first_id AS b"), list(_CELL_COLUMNS)
    )
    hotspot_cells = with_components(dense_cells, "first_id", edges)
    hotspots = hotspot_cells.groupBy("component").agg(
        *exprs(
            "min(first_id) AS hotspot_id",
            "count(*) AS hotspot_cells",
            "sum(n_ads) AS hotspot_ads",
        )
    )
    return lookup_join(hotspot_cells, hotspots, ["component"]).select(
        *_CELL_COLUMNS, "n_ads", "hotspot_id", "hotspot_cells", "hotspot_ads"
    )


def _grid_cell_exprs(cells_per_degree: int) -> list[str]:
    return [
        f"int(floor({coord_col} * {cells_per_degree})) AS {cell_col}"
        for coord_col, cell_col in zip(("lat", "lon"), _CELL_COLUMNS)
    ]


def _explode_cell_offsets(
    cells: DataFrame, offsets: list[tuple[int, int]]
) -> DataFrame:
    """Replicate each row once per (``dy``, ``dx``) offset, shifting its cell by that offset."""
    offsets_sql = ", ".join(f"({dy}, {dx})" for dy, dx in offsets)
    exploded = cells.selectExpr("*", f"inline(array({offsets_sql})) AS (dy, dx)")
    return with_columns(exploded, cell_y="cell_y + dy", cell_x="cell_x + dx")
