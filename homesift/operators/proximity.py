"""Exact neighbour searches over points with ``listing_id``, ``lat`` and ``lon`` columns.

Searches join on the cells of a 3D grid. Each point belongs to one cell and probes the cells that
its search radius overlaps (at most eight), so only nearby points are compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from homesift.functions.geo import to_cartesian, haversine_distance_m, z_order
from homesift.functions.sql import exprs, with_columns, with_columns_evaluated_once
from homesift.operators.sequences import OrderedRows, prepare_ordered_rows
from homesift.operators.skew import (
    MaterializedFrame,
    lookup_join,
    materialize_with_stats,
    salted_join,
    top_n_per_key,
)

_AXES = ("x", "y", "z")
_CELL_KEY = ("edge", "cube_x", "cube_y", "cube_z")
_DISTANCE_EXPR = haversine_distance_m("lat", "lon", "other.lat", "other.lon")
# Allows for rounding error in the coordinates; the final filter uses exact distances.
_TOLERANCE_M = 0.001
_GRID_LEVELS = 5
# Work per cell is quadratic in its points, so cells are salted far earlier than ordinary keys.
_POINTS_PER_TASK = 2_000
# A microcell is small enough that all distances within it round to 0 metres.
_MICROCELL_SIZE_M = 0.25
_MICROCELL_EXPR = f"array({', '.join(f'floor({coord} / {_MICROCELL_SIZE_M})' for coord in to_cartesian('lat', 'lon').values())})"


def find_pairs_within_radius(
    points: DataFrame, candidates: DataFrame, keys: Sequence[str], radius_m: float
) -> DataFrame:
    """Pair each point with all ``candidates`` that share its ``keys`` and are within the radius.

    Adds ``distance_m`` and the candidate's columns as the struct ``other``.
    """
    grid = {"edge": f"{4 * radius_m}D", "radius": f"{radius_m}D"}
    return _join_on_grid_cell(
        with_columns(points, **grid),
        _assign_grid_cells(candidates, keys, grid["edge"]),
        keys,
    )


def nearest(
    points: DataFrame, keys: Sequence[str], k: int, radius_m: float
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours with the same ``keys`` within the radius.

    Neighbours are ordered by distance in whole metres, then by id. Adds ``rank``, ``distance_m``
    and the neighbour's columns as the struct ``other``. ``points`` is read twice.

    Three optimizations avoid quadratic cost in dense areas. Points at the same location share one
    search, and only the first few are candidate neighbours. Each search radius is reduced to what
    that location needs. Where locations are so dense that distances tie, only low ids are compared.
    """
    location_key = [*keys, "lat", "lon"]
    # A location's shortlist needs one extra entry for the query point itself.
    shortlist_size = k + 1
    candidates = top_n_per_key(
        points, location_key, ["listing_id"], shortlist_size, "turn"
    )
    z_ordered = prepare_ordered_rows(
        candidates, keys, [z_order("lat", "lon"), "listing_id"]
    )
    candidates = z_ordered.rows.drop("turn")
    locations = (
        _with_search_radius(z_ordered, shortlist_size, radius_m)
        .filter("turn = 1")
        .select(*location_key, "radius")
    )

    dense_cells = _find_dense_microcells(
        z_ordered.rows.filter("turn = 1"), keys, shortlist_size
    )
    if dense_cells.n_rows:
        locations = lookup_join(
            with_columns(locations, speck=_MICROCELL_EXPR),
            dense_cells,
            [*keys, "speck"],
            "left",
        )
        sparse_locations = locations.filter("crowd IS NULL").select(
            *location_key, "radius"
        )
        matches = _search_within_radius(
            sparse_locations, candidates, keys, radius_m
        ).unionByName(
            _search_dense_microcells(locations, dense_cells.rows, candidates, keys)
        )
    else:
        matches = _search_within_radius(locations, candidates, keys, radius_m)

    closest = top_n_per_key(
        matches,
        location_key,
        ["round(distance_m)", "other.listing_id"],
        shortlist_size,
        "turn",
    )
    shortlists = closest.groupBy(*location_key).agg(
        *exprs("sort_array(collect_list(struct(turn, distance_m, other))) AS shortlist")
    )
    neighbours = f"slice(filter(shortlist, entry -> entry.other.listing_id != listing_id), 1, {k})"
    return (
        salted_join(points, shortlists, location_key, spread_by="listing_id")
        .selectExpr("*", f"posexplode({neighbours}) AS (place, entry)")
        .selectExpr(
            *points.columns, "place + 1 AS rank", "entry.distance_m", "entry.other"
        )
    )


def _with_search_radius(
    z_ordered: OrderedRows, shortlist_size: int, max_radius_m: float
) -> DataFrame:
    """Add a ``radius`` that is guaranteed to contain the point's shortlist.

    Any ``shortlist_size`` points give an upper bound, and adjacent points in Z-order give a tight
    one. The extra half metre includes all points that round to the same distance.
    """
    windowed = z_ordered.with_surrounding(
        "around", "struct(lat, lon)", shortlist_size - 1
    ).rows
    bound = f"get(sort_array(transform(around, other -> {_DISTANCE_EXPR})), {shortlist_size - 1})"
    return with_columns_evaluated_once(
        windowed, radius=f"least(round({bound}) + 0.5, {max_radius_m}D)"
    )


def _search_within_radius(
    locations: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    max_radius_m: float,
) -> DataFrame:
    """Pair each location with candidates within its ``radius``, using the finest suitable grid."""
    cell_sizes = f"array({', '.join(f'{2 * max_radius_m / 4**level}D' for level in range(_GRID_LEVELS))})"
    queries = with_columns(
        locations, edge=f"array_min(filter({cell_sizes}, size -> size >= 2 * radius))"
    )
    return _join_on_grid_cell(
        queries, _assign_grid_cells(candidates, keys, f"explode({cell_sizes})"), keys
    )


def _find_dense_microcells(
    locations: DataFrame, keys: Sequence[str], shortlist_size: int
) -> MaterializedFrame:
    """Find microcells whose locations fill a shortlist; ``crowd`` is its last entry by id."""
    indexed = with_columns(
        locations, speck=_MICROCELL_EXPR, crowd="struct(listing_id, lat, lon)"
    )
    ranked = top_n_per_key(
        indexed, [*keys, "speck"], ["listing_id"], shortlist_size, "place"
    )
    return materialize_with_stats(
        ranked.filter(f"place = {shortlist_size}").select(*keys, "speck", "crowd")
    )


def _search_dense_microcells(
    locations: DataFrame,
    dense_cells: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Pair each location in a dense microcell with the candidates that could make its shortlist.

    Their distance must round to 0 metres and their id must not exceed the cell's cutoff,
    ``crowd.listing_id``. The denser the cell, the fewer candidates qualify.
    """
    cell_candidates = find_pairs_within_radius(
        dense_cells.select(*keys, "crowd.*"),
        candidates,
        keys,
        0.5 + 3**0.5 * _MICROCELL_SIZE_M,
    )
    cell_candidates = cell_candidates.filter("other.listing_id <= listing_id").select(
        "listing_id", "other"
    )
    dense_locations = locations.filter("crowd IS NOT NULL").select(
        *keys, "lat", "lon", "crowd.listing_id"
    )
    pairs = salted_join(
        dense_locations,
        cell_candidates,
        ["listing_id"],
        "inner",
        "lat, lon",
        _POINTS_PER_TASK,
    )
    return (
        with_columns(pairs, distance_m=_DISTANCE_EXPR)
        .filter("distance_m < 0.5")
        .drop("listing_id")
    )


def _assign_grid_cells(
    points: DataFrame, keys: Sequence[str], cell_size: str
) -> DataFrame:
    cartesian_points = with_columns(
        points, other="struct(*)", **to_cartesian("lat", "lon")
    )
    return with_columns(cartesian_points, edge=cell_size).selectExpr(
        *keys,
        "other",
        "edge",
        *(f"floor({axis} / edge) AS cube_{axis}" for axis in _AXES),
    )


def _explode_search_cells(queries: DataFrame) -> DataFrame:
    cells = with_columns(queries, **to_cartesian("lat", "lon"))
    for axis in _AXES:
        first, last = (
            f"floor(({axis} {sign} (radius + {_TOLERANCE_M})) / edge)" for sign in "-+"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    return cells.drop(*_AXES)


def _join_on_grid_cell(
    queries: DataFrame, indexed_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    search_cells = _explode_search_cells(queries)
    join_keys = [*keys, *_CELL_KEY]
    pairs = salted_join(
        indexed_points,
        search_cells,
        join_keys,
        "inner",
        "other.listing_id",
        _POINTS_PER_TASK,
    )
    matches = with_columns(pairs, distance_m=_DISTANCE_EXPR).filter(
        "distance_m <= radius"
    )
    return matches.drop("radius", *_CELL_KEY)
