"""SQL expressions for coordinates and distances on a spherical Earth."""

EARTH_RADIUS_M = 6_371_000


def is_valid_position(lat: str, lon: str) -> str:
    """Check that coordinates are in range and not (0, 0), which sites use for an unknown position."""
    return f"abs({lat}) <= 90 AND abs({lon}) <= 180 AND NOT ({lat} = 0 AND {lon} = 0)"


def haversine_distance_m(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Compute great-circle distance in metres. The haversine formula is accurate for nearby points."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))"
        f" * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    return f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1)))"


def to_cartesian(lat: str, lon: str) -> dict[str, str]:
    """Convert to ``x``, ``y``, ``z`` in metres, avoiding grid discontinuities at the poles and 180°."""
    parallel_radius = f"{EARTH_RADIUS_M} * cos(radians({lat}))"
    return {
        "x": f"{parallel_radius} * cos(radians({lon}))",
        "y": f"{parallel_radius} * sin(radians({lon}))",
        "z": f"{EARTH_RADIUS_M} * sin(radians({lat}))",
    }


def z_order(lat: str, lon: str) -> str:
    """Interleave the coordinates' bits into a Z-order (Morton) code, which mostly preserves locality."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 inserts a zero between each pair of adjacent bits.
        return f"bigint(conv(bin(bigint(({degrees} + 180) * {2**21})), 4, 10))"

    return f"2 * {spread_bits(lat)} + {spread_bits(lon)}"
