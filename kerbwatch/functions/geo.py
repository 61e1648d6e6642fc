"""Great-circle distances and a spatial grid index that turns a distance join into an equi-join.

The grid uses 3D Cartesian cubes rather than latitude/longitude cells, so it is continuous across
the antimeridian and its cells do not shrink towards the poles.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    flatten,
    floor,
    radians,
    sequence,
    sin,
    sqrt,
    transform,
    when,
)

EARTH_RADIUS_METRES = 6_371_000

_CELLS_PER_AXIS = 1 << 21
_MIN_CELL_METRES = 10


class Point(NamedTuple):
    """Latitude and longitude columns, in degrees."""

    latitude: Column
    longitude: Column


def point_from_columns(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Point:
    """Build a point from latitude and longitude column names."""
    return Point(col(latitude), col(longitude))


def is_valid_location(point: Point) -> Column:
    """Check that ``point`` has in-range coordinates and is not (0, 0), which means no GPS fix."""
    in_range = point.latitude.between(-90, 90) & point.longitude.between(-180, 180)
    return in_range & ((point.latitude != 0) | (point.longitude != 0))


def haversine_metres(start: Point, end: Point) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = sin(radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = sin(radians(end.longitude - start.longitude) / 2)
    cos_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_METRES * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def grid_cell(point: Point, cell_size_metres: float) -> Column:
    """Return the ID of the grid cell containing ``point``."""
    x, y, z = (floor(coord) for coord in _to_grid_coordinates(point, cell_size_metres))
    return _encode_cell_id(x, y, z)


def grid_cells_within_radius(
    point: Point, cell_size_metres: float, radius_metres: float
) -> Column:
    """Return an array of IDs of all cells that may be within ``radius_metres`` of ``point``."""
    radius_cells = radius_metres / cell_size_metres
    xs, ys, zs = (
        sequence(floor(coord - radius_cells), floor(coord + radius_cells))
        for coord in _to_grid_coordinates(point, cell_size_metres)
    )

    def get_cells_at_x(x: Column) -> Column:
        cell_ids = transform(
            ys, lambda y: transform(zs, lambda z: _encode_cell_id(x, y, z))
        )
        return flatten(cell_ids)

    return flatten(transform(xs, get_cells_at_x))


def _to_grid_coordinates(
    point: Point, cell_size_metres: float
) -> tuple[Column, Column, Column]:
    if cell_size_metres < _MIN_CELL_METRES:
        raise ValueError(f"grid cells must be at least {_MIN_CELL_METRES} metres wide")
    radius = EARTH_RADIUS_METRES / cell_size_metres
    latitude = radians(point.latitude)
    longitude = radians(point.longitude)
    xy_radius = radius * cos(latitude)
    return (
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        radius * sin(latitude),
    )


def _encode_cell_id(x: Column, y: Column, z: Column) -> Column:
    return (x * _CELLS_PER_AXIS + y) * _CELLS_PER_AXIS + z
