"""Column expressions for the city grid, bounding box, distances and directions.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation and push down like any other predicate. Coordinates are stored
as floats; they are widened exactly to double before any comparison or formula.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City bounding box, in degrees: longitude west and east edge, latitude south and north edge.
LON_WEST, LON_EAST = -74.05, -73.7
LAT_SOUTH, LAT_NORTH = 40.5, 41.0
# Grid: cells are 0.0014 degrees of longitude wide and 0.00125 degrees of latitude
# tall, counted from the north-west corner (74.05 W, 41 N); 250 columns per row.
CELL_WIDTH_DEG = 0.0014
CELL_HEIGHT_DEG = 0.00125
GRID_COLUMNS = 250
# Kilometres per degree in the planar distance formula.
KM_PER_DEGREE = 110.25


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _d(c: Column | str) -> Column:
    return col(c).cast("double")


def in_box(lon: Column | str, lat: Column | str) -> Column:
    """True when the point lies inside the city box, bounds included."""
    return _d(lon).between(LON_WEST, LON_EAST) & _d(lat).between(LAT_SOUTH, LAT_NORTH)


def ride_in_box() -> Column:
    """Both the pickup and the drop-off of a ride row lie inside the city box."""
    return in_box("start_lon", "start_lat") & in_box("end_lon", "end_lat")


def cell_id(lon: Column | str, lat: Column | str) -> Column:
    """Grid cell of a point: column plus 250 times row, not clamped to the grid."""
    x = F.floor((F.lit(-LON_WEST) - F.abs(_d(lon))) / F.lit(CELL_WIDTH_DEG))
    y = F.floor((F.lit(LAT_NORTH) - _d(lat)) / F.lit(CELL_HEIGHT_DEG))
    return (x + F.lit(GRID_COLUMNS) * y).cast("int")


def _int_div(c: Column, d: int) -> Column:
    """Integer division truncating toward zero, like SQL ``div``."""
    return (c.cast("double") / F.lit(float(d))).cast("long")


def cell_center_lon(cell: Column | str) -> Column:
    """Longitude of a cell's centre, as float."""
    x = (col(cell) % GRID_COLUMNS).cast("double")
    return (-(F.lit(-LON_WEST) - F.lit(CELL_WIDTH_DEG) * x - F.lit(CELL_WIDTH_DEG / 2))).cast("float")


def cell_center_lat(cell: Column | str) -> Column:
    """Latitude of a cell's centre, as float."""
    y = _int_div(col(cell), GRID_COLUMNS).cast("double")
    return (F.lit(LAT_NORTH) - F.lit(CELL_HEIGHT_DEG) * y - F.lit(CELL_HEIGHT_DEG / 2)).cast("float")


def _sub_float(a: Column | str, b: Column | str) -> Column:
    """Difference taken at the stored float precision, then widened to double."""
    return (col(a).cast("float") - col(b).cast("float")).cast("double")


def planar_km(from_lon, from_lat, to_lon, to_lat) -> Column:
    """Planar distance in km between two points, as the ride analytics define it.

    The longitude difference is scaled by the cosine of the destination
    latitude, whose degree value is handed to ``cos`` as if it were radians.
    """
    dlat = _sub_float(from_lat, to_lat)
    dlon = _sub_float(from_lon, to_lon) * F.cos(_d(to_lat))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def direction_angle(from_lon, from_lat, to_lon, to_lat) -> Column:
    """Whole degrees (truncated toward zero) of the vector to ``from``, plus 179."""
    dlat = _sub_float(from_lat, to_lat)
    dlon = _sub_float(from_lon, to_lon) * F.cos(_d(to_lat))
    return (F.degrees(F.atan2(dlat, dlon)).cast("int") + F.lit(179)).cast("int")


def direction_bucket(angle: Column) -> Column:
    """45-degree direction bucket of an angle from :func:`direction_angle`."""
    return _int_div(angle, 45).cast("int")
