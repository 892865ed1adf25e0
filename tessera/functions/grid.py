"""Web Mercator tile grid as Column expressions.

All grid arithmetic is plain Spark SQL so it stays inside whole-stage code
generation. The grid is EPSG:3857 with 256-pixel tiles and row 0 at the
northern edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half the width of the Web Mercator world in metres (pi * 6378137).
HALF_WORLD = 20037508.342789244
EARTH_RADIUS = 6378137.0
TILE_SIZE = 256
MAX_ZOOM = 30
# Web Mercator's latitude limit in degrees.
MAX_LATITUDE = 85.0511287798066
# Distance to an integer under which a key coordinate is snapped onto it.
SNAP_EPSILON = 1e-6


def _c(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def valid_zoom(zoom) -> Column:
    z = _c(zoom)
    return z.isNotNull() & (z >= 0) & (z <= MAX_ZOOM)


def tiles_per_side(zoom) -> Column:
    """2^zoom as a long."""
    return F.pow(F.lit(2.0), _c(zoom)).cast("long")


def tile_span(zoom) -> Column:
    """Ground width of one tile at ``zoom`` in metres."""
    return F.lit(2 * HALF_WORLD) / F.pow(F.lit(2.0), _c(zoom))


def cell_size(zoom, tile_size: int = TILE_SIZE) -> Column:
    return tile_span(zoom) / F.lit(float(tile_size))


def snap(v: Column) -> Column:
    """Move a value within SNAP_EPSILON of an integer onto that integer."""
    r = F.rint(v)
    return F.when(F.abs(v - r) <= SNAP_EPSILON, r).otherwise(v)


def _clamp(v: Column, hi: Column) -> Column:
    return F.least(F.greatest(v, F.lit(0).cast("long")), hi)


def covering_range(lo_offset: Column, hi_offset: Column, zoom) -> tuple[Column, Column]:
    """Inclusive key range along one axis for offsets from the grid origin."""
    span = tile_span(zoom)
    first = F.floor(snap(lo_offset / span))
    last = F.greatest(first, F.ceil(snap(hi_offset / span)) - 1)
    top = tiles_per_side(zoom) - 1
    return _clamp(first, top).cast("int"), _clamp(last, top).cast("int")


def covering_rect(xmin: Column, ymin: Column, xmax: Column, ymax: Column, zoom) -> dict[str, Column]:
    """The covering rectangle of a Web Mercator extent at ``zoom``."""
    h = F.lit(HALF_WORLD)
    min_col, max_col = covering_range(xmin + h, xmax + h, zoom)
    min_row, max_row = covering_range(h - ymax, h - ymin, zoom)
    return {"min_col": min_col, "max_col": max_col, "min_row": min_row, "max_row": max_row}


def tile_extent(zoom, tile_col, tile_row) -> dict[str, Column]:
    span = tile_span(zoom)
    h = F.lit(HALF_WORLD)
    col = _c(tile_col).cast("double")
    row = _c(tile_row).cast("double")
    return {
        "xmin": -h + col * span,
        "ymin": h - (row + 1) * span,
        "xmax": -h + (col + 1) * span,
        "ymax": h - row * span,
    }


def pixel_center_x(gx: Column, res: Column) -> Column:
    return F.lit(-HALF_WORLD) + (gx.cast("double") + 0.5) * res


def pixel_center_y(gy: Column, res: Column) -> Column:
    return F.lit(HALF_WORLD) - (gy.cast("double") + 0.5) * res


def _spread_bits(v: Column) -> Column:
    """Move bit k of a 32-bit value to bit 2k of a long (Morton spreading)."""
    x = v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF),
                        (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
                        (1, 0x5555555555555555)):
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def z_index(tile_col, tile_row) -> Column:
    """Morton code: column bits at even positions, row bits at odd ones."""
    return _spread_bits(_c(tile_col)).bitwiseOR(F.shiftleft(_spread_bits(_c(tile_row)), 1))


def choose_zoom(cell_size_m: Column, threshold: float = 0.1) -> Column:
    """Zoom whose resolution matches a source cell size, clamped to 0..30.

    z = floor(log2(res(0) / d)), plus one when the source is more than
    ``threshold`` of the way from res(z) to res(z+1).
    """
    res0 = F.lit(2 * HALF_WORLD / TILE_SIZE)
    z = F.floor(F.log2(res0 / cell_size_m))
    res_z = res0 / F.pow(F.lit(2.0), z)
    res_next = res0 / F.pow(F.lit(2.0), z + 1)
    bumped = F.when((res_z - cell_size_m) / (res_z - res_next) > threshold, z + 1).otherwise(z)
    return F.least(F.greatest(bumped, F.lit(0)), F.lit(MAX_ZOOM)).cast("int")


def lon_to_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS) * lon * F.lit(math.pi / 180.0)


def lat_to_y(lat: Column) -> Column:
    clamped = F.least(F.greatest(lat, F.lit(-MAX_LATITUDE)), F.lit(MAX_LATITUDE))
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + clamped * F.lit(math.pi / 360.0)))


def x_to_lon(x: Column) -> Column:
    return x / F.lit(EARTH_RADIUS) * F.lit(180.0 / math.pi)


def y_to_lat(y: Column) -> Column:
    return (F.lit(2.0) * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2)) * F.lit(180.0 / math.pi)
