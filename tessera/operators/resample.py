"""Resampling: nearest reduction, bilinear sampling, reprojection and tile borders.

- ``reduce_nearest`` is narrow: every reduced cell takes its value from one
  source cell, so each source window emits its own reduced window.
- ``bilinear_tiles`` gives each source window a border of one cell and then
  samples it by itself with a NumPy kernel; no cell becomes a row.
- ``buffer_tiles`` sends only edge strips to the eight neighbours and
  assembles each bordered tile from at most nine pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid
from tessera.functions.cells import is_integer_type, is_nodata, mask_nodata
from tessera.operators.borders import buffer_windows
from tessera.operators.tiling import TILE_KEY, cut_pairs, explode_keys, null_tile, with_covering_rect
from tessera.session import broadcast_if_small, lazy_arrow_udf, stored
from tessera.sources.validate import GEOGRAPHIC, WEB_MERCATOR

T = grid.TILE_SIZE


def mercator_box(files: DataFrame) -> DataFrame:
    """Add the file extent in Web Mercator (xmin..ymax) for EPSG:3857 and EPSG:4326 files."""
    geo = F.col("crs_norm") == GEOGRAPHIC
    e = "extent"
    return files.select(
        "*",
        F.when(geo, grid.lon_to_x(F.col(f"{e}.xmin"))).otherwise(F.col(f"{e}.xmin")).alias("xmin"),
        F.when(geo, grid.lat_to_y(F.col(f"{e}.ymin"))).otherwise(F.col(f"{e}.ymin")).alias("ymin"),
        F.when(geo, grid.lon_to_x(F.col(f"{e}.xmax"))).otherwise(F.col(f"{e}.xmax")).alias("xmax"),
        F.when(geo, grid.lat_to_y(F.col(f"{e}.ymax"))).otherwise(F.col(f"{e}.ymax")).alias("ymax"))


def window_mercator_footprints(usable: DataFrame) -> DataFrame:
    """Replace window footprints of EPSG:4326 windows by their Web Mercator projection."""
    geo = F.col("crs_norm") == GEOGRAPHIC
    return (usable
            .withColumn("xmin", F.when(geo, grid.lon_to_x(F.col("xmin"))).otherwise(F.col("xmin")))
            .withColumn("xmax", F.when(geo, grid.lon_to_x(F.col("xmax"))).otherwise(F.col("xmax")))
            .withColumn("ymin", F.when(geo, grid.lat_to_y(F.col("ymin"))).otherwise(F.col("ymin")))
            .withColumn("ymax", F.when(geo, grid.lat_to_y(F.col("ymax"))).otherwise(F.col("ymax"))))


def target_keys(usable: DataFrame, zoom: int, band: int | None = None) -> DataFrame:
    """Distinct (layer, zoom, band, tile_col, tile_row) covering the windows' Mercator footprints."""
    w = window_mercator_footprints(usable.where(F.col("crs_norm").isin(WEB_MERCATOR, GEOGRAPHIC)))
    if band is not None:
        w = w.where(F.col("band") == band)
    k = explode_keys(with_covering_rect(w.select("layer", "band", "xmin", "ymin", "xmax", "ymax"), zoom))
    return k.withColumn("zoom", F.lit(zoom)).select(*TILE_KEY).distinct()


@lazy_arrow_udf("array<double>")
def _interpolate(zoom: pa.Array, tile_col: pa.Array, tile_row: pa.Array, p0: pa.Array, q0: pa.Array, fw: pa.Array, fh: pa.Array, extent: pa.Array,
                 cell_width: pa.Array, cell_height: pa.Array, col_off: pa.Array, row_off: pa.Array, width: pa.Array,
                 cells: pa.Array, geographic: pa.Array, whole: pa.Array) -> pa.Array:
    """Bilinear values of one pair's pixel rectangle from a window with a border of one cell; NaN marks no value."""
    out = []
    columns = (zoom, tile_col, tile_row, p0, q0, fw, fh, extent, cell_width, cell_height, col_off, row_off, width, geographic, whole)
    for (z, tc, tr, a, b, w, h, box, cw, ch, col, row, wide, geo, rounds), padded in zip(zip(*(c.to_pylist() for c in columns)), cells):
        if w <= 0 or h <= 0:
            out.append(None)
            continue
        padded = padded.values.to_numpy(zero_copy_only=False).reshape(-1, wide + 2)
        res = 2 * grid.HALF_WORLD / 2.0 ** z / T
        x = -grid.HALF_WORLD + (tc * T + a + np.arange(w) + 0.5) * res
        y = grid.HALF_WORLD - (tr * T + b + np.arange(h) + 0.5) * res
        if geo:
            x = x / grid.EARTH_RADIUS * (180.0 / np.pi)
            y = (2.0 * np.arctan(np.exp(y / grid.EARTH_RADIUS)) - np.pi / 2) * (180.0 / np.pi)
        u, v = (x - box["xmin"]) / cw - 0.5, (box["ymax"] - y) / ch - 0.5
        left, top = np.floor(u), np.floor(v)
        # Places in the padded window of the cells up and left of each centre.
        i, j = (left - col + 1).astype(np.int64), (top - row + 1).astype(np.int64)
        known_x = (x >= box["xmin"]) & (x <= box["xmax"]) & (i >= 0) & (i < padded.shape[1] - 1)
        known_y = (y >= box["ymin"]) & (y <= box["ymax"]) & (j >= 0) & (j < padded.shape[0] - 1)
        i, j = np.clip(i, 0, padded.shape[1] - 2), np.clip(j, 0, padded.shape[0] - 2)
        total, weight = np.zeros((h, w)), np.zeros((h, w))
        for down, across in ((0, 0), (1, 0), (0, 1), (1, 1)):
            share = np.outer(1 - np.abs(v - top - down), 1 - np.abs(u - left - across))
            value = padded[np.ix_(j + down, i + across)]
            valid = ~np.isnan(value)
            total += np.where(valid, share * np.where(valid, value, 0.0), 0.0)
            weight += np.where(valid, share, 0.0)
        with np.errstate(invalid="ignore", divide="ignore"):
            value = np.where(known_y[:, None] & known_x & (weight > 0), total / weight, np.nan)
        out.append((np.floor(value + 0.5) if rounds else value).ravel())
    return pa.array(out, pa.list_(pa.float64()))


def bilinear_tiles(usable: DataFrame, keys: DataFrame, zoom: int, nodata: Column | None = None) -> DataFrame:
    """Bilinear tiles (TILE_KEY, cells) for every one of ``keys``; the first file with a value wins.

    Windows get a border of one cell first, so each samples all pixels near it alone
    and those sampled twice, at a seam, get the same value. EPSG:4326 files
    are sampled at the inverse projection of each pixel centre. Only windows that
    touch ``keys`` have their pixels read.
    """
    keys = keys.select(*TILE_KEY).distinct()
    windows = usable.where(F.col("crs_norm").isin(WEB_MERCATOR, GEOGRAPHIC))
    across, down = F.col("cell_width") / 2, F.col("cell_height") / 2  # half a cell further, pixels still lean on the outermost cells
    about = window_mercator_footprints(windows.drop("cells").withColumns({
        "xmin": F.col("xmin") - across, "xmax": F.col("xmax") + across, "ymin": F.col("ymin") - down, "ymax": F.col("ymax") + down}))
    pairs = explode_keys(with_covering_rect(about, zoom)).withColumn("zoom", F.lit(zoom)).join(broadcast_if_small(keys), TILE_KEY, "left_semi")
    masked = windows.withColumn("cells", mask_nodata(F.col("cells"), F.col("nodata") if nodata is None else nodata))
    pairs = stored(pairs, "sampled-pairs")
    bordered = buffer_windows(masked, wanted=pairs.select("window_id").distinct())
    pairs = pairs.join(stored(bordered.select("window_id", "cells"), "bordered-windows"), "window_id")

    def values() -> Column:
        return _interpolate(*[F.col(c) for c in ("zoom", "tile_col", "tile_row", "_p0", "_q0", "_fw", "_fh", "extent", "cell_width", "cell_height",
                                                 "col_off", "row_off", "width", "cells")],
                            F.col("crs_norm") == GEOGRAPHIC, is_integer_type(F.col("cell_type")))

    tiles = keys.join(cut_pairs(pairs, values=values), TILE_KEY, "left")
    return tiles.select(*TILE_KEY, F.coalesce("cells", null_tile()).alias("cells"))


def reduce_nearest(usable: DataFrame, factor: int) -> DataFrame:
    """Reduced windows: output cell (i, j) takes source cell (f*i + f div 2, f*j + f div 2).

    Each source window emits the reduced cells whose source lies inside it,
    so the reduction is a narrow transform. NoData becomes null.
    Columns: file_id, band, col_off, row_off, width, height, cells (reduced grid units).
    """
    f, half = factor, factor // 2
    out_cols = F.floor(F.col("cols") / f)
    out_rows = F.floor(F.col("rows") / f)
    i0 = F.greatest(F.ceil((F.col("col_off") - half) / f), F.lit(0))
    i1 = F.least(F.floor((F.col("col_off") + F.col("width") - 1 - half) / f), out_cols - 1)
    j0 = F.greatest(F.ceil((F.col("row_off") - half) / f), F.lit(0))
    j1 = F.least(F.floor((F.col("row_off") + F.col("height") - 1 - half) / f), out_rows - 1)
    w = usable.select("file_id", "band", "col_off", "row_off", "width", "cells", "nodata",
                      i0.cast("int").alias("_i0"), j0.cast("int").alias("_j0"),
                      (i1 - i0 + 1).cast("int").alias("_w"), (j1 - j0 + 1).cast("int").alias("_h"))
    w = w.where((F.col("_w") > 0) & (F.col("_h") > 0))

    def cell(k: Column) -> Column:
        i = F.col("_i0") + k % F.col("_w")
        j = F.col("_j0") + F.floor(k / F.col("_w"))
        sc = i * f + half - F.col("col_off")
        sr = j * f + half - F.col("row_off")
        v = F.get(F.col("cells"), (sr * F.col("width") + sc).cast("int"))
        return F.when(~is_nodata(v, F.col("nodata")), v)

    # The cells are taken before the columns that ``cell`` reads get their reduced values.
    w = w.withColumn("_cells", F.transform(F.sequence(F.lit(0), F.col("_w") * F.col("_h") - 1), cell))
    return w.select("file_id", "band", F.col("_i0").alias("col_off"), F.col("_j0").alias("row_off"),
                    F.col("_w").alias("width"), F.col("_h").alias("height"), F.col("_cells").alias("cells"))


def window_checksums(reduced: DataFrame, grid_cols: Column) -> DataFrame:
    """Per reduced window: valid cells, sum and checksum with row-major k = j*out_cols + i."""
    def term(k: Column) -> Column:
        gi = F.col("col_off") + k % F.col("width")
        gj = F.col("row_off") + F.floor(k / F.col("width"))
        v = F.get(F.col("cells"), k)
        return F.coalesce(v * (gj * grid_cols + gi + 1), F.lit(0.0))

    seq = F.sequence(F.lit(0), F.size("cells") - 1)
    return reduced.select(
        "*",
        F.size(F.filter("cells", lambda v: v.isNotNull())).alias("_n"),
        F.aggregate("cells", F.lit(0.0), lambda a, v: a + F.coalesce(v, F.lit(0.0))).alias("_s"),
        F.aggregate(F.transform(seq, term), F.lit(0.0), lambda a, v: a + v).alias("_c"))


def _strip_cell(x0: int, y0: int, width: int):
    """Cell k of a ``width``-wide strip starting at (x0, y0) of a tile."""
    def cell(k: Column) -> Column:
        return F.get(F.col("cells"), ((F.floor(k / width) + y0) * T + x0 + k % width).cast("int"))
    return cell


@lazy_arrow_udf("array<double>")
def _put_together(pieces: pa.Array, pad: pa.Array) -> pa.Array:
    """A tile with its border from the pieces of up to nine tiles, numbered row by row; what is missing is null."""
    rows = []
    for found, pad in zip(pieces, pad.to_pylist()):
        size = T + 2 * pad
        cells, known = np.zeros((size, size)), np.zeros((size, size), dtype=bool)
        spans = slice(0, pad), slice(pad, pad + T), slice(pad + T, size)
        for slot, piece in zip(found.values.field("slot").to_pylist(), found.values.field("piece")):
            place = spans[slot // 3], spans[slot % 3]
            piece, shape = piece.values, cells[place].shape
            cells[place] = piece.to_numpy(zero_copy_only=False).reshape(shape)
            known[place] = piece.is_valid().to_numpy(zero_copy_only=False).reshape(shape)
        rows.append(pa.array(cells.ravel(), mask=~known.ravel()))
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(rows) if rows else pa.array([], pa.float64()))


def buffer_tiles(stored: DataFrame, pad: int = 1) -> DataFrame:
    """Each stored tile with a ``pad``-cell border taken from its eight neighbours."""
    if not 0 < pad <= T:
        raise ValueError("pad must be in 1..256")
    key = ["layer", "zoom", "band", "tile_col", "tile_row"]
    pieces = []
    for dx in (-1, 0, 1):
        for dy in (-1, 0, 1):
            # Strip of this tile that the tile at (col + dx, row + dy) needs.
            x0, sw = {-1: (0, pad), 0: (0, T), 1: (T - pad, pad)}[dx]
            y0, sh = {-1: (0, pad), 0: (0, T), 1: (T - pad, pad)}[dy]
            whole = dx == dy == 0
            strip = F.col("cells") if whole else F.transform(F.sequence(F.lit(0), F.lit(sw * sh - 1)), _strip_cell(x0, y0, sw))
            # Seen from the receiving tile, the sender sits at offset (-dx, -dy).
            slot = F.lit((1 - dy) * 3 + (1 - dx))
            pieces.append(F.struct((F.col("tile_col") + dx).alias("tile_col"), (F.col("tile_row") + dy).alias("tile_row"),
                                   F.struct(slot.alias("slot"), strip.alias("piece")).alias("piece")))
    sent = stored.select("layer", "zoom", "band", F.inline(F.array(*pieces)))
    met = sent.groupBy(*key).agg(F.collect_list("piece").alias("pieces")).where(F.exists("pieces", lambda p: p["slot"] == 4))
    size = F.lit(T + 2 * pad)
    return met.select("layer", "zoom", "tile_col", "tile_row", "band", size.alias("width"), size.alias("height"),
                      _put_together(F.col("pieces"), F.lit(pad)).alias("cells"))
