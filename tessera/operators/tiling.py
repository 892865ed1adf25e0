"""Cutting source windows onto the Web Mercator tile grid.

The plan, for one zoom:

1. ``covering_keys``: each window footprint explodes into the tile keys it
   touches (narrow).
2. ``tile_offers``: for each (window, key) pair the pixels of a cropped
   rectangle are generated and gathered from the window's cells
   (nearest neighbour) with plain expressions inside whole-stage code
   generation; only non-null offers are kept.
3. ``merge_offers``: one hash aggregate per tile pixel keeps the first offer
   in (file_id, window_id) order with ``min_by``. Partial aggregation runs
   before the shuffle and a hot tile spreads over pixel keys, so overlapping
   copies never pile up in one task.
4. ``assemble_tiles``: the at most 65,536 winners of a tile are collected and
   written into a dense array by a small Arrow UDF; keys in a covering
   rectangle without any data become all-null tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import grid
from tessera.functions.cells import is_nodata
from tessera.session import broadcast_if_small, lazy_arrow_udf
from tessera.sources.validate import WEB_MERCATOR

TILE_CELLS = grid.TILE_SIZE * grid.TILE_SIZE
TILE_KEY = ["layer", "zoom", "band", "tile_col", "tile_row"]


def window_footprints(usable: DataFrame) -> DataFrame:
    """Footprint and pixel size of each usable window; ``cells`` is not read."""
    return usable.select("window_id", "file_id", "band", F.col("crs_norm").alias("crs"),
                         "xmin", "ymin", "xmax", "ymax", "width", "height",
                         "cell_width", "cell_height")


def with_covering_rect(df: DataFrame, zoom, prefix: str = "") -> DataFrame:
    """Add min/max col/row of the covering rectangle of xmin..ymax at ``zoom``."""
    rect = grid.covering_rect(F.col(prefix + "xmin"), F.col(prefix + "ymin"),
                              F.col(prefix + "xmax"), F.col(prefix + "ymax"), zoom)
    for name, expr in rect.items():
        df = df.withColumn(name, expr)
    return df


def explode_keys(df: DataFrame) -> DataFrame:
    """One row per key of the min/max col/row rectangle on each row."""
    return (df.withColumn("tile_col", F.explode(F.sequence("min_col", "max_col")))
              .withColumn("tile_row", F.explode(F.sequence("min_row", "max_row")))
              .drop("min_col", "max_col", "min_row", "max_row"))


def covering_keys(usable: DataFrame, zoom: int) -> DataFrame:
    """Every tile key that each Web Mercator window touches at ``zoom``."""
    w = usable.where(F.col("crs_norm") == WEB_MERCATOR).select(
        "window_id", "file_id", "layer", "band", "xmin", "ymin", "xmax", "ymax")
    return explode_keys(with_covering_rect(w, zoom)).withColumn("zoom", F.lit(zoom))


def _first_pixel(edge_offset: Column, res: Column) -> Column:
    """Smallest global pixel whose centre is at or after ``edge_offset``."""
    return F.ceil(edge_offset / res - F.lit(0.5))


def window_keys(usable: DataFrame, zoom) -> DataFrame:
    """Web Mercator windows paired with every tile key their footprint touches at ``zoom``."""
    w = usable.where(F.col("crs_norm") == WEB_MERCATOR)
    return explode_keys(with_covering_rect(w, zoom)).withColumn("zoom", F.lit(zoom) if not isinstance(zoom, Column) else zoom)


def tile_offers(usable: DataFrame, zoom: int, nodata: Column | None = None,
                keep_window: bool = True) -> DataFrame:
    """Non-null nearest-neighbour offers of each Web Mercator window to each tile pixel."""
    return pair_offers(window_keys(usable, zoom), nodata, keep_window)


def pair_rects(keys: DataFrame, nodata: Column | None = None) -> DataFrame:
    """Add each (window, key) pair's candidate pixel rectangle _p0, _q0, _fw, _fh and _nodata.

    The rectangle holds the tile pixels whose centres fall in the window,
    widened by one pixel on each side; the exact per-pixel test decides.
    Pairs whose rectangle is empty get a width or height of zero or less.
    """
    nodata = F.col("nodata") if nodata is None else nodata
    keys = keys.withColumn("_nodata", nodata.cast("double"))
    res = grid.cell_size(F.col("zoom"))
    h = F.lit(grid.HALF_WORLD)
    base_x = F.col("tile_col").cast("long") * grid.TILE_SIZE
    base_y = F.col("tile_row").cast("long") * grid.TILE_SIZE
    p0 = F.greatest(_first_pixel(F.col("xmin") + h, res) - 1 - base_x, F.lit(0))
    p1 = F.least(_first_pixel(F.col("xmax") + h, res) - base_x, F.lit(grid.TILE_SIZE - 1))
    q0 = F.greatest(_first_pixel(h - F.col("ymax"), res) - 1 - base_y, F.lit(0))
    q1 = F.least(_first_pixel(h - F.col("ymin"), res) - base_y, F.lit(grid.TILE_SIZE - 1))
    return (keys.withColumn("_p0", p0.cast("int")).withColumn("_q0", q0.cast("int"))
                .withColumn("_fw", (p1 - p0 + 1).cast("int")).withColumn("_fh", (q1 - q0 + 1).cast("int")))


def pair_offers(keys: DataFrame, nodata: Column | None = None, keep_window: bool = True) -> DataFrame:
    """Offers of (window, key) pairs; ``keys`` holds usable window rows plus zoom, tile_col, tile_row.

    A pixel centre takes the source cell floor((x - file xmin) / cell_width),
    floor((file ymax - y) / cell_height) when that cell lies in the window.
    ``nodata`` overrides the file's own sentinel (NaN is always NoData).
    Columns: layer, zoom, band, tile_col, tile_row, idx, file_id, window_id, value.
    """
    keys = pair_rects(keys, nodata).where((F.col("_fw") > 0) & (F.col("_fh") > 0))
    res = grid.cell_size(F.col("zoom"))

    # One generated row per candidate pixel; the gather below is plain
    # expressions, so it runs in whole-stage code generation and reads
    # ``cells`` in place instead of copying it per pixel.
    px = keys.select(
        "layer", "zoom", "band", "tile_col", "tile_row", "file_id", "window_id", "_p0", "_q0", "_fw",
        "col_off", "row_off", "width", "height", "cells", "_nodata", "cell_width", "cell_height",
        F.col("extent.xmin").alias("_fx"), F.col("extent.ymax").alias("_fy"),
        F.explode(F.sequence(F.lit(0), F.col("_fw") * F.col("_fh") - 1)).alias("_k"))
    p = F.col("_p0") + F.col("_k") % F.col("_fw")
    q = F.col("_q0") + (F.col("_k") / F.col("_fw")).cast("int")
    gx = F.col("tile_col").cast("long") * grid.TILE_SIZE + p
    gy = F.col("tile_row").cast("long") * grid.TILE_SIZE + q
    sc = F.floor((grid.pixel_center_x(gx, res) - F.col("_fx")) / F.col("cell_width")) - F.col("col_off")
    sr = F.floor((F.col("_fy") - grid.pixel_center_y(gy, res)) / F.col("cell_height")) - F.col("row_off")
    px = px.select("layer", "zoom", "band", "tile_col", "tile_row", "file_id", "window_id", "cells", "width",
                   "height", "_nodata", (q * grid.TILE_SIZE + p).cast("int").alias("idx"),
                   sc.alias("_sc"), sr.alias("_sr"))
    inside = (F.col("_sc") >= 0) & (F.col("_sc") < F.col("width")) & (F.col("_sr") >= 0) & (F.col("_sr") < F.col("height"))
    px = px.where(inside).select(
        "layer", "zoom", "band", "tile_col", "tile_row", "idx", "file_id", "window_id", "_nodata",
        F.get(F.col("cells"), (F.col("_sr") * F.col("width") + F.col("_sc")).cast("int")).alias("value"))
    px = px.where(F.col("value").isNotNull() & ~is_nodata(F.col("value"), F.col("_nodata")))
    cols = ["layer", "zoom", "band", "tile_col", "tile_row", "idx", "file_id", "value"]
    if keep_window:
        cols.insert(7, "window_id")
    return px.select(*cols)


def merge_offers(offers: DataFrame, with_conflicts: bool = False) -> DataFrame:
    """Per tile pixel, the first non-null offer in (file_id, window_id) order.

    Two hash aggregates with fixed-width buffers: the first window per
    (pixel, file), then the first file per pixel. Both combine map-side, so
    many overlapping copies of one scene shrink before any shuffle.
    """
    aggs = [F.min_by("value", "window_id").alias("value")]
    if with_conflicts:
        aggs += [F.min("value").alias("_lo"), F.max("value").alias("_hi")]
    per_file = offers.groupBy(*TILE_KEY, "idx", "file_id").agg(*aggs)
    final = [F.min_by("value", "file_id").alias("value")]
    if with_conflicts:
        final.append((F.min("_lo") != F.max("_hi")).alias("conflict"))
    return per_file.groupBy(*TILE_KEY, "idx").agg(*final)


@lazy_arrow_udf(T.ArrayType(T.DoubleType()))
def _densify(idx: pa.Array, vals: pa.Array) -> pa.Array:
    """Write sparse (index, value) lists into dense 65,536-cell tiles; gaps are null."""
    n = len(idx)
    lengths = np.diff(idx.offsets.to_numpy())
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    pos = rows * TILE_CELLS + idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.zeros(n * TILE_CELLS, dtype=np.float64)
    valid = np.zeros(n * TILE_CELLS, dtype=bool)
    flat[pos] = vals.flatten().to_numpy(zero_copy_only=False)
    valid[pos] = True
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * TILE_CELLS)
    return pa.ListArray.from_arrays(offsets, pa.array(flat, mask=~valid))


def densify(idx: Column, vals: Column) -> Column:
    """Dense tile array from index and value lists (null lists give all-null tiles)."""
    return _densify(idx, vals)


def null_tile() -> Column:
    return F.array_repeat(F.lit(None).cast("double"), TILE_CELLS)


def assemble_tiles(pixels: DataFrame, keys: DataFrame, extra_aggs: list[Column] | None = None) -> DataFrame:
    """Dense tiles from per-pixel values; every key in ``keys`` gets a row.

    ``pixels`` has TILE_KEY, idx and value (non-null); ``keys`` has TILE_KEY.
    The collected list per tile holds at most 65,536 entries, so the group
    size is bounded whatever the input size.
    """
    aggs = [F.collect_list(F.struct("idx", "value")).alias("_px")] + (extra_aggs or [])
    tiles = pixels.groupBy(*TILE_KEY).agg(*aggs)
    out = keys.select(*TILE_KEY).distinct().join(tiles, TILE_KEY, "left")
    return out.withColumn("cells", densify(F.col("_px.idx"), F.col("_px.value"))).drop("_px")


# Tiles whose fragments hold at most this many tiles' worth of pixels are
# painted whole in one group (at most 16 x 512 KiB of values); busier tiles
# are merged per pixel, which spreads a hot tile over its 65,536 pixel keys.
PAINT_LIMIT = 16
# Busy tiles are matched by a broadcast join up to this many keys; beyond it
# Spark shuffles both sides on the tile key instead.
BUSY_BROADCAST_KEYS = 1 << 20


def _list_rows(values: pa.Array, dtype) -> list:
    offsets = values.offsets.to_numpy()
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    base = offsets[0]
    return [flat[offsets[i] - base:offsets[i + 1] - base] if values[i].is_valid else None
            for i in range(len(values))]


@lazy_arrow_udf(T.ArrayType(T.DoubleType()))
def _gather(zoom: pa.Array, tile_col: pa.Array, tile_row: pa.Array, p0: pa.Array, q0: pa.Array,
            fw: pa.Array, fh: pa.Array, fx: pa.Array, fy: pa.Array, cw: pa.Array, ch: pa.Array,
            col_off: pa.Array, row_off: pa.Array, width: pa.Array, height: pa.Array,
            cells: pa.Array, nodata: pa.Array) -> pa.Array:
    """Nearest-neighbour values of one pair's pixel rectangle, row-major; NaN marks no offer."""
    scalars = [a.to_numpy(zero_copy_only=False) for a in
               (zoom, tile_col, tile_row, p0, q0, fw, fh, fx, fy, cw, ch, col_off, row_off, width, height)]
    nd = nodata.to_numpy(zero_copy_only=False).astype(np.float64)
    out = []
    for i, c in enumerate(_list_rows(cells, np.float64)):
        z, tc, tr, a, b, w, h, x0, y0, cwi, chi, co, ro, ww, wh = (v[i] for v in scalars)
        if c is None or w <= 0 or h <= 0:
            out.append(None)
            continue
        res = 2 * grid.HALF_WORLD / 2.0 ** float(z) / float(grid.TILE_SIZE)
        gx = int(tc) * grid.TILE_SIZE + int(a) + np.arange(w, dtype=np.int64)
        gy = int(tr) * grid.TILE_SIZE + int(b) + np.arange(h, dtype=np.int64)
        sc = np.floor((-grid.HALF_WORLD + (gx + 0.5) * res - x0) / cwi).astype(np.int64) - co
        sr = np.floor((y0 - (grid.HALF_WORLD - (gy + 0.5) * res)) / chi).astype(np.int64) - ro
        ok = (sr[:, None] >= 0) & (sr[:, None] < wh) & (sc[None, :] >= 0) & (sc[None, :] < ww)
        flat = sr[:, None] * ww + sc[None, :]
        ok &= flat < len(c)
        v = np.full((h, w), np.nan)
        v[ok] = c[flat[ok]]
        if not np.isnan(nd[i]):
            v[v == nd[i]] = np.nan
        out.append(v.ravel())
    return pa.array(out, type=pa.list_(pa.float64()))


def _paint(fragments: pa.Table) -> pa.Table:
    """One tile, painted with its fragments in (file_id, window_id) order; the first value per pixel wins."""
    tile = np.full((grid.TILE_SIZE, grid.TILE_SIZE), np.nan)
    places = zip(*(fragments[c].to_pylist() for c in ("file_id", "window_id", "_p0", "_q0", "_fw", "_fh")), fragments["values"])
    for _, _, a, b, w, h, values in sorted(places, key=lambda f: f[:2]):
        if values.is_valid:
            v = values.values.to_numpy(zero_copy_only=False).reshape(h, w)
            region = tile[b:b + h, a:a + w]
            take = np.isnan(region) & ~np.isnan(v)
            region[take] = v[take]
    flat = tile.ravel()
    cells = pa.ListArray.from_arrays(pa.array([0, TILE_CELLS], pa.int32()), pa.array(flat, mask=np.isnan(flat)))
    return fragments.select(TILE_KEY).slice(0, 1).append_column("cells", cells)


def busy_keys(pairs: DataFrame) -> DataFrame:
    """Tile keys whose fragments exceed PAINT_LIMIT tiles of pixels, broadcast when their count allows.

    The sum reads only pair footprints and combines map-side, so a hot tile
    costs one partial sum per task.
    """
    area = F.greatest(F.col("_fw"), F.lit(0)).cast("long") * F.greatest(F.col("_fh"), F.lit(0))
    busy = (pair_rects(pairs).groupBy(*TILE_KEY).agg(F.sum(area).alias("_cells"))
            .where(F.col("_cells") > PAINT_LIMIT * TILE_CELLS).select(*TILE_KEY))
    return F.broadcast(busy) if busy.count() <= BUSY_BROADCAST_KEYS else busy


def nearest_values() -> Column:
    """Nearest-neighbour values of each pair's pixel rectangle."""
    return _gather(F.col("zoom"), F.col("tile_col"), F.col("tile_row"), F.col("_p0"), F.col("_q0"),
                   F.col("_fw"), F.col("_fh"), F.col("extent.xmin"), F.col("extent.ymax"),
                   F.col("cell_width"), F.col("cell_height"), F.col("col_off"), F.col("row_off"),
                   F.col("width"), F.col("height"), F.col("cells"), F.col("_nodata"))


def fragment_offers(pairs: DataFrame, values: Column) -> DataFrame:
    """The values of pixel rectangles as one row per pixel."""
    px = pair_rects(pairs).select(*TILE_KEY, "file_id", "window_id", "_p0", "_q0", "_fw", F.posexplode(values).alias("_k", "value"))
    idx = (F.col("_q0") + (F.col("_k") / F.col("_fw")).cast("int")) * grid.TILE_SIZE + F.col("_p0") + F.col("_k") % F.col("_fw")
    return px.where(~F.isnan("value")).select(*TILE_KEY, idx.cast("int").alias("idx"), "file_id", "window_id", "value")


def cut_pairs(pairs: DataFrame, nodata: Column | None = None, values: Callable[[], Column] | None = None) -> DataFrame:
    """Tiles (TILE_KEY, cells) of (window, key) pairs; one row per key.

    Most tiles are offered a few tiles' worth of pixels: each pair's pixel
    rectangle is filled by a NumPy kernel (``values``, nearest neighbour by default)
    and a tile's fragments are painted together, one tile at a time, so no per-pixel rows are built. Tiles offered more
    than PAINT_LIMIT tiles of pixels, such as piles of copies of one scene,
    take the per-pixel merge, which never holds a whole pile in one task.
    """
    busy = busy_keys(pairs)
    light = pair_rects(pairs.join(busy, TILE_KEY, "left_anti"), nodata)
    # Groups are sorted and painted one by one; lists of fragments would keep many tiles' pixels in memory.
    key = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in light.select(*TILE_KEY).schema)
    painted = (light.select(*TILE_KEY, "file_id", "window_id", "_p0", "_q0", "_fw", "_fh", (values or nearest_values)().alias("values"))
               .groupBy(*TILE_KEY).applyInArrow(_paint, f"{key}, cells array<double>"))
    heavy = pairs.join(busy, TILE_KEY, "left_semi")
    offers = fragment_offers(heavy, values()) if values else pair_offers(heavy, nodata)
    return painted.unionByName(assemble_tiles(merge_offers(offers), heavy))


@lazy_arrow_udf("struct<n:long,total:double,weighed:double>")
def cell_sums(cells: pa.Array, nodata: pa.Array, col: pa.Array, row: pa.Array, width: pa.Array, cols: pa.Array) -> pa.Array:
    """Number, sum and checksum of a window's data cells, neither null, NaN nor NoData.

    The checksum weighs each cell by its place, from 1, in an image ``cols`` wide
    in which the window begins at ``col`` and ``row``.
    """
    sums = []
    for values, missing, left, top, wide, across in zip(cells, *(c.to_pylist() for c in (nodata, col, row, width, cols))):
        value = values.values.to_numpy(zero_copy_only=False) if values.is_valid else np.zeros(0)
        at = np.arange(len(value))
        at = (top + at // wide) * across + left + at % wide + 1
        data = ~np.isnan(value) if missing is None else ~np.isnan(value) & (value != missing)
        sums.append({"n": int(data.sum()), "total": float(value[data].sum()), "weighed": float((value[data] * at[data]).sum())})
    return pa.array(sums, pa.struct([("n", pa.int64()), ("total", pa.float64()), ("weighed", pa.float64())]))


def tile_sums(tiles: DataFrame) -> DataFrame:
    """data_cells, value_sum and checksum of whole tiles; sums over nothing are null."""
    side, zero = F.lit(grid.TILE_SIZE), F.lit(0)
    sums = tiles.select(*TILE_KEY, cell_sums(F.col("cells"), F.lit(None).cast("double"), zero, zero, side, side).alias("_s"))
    return sums.select(*TILE_KEY, F.col("_s.n").alias("data_cells"),
                       *[F.when(F.col("_s.n") > 0, F.col(f"_s.{c}")).alias(name) for c, name in (("total", "value_sum"), ("weighed", "checksum"))])


def layer_cell_types(usable: DataFrame) -> DataFrame:
    """Each layer's common cell type, or 'mixed'."""
    return usable.groupBy("layer").agg(
        F.when(F.countDistinct("cell_type") > 1, F.lit("mixed")).otherwise(F.first("cell_type")).alias("cell_type"))


def tile_keys(usable: DataFrame, zoom: int) -> DataFrame:
    """Distinct (layer, zoom, band, tile_col, tile_row) covered by usable windows."""
    return covering_keys(usable, zoom).select(*TILE_KEY).distinct()


def requested_pairs(windows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pairs of window_id and the distinct requested keys (layer, zoom, tile_col, tile_row) that each window touches.

    Far above the source resolution one window covers millions of keys. Windows
    and requests therefore meet at an ancestor key of about a window's size, of
    which a window covers four or so at any zoom; the covering rectangle at the
    requested zoom then decides.
    """
    span = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    widest = windows.groupBy("layer").agg(F.max(span).alias("_widest"))
    fitting = F.floor(F.log2(F.lit(2 * grid.HALF_WORLD)) - F.log2(F.col("_widest")))
    steps = F.greatest(F.col("zoom") - F.greatest(fitting, F.lit(0)), F.lit(0)).cast("int")
    levels = broadcast_if_small(keys.select("layer", "zoom").distinct().join(widest, "layer")
                                .select("layer", "zoom", steps.alias("_steps")))

    def ancestor(key: str) -> Column:
        return F.call_function("shiftright", F.col(key), F.col("_steps"))

    ends = ["min_col", "max_col", "min_row", "max_row"]
    covered = with_covering_rect(windows.join(levels, "layer"), F.col("zoom")).withColumn("_rect", F.struct(*ends))
    covered = (explode_keys(covered.withColumns({c: ancestor(c) for c in ends}))
               .select("window_id", "layer", "zoom", "_rect", F.col("tile_col").alias("_up_col"), F.col("tile_row").alias("_up_row")))
    asked = keys.join(levels, ["layer", "zoom"]).select(
        *keys.columns, ancestor("tile_col").alias("_up_col"), ancestor("tile_row").alias("_up_row"))
    touches = (F.col("tile_col").between(F.col("_rect.min_col"), F.col("_rect.max_col"))
               & F.col("tile_row").between(F.col("_rect.min_row"), F.col("_rect.max_row")))
    return (covered.join(asked, ["layer", "zoom", "_up_col", "_up_row"]).where(touches)
            .select("window_id", "zoom", "tile_col", "tile_row"))


def requested_tiles(usable: DataFrame, keys: DataFrame, band: int = 1) -> DataFrame:
    """Nearest-neighbour tiles for requested (layer, zoom, tile_col, tile_row) keys only.

    Windows are matched to the requests on footprints alone; the cells join
    back afterwards, so unrequested pairs never carry pixels through a shuffle
    and each requested tile is cut once.
    """
    w = usable.where((F.col("crs_norm") == WEB_MERCATOR) & (F.col("band") == band))
    wanted = requested_pairs(w.select("window_id", "layer", "xmin", "ymin", "xmax", "ymax"),
                             keys.select("layer", "zoom", "tile_col", "tile_row").distinct())
    return cut_pairs(w.join(wanted, "window_id"))


def tile_to_layout(usable: DataFrame, zoom: int, nodata: Column | None = None) -> DataFrame:
    """Nearest-neighbour tiles of every Web Mercator layer in ``usable`` at ``zoom``.

    One row per band and key in the covering rectangle of a usable window of
    that band; all-null tiles are kept.
    """
    tiles = cut_pairs(window_keys(usable, zoom), nodata)
    types = layer_cell_types(usable.where(F.col("crs_norm") == WEB_MERCATOR))
    return (tiles.join(broadcast_if_small(types), "layer", "left")
            .select("layer", "zoom", "tile_col", "tile_row", "band",
                    F.lit(grid.TILE_SIZE).alias("width"), F.lit(grid.TILE_SIZE).alias("height"),
                    "cell_type", "cells"))


def tile_checksums(usable: DataFrame, zoom: int) -> DataFrame:
    """Count, sum and checksum of each nearest-neighbour tile."""
    return tile_sums(cut_pairs(window_keys(usable, zoom)))


def merge_tiles(usable: DataFrame, zoom: int) -> DataFrame:
    """Mosaic merge with provenance: fragments, files and conflicting pixels per tile."""
    offers = tile_offers(usable, zoom)
    pixels = merge_offers(offers, with_conflicts=True)
    tiles = assemble_tiles(pixels, tile_keys(usable, zoom),
                           [F.sum(F.col("conflict").cast("int")).alias("conflicts")])
    frag_stats = (offers.select(*TILE_KEY, "file_id", "window_id").distinct()
                  .groupBy(*TILE_KEY).agg(F.count("*").alias("fragments"),
                                          F.countDistinct("file_id").alias("files")))
    return (tiles.join(frag_stats, TILE_KEY, "left")
            .select("layer", "zoom", "tile_col", "tile_row", "band", "cells",
                    F.coalesce("fragments", F.lit(0)).cast("int").alias("fragments"),
                    F.coalesce("files", F.lit(0)).cast("int").alias("files"),
                    F.coalesce("conflicts", F.lit(0)).cast("int").alias("conflicts")))
