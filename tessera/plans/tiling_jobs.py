"""Jobs over source windows: tiling, layouts, resampling, colour and data-quality checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cells import mask_nodata
from tessera.functions.color import compose_rgba as pack_bands, layer_palettes, rgba_to_argb_cells
from tessera.operators import borders, layout, resample, tiling
from tessera.operators.codecs import encode_jpeg
from tessera.operators.render import PNG, lut_rgba, pack_tile, png_rgba, relief_png
from tessera.plans.export import export_images
from tessera.session import broadcast_if_small, lazy_arrow_udf, run_folder
from tessera.sources import scan
from tessera.sources.tables import Tables
from tessera.sources.validate import RASTER_CHECKS_CTE, WEB_MERCATOR, check_rasters, check_windows, file_grids, usable_windows


def _usable(spark: SparkSession, folder: str, layer: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files)
    return u if layer is None else u.where(F.col("layer") == layer)


def covering_keys(spark: SparkSession, folder: str, zoom: int = 15) -> DataFrame:
    u = _usable(spark, folder).where(F.col("band") == 1)
    return tiling.covering_keys(u, zoom).select("window_id", "zoom", "tile_col", "tile_row")


def tile_to_layout(spark: SparkSession, folder: str, layer: str = "delta_mosaic", zoom: int = 15) -> DataFrame:
    return tiling.tile_to_layout(_usable(spark, folder, layer), zoom)


def merge_tiles(spark: SparkSession, folder: str, layer: str = "harbor_ortho", zoom: int = 15) -> DataFrame:
    return tiling.merge_tiles(_usable(spark, folder, layer), zoom)


def tile_checksums(spark: SparkSession, folder: str, zoom: int = 15) -> DataFrame:
    c = tiling.tile_checksums(_usable(spark, folder), zoom)
    return c.select("layer", "tile_col", "tile_row", "band", "data_cells", "value_sum", "checksum")


def layer_metadata(spark: SparkSession, folder: str, zoom: int = 15) -> DataFrame:
    return layout.layer_metadata(_usable(spark, folder), zoom)


def zoom_bounds(spark: SparkSession, folder: str, first: int = 0, last: int = 30) -> DataFrame:
    return layout.zoom_bounds(layout.layer_extents(_usable(spark, folder)), first, last)


def tile_layout_report(spark: SparkSession, folder: str, first: int = 15, last: int = 18) -> DataFrame:
    return layout.layout_report(layout.zoom_bounds(layout.layer_extents(_usable(spark, folder)), first, last))


def overlapping_coverage(spark: SparkSession, folder: str, zoom: int = 15) -> DataFrame:
    """Tile keys covered by two or more accepted files of a layer."""
    files = resample.mercator_box(check_rasters(Tables(spark, folder).raster_files).where("accepted"))
    keys = tiling.explode_keys(tiling.with_covering_rect(files.select("file_id", "layer", "xmin", "ymin", "xmax", "ymax"), zoom))
    g = keys.groupBy("layer", "tile_col", "tile_row").agg(
        F.count("*").alias("_n"), F.array_sort(F.collect_set("file_id")).alias("file_ids"))
    return g.where(F.size("file_ids") >= 2).select(
        "layer", F.lit(zoom).alias("zoom"), "tile_col", "tile_row", F.size("file_ids").cast("int").alias("files"), "file_ids")


def resample_nearest(spark: SparkSession, folder: str, factor: int = 2) -> DataFrame:
    """Reduce every file band by ``factor``; the reduced windows are written as a table."""
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files)
    reduced = resample.reduce_nearest(u, factor)
    out = run_folder(spark, "reduced")
    reduced.write.mode("errorifexists").parquet(f"{out}/windows")
    back = spark.read.parquet(f"{out}/windows")
    grids = file_grids(t.raster_files)
    out_cols = F.floor(F.col("cols") / factor)
    out_rows = F.floor(F.col("rows") / factor)
    g = broadcast_if_small(grids.select("file_id", "cols", "rows", "cell_width", "cell_height", "extent"))
    sums = resample.window_checksums(back.join(g.select("file_id", "cols"), "file_id"),
                                     F.floor(F.col("cols") / factor)).groupBy("file_id", "band").agg(
        F.sum("_n").cast("long").alias("valid_cells"), F.sum(F.when(F.col("_n") > 0, F.col("_s"))).alias("value_sum"),
        F.sum(F.when(F.col("_n") > 0, F.col("_c"))).alias("checksum"))
    bands = u.select("file_id", "band").distinct()
    j = bands.join(g, "file_id").join(sums, ["file_id", "band"], "left")
    return j.select(
        "file_id", "band", out_cols.cast("int").alias("out_cols"), out_rows.cast("int").alias("out_rows"),
        (F.col("cell_width") * factor).alias("cell_width"), (F.col("cell_height") * factor).alias("cell_height"),
        F.struct(F.col("extent.xmin").alias("xmin"),
                 (F.col("extent.ymax") - out_rows * factor * F.col("cell_height")).alias("ymin"),
                 (F.col("extent.xmin") + out_cols * factor * F.col("cell_width")).alias("xmax"),
                 F.col("extent.ymax").alias("ymax")).alias("extent"),
        F.coalesce("valid_cells", F.lit(0).cast("long")).alias("valid_cells"), "value_sum", "checksum")


def resample_bilinear(spark: SparkSession, folder: str, layer: str = "delta_mosaic", zoom: int = 15) -> DataFrame:
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files).where(
        (F.col("layer") == layer) & (F.col("crs_norm") == WEB_MERCATOR))
    return _double_stats(tiling.tile_sums(resample.bilinear_tiles(u, tiling.tile_keys(u, zoom), zoom)))


def _double_stats(stats: DataFrame) -> DataFrame:
    return stats.select("tile_col", "tile_row", "band", "data_cells",
                        F.col("value_sum").cast("double"), F.col("checksum").cast("double"))


def mercator_tiles(spark: SparkSession, folder: str, layer: str, zoom: int, band: int | None = None) -> DataFrame:
    """Bilinear Web Mercator tiles of a layer, of one band or all; band 1 says which keys all bands get."""
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files).where(F.col("layer") == layer)
    wanted = u if band is None else u.where(F.col("band") == band)
    keys = resample.target_keys(u, zoom, band=1).drop("band").join(wanted.select("layer", "band").distinct(), "layer")
    return resample.bilinear_tiles(wanted, keys, zoom)


def reproject(spark: SparkSession, folder: str, layer: str = "alpine_dem", zoom: int = 14) -> DataFrame:
    """Statistics of the bilinear Web Mercator tiles of a geographic layer."""
    return _double_stats(tiling.tile_sums(mercator_tiles(spark, folder, layer, zoom)))


def relief_tile_images(spark: SparkSession, folder: str, layer: str = "alpine_dem", zoom: int = 14) -> DataFrame:
    """An elevation layer as shaded-relief PNG tiles, shaded across tile borders so that no seam shows."""
    bordered = resample.buffer_tiles(mercator_tiles(spark, folder, layer, zoom, band=1), 1)
    return bordered.select("tile_col", "tile_row", relief_png(F.col("cells"), F.col("zoom")).alias("image"))


def palette_tiles(spark: SparkSession, folder: str, layer: str = "landcover", zoom: int = 15) -> DataFrame:
    """Band-1 tiles of a palette layer with the layer palette, ``lut``; without one it is empty."""
    t = Tables(spark, folder)
    tiles = tiling.tile_to_layout(_usable(spark, folder, layer).where(F.col("band") == 1), zoom)
    files = check_rasters(t.raster_files).where("accepted")
    luts = layer_palettes(scan.raster_palettes(t.palette_entries, files))
    j = tiles.join(broadcast_if_small(luts), "layer", "left")
    empty = F.array().cast("array<bigint>")
    return j.select("layer", "zoom", "tile_col", "tile_row", "cells", F.coalesce(F.col("lut"), empty).alias("lut"))


def apply_palette(spark: SparkSession, folder: str, layer: str = "landcover", zoom: int = 15) -> DataFrame:
    """Band-1 tiles of a palette layer mapped to packed colours through the layer palette."""
    return palette_tiles(spark, folder, layer, zoom).select("tile_col", "tile_row", lut_rgba(F.col("cells"), F.col("lut")).alias("rgba"))


def compose_rgba(spark: SparkSession, folder: str, layer: str = "harbor_ortho") -> DataFrame:
    mb = scan.read_multiband(Tables(spark, folder).raster_windows, Tables(spark, folder).raster_files, layer)
    return mb.where(F.size("bands") >= 3).select(
        "file_id", "col_off", "row_off", "width", "height", pack_bands(F.col("bands")).alias("rgba"))


def rgba_to_argb(spark: SparkSession, folder: str, layer: str = "harbor_ortho") -> DataFrame:
    c = compose_rgba(spark, folder, layer)
    return c.select("file_id", "col_off", "row_off", rgba_to_argb_cells(F.col("rgba")).alias("argb"))


def _is_band(band: int):
    return lambda e: e["band"] == band


def rgb_tile_images(spark: SparkSession, folder: str, layer: str = "harbor_ortho", zoom: int = 15) -> DataFrame:
    """True-colour PNG tiles: bands 1-3 of each band-1 key packed per pixel."""
    tiles = tiling.tile_to_layout(_usable(spark, folder, layer), zoom)
    keys = tiles.where(F.col("band") == 1).select("tile_col", "tile_row")
    g = tiles.where(F.col("band") <= 3).groupBy("tile_col", "tile_row").agg(
        F.array_sort(F.collect_list(F.struct("band", "cells"))).alias("_b"))
    g = g.join(keys, ["tile_col", "tile_row"], "left_semi")
    null_band = tiling.null_tile()
    band = [F.coalesce(F.get(F.filter("_b", _is_band(b)), 0)["cells"], null_band) for b in (1, 2, 3)]
    g = g.select("tile_col", "tile_row", *[c.alias(f"_c{i}") for i, c in enumerate(band)])
    return g.select("tile_col", "tile_row", F.lit(PNG).alias("media_type"),
                    png_rgba(pack_tile(F.col("_c0"), F.col("_c1"), F.col("_c2"))).alias("image"))


def _valid_cells(cells: Column, nodata: Column) -> Column:
    return F.filter(mask_nodata(cells, nodata), lambda v: v.isNotNull())


def nodata_census(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, NoData, NaN and int8-overflowing values per file band, one array pass per window."""
    u = _usable(spark, folder)
    nd = F.col("nodata")
    per = u.select(
        "file_id", "band", F.size("cells").alias("_cells"),
        F.when(nd.isNotNull() & ~F.isnan(nd), F.size(F.filter("cells", lambda v: ~F.isnan(v) & (v == nd)))).otherwise(0).alias("_nd"),
        F.size(F.filter("cells", lambda v: F.isnan(v))).alias("_nan"),
        F.size(F.filter("cells", lambda v: ~F.isnan(v) & (v > 127))).alias("_over"),
        F.size(F.filter("cells", lambda v: v == 128)).alias("_eq"))
    return per.groupBy("file_id", "band").agg(
        F.sum("_cells").cast("long").alias("cells"), F.sum("_nd").cast("long").alias("nodata_cells"),
        F.sum("_nan").cast("long").alias("nan_cells"), F.sum("_over").cast("long").alias("over_127"),
        F.sum("_eq").cast("long").alias("eq_128"))


def band_statistics(spark: SparkSession, folder: str) -> DataFrame:
    u = _usable(spark, folder)
    valid = _valid_cells(F.col("cells"), F.col("nodata"))
    per = u.select("file_id", "band", valid.alias("_v")).select(
        "file_id", "band", F.size("_v").alias("_n"), F.array_min("_v").alias("_lo"), F.array_max("_v").alias("_hi"),
        F.aggregate("_v", F.lit(0.0), lambda a, v: a + v).alias("_s"))
    g = per.groupBy("file_id", "band").agg(
        F.sum("_n").cast("long").alias("valid_cells"), F.min("_lo").alias("min_value"),
        F.max("_hi").alias("max_value"), F.sum(F.when(F.col("_n") > 0, F.col("_s"))).alias("value_sum"))
    return g.select("file_id", "band", "valid_cells", "min_value", "max_value", "value_sum",
                    F.when(F.col("valid_cells") > 0, F.col("value_sum") / F.col("valid_cells")).alias("mean_value"))


def palette_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Valid band-1 values of palette files that have no palette entry."""
    t = Tables(spark, folder)
    entries = t.palette_entries.select("file_id", F.col("value").cast("double").alias("value")).distinct()
    palette_files = entries.select("file_id").distinct()
    u = usable_windows(t.raster_windows, t.raster_files).where(F.col("band") == 1).join(palette_files, "file_id", "left_semi")
    vals = u.select("file_id", F.explode(_valid_cells(F.col("cells"), F.col("nodata"))).alias("value"))
    counts = vals.groupBy("file_id", "value").agg(F.count("*").alias("cells"))
    return counts.join(entries, ["file_id", "value"], "left_anti").select("file_id", "value", "cells")


def window_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each file band's usable windows cover its grid exactly once.

    Overlap is found per pixel row: every window contributes one interval per
    row it spans, and intervals of one row overlap when a start precedes the
    previous end. No pairs of windows are formed.
    """
    t = Tables(spark, folder)
    grids = file_grids(t.raster_files)
    checked = check_windows(t.raster_windows, t.raster_files).where("usable")
    w = checked.join(t.raster_windows.select("window_id", "width", "height"), "window_id")
    per = w.groupBy("file_id", "band").agg(F.count("*").cast("int").alias("windows"),
                                           F.sum(F.col("width").cast("long") * F.col("height")).alias("covered_cells"))
    rows = w.select("file_id", "band", "col_off", "width",
                    F.explode(F.sequence(F.col("row_off"), F.col("row_off") + F.col("height") - 1)).alias("r"))
    order = Window.partitionBy("file_id", "band", "r").orderBy("col_off", "width")
    rows = rows.withColumn("_prev_end", F.max(F.col("col_off") + F.col("width")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)))
    overlaps = rows.where(F.col("col_off") < F.col("_prev_end")).select("file_id", "band").distinct() \
        .withColumn("overlap", F.lit(True))
    bands = grids.select("file_id", "cols", "rows", F.explode(F.sequence(F.lit(1), F.col("band_count"))).alias("band"))
    j = bands.join(per, ["file_id", "band"], "left").join(overlaps, ["file_id", "band"], "left")
    total = F.col("cols").cast("long") * F.col("rows")
    covered = F.coalesce("covered_cells", F.lit(0).cast("long"))
    overlap = F.coalesce("overlap", F.lit(False))
    return j.select("file_id", "band", F.coalesce("windows", F.lit(0)).cast("int").alias("windows"),
                    covered.alias("covered_cells"), total.alias("total_cells"), overlap.alias("overlap"),
                    ((covered == total) & ~overlap).alias("complete"))


def dedupe_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Positions read more than once collapse to the smallest window_id; ``identical`` compares cells."""
    t = Tables(spark, folder)
    checked = check_windows(t.raster_windows, t.raster_files).where(
        F.col("usable") | (F.col("reason") == "repeat")).select("window_id")
    w = t.raster_windows.join(checked, "window_id", "left_semi")
    g = w.groupBy("file_id", "band", "col_off", "row_off").agg(
        F.min("window_id").alias("kept_window_id"), F.count("*").cast("int").alias("copies"),
        (F.min("cells") == F.max("cells")).alias("identical"))
    return g


def _window_hash(cols: list[Column]) -> Column:
    return F.xxhash64(*cols)


def duplicate_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Files that are copies of one scene: same grid header and the same set of usable windows.

    Each file's window set is fingerprinted by order-independent aggregates
    of per-window hashes (count, xor and a decimal sum), so no file's windows
    are ever collected together.
    """
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files)
    canon = F.transform("cells", lambda v: F.when(F.isnan(v), F.lit(float("nan"))).otherwise(v))
    parts = [F.col("band"), F.col("col_off"), F.col("row_off"), F.col("width"), F.col("height"), canon]
    h1 = _window_hash(parts)
    h2 = F.hash(*parts).cast("long")
    prints = u.groupBy("file_id").agg(
        F.count("*").alias("_n"), F.bit_xor(h1).alias("_x"), F.sum(h1.cast("decimal(38,0)")).alias("_s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_s2"))
    header = ["layer", "crs_norm", "extent", "cols", "rows", "band_count", "cell_type", "cell_width", "cell_height"]
    files = file_grids(t.raster_files).select("file_id", *header).join(prints, "file_id")
    group = header + ["_n", "_x", "_s1", "_s2"]
    g = files.groupBy(*group).agg(F.min("file_id").alias("scene_id"), F.count("*").cast("int").alias("copies"))
    dup = files.join(g.where(F.col("copies") >= 2), group)
    return dup.select("file_id", "scene_id", "copies")


@lazy_arrow_udf(T.BinaryType())
def _preview_jpeg(windows: pa.Array, out_cols: pa.Array, out_rows: pa.Array) -> pa.Array:
    """Assemble one file's reduced bands 1-3 and encode them as a colour JPEG.

    Each pixel is packed as rgba, rotated to argb, then split into channels,
    which is the order the image is described in.
    """
    out = []
    for wins, w, h in zip(windows, out_cols.to_pylist(), out_rows.to_pylist()):
        planes = np.zeros((3, h, w), dtype=np.float64)
        if wins.is_valid:
            band, col, row, width, height, cells = wins.values.flatten()
            for b, left, top, wide, high, values in zip(*(c.to_pylist() for c in (band, col, row, width, height)), cells):
                planes[b - 1, top:top + high, left:left + wide] = np.nan_to_num(values.values.to_numpy(zero_copy_only=False), nan=0.0).reshape(high, wide)
        chans = np.clip(planes, 0, 255).astype(np.int64)
        rgba = (chans[0] << 24) | (chans[1] << 16) | (chans[2] << 8) | 255
        argb = (rgba >> 8) | ((rgba & 255) << 24)
        rgb = np.stack([(argb >> 16) & 255, (argb >> 8) & 255, argb & 255], -1).astype(np.uint8)
        out.append(encode_jpeg(rgb))
    return pa.array(out, type=pa.binary())


def half_resolution_previews(spark: SparkSession, folder: str, factor: int = 2, out: str | None = None) -> DataFrame:
    """A half-resolution true-colour JPEG per accepted three-band file, written as files."""
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files).where((F.col("band_count") >= 3) & (F.col("band") <= 3))
    reduced = resample.reduce_nearest(u, factor)
    grids = file_grids(t.raster_files).where(F.col("band_count") >= 3).select(
        "file_id", F.floor(F.col("cols") / factor).cast("int").alias("out_cols"),
        F.floor(F.col("rows") / factor).cast("int").alias("out_rows"))
    per_file = reduced.groupBy("file_id").agg(F.collect_list(F.struct("band", "col_off", "row_off", "width", "height", "cells")).alias("_w"))
    files = grids.join(per_file, "file_id", "left")
    images = files.select("file_id", "out_cols", "out_rows",
                          _preview_jpeg(F.col("_w"), F.col("out_cols"), F.col("out_rows")).alias("image"),
                          F.format_string("previews/%d.jpg", F.col("file_id")).alias("path"))
    return export_images(images, ["file_id", "out_cols", "out_rows"], out or run_folder(spark, "previews"))



# Reference SQL (DuckDB over the input tables as views) for the jobs above.
# ``covering`` is the covering rectangle of xmin..ymax at zoom ``z``.
def _covering_sql(z: str, src: str) -> str:
    span = f"(2 * 20037508.342789244 / pow(2, {z}))"

    def snap(v: str) -> str:
        return f"(CASE WHEN abs(({v}) - round({v})) <= 1e-6 THEN round({v}) ELSE ({v}) END)"

    top = f"(pow(2, {z}) - 1)"
    c0 = f"floor({snap(f'(xmin + 20037508.342789244) / {span}')})"
    c1 = f"greatest({c0}, ceil({snap(f'(xmax + 20037508.342789244) / {span}')}) - 1)"
    r0 = f"floor({snap(f'(20037508.342789244 - ymax) / {span}')})"
    r1 = f"greatest({r0}, ceil({snap(f'(20037508.342789244 - ymin) / {span}')}) - 1)"

    def clamp(v: str) -> str:
        return f"CAST(least(greatest({v}, 0), {top}) AS INTEGER)"

    return (f"SELECT *, {clamp(c0)} AS min_col, {clamp(c1)} AS max_col, "
            f"{clamp(r0)} AS min_row, {clamp(r1)} AS max_row FROM {src}")


COVERING_KEYS_SQL = "WITH " + RASTER_CHECKS_CTE + """,
w AS (SELECT * FROM usable_windows WHERE band = 1 AND crs_norm = 'EPSG:3857'),
rect AS (""" + _covering_sql("15", "w") + """)
SELECT window_id, 15 AS zoom, CAST(c AS INTEGER) AS tile_col, CAST(r AS INTEGER) AS tile_row
FROM rect, range(min_col, max_col + 1) t1(c), range(min_row, max_row + 1) t2(r)
"""

_LAYER_EXTENTS_CTE = """
layer_ext AS (
    SELECT layer, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax,
           CASE WHEN count(DISTINCT cell_type) > 1 THEN 'mixed' ELSE min(cell_type) END AS cell_type
    FROM usable_windows WHERE crs_norm = 'EPSG:3857' GROUP BY layer
)"""

LAYER_METADATA_SQL = "WITH " + RASTER_CHECKS_CTE + "," + _LAYER_EXTENTS_CTE + """,
rect AS (""" + _covering_sql("15", "layer_ext") + """)
SELECT layer, 15 AS zoom, 'EPSG:3857' AS crs, cell_type,
       {'xmin': xmin, 'ymin': ymin, 'xmax': xmax, 'ymax': ymax} AS extent,
       min_col, max_col, min_row, max_row
FROM rect
"""

ZOOM_BOUNDS_SQL = "WITH " + RASTER_CHECKS_CTE + "," + _LAYER_EXTENTS_CTE + """,
z AS (SELECT layer_ext.*, CAST(zz AS INTEGER) AS zoom FROM layer_ext, range(0, 31) t(zz)),
rect AS (""" + _covering_sql("zoom", "z") + """)
SELECT layer, zoom, min_col, max_col, min_row, max_row FROM rect
"""

TILE_LAYOUT_REPORT_SQL = "WITH " + RASTER_CHECKS_CTE + "," + _LAYER_EXTENTS_CTE + """,
z AS (SELECT layer_ext.*, CAST(zz AS INTEGER) AS zoom FROM layer_ext, range(15, 19) t(zz)),
rect AS (""" + _covering_sql("zoom", "z") + """)
SELECT layer, string_agg('<li>[Level]-' || zoom || ':row(' || min_row || '-' || max_row || ':),col('
                         || min_col || '-' || max_col || ')</li>', '' ORDER BY zoom) AS html
FROM rect GROUP BY layer
"""

OVERLAPPING_COVERAGE_SQL = "WITH " + RASTER_CHECKS_CTE + """,
m AS (
    SELECT file_id, layer,
        CASE WHEN crs_norm = 'EPSG:4326' THEN 6378137.0 * extent.xmin * pi() / 180 ELSE extent.xmin END AS xmin,
        CASE WHEN crs_norm = 'EPSG:4326'
             THEN 6378137.0 * ln(tan(pi() / 4 + least(greatest(extent.ymin, -85.0511287798066), 85.0511287798066) * pi() / 360))
             ELSE extent.ymin END AS ymin,
        CASE WHEN crs_norm = 'EPSG:4326' THEN 6378137.0 * extent.xmax * pi() / 180 ELSE extent.xmax END AS xmax,
        CASE WHEN crs_norm = 'EPSG:4326'
             THEN 6378137.0 * ln(tan(pi() / 4 + least(greatest(extent.ymax, -85.0511287798066), 85.0511287798066) * pi() / 360))
             ELSE extent.ymax END AS ymax
    FROM accepted_files
),
rect AS (""" + _covering_sql("15", "m") + """),
k AS (SELECT layer, file_id, CAST(c AS INTEGER) AS tile_col, CAST(r AS INTEGER) AS tile_row
      FROM rect, range(min_col, max_col + 1) t1(c), range(min_row, max_row + 1) t2(r))
SELECT layer, 15 AS zoom, tile_col, tile_row, CAST(count(DISTINCT file_id) AS INTEGER) AS files,
       list_sort(list(DISTINCT file_id)) AS file_ids
FROM k GROUP BY layer, tile_col, tile_row HAVING count(DISTINCT file_id) >= 2
"""

# Brute force: every pixel of every (window, key) pair near the window is
# tested against the nearest-neighbour rule; the first offer in
# (file_id, window_id) order wins.
TILE_CHECKSUMS_SQL = "WITH " + RASTER_CHECKS_CTE + """,
w AS (SELECT * FROM usable_windows WHERE crs_norm = 'EPSG:3857'),
rect AS (""" + _covering_sql("15", "w") + """),
pairs AS (
    SELECT rect.*, CAST(c AS BIGINT) AS tile_col, CAST(r AS BIGINT) AS tile_row,
           2 * 20037508.342789244 / pow(2, 15) / 256 AS res
    FROM rect, range(min_col, max_col + 1) t1(c), range(min_row, max_row + 1) t2(r)
),
spans AS (
    SELECT *, greatest(floor((xmin + 20037508.342789244) / res) - 2 - tile_col * 256, 0) AS p0,
              least(floor((xmax + 20037508.342789244) / res) + 2 - tile_col * 256, 255) AS p1,
              greatest(floor((20037508.342789244 - ymax) / res) - 2 - tile_row * 256, 0) AS q0,
              least(floor((20037508.342789244 - ymin) / res) + 2 - tile_row * 256, 255) AS q1
    FROM pairs
),
px AS (
    SELECT layer, band, tile_col, tile_row, file_id, window_id, cells, width, height, nodata,
           CAST(q * 256 + p AS BIGINT) AS i,
           CAST(floor(((-20037508.342789244 + (tile_col * 256 + p + 0.5) * res) - extent.xmin) / cell_width) - col_off AS BIGINT) AS sc,
           CAST(floor((extent.ymax - (20037508.342789244 - (tile_row * 256 + q + 0.5) * res)) / cell_height) - row_off AS BIGINT) AS sr
    FROM spans, range(CAST(p0 AS BIGINT), CAST(p1 AS BIGINT) + 1) tp(p), range(CAST(q0 AS BIGINT), CAST(q1 AS BIGINT) + 1) tq(q)
),
offers AS (
    SELECT layer, band, tile_col, tile_row, file_id, window_id, i, cells[sr * width + sc + 1] AS v, nodata
    FROM px WHERE sc >= 0 AND sc < width AND sr >= 0 AND sr < height
),
valid AS (
    SELECT * FROM offers WHERE NOT isnan(v) AND (nodata IS NULL OR v <> nodata)
),
winner AS (
    SELECT layer, band, tile_col, tile_row, i, arg_min(v, (file_id, window_id)) AS v
    FROM valid GROUP BY layer, band, tile_col, tile_row, i
),
keys AS (SELECT DISTINCT layer, band, tile_col, tile_row FROM pairs)
SELECT k.layer, CAST(k.tile_col AS INTEGER) AS tile_col, CAST(k.tile_row AS INTEGER) AS tile_row, k.band,
       count(w.v) AS data_cells, sum(w.v) AS value_sum, sum(w.v * (w.i + 1)) AS checksum
FROM keys k LEFT JOIN winner w USING (layer, band, tile_col, tile_row)
GROUP BY k.layer, k.tile_col, k.tile_row, k.band
"""

NODATA_CENSUS_SQL = "WITH " + RASTER_CHECKS_CTE + """,
c AS (SELECT file_id, band, nodata, unnest(cells) AS v FROM usable_windows)
SELECT file_id, band, count(*) AS cells,
       count(*) FILTER (WHERE nodata IS NOT NULL AND NOT isnan(nodata) AND NOT isnan(v) AND v = nodata) AS nodata_cells,
       count(*) FILTER (WHERE isnan(v)) AS nan_cells,
       count(*) FILTER (WHERE NOT isnan(v) AND v > 127) AS over_127,
       count(*) FILTER (WHERE v = 128) AS eq_128
FROM c GROUP BY file_id, band
"""

BAND_STATISTICS_SQL = "WITH " + RASTER_CHECKS_CTE + """,
c AS (SELECT file_id, band, nodata, unnest(cells) AS v FROM usable_windows),
ok AS (SELECT file_id, band, CASE WHEN isnan(v) OR (nodata IS NOT NULL AND v = nodata) THEN NULL ELSE v END AS v FROM c)
SELECT file_id, band, count(v) AS valid_cells, min(v) AS min_value, max(v) AS max_value,
       sum(v) AS value_sum, sum(v) / nullif(count(v), 0) AS mean_value
FROM ok GROUP BY file_id, band
"""

PALETTE_GAPS_SQL = "WITH " + RASTER_CHECKS_CTE + """,
pal AS (SELECT DISTINCT file_id, CAST(value AS DOUBLE) AS value FROM palette_entries),
c AS (SELECT u.file_id, u.nodata, unnest(u.cells) AS v FROM usable_windows u
      WHERE u.band = 1 AND u.file_id IN (SELECT file_id FROM pal)),
ok AS (SELECT file_id, v AS value FROM c WHERE NOT isnan(v) AND (nodata IS NULL OR v <> nodata))
SELECT file_id, value, count(*) AS cells FROM ok
WHERE NOT EXISTS (SELECT 1 FROM pal WHERE pal.file_id = ok.file_id AND pal.value = ok.value)
GROUP BY file_id, value
"""


def buffer_windows(spark: SparkSession, folder: str, pad: int = 1) -> DataFrame:
    """Every usable window with a border of ``pad`` cells from its neighbours, NoData as null."""
    t = Tables(spark, folder)
    windows = usable_windows(t.raster_windows, t.raster_files)
    return borders.buffer_windows(windows.withColumn("cells", mask_nodata(F.col("cells"), F.col("nodata"))), pad)
