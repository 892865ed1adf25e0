"""Scans of GeoTIFF headers and pixel windows into georeferenced DataFrames.

Headers and pixels are kept apart: header-only operators never touch the
``cells`` column, and pixel scans read only accepted files' usable windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cells import mask_nodata
from tessera.functions.color import color_space_name
from tessera.sources.validate import check_rasters, usable_windows



def window_extent() -> F.Column:
    return F.struct("xmin", "ymin", "xmax", "ymax")


def read_rasters(windows: DataFrame, files: DataFrame, layer: str, band: int = 1) -> DataFrame:
    """Single-band georeferenced windows of one layer, NoData as null.

    ``extent`` is the window's footprint in the file's CRS and ``crs`` the
    normalised CRS code.
    """
    w = usable_windows(windows, files).where((F.col("layer") == layer) & (F.col("band") == band))
    return w.select("layer", "file_id", "window_id", "band", F.col("crs_norm").alias("crs"),
                    window_extent().alias("extent"), "col_off", "row_off", "width", "height",
                    "cell_type", mask_nodata(F.col("cells"), F.col("nodata")).alias("cells"))


def read_multiband(windows: DataFrame, files: DataFrame, layer: str) -> DataFrame:
    """One row per window position holding every band of the file, in band order.

    Positions where some band has no usable window, or the bands disagree on
    size, give no row. A group holds at most band_count windows.
    """
    w = usable_windows(windows, files).where(F.col("layer") == layer)
    w = w.withColumn("cells", mask_nodata(F.col("cells"), F.col("nodata")))
    g = (w.groupBy("layer", "file_id", "col_off", "row_off")
         .agg(F.first("band_count").alias("band_count"),
              F.first("crs_norm").alias("crs"),
              F.first("cell_type").alias("cell_type"),
              F.min("width").alias("width"), F.max("width").alias("_max_w"),
              F.min("height").alias("height"), F.max("height").alias("_max_h"),
              F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
              F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
              F.count("*").alias("_n"),
              F.array_sort(F.collect_list(F.struct("band", "cells"))).alias("_bands")))
    complete = ((F.col("_n") == F.col("band_count")) & (F.col("width") == F.col("_max_w"))
                & (F.col("height") == F.col("_max_h")))
    return g.where(complete).select(
        "layer", "file_id", "col_off", "row_off", "width", "height", "crs",
        window_extent().alias("extent"), "cell_type",
        F.transform("_bands", lambda b: b["cells"]).alias("bands"))


def raster_info(files: DataFrame) -> DataFrame:
    """Header description of every file as stored, rejected ones included."""
    return files.select(
        "file_id", "path", "tiff_type", "color_space", "crs", "extent", "cols", "rows",
        "band_count", "cell_width", "cell_height", "cell_type",
        (F.col("cols").cast("long") * F.col("rows") * F.col("band_count")).alias("cell_count"))


def raster_tags(files: DataFrame) -> DataFrame:
    """File tags (band null) and band tags (bands from 1) as key/value rows."""
    head = files.select("file_id", F.lit(None).cast("int").alias("band"),
                        F.explode("head_tags").alias("tag", "value"))
    bands = (files.select("file_id", F.posexplode("band_tags").alias("_pos", "_tags"))
             .select("file_id", (F.col("_pos") + 1).cast("int").alias("band"),
                     F.explode("_tags").alias("tag", "value")))
    return head.unionByName(bands)


def raster_palettes(palette_entries: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's palette as (value, rgba) rows; repeated entries count once."""
    entries = palette_entries.groupBy("file_id", "value").agg(F.min("rgba").alias("rgba"))
    return entries.join(files.select("file_id", "layer"), "file_id").select("layer", "file_id", "value", "rgba")


def label_color_space(files: DataFrame) -> DataFrame:
    return files.select("file_id", "color_space", color_space_name(F.col("color_space")).alias("color_space_name"))


def select_overview(files: DataFrame, factor: int) -> DataFrame:
    """Coarsest embedded overview at least as fine as ``factor``; else full resolution."""
    acc = check_rasters(files).where("accepted")
    usable = F.filter("overviews", lambda o: o["factor"] <= factor)
    best = F.array_max(usable)
    has = F.size(usable) > 0
    f = F.when(has, best["factor"]).otherwise(F.lit(1))
    return acc.select(
        "file_id", f.cast("int").alias("factor"),
        F.when(has, best["cols"]).otherwise(F.col("cols")).alias("cols"),
        F.when(has, best["rows"]).otherwise(F.col("rows")).alias("rows"),
        (F.col("cell_width") * f).alias("cell_width"),
        (F.col("cell_height") * f).alias("cell_height"))


def inspect_rasters(files: DataFrame, palette_entries: DataFrame) -> DataFrame:
    """One descriptive row per file: header, colour space, validity, tag and palette counts."""
    checked = check_rasters(files)
    palettes = palette_entries.groupBy("file_id").agg(F.countDistinct("value").alias("palette_values"))
    tag_entries = F.aggregate(F.transform("band_tags", lambda m: F.size(m)), F.lit(0), lambda a, b: a + b)
    return checked.join(palettes, "file_id", "left").select(
        "file_id", "tiff_type", color_space_name(F.col("color_space")).alias("color_space_name"),
        "crs", "extent", "cols", "rows", "band_count", "cell_width", "cell_height", "cell_type",
        "accepted", "reason",
        F.size("head_tags").cast("int").alias("head_tags"),
        tag_entries.cast("int").alias("band_tag_entries"),
        F.coalesce("palette_values", F.lit(0)).cast("int").alias("palette_values"))
