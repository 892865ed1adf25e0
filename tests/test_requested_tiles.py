"""Requested tiles at zooms near to and far above the source resolution."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.functions.grid import HALF_WORLD
from tessera.operators import tiling
from tessera.sources.tables import Tables
from tessera.sources.validate import usable_windows

KEY = ["layer", "zoom", "tile_col", "tile_row"]


def _usable(spark, folder):
    t = Tables(spark, folder)
    return usable_windows(t.raster_windows, t.raster_files)


def test_pairs_are_those_of_all_covering_keys(spark, odd):
    windows = _usable(spark, odd).where("crs_norm = 'EPSG:3857' and band = 1")
    listed = tiling.covering_keys(windows, 14)
    for zoom in (17, 19):
        listed = listed.unionByName(tiling.covering_keys(windows, zoom))
    asked = listed.where(F.xxhash64(*KEY) % 5 == 0).select(KEY).distinct()
    outside = spark.createDataFrame([("delta_mosaic", 17, 0, 0), ("unknown", 17, 1, 1)], asked.schema)
    found = tiling.requested_pairs(windows, asked.unionByName(outside)).collect()
    expected = listed.join(asked, KEY, "left_semi").select("window_id", "zoom", "tile_col", "tile_row").collect()
    assert expected and sorted(found) == sorted(expected)


def test_a_tile_inside_one_source_cell_holds_its_value(spark, odd):
    usable = _usable(spark, odd).where("layer = 'delta_mosaic' and band = 1")
    w = usable.orderBy("window_id").first()
    at = next(i for i, v in enumerate(w.cells) if v is not None and not math.isnan(v) and v != w.nodata)
    x = w.xmin + (at % w.width + 0.5) * w.cell_width
    y = w.ymax - (at // w.width + 0.5) * w.cell_height
    span = 2 * HALF_WORLD / 2 ** 30
    key = ("delta_mosaic", 30, int((x + HALF_WORLD) / span), int((HALF_WORLD - y) / span))
    tiles = tiling.requested_tiles(usable, spark.createDataFrame([key], "layer string, zoom int, tile_col int, tile_row int")).collect()
    assert len(tiles) == 1 and set(tiles[0].cells) == {w.cells[at]}
