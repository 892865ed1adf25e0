"""Reduced grids against NumPy, palettes of any values, reruns and rewrites, and operating reports."""

from __future__ import annotations

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.cells import convert_int8
from tessera.operators import catalog as cat
from tessera.plans import tiling_jobs
from tessera.session import run_folder
from tessera.sources.tables import Tables


def test_resample_nearest_matches_numpy(spark, odd):
    tables = brute.load(odd)
    files = brute.accepted(tables["raster_files"])
    grids = brute.images(brute.usable(tables))
    rows = tiling_jobs.resample_nearest(spark, odd).collect()
    assert {(r.file_id, r.band) for r in rows} == set(grids)
    for r in rows:
        f, full = files[r.file_id], grids[r.file_id, r.band]
        part = full[1::2, 1::2][:f["rows"] // 2, :f["cols"] // 2].ravel()
        k = np.arange(1, len(part) + 1)
        data = ~np.isnan(part)
        assert r.valid_cells == data.sum()
        assert r.value_sum == pytest.approx(part[data].sum()) and r.checksum == pytest.approx((part * k)[data].sum())


def test_int8_takes_huge_sentinels(spark):
    row = spark.range(1).select(convert_int8(F.array(F.lit(-3.4e38), F.lit(200.7), F.lit(-1.5)), "clamp").alias("clamp"),
                                convert_int8(F.array(F.lit(-3.4e38), F.lit(200.7), F.lit(-1.5)), "wrap").alias("wrap")).first()
    assert row.clamp == [-127.0, 127.0, -1.0] and row.wrap[1:] == [-56.0, -1.0]


def test_a_smaller_level_leaves_no_old_tile(spark, small):
    t, store = Tables(spark, small), run_folder(spark, "rewrite")
    cat.write_layer(t.layer_tiles, t.layer_catalog, store)
    level = t.layer_tiles.where("layer = 'coast_basemap'")
    one = level.orderBy("tile_col", "tile_row").limit(1).select("tile_col", "tile_row")
    fewer = level.join(one, ["tile_col", "tile_row"]).select(level.columns)
    cat.write_layer(fewer, t.layer_catalog.where("layer = 'coast_basemap'"), store)
    assert cat.read_layer(spark, store, "coast_basemap", 14).count() == 1
    others = cat.catalogued_tiles(t.layer_tiles, t.layer_catalog).where("layer != 'coast_basemap'").count()
    assert cat.read_store_tiles(spark, store).count() == others + 1


def test_checks_of_one_layer_do_not_change_another(spark, mid):
    from tessera.sources.validate import usable_windows

    t = Tables(spark, mid)
    everything = usable_windows(t.raster_windows, t.raster_files).count()
    usable_windows(t.raster_windows, t.raster_files.where("layer = 'landcover'")).count()
    assert usable_windows(t.raster_windows, t.raster_files).count() == everything
