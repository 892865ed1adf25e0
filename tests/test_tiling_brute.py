"""Tiling, merging, bilinear sampling and reprojection against brute-force NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest

import brute
from tessera.operators import tiling
from tessera.plans import tiling_jobs as TJ


def _same(a, b) -> bool:
    a = np.array([np.nan if v is None else v for v in a], dtype=float)
    return bool(np.array_equal(np.isnan(a), np.isnan(b)) and np.allclose(a[~np.isnan(a)], b[~np.isnan(b)]))


def _layer(t, layer, crs=("EPSG:3857",)):
    wins = [w for w in brute.usable(t) if w["file"]["layer"] == layer and w["file"]["crs_norm"] in crs]
    files = {w["file_id"]: w["file"] for w in wins}
    return wins, list(files.values())


def _keys(wins, zoom, mercator=False, band=None):
    keys = set()
    for w in wins:
        if band is not None and w["band"] != band:
            continue
        f = w["file"]
        x0 = f["extent"]["xmin"] + w["col_off"] * f["cell_width"]
        x1 = x0 + w["width"] * f["cell_width"]
        y1 = f["extent"]["ymax"] - w["row_off"] * f["cell_height"]
        y0 = y1 - w["height"] * f["cell_height"]
        if mercator and f["crs_norm"] == "EPSG:4326":
            fake = {"extent": {"xmin": x0, "ymin": y0, "xmax": x1, "ymax": y1}, "crs_norm": "EPSG:4326"}
            x0, y0, x1, y1 = brute.mercator(fake)
        c0, c1, r0, r1 = brute.covering(x0, y0, x1, y1, zoom)
        keys |= {(w["band"], c, r) for c in range(c0, c1 + 1) for r in range(r0, r1 + 1)}
    return keys


@pytest.mark.parametrize("paint_limit", [0, 1, 16])
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_tile_to_layout_matches_brute_force(spark, data_root, folder_name, paint_limit, monkeypatch):
    # 0 sends every tile through the per-pixel merge, 1 splits tiles between
    # painting and merging, 16 paints almost all of them.
    monkeypatch.setattr(tiling, "PAINT_LIMIT", paint_limit)
    folder = f"{data_root}/{folder_name}"
    t = brute.load(folder)
    wins, files = _layer(t, "delta_mosaic")
    imgs = brute.images(wins)
    rows = TJ.tile_to_layout(spark, folder, "delta_mosaic", 15).collect()
    assert {(r.band, r.tile_col, r.tile_row) for r in rows} == _keys(wins, 15)
    for r in rows:
        assert len(r.cells) == 65536
        assert _same(r.cells, brute.nearest_tile(files, imgs, r.band, 15, r.tile_col, r.tile_row))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_merge_tiles_matches_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    t = brute.load(folder)
    wins, files = _layer(t, "harbor_ortho")
    imgs = brute.images(wins)
    rows = TJ.merge_tiles(spark, folder, "harbor_ortho", 15).collect()
    assert rows
    for r in rows:
        assert _same(r.cells, brute.nearest_tile(files, imgs, r.band, 15, r.tile_col, r.tile_row))
        assert r.files <= r.fragments and r.conflicts >= 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_resample_bilinear_matches_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    t = brute.load(folder)
    wins, files = _layer(t, "delta_mosaic")
    imgs = brute.images(wins)
    got = {(r.band, r.tile_col, r.tile_row): r for r in TJ.resample_bilinear(spark, folder, "delta_mosaic", 15).collect()}
    assert set(got) == _keys(wins, 15)
    for (band, c, r), row in got.items():
        n, s, k = brute.stats(brute.bilinear_tile(files, imgs, band, 15, c, r))
        assert row.data_cells == n
        assert (row.value_sum is None) == (s is None)
        if s is not None:
            assert row.value_sum == pytest.approx(s, rel=1e-9) and row.checksum == pytest.approx(k, rel=1e-9)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_reproject_matches_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    t = brute.load(folder)
    wins, files = _layer(t, "alpine_dem", ("EPSG:3857", "EPSG:4326"))
    imgs = brute.images(wins)
    got = {(r.band, r.tile_col, r.tile_row): r for r in TJ.reproject(spark, folder, "alpine_dem", 14).collect()}
    assert set(got) == _keys(wins, 14, mercator=True, band=1)
    for (band, c, r), row in got.items():
        n, s, k = brute.stats(brute.bilinear_tile(files, imgs, band, 14, c, r))
        assert row.data_cells == n
        if s is not None:
            assert row.value_sum == pytest.approx(s, rel=1e-9) and row.checksum == pytest.approx(k, rel=1e-9)


def test_tile_to_layout_does_not_depend_on_partitioning(spark, small):
    from tessera.operators import tiling
    from tessera.sources.tables import Tables
    from tessera.sources.validate import usable_windows

    t = Tables(spark, small)
    u = usable_windows(t.raster_windows, t.raster_files).where("layer = 'delta_mosaic'")
    a = {(r.band, r.tile_col, r.tile_row): r.cells for r in tiling.tile_to_layout(u, 15).collect()}
    b = {(r.band, r.tile_col, r.tile_row): r.cells for r in tiling.tile_to_layout(u.repartition(7, "window_id"), 15).collect()}
    assert a == b
