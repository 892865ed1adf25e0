"""Pyramid, tile borders, the tile store and rendering against direct NumPy computations."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from tessera.operators import catalog as cat
from tessera.plans import catalog_jobs as C


def _stored(t):
    latest = {}
    for r in t["layer_tiles"]:
        k = (r["layer"], r["zoom"], r["tile_col"], r["tile_row"], r["band"])
        if k not in latest or r["written_at"] > latest[k]["written_at"]:
            latest[k] = r
    return latest


def _arr(cells):
    return np.array([np.nan if v is None else v for v in cells], dtype=float)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_build_pyramid_matches_numpy(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    t = brute.load(folder)
    levels = {(c["layer"], c["zoom"]) for c in t["layer_catalog"]}
    tiles = {k: _arr(v["cells"]).reshape(256, 256) for k, v in _stored(t).items() if (k[0], k[1]) in levels}
    want = {}
    current = tiles
    while current:
        nxt = {}
        for (layer, z, c, r, b), img in current.items():
            if z == 0:
                continue
            key = (layer, z - 1, c // 2, r // 2, b)
            parent = nxt.setdefault(key, np.full((256, 256), np.nan))
            blocks = img.reshape(128, 2, 128, 2)
            n = (~np.isnan(blocks)).sum(axis=(1, 3))
            s = np.nansum(blocks, axis=(1, 3))
            with np.errstate(invalid="ignore", divide="ignore"):
                q = np.where(n > 0, np.floor(s / n + 0.5), np.nan)
            y0, x0 = (r % 2) * 128, (c % 2) * 128
            parent[y0:y0 + 128, x0:x0 + 128] = q
        want.update({k: brute.stats(v.reshape(-1)) for k, v in nxt.items()})
        current = nxt
    got = {(r.layer, r.zoom, r.tile_col, r.tile_row): r for r in C.build_pyramid(spark, folder).collect()}
    assert set(got) == {k[:4] for k in want}
    for k, (n, s, chk) in want.items():
        row = got[k[:4]]
        assert row.data_cells == n and row.value_sum == (None if s is None else int(s))
        assert row.checksum == (None if chk is None else int(chk))


def test_buffer_tiles_matches_numpy(spark, small):
    t = brute.load(small)
    stored = _stored(t)
    rows = C.buffer_tiles(spark, small).collect()
    assert len(rows) == len(stored)
    for r in rows:
        got = _arr(r.cells).reshape(258, 258)
        assert np.array_equal(np.isnan(got[1:-1, 1:-1]), np.isnan(_arr(stored[(r.layer, r.zoom, r.tile_col, r.tile_row, r.band)]["cells"]).reshape(256, 256)))
        for (dc, dr), (ys, xs) in {(-1, 0): ((slice(1, -1)), 0), (1, 0): (slice(1, -1), -1),
                                   (0, -1): (0, slice(1, -1)), (0, 1): (-1, slice(1, -1))}.items():
            nb = stored.get((r.layer, r.zoom, r.tile_col + dc, r.tile_row + dr, r.band))
            edge = got[ys, xs]
            if nb is None:
                assert np.isnan(edge).all()
            else:
                img = _arr(nb["cells"]).reshape(256, 256)
                src = {(-1, 0): img[:, -1], (1, 0): img[:, 0], (0, -1): img[-1, :], (0, 1): img[0, :]}[(dc, dr)]
                assert np.array_equal(np.nan_to_num(edge, nan=-1e9), np.nan_to_num(src, nan=-1e9))


def test_store_round_trip_and_pruning(spark, small):
    t = brute.load(small)
    stored = _stored(t)
    levels = {(c["layer"], c["zoom"]) for c in t["layer_catalog"]}
    from tessera.session import run_folder
    from tessera.sources.tables import Tables

    tables = Tables(spark, small)
    store = run_folder(spark, "test-store")
    summary = sorted(cat.write_layer(tables.layer_tiles, tables.layer_catalog, store).collect())
    again = sorted(cat.write_layer(tables.layer_tiles, tables.layer_catalog, store).collect())
    assert summary == again
    back = cat.read_store_tiles(spark, store).collect()
    assert {(r.layer, r.zoom, r.tile_col, r.tile_row, r.band) for r in back} == {k for k in stored if (k[0], k[1]) in levels}
    for r in back:
        assert r.cells == stored[(r.layer, r.zoom, r.tile_col, r.tile_row, r.band)]["cells"]
    level = cat.read_layer(spark, store, "coast_basemap", 14)
    plan = level._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "coast_basemap" in plan
    import pyarrow.parquet as pq

    level_dir = store.replace("file:", "") + "/tiles/layer=coast_basemap/zoom=14"
    for block in os.listdir(level_dir):
        for name in os.listdir(f"{level_dir}/{block}"):
            if name.endswith(".parquet"):
                keys = pq.read_table(f"{level_dir}/{block}/{name}", columns=["tile_col", "tile_row"]).to_pylist()
                z = [brute_z(k["tile_col"], k["tile_row"]) for k in keys]
                assert z == sorted(z)


def brute_z(col: int, row: int) -> int:
    return sum((((col >> k) & 1) << (2 * k)) | (((row >> k) & 1) << (2 * k + 1)) for k in range(31))


def test_export_images_rerun_overwrites(spark, small):
    from tessera.session import run_folder

    out = run_folder(spark, "test-export")
    first = C.export_images(spark, small, out=out)
    again = C.export_images(spark, small, out=out)
    rows = first.collect()
    assert rows and sorted((r.path, r.bytes) for r in rows) == sorted((r.path, r.bytes) for r in again.collect())
    base = out.replace("file:", "") + "/files"
    for r in rows:
        assert os.path.getsize(f"{base}/{r.path}") == r.bytes
        assert not any(".part-" in n for n in os.listdir(os.path.dirname(f"{base}/{r.path}")))
