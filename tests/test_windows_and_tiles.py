"""Jobs on single windows and stored tiles against plain Python over the same tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

import brute
from tessera.plans import catalog_jobs, source_jobs, tiling_jobs

KEY = ("layer", "zoom", "tile_col", "tile_row")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder) -> dict:
    return brute.load(folder)


@pytest.fixture(scope="module")
def windows(tables) -> list[dict]:
    return brute.usable(tables)


def masked(window: dict, nodata="own") -> list:
    nodata = window["file"]["nodata"] if nodata == "own" else nodata
    return [None if v is None or brute.is_nodata(v, nodata) else v for v in window["cells"]]


def multiband(windows: list[dict], layer: str = "harbor_ortho") -> dict:
    """(file, column, row) -> (width, height, bands) where all bands are there in one size."""
    found = defaultdict(dict)
    for w in windows:
        if w["file"]["layer"] == layer:
            found[w["file_id"], w["col_off"], w["row_off"]][w["band"]] = w
    return {at: (bands[1]["width"], bands[1]["height"], [masked(bands[b]) for b in sorted(bands)]) for at, bands in found.items()
            if len(bands) == bands[min(bands)]["file"]["band_count"] and len({(w["width"], w["height"]) for w in bands.values()}) == 1}


def latest_tiles(tables: dict) -> dict:
    rows = defaultdict(list)
    for r in tables["layer_tiles"]:
        rows[tuple(r[k] for k in KEY) + (r["band"],)].append(r)
    return {key: (max(same, key=lambda r: r["written_at"]), len(same)) for key, same in rows.items()}


def test_cells_are_masked_mapped_and_converted(spark, folder, windows):
    own, zero = ({w["window_id"]: masked(w, nodata) for w in windows} for nodata in ("own", 0.0))
    found = source_jobs.mask_nodata(spark, folder).collect()
    assert {r.window_id: r.cells for r in found} == zero and len(found) == len(zero)
    assert all(r.masked_cells == r.cells.count(None) for r in found)
    mapped = {r.window_id: r.cells for r in source_jobs.map_cells(spark, folder).collect()}
    assert mapped == {i: [None if v is None else 0.5 * v + 10 for v in cells] for i, cells in own.items()}
    for r in source_jobs.convert_cell_type(spark, folder).collect():
        whole = [None if v is None else math.trunc(v) for v in zero[r.window_id]]
        wrapped = [None if v is None or (v + 128) % 256 == 0 else (v + 128) % 256 - 128 for v in whole]
        assert r.cells_wrap == wrapped and r.wrapped_nulls == wrapped.count(None) - whole.count(None)
        assert r.cells_clamp == [None if v is None else min(max(v, -127), 127) for v in whole]


def test_windows_of_one_layer(spark, folder, windows):
    found = source_jobs.read_rasters(spark, folder).collect()
    wanted = {w["window_id"]: masked(w) for w in windows if w["file"]["layer"] == "landcover" and w["band"] == 1}
    assert {r.window_id: r.cells for r in found} == wanted and len(found) == len(wanted)


def test_bands_are_joined_split_and_coloured(spark, folder, windows):
    wanted = multiband(windows)
    at = lambda r: (r.file_id, r.col_off, r.row_off)
    assert {at(r): (r.width, r.height, r.bands) for r in source_jobs.read_multiband(spark, folder).collect()} == wanted
    split = {(*at(r), r.band): r.cells for r in source_jobs.split_bands(spark, folder).collect()}
    assert split == {(*key, i): cells for key, (_, _, bands) in wanted.items() for i, cells in enumerate(bands, 1)}
    assert {at(r): r.cells for r in source_jobs.select_band(spark, folder).collect()} == {key: b[1] for key, (_, _, b) in wanted.items() if len(b) > 1}
    for r in tiling_jobs.compose_rgba(spark, folder).collect():
        bands = wanted[at(r)][2]
        alphas = bands[3] if len(bands) > 3 else [255] * len(bands[0])
        assert r.rgba == [0 if red is green is blue is None else int(red or 0) << 24 | int(green or 0) << 16 | int(blue or 0) << 8 | int(alpha or 0)
                          for red, green, blue, alpha in zip(*bands[:3], alphas)]


def test_ramp_colours(spark, folder, tables):
    wanted = latest_tiles(tables)
    values = defaultdict(list)
    for key, (row, _) in wanted.items():
        values[key[:2]] += [v for v in row["cells"] if v is not None]
    bounds = {level: (min(cells), max(cells)) for level, cells in values.items() if cells}
    tile = {key[:4]: row["cells"] for key, (row, _) in wanted.items()}

    def colour(v, low, high):
        k = 0 if low == high else 15 if v == high else math.floor((v - low) / (high - low) * 16)
        return math.floor(255 * (15 - k) / 15 + 0.5) * 0x01010100 + 255

    for r in catalog_jobs.apply_color_ramp(spark, folder).collect():
        key = tuple(r[k] for k in KEY)
        assert r.rgba == [0 if v is None else colour(v, *bounds[key[:2]]) for v in tile[key]]
