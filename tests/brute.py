"""Brute-force single-machine versions of the raster rules, for tests only.

Each file band becomes one dense NumPy image built from its usable windows;
pixel rules are then evaluated one centre at a time. Slow and simple on
purpose, so it shares no code or plan with the Spark operators.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

H = 20037508.342789244
R = 6378137.0


def load(folder: str) -> dict:
    names = ["raster_files", "raster_windows", "palette_entries", "tile_requests", "layer_tiles", "layer_catalog"]
    return {n: pq.read_table(f"{folder}/{n}.parquet").to_pylist() for n in names}


def crs_norm(crs):
    if crs is None:
        return None
    v = "".join(crs.split()).upper()
    return v or None


def accepted(files: list[dict]) -> dict[int, dict]:
    out = {}
    for f in files:
        if f["extent"] is None or None in (f["cols"], f["rows"], f["cell_width"], f["cell_height"]):
            continue
        if f["compression"] is None or f["compression"].strip().lower() not in ("none", "deflate", "lzw", "packbits"):
            continue
        c = crs_norm(f["crs"])
        if c not in ("EPSG:3857", "EPSG:4326"):
            continue
        out[f["file_id"]] = dict(f, crs_norm=c)
    return out


def usable(t: dict) -> list[dict]:
    files = accepted(t["raster_files"])
    first = {}
    rows = []
    for w in t["raster_windows"]:
        f = files.get(w["file_id"])
        if f is None or w["cells"] is None or len(w["cells"]) != w["width"] * w["height"]:
            continue
        if not 1 <= w["band"] <= f["band_count"]:
            continue
        if w["col_off"] < 0 or w["row_off"] < 0 or w["col_off"] + w["width"] > f["cols"] or w["row_off"] + w["height"] > f["rows"]:
            continue
        key = (w["file_id"], w["band"], w["col_off"], w["row_off"])
        if key not in first or w["window_id"] < first[key]["window_id"]:
            first[key] = w
    for w in first.values():
        rows.append(dict(w, file=files[w["file_id"]]))
    return rows


def is_nodata(v: float, nodata) -> bool:
    return math.isnan(v) or (nodata is not None and v == nodata)


def images(windows: list[dict], nodata_override=None) -> dict:
    """(file_id, band) -> image with NaN where no usable window or NoData; smaller window_id wins."""
    out = {}
    for w in sorted(windows, key=lambda w: -w["window_id"]):
        f = w["file"]
        img = out.setdefault((w["file_id"], w["band"]), np.full((f["rows"], f["cols"]), np.nan))
        nd = f["nodata"] if nodata_override is None else nodata_override
        vals = np.array(w["cells"], dtype=float).reshape(w["height"], w["width"])
        mask = np.isnan(vals) | ((vals == nd) if nd is not None and not math.isnan(nd) else False)
        vals = np.where(mask, np.nan, vals)
        img[w["row_off"]:w["row_off"] + w["height"], w["col_off"]:w["col_off"] + w["width"]] = vals
    return out


def res(zoom: int) -> float:
    return 2 * H / 2 ** zoom / 256


def _centres(zoom: int, col: int, row: int):
    i = np.arange(65536)
    r = res(zoom)
    return -H + (col * 256 + i % 256 + 0.5) * r, H - (row * 256 + i // 256 + 0.5) * r


def nearest_tile(files: list[dict], imgs: dict, band: int, zoom: int, col: int, row: int) -> np.ndarray:
    out = np.full(65536, np.nan)
    x, y = _centres(zoom, col, row)
    for f in sorted(files, key=lambda f: f["file_id"], reverse=True):
        img = imgs.get((f["file_id"], band))
        if img is None:
            continue
        c = np.floor((x - f["extent"]["xmin"]) / f["cell_width"]).astype(np.int64)
        rr = np.floor((f["extent"]["ymax"] - y) / f["cell_height"]).astype(np.int64)
        ok = (c >= 0) & (c < f["cols"]) & (rr >= 0) & (rr < f["rows"])
        vals = np.full(65536, np.nan)
        vals[ok] = img[rr[ok], c[ok]]
        take = ~np.isnan(vals)
        out[take] = vals[take]
    return out


def bilinear_tile(files: list[dict], imgs: dict, band: int, zoom: int, col: int, row: int) -> np.ndarray:
    out = np.full(65536, np.nan)
    x0, y0 = _centres(zoom, col, row)
    for f in sorted(files, key=lambda f: f["file_id"], reverse=True):
        img = imgs.get((f["file_id"], band))
        if img is None:
            continue
        if f["crs_norm"] == "EPSG:4326":
            x = x0 / R * 180 / math.pi
            y = (2 * np.arctan(np.exp(y0 / R)) - math.pi / 2) * 180 / math.pi
        else:
            x, y = x0, y0
        e = f["extent"]
        inside = (x >= e["xmin"]) & (x <= e["xmax"]) & (y >= e["ymin"]) & (y <= e["ymax"])
        u = (x - e["xmin"]) / f["cell_width"] - 0.5
        v = (e["ymax"] - y) / f["cell_height"] - 0.5
        cu, rv = np.floor(u), np.floor(v)
        num = np.zeros(65536)
        den = np.zeros(65536)
        for dc in (0, 1):
            for dr in (0, 1):
                c = (cu + dc).astype(np.int64)
                rr = (rv + dr).astype(np.int64)
                w = (1 - np.abs(u - c)) * (1 - np.abs(v - rr))
                ok = inside & (w > 0) & (c >= 0) & (c < f["cols"]) & (rr >= 0) & (rr < f["rows"])
                val = np.full(65536, np.nan)
                val[ok] = img[rr[ok], c[ok]]
                ok &= ~np.isnan(val)
                num[ok] += w[ok] * val[ok]
                den[ok] += w[ok]
        with np.errstate(invalid="ignore", divide="ignore"):
            vals = np.where(den > 0, num / den, np.nan)
        if f["cell_type"] in ("int8", "uint8", "int16", "uint16", "int32", "uint32"):
            vals = np.floor(vals + 0.5)
        take = ~np.isnan(vals)
        out[take] = vals[take]
    return out


def stats(cells: np.ndarray) -> tuple:
    ok = ~np.isnan(cells)
    if not ok.any():
        return 0, None, None
    idx = np.nonzero(ok)[0]
    return int(ok.sum()), float(cells[ok].sum()), float((cells[ok] * (idx + 1)).sum())


def mercator(f: dict) -> tuple:
    e = f["extent"]
    if f["crs_norm"] != "EPSG:4326":
        return e["xmin"], e["ymin"], e["xmax"], e["ymax"]

    def y(lat):
        lat = max(min(lat, 85.0511287798066), -85.0511287798066)
        return R * math.log(math.tan(math.pi / 4 + lat * math.pi / 360))
    return R * e["xmin"] * math.pi / 180, y(e["ymin"]), R * e["xmax"] * math.pi / 180, y(e["ymax"])


def covering(xmin, ymin, xmax, ymax, zoom):
    span = 2 * H / 2 ** zoom

    def snap(v):
        return round(v) if abs(v - round(v)) <= 1e-6 else v
    top = 2 ** zoom - 1
    c0 = math.floor(snap((xmin + H) / span))
    c1 = max(c0, math.ceil(snap((xmax + H) / span)) - 1)
    r0 = math.floor(snap((H - ymax) / span))
    r1 = max(r0, math.ceil(snap((H - ymin) / span)) - 1)
    def clamp(v):
        return min(max(v, 0), top)
    return clamp(c0), clamp(c1), clamp(r0), clamp(r1)
