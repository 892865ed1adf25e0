"""GeoTIFF files: every encoding reads back, large files are read in pieces, and joined tiles keep their place.

All images are made up for these tests.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tessera.operators.pyramid import block_means
from tessera.sources import geotiff, geotiff_writer


def read_back(content: bytes) -> tuple[dict, np.ndarray]:
    read = lambda size, at: content[at:at + size]
    header = geotiff.header_of("test.tif", len(content), read)
    image = np.full((header["band_count"], header["rows"], header["cols"]), -1.0)
    for number, (at, size) in enumerate(zip(header["block_offsets"], header["block_bytes"])):
        for band, col, row, cells in geotiff._block_windows(header, number, read(size, at)):
            image[band - 1, row:row + cells.shape[0], col:col + cells.shape[1]] = cells
    return header, image


@pytest.mark.parametrize("compression", ["none", "deflate", "lzw", "packbits"])
def test_every_encoding_reads_back(compression):
    random = np.random.default_rng(4)
    smooth = np.repeat(random.integers(0, 200, (2, 90, 13)), 11, axis=2)
    noise = random.integers(0, 200, (2, 90, 143))
    for order, big, tile, kind, values in itertools.product(("II", "MM"), (False, True), (None, 64), ("uint8", "int16", "float32", "float64"), (smooth, noise)):
        content = geotiff_writer.encode([values.astype(kind)], "EPSG:4326", 5.5, 48.25, 0.5, 0.25, -9999, compression, order, big, tile)
        header, image = read_back(content)
        assert np.array_equal(image, values)
        assert (header["crs"], header["cell_type"], header["nodata"], header["compression"]) == ("EPSG:4326", kind, -9999, compression)
        assert header["extent"] == {"xmin": 5.5, "ymin": 48.25 - 90 * 0.25, "xmax": 5.5 + 143 * 0.5, "ymax": 48.25}


def test_lzw_and_packbits_examples():
    # 256 7 258 8 8 258 6 6 257 in nine bits each, for 7 7 7 8 8 7 7 6 6
    codes = int("".join(f"{c:09b}" for c in (256, 7, 258, 8, 8, 258, 6, 6, 257)) + "0" * 7, 2).to_bytes(11, "big")
    assert geotiff.unpack_lzw(codes) == bytes([7, 7, 7, 8, 8, 7, 7, 6, 6]) == geotiff.unpack_lzw(geotiff_writer.pack_lzw(bytes([7, 7, 7, 8, 8, 7, 7, 6, 6])))
    packed = bytes.fromhex("FEAA0280002AFDAA0380002A22F7AA")
    assert geotiff.unpack_bits(packed).hex().upper() == "AAAAAA80002AAAAAAAAA80002A22AAAAAAAAAAAAAAAAAAAA"


def test_horizontal_differences_and_interleaved_bands():
    header = {"band_count": 2, "interleaved": True, "cell_type": "uint8", "byte_order": "II", "block_width": 3, "compression": "none", "predictor": 2}
    samples = geotiff.block_samples(bytes([250, 1, 10, 1, 0, 1]), header, 1)
    assert samples[0].tolist() == [[250, 1], [4, 2], [4, 3]]


def test_a_folder_is_scanned_in_pieces(spark, tmp_path):
    image = np.arange(300 * 200, dtype=np.float64).reshape(1, 300, 200)
    image[0, 10, :] = np.nan
    for name in ("a b.tif", "ü/deep.TIFF"):
        geotiff_writer.put_file(f"{tmp_path}/{name}", geotiff_writer.encode([image], "EPSG:3857", 0, 0, 1, 1, 7.0, big=True))
    (tmp_path / "notes.txt").write_text("no image")
    headers = geotiff.scan_headers(spark, str(tmp_path))
    windows = geotiff.scan_windows(headers, piece_bytes=20_000)
    assert windows.count() == 120 and windows.select("path").distinct().count() == 2
    data = ~np.isnan(image[0]) & (image[0] != 7)
    place = np.arange(1, 60_001).reshape(300, 200)
    for row in geotiff.band_sums(windows).collect():
        assert (row.data_cells, row.value_sum, row.checksum) == (data.sum(), image[0][data].sum(), (image[0] * place)[data].sum())


def test_joined_tiles_keep_their_place_and_overviews(spark, tmp_path):
    random = np.random.default_rng(6)
    tiles = {(col, row): random.integers(-127, 128, (256, 256)).astype(float) for col, row in ((16, 8), (23, 15), (17, 9), (24, 8))}
    tiles[16, 8][:9] = np.nan
    rows = [("hills", 6, col, row, 1, [None if np.isnan(v) else v for v in t.ravel().tolist()]) for (col, row), t in tiles.items()]
    level = spark.createDataFrame(rows, "layer string, zoom int, tile_col int, tile_row int, band int, cells array<double>")
    found = {(r.tile_col, r.tile_row): r for r in geotiff_writer.cloud_optimised(level, str(tmp_path)).collect()}
    assert {k: r.tiles for k, r in found.items()} == {(2, 1): 3, (3, 1): 1}
    content = bytes(found[2, 1].content)
    assert (tmp_path / found[2, 1].path).read_bytes() == content and found[2, 1].path == "hills/3-2-1.tif"
    header, image = read_back(content)
    whole = np.full((2048, 2048), np.nan)
    for (col, row), tile in tiles.items():
        if col < 24:
            whole[(row - 8) * 256:(row - 7) * 256, (col - 16) * 256:(col - 15) * 256] = tile
    assert np.array_equal(image[0], np.where(np.isnan(whole), header["nodata"], whole))
    assert header["extent"]["xmin"] == pytest.approx(-20037508.342789244 / 2) and header["extent"]["ymin"] == pytest.approx(20037508.342789244 / 2)
    at, sizes = 8, []  # the chain of directories, all before the first pixel
    while at:
        assert at < min(header["block_offsets"])
        number = int.from_bytes(content[at:at + 2], "little")
        entries = [content[at + 2 + 12 * n:at + 14 + 12 * n] for n in range(number)]
        sizes += [int.from_bytes(e[8:], "little") for e in entries if e[:2] == b"\x00\x01"]
        at = int.from_bytes(content[at + 2 + 12 * number:at + 6 + 12 * number], "little")
    assert sizes == [2048, 1024, 512, 256]
    assert block_means(np.array([[1.0, np.nan, 3.0, 3.0], [2.0, np.nan, 3.0, 4.0]])).tolist() == [[2.0, 3.0]]


WINDOWS = "window_id long, file_id long, band int, col_off int, row_off int, width int, height int, cells array<double>"
FILES = """file_id long, tiff_type string, byte_order string, compression string, crs_norm string, extent struct<xmin:double,ymin:double,xmax:double,ymax:double>,
    cols int, rows int, band_count int, cell_width double, cell_height double, cell_type string, nodata double"""


def test_an_image_larger_than_memory_is_written_from_its_windows(spark, tmp_path):
    side = 400_000  # 1.3 TB as float64
    about = ("EPSG:3857", (0.0, -float(side), float(side), 0.0), side, side, 1, 1.0, 1.0, "uint8")
    files = spark.createDataFrame([(1, "BigTiff", "II", " Deflate", *about, None)], FILES)
    windows = spark.createDataFrame([(1, 1, 1, 1000, 511, 3, 2, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])], WINDOWS)
    written = geotiff_writer.write_images(files, windows, str(tmp_path)).first()
    content = (tmp_path / "1.tif").read_bytes()
    assert written.size_bytes == len(content)
    header = geotiff.header_of("1.tif", len(content), lambda size, at: content[at:at + size])
    stored = {n: (at, size) for n, (at, size) in enumerate(zip(header["block_offsets"], header["block_bytes"])) if size}
    across = -(-side // 512)
    assert list(stored) == [1, across + 1] and header["cell_type"] == "uint8"
    for (number, (at, size)), row, expected in zip(stored.items(), (511, 0), ([1, 2, 3], [4, 5, 6])):
        (_, _, _, cells), = geotiff._block_windows(header, number, content[at:at + size])
        assert cells[row, 488:491].tolist() == expected and cells.sum() == sum(expected)


@pytest.mark.parametrize("compression", ["none", "packbits"])
def test_written_windows_read_back_in_one_sample_type(spark, tmp_path, compression):
    about = ("EPSG:4326", (0.0, 0.0, 1.0, 1.0), 150, 100, 2, 0.5, 0.25, "int16", -9999.0)
    files = spark.createDataFrame([(7, "Tiff", "MM", compression, *about), (8, "Tiff", "II", compression, *about)], FILES)
    # Windows 1 and 2 overlap; window 3 needs a wider type than the other tiles of its file.
    rows = [(2, 7, 1, 0, 0, 100, 100, [2.0] * 10_000), (1, 7, 1, 50, 50, 100, 50, [1.0] * 5000), (3, 7, 2, 140, 90, 10, 10, [0.5] * 100)]
    geotiff_writer.write_images(files, spark.createDataFrame(rows, WINDOWS), str(tmp_path)).collect()
    expected = np.full((2, 100, 150), -9999.0)
    expected[0, :, :100], expected[0, 50:, 50:], expected[1, 90:, 140:] = 2, 1, 0.5
    header = geotiff.header_of("", 0, geotiff.open_ranges(f"{tmp_path}/7.tif"))
    assert header["cell_type"] == "float64"
    windows = geotiff.scan_windows(geotiff.scan_headers(spark, str(tmp_path))).collect()
    found = {8: np.zeros((2, 100, 150)), 7: np.zeros((2, 100, 150))}
    for w in windows:
        found[int(w.path[-5])][w.band - 1, w.row_off:w.row_off + w.height, w.col_off:w.col_off + w.width] = np.reshape(w.cells, (w.height, w.width))
    assert np.array_equal(found[7], expected) and (found[8] == -9999).all()
