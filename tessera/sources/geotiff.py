"""Folders of GeoTIFF files as DataFrames of headers and pixel windows.

Spark lists the folder. Headers are read by small range reads, one row per
file with the place of every compressed block in it. The blocks are then dealt
out in pieces, so a large file is decoded by many tasks, each of which reads only
its own byte ranges. Classic TIFF and BigTIFF, either byte order, strips and
tiles, interleaved and separate bands are read; compression may be none, deflate,
LZW or PackBits.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tiling import cell_sums
from tessera.session import ship_package

#: Decoded bytes that one piece of a file holds, about.
PIECE_BYTES = 4 << 20

# Tag numbers of TIFF 6.0 and GeoTIFF that are read.
WIDTH, LENGTH, BITS, COMPRESSION, PHOTOMETRIC = 256, 257, 258, 259, 262
STRIP_OFFSETS, SAMPLES, ROWS_PER_STRIP, STRIP_BYTES, PLANAR, PREDICTOR = 273, 277, 278, 279, 284, 317
TILE_WIDTH, TILE_LENGTH, TILE_OFFSETS, TILE_BYTES, SAMPLE_FORMAT = 322, 323, 324, 325, 339
PIXEL_SCALE, TIEPOINT, GEO_KEYS, NODATA = 33550, 33922, 34735, 42113
# GeoTIFF keys that hold an EPSG code: of a geographic and of a projected system.
GEOGRAPHIC_KEY, PROJECTED_KEY = 2048, 3072

# NumPy types of TIFF field types; rationals are not needed.
FIELD_TYPES = {1: "u1", 2: "S1", 3: "u2", 4: "u4", 6: "i1", 7: "u1", 8: "i2", 9: "i4", 11: "f4", 12: "f8", 13: "u4", 16: "u8", 17: "i8", 18: "u8"}
COMPRESSIONS = {1: "none", 5: "lzw", 7: "jpeg", 8: "deflate", 32773: "packbits", 32946: "deflate"}
SAMPLE_FORMATS = {1: "uint", 2: "int", 3: "float"}

HEADER = """path string, size_bytes long, tiff_type string, byte_order string, compression string, color_space int, crs string,
    extent struct<xmin:double,ymin:double,xmax:double,ymax:double>, cols int, rows int, cell_width double, cell_height double,
    band_count int, cell_type string, nodata double, interleaved boolean, predictor int, block_width int, block_height int,
    block_offsets array<long>, block_bytes array<long>"""


def read_directory(read: Callable[[int, int], bytes]) -> tuple[str, bool, dict[int, np.ndarray]]:
    """Byte order, whether it is a BigTIFF, and the tags of a file's first image; ``read`` takes a size and an offset."""
    head = read(16, 0)
    order = {b"II": "<", b"MM": ">"}[head[:2]]
    big = np.frombuffer(head, order + "u2", 1, 2)[0] == 43
    at = int(np.frombuffer(head, order + ("u8" if big else "u4"), 1, 8 if big else 4)[0])
    word, entry = ("u8", 20) if big else ("u4", 12)
    counter = np.dtype(order + ("u8" if big else "u2"))
    number = int(np.frombuffer(read(counter.itemsize, at), counter)[0])
    fields = np.frombuffer(read(number * entry, at + counter.itemsize), np.dtype(
        [("tag", order + "u2"), ("type", order + "u2"), ("count", order + word), ("value", f"V{np.dtype(word).itemsize}")]))
    tags = {}
    for tag, kind, count, value in fields.tolist():
        if kind in FIELD_TYPES:
            dtype = np.dtype(order + FIELD_TYPES[kind])
            if count * dtype.itemsize > len(value):
                value = read(count * dtype.itemsize, int(np.frombuffer(value, order + word)[0]))
            tags[tag] = np.frombuffer(value, dtype, count)
    return order, big, tags


def header_of(path: str, size: int, read: Callable[[int, int], bytes]) -> dict:
    """One HEADER row. What a file does not say is null; without a place on the map it has no extent."""
    order, big, tags = read_directory(read)

    def first(tag: int, default: int | None = None) -> int | None:
        return int(tags[tag][0]) if tag in tags else default

    cols, rows, bands = first(WIDTH), first(LENGTH), first(SAMPLES, 1)
    tiled = TILE_OFFSETS in tags
    keys = tags.get(GEO_KEYS, np.zeros(4, "u2")).reshape(-1, 4)[1:].tolist()
    codes = {key: value for key, place, _, value in keys if place == 0}
    epsg = codes.get(PROJECTED_KEY, codes.get(GEOGRAPHIC_KEY))
    header = {
        "path": path, "size_bytes": size, "tiff_type": "BigTiff" if big else "Tiff", "byte_order": "II" if order == "<" else "MM",
        "compression": COMPRESSIONS.get(first(COMPRESSION, 1), "unknown"), "color_space": first(PHOTOMETRIC), "crs": epsg and f"EPSG:{epsg}",
        "cols": cols, "rows": rows, "band_count": bands, "cell_type": f"{SAMPLE_FORMATS.get(first(SAMPLE_FORMAT, 1), 'unknown')}{first(BITS, 1)}",
        "nodata": float(b"".join(tags[NODATA].tolist())) if NODATA in tags else None,
        "interleaved": first(PLANAR, 1) == 1, "predictor": first(PREDICTOR, 1),
        "block_width": first(TILE_WIDTH) if tiled else cols, "block_height": first(TILE_LENGTH) if tiled else min(first(ROWS_PER_STRIP, rows), rows),
        "block_offsets": tags[TILE_OFFSETS if tiled else STRIP_OFFSETS].tolist(), "block_bytes": tags[TILE_BYTES if tiled else STRIP_BYTES].tolist()}
    if PIXEL_SCALE in tags and TIEPOINT in tags:
        (width, height), (col, row, _, x, y) = tags[PIXEL_SCALE][:2].tolist(), tags[TIEPOINT][:5].tolist()
        xmin, ymax = x - col * width, y + row * height
        header |= {"cell_width": width, "cell_height": height,
                   "extent": {"xmin": xmin, "ymin": ymax - rows * height, "xmax": xmin + cols * width, "ymax": ymax}}
    return header


def unpack_bits(data: bytes) -> bytes:
    """PackBits: a length byte is followed by that many literal bytes or by one to repeat."""
    out, at = bytearray(), 0
    while at < len(data):
        length = data[at]
        if length < 128:
            out += data[at + 1:at + length + 2]
            at += length + 2
        else:
            if length > 128:
                out += data[at + 1:at + 2] * (257 - length)
            at += 2 if length > 128 else 1
    return bytes(out)


def unpack_lzw(data: bytes) -> bytes:
    """TIFF's LZW: codes from the high bit on, 256 clears the table, 257 ends, and codes grow one entry early."""
    single = [bytes([n]) for n in range(256)] + [b"", b""]
    table, out, before = list(single), [], b""
    held = bits = 0
    size = 9
    for byte in data:
        held, bits = held << 8 | byte, bits + 8
        if bits < size:
            continue
        bits -= size
        code = held >> bits
        held &= (1 << bits) - 1
        if code == 257:
            break
        if code == 256:
            table, size, before = list(single), 9, b""
            continue
        text = table[code] if code < len(table) else before + before[:1]
        out.append(text)
        if before:
            table.append(before + text[:1])
            size = min(12, max(9, (len(table) + 1).bit_length()))
        before = text
    return b"".join(out)


UNPACK = {"none": bytes, "deflate": zlib.decompress, "lzw": unpack_lzw, "packbits": unpack_bits}


def block_samples(data: bytes, header: dict, height: int) -> np.ndarray:
    """The samples of one block as rows x columns x bands, ``height`` rows of them."""
    bands = header["band_count"] if header["interleaved"] else 1
    kind = np.dtype(header["cell_type"]).newbyteorder("<" if header["byte_order"] == "II" else ">")
    shape = height, header["block_width"], bands
    samples = np.frombuffer(UNPACK[header["compression"]](data), kind, int(np.prod(shape))).reshape(shape)
    if header["predictor"] == 2:  # each sample is stored as the difference from its left neighbour
        samples = np.cumsum(samples, axis=1, dtype=kind.newbyteorder("="))
    elif header["predictor"] != 1:
        raise ValueError(f"{header['path']}: predictor {header['predictor']} is not supported")
    return samples


def file_system(path: str):
    """The Arrow file system that a path or URI names, and the path in it."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(quote(path, safe=":/@"))


def open_ranges(path: str) -> Callable[[int, int], bytes]:
    """A function that reads a size at an offset of a file."""
    system, path = file_system(path)
    return system.open_input_file(path).read_at


def scan_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``.tif`` or ``.tiff`` file below ``folder``, as HEADER says. No pixel is read."""
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", F.col("length"))
             .where(F.lower("path").rlike(r"\.tiff?$")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_pylist([header_of(path, size, open_ranges(path))], schema)

    schema = _arrow_schema(spark, HEADER)
    return files.mapInArrow(read, HEADER)


def scan_windows(headers: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The pixels of scanned files, one window per block and band.

    Adds band (from 1), col_off, row_off, width, height and cells, row by row
    as stored, to the columns that describe each file. Blocks that a file leaves out hold its NoData
    value, or 0 without one.
    """
    ship_package(headers.sparkSession)
    blocks = F.size("block_offsets")
    # A block is decoded whole, so at least one goes into each piece.
    per_piece = F.greatest(F.floor(F.lit(piece_bytes) / (F.col("block_width").cast("long") * F.col("block_height") * 8)), F.lit(1)).cast("int")
    def piece(first):
        return F.struct(first.alias("first_block"), *[F.slice(c, first + 1, per_piece).alias(c) for c in ("block_offsets", "block_bytes")])

    # Each piece gets its own part of the lists of blocks, which are long in a large file.
    pieces = headers.select(*[c for c in headers.columns if c not in ("block_offsets", "block_bytes")],
                            F.inline(F.transform(F.sequence(F.lit(0), blocks - 1, per_piece), piece)))
    described = [c for c in headers.columns if c not in ("block_offsets", "block_bytes", "interleaved", "predictor", "block_width", "block_height")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in enumerate(batch.to_pylist()):
                read, about = open_ranges(piece["path"]), batch.slice(at, 1).select(described)
                for number, (offset, size) in enumerate(zip(piece["block_offsets"], piece["block_bytes"]), piece["first_block"]):
                    for band, col, row, cells in _block_windows(piece, number, read(size, offset) if size else None):
                        window = [pa.array([n], pa.int32()) for n in (band, col, row, cells.shape[1], cells.shape[0])]
                        values = pa.ListArray.from_arrays(pa.array([0, cells.size], pa.int32()), pa.array(cells.ravel()))
                        yield pa.RecordBatch.from_arrays([*about.columns, *window, values], [*described, *WINDOW, "cells"])

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in headers.select(described).schema]
    # A fixed number of tasks: Spark would join pieces that are small only until they are read.
    tasks = int(headers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pieces.repartition(tasks, "path", "first_block").mapInArrow(decode, ", ".join([*fields, *(f"{c} int" for c in WINDOW), "cells array<double>"]))


WINDOW = ["band", "col_off", "row_off", "width", "height"]


def _block_windows(header: dict, number: int, data: bytes | None) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Band, column, row and cells of what one block holds, cut at the edges of the image."""
    across, down = (-(-header[side] // header[block]) for side, block in (("cols", "block_width"), ("rows", "block_height")))
    plane, place = divmod(number, across * down)
    row, col = place // across * header["block_height"], place % across * header["block_width"]
    height, width = min(header["block_height"], header["rows"] - row), min(header["block_width"], header["cols"] - col)
    whole = header["block_height"] if header["block_width"] < header["cols"] or across > 1 else height  # the last strip is short, tiles are not
    if data is None:
        samples = np.full((height, width, header["band_count"] if header["interleaved"] else 1), header["nodata"] or 0.0)
    else:
        samples = block_samples(data, header, whole)
    for band in range(samples.shape[2]):
        yield (band if header["interleaved"] else plane) + 1, col, row, samples[:height, :width, band].astype(np.float64)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], ddl).schema)


def band_sums(windows: DataFrame) -> DataFrame:
    """One row per file and band: its header, and the number, sum and checksum of its data cells.

    Data cells are neither NaN nor NoData. The checksum weighs each by its
    place in the band, counted row by row from 1, so it tells moved cells too.
    """
    about = [c for c in windows.columns if c not in (*WINDOW, "cells")]
    summed = windows.withColumn("_s", cell_sums(*[F.col(c) for c in ("cells", "nodata", "col_off", "row_off", "width", "cols")]))
    rest = [c for c in about if c != "path"]
    return summed.groupBy("path", "band").agg(*[F.first(c).alias(c) for c in rest], F.sum("_s.n").alias("data_cells"),
                                              F.sum("_s.total").alias("value_sum"), F.sum("_s.weighed").alias("checksum"))
