"""Writing GeoTIFF files: single images from pixel windows, and cloud-optimised ones from stored tiles.

All image directories of a file come before its pixels, so a reader learns from
its first bytes where every block of every resolution lies.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import grid
from tessera.operators.pyramid import block_means
from tessera.session import broadcast_if_small, lazy_arrow_udf, ship_package, stored
from tessera.sources import geotiff as tiff

REDUCED_IMAGE = 254  # the tag that marks an overview, with value 1
FIELD_SIZES = {2: 1, 3: 2, 4: 4, 12: 8, 16: 8}
GEOGRAPHIC_CODES = ("EPSG:4326",)
COMPRESSION_CODES = {"none": 1, "lzw": 5, "deflate": 8, "packbits": 32773}
FORMAT_CODES = {"u": 1, "i": 2, "f": 3}
STRIP_BYTES = 8 << 10


def pack_bits(data: bytes) -> bytes:
    """PackBits: runs of three or more equal bytes are stored once, the rest as they are."""
    values = np.frombuffer(data, np.uint8)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1, [len(values)]]) if len(values) else np.zeros(1, np.int64)
    out, literal = bytearray(), bytearray()

    def flush() -> None:
        for at in range(0, len(literal), 128):
            out.append(len(literal[at:at + 128]) - 1)
            out.extend(literal[at:at + 128])
        literal.clear()

    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if end - start < 3:
            literal += data[start:end]
            continue
        flush()
        for at in range(start, end, 128):
            run = min(128, end - at)
            out += bytes([257 - run if run > 1 else 0, data[start]])
    flush()
    return bytes(out)


def pack_lzw(data: bytes) -> bytes:
    """TIFF's LZW, the reverse of ``geotiff.unpack_lzw``."""
    codes, held, bits, size = {}, 256, 9, 9  # begins with the code that clears the table
    out, text, following = bytearray(), b"", 258

    def put(code: int) -> None:
        nonlocal held, bits
        held, bits = held << size | code, bits + size
        while bits >= 8:
            bits -= 8
            out.append(held >> bits)
            held &= (1 << bits) - 1

    def code_of(text: bytes) -> int:
        return text[0] if len(text) == 1 else codes[text]

    for at in range(len(data)):
        longer = text + data[at:at + 1]
        if len(longer) == 1 or longer in codes:
            text = longer
            continue
        put(code_of(text))
        codes[longer] = following
        following += 1
        size = following.bit_length() if following < 4095 else 12
        if following == 4094:
            put(256)
            codes.clear()
            following, size = 258, 9
        text = data[at:at + 1]
    if text:
        put(code_of(text))
        size = min(12, (following + 1).bit_length())
    put(257)
    if bits:
        out.append(held << (8 - bits) & 255)
    return bytes(out)


PACK = {"none": bytes, "deflate": zlib.compress, "lzw": pack_lzw, "packbits": pack_bits}


def encode(images: list[np.ndarray], crs: str, xmin: float, ymax: float, cell_width: float, cell_height: float, nodata: float | None = None,
           compression: str = "deflate", byte_order: str = "II", big: bool = False, tile: int | None = None) -> bytes:
    """The bytes of a GeoTIFF file whose first image is followed by its overviews.

    Images are bands x rows x columns in the sample type to be stored. Without a
    ``tile`` size they are cut into strips.
    """
    order = {"II": "<", "MM": ">"}[byte_order]
    directories, blocks = [], []
    for number, image in enumerate(images):
        bands, rows, cols = image.shape
        high, wide = (tile, tile) if tile else (max(1, STRIP_BYTES // (cols * image.itemsize)), cols)
        packed = [PACK[compression](_padded(image[b, r:r + high, c:c + wide], tile).astype(image.dtype.newbyteorder(order)).tobytes())
                  for b in range(bands) for r in range(0, rows, high) for c in range(0, cols, wide)]
        tags = image_tags(image.shape, image.dtype, compression, tile, high, nodata)
        tags |= {REDUCED_IMAGE: (4, [1])} if number else place_tags(crs, xmin, ymax, cell_width, cell_height)
        directories.append((tags, list(map(len, packed))))
        blocks.append(packed)
    return b"".join([file_head(directories, byte_order, big), *(b for packed in blocks for b in packed)])


def image_tags(shape: tuple[int, int, int], kind: np.dtype, compression: str, tile: int | None, high: int, nodata: float | None) -> dict:
    """Tags of one image of bands x rows x columns, stored in tiles or in strips ``high`` rows high."""
    bands, rows, cols = shape
    tags = {tiff.WIDTH: (4, [cols]), tiff.LENGTH: (4, [rows]), tiff.BITS: (3, [kind.itemsize * 8] * bands),
            tiff.COMPRESSION: (3, [COMPRESSION_CODES[compression]]), tiff.PHOTOMETRIC: (3, [1]), tiff.SAMPLES: (3, [bands]),
            tiff.PLANAR: (3, [2 if bands > 1 else 1]), tiff.SAMPLE_FORMAT: (3, [FORMAT_CODES[kind.kind]] * bands)}
    tags |= {tiff.TILE_WIDTH: (4, [tile]), tiff.TILE_LENGTH: (4, [tile])} if tile else {tiff.ROWS_PER_STRIP: (4, [high])}
    return tags if nodata is None else tags | {tiff.NODATA: (2, list(repr(float(nodata)).encode() + b"\0"))}


def place_tags(crs: str, xmin: float, ymax: float, cell_width: float, cell_height: float) -> dict:
    """Tags that put an image on the map."""
    geographic = crs in GEOGRAPHIC_CODES
    keys = [1, 1, 0, 3, 1024, 0, 1, 2 if geographic else 1, 1025, 0, 1, 1,
            tiff.GEOGRAPHIC_KEY if geographic else tiff.PROJECTED_KEY, 0, 1, int(crs.split(":")[1])]
    return {tiff.PIXEL_SCALE: (12, [cell_width, cell_height, 0]), tiff.TIEPOINT: (12, [0, 0, 0, xmin, ymax, 0]), tiff.GEO_KEYS: (3, keys)}


def file_head(directories: list[tuple[dict, list[int]]], byte_order: str, big: bool) -> bytes:
    """All that comes before the pixels, from each image's tags and the sizes of its blocks; blocks of size 0 are left out."""
    order, word = {"II": "<", "MM": ">"}[byte_order], "u8" if big else "u4"
    long = 16 if big else 4
    at = 16 if big else 8
    places = [(tiff.TILE_OFFSETS, tiff.TILE_BYTES) if tiff.TILE_WIDTH in tags else (tiff.STRIP_OFFSETS, tiff.STRIP_BYTES) for tags, _ in directories]
    for (tags, sizes), (offsets, lengths) in zip(directories, places):
        tags |= {offsets: (long, sizes), lengths: (long, sizes)}
    lengths = [_directory_size(tags, big) for tags, _ in directories]
    place = at + sum(lengths)
    for (tags, sizes), (offsets, _) in zip(directories, places):
        starts = place + np.cumsum([0, *sizes])
        tags[offsets] = (long, np.where(np.array(sizes) > 0, starts[:-1], 0).tolist())
        place = int(starts[-1])
    out = [byte_order.encode(), np.array([43, 8, 0] if big else [42], order + "u2").tobytes(), np.array([at], order + word).tobytes()]
    for number, ((tags, _), length) in enumerate(zip(directories, lengths)):
        out.append(_directory(tags, at, at + length if number + 1 < len(lengths) else 0, order, big))
        at += length
    return b"".join(out)


def _padded(block: np.ndarray, tile: int | None) -> np.ndarray:
    return np.pad(block, [(0, tile - side) for side in block.shape]) if tile else block


def _directory_size(tags: dict, big: bool) -> int:
    count, entry, inline = (8, 20, 8) if big else (2, 12, 4)
    outside = [FIELD_SIZES[kind] * len(values) for kind, values in tags.values()]
    return count + entry * len(tags) + inline + sum(size + size % 2 for size in outside if size > inline) + (count + entry * len(tags) + inline) % 2


def _directory(tags: dict, at: int, following: int, order: str, big: bool) -> bytes:
    """One image directory at offset ``at``, the values that do not fit its entries behind it."""
    count, entry, inline, word = ("u8", 20, 8, "u8") if big else ("u2", 12, 4, "u4")
    head = np.dtype(count).itemsize + entry * len(tags) + inline
    entries, values, place = [np.array([len(tags)], order + count).tobytes()], [], at + head + head % 2
    for tag in sorted(tags):
        kind, content = tags[tag]
        data = np.array(content, order + {2: "u1"}.get(kind, tiff.FIELD_TYPES[kind])).tobytes()
        entries += [np.array([tag, kind], order + "u2").tobytes(), np.array([len(content)], order + word).tobytes()]
        if len(data) <= inline:
            entries.append(data.ljust(inline, b"\0"))
        else:
            entries.append(np.array([place], order + word).tobytes())
            values.append(data + b"\0" * (len(data) % 2))
            place += len(values[-1])
    return b"".join([*entries, np.array([following], order + word).tobytes(), b"\0" * (head % 2), *values])


def new_file(path: str) -> pa.NativeFile:
    """Open a file to write it from its start, over any that is there, on any file system that Arrow knows."""
    system, path = tiff.file_system(path)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path)


def put_file(path: str, content: bytes) -> None:
    """Write a whole file."""
    with new_file(path) as file:
        file.write(content)


#: Images of more pixels are stored in tiles of 512 pixels a side instead of 64, so that their lists of tiles stay short.
LARGE_IMAGE = 1 << 24
PART = "file_id long, band int, down int, across int, window_id long, x int, y int, width int, height int, cells array<double>"


def _cut_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """PART rows: what each window (file_id, band, window_id, col_off, row_off, width, height, side, cells) has in each tile."""
    names = [field.split()[0] for field in PART.split(", ")]
    for batch in batches:
        for *about, cells in zip(*batch.columns):
            file_id, band, window_id, col, row, width, height, side = (v.as_py() for v in about)
            cells = cells.values.to_numpy(zero_copy_only=False).reshape(height, width)
            parts = []
            for down in range(row // side, (row + height - 1) // side + 1):
                for across in range(col // side, (col + width - 1) // side + 1):
                    top, left = max(row, down * side), max(col, across * side)
                    part = cells[top - row:(down + 1) * side - row, left - col:(across + 1) * side - col]
                    parts.append((file_id, band, down, across, window_id, left - across * side, top - down * side, part.shape[1], part.shape[0], part.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (
                pa.int64(), *[pa.int32()] * 3, pa.int64(), *[pa.int32()] * 4, pa.list_(pa.float64())))], names)


def _holds(kind: str, values: np.ndarray) -> bool:
    """Whether a sample type keeps every value."""
    with np.errstate(invalid="ignore", over="ignore"):
        return np.array_equal(values.astype(kind).astype(np.float64), values, equal_nan=True)


@lazy_arrow_udf("struct<kind:string,content:binary>")
def _packed_tile(about: pa.Array, down: pa.Array, across: pa.Array, parts: pa.Array) -> pa.Array:
    """One tile, compressed, in its file's cell type or, where that cannot hold it, in float64."""
    out = []
    for file, down, across, found in zip(about.to_pylist(), down.to_pylist(), across.to_pylist(), parts):
        side = file["side"]
        tile = np.zeros((side, side))
        image = tile[:file["rows"] - down * side, :file["cols"] - across * side]
        image[:] = file["nodata"] or 0.0
        window_id, x, y, width, height, cells = found.values.flatten()
        places = zip(window_id.to_pylist(), x.to_pylist(), y.to_pylist(), width.to_pylist(), height.to_pylist(), cells)
        for _, left, top, wide, high, part in sorted(places, key=lambda p: -p[0]):
            image[top:top + high, left:left + wide] = part.values.to_numpy(zero_copy_only=False).reshape(high, wide)
        kind = file["cell_type"] if _holds(file["cell_type"], image) else "float64"
        out.append({"kind": kind, "content": PACK[file["compression"]](tile.astype(_ordered(kind, file)).tobytes())})
    return pa.array(out, pa.struct([("kind", pa.string()), ("content", pa.binary())]))


def _ordered(kind: str, file: dict) -> np.dtype:
    return np.dtype(kind).newbyteorder("<" if file["byte_order"] == "II" else ">")


@lazy_arrow_udf("string")
def _common_type(about: pa.Array, widened: pa.Array, tiles: pa.Array) -> pa.Array:
    """The sample type of a whole file: float64 if a tile needs it, or the filling of tiles that no window touches."""
    kinds = []
    for file, wide, found in zip(about.to_pylist(), widened.to_pylist(), tiles.to_pylist()):
        gaps = (found or 0) < file["band_count"] * -(-file["rows"] // file["side"]) * -(-file["cols"] // file["side"])
        fits = not wide and (not gaps or _holds(file["cell_type"], np.array([file["nodata"] or 0.0])))
        kinds.append(file["cell_type"] if fits else "float64")
    return pa.array(kinds, pa.string())


@lazy_arrow_udf("binary")
def _in_common_type(about: pa.Array, common: pa.Array, kind: pa.Array, content: pa.Array) -> pa.Array:
    """Packed tiles in the sample type of their file."""
    out = []
    for file, common, kind, content in zip(about.to_pylist(), common.to_pylist(), kind.to_pylist(), content.to_pylist()):
        if kind != common:
            samples = np.frombuffer(tiff.UNPACK[file["compression"]](content), _ordered(kind, file), file["side"] ** 2)
            content = PACK[file["compression"]](samples.astype(_ordered(common, file)).tobytes())
        out.append(content)
    return pa.array(out, pa.binary())


@lazy_arrow_udf("binary")
def _image_head(about: pa.Array, common: pa.Array, tiles: pa.Array) -> pa.Array:
    """What stands before the pixels of a file, from the numbers and sizes of its tiles."""
    heads = []
    for file, kind, found in zip(about.to_pylist(), common.to_pylist(), tiles):
        shape, side = (file["band_count"], file["rows"], file["cols"]), file["side"]
        sizes = np.zeros(shape[0] * -(-shape[1] // side) * -(-shape[2] // side), np.int64)
        if found.is_valid:
            number, size = found.values.flatten()
            sizes[number.to_numpy()] = size.to_numpy()
        tags = image_tags(shape, np.dtype(kind), file["compression"], side, side, file["nodata"])
        tags |= place_tags(file["crs_norm"], file["extent"]["xmin"], file["extent"]["ymax"], file["cell_width"], file["cell_height"])
        heads.append(file_head([(tags, sizes.tolist())], file["byte_order"], file["tiff_type"] == "BigTiff"))
    return pa.array(heads, pa.binary())


def write_images(files: DataFrame, windows: DataFrame, folder: str) -> DataFrame:
    """Write each file's windows as one GeoTIFF, ``{file_id}.tif``; returns file_id, path and size_bytes.

    ``files`` describes them by file_id, tiff_type, byte_order, compression, crs_norm,
    extent, cols, rows, band_count, cell_width, cell_height, cell_type and nodata. Where windows
    overlap the smallest window_id wins, and pixels in none hold NoData, or 0
    without one. Samples are float64 where the cell type cannot hold every value. Tiles are made
    by many tasks, those that no window touches are left out, and one task then
    appends a file's tiles to its head one by one, so no task holds an image.
    """
    ship_package(files.sparkSession)
    side = F.when(F.col("cols").cast("long") * F.col("rows") > LARGE_IMAGE, 512).otherwise(64).alias("side")
    about = files.select("file_id", F.struct(
        "tiff_type", "byte_order", F.lower(F.trim("compression")).alias("compression"), "crs_norm", "extent", "cols", "rows",
        "band_count", "cell_width", "cell_height", "cell_type", "nodata", side).alias("about"))
    known = broadcast_if_small(about)
    parts = (windows.select("file_id", "band", "window_id", "col_off", "row_off", "width", "height", "cells").join(known, "file_id")
             .select("file_id", "band", "window_id", "col_off", "row_off", "width", "height", "about.side", "cells").mapInArrow(_cut_to_tiles, PART))
    tile = ["file_id", "band", "down", "across"]
    tiles = parts.groupBy(*tile).agg(F.collect_list(F.struct("window_id", "x", "y", "width", "height", "cells")).alias("parts")).join(known, "file_id")
    high, wide = (F.ceil(F.col(f"about.{c}") / F.col("about.side")) for c in ("rows", "cols"))
    number = (((F.col("band") - 1) * high + F.col("down")) * wide + F.col("across")).alias("number")
    tiles = stored(tiles.select("file_id", number, _packed_tile(*[F.col(c) for c in ("about", "down", "across", "parts")]).alias("tile"))
                   .select("file_id", "number", "tile.*"), "image-tiles")
    found = tiles.join(known, "file_id").groupBy("file_id").agg(F.max(F.col("kind") != F.col("about.cell_type")).alias("widened"), F.count("*").alias("tiles"))
    common = stored(about.join(found, "file_id", "left").select("file_id", "about", _common_type(
        F.col("about"), F.col("widened"), F.col("tiles")).alias("common")), "image-types")
    tiles = tiles.join(broadcast_if_small(common), "file_id").select("file_id", "number", _in_common_type(
        *[F.col(c) for c in ("about", "common", "kind", "content")]).alias("content"))
    sizes = tiles.groupBy("file_id").agg(F.collect_list(F.struct("number", F.octet_length("content").cast("long").alias("size"))).alias("tiles"))
    heads = common.join(sizes, "file_id", "left").select("file_id", F.lit(-1).cast("long").alias("number"), _image_head(
        F.col("about"), F.col("common"), F.col("tiles")).alias("content"))

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, size, path, file = None, 0, "", None
        rows = (row for batch in batches for row in zip(*batch.columns))
        for file_id, _, content in itertools.chain(rows, [(None, None, None)]):
            following = file_id and file_id.as_py()
            if following != current or file_id is None:
                if file:
                    file.close()
                    yield pa.RecordBatch.from_pydict({"file_id": [current], "path": [path], "size_bytes": [size]})
                if file_id is None:
                    return
                current, size, path = following, 0, f"{folder}/{following}.tif"
                file = new_file(path)
            size += file.write(content.as_buffer())

    written = heads.unionByName(tiles).repartition("file_id").sortWithinPartitions("file_id", "number")
    return written.mapInArrow(append, "file_id long, path string, size_bytes long")


#: A cloud-optimised file joins this many tiles on each side, and so has three overviews down to one tile.
SPAN = 8


def cloud_optimised(level: DataFrame, folder: str) -> DataFrame:
    """Join each 8x8 tiles of one stored level into a GeoTIFF with overviews, and write it below ``folder``.

    ``level`` has layer, zoom (3 or more), tile_col, tile_row, band and cells, of which band 1 is
    used. Returns zoom (three less), tile_col, tile_row, path below ``folder``, tiles (how many
    were stored) and content. Files are rewritten under the same names.
    """
    ship_package(level.sparkSession)
    T = grid.TILE_SIZE

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                layer, zoom, col, row, _ = (c[at].as_py() for c in batch.columns)
                image = np.full((SPAN * T, SPAN * T), np.nan)
                places, cells = batch.column("tiles")[at].values.flatten()
                for n, place in enumerate(places.to_pylist()):
                    top, left = place // SPAN * T, place % SPAN * T
                    image[top:top + T, left:left + T] = cells[n].values.to_numpy(zero_copy_only=False).reshape(T, T)
                images = [image]
                while len(images[-1]) > T:
                    images.append(block_means(images[-1]))
                images, nodata = _with_nodata(images)
                size = 2 * grid.HALF_WORLD / 2 ** zoom
                content = encode([i[None] for i in images], "EPSG:3857", col * size - grid.HALF_WORLD, grid.HALF_WORLD - row * size,
                                 size / (SPAN * T), size / (SPAN * T), nodata, tile=T)
                path = f"{layer}/{zoom}-{col}-{row}.tif"
                put_file(f"{folder}/{path}", content)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                    (zoom, col, row, path, len(places), content), (pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.binary()))], names)

    names = ["zoom", "tile_col", "tile_row", "path", "tiles", "content"]
    place = (F.col("tile_row") % SPAN * SPAN + F.col("tile_col") % SPAN).alias("place")
    groups = level.where("band = 1").groupBy("layer", (F.col("zoom") - 3).alias("zoom"), F.shiftright("tile_col", 3).alias("tile_col"),
                                             F.shiftright("tile_row", 3).alias("tile_row")).agg(F.collect_list(F.struct(place, "cells")).alias("tiles"))
    return groups.mapInArrow(build, "zoom int, tile_col int, tile_row int, path string, tiles int, content binary")


def _with_nodata(images: list[np.ndarray]) -> tuple[list[np.ndarray], float]:
    """The images in 16-bit integers if their values allow, else in doubles, gaps filled with a value that none of them has."""
    values = np.concatenate([i[~np.isnan(i)] for i in images])
    small = not len(values) or (values.min() > -32768 and values.max() < 32768 and np.array_equal(values, np.floor(values)))
    nodata = -32768.0 if small else float(np.finfo(np.float64).min)
    return [np.where(np.isnan(i), nodata, i).astype(np.int16 if small else np.float64) for i in images], nodata
