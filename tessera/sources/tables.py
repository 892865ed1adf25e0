"""Declared schemas of the engine's input tables and their readers.

Sources are always read with a declared schema, so a changed or truncated
file fails loudly instead of being re-inferred, and only the projected
columns are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXTENT = T.StructType([
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
])

TAGS = T.MapType(T.StringType(), T.StringType())

RASTER_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("tiff_type", T.StringType()),
    T.StructField("byte_order", T.StringType()),
    T.StructField("compression", T.StringType()),
    T.StructField("color_space", T.IntegerType()),
    T.StructField("crs", T.StringType()),
    T.StructField("extent", EXTENT),
    T.StructField("cols", T.IntegerType()),
    T.StructField("rows", T.IntegerType()),
    T.StructField("band_count", T.IntegerType()),
    T.StructField("cell_width", T.DoubleType()),
    T.StructField("cell_height", T.DoubleType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("nodata", T.DoubleType()),
    T.StructField("head_tags", TAGS),
    T.StructField("band_tags", T.ArrayType(TAGS)),
    T.StructField("overviews", T.ArrayType(T.StructType([
        T.StructField("factor", T.IntegerType()),
        T.StructField("cols", T.IntegerType()),
        T.StructField("rows", T.IntegerType()),
    ]))),
    T.StructField("scanned_at", T.TimestampType()),
])

RASTER_WINDOWS = T.StructType([
    T.StructField("window_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("band", T.IntegerType()),
    T.StructField("col_off", T.IntegerType()),
    T.StructField("row_off", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.DoubleType())),
    T.StructField("read_at", T.TimestampType()),
])

PALETTE_ENTRIES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("rgba", T.LongType()),
])

TILE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("zoom", T.IntegerType()),
    T.StructField("tile_row", T.IntegerType()),
    T.StructField("tile_col", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

LAYER_TILES = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("zoom", T.IntegerType()),
    T.StructField("tile_col", T.IntegerType()),
    T.StructField("tile_row", T.IntegerType()),
    T.StructField("band", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("cells", T.ArrayType(T.DoubleType())),
    T.StructField("written_at", T.TimestampType()),
])

LAYER_CATALOG = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("zoom", T.IntegerType()),
    T.StructField("key_type", T.StringType()),
    T.StructField("value_type", T.StringType()),
    T.StructField("crs", T.StringType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("tile_size", T.IntegerType()),
    T.StructField("attributes", TAGS),
    T.StructField("written_at", T.TimestampType()),
])

SCHEMAS = {
    "raster_files": RASTER_FILES,
    "raster_windows": RASTER_WINDOWS,
    "palette_entries": PALETTE_ENTRIES,
    "tile_requests": TILE_REQUESTS,
    "layer_tiles": LAYER_TILES,
    "layer_catalog": LAYER_CATALOG,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The input tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        from tessera.session import ship_package

        ship_package(spark)
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
