"""Jobs over stored layers: compaction, the partitioned store, audits, pyramids, rendering.

Jobs that write build their store in a new folder under the session's
checkpoint root and return what they read back from it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog as cat
from tessera.operators import pyramid
from tessera.operators.render import render_jpeg as add_jpeg
from tessera.operators.render import ramp_tile
from tessera.operators.render import render_png as add_png
from tessera.operators.resample import buffer_tiles as add_border
from tessera.plans import export
from tessera.session import broadcast_if_small, run_folder
from tessera.sources.geotiff_writer import cloud_optimised
from tessera.sources.tables import Tables

LEVEL = ["layer", "zoom"]


def compact_layer_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return cat.compact_tiles(Tables(spark, folder).layer_tiles)


def write_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Persist catalogued levels into a new store; returns the written level summary."""
    t = Tables(spark, folder)
    return cat.write_layer(t.layer_tiles, t.layer_catalog, run_folder(spark, "store"))


def stored_level(spark: SparkSession, folder: str, layer: str, zoom: int) -> str:
    """Write one catalogued level of the folder to a fresh store and return its path."""
    t = Tables(spark, folder)
    store = run_folder(spark, "store")
    level = (F.col("layer") == layer) & (F.col("zoom") == zoom)
    cat.write_layer(t.layer_tiles.where(level), t.layer_catalog.where(level), store)
    return store


def read_layer(spark: SparkSession, folder: str, layer: str = "coast_basemap", zoom: int = 14,
               bounds: tuple[int, int, int, int] | None = None) -> DataFrame:
    """Store one catalogued level and read it back by partition pruning."""
    return cat.read_layer(spark, stored_level(spark, folder, layer, zoom), layer, zoom, bounds)


def layer_headers(spark: SparkSession, folder: str) -> DataFrame:
    return cat.layer_headers(Tables(spark, folder).layer_catalog)


def layer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return cat.layer_attributes(Tables(spark, folder).layer_catalog)


def first_tile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.first_tiles(cat.compact_tiles(t.layer_tiles), t.layer_catalog)


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.catalog_audit(t.layer_tiles, t.layer_catalog)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.coverage_gaps(cat.compact_tiles(t.layer_tiles), t.layer_catalog)


def layer_cell_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return cat.cell_statistics(cat.compact_tiles(Tables(spark, folder).layer_tiles))


def cluster_zorder(spark: SparkSession, folder: str) -> DataFrame:
    """Store every level's tiles in Morton order; returns the keys with their z_index."""
    t = Tables(spark, folder)
    store = run_folder(spark, "zorder")
    cat.write_tiles(cat.compact_tiles(t.layer_tiles), store)
    stored = cat.read_store_tiles(spark, store)
    return cat.with_z_index(stored.select("layer", "zoom", "tile_col", "tile_row").distinct()).select(
        "layer", "zoom", "tile_col", "tile_row", "z_index")


def buffer_tiles(spark: SparkSession, folder: str, pad: int = 1) -> DataFrame:
    return add_border(cat.compact_tiles(Tables(spark, folder).layer_tiles), pad)


def level_attributes(level: DataFrame) -> DataFrame:
    """Catalog rows for built levels, with JSON attributes computed from their tiles."""
    s = level.groupBy(*LEVEL).agg(
        F.first("cell_type").alias("cell_type"), F.count("*").alias("tiles"),
        F.min("tile_col").alias("min_col"), F.max("tile_col").alias("max_col"),
        F.min("tile_row").alias("min_row"), F.max("tile_row").alias("max_row"))
    header = F.to_json(F.struct(F.lit("parquet").alias("format"), F.lit("SpatialKey").alias("keyClass"),
                                F.lit("Tile").alias("valueClass")))
    metadata = F.to_json(F.struct(F.lit("EPSG:3857").alias("crs"), "cell_type",
                                  F.struct("min_col", "max_col", "min_row", "max_row").alias("bounds")))
    key_index = F.to_json(F.struct(F.lit("zorder").alias("type")))
    schema = F.lit(json.dumps({"key": ["tile_col", "tile_row"], "value": "cells"}))
    attrs = F.create_map(F.lit("header"), header, F.lit("metadata"), metadata,
                         F.lit("keyIndex"), key_index, F.lit("schema"), schema)
    return s.select(*LEVEL, F.lit("SpatialKey").alias("key_type"), F.lit("Tile").alias("value_type"),
                    F.lit("EPSG:3857").alias("crs"), "cell_type", F.lit(256).alias("tile_size"),
                    attrs.alias("attributes"), F.current_timestamp().alias("written_at"))


def persist_level(store: str):
    """A ``persist`` callback for pyramid builds: tiles first, then the level's catalog row."""
    def persist(level: DataFrame, zoom: int) -> DataFrame:
        spark = level.sparkSession
        cat.write_tiles(level.withColumn("written_at", F.current_timestamp()), store)
        back = cat.read_store_tiles(spark, store).where(F.col("zoom") == zoom)
        cat.write_catalog(level_attributes(back), store)
        return back.select(*pyramid.LEVEL_COLUMNS)
    return persist


def build_store_pyramid(tiles: DataFrame, catalog: DataFrame, store: str, min_zoom: int = 0) -> list[DataFrame]:
    """Pyramid of every catalogued level's stored tiles, written level by level into ``store``."""
    base = cat.catalogued_tiles(tiles, catalog).select(*pyramid.LEVEL_COLUMNS)
    return pyramid.build_levels(base, min_zoom, persist_level(store))


def build_pyramid(spark: SparkSession, folder: str, min_zoom: int = 0) -> DataFrame:
    t = Tables(spark, folder)
    store = run_folder(spark, "pyramid")
    levels = build_store_pyramid(t.layer_tiles, t.layer_catalog, store, min_zoom)
    if not levels:
        return pyramid.tile_stats(t.layer_tiles.select(*pyramid.LEVEL_COLUMNS).limit(0))
    return pyramid.tile_stats(cat.read_store_tiles(spark, store))


def apply_color_ramp(spark: SparkSession, folder: str, steps: int = 16) -> DataFrame:
    """Classify stored cells on a white-to-black ramp between each level's min and max."""
    stored = cat.compact_tiles(Tables(spark, folder).layer_tiles)
    bounds = stored.groupBy(*LEVEL).agg(F.min(F.array_min("cells")).alias("_lo"),
                                        F.max(F.array_max("cells")).alias("_hi"))
    j = stored.join(broadcast_if_small(bounds), LEVEL)
    return j.select("layer", "zoom", "tile_col", "tile_row",
                    ramp_tile(F.col("cells"), F.col("_lo"), F.col("_hi"), steps).alias("rgba"))


def render_png(spark: SparkSession, folder: str) -> DataFrame:
    """Greyscale PNGs of all stored tiles and palette PNGs of landcover at zoom 15."""
    from tessera.plans.tiling_jobs import palette_tiles
    from tessera.operators.render import render_palette_png

    stored = add_png(cat.compact_tiles(Tables(spark, folder).layer_tiles))
    grey = stored.select("layer", "zoom", "tile_col", "tile_row", "media_type", "image")
    pal = render_palette_png(palette_tiles(spark, folder, "landcover", 15)).select(
        "layer", "zoom", "tile_col", "tile_row", "media_type", "image")
    return grey.unionByName(pal)


def render_jpeg(spark: SparkSession, folder: str) -> DataFrame:
    stored = add_jpeg(cat.compact_tiles(Tables(spark, folder).layer_tiles))
    return stored.select("layer", "zoom", "tile_col", "tile_row", "media_type", "image")


def export_images(spark: SparkSession, folder: str, layer: str = "coast_basemap", zoom: int = 14,
                      template: str = "{layer}/{z}-{x}-{y}.png", out: str | None = None) -> DataFrame:
    """PNG files of one stored level under a path template, with a manifest."""
    out = out or run_folder(spark, "export")
    stored = cat.compact_tiles(Tables(spark, folder).layer_tiles).where(
        (F.col("layer") == layer) & (F.col("zoom") == zoom))
    images = add_png(stored).withColumn("path", export.template_path(template))
    keep = ["layer", "zoom", "tile_col", "tile_row"]
    return export.export_images(images, keep, f"{out}/files")


def export_layer_images(spark: SparkSession, folder: str, layer: str = "coast_basemap",
                        template: str = "{layer}/{z}-{x}-{y}.png", out: str | None = None) -> DataFrame:
    """Build the layer's missing coarser levels, then write one PNG per tile and zoom."""
    t = Tables(spark, folder)
    out, store = out or run_folder(spark, "layer-export"), run_folder(spark, "pyramid")
    tiles = t.layer_tiles.where(F.col("layer") == layer)
    catalog = t.layer_catalog.where(F.col("layer") == layer)
    everything = cat.catalogued_tiles(tiles, catalog).select(*pyramid.LEVEL_COLUMNS)
    if build_store_pyramid(tiles, catalog, store):
        everything = everything.unionByName(cat.read_store_tiles(spark, store).select(*pyramid.LEVEL_COLUMNS))
    images = add_png(everything).withColumn("path", export.template_path(template))
    keep = ["layer", "zoom", "tile_col", "tile_row"]
    return export.export_images(images, keep, f"{out}/files")


def read_back_layer(spark: SparkSession, folder: str, layer: str = "coast_basemap", zoom: int = 14) -> DataFrame:
    """Header, attribute names and a PNG preview of the first tile of one stored level."""
    store = stored_level(spark, folder, layer, zoom)
    catalog = cat.read_store_catalog(spark, store).where((F.col("layer") == layer) & (F.col("zoom") == zoom))
    tiles = cat.read_store_tiles(spark, store).where((F.col("layer") == layer) & (F.col("zoom") == zoom))
    first = cat.first_tiles(tiles, catalog).withColumn("width", F.lit(256)).withColumn("height", F.lit(256))
    preview = add_png(first).select(*LEVEL, "tile_col", "tile_row", "image")
    head = catalog.select(*LEVEL, "key_type", "value_type",
                          F.array_sort(F.map_keys("attributes")).alias("attribute_names"))
    out = head.join(preview, LEVEL, "left").select(
        *LEVEL, "key_type", "value_type", "attribute_names", "tile_col", "tile_row", "image")
    preview_dir = run_folder(spark, "preview")
    out.write.mode("errorifexists").parquet(f"{preview_dir}/row")
    row = spark.read.parquet(f"{preview_dir}/row")
    files = export.write_files(row.where(F.col("image").isNotNull()).withColumn(
        "path", F.format_string("%s-%d-first.png", F.col("layer"), F.col("zoom"))), preview_dir)
    files.write.mode("errorifexists").parquet(f"{preview_dir}/manifest")
    return row


# Reference SQL (DuckDB over the input tables as views) for the jobs above.
LAYER_HEADERS_SQL = """
SELECT layer, zoom, key_type, value_type, crs, cell_type, tile_size FROM layer_catalog
"""

LAYER_ATTRIBUTES_SQL = """
SELECT layer, zoom, e.key AS name, CAST(length(e.value) AS INTEGER) AS value_chars
FROM (SELECT layer, zoom, unnest(map_entries(attributes)) AS e FROM layer_catalog)
"""

CLUSTER_ZORDER_SQL = """
SELECT layer, zoom, tile_col, tile_row,
       (SELECT CAST(sum((((CAST(tile_col AS BIGINT) >> k) & 1) << (2 * k))
                        + (((CAST(tile_row AS BIGINT) >> k) & 1) << (2 * k + 1))) AS BIGINT)
        FROM range(0, 31) t(k)) AS z_index
FROM (SELECT DISTINCT layer, zoom, tile_col, tile_row FROM layer_tiles)
"""

_STORED_TILES_CTE = """
stored AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY layer, zoom, tile_col, tile_row, band ORDER BY written_at DESC) AS rn
        FROM layer_tiles) WHERE rn = 1
)"""

CATALOG_AUDIT_SQL = "WITH " + _STORED_TILES_CTE + """,
cat AS (SELECT layer, zoom, any_value(cell_type) AS cell_type FROM layer_catalog GROUP BY layer, zoom),
levels AS (SELECT layer, zoom FROM cat UNION SELECT layer, zoom FROM layer_tiles),
keys AS (SELECT layer, zoom, tile_col, tile_row, band, count(*) AS n FROM layer_tiles GROUP BY ALL),
kstat AS (SELECT layer, zoom, count(*) AS tiles, count(*) FILTER (WHERE n > 1) AS rewritten_keys FROM keys GROUP BY ALL),
tstat AS (
    SELECT s.layer, s.zoom,
           count(*) FILTER (WHERE list_count(s.cells) = 0) AS null_tiles,
           count(*) FILTER (WHERE c.cell_type IS NOT NULL AND s.cell_type <> c.cell_type) AS type_mismatches
    FROM stored s LEFT JOIN cat c ON c.layer = s.layer AND c.zoom = s.zoom GROUP BY ALL
)
SELECT l.layer, l.zoom, c.layer IS NOT NULL AS in_catalog, coalesce(k.tiles, 0) AS tiles,
       coalesce(k.rewritten_keys, 0) AS rewritten_keys, coalesce(t.null_tiles, 0) AS null_tiles,
       CASE WHEN c.layer IS NOT NULL THEN coalesce(t.type_mismatches, 0) END AS type_mismatches,
       CASE WHEN c.layer IS NULL THEN 'uncatalogued' WHEN coalesce(k.tiles, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM levels l
LEFT JOIN cat c ON c.layer = l.layer AND c.zoom = l.zoom
LEFT JOIN kstat k ON k.layer = l.layer AND k.zoom = l.zoom
LEFT JOIN tstat t ON t.layer = l.layer AND t.zoom = l.zoom
"""

LAYER_CELL_STATISTICS_SQL = "WITH " + _STORED_TILES_CTE + """,
c AS (SELECT layer, zoom, band, tile_col, tile_row, unnest(cells) AS v FROM stored)
SELECT layer, zoom, band, count(DISTINCT (tile_col, tile_row)) AS tiles, count(v) AS data_cells,
       count(*) - count(v) AS null_cells, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM c GROUP BY layer, zoom, band
"""

COVERAGE_GAPS_SQL = "WITH " + _STORED_TILES_CTE + """,
s AS (SELECT * FROM stored WHERE (layer, zoom) IN (SELECT (layer, zoom) FROM layer_catalog)),
keys AS (SELECT layer, zoom, tile_col, tile_row, bool_and(list_count(cells) = 0) AS empty FROM s GROUP BY ALL),
rng AS (SELECT layer, zoom, min(tile_col) AS c0, max(tile_col) AS c1, min(tile_row) AS r0, max(tile_row) AS r1
        FROM keys GROUP BY ALL),
grid AS (SELECT layer, zoom, CAST(c AS INTEGER) AS tile_col, CAST(r AS INTEGER) AS tile_row
         FROM rng, range(c0, c1 + 1) t1(c), range(r0, r1 + 1) t2(r))
SELECT g.layer, g.zoom, g.tile_col, g.tile_row, 'missing' AS gap FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.layer = g.layer AND k.zoom = g.zoom
                  AND k.tile_col = g.tile_col AND k.tile_row = g.tile_row)
UNION ALL
SELECT layer, zoom, tile_col, tile_row, 'all_null' AS gap FROM keys WHERE empty
"""


def write_cog_layer(spark: SparkSession, folder: str, layer: str = "coast_basemap", zoom: int = 14, output: str | None = None) -> DataFrame:
    """One level of a store as cloud-optimised GeoTIFFs of 8x8 tiles, which desktop tools can open."""
    tables, store = Tables(spark, folder), run_folder(spark, "store")
    cat.write_layer(tables.layer_tiles, tables.layer_catalog, store)
    return cloud_optimised(cat.read_layer(spark, store, layer, zoom), output or run_folder(spark, "cog"))
