"""Jobs over scanned GeoTIFF headers and windows: validation, scans, descriptions.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; jobs whose contract includes writing a table do so in a
new folder under the session's checkpoint root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import grid
from tessera.functions import cells as cellfn
from tessera.session import run_folder
from tessera.sources import scan
from tessera.sources.tables import Tables
from tessera.sources.validate import GEOGRAPHIC, RASTER_CHECKS_CTE, check_rasters, check_windows, usable_windows


def validate_rasters(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted headers to a clean table and rejected ones to quarantine."""
    t = Tables(spark, folder)
    checked = check_rasters(t.raster_files)
    out = run_folder(spark, "rasters")
    checked.where("accepted").drop("accepted", "reason").write.mode("errorifexists").parquet(f"{out}/accepted")
    checked.where(~F.col("accepted")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/accepted").select(
        "file_id", "layer", "crs_norm", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out}/quarantine").select("file_id", "layer", "crs_norm", "accepted", "reason")
    return clean.unionByName(bad)


def validate_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every window; unusable ones go to a quarantine table with their reason."""
    t = Tables(spark, folder)
    checked = check_windows(t.raster_windows, t.raster_files)
    out = run_folder(spark, "windows")
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    bad_ids = result.where(~F.col("usable")).select("window_id", "reason")
    t.raster_windows.join(bad_ids, "window_id").write.mode("errorifexists").parquet(f"{out}/quarantine")
    return result.select("window_id", "file_id", "usable", "reason")


def raster_info(spark: SparkSession, folder: str) -> DataFrame:
    return scan.raster_info(Tables(spark, folder).raster_files)


def raster_tags(spark: SparkSession, folder: str) -> DataFrame:
    return scan.raster_tags(Tables(spark, folder).raster_files)


def raster_palettes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scan.raster_palettes(t.palette_entries, t.raster_files)


def label_color_space(spark: SparkSession, folder: str) -> DataFrame:
    return scan.label_color_space(Tables(spark, folder).raster_files)


def select_overview(spark: SparkSession, folder: str, factor: int = 2) -> DataFrame:
    return scan.select_overview(Tables(spark, folder).raster_files, factor)


def inspect_rasters(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scan.inspect_rasters(t.raster_files, t.palette_entries)


def read_rasters(spark: SparkSession, folder: str, layer: str = "landcover") -> DataFrame:
    t = Tables(spark, folder)
    return scan.read_rasters(t.raster_windows, t.raster_files, layer)


def read_multiband(spark: SparkSession, folder: str, layer: str = "harbor_ortho") -> DataFrame:
    t = Tables(spark, folder)
    return scan.read_multiband(t.raster_windows, t.raster_files, layer)


def select_band(spark: SparkSession, folder: str, layer: str = "harbor_ortho", band: int = 2) -> DataFrame:
    mb = read_multiband(spark, folder, layer)
    return mb.where(F.size("bands") >= band).select(
        "file_id", "col_off", "row_off", F.lit(band).alias("band"), F.get("bands", band - 1).alias("cells"))


def split_bands(spark: SparkSession, folder: str, layer: str = "harbor_ortho") -> DataFrame:
    mb = read_multiband(spark, folder, layer)
    return mb.select("file_id", "col_off", "row_off", F.posexplode("bands").alias("_pos", "cells")).select(
        "file_id", "col_off", "row_off", (F.col("_pos") + 1).cast("int").alias("band"), "cells")


def window_footprints(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files)
    return u.select("window_id", "file_id", "band", F.col("crs_norm").alias("crs"),
                    "xmin", "ymin", "xmax", "ymax", "width", "height", "cell_width", "cell_height")


def mask_nodata(spark: SparkSession, folder: str, value: float = 0.0) -> DataFrame:
    """Mask a fixed sentinel (the ingest setting), replacing each file's own."""
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files)
    return u.select("window_id", cellfn.mask_nodata(F.col("cells"), F.lit(value)).alias("cells"),
                    cellfn.count_masked(F.col("cells"), F.lit(value)).alias("masked_cells"))


def convert_cell_type(spark: SparkSession, folder: str, value: float = 0.0) -> DataFrame:
    """Signed 8-bit conversion of masked windows, by wrapping and by clamping."""
    masked = mask_nodata(spark, folder, value)
    wrap = cellfn.convert_int8(F.col("cells"), "wrap")
    nulls = F.size(F.filter(F.arrays_zip(F.col("cells").alias("a"), wrap.alias("b")),
                            lambda p: p["a"].isNotNull() & p["b"].isNull()))
    return masked.select("window_id", wrap.alias("cells_wrap"),
                         cellfn.convert_int8(F.col("cells"), "clamp").alias("cells_clamp"),
                         nulls.cast("int").alias("wrapped_nulls"))


def map_cells(spark: SparkSession, folder: str, scale: float = 0.5, offset: float = 10.0) -> DataFrame:
    """Apply scale * v + offset to every valid cell; NoData stays null."""
    t = Tables(spark, folder)
    u = usable_windows(t.raster_windows, t.raster_files)
    masked = cellfn.mask_nodata(F.col("cells"), F.col("nodata"))
    return u.select("window_id", cellfn.map_cells(masked, lambda v: F.lit(scale) * v + F.lit(offset)).alias("cells"))


def cell_size_metres(crs: str = "crs_norm"):
    """Source cell width in Web Mercator metres (degrees converted on the equator)."""
    import math
    return F.when(F.col(crs) == GEOGRAPHIC, F.col("cell_width") * F.lit(math.pi * grid.EARTH_RADIUS / 180.0)) \
        .otherwise(F.col("cell_width"))


def choose_zoom(spark: SparkSession, folder: str, max_zoom: int = 15, threshold: float = 0.1) -> DataFrame:
    files = check_rasters(Tables(spark, folder).raster_files).where("accepted")
    d = cell_size_metres()
    z = grid.choose_zoom(d, threshold)
    return files.select("file_id", "layer", d.alias("cell_size_m"), z.alias("zoom_uncapped"),
                        F.least(z, F.lit(max_zoom)).alias("zoom"))


def mercator_extent(files: DataFrame) -> DataFrame:
    """Accepted files with their extent projected to Web Mercator (m_xmin..m_ymax)."""
    geo = F.col("crs_norm") == GEOGRAPHIC
    e = "extent"
    return files.select(
        "*",
        F.when(geo, grid.lon_to_x(F.col(f"{e}.xmin"))).otherwise(F.col(f"{e}.xmin")).alias("m_xmin"),
        F.when(geo, grid.lat_to_y(F.col(f"{e}.ymin"))).otherwise(F.col(f"{e}.ymin")).alias("m_ymin"),
        F.when(geo, grid.lon_to_x(F.col(f"{e}.xmax"))).otherwise(F.col(f"{e}.xmax")).alias("m_xmax"),
        F.when(geo, grid.lat_to_y(F.col(f"{e}.ymax"))).otherwise(F.col(f"{e}.ymax")).alias("m_ymax"))


def mercator_footprints(spark: SparkSession, folder: str) -> DataFrame:
    files = check_rasters(Tables(spark, folder).raster_files).where("accepted")
    return mercator_extent(files).select("file_id", "layer", F.col("crs_norm").alias("crs"),
                                         F.col("m_xmin").alias("xmin"), F.col("m_ymin").alias("ymin"),
                                         F.col("m_xmax").alias("xmax"), F.col("m_ymax").alias("ymax"))



# Reference SQL (DuckDB over the input tables as views) for the jobs above.
VALIDATE_RASTERS_SQL = "WITH " + RASTER_CHECKS_CTE + """
SELECT file_id, layer, crs_norm, reason IS NULL AS accepted, reason FROM checked_files
"""

VALIDATE_WINDOWS_SQL = "WITH " + RASTER_CHECKS_CTE + """
SELECT window_id, file_id, reason IS NULL AS usable, reason FROM window_checks
"""

RASTER_INFO_SQL = """
SELECT file_id, path, tiff_type, color_space, crs, extent, cols, rows, band_count,
       cell_width, cell_height, cell_type, CAST(cols AS BIGINT) * rows * band_count AS cell_count
FROM raster_files
"""

RASTER_TAGS_SQL = """
SELECT file_id, CAST(NULL AS INTEGER) AS band, e.key AS tag, e.value AS value
FROM (SELECT file_id, unnest(map_entries(head_tags)) AS e FROM raster_files)
UNION ALL
SELECT file_id, band, e.key AS tag, e.value AS value
FROM (SELECT file_id, CAST(b AS INTEGER) AS band, unnest(map_entries(band_tags[b])) AS e
      FROM raster_files, range(1, len(band_tags) + 1) r(b))
"""

RASTER_PALETTES_SQL = """
SELECT f.layer, p.file_id, p.value, min(p.rgba) AS rgba
FROM palette_entries p JOIN raster_files f ON f.file_id = p.file_id
GROUP BY f.layer, p.file_id, p.value
"""

LABEL_COLOR_SPACE_SQL = """
SELECT file_id, color_space,
       CASE color_space WHEN 0 THEN 'WhiteIsZero' WHEN 1 THEN 'BlackIsZero' WHEN 2 THEN 'RGB'
            WHEN 3 THEN 'Palette' WHEN 4 THEN 'TransparencyMask' WHEN 5 THEN 'CMYK'
            WHEN 6 THEN 'YCbCr' ELSE 'Other' END AS color_space_name
FROM raster_files
"""

SELECT_OVERVIEW_SQL = "WITH " + RASTER_CHECKS_CTE + """,
best AS (
    SELECT file_id, max(o.factor) AS factor
    FROM (SELECT file_id, unnest(overviews) AS o FROM accepted_files)
    WHERE o.factor <= 2 GROUP BY file_id
)
SELECT f.file_id, CAST(coalesce(b.factor, 1) AS INTEGER) AS factor,
       CASE WHEN b.factor IS NULL THEN f.cols
            ELSE (SELECT o.cols FROM (SELECT unnest(f.overviews) AS o) WHERE o.factor = b.factor LIMIT 1) END AS cols,
       CASE WHEN b.factor IS NULL THEN f.rows
            ELSE (SELECT o.rows FROM (SELECT unnest(f.overviews) AS o) WHERE o.factor = b.factor LIMIT 1) END AS rows,
       f.cell_width * coalesce(b.factor, 1) AS cell_width, f.cell_height * coalesce(b.factor, 1) AS cell_height
FROM accepted_files f LEFT JOIN best b ON b.file_id = f.file_id
"""

CHOOSE_ZOOM_SQL = "WITH " + RASTER_CHECKS_CTE + """,
sized AS (
    SELECT file_id, layer,
           CASE WHEN crs_norm = 'EPSG:4326' THEN cell_width * pi() * 6378137.0 / 180.0 ELSE cell_width END AS d
    FROM accepted_files
),
z0 AS (
    SELECT *, floor(log2((2 * 20037508.342789244 / 256) / d)) AS z FROM sized
),
z1 AS (
    SELECT *, CASE WHEN ((2 * 20037508.342789244 / 256) / pow(2, z) - d)
                        / ((2 * 20037508.342789244 / 256) / pow(2, z) - (2 * 20037508.342789244 / 256) / pow(2, z + 1)) > 0.1
                   THEN z + 1 ELSE z END AS zb
    FROM z0
)
SELECT file_id, layer, d AS cell_size_m, CAST(least(greatest(zb, 0), 30) AS INTEGER) AS zoom_uncapped,
       CAST(least(least(greatest(zb, 0), 30), 15) AS INTEGER) AS zoom
FROM z1
"""

MERCATOR_FOOTPRINTS_SQL = "WITH " + RASTER_CHECKS_CTE + """
SELECT file_id, layer, crs_norm AS crs,
    CASE WHEN crs_norm = 'EPSG:4326' THEN 6378137.0 * extent.xmin * pi() / 180 ELSE extent.xmin END AS xmin,
    CASE WHEN crs_norm = 'EPSG:4326'
         THEN 6378137.0 * ln(tan(pi() / 4 + least(greatest(extent.ymin, -85.0511287798066), 85.0511287798066) * pi() / 360))
         ELSE extent.ymin END AS ymin,
    CASE WHEN crs_norm = 'EPSG:4326' THEN 6378137.0 * extent.xmax * pi() / 180 ELSE extent.xmax END AS xmax,
    CASE WHEN crs_norm = 'EPSG:4326'
         THEN 6378137.0 * ln(tan(pi() / 4 + least(greatest(extent.ymax, -85.0511287798066), 85.0511287798066) * pi() / 360))
         ELSE extent.ymax END AS ymax
FROM accepted_files
"""

WINDOW_FOOTPRINTS_SQL = "WITH " + RASTER_CHECKS_CTE + """
SELECT window_id, file_id, band, crs_norm AS crs, xmin, ymin, xmax, ymax, width, height, cell_width, cell_height
FROM usable_windows
"""

INSPECT_RASTERS_SQL = "WITH " + RASTER_CHECKS_CTE + """,
pal AS (SELECT file_id, count(DISTINCT value) AS n FROM palette_entries GROUP BY file_id)
SELECT f.file_id, f.tiff_type,
       CASE f.color_space WHEN 0 THEN 'WhiteIsZero' WHEN 1 THEN 'BlackIsZero' WHEN 2 THEN 'RGB'
            WHEN 3 THEN 'Palette' WHEN 4 THEN 'TransparencyMask' WHEN 5 THEN 'CMYK'
            WHEN 6 THEN 'YCbCr' ELSE 'Other' END AS color_space_name,
       f.crs, f.extent, f.cols, f.rows, f.band_count, f.cell_width, f.cell_height, f.cell_type,
       f.reason IS NULL AS accepted, f.reason,
       CAST(cardinality(f.head_tags) AS INTEGER) AS head_tags,
       CAST(coalesce(list_sum(list_transform(f.band_tags, lambda m: cardinality(m))), 0) AS INTEGER) AS band_tag_entries,
       CAST(coalesce(p.n, 0) AS INTEGER) AS palette_values
FROM checked_files f LEFT JOIN pal p ON p.file_id = f.file_id
"""
