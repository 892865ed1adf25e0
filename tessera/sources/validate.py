"""Header and window validation with quarantine.

A file is accepted when its header can be tiled; a window is usable when it
belongs to an accepted file, was read completely, lies inside its file and
is the first read of its position. Everything downstream reads only
accepted files and usable windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, run_folder

# Compressions whose windows can be read.
SUPPORTED_COMPRESSIONS = ("none", "deflate", "lzw", "packbits")
# CRSs the engine can place on the Web Mercator grid.
SUPPORTED_CRS = ("EPSG:3857", "EPSG:4326")
WEB_MERCATOR = "EPSG:3857"
GEOGRAPHIC = "EPSG:4326"

WINDOW_POSITION = ["file_id", "band", "col_off", "row_off"]


def normalize_crs(crs: Column) -> Column:
    """Upper-case and drop all white space; null or blank gives null."""
    return F.nullif(F.upper(F.regexp_replace(crs, r"\s+", "")), F.lit(""))


def check_rasters(files: DataFrame) -> DataFrame:
    """Add ``crs_norm``, ``accepted`` and the first failing ``reason``.

    A file's result depends only on its own row, so this is a narrow
    projection that never shuffles.
    """
    crs_norm = normalize_crs(F.col("crs"))
    truncated = (F.col("extent").isNull() | F.col("cols").isNull() | F.col("rows").isNull()
                 | F.col("cell_width").isNull() | F.col("cell_height").isNull())
    compression = F.lower(F.trim(F.col("compression")))
    reason = (F.when(truncated, "truncated")
              .when(~F.coalesce(compression.isin(*SUPPORTED_COMPRESSIONS), F.lit(False)), "unsupported_compression")
              .when(crs_norm.isNull(), "missing_crs")
              .when(~crs_norm.isin(*SUPPORTED_CRS), "unsupported_crs"))
    return (files.withColumn("crs_norm", crs_norm)
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()))


def accepted_files(files: DataFrame) -> DataFrame:
    return check_rasters(files).where("accepted")


# Header columns that window-level operators need; a few bytes per file.
GRID_COLUMNS = ["file_id", "layer", "crs_norm", "extent", "cols", "rows", "band_count",
                "cell_width", "cell_height", "cell_type", "nodata"]


def file_grids(files: DataFrame) -> DataFrame:
    """Accepted files reduced to their grid description (no tags)."""
    return accepted_files(files).select(*GRID_COLUMNS)


def _first_checks(windows: DataFrame, files: DataFrame) -> DataFrame:
    """Row-local window checks against the broadcast file grid (no shuffle)."""
    grids = broadcast_if_small(
        check_rasters(files).select("file_id", "accepted", "cols", "rows", "band_count"))
    w = windows.join(grids, "file_id", "left")
    reason = (F.when(~F.coalesce(F.col("accepted"), F.lit(False)), "file_rejected")
              .when(F.col("cells").isNull(), "failed_read")
              .when(F.size("cells") != F.col("width") * F.col("height"), "short_read")
              .when((F.col("band") < 1) | (F.col("band") > F.col("band_count")), "bad_band")
              .when((F.col("col_off") < 0) | (F.col("row_off") < 0)
                    | (F.col("col_off") + F.col("width") > F.col("cols"))
                    | (F.col("row_off") + F.col("height") > F.col("rows")), "outside_file"))
    return w.withColumn("_reason0", reason).drop("accepted", "cols", "rows", "band_count")


def repeat_reads(windows: DataFrame, files: DataFrame) -> DataFrame:
    """Window ids that repeat an earlier read of the same position (metadata only).

    Positions are reduced with a partial aggregate, so a position read many
    times never lands in one task whole; only repeated positions are joined
    back to find their later reads.
    """
    meta = _first_checks(windows, files).where(F.col("_reason0").isNull()).select(
        "window_id", *WINDOW_POSITION)
    dup = (meta.groupBy(*WINDOW_POSITION).agg(F.min("window_id").alias("_first_id"), F.count("*").alias("_n"))
           .where(F.col("_n") > 1))
    return meta.join(dup, WINDOW_POSITION).where(F.col("window_id") != F.col("_first_id")).select("window_id")


def check_windows(windows: DataFrame, files: DataFrame) -> DataFrame:
    """One row per window with ``usable`` and the first failing ``reason``."""
    first = _first_checks(windows, files).select("window_id", "file_id", "band", "col_off", "row_off", "_reason0")
    rep = repeat_reads(windows, files).withColumn("_repeat", F.lit(True))
    w = first.join(rep, "window_id", "left")
    reason = F.when(F.col("_reason0").isNull() & F.col("_repeat").isNotNull(), "repeat").otherwise(F.col("_reason0"))
    return w.select("window_id", "file_id", "band", "col_off", "row_off",
                    reason.isNull().alias("usable"), reason.alias("reason"))


def _written_repeats(windows: DataFrame, files: DataFrame) -> DataFrame:
    """The repeat ids as a written table, whose true size lets Spark broadcast it."""
    spark = windows.sparkSession
    path = run_folder(spark, "repeat-reads")
    repeat_reads(windows, files).write.parquet(path)
    return spark.read.parquet(path)


def usable_windows(windows: DataFrame, files: DataFrame) -> DataFrame:
    """Usable windows with their file's grid columns and their footprint.

    Row-local checks run against the broadcast file grid; repeated reads,
    a small set, are removed by an anti-join that is broadcast when its
    written size proves it small. Window cells are never shuffled here.
    Footprints are in the file's CRS: xmin = file xmin + col_off * cell_width,
    ymax = file ymax - row_off * cell_height.
    """
    ok = _first_checks(windows, files).where(F.col("_reason0").isNull()).drop("_reason0")
    ok = ok.join(broadcast_if_small(_written_repeats(windows, files)), "window_id", "left_anti")
    grids = broadcast_if_small(file_grids(files))
    w = ok.join(grids, "file_id")
    xmin = F.col("extent.xmin") + F.col("col_off") * F.col("cell_width")
    ymax = F.col("extent.ymax") - F.col("row_off") * F.col("cell_height")
    return (w.withColumn("xmin", xmin)
            .withColumn("xmax", xmin + F.col("width") * F.col("cell_width"))
            .withColumn("ymax", ymax)
            .withColumn("ymin", ymax - F.col("height") * F.col("cell_height")))


# Reference SQL (DuckDB) for the checks above: accepted files, window checks
# and usable windows with footprints, as common table expressions that the
# reference queries of other jobs build on.
RASTER_CHECKS_CTE = r"""
checked_files AS (
    SELECT f.*,
        CASE
            WHEN f.extent IS NULL OR f.cols IS NULL OR f.rows IS NULL
                 OR f.cell_width IS NULL OR f.cell_height IS NULL THEN 'truncated'
            WHEN f.compression IS NULL
                 OR lower(trim(f.compression)) NOT IN ('none', 'deflate', 'lzw', 'packbits') THEN 'unsupported_compression'
            WHEN f.crs_norm IS NULL THEN 'missing_crs'
            WHEN f.crs_norm NOT IN ('EPSG:3857', 'EPSG:4326') THEN 'unsupported_crs'
        END AS reason
    FROM (SELECT *, nullif(upper(regexp_replace(coalesce(crs, ''), '\s+', '', 'g')), '') AS crs_norm
          FROM raster_files) f
),
accepted_files AS (SELECT * FROM checked_files WHERE reason IS NULL),
window_first_checks AS (
    SELECT w.window_id, w.file_id, w.band, w.col_off, w.row_off,
        CASE
            WHEN f.file_id IS NULL THEN 'file_rejected'
            WHEN w.cells IS NULL THEN 'failed_read'
            WHEN len(w.cells) <> w.width * w.height THEN 'short_read'
            WHEN w.band < 1 OR w.band > f.band_count THEN 'bad_band'
            WHEN w.col_off < 0 OR w.row_off < 0 OR w.col_off + w.width > f.cols
                 OR w.row_off + w.height > f.rows THEN 'outside_file'
        END AS reason0
    FROM raster_windows w LEFT JOIN accepted_files f ON f.file_id = w.file_id
),
window_checks AS (
    SELECT window_id, file_id,
        CASE WHEN reason0 IS NULL AND window_id <> min(CASE WHEN reason0 IS NULL THEN window_id END)
                  OVER (PARTITION BY file_id, band, col_off, row_off) THEN 'repeat'
             ELSE reason0 END AS reason
    FROM window_first_checks
),
usable_windows AS (
    SELECT w.window_id, w.file_id, w.band, w.col_off, w.row_off, w.width, w.height, w.cells,
        f.layer, f.crs_norm, f.extent, f.cols, f.rows, f.band_count, f.cell_width, f.cell_height,
        f.cell_type, f.nodata,
        f.extent.xmin + w.col_off * f.cell_width AS xmin,
        f.extent.xmin + w.col_off * f.cell_width + w.width * f.cell_width AS xmax,
        f.extent.ymax - w.row_off * f.cell_height AS ymax,
        f.extent.ymax - w.row_off * f.cell_height - w.height * f.cell_height AS ymin
    FROM raster_windows w
    JOIN window_checks c ON c.window_id = w.window_id AND c.reason IS NULL
    JOIN accepted_files f ON f.file_id = w.file_id
)
"""
