"""Batch and incremental ingest of GeoTIFF sources into a stored Web Mercator pyramid.

Ingest settings follow the batch ingest this engine replaces: NoData 0,
bilinear sampling, 256-pixel tiles, Z-ordered storage, signed 8-bit cells
(wrapping), a base zoom chosen from the source resolution and capped at 15,
and a pyramid down to zoom 0.

Both the full ingest and the incremental one are the same upsert: the keys
to rebuild at the base zoom are computed, their tiles are sampled from all
accepted files of the layer, and the touched Morton blocks of the level
are rewritten; then each coarser level rebuilds the parents of the keys
rebuilt below, from the stored children. Catalog rows follow each level's
tiles, so a reader never sees a level before its tiles, and a rerun after a
stop rewrites the same blocks with the same content.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cells as cellfn
from tessera.functions import grid
from tessera.operators import catalog as cat
from tessera.operators import pyramid, resample, tiling
from tessera.session import broadcast_if_small, run_folder, stored
from tessera.sources.tables import Tables
from tessera.sources.validate import check_rasters, check_windows, file_grids, usable_windows

INGEST_NODATA = 0.0
INGEST_CELL_TYPE = "int8"
INGEST_MAX_ZOOM = 15
KEY = ["layer", "zoom", "band", "tile_col", "tile_row"]
LEVEL_STATS = ["layer", "zoom", "tiles", "min_col", "max_col", "min_row", "max_row", "data_cells", "value_sum"]


def base_zoom(files: DataFrame, max_zoom: int = INGEST_MAX_ZOOM) -> int | None:
    """The layer's zoom from its finest accepted file, capped at ``max_zoom`` (one scalar)."""
    import math

    d = F.when(F.col("crs_norm") == "EPSG:4326", F.col("cell_width") * F.lit(math.pi * grid.EARTH_RADIUS / 180.0)) \
        .otherwise(F.col("cell_width"))
    z = files.agg(F.max(grid.choose_zoom(d))).first()[0]
    return None if z is None else min(int(z), max_zoom)


def quarantine(spark: SparkSession, raster_files: DataFrame, raster_windows: DataFrame, folder: str) -> None:
    """Write rejected headers and unusable windows with their reasons."""
    check_rasters(raster_files).where(~F.col("accepted")).write.mode("append").parquet(f"{folder}/rejected_files")
    bad = check_windows(raster_windows, raster_files).where(~F.col("usable")).select("window_id", "reason")
    raster_windows.join(bad, "window_id").write.mode("append").parquet(f"{folder}/rejected_windows")


def base_keys(usable: DataFrame, zoom: int) -> DataFrame:
    """Keys covering the layer's usable band-1 windows (Mercator footprints), for every band."""
    k = resample.target_keys(usable, zoom, band=1).drop("band")
    bands = usable.select("layer", "band").distinct()
    return k.join(bands, "layer").select(*KEY)


def touched_keys(touched: DataFrame, due: DataFrame, zoom: int) -> DataFrame:
    """Those of the layer's ``due`` keys that a window of any band in ``touched`` may change.

    Sampling leans on cells half a cell away, so windows reach that much further.
    """
    across, down = F.col("cell_width") / 2, F.col("cell_height") / 2
    wider = touched.withColumns({"xmin": F.col("xmin") - across, "xmax": F.col("xmax") + across, "ymin": F.col("ymin") - down, "ymax": F.col("ymax") + down})
    at = ["layer", "zoom", "tile_col", "tile_row"]
    return due.join(resample.target_keys(wider, zoom).select(*at).distinct(), at, "left_semi")


def sample_base(usable: DataFrame, keys: DataFrame, zoom: int) -> DataFrame:
    """Base tiles for ``keys``: bilinear from every accepted file, NoData 0, int8 by wrapping."""
    tiles = resample.bilinear_tiles(usable, keys, zoom, F.lit(INGEST_NODATA))
    return tiles.select("layer", "zoom", "tile_col", "tile_row", "band", F.lit(grid.TILE_SIZE).alias("width"),
                        F.lit(grid.TILE_SIZE).alias("height"), F.lit(INGEST_CELL_TYPE).alias("cell_type"),
                        cellfn.convert_int8(F.col("cells")).alias("cells"), F.current_timestamp().alias("written_at"))


def upsert_level(spark: SparkSession, store: str, rebuilt: DataFrame, staging: str, has_store: bool, removed: DataFrame | None = None) -> None:
    """Replace the touched Morton blocks of a level with kept tiles plus ``rebuilt``, without the keys in ``removed``.

    The merged blocks are staged in a new folder first, so the store is never
    read and overwritten by the same job.
    """
    r = rebuilt.select(*cat.TILE_COLUMNS).withColumn("block", cat.block_of(F.col("tile_col"), F.col("tile_row")))
    if has_store:
        blocks = r.select("layer", "zoom", "block")
        if removed is not None:
            blocks = blocks.union(removed.select("layer", "zoom", cat.block_of(F.col("tile_col"), F.col("tile_row"))))
        blocks = stored(blocks.distinct(), "touched-blocks")
        current = cat.read_store_tiles(spark, store, with_block=True).join(
            broadcast_if_small(blocks), ["layer", "zoom", "block"], "left_semi")
        kept = current.join(r.select(*cat.TILE_KEY), cat.TILE_KEY, "left_anti")
        if removed is not None:
            kept = kept.join(removed.select(*cat.TILE_KEY), cat.TILE_KEY, "left_anti")
        merged = kept.unionByName(r)
    else:
        merged = r
    merged.drop("block").write.mode("errorifexists").parquet(staging)
    merged = spark.read.parquet(staging)
    cat.write_tiles(merged, store)
    if removed is not None:
        cat.clear_blocks(spark, blocks.join(merged.select("layer", "zoom", cat.block_of(F.col("tile_col"), F.col("tile_row")).alias("block")),
                                            ["layer", "zoom", "block"], "left_anti"), store)


def level_catalog(spark: SparkSession, store: str, layer: str, zoom: int) -> None:
    from tessera.plans.catalog_jobs import level_attributes

    level = cat.read_store_tiles(spark, store).where((F.col("layer") == layer) & (F.col("zoom") == zoom))
    cat.write_catalog(level_attributes(level), store)


def upsert_pyramid(spark: SparkSession, store: str, work: str, layer: str, usable: DataFrame,
                   files: DataFrame, zoom: int, keys: DataFrame, has_store: bool, min_zoom: int = 0,
                   removed: DataFrame | None = None) -> DataFrame:
    """Rebuild ``keys`` at ``zoom`` and their ancestors down to ``min_zoom``; returns rewritten keys.

    Tiles of ``removed`` keys are deleted, and so are ancestors that have no child left.
    """
    tag = datetime.now().strftime("%H%M%S%f")
    keys = keys.select(*KEY).distinct()
    keys.write.mode("errorifexists").parquet(f"{work}/keys-{tag}-{zoom}")
    keys = spark.read.parquet(f"{work}/keys-{tag}-{zoom}")
    upsert_level(spark, store, sample_base(usable, keys, zoom), f"{work}/stage-{tag}-{zoom}", has_store, removed)
    level_catalog(spark, store, layer, zoom)
    rewritten = [keys.select("layer", "zoom", "tile_col", "tile_row").distinct()]
    for z in range(zoom - 1, min_zoom - 1, -1):
        below = keys if removed is None else keys.unionByName(removed.select(*KEY))
        parents = below.select("layer", F.lit(z).alias("zoom"), "band",
                              F.floor(F.col("tile_col") / 2).cast("int").alias("tile_col"),
                              F.floor(F.col("tile_row") / 2).cast("int").alias("tile_row")).distinct()
        parents.write.mode("errorifexists").parquet(f"{work}/keys-{tag}-{z}")
        parents = spark.read.parquet(f"{work}/keys-{tag}-{z}")
        children = cat.read_store_tiles(spark, store).where(
            (F.col("layer") == layer) & (F.col("zoom") == z + 1))
        parent_of = children.select(
            "*", F.floor(F.col("tile_col") / 2).cast("int").alias("_pc"),
            F.floor(F.col("tile_row") / 2).cast("int").alias("_pr"))
        picked = parent_of.join(
            parents.select("layer", "band", F.col("tile_col").alias("_pc"), F.col("tile_row").alias("_pr")),
            ["layer", "band", "_pc", "_pr"], "left_semi")
        built = pyramid.next_level(picked.select(*pyramid.LEVEL_COLUMNS)).withColumn(
            "written_at", F.current_timestamp())
        if removed is not None:
            left = picked.select("layer", F.lit(z).alias("zoom"), "band", F.col("_pc").alias("tile_col"), F.col("_pr").alias("tile_row"))
            removed = stored(parents.join(left, KEY, "left_anti"), "removed-keys")
        upsert_level(spark, store, built, f"{work}/stage-{tag}-{z}", True, removed)
        level_catalog(spark, store, layer, z)
        rewritten.append(parents.select("layer", "zoom", "tile_col", "tile_row").distinct())
        keys = parents
    out = rewritten[0]
    for r in rewritten[1:]:
        out = out.unionByName(r)
    return out


def level_statistics(spark: SparkSession, store: str, layer: str) -> DataFrame:
    """Per written level: keys, inclusive key range, non-null cells and their sum."""
    t = cat.read_store_tiles(spark, store).where(F.col("layer") == layer)
    n = F.size(F.filter("cells", lambda v: v.isNotNull()))
    s = F.aggregate("cells", F.lit(0).cast("long"), lambda a, v: a + F.coalesce(v.cast("long"), F.lit(0).cast("long")))
    per = t.select("layer", "zoom", "tile_col", "tile_row", n.alias("_n"), s.alias("_s"))
    return per.groupBy("layer", "zoom").agg(
        F.countDistinct("tile_col", "tile_row").alias("tiles"),
        F.min("tile_col").alias("min_col"), F.max("tile_col").alias("max_col"),
        F.min("tile_row").alias("min_row"), F.max("tile_row").alias("max_row"),
        F.sum("_n").cast("long").alias("data_cells"), F.sum("_s").cast("long").alias("value_sum"))


class LayerSources:
    """A layer's accepted files and usable windows, optionally limited by scan time."""

    def __init__(self, spark: SparkSession, folder: str, layer: str):
        self.t = Tables(spark, folder)
        self.layer = layer

    def files(self, before=None, since=None) -> DataFrame:
        f = self.t.raster_files.where(F.col("layer") == self.layer)
        if before is not None:
            f = f.where(F.col("scanned_at") < F.lit(before))
        if since is not None:
            f = f.where(F.col("scanned_at") >= F.lit(since))
        return f

    def grids(self, files: DataFrame) -> DataFrame:
        return file_grids(files)

    def usable(self, files: DataFrame) -> DataFrame:
        return usable_windows(self.t.raster_windows, files)


def ingest_into(spark: SparkSession, store: str, work: str, src: LayerSources, files: DataFrame,
                has_store: bool, touched_files: DataFrame | None = None, zoom: int | None = None) -> tuple[DataFrame, int | None]:
    """Ingest ``files`` (all the layer's files to sample from) into ``store``.

    Keys rebuilt at the base zoom are those of ``touched_files`` (all files
    when None). Returns the rewritten keys and the base zoom used.
    """
    grids = src.grids(files)
    z = zoom if zoom is not None else base_zoom(grids)
    if z is None:
        return spark.createDataFrame([], "layer string, zoom int, tile_col int, tile_row int"), None
    usable = src.usable(files)
    touched = usable if touched_files is None else usable.join(touched_files.select("file_id"), "file_id", "left_semi")
    keys = base_keys(touched, z)
    quarantine(spark, files, src.t.raster_windows, f"{work}/quarantine-{datetime.now().strftime('%H%M%S%f')}")
    return upsert_pyramid(spark, store, work, src.layer, usable, grids, z, keys, has_store), z


def ingest_layer(spark: SparkSession, folder: str, layer: str = "delta_mosaic", store: str | None = None) -> DataFrame:
    """Build the layer's stored pyramid from all its accepted files; one summary row per level."""
    store = store or run_folder(spark, "ingest")
    src = LayerSources(spark, folder, layer)
    ingest_into(spark, store, f"{store}/_work", src, src.files(), has_store=False)
    return level_statistics(spark, store, layer).select(*LEVEL_STATS)


def incremental_ingest(spark: SparkSession, folder: str, layer: str = "harbor_ortho",
                       cutoff: str = "2026-11-02T00:00:00Z", store: str | None = None) -> DataFrame:
    """Ingest files scanned before ``cutoff``, then upsert the files scanned since; returns rewritten keys."""
    store = store or run_folder(spark, "incremental")
    src = LayerSources(spark, folder, layer)
    cut = F.to_timestamp(F.lit(cutoff))
    old = src.files().where(F.col("scanned_at") < cut)
    _, z = ingest_into(spark, store, f"{store}/_work", src, old, has_store=False)
    new = check_rasters(src.files().where(F.col("scanned_at") >= cut)).where("accepted")
    all_files = src.files()
    zoom = base_zoom(src.grids(all_files))
    same_base = z is not None and z == zoom
    if z is not None and not same_base:  # a finer file makes every tile of the layer due at the new base zoom
        new = None
    rewritten, _ = ingest_into(spark, store, f"{store}/_work", src, all_files, has_store=z is not None, touched_files=new, zoom=zoom)
    return rewritten.select("layer", "zoom", "tile_col", "tile_row").distinct()


def stored_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per key whose tile differs between two versions of a layer's store.

    status is added, removed, or changed when any cell differs; nulls are equal.
    Tiles are compared by their hashes, so no cells are shuffled.
    """
    def prints(tiles: DataFrame, prefix: str) -> DataFrame:
        data = F.filter("cells", lambda v: v.isNotNull())
        total = F.aggregate(data, F.lit(0).cast("long"), lambda a, v: a + v.cast("long"))
        # The place of every null counts, which a hash of the array alone would skip.
        content = F.sha2(F.concat_ws(",", F.transform("cells", lambda v: F.coalesce(v.cast("string"), F.lit("")))), 256)
        per_band = tiles.select("zoom", "tile_col", "tile_row", "band", content.alias("_c"), F.size(data).alias("_n"), total.alias("_s"))
        return per_band.groupBy("zoom", "tile_col", "tile_row").agg(
            F.array_sort(F.collect_list(F.struct("band", "_c"))).alias(f"{prefix}_content"),
            F.sum("_n").cast("long").alias(f"{prefix}_cells"), F.sum("_s").cast("long").alias(f"{prefix}_sum"))

    both = prints(old, "old").join(prints(new, "new"), ["zoom", "tile_col", "tile_row"], "full")
    status = (F.when(F.col("old_content").isNull(), "added").when(F.col("new_content").isNull(), "removed")
              .when(F.col("old_content") != F.col("new_content"), "changed"))
    return both.withColumn("status", status).where("status is not null").select(
        "zoom", "tile_col", "tile_row", "status", F.col("new_cells").alias("data_cells"), F.col("new_sum").alias("value_sum"))


def take_in_windows(spark: SparkSession, store: str, layer: str, files: DataFrame, before: DataFrame, windows: DataFrame,
                    files_before: DataFrame | None = None) -> DataFrame:
    """Bring a store made from the windows ``before`` up to date with ``windows``, which hold those and later ones.

    ``files_before`` are the file headers the store was made with, if there have been more since.

    Only base tiles under windows that were added, or replace an earlier read, are
    sampled again, and only their ancestors are rebuilt; keys that no window
    covers any more are removed. Returns the keys whose tiles changed, as
    ``stored_changes`` does. A rerun after a stop ends with the same store.
    """
    work = f"{store}/_work"
    zoom = base_zoom(file_grids(files))
    empty = spark.createDataFrame([], "zoom int, tile_col int, tile_row int, status string, data_cells long, value_sum long")
    if zoom is None:
        return empty
    was, now = usable_windows(before, files if files_before is None else files_before), usable_windows(windows, files)
    at = [c for c in now.columns if c != "cells"]
    moved = now.select(*at).join(was.select("window_id"), "window_id", "left_anti").unionByName(
        was.select(*at).join(now.select("window_id"), "window_id", "left_anti"))
    due = stored(base_keys(now, zoom), "due-keys")
    keys = stored(touched_keys(moved, due, zoom), "touched-keys")
    has_store = path_exists(spark, f"{store}/tiles")
    gone = None
    if has_store:
        level = cat.read_store_tiles(spark, store).where((F.col("layer") == layer) & (F.col("zoom") == zoom)).select(*KEY)
        gone = stored(level.join(due, KEY, "left_anti"), "removed-keys")
        # A band or key that has become due without a window of its own is new as well.
        keys = stored(keys.unionByName(due.join(level, KEY, "left_anti")).distinct(), "touched-keys")
    if keys.isEmpty() and (gone is None or gone.isEmpty()):
        return empty
    ancestors = keys if gone is None else keys.unionByName(gone)
    touched = stored(_with_ancestors(ancestors, zoom), "touched-keys")
    old = stored(_tiles_at(spark, store, touched), "tiles-before") if has_store else None
    upsert_pyramid(spark, store, work, layer, now, file_grids(files), zoom, keys, has_store, removed=gone)
    new = _tiles_at(spark, store, touched)
    return stored(stored_changes(new.limit(0) if old is None else old, new), "changed-tiles")


def _with_ancestors(keys: DataFrame, zoom: int) -> DataFrame:
    up = F.explode(F.sequence(F.lit(0), F.lit(zoom)))
    climbed = keys.withColumn("_up", up)
    return climbed.select("layer", (F.col("zoom") - F.col("_up")).cast("int").alias("zoom"), "band",
                          *[F.call_function("shiftright", F.col(c), F.col("_up")).alias(c) for c in ("tile_col", "tile_row")]).distinct()


def _tiles_at(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    return cat.read_store_tiles(spark, store).join(broadcast_if_small(keys), KEY, "left_semi")


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def ingest_late_windows(spark: SparkSession, folder: str, layer: str = "landcover", cutoff: str = "2026-11-04T00:00:00Z",
                        store: str | None = None) -> DataFrame:
    """Ingest the windows read before ``cutoff``, then take in the later ones; returns the tiles that changed."""
    store = store or run_folder(spark, "late-windows")
    src = LayerSources(spark, folder, layer)
    early = src.t.raster_windows.where(F.col("read_at") < F.to_timestamp(F.lit(cutoff)))
    take_in_windows(spark, store, layer, src.files(), early.limit(0), early)
    return take_in_windows(spark, store, layer, src.files(), early, src.t.raster_windows)
