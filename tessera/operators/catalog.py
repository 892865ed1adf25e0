"""Stored layers: compaction, the partitioned tile store and its catalog, audits.

A store is a folder with two Parquet tables, both partitioned by layer and
zoom so that one level is read or replaced by partition pruning alone:

- ``tiles``: one row per (tile_col, tile_row, band) with the 65,536 cells,
  partitioned further by Morton ``block`` (16x16 tiles) so an upsert
  rewrites only the blocks it touches, and sorted by Morton order inside
  each file so neighbours share row groups.
- ``catalog``: one row per level (key and value type, CRS, cell type, tile
  size, attributes), written only after the level's tiles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import grid
from tessera.session import broadcast_if_small, stored as written_table
from tessera.sources.tables import LAYER_CATALOG, LAYER_TILES

TILE_KEY = ["layer", "zoom", "tile_col", "tile_row", "band"]
LEVEL = ["layer", "zoom"]
# Morton bits dropped to form a storage block: 8 bits = 16 x 16 tiles.
BLOCK_BITS = 8
TILE_COLUMNS = [f.name for f in LAYER_TILES.fields]
CATALOG_COLUMNS = [f.name for f in LAYER_CATALOG.fields]


def compact_tiles(tiles: DataFrame) -> DataFrame:
    """One row per tile key: the latest write wins; ``versions`` counts the rows.

    Keys alone are counted first, so only tiles that were written again move.
    """
    counts = tiles.groupBy(*TILE_KEY).agg(F.count("*").cast("int").alias("versions")).where("versions > 1")
    again = written_table(counts.select(*[F.col(k).alias(f"_{k}") for k in TILE_KEY], "versions"), "rewritten-keys")
    if again.isEmpty():
        return tiles.select(*TILE_COLUMNS, F.lit(1).alias("versions"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in TILE_KEY])
    once = tiles.join(broadcast_if_small(again), same, "left_anti").select(*TILE_COLUMNS, F.lit(1).alias("versions"))
    latest = tiles.join(broadcast_if_small(again), same).groupBy(*TILE_KEY, "versions").agg(
        F.max_by(F.struct(*[c for c in TILE_COLUMNS if c not in TILE_KEY]), "written_at").alias("_t"))
    return once.unionByName(latest.select(*TILE_KEY, "_t.*", "versions"))


def catalog_levels(catalog: DataFrame) -> DataFrame:
    """One catalog row per level (copies collapse; the latest write wins)."""
    return catalog.groupBy(*LEVEL).agg(
        F.max_by(F.struct(*[c for c in CATALOG_COLUMNS if c not in LEVEL]), "written_at").alias("_c")
    ).select(*LEVEL, "_c.*")


def catalogued_tiles(tiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored tiles of levels that have a catalog row."""
    return compact_tiles(tiles).join(catalog.select(*LEVEL).distinct(), LEVEL, "left_semi")


def with_z_index(df: DataFrame) -> DataFrame:
    return df.withColumn("z_index", grid.z_index(F.col("tile_col"), F.col("tile_row")))


def zorder_for_write(tiles: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition by (layer, zoom, z_index) and sort within partitions.

    A large level spreads over many tasks by Morton ranges, and every file
    written holds one contiguous, sorted run of the curve.
    """
    z = with_z_index(tiles)
    n = partitions or int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return z.repartitionByRange(n, "layer", "zoom", "z_index").sortWithinPartitions("layer", "zoom", "z_index")


def block_of(tile_col, tile_row) -> F.Column:
    return F.shiftright(grid.z_index(tile_col, tile_row), BLOCK_BITS)


def block_ranges(bounds: tuple[int, int, int, int], most: int = 64) -> list[tuple[int, int]]:
    """Runs of storage blocks, first and last included, that hold all keys of a range of columns and rows.

    Squares of the Morton curve are quartered where the range's edge crosses them, until there are
    ``most`` of them; what is left uncut may hold some blocks outside the range.
    """
    side = BLOCK_BITS // 2
    c0, c1, r0, r1 = (max(b, 0) >> side for b in bounds)
    if bounds[1] < max(bounds[0], 0) or bounds[3] < max(bounds[2], 0):
        return []
    level = max(c1, r1).bit_length()
    whole, crossed = [], [(0, 0, 0)]  # (number along the curve, column, row) of squares of 2^level blocks
    while crossed and level >= 0:
        size, parts = 1 << level, []
        for at, col, row in crossed:
            if col > c1 or row > r1 or col + size <= c0 or row + size <= r0:
                continue
            inside = c0 <= col and col + size - 1 <= c1 and r0 <= row and row + size - 1 <= r1
            (whole if inside else parts).append((at, at + size * size - 1, col, row))
        if level == 0 or len(whole) + 4 * len(parts) > most:
            whole += parts
            break
        half = size // 2
        crossed = [(at + (2 * down + across) * half * half, col + across * half, row + down * half)
                   for at, _, col, row in parts for down in (0, 1) for across in (0, 1)]
        level -= 1
    runs: list[tuple[int, int]] = []
    for first, last, *_ in sorted(whole):
        if runs and runs[-1][1] + 1 == first:
            first = runs.pop()[0]
        runs.append((first, last))
    return runs


def write_tiles(tiles: DataFrame, store: str) -> None:
    """Write tiles into ``store``/tiles, replacing only the (layer, zoom, block) partitions present."""
    z = zorder_for_write(tiles.select(*TILE_COLUMNS))
    (z.withColumn("block", F.shiftright(F.col("z_index"), BLOCK_BITS)).drop("z_index")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LEVEL, "block").parquet(f"{store}/tiles"))


def clear_other_blocks(tiles: DataFrame, levels: DataFrame, store: str) -> None:
    """Empty the stored blocks of ``levels`` in which ``tiles`` has no tile any more.

    Each gets one row without a key, which readers skip, by the same overwrite
    of single partitions that writes tiles. Only block numbers are compared.
    """
    spark = tiles.sparkSession
    block = ["layer", "zoom", "block"]
    now = tiles.select(*LEVEL, block_of(F.col("tile_col"), F.col("tile_row")).alias("block"))
    old = read_store_tiles(spark, store, with_block=True).select(*block).distinct()
    clear_blocks(spark, old.join(levels.select(*LEVEL), LEVEL, "left_semi").join(now.distinct(), block, "left_anti"), store)


def clear_blocks(spark: SparkSession, blocks: DataFrame, store: str) -> None:
    """Empty the stored blocks (layer, zoom, block): each gets one row without a key, which readers skip."""
    block = ["layer", "zoom", "block"]
    gone = blocks.select(*block).distinct().collect()
    if gone:
        rows = spark.createDataFrame(gone, T.StructType([f for f in STORE_TILES if f.name in block]))
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in STORE_TILES if f.name not in block]
        (rows.select(*empty, *block).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*block).parquet(f"{store}/tiles"))


def write_catalog(rows: DataFrame, store: str) -> None:
    """Write catalog rows for their levels (after the tiles, so readers never see a level early)."""
    (rows.select(*CATALOG_COLUMNS).coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LEVEL).parquet(f"{store}/catalog"))


STORE_TILES = T.StructType(LAYER_TILES.fields + [T.StructField("block", T.LongType())])


def read_store_tiles(spark: SparkSession, store: str, with_block: bool = False) -> DataFrame:
    t = spark.read.schema(STORE_TILES).parquet(f"{store}/tiles").where(F.col("tile_col").isNotNull())
    return t if with_block else t.drop("block")


def read_store_catalog(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(LAYER_CATALOG).parquet(f"{store}/catalog")


def level_summary(tiles: DataFrame, levels: DataFrame) -> DataFrame:
    """Tiles and inclusive key range per level; levels without tiles get nulls."""
    s = tiles.groupBy(*LEVEL).agg(
        F.countDistinct("tile_col", "tile_row").alias("tiles"),
        F.min("tile_col").alias("min_col"), F.max("tile_col").alias("max_col"),
        F.min("tile_row").alias("min_row"), F.max("tile_row").alias("max_row"))
    out = levels.select(*LEVEL).distinct().join(s, LEVEL, "left")
    return out.select(*LEVEL, F.coalesce("tiles", F.lit(0)).cast("long").alias("tiles"),
                      "min_col", "max_col", "min_row", "max_row")


def write_layer(tiles: DataFrame, catalog: DataFrame, store: str) -> DataFrame:
    """Persist the stored tiles of catalogued levels, then their catalog rows.

    Returns the level summary of what was written, read back from the store.
    """
    spark = tiles.sparkSession
    levels = catalog_levels(catalog)
    stored = catalogued_tiles(tiles, levels)
    write_tiles(stored, store)
    clear_other_blocks(stored, levels, store)
    write_catalog(levels, store)
    written = read_store_tiles(spark, store).join(levels.select(*LEVEL), LEVEL, "left_semi")
    return level_summary(written, read_store_catalog(spark, store).join(levels.select(*LEVEL), LEVEL, "left_semi"))


def read_layer(spark: SparkSession, store: str, layer: str, zoom: int,
               bounds: tuple[int, int, int, int] | None = None) -> DataFrame:
    """One stored level, pruned to its partition and optionally to a key range.

    ``bounds`` is (min_col, max_col, min_row, max_row), inclusive. Only the block
    partitions that hold such keys are listed; within them the filter reaches
    Parquet row-group statistics of the Morton-sorted files.
    """
    cat = read_store_catalog(spark, store).where((F.col("layer") == layer) & (F.col("zoom") == zoom))
    t = read_store_tiles(spark, store, with_block=True).where((F.col("layer") == layer) & (F.col("zoom") == zoom))
    if bounds is not None:
        c0, c1, r0, r1 = bounds
        t = t.where(reduce(Column.__or__, [F.col("block").between(*run) for run in block_ranges(bounds)], F.lit(False)))
        t = t.where(F.col("tile_col").between(c0, c1) & F.col("tile_row").between(r0, r1))
    t = t.join(cat.select(*LEVEL), LEVEL, "left_semi")
    return t.select("layer", "zoom", "tile_col", "tile_row", "band", "width", "height", "cell_type", "cells")


def layer_headers(catalog: DataFrame) -> DataFrame:
    return catalog.select("layer", "zoom", "key_type", "value_type", "crs", "cell_type", "tile_size")


def layer_attributes(catalog: DataFrame) -> DataFrame:
    return catalog.select("layer", "zoom", F.explode("attributes").alias("name", "_v")).select(
        "layer", "zoom", "name", F.length("_v").cast("int").alias("value_chars"))


def first_tiles(stored: DataFrame, levels: DataFrame) -> DataFrame:
    """Per catalogued level, the band-1 tile lowest on the Morton curve.

    The minimum is found on keys only; cells are joined back for the winners.
    """
    b1 = with_z_index(stored.where(F.col("band") == 1)).join(levels.select(*LEVEL).distinct(), LEVEL, "left_semi")
    firsts = b1.select(*LEVEL, "z_index").groupBy(*LEVEL).agg(F.min("z_index").alias("z_index"))
    return b1.join(firsts, LEVEL + ["z_index"]).select("layer", "zoom", "tile_col", "tile_row", "z_index", "cells")


def all_null(cells) -> F.Column:
    return F.coalesce(F.forall(cells, lambda v: v.isNull()), F.lit(True))


def catalog_audit(tiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare catalog and stored tiles per level."""
    levels = catalog_levels(catalog)
    keys = tiles.groupBy(*LEVEL, "tile_col", "tile_row", "band").agg(F.count("*").alias("_n"))
    key_stats = keys.groupBy(*LEVEL).agg(
        F.count("*").alias("tiles"), F.sum((F.col("_n") > 1).cast("long")).alias("rewritten_keys"))
    compact = compact_tiles(tiles).join(levels.select(*LEVEL, F.col("cell_type").alias("_cat_type")), LEVEL, "left")
    tile_stats = compact.groupBy(*LEVEL).agg(
        F.sum(all_null(F.col("cells")).cast("long")).alias("null_tiles"),
        F.sum(F.when(F.col("_cat_type").isNotNull(), (F.col("cell_type") != F.col("_cat_type")).cast("long"))).alias("type_mismatches"))
    all_levels = levels.select(*LEVEL).unionByName(tiles.select(*LEVEL)).distinct()
    j = (all_levels.join(levels.select(*LEVEL, F.lit(True).alias("in_catalog")), LEVEL, "left")
         .join(key_stats, LEVEL, "left").join(tile_stats, LEVEL, "left"))
    in_cat = F.coalesce("in_catalog", F.lit(False))
    n = F.coalesce("tiles", F.lit(0)).cast("long")
    return j.select(
        *LEVEL, in_cat.alias("in_catalog"), n.alias("tiles"),
        F.coalesce("rewritten_keys", F.lit(0)).cast("long").alias("rewritten_keys"),
        F.coalesce("null_tiles", F.lit(0)).cast("long").alias("null_tiles"),
        F.when(in_cat, F.coalesce("type_mismatches", F.lit(0))).cast("long").alias("type_mismatches"),
        F.when(~in_cat, "uncatalogued").when(n == 0, "empty").otherwise("ok").alias("status"))


def coverage_gaps(stored: DataFrame, levels: DataFrame) -> DataFrame:
    """Missing keys inside each catalogued level's stored range, and all-null tiles."""
    s = stored.join(levels.select(*LEVEL).distinct(), LEVEL, "left_semi")
    keys = s.groupBy(*LEVEL, "tile_col", "tile_row").agg(F.min(all_null(F.col("cells")).cast("int")).alias("_null"))
    rng = keys.groupBy(*LEVEL).agg(F.min("tile_col").alias("min_col"), F.max("tile_col").alias("max_col"),
                                   F.min("tile_row").alias("min_row"), F.max("tile_row").alias("max_row"))
    from tessera.operators.tiling import explode_keys
    grid_keys = explode_keys(rng)
    missing = grid_keys.join(keys, LEVEL + ["tile_col", "tile_row"], "left_anti").withColumn("gap", F.lit("missing"))
    nulls = keys.where(F.col("_null") == 1).select(*LEVEL, "tile_col", "tile_row", F.lit("all_null").alias("gap"))
    return missing.select(*LEVEL, "tile_col", "tile_row", "gap").unionByName(nulls)


def cell_statistics(stored: DataFrame) -> DataFrame:
    """Per (layer, zoom, band): tiles, data and null cells, min, max and mean.

    Each tile is reduced with array functions first, so no cell becomes a row.
    """
    n = F.size(F.filter("cells", lambda v: v.isNotNull()))
    s = F.aggregate("cells", F.lit(0.0), lambda a, v: a + F.coalesce(v, F.lit(0.0)))
    per_tile = stored.select("layer", "zoom", "band", n.alias("_n"), (F.size("cells") - n).alias("_z"),
                             s.alias("_s"), F.array_min("cells").alias("_lo"), F.array_max("cells").alias("_hi"))
    g = per_tile.groupBy("layer", "zoom", "band").agg(
        F.count("*").alias("tiles"), F.sum("_n").cast("long").alias("data_cells"),
        F.sum("_z").cast("long").alias("null_cells"), F.sum(F.when(F.col("_n") > 0, F.col("_s"))).alias("_sum"),
        F.min("_lo").alias("min_value"), F.max("_hi").alias("max_value"))
    return g.select("layer", "zoom", "band", "tiles", "data_cells", "null_cells", "min_value", "max_value",
                    F.when(F.col("data_cells") > 0, F.col("_sum") / F.col("data_cells")).alias("mean_value"))
