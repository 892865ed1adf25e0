"""Zoom pyramids: each coarser level from the rounded level below.

A child tile reduces to a 128x128 quarter of its parent (mean of the
non-null cells of each 2x2 block, rounded by floor(m + 0.5)); parents then
collect at most four quarters. Both steps are NumPy kernels on whole tiles
inside Arrow UDFs, so no cell becomes a row and each group is bounded by
four tiles.
Every level is written and read back before the next, which also cuts the
lineage of the chained shuffles.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from tessera.functions import grid
from tessera.session import lazy_arrow_udf

T = grid.TILE_SIZE
HALF = T // 2


def block_means(cells: np.ndarray) -> np.ndarray:
    """Half the rows and columns: the mean of each 2x2 block's cells but NaN, rounded by floor(m + 0.5)."""
    *rest, rows, cols = cells.shape
    blocks = cells.reshape(*rest, rows // 2, 2, cols // 2, 2)
    valid = ~np.isnan(blocks)
    total = np.where(valid, blocks, 0.0).sum(axis=(-3, -1))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.floor(total / valid.sum(axis=(-3, -1)) + 0.5)


@lazy_arrow_udf(T_.ArrayType(T_.DoubleType()))
def _quarter(cells: pa.Array) -> pa.Array:
    """128x128 block means of each 256x256 tile (non-null cells only), floor(m + 0.5)."""
    n = len(cells)
    out = block_means(cells.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, T, T)).reshape(-1)
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * HALF * HALF)
    return pa.ListArray.from_arrays(offsets, pa.array(out, mask=np.isnan(out)))


@lazy_arrow_udf(T_.ArrayType(T_.DoubleType()))
def _stitch(parts: pa.Array) -> pa.Array:
    """Place up to four (quadrant, quarter) parts into a 256x256 tile; gaps are null."""
    n = len(parts)
    out = np.full((n, T, T), np.nan)
    tile = np.repeat(np.arange(n), np.diff(parts.offsets.to_numpy()))
    quadrants, quarters = parts.flatten().flatten()
    values = quarters.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, HALF, HALF)
    for t, q, quarter in zip(tile, quadrants.to_numpy(), values):
        y0, x0 = (q // 2) * HALF, (q % 2) * HALF
        out[t, y0:y0 + HALF, x0:x0 + HALF] = quarter
    flat = out.reshape(-1)
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * T * T)
    return pa.ListArray.from_arrays(offsets, pa.array(flat, mask=np.isnan(flat)))


def child_quarters(tiles: DataFrame) -> DataFrame:
    """Each tile's 128x128 reduced quarter, keyed by its parent and quadrant."""
    return tiles.select(
        "layer", (F.col("zoom") - 1).alias("zoom"), "band",
        F.floor(F.col("tile_col") / 2).cast("int").alias("tile_col"),
        F.floor(F.col("tile_row") / 2).cast("int").alias("tile_row"),
        ((F.col("tile_row") % 2) * 2 + F.col("tile_col") % 2).cast("int").alias("quadrant"),
        "cell_type", _quarter(F.col("cells")).alias("quarter"))


def parent_tiles(quarters: DataFrame) -> DataFrame:
    """Stitch up to four quarters into each parent tile; missing children are null."""
    g = quarters.groupBy("layer", "zoom", "band", "tile_col", "tile_row").agg(
        F.collect_list(F.struct("quadrant", "quarter")).alias("_q"), F.first("cell_type").alias("cell_type"))
    return g.select("layer", "zoom", "tile_col", "tile_row", "band",
                    F.lit(T).alias("width"), F.lit(T).alias("height"), "cell_type",
                    _stitch(F.col("_q")).alias("cells"))


def next_level(tiles: DataFrame) -> DataFrame:
    """The level above ``tiles`` (zoom - 1)."""
    return parent_tiles(child_quarters(tiles))


def build_levels(base: DataFrame, min_zoom: int, persist: Callable[[DataFrame, int], DataFrame]) -> list[DataFrame]:
    """Build zooms below each layer's base down to ``min_zoom``.

    ``base`` may hold several layers with different base zooms; each layer
    climbs from its own. ``persist(level, zoom)`` writes a built level and
    returns it read back, so each step starts from stored tiles.
    """
    top = base.agg(F.max("zoom")).first()[0]
    levels: list[DataFrame] = []
    built = None
    for z in range(-1 if top is None else top - 1, min_zoom - 1, -1):
        source = base.where(F.col("zoom") == z + 1).select(*LEVEL_COLUMNS)
        if built is not None:
            source = source.unionByName(built.select(*LEVEL_COLUMNS))
        built = persist(next_level(source), z)
        levels.append(built)
    return levels


LEVEL_COLUMNS = ["layer", "zoom", "tile_col", "tile_row", "band", "width", "height", "cell_type", "cells"]


def tile_stats(tiles: DataFrame) -> DataFrame:
    """data_cells, value_sum and checksum = sum(value * (i + 1)) per tile, as longs."""
    seq = F.sequence(F.lit(0), F.size("cells") - 1)
    n = F.size(F.filter("cells", lambda v: v.isNotNull()))
    s = F.aggregate("cells", F.lit(0).cast("long"), lambda a, v: a + F.coalesce(v.cast("long"), F.lit(0).cast("long")))
    c = F.aggregate(seq, F.lit(0).cast("long"),
                    lambda a, i: a + F.coalesce((F.get(F.col("cells"), i) * (i + 1)).cast("long"), F.lit(0).cast("long")))
    return tiles.select("layer", "zoom", "tile_col", "tile_row", n.cast("long").alias("data_cells"),
                        F.when(n > 0, s).alias("value_sum"), F.when(n > 0, c).alias("checksum"))
