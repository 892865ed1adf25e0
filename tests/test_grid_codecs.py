"""Grid arithmetic properties and image codec round trips."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import grid


def _interleave(col: int, row: int) -> int:
    z = 0
    for k in range(31):
        z |= ((col >> k) & 1) << (2 * k) | ((row >> k) & 1) << (2 * k + 1)
    return z


def test_z_index_checks(spark):
    pairs = [(1, 0), (0, 1), (3, 5), (26978, 12415), (2**30 - 1, 2**30 - 1), (0, 0)]
    df = spark.createDataFrame(pairs, "c int, r int").select(grid.z_index(F.col("c"), F.col("r")).alias("z"))
    assert [r.z for r in df.collect()] == [_interleave(c, r) for c, r in pairs]
    assert [r.z for r in df.collect()][:4] == [1, 2, 39, 507592366]


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 30), st.floats(0, 1), st.floats(0, 1))
def test_key_extent_key_round_trip(spark, zoom, fx, fy):
    n = 2 ** zoom
    col, row = min(int(fx * n), n - 1), min(int(fy * n), n - 1)
    df = spark.createDataFrame([(zoom, col, row)], "zoom int, tile_col int, tile_row int")
    ext = grid.tile_extent(F.col("zoom"), F.col("tile_col"), F.col("tile_row"))
    df = df.select("zoom", *[e.alias(k) for k, e in ext.items()])
    rect = grid.covering_rect(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), F.col("zoom"))
    got = df.select(*[e.alias(k) for k, e in rect.items()]).first()
    assert (got.min_col, got.max_col, got.min_row, got.max_row) == (col, col, row, row)


def _java_decode(spark, data: bytes) -> np.ndarray:
    jvm = spark._jvm
    img = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(bytearray(data)))
    w, h = img.getWidth(), img.getHeight()
    raster = img.getRaster()
    return np.array(list(raster.getPixels(0, 0, w, h, None)), dtype=np.int64).reshape(h, w, raster.getNumBands())
