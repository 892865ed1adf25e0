"""Serving in batch and as a stream, and the incremental ingest law."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.plans import ingest
from tessera.session import run_folder


def _rows(df):
    return {r.request_id: r for r in df.collect()}


def _stage_log(folder: str, target: str, parts: int) -> list[str]:
    """Split the request log into files by logged_at order, as a log shipper would deliver it."""
    table = pq.read_table(f"{folder}/tile_requests.parquet").sort_by("logged_at")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{target}/tile_requests_{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_incremental_ingest_equals_full_ingest(spark, small):
    from tessera.operators import catalog as cat

    inc_store = run_folder(spark, "test-inc")
    rewritten = ingest.incremental_ingest(spark, small, "harbor_ortho", store=inc_store).collect()
    full_store = run_folder(spark, "test-full")
    ingest.ingest_layer(spark, small, "harbor_ortho", store=full_store).collect()
    a = cat.read_store_tiles(spark, inc_store).select("zoom", "tile_col", "tile_row", "band", "cells")
    b = cat.read_store_tiles(spark, full_store).select("zoom", "tile_col", "tile_row", "band", "cells")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    zooms = {r.zoom for r in rewritten}
    assert zooms and min(zooms) == 0
    cat_rows = cat.read_store_catalog(spark, inc_store).where(F.col("layer") == "harbor_ortho").count()
    assert cat_rows == b.select("zoom").distinct().count()
