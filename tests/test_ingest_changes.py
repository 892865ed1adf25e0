"""A store that takes in files and windows bit by bit equals one made from all of them at once."""

from __future__ import annotations

from functools import partial

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.catalog import read_store_tiles
from tessera.plans import ingest
from tessera.streaming.ingest_stream import ingest_files_stream


@pytest.fixture(autouse=True)
def finest_levels(monkeypatch):
    """Build only the levels from zoom 12 on, to save time."""
    monkeypatch.setattr(ingest, "upsert_pyramid", partial(ingest.upsert_pyramid, min_zoom=12))


def tiles(spark, store: str) -> dict:
    return {(r.zoom, r.tile_col, r.tile_row, r.band): r.h for r in read_store_tiles(spark, store).select(
        "zoom", "tile_col", "tile_row", "band", F.xxhash64(F.transform("cells", lambda v: F.coalesce(v, F.lit(999.0)))).alias("h")).collect()}


def test_changes_between_stores_are_told_by_cell(spark):
    schema = "layer string, zoom int, tile_col int, tile_row int, band int, cells array<double>"
    old = spark.createDataFrame([("a", 3, 1, 0, 1, [1.0, None]), ("a", 3, 2, 0, 1, [1.0, 2.0]), ("a", 3, 3, 0, 1, [4.0, 4.0])], schema)
    new = spark.createDataFrame([("a", 3, 1, 0, 1, [None, 1.0]), ("a", 3, 2, 0, 1, [1.0, 2.0]), ("a", 3, 4, 0, 1, [None, 7.0])], schema)
    assert sorted(map(tuple, ingest.stored_changes(old, new).collect())) == [
        (3, 1, 0, "changed", 1, 1), (3, 3, 0, "removed", None, None), (3, 4, 0, "added", 1, 7)]


def test_late_windows_end_with_the_store_of_a_full_ingest(spark, small, tmp_path, layer="harbor_ortho"):
    full, late = f"{tmp_path}/full", f"{tmp_path}/late"
    ingest.ingest_layer(spark, small, layer, full)
    changed = ingest.ingest_late_windows(spark, small, layer, store=late).collect()
    assert tiles(spark, late) == tiles(spark, full)
    assert changed and len({(r.zoom, r.tile_col, r.tile_row) for r in changed}) == len(changed)
    assert all((r.status == "removed") == (r.data_cells is None) for r in changed)


def test_a_finer_new_file_moves_the_base_level(spark, small, tmp_path):
    source = f"{tmp_path}/tables"
    spark.read.parquet(f"{small}/raster_windows.parquet").write.parquet(f"{source}/raster_windows.parquet")
    files = spark.read.parquet(f"{small}/raster_files.parquet")
    old = (F.col("layer") == "harbor_ortho") & (F.col("scanned_at") < F.to_timestamp(F.lit("2026-11-04T00:00:00Z")))
    wide, high = F.col("cell_width") * F.when(old, 4).otherwise(1), F.col("cell_height") * F.when(old, 4).otherwise(1)
    box = F.struct(F.col("extent.xmin").alias("xmin"), (F.col("extent.ymax") - F.col("rows") * high).alias("ymin"),
                   (F.col("extent.xmin") + F.col("cols") * wide).alias("xmax"), F.col("extent.ymax").alias("ymax"))
    files.withColumn("extent", F.when(F.col("extent").isNotNull(), box)).withColumns({"cell_width": wide, "cell_height": high}).write.parquet(f"{source}/raster_files.parquet")
    ingest.ingest_layer(spark, source, "harbor_ortho", f"{tmp_path}/full")
    ingest.incremental_ingest(spark, source, "harbor_ortho", "2026-11-04T00:00:00Z", f"{tmp_path}/grown")
    assert tiles(spark, f"{tmp_path}/grown") == tiles(spark, f"{tmp_path}/full")


def test_files_and_windows_arrive_in_any_order(spark, small, tmp_path, layer="harbor_ortho"):
    files, windows = (pq.read_table(f"{small}/{name}.parquet") for name in ("raster_files", "raster_windows"))
    files = files.filter(pc.equal(files["layer"], layer))
    windows = windows.filter(pc.is_in(windows["file_id"], files["file_id"]))
    first = pc.equal(pc.bit_wise_and(files["file_id"], 1), 0)
    early = pc.not_equal(pc.bit_wise_and(windows["window_id"], 3), 0)  # of either half of the files
    source, store = tmp_path / "arriving", f"{tmp_path}/store"
    source.mkdir()
    pq.write_table(files.filter(first), source / "raster_files-1.parquet")
    pq.write_table(windows.filter(early), source / "raster_windows-1.parquet")
    ingest_files_stream(spark, small, layer, str(source), store).collect()
    pq.write_table(files.filter(pc.invert(first)), source / "raster_files-2.parquet")
    pq.write_table(windows.filter(pc.invert(early)), source / "raster_windows-2.parquet")
    levels = ingest_files_stream(spark, small, layer, str(source), store)
    full = ingest.ingest_layer(spark, small, layer, f"{tmp_path}/full")
    assert tiles(spark, store) == tiles(spark, f"{tmp_path}/full")
    assert sorted(levels.collect()) == sorted(full.collect())
