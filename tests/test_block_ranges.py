"""Storage blocks listed for a range of keys."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tessera.operators import catalog as cat


def block(col: int, row: int) -> int:
    return sum((col >> k & 1) << 2 * k | (row >> k & 1) << 2 * k + 1 for k in range(4, 31)) >> cat.BLOCK_BITS


def test_runs_hold_exactly_the_blocks_of_small_ranges():
    pick = random.Random(5)
    for _ in range(50):
        c0, r0 = pick.randrange(2000), pick.randrange(2000)
        c1, r1 = c0 + pick.randrange(150), r0 + pick.randrange(150)
        needed = {block(c, r) for c in {*range(c0, c1, 16), c1} for r in {*range(r0, r1, 16), r1}}
        listed = [b for first, last in cat.block_ranges((c0, c1, r0, r1), most=10_000) for b in range(first, last + 1)]
        assert sorted(listed) == sorted(needed)
        few = cat.block_ranges((c0, c1, r0, r1), most=8)
        assert len(few) <= 8 and all(any(first <= b <= last for first, last in few) for b in needed)


def test_ranges_outside_the_grid_have_no_blocks():
    assert cat.block_ranges((-5, -1, 0, 9)) == [] == cat.block_ranges((4, 3, 0, 9))


def test_a_bounded_read_lists_only_its_blocks(spark, tmp_path):
    store = f"{tmp_path}/store"
    keys = [(c, r) for c in range(0, 160, 16) for r in range(0, 160, 16)]
    tiles = spark.createDataFrame([("a", 9, c, r, 1, 256, 256, "int8", [1.0]) for c, r in keys],
                                  "layer string, zoom int, tile_col int, tile_row int, band int, width int, height int, cell_type string, cells array<double>")
    cat.write_tiles(tiles.withColumn("written_at", F.current_timestamp()), store)
    catalog = spark.createDataFrame([("a", 9)], "layer string, zoom int")
    cat.write_catalog(catalog.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in cat.LAYER_CATALOG if f.name not in cat.LEVEL]), store)
    found = cat.read_layer(spark, store, "a", 9, bounds=(20, 50, 100, 130))
    assert sorted((r.tile_col, r.tile_row) for r in found.collect()) == [(32, 112), (32, 128), (48, 112), (48, 128)]
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    filters = " ".join(re.findall("PartitionFilters: .*", plan))
    for first, last in cat.block_ranges((20, 50, 100, 130)):
        assert f">= {first})" in filters and f"<= {last})" in filters
