"""Work on tiles holds few of them at once, and request logs are read in every form that Spark writes."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import tiling
from tessera.plans import tiling_jobs
from tessera.session import BATCH_BYTES, KERNEL_ROWS, MOST_BATCH_BYTES, few_rows_at_once, lazy_arrow_udf, ship_package


def test_kernels_see_few_rows_of_a_large_batch():
    seen = []

    def kernel(tile: pa.Array, weight: pa.Array) -> pa.Array:
        seen.append(len(tile))
        return weight

    batches = [(pa.array(range(n)), pa.array(range(n, 2 * n))) for n in (1000, 0, 3)]
    given_back = [v for part in few_rows_at_once(kernel)(iter(batches)) for v in part.to_pylist()]
    assert given_back == [*range(1000, 2000), 3, 4, 5]
    assert max(seen) == KERNEL_ROWS


@pytest.fixture
def usual_batches(spark):
    """The session with Spark's own Arrow settings."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows)
    spark.conf.unset(rows)
    spark.conf.unset(BATCH_BYTES)
    yield spark
    spark.conf.set(rows, before)
    spark.conf.unset(BATCH_BYTES)


def test_workers_get_few_megabytes_at_a_time(usual_batches):
    @lazy_arrow_udf("long")
    def batch_bytes(cells: pa.Array) -> pa.Array:
        return pa.array([cells.get_total_buffer_size()] * len(cells), pa.int64())

    tile = 65536 * 8
    tiles = usual_batches.range(0, 60, 1, 1).select(F.array_repeat(F.col("id").cast("double"), 65536).alias("cells"))
    sizes = [r[0] for r in tiles.select(batch_bytes("cells")).collect()]
    assert len(sizes) == 60
    assert max(sizes) <= MOST_BATCH_BYTES + 2 * tile


def test_operators_on_texts_get_few_megabytes_at_a_time(usual_batches):
    def batch_bytes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    docs = usual_batches.range(0, 9000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 400).alias("text"))
    ship_package(usual_batches)  # as every operator on texts does first
    sizes = docs.mapInArrow(batch_bytes, "n long, size long").collect()
    assert sum(r["n"] for r in sizes) == 9000
    assert max(r["size"] for r in sizes) <= 1.1 * MOST_BATCH_BYTES


def test_a_limit_that_the_session_sets_is_kept(usual_batches):
    usual_batches.conf.set(BATCH_BYTES, "1000000")
    lazy_arrow_udf("long")(lambda ids: ids)("id")
    assert usual_batches.conf.get(BATCH_BYTES).rstrip("b") == "1000000"


def test_checksums_make_no_row_for_each_pixel(spark, small, monkeypatch):
    merged, merge = [], tiling.merge_offers
    monkeypatch.setattr(tiling, "merge_offers", lambda offers, *rest: merged.append(offers) or merge(offers, *rest))
    tiling_jobs.tile_checksums(spark, small)
    assert sum(offers.count() for offers in merged) == 0
