"""How many requests a least-recently-used cache of each size would answer.

A request is a hit in every cache that is larger than its reuse distance: the
number of other keys asked for since the last request for its key. With
requests numbered in order and ``last`` the number of the one before for the
same key, that is

    (earlier requests whose own ``last`` is smaller) - (last + 1)

because everything up to ``last`` counts there and is no longer of interest.
Such pairs are counted in three parts, so that no task sees the whole log:
within blocks of requests, within blocks of ``last``, and between blocks from
a table of their sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, stored

#: Requests that one task compares at a time.
BLOCK_REQUESTS = 1 << 20


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value, how many values before it are smaller; values must differ, but for those not asked about.

    Places are halved again and again, in order of value: what lies in the left
    half of a place's pair of halves and came up earlier is smaller and before it.
    """
    found = np.zeros(len(values), dtype=np.int64)
    places = np.argsort(values, kind="stable")
    for bit in reversed(range(max(len(values) - 1, 0).bit_length())):
        right = (places >> bit) & 1 == 1
        left_so_far = np.cumsum(~right)
        pair = places >> (bit + 1)
        starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        before_pair = np.append(0, left_so_far)[starts]
        found[places[right]] += (left_so_far - np.repeat(before_pair, np.diff(np.append(starts, len(places)))))[right]
        places = places[np.argsort(places >> bit, kind="stable")]
    return found


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the rows' number from 0 in the given order, by a distributed sort."""
    count = rows.count()
    parts = count // BLOCK_REQUESTS + 1
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = stored(ranged.select("*", F.spark_partition_id().alias("_part"),
                                  F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at")), "sorted-requests")
    sizes = ranged.groupBy("_part").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_start"))  # one row for each part
    return ranged.join(broadcast_if_small(starts), "_part").withColumn("place", F.col("_start") + F.col("_at")).drop("_part", "_at", "_start")


def with_last(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add ``block``, ``last`` (the place of the key's request before, -1 if none) and ``last_block``.

    A key's requests meet block by block, so a busy key is no large group.
    """
    rows = rows.withColumn("block", F.floor(F.col("place") / BLOCK_REQUESTS))
    ends = rows.groupBy(*key, "block").agg(F.max("place").alias("_end"))
    ends = ends.select(*[F.col(k).alias(f"_{k}") for k in key], F.col("block").alias("_block"),
                       F.lag("_end").over(Window.partitionBy(*key).orderBy("block")).alias("_end"))
    same = F.col("block") == F.col("_block")
    for k in key:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    inside = F.lag("place").over(Window.partitionBy(*key, "block").orderBy("place"))
    rows = rows.withColumn("_inside", inside).join(ends, same)
    last = F.coalesce("_inside", "_end", F.lit(-1))
    return rows.select("place", "block", last.alias("last"), F.floor(last / BLOCK_REQUESTS).alias("last_block"))


def _count_in_block(table: pa.Table) -> pa.Table:
    place, last = (table.column(c).to_numpy() for c in ("place", "last"))
    order = np.argsort(place)
    again = last[order] >= 0
    return pa.table({"place": place[order][again], "n": smaller_before(last[order])[again]})


def _count_in_last_block(table: pa.Table) -> pa.Table:
    place, block, last = (table.column(c).to_numpy() for c in ("place", "block", "last"))
    order = np.lexsort((-last, block))  # requests of the same block are counted there
    return pa.table({"place": place[order], "n": smaller_before(last[order])})


def reuse_distances(rows: DataFrame) -> DataFrame:
    """``place`` and ``distance`` of the requests (see ``with_last``) whose key was asked for before."""
    again = rows.where("last >= 0")
    near = rows.groupBy("block").applyInArrow(_count_in_block, "place long, n long")
    far = again.groupBy("last_block").applyInArrow(_count_in_last_block, "place long, n long")
    # Requests in earlier blocks with a last request in earlier blocks, for every pair of blocks.
    sizes = rows.groupBy("block", "last_block").count()
    n_blocks = -(-rows.count() // BLOCK_REQUESTS)
    grid = rows.sparkSession.range(n_blocks).select(F.col("id").alias("block"), F.explode(F.sequence(F.lit(-1).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("last_block"))
    earlier = (Window.unboundedPreceding, -1)
    filled = grid.join(sizes, ["block", "last_block"], "left")
    filled = filled.withColumn("count", F.sum("count").over(Window.partitionBy("block").orderBy("last_block").rowsBetween(*earlier)))
    filled = filled.withColumn("count", F.sum("count").over(Window.partitionBy("last_block").orderBy("block").rowsBetween(*earlier)))
    between = again.join(broadcast_if_small(filled), ["block", "last_block"]).select("place", F.coalesce("count", F.lit(0)).alias("n"))
    counts = near.union(far).union(between).union(again.select("place", -F.col("last") - 1))
    return counts.groupBy("place").agg(F.sum("n").alias("distance"))


def cache_hit_rates(requests: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Hits of a cache of the 1, 2, 4, 8 ... most recently requested keys over the whole log.

    ``order`` must tell all rows apart. Ends with the first capacity that holds
    every key; no rows without requests. Columns: capacity, requests, hits, hit_share.
    """
    rows = stored(with_last(numbered(requests.select(*dict.fromkeys(key + order)), order), key), "requests-with-last")
    requests, keys = rows.agg(F.count("*"), F.count_if(F.col("last") < 0)).first()
    top = max(keys - 1, 0).bit_length()
    distance = F.col("distance")
    least = F.when(distance == 0, 0).otherwise(F.length(F.bin(distance)))  # exponent of the least capacity above the distance
    by_size = reuse_distances(rows).groupBy(least.alias("least")).agg(F.count("*").alias("n"))
    hits = by_size.select(F.explode(F.sequence("least", F.lit(top))).alias("id"), "n").groupBy("id").agg(F.sum("n").alias("hits"))
    rates = rows.sparkSession.range(top + 1 if requests else 0).join(hits, "id", "left").select(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").cast("int")).alias("capacity"),
        F.lit(requests).cast("long").alias("requests"), F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
    return rates.withColumn("hit_share", F.col("hits") / F.col("requests"))
