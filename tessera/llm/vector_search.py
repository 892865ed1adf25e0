"""Approximate nearest neighbours of embedding vectors through a hierarchical k-means tree.

A tree of centroids is fitted on a bounded sample; every vector then belongs
to the leaf reached by walking to the nearest child. A query visits leaves
best bin first: a priority queue over the tree's nodes always opens the one
whose centroid is nearest. How many leaves it visits is calibrated on this very table: for
some queries the true neighbours are found by comparison with all vectors, and
the visits are widened until the leaves visited hold the wanted share of them.

The leaves, one after the other, are cut into blocks of bounded size, so small
leaves share a block and large ones span several. A block's vectors meet the
queries that visit its leaves in one task, which holds the block and streams the queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rolling import mixed
from tessera.llm.tables import one_row_per_id
from tessera.session import ship_package

#: Vectors that the tree is fitted on, about.
SAMPLE_ROWS = 32_768
BRANCHES = 8
#: A node with at most this many sampled vectors is a leaf.
LEAF_SAMPLE = 64
KMEANS_STEPS = 8
#: Queries whose true neighbours calibrate the search, about.
CALIBRATION_QUERIES = 256
RECALL = 0.96
#: Vectors that meet their queries in one task, at most about this many.
BLOCK_ROWS = 262_144
BLOCKS_AT_LEAST = 32
PAIRS_AT_ONCE = 1 << 21


class CentroidTree:
    """A tree over centroids; node 0 is the root and nodes without children are leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        centroids, self.children = [sample.mean(axis=0)], [[]]
        waiting = [(0, sample)]
        while waiting:
            node, points = waiting.pop()
            groups = _k_means(points, random) if len(points) > LEAF_SAMPLE else []
            for group in groups if len(groups) > 1 else []:
                self.children[node].append(len(centroids))
                waiting.append((len(centroids), group))
                centroids.append(group.mean(axis=0))
                self.children.append([])
        self.centroids = np.array(centroids)
        widest = max(map(len, self.children))
        self.padded = np.array([c + c[-1:] * (widest - len(c)) if c else [n] * widest for n, c in enumerate(self.children)], dtype=np.int64)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance to every centroid, less the vector's own squared length."""
        return np.einsum("ij,ij->i", self.centroids, self.centroids) - 2 * vectors @ self.centroids.T

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        at = np.zeros(len(vectors), dtype=np.int64)
        if not self.padded.shape[1]:
            return at
        distances = self.distances(vectors)
        while True:
            below = self.padded[at]
            nearest = np.take_along_axis(distances, below, axis=1).argmin(axis=1)
            below = below[np.arange(len(at)), nearest]
            if np.array_equal(below, at):
                return at
            at = below

    def leaves_by_nearness(self, distances: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order for one vector's distances to the centroids."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heappush(queue, (distances[child], child))


def _k_means(points: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """The points in up to BRANCHES groups; points that are all equal stay together."""
    centroids = np.unique(points[random.choice(len(points), BRANCHES, replace=False)], axis=0)
    for _ in range(KMEANS_STEPS):
        nearest = (np.einsum("ij,ij->i", centroids, centroids) - 2 * points @ centroids.T).argmin(axis=1)
        filled = np.unique(nearest)
        centroids = np.array([points[nearest == g].mean(axis=0) for g in filled])
    return [points[nearest == g] for g in filled]


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's k nearest vectors of a block as (query number, vector number, distance), its own id left out.

    Matrix products pick the candidates; their distances are then computed from
    the differences, so equal vectors are equally far and ties go to the smaller id.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    step = max(1, PAIRS_AT_ONCE // len(ids))
    for first in range(0, len(query_ids), step):
        asked = queries[first:first + step]
        lengths = np.einsum("ij,ij->i", asked, asked)
        near = lengths[:, None] + squares - 2 * asked @ vectors.T
        near[query_ids[first:first + step, None] == ids] = np.inf
        limit = np.partition(near, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(asked), np.inf)
        slack = 1e-12 * (lengths + squares.max())
        query, found = np.nonzero((near <= (limit + slack)[:, None]) & (near < np.inf))
        distance = np.empty(len(query))
        for at in range(0, len(query), 65_536):
            part = slice(at, at + 65_536)
            distance[part] = np.sqrt(((vectors[found[part]] - asked[query[part]]) ** 2).sum(axis=1))
        best = _first_k(query, distance, ids[found], k)
        query, found, distance = query[best], found[best], distance[best]
        yield query + first, found, distance


def _first_k(query: np.ndarray, distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k nearest, by query and nearness."""
    order = np.lexsort((ids, distance, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < k]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vector(vector: Column, element: str) -> Column:
    """Whether a vector is not null or empty, has finite components only, and is not all zero."""
    high, low = F.array_max(vector), F.array_min(vector)
    whole = ~F.array_contains(vector, F.lit(float("nan")).cast(element))  # null if a component is null
    return F.coalesce(whole & (high < float("inf")) & (low > float("-inf")) & ((high != 0) | (low != 0)), F.lit(False))


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``asks`` holds.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of float or
    double). Returns query_id, rank from 1, vec_id and score, the Euclidean
    distance; ties go to the smaller vec_id, and a query with fewer than ``k``
    possible neighbours gets them all.

    Vectors that are null, empty, all zero or hold null or non-finite
    components take no part, nor do those whose length is not the most common
    one. Rows that share a vec_id count once, with the smallest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = one_row_per_id(rows.where(F.col("vec_id").isNotNull() & usable_vector(F.col("embedding"), kind)), "vec_id")
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["size"])

    def about(number: int, df: DataFrame, rows_in: int) -> DataFrame:
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int(min(1, number / rows_in) * (1 << 40))
        return df.where(share) if rows_in > number else df

    sample = about(SAMPLE_ROWS, rows, common["count"]).select("vec_id", "embedding").toArrow().sort_by("vec_id")
    if not sample.num_rows:
        sample = rows.limit(1).select("embedding").toArrow()
    tree = CentroidTree(_matrix(sample["embedding"].combine_chunks()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                leaves = pa.array(tree.leaf_of(_matrix(part.column("embedding"))))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), leaves, part.column("embedding")], ["vec_id", "leaf", "embedding"])

    placed = rows.select("vec_id", "embedding").mapInArrow(place, f"vec_id long, leaf long, embedding array<{kind}>")
    rows_of = np.zeros(len(tree.children), dtype=np.int64)
    for leaf, count in placed.groupBy("leaf").count().collect():  # one row for each of the tree's leaves
        rows_of[leaf] = count
    asking = rows.where("asks").select("vec_id", "embedding")
    visits = _calibrated_visits(placed, about(CALIBRATION_QUERIES, asking, max(asking.count(), 1)), tree, k, recall)
    return _search(placed, asking, tree, rows_of, visits, k, kind)


def _calibrated_visits(placed: DataFrame, queries: DataFrame, tree: CentroidTree, k: int, recall: float) -> int:
    """The fewest leaf visits that reach the wanted recall for these queries, whose true neighbours are looked up."""
    asked = queries.toArrow().sort_by("vec_id")
    if not asked.num_rows:
        return 1
    query_ids, points = asked["vec_id"].to_numpy(), _matrix(asked["embedding"].combine_chunks())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, leaves = batch.column("vec_id").to_numpy(), batch.column("leaf").to_numpy()
                for query, found, distance in nearest_in_block(ids, _matrix(batch.column("embedding")), query_ids, points, k):
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(leaves[found]), pa.array(ids[found]), pa.array(distance)],
                                                     ["query_id", "leaf", "vec_id", "score"])

    true = _best(placed.mapInArrow(compare, "query_id long, leaf long, vec_id long, score double"), k).select("query_id", "leaf").toArrow()
    distances = tree.distances(points)
    turn = [{leaf: n for n, leaf in enumerate(tree.leaves_by_nearness(d), 1)} for d in distances]
    needed = np.array([turn[q][leaf] for q, leaf in zip(true["query_id"].to_pylist(), true["leaf"].to_pylist())])
    visits = 1
    while len(needed) and np.mean(needed <= visits) < recall:
        visits += 1
    return visits


def _search(placed: DataFrame, asking: DataFrame, tree: CentroidTree, rows_of: np.ndarray, visits: int, k: int, kind: str) -> DataFrame:
    first_row = np.cumsum(rows_of) - rows_of
    block_rows = min(BLOCK_ROWS, int(rows_of.sum()) // BLOCKS_AT_LEAST + 1)
    first_block, last_block = first_row // block_rows, (first_row + np.maximum(rows_of, 1) - 1) // block_rows
    columns = ["block", "asks", "leaves", "vec_id", "embedding"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, ids = batch.column("leaf").to_numpy(), batch.column("vec_id")
            row = first_row[leaf] + (mixed(ids.to_numpy().astype(np.uint64)) % rows_of[leaf].astype(np.uint64)).astype(np.int64)
            one_leaf = pa.ListArray.from_arrays(pa.array(np.arange(len(leaf) + 1, dtype=np.int32)), batch.column("leaf"))
            yield pa.RecordBatch.from_arrays([pa.array(row // block_rows), pa.array(np.zeros(len(leaf), dtype=bool)), one_leaf, ids, batch.column("embedding")], columns)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                sent, blocks, leaves = [], [], []
                for number, distances in enumerate(tree.distances(_matrix(part.column("embedding")))):
                    met, wanted = 0, {}
                    for visit, leaf in enumerate(tree.leaves_by_nearness(distances)):
                        if visit >= visits and met > k:  # more than k, since one may be the query itself
                            break
                        met += rows_of[leaf]
                        for block in range(first_block[leaf], last_block[leaf] + 1):
                            wanted.setdefault(block, []).append(leaf)
                    sent.extend([number] * len(wanted))
                    blocks.extend(wanted)
                    leaves.extend(wanted.values())
                part = part.take(pa.array(sent, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(np.ones(len(sent), dtype=bool)), pa.array(leaves, pa.list_(pa.int64())),
                                                  part.column("vec_id"), part.column("embedding")], columns)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = None, []
        for batch in batches:
            blocks, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in pairwise([0, *edges, len(blocks)] if len(blocks) else []):
                part = batch.slice(start, end - start)
                if blocks[start] != number:
                    number, held = blocks[start], []
                if not asks[start]:
                    held.append(part)
                    continue
                if isinstance(held, list):
                    held = _Block(held)
                if held.ids is not None:
                    yield pa.RecordBatch.from_arrays(held.nearest(part, k), ["query_id", "vec_id", "score"])

    schema = f"block long, asks boolean, leaves array<long>, vec_id long, embedding array<{kind}>"
    met = placed.mapInArrow(deal, schema).union(asking.mapInArrow(send, schema)).repartition("block").sortWithinPartitions("block", "asks")
    return _best(met.mapInArrow(answer, "query_id long, vec_id long, score double"), k).select("query_id", "rank", "vec_id", "score")


class _Block:
    """The vectors of one block, leaf by leaf."""

    def __init__(self, parts: list[pa.RecordBatch]):
        self.ids = None
        if parts:
            leaf = np.concatenate([p.column("leaves").flatten().to_numpy() for p in parts])
            order = np.argsort(leaf, kind="stable")
            self.ids = np.concatenate([p.column("vec_id").to_numpy() for p in parts])[order]
            self.vectors = np.concatenate([_matrix(p.column("embedding")) for p in parts])[order]
            leaves, starts = np.unique(leaf[order], return_index=True)
            self.rows = {n: slice(*edge) for n, edge in zip(leaves.tolist(), pairwise([*starts, len(leaf)]))}

    def nearest(self, queries: pa.RecordBatch, k: int) -> list[pa.Array]:
        """Query id, vector id and distance of the k nearest among the leaves that each query visits."""
        query_ids, vectors = queries.column("vec_id").to_numpy(), _matrix(queries.column("embedding"))
        visits: dict[int, list[int]] = {}
        for number, leaves in enumerate(queries.column("leaves").to_pylist()):
            for leaf in leaves:
                visits.setdefault(leaf, []).append(number)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for leaf in visits.keys() & self.rows.keys():
            asking, ids = np.array(visits[leaf]), self.ids[self.rows[leaf]]
            for query, vector, distance in nearest_in_block(ids, self.vectors[self.rows[leaf]], query_ids[asking], vectors[asking], k):
                found.append((asking[query], ids[vector], distance))
        query, ids, distance = map(np.concatenate, zip(*found))
        best = _first_k(query, distance, ids, k)
        return [pa.array(query_ids[query[best]]), pa.array(ids[best]), pa.array(distance[best])]


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, for spot checks of what lies close together."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
