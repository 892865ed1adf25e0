"""Near-duplicate documents by a chosen-path similarity join.

Documents are the sets of their five-word shingles. Each random tree branches
them by minwise tokens: two sets share such a token with a chance equal to
their similarity, so similar documents stay together while a node's documents
are branched again and again, until a node is small enough to compare all of
its members. Independent trees repeat this until a pair at the threshold is
missed once in thousands of times.

- Documents with equal sets are joined first and travel as one.
- Small nodes are compared by short sketches. Members that may be similar are
  then compared by their full sets, so every link is exact.
- Nodes that stay large after all levels hold copies of one text, or texts over
  one template. Those that share members form a family. Members are linked to
  their node's central document first; then every pair of the family that this
  has not joined is compared by full sets, in blocks. Copies of one text
  need little more than the first step, so only templates take quadratic time.
- Within a node a document needs only one link into its component, so the
  number of links never exceeds the number of members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bloom import with_maybe
from tessera.llm.components import components
from tessera.llm.rolling import mixed
from tessera.llm.shingles import shingle_sets
from tessera.llm.tables import complete_runs, written
from tessera.session import ship_package

PERCENT = 75
TREES = 20
LEVELS = 3
NODE_DOCS = 256
#: Large families are compared in blocks of up to so many documents.
BLOCK_DOCS = 2048
#: Share of equal sketch entries from which two documents are compared in full:
#: 3.5 standard deviations below the threshold.
MAYBE = 0.55

_COORDINATES = np.random.default_rng(7).integers(1, 1 << 63, (TREES * LEVELS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The minimum of a set's hashes under each of the random functions."""
    best = np.full(len(_COORDINATES), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(best, (shingles[at:at + 2048] * _COORDINATES).min(axis=1), out=best)
    return best


def profile_documents(docs: DataFrame) -> DataFrame:
    """Per document: the size and 128-bit hash of its shingle set, its path in each tree, and a sketch."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, paths, sketches = [], [], [], []
            for shingles in shingle_sets(t.as_py() for t in batch.column("text")):
                sizes.append(len(shingles))
                if len(shingles):
                    tokens = minwise(shingles)
                    hashes.append((shingles.sum(), np.bitwise_xor.reduce(mixed(shingles + np.uint64(1)))))
                    steps = mixed(tokens + np.arange(len(tokens), dtype=np.uint64)).reshape(TREES, LEVELS)
                    paths.append(np.cumsum(steps, axis=1).ravel())
                    sketches.append(mixed(tokens).astype(np.uint8).tobytes())
                else:
                    hashes.append((0, 0))
                    paths.append(np.zeros(0, dtype=np.uint64))
                    sketches.append(b"")
            low, high = np.array(hashes, dtype=np.uint64).view(np.int64).T
            lengths = np.cumsum([0, *map(len, paths)])
            flat = np.concatenate(paths).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(low.copy()), pa.array(high.copy()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat)), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "paths", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, set_a long, set_b long, paths array<long>, sketch binary")


def tree_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The node that each tree leaves a document in.

    Rows (node, doc_id, sketch) for small nodes, and (doc_id, centre) with the
    central document of nodes that are still large, if there are any.
    """
    rows = sets.select("doc_id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "paths")
    rows = rows.withColumn("path", F.slice("paths", F.col("tree") * LEVELS + 1, LEVELS)).drop("paths")
    small = []
    for level in range(LEVELS):
        keyed = rows.withColumn("node", F.xxhash64("tree", F.col("path")[level]))
        large = written(keyed.groupBy("node").agg(F.count("*").alias("members"), F.min_by("doc_id", F.xxhash64("doc_id")).alias("centre"))
                        .where(F.col("members") > NODE_DOCS), "nodes")
        small.append(keyed.join(large, "node", "left_anti").select("node", "doc_id", "sketch"))
        if large.isEmpty():
            return reduce(DataFrame.union, small), None
        if level < LEVELS - 1:
            rows = written(keyed.join(large.select("node"), "node", "left_semi").drop("node"), "branches")
    return reduce(DataFrame.union, small), keyed.join(large, "node").select("doc_id", "centre").distinct()


def joined(alike: np.ndarray) -> list[np.ndarray]:
    """Groups of two or more members that a symmetric table of likeness connects."""
    left, groups = np.ones(len(alike), dtype=bool), []
    while left.any():
        first = int(left.argmax())
        left[first] = False
        group, queue = [first], [first]
        while queue:
            near = np.flatnonzero(alike[queue.pop()] & left)
            left[near] = False
            group += near.tolist()
            queue += near.tolist()
        if len(group) > 1:
            groups.append(np.sort(group))
    return groups


def _maybe_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each small node that their sketches connect, as lists of documents."""
    for table, edges in complete_runs(batches, "node"):
        found = []
        docs, sketches = table.column("doc_id").to_numpy(), table.column("sketch")
        for run in np.flatnonzero(np.diff(edges) > 1):
            at, end = edges[run], edges[run + 1]
            sketch = np.frombuffer(b"".join(sketches[at:end].to_pylist()), dtype=np.uint8).reshape(end - at, -1)
            if end - at == 2:
                if np.count_nonzero(sketch[0] == sketch[1]) >= MAYBE * sketch.shape[1]:
                    found.append(np.sort(docs[at:end]))
                continue
            alike = np.array([np.count_nonzero(sketch == one, axis=1) for one in sketch]) >= MAYBE * sketch.shape[1]
            found += [np.sort(docs[at:end][group]) for group in joined(alike)]
        yield pa.RecordBatch.from_arrays([pa.array([f.tolist() for f in found], pa.list_(pa.int64()))], ["members"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within each list: every member that has one gets a chain of them to its component's first."""
    for table, edges in complete_runs(batches, "list"):
        found = []
        for at, end in zip(edges[:-1], edges[1:]):
            docs = table.column("doc_id")[at:end].to_pylist()
            sets = list(shingle_sets(t.as_py() for t in table.column("text")[at:end]))
            sizes = np.array([len(s) for s in sets])
            everything, borders = np.concatenate(sets), np.cumsum(sizes) - sizes
            apart = np.ones(len(docs), dtype=bool)
            for first in range(len(docs)):
                queue = [first] if apart[first] else []
                apart[first] = False
                while queue and apart.any():
                    one = sets[member := queue.pop()]
                    place = np.minimum(np.searchsorted(one, everything), len(one) - 1)
                    common = np.add.reduceat(one[place] == everything, borders, dtype=np.int64)
                    near = np.flatnonzero(apart & (100 * common >= PERCENT * (len(one) + sizes - common)))
                    apart[near] = False
                    queue += near.tolist()
                    found += [(docs[member], docs[n]) for n in near]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(t.as_py() for t in batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two shingle sets reach the threshold."""
    found = []
    for a, b in zip(left, right):
        a, b = (np.frombuffer(x.as_py(), dtype=np.uint64) for x in (a, b))
        common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
        found.append(100 * common >= PERCENT * (len(a) + len(b) - common))
    return pa.array(found, pa.bool_())


def common_shingles(left: list[np.ndarray], right: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right, by products of presence tables."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)))
    if not len(shared):
        return common
    sides = []
    for sets in (left, right):
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.minimum(np.searchsorted(shared, flat), len(shared) - 1)
        held = np.flatnonzero(shared[place] == flat)
        held = held[np.argsort(place[held], kind="stable")]
        sides.append((len(sets), owner[held], place[held]))
    for at in range(0, len(shared), width):
        tables = []
        for n, owner, place in sides:
            first, last = np.searchsorted(place, [at, at + width])
            tables.append(np.zeros((n, min(width, len(shared) - at)), dtype=np.float32))
            tables[-1][owner[first:last], place[first:last] - at] = 1
        common += tables[0] @ tables[1].T
    return common


def spanning_links(alike: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) out of a table of likeness that connect all that the table connects, without circles."""
    rows, columns, found = alike.any(axis=1), alike.any(axis=0), []
    while rows.any():
        queue = [int(rows.argmax())]
        rows[queue[0]] = False
        while queue:
            near = np.flatnonzero(alike[row := queue.pop()] & columns)
            columns[near] = False
            found += [(row, c) for c in near.tolist()]
            if len(near):
                through = alike[:, near]
                more = np.flatnonzero(through.any(axis=1) & rows)
                rows[more] = False
                found += zip(more.tolist(), near[through[more].argmax(axis=1)].tolist())
                queue += more.tolist()
    return found


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links between the two sides of each block."""
    for table, edges in complete_runs(batches, "block"):
        for at, end in zip(edges[:-1], edges[1:]):
            part = table.slice(at, end - at)
            docs, apart = part.column("doc_id").to_numpy(), part.column("apart").to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in part.column("shingles").to_pylist()]
            left, right = np.flatnonzero(apart), np.flatnonzero(~apart)
            if not len(left) or not len(right):
                continue
            sizes = np.array([len(s) for s in sets])
            common = common_shingles([sets[i] for i in left], [sets[i] for i in right])
            found = spanning_links(100 * common >= PERCENT * (sizes[left][:, None] + sizes[right] - common))
            yield pa.RecordBatch.from_arrays([pa.array([docs[left[a]] for a, _ in found], pa.int64()),
                                              pa.array([docs[right[b]] for _, b in found], pa.int64())], ["a", "b"])


def family_links(docs: DataFrame, dense: DataFrame) -> DataFrame:
    """Exact links (a, b) among the members of large nodes, given as rows (doc_id, centre).

    The members that links to centres join to the largest part of a family need
    no comparison with each other. All others are compared with the whole family.
    """
    dense = written(dense, "dense")
    members = dense.select("doc_id").distinct()
    texts = with_maybe(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", members).where("_maybe").drop("_maybe")
    sets = written(texts.join(members, "doc_id", "left_semi").mapInArrow(_with_shingles, "doc_id long, shingles binary"), "shingles")
    centres = written(sets.join(dense.select(F.col("centre").alias("doc_id")).distinct(), "doc_id", "left_semi")
                      .select(F.col("doc_id").alias("centre"), F.col("shingles").alias("central")), "centres")
    pairs = dense.where("doc_id != centre").join(sets, "doc_id").join(centres, "centre")
    central = written(pairs.where(F.arrow_udf(_similar, "boolean")("shingles", "central"))
                      .select(F.col("doc_id").alias("a"), F.col("centre").alias("b")), "central-links")
    for name, links in (("family", dense), ("part", central)):
        roots = components(links).select(F.col("node").alias("doc_id"), "root")
        members = members.join(roots, "doc_id", "left").withColumn(name, F.coalesce("root", "doc_id")).drop("root")
    members = written(members, "families")
    families = (members.groupBy("family", "part").count().groupBy("family")
                .agg(F.max_by("part", F.struct("count", "part")).alias("largest"), F.sum("count").alias("n"), F.max("count").alias("joined"))
                .where("n > joined"))
    blocks = lambda n: F.least(F.ceil(n / NODE_DOCS), F.greatest(F.lit(16), F.ceil(n / BLOCK_DOCS))).cast("int")
    families = written(families.select("family", "largest", blocks(F.col("n") - F.col("joined")).alias("rows"), blocks(F.col("n")).alias("columns")), "open")
    members = members.join(families, "family")
    side = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = members.where("part != largest").select("doc_id", F.lit(True).alias("apart"), "family", side("rows").alias("row"), every("columns").alias("column"))
    right = members.select("doc_id", F.lit(False).alias("apart"), "family", every("rows").alias("row"), side("columns").alias("column"))
    dealt = left.union(right).select("doc_id", "apart", F.xxhash64("family", "row", "column").alias("block")).join(sets, "doc_id")
    return central.union(dealt.repartition("block").sortWithinPartitions("block").mapInArrow(_block_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document of (doc_id, text): ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when their shingle sets have a Jaccard similarity of 0.75 or
    more; ``component_id`` is the smallest doc_id that links lead to, and
    ``kept`` is true for that document alone. Null texts and texts without words
    have no shingles and stay alone. doc_id must be unique.
    """
    ship_package(docs.sparkSession)
    profiles = written(profile_documents(docs), "profiles")
    sets = written(profiles.where("n_shingles > 0").groupBy("set_a", "set_b")
                   .agg(F.min(F.struct("doc_id", "paths", "sketch")).alias("first")).select("set_a", "set_b", "first.*"), "sets")
    nodes, dense = tree_nodes(sets)
    lists = nodes.repartition("node").sortWithinPartitions("node").mapInArrow(_maybe_similar, "members array<long>").distinct()
    members = written(lists.select(F.xxhash64("members").alias("list"), F.explode("members").alias("doc_id")), "members")
    texts = with_maybe(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", members.select("doc_id").distinct())
    texts = members.join(texts.where("_maybe").drop("_maybe"), "doc_id")
    links = texts.repartition("list").sortWithinPartitions("list", "doc_id").mapInArrow(_links, "a long, b long")
    if dense is not None:
        links = links.union(family_links(docs, dense))
    roots = components(links).withColumnRenamed("node", "doc_id")
    classes = sets.join(roots, "doc_id", "left").select("set_a", "set_b", F.coalesce("root", "doc_id").alias("class_id"))
    result = profiles.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
