"""The prefix trie of conversations: which opening turns they share, and what sharing them saves.

A node stands for one sequence of opening turns. Its key is a hash of that
sequence that grows turn by turn, so equal openings meet in one aggregate and
no text leaves the first projection. The number of turns at and below a node,
its weight, follows from the lengths of its conversations alone.

Sums over whole subtrees come from a centroid decomposition of the parent
edges. A component is split at its centroid, the deepest node that holds half
of its weight; what lies below has its total added to every node on the path from the
centroid to the component's top, and the parts are split further until
nothing is left. No part weighs more than half of the one it came from, so a few
rounds do, however deep or wide the trie is.

Large tries are first cut into parts that fit a task, where the weight passes
multiples of a bound. Parts below the bound are whole subtrees. Above it they are
single paths, because two children cannot both stay there. The tree of those paths is summed
up first and its totals handed to the nodes they hang from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import complete_runs, digests_of_runs, written
from tessera.session import ship_package

#: Weight at which the trie is cut into parts, or the root of the number of turns if that is more.
PART_WEIGHT = 65_536
SUMS = ["n_leaves", "saved_tokens"]
NO_ENDS = hashlib.sha256().hexdigest()


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Column sums of ``values`` over each node's subtree in a forest.

    ``parent`` holds the parent's place, or -1 at a top. ``weight`` is a
    subtree's weight, where every node weighs something by itself.
    """
    up, weight = parent.copy(), weight.astype(np.int64)
    sums = np.zeros_like(values)
    left = np.arange(len(up))
    top = _tops(up)
    while len(left):
        central = left[2 * weight[left] >= weight[top[left]]]
        central = central[np.lexsort((weight[central], top[central]))]
        central = central[np.flatnonzero(np.diff(top[central], prepend=-1))]  # the deepest of each component
        at, cut = up[central], weight[central]
        is_central = np.zeros(len(up), dtype=bool)
        is_central[central] = True
        hanging = left[(up[left] >= 0) & is_central[up[left]]]
        above = up[hanging]
        up[hanging] = up[central] = -1
        top = _tops(up)
        totals = np.zeros_like(values)
        np.add.at(totals, top[left], values[left])
        found = totals[central]  # the centroids alone, and then the parts that hang from them
        place = np.zeros(len(up), dtype=np.int64)
        place[central] = np.arange(len(central))
        np.add.at(found, place[above], totals[hanging])
        sums[central] += found
        while len(at):
            inside = at >= 0
            at, cut, found = at[inside], cut[inside], found[inside]
            sums[at] += found
            weight[at] -= cut
            at = up[at]
        left = left[~is_central[left]]
    return sums


def _tops(up: np.ndarray) -> np.ndarray:
    """The top of each node's component, by doubling the steps taken."""
    top = np.where(up < 0, np.arange(len(up)), up)
    while not np.array_equal(further := top[top], top):
        top = further
    return top


def _summed(nodes: DataFrame) -> DataFrame:
    """Replace SUMS by their sums over subtrees; ``part`` names the trees that lie in one task. Adds ``n_inside``, the children there."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in complete_runs(batches, "part"):
            if not table.num_rows:
                continue
            node, above, part = table["node"].to_numpy(), table["parent"].fill_null(0).to_numpy(), table["part"].to_numpy()
            order = np.argsort(node)
            place = order[np.minimum(np.searchsorted(node, above, sorter=order), len(node) - 1)]
            parent = np.where((node[place] == above) & (part[place] == part) & table["parent"].is_valid().to_numpy(), place, -1)
            sums = subtree_sums(parent, table["weight"].to_numpy(), np.stack([table[c].to_numpy() for c in SUMS], axis=1))
            for n, c in enumerate(SUMS):
                table = table.set_column(table.column_names.index(c), c, pa.array(sums[:, n]))
            yield from table.append_column("n_inside", pa.array(np.bincount(parent[parent >= 0], minlength=len(node)))).to_batches()

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.repartition("part").sortWithinPartitions("part").mapInArrow(add_up, f"{fields}, n_inside long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_weight: int = PART_WEIGHT) -> DataFrame:
    """One row per distinct sequence of opening turns, from none (the root) to whole conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list
    further conv_ids, those without turns. Null roles and texts count as
    empty. Turns are ordered by number, null first, and equal numbers by a
    hash of their content; repeated rows are turns of their own.

    conv_id and depth (the number of turns) name a node, conv_id being the
    smallest of the ``n_convs`` conversations that begin so, and
    parent_conv_id does so for the node one turn shorter. n_children counts
    nodes one turn longer, n_leaves the nodes at or below that no conversation continues.
    saved_tokens is what storing each shared turn once saves, in UTF-8 bytes,
    summed over the subtree. ends_sha256 is the hash of the ids of those conversations that end
    here, ascending and joined by commas. Without conversations there are no rows.
    """
    ship_package(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.octet_length(text).alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    paths = hashed.withColumns({"depth": F.row_number().over(order), "length": F.count("*").over(Window.partitionBy("conv_id"))})
    paths = written(paths.select("conv_id", F.col("depth").cast("long").alias("depth"), "length", "bytes",
                                 F.bit_xor(F.xxhash64("depth", "a")).over(so_far).alias("key"),
                                 F.bit_xor(F.xxhash64("b", "depth")).over(so_far).alias("key2")), "conversation-paths")
    part_weight = max(part_weight, isqrt(paths.count())) if part_weight == PART_WEIGHT else part_weight

    shared = paths.groupBy("key", "key2").agg(F.min("conv_id").alias("first_conv"), F.count("*").alias("n_convs"),
                                              F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    order = Window.partitionBy("conv_id").orderBy("depth")
    band = F.floor(F.col("weight") / part_weight)
    steps = paths.join(shared, ["key", "key2"]).withColumns({
        "node": F.xxhash64("first_conv", "depth"), "parent_conv_id": F.lag("first_conv").over(order),
        "starts": F.coalesce(F.lag(band).over(order) != band, F.lit(True))})
    steps = steps.withColumn("part", F.last(F.when(F.col("starts"), F.col("node")), True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    steps = written(steps.withColumns({"parent": F.lag("node").over(order), "parent_part": F.lag("part").over(order)})
                    .where("conv_id = first_conv or depth = length")
                    .select("conv_id", "first_conv", "depth", "length", "parent_conv_id", "n_convs", "weight", "node", "parent", "part", "parent_part", "starts",
                            (F.col("weight") == F.col("n_convs")).cast("long").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "conversation-nodes")
    nodes = steps.where("conv_id = first_conv").drop("first_conv", "length")
    below = _summed(nodes.where(F.col("weight") < part_weight)).withColumnRenamed("n_inside", "n_children")
    heavy = nodes.where(F.col("weight") >= part_weight)
    if not heavy.isEmpty():
        below = written(below, "conversation-subtrees")
        below = below.unionByName(_heavy_sums(heavy, below))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS]
    below = written(below.select(columns), "conversation-trie")

    everyone = paths.where("depth = 1").select("conv_id")
    silent = everyone.limit(0)
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(everyone, "conv_id", "left_anti")
    lowest, n_convs = everyone.union(silent).agg(F.min("conv_id"), F.count("*")).first()
    opening = below.where("depth = 1").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    root = turns.sparkSession.createDataFrame([(lowest, 0, None, n_convs, opening[0], opening[1] or 1, opening[2] or 0)] if n_convs else [], below.schema)
    lowest = F.lit(lowest).cast("long")
    trie = below.withColumn("parent_conv_id", F.when(F.col("depth") == 1, lowest).otherwise(F.col("parent_conv_id"))).union(root)

    ends = steps.where("depth = length").select("first_conv", "depth", "conv_id").union(silent.select(lowest, F.lit(0).cast("long"), "conv_id"))
    ends = ends.repartition("first_conv", "depth").sortWithinPartitions("first_conv", "depth", "conv_id")
    ends = digests_of_runs(ends.select(F.col("first_conv").alias("conv_id"), "depth", F.col("conv_id").cast("string").alias("id")), ",")
    return trie.join(ends, ["conv_id", "depth"], "left").select(*columns, F.coalesce("sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def _heavy_sums(heavy: DataFrame, below: DataFrame) -> DataFrame:
    """Subtree sums of the nodes above the cutting weight, whose parts are paths; ``below`` has those of all others."""
    def hung(df: DataFrame, parts: DataFrame) -> DataFrame:
        """Add to each node what hangs from it: its own children of other parts and their totals."""
        gifts = parts.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
            F.count("*").alias("_n"), *[F.sum(c).alias(f"_{c}") for c in SUMS])
        df = df.join(gifts, ["conv_id", "depth"], "left")
        df = df.withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in SUMS} | {"n_children": F.col("n_children") + F.coalesce("_n", F.lit(0))})
        return df.drop("_n", *[f"_{c}" for c in SUMS])

    heavy = written(hung(heavy.withColumn("n_children", F.lit(0).cast("long")), below.where("starts")), "conversation-stems")
    tops = heavy.where("starts").drop(*SUMS, "node", "parent")
    totals = heavy.groupBy("part").agg(*[F.sum(c).alias(c) for c in SUMS], F.max("depth").alias("bottom"))
    stems = written(tops.join(totals, "part").withColumns({"node": F.col("part"), "parent": F.col("parent_part"), "part": F.lit(0).cast("long")}), "conversation-stems")
    # There are at most four stems for each multiple of the cutting weight, which grows with the root of the input.
    heavy = hung(heavy, _summed(stems))
    heavy = heavy.join(stems.select(F.col("node").alias("part"), "bottom"), "part")
    heavy = _summed(heavy.withColumn("weight", F.col("bottom") - F.col("depth") + 1).drop("bottom"))
    return heavy.withColumn("n_children", F.col("n_children") + F.col("n_inside")).drop("n_inside")
