"""Tables that a job writes to the shared folder between its steps, and runs of rows that share a key."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_folder

#: Whether shuffle files go when the query that made them ends; else they stay until the driver collects its garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` as a table in the shared folder.

    It cuts the lineage, outlives lost executors, and tells Spark its true
    size, so that a join broadcasts it only if it is small. What was shuffled
    for it is removed from the executors' disks.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def one_row_per_id(df: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` with each id once: of rows that share one, the smallest by all columns in turn.

    Only the ids are shuffled to find the repeated ones.
    """
    repeated = written(df.groupBy(key).count().where("count > 1").select(key), "repeated-ids")
    if repeated.isEmpty():
        return df
    rest = [c for c in df.columns if c != key]
    least = df.join(repeated, key, "left_semi").groupBy(key).agg(F.min(F.struct(*rest)).alias("_row"))
    return df.join(repeated, key, "left_anti").unionByName(least.select(key, "_row.*"))


def digests_of_runs(rows: DataFrame, separator: str) -> DataFrame:
    """The SHA-256 of the last column's strings, joined, for each run of rows that are equal in the long columns before it.

    The runs are read as they lie in the partitions and streamed, so they may be of any length.
    """
    *keys, _ = rows.columns

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for now, run in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[:-1]):
                joined = separator.join(row[-1] for row in run)
                if now == key:
                    running.update((separator + joined).encode())
                    continue
                if running:
                    done.append((*key, running.hexdigest()))
                key, running = now, hashlib.sha256(joined.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*keys, "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, running.hexdigest())], [*keys, "sha256"])

    return rows.mapInArrow(digest, ", ".join(f"{k} long" for k in keys) + ", sha256 string")


def complete_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs of equal keys with the runs' edges, from batches in which equal keys are neighbours."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and keys[-1] == held[0].column(key)[0].as_py():
            held.append(batch)
            continue
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        yield _with_edges(held + [batch.slice(0, cut)], key)
        held = [batch.slice(cut)]
    if held:
        yield _with_edges(held, key)


def _with_edges(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    keys = table.column(key).to_numpy()
    edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return table, np.concatenate([[0], edges, [len(keys)]]) if len(keys) else np.zeros(1, dtype=np.int64)
