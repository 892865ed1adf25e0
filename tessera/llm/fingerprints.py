"""Document fingerprints: one-permutation MinHash, densified, as packed low-order bits.

Each shingle is hashed once. The hash picks one of 512 bins, and a bin keeps
its smallest value. An empty bin copies a full one that a hash of its own number
picks, the same in every document (optimal densification). Of each
bin four bits are stored. Two bins of unlike documents agree in them by chance
once in 16, which the likeness corrects for. Its standard error is about 0.02.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.rolling import mixed
from tessera.llm.shingles import shingle_sets
from tessera.session import ship_package

BINS = 512
BITS = 4
#: Bytes of text whose documents are put in order together.
SLICE_BYTES = 8 << 20
MOST_SLICES = 20_000

#: Mixed into each bin's value, so that bins which share one differ in the bits stored.
_NUMBERS = mixed(np.arange(1, BINS + 1, dtype=np.uint64))
_EMPTY = np.uint64(np.iinfo(np.uint64).max)
#: The bins that each empty bin tries one after the other.
_PICKS = (mixed(np.arange(8 * BINS * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int16).reshape(-1, BINS)


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin, empty bins filled from others; shingles are sorted distinct hashes."""
    bins = np.full(BINS, _EMPTY)
    number = (shingles // np.uint64(2 ** 64 // BINS)).astype(np.int64)
    bins[number[::-1]] = shingles[::-1]  # of a bin's hashes the first, the smallest, is written last
    full = bins != _EMPTY
    empty = np.flatnonzero(~full)
    tried = 0
    while len(empty) and tried < len(_PICKS):
        picks = _PICKS[tried:4 * tried + 8, empty]
        hits = full[picks]
        hit = hits.any(axis=0)
        bins[empty[hit]] = bins[picks[hits.argmax(axis=0)[hit], np.flatnonzero(hit)]]
        empty, tried = empty[~hit], 4 * tried + 8
    if not len(empty):
        return bins
    places = np.flatnonzero(full)  # bins that no pick has met take the next full one
    bins[empty] = bins[places[np.searchsorted(places, empty) % len(places)]]
    return bins


def fingerprint(text: Column) -> Column:
    """A text's fingerprint as hexadecimal digits, one per bin; empty for null texts and texts without words."""
    def make(texts: pa.Array) -> pa.Array:
        found = []
        for shingles in shingle_sets(t.as_py() for t in texts):
            bits = (mixed(bin_minima(shingles) ^ _NUMBERS) & np.uint64(2 ** BITS - 1)).astype(np.uint8) if len(shingles) else np.zeros(0, np.uint8)
            found.append((bits[::2] << BITS | bits[1::2]).tobytes().hex())
        return pa.array(found, pa.string())

    return F.arrow_udf(make, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity, 0 to 1, of the shingle sets behind two fingerprints.

    Two documents without words are alike, one without words is unlike all others.
    """
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        chance, found = 2.0 ** -BITS, []
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            if x and y:
                same = np.mean(np.frombuffer(x.encode(), np.uint8) == np.frombuffer(y.encode(), np.uint8))
                found.append(float(np.clip((same - chance) / (1 - chance), 0, 1)))
            else:
                found.append(float(x == y))
        return pa.array(found, pa.float64())

    return F.arrow_udf(compare, "double")(a, b)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller doc_id; after the last comes the first.

    The documents are cut into slices of consecutive ids, each put in order by
    itself; the first document of each slice is sent along to the slice before.
    Only the slices' borders come to the driver, ``MOST_SLICES`` at most.
    """
    size, highest = docs.agg(F.sum(F.octet_length("text")), F.max("doc_id")).first()
    slices = min(int((size or 0) // SLICE_BYTES) + 1, MOST_SLICES)
    shares = [i / slices for i in range(1, slices)]
    borders = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), max(10_000, 10 * slices))).first()[0] if shares else []
    edges = sorted({*(borders or []), highest}) if highest is not None else []
    tops = docs.where(F.col("doc_id").isin(edges)).withColumn("_slice", _slice_of(F.col("doc_id"), edges) + 1)
    tops = tops.withColumn("_slice", F.when(F.col("doc_id") == highest, F.lit(0)).otherwise(F.col("_slice"))).withColumn("_sent", F.lit(True))
    rows = docs.withColumn("_slice", _slice_of(F.col("doc_id"), edges)).withColumn("_sent", F.lit(False)).unionByName(tops)
    order = Window.partitionBy("_slice").orderBy("_sent", F.col("doc_id").desc())
    return (rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("not _sent").drop("_slice", "_sent"))


def _slice_of(doc_id: Column, edges: list[int]) -> Column:
    """The number of edges below an id; each edge is the highest id of its slice."""
    found = F.arrow_udf(lambda ids: pa.array(np.searchsorted(edges, ids.to_numpy(zero_copy_only=False)), pa.int64()), "long")
    return found(doc_id)


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell a half-rewritten text and an unrelated one from the original.

    Each text's second half is replaced by the beginning of the next document's,
    in descending order of doc_id.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ship_package(spark)
    docs = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half), F.substring(F.col("next_text"), F.lit(1), half)))
    docs = docs.select("doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       "fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return docs.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
