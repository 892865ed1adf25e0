"""Removal of passages that repeat across documents, byte-exact, by suffix arrays over their surroundings.

A string of 50 bytes that occurs twice has its smallest 16-byte piece (by
hash) at the same place in both, so only such anchors, about one in 17
positions, are compared across the corpus:

1. Every anchor sends a hash of itself and one of its zone, all the bytes that
   any 50-byte string over it can reach. Copies inside one batch are settled there.
2. Where a whole zone also occurs in a smaller document, it is covered. Where
   only the anchor does, a repeat begins or ends nearby and the zone stays open.
3. The texts of open zones meet by anchor. A suffix array over them, scanned
   with a stack, gives the tree of common-prefix intervals; the intervals whose
   members differ in the byte before are the maximal repeats, each with all its
   occurrences. All but those in the smallest document are covered.

Covered bytes are removed. What lies in a document's own repetitions stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.rolling import BLOCK_BYTES, Stretches
from tessera.llm.tables import complete_runs, one_row_per_id, written
from tessera.session import ship_package

REPEAT_BYTES = 50
ANCHOR_BYTES = 16
#: How far a repeat may begin before its anchor.
REACH = REPEAT_BYTES - ANCHOR_BYTES
ZONE_BYTES = REACH + REPEAT_BYTES
#: Corpus bytes whose anchors are compared together in one task.
BUCKET_BYTES = 6 << 20


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbours."""
    span, out = 1, values
    while 2 * span <= width:
        out = choose(out[:-span], out[span:])
        span *= 2
    n = len(values) - width + 1
    return choose(out[:n], out[width - span:width - span + n])


def find_anchors(data: bytes, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and zone hash of the anchors of texts that lie end to end with the given borders."""
    if len(data) < REPEAT_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    stretches = Stretches(data)
    grams = stretches.of_length(ANCHOR_BYTES) | np.uint64(1)
    least = _sliding(grams, REACH + 1, np.minimum)
    for border in borders[1:-1].tolist():
        least[max(border - REPEAT_BYTES + 1, 0):border] = 0
    around = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    places = np.flatnonzero(_sliding(around, REACH + 1, np.maximum) == grams)
    text = np.searchsorted(borders, places, side="right")
    starts, ends = np.maximum(places - REACH, borders[text - 1]), np.minimum(places + REPEAT_BYTES, borders[text])
    zones = stretches.hashes(starts, ends) + (places - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return places, grams[places], zones


class _Group:
    """Texts that lie end to end; long ones come in pieces that overlap by a zone."""

    def __init__(self):
        self.pieces: list[bytes] = []
        self.rows: list[tuple[int, int, int, int]] = []
        self.size = 0

    def add(self, doc: int, data: bytes, at: int) -> None:
        piece = data[at:at + BLOCK_BYTES + ZONE_BYTES]
        # Anchors whose zone is cut off by a piece's edge lie whole in the piece beside it.
        low, high = REACH if at else 0, len(piece) - (REPEAT_BYTES if at + len(piece) < len(data) else 0)
        self.pieces.append(piece)
        self.rows.append((doc, at, low, high))
        self.size += len(piece)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, place, hash and zone hash of each anchor."""
        borders = np.cumsum([0, *map(len, self.pieces)])
        places, anchors, zones = find_anchors(b"".join(self.pieces), borders)
        text = np.searchsorted(borders, places, side="right") - 1
        doc, at, low, high = np.array(self.rows, dtype=np.int64).reshape(-1, 4)[text].T
        places = places - borders[text]
        whole = (places >= low) & (places <= high)
        return doc[whole], (places + at)[whole], anchors[whole], zones[whole]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[_Group]:
    group = _Group()
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            data = (text.as_py() or "").encode()
            for at in range(0, max(len(data) - ZONE_BYTES, 1), BLOCK_BYTES):
                group.add(doc, data, at)
                if group.size >= BLOCK_BYTES:
                    yield group
                    group = _Group()
    yield group


def _first_with_key(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, the smallest document among the rows with its key."""
    order = np.lexsort((docs, keys))
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    first = np.empty_like(docs)
    first[order] = docs[order][new][np.cumsum(new) - 1]
    return first


def _send_anchors(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            docs, places, anchors, zones = group.anchors()
            if not len(docs):
                continue
            bucket = ((anchors >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
            settled = docs > _first_with_key(anchors ^ (zones * np.uint64(3)), docs)
            rows = []
            for part in _runs(np.flatnonzero(~settled), bucket):
                rows.append((bucket[part[0]], (anchors[part] >> np.uint64(1)).astype(np.uint32).tobytes(),
                             zones[part].tobytes(), docs[part].tobytes(), places[part].astype(np.int32).tobytes()))
            for part in _runs(np.flatnonzero(settled), bucket):
                rows.append((bucket[part[0]], b"", b"", docs[part].tobytes(), places[part].astype(np.int32).tobytes()))
            yield _blobs(rows, ["bucket", "anchors", "zones", "docs", "places"])
    return send


def _runs(rows: np.ndarray, bucket: np.ndarray) -> list[np.ndarray]:
    """Rows split by bucket."""
    rows = rows[np.argsort(bucket[rows], kind="stable")]
    return np.split(rows, np.flatnonzero(np.diff(bucket[rows])) + 1) if len(rows) else []


def _blobs(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int32()] + [pa.binary()] * (len(names) - 1)
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def _joined(table: pa.Table, column: str, at: int, end: int, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column)[at:end].to_pylist()), dtype=kind)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors whose zone a smaller document holds too, and those whose zone is open."""
    for table, edges in complete_runs(batches, "bucket"):
        for at, end in zip(edges[:-1], edges[1:]):
            part = table.slice(at, end - at)
            known = part.filter(pa.compute.equal(pa.compute.binary_length(part.column("anchors")), 0))
            part = part.filter(pa.compute.greater(pa.compute.binary_length(part.column("anchors")), 0))
            anchors, zones, docs, places = (_joined(part, c, 0, part.num_rows, k) for c, k in
                                            (("anchors", np.uint32), ("zones", np.uint64), ("docs", np.int64), ("places", np.int32)))
            order = np.lexsort((docs, zones, anchors))
            anchors, zones, docs, places = anchors[order], zones[order], docs[order], places[order]
            new_anchor = np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)]
            new_zone = new_anchor | np.concatenate([[True], zones[1:] != zones[:-1]])[:len(zones)]
            covered = docs > docs[new_zone][np.cumsum(new_zone) - 1]
            heads = np.flatnonzero(new_anchor)
            if len(heads):
                group = np.cumsum(new_anchor) - 1
                shared = (np.add.reduceat(new_zone, heads, dtype=np.int64) > 1) & (np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads))
                is_open = ~covered & shared[group]
            else:
                is_open = covered
            known_docs, known_places = (_joined(known, c, 0, known.num_rows, k) for c, k in (("docs", np.int64), ("places", np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([known_docs, docs[covered], docs[is_open]])),
                 pa.array(np.concatenate([known_places, places[covered], -1 - places[is_open]]))], ["doc_id", "place"])


def _send_zones(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[int, list[tuple[bytes, int, int, int]]] = {}
            for doc, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places")):
                places = np.unique(places.values.to_numpy())
                places = -1 - places[places < 0]
                if len(places):
                    data = text.as_py().encode()
                    padded = np.frombuffer(bytes(REACH) + data + bytes(REPEAT_BYTES), dtype=np.uint8)
                    for place, zone in zip(places.tolist(), sliding_window_view(padded, ZONE_BYTES)[places]):
                        zone = zone.tobytes()
                        bucket = hash_bytes(zone[REACH:REACH + ANCHOR_BYTES]) % buckets
                        rows.setdefault(bucket, []).append((zone, doc, place, len(data)))
            parts = [(b, b"".join(r[0] for r in found), *(np.array([r[i] for r in found]).tobytes() for i in (1, 2, 3)))
                     for b, found in rows.items()]
            if parts:
                yield _blobs(parts, ["bucket", "zones", "docs", "places", "sizes"])
    return send


def hash_bytes(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=7).digest(), "little")


def prefix_intervals(common: list[int], least: int) -> list[tuple[int, int, int]]:
    """The common-prefix interval tree of an enhanced suffix array: (length, first, last) of every interval.

    ``common[i]`` is the length of the prefix that suffixes i and i + 1 share;
    intervals sharing less than ``least`` are left out.
    """
    found, stack = [], []
    for i, length in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            found.append((depth, first, i))
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


def covered_bytes(zones: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which bytes of each zone lie in a repeat that also occurs in a smaller document.

    ``starts`` and ``ends`` bound what of each zone belongs to its document.
    """
    n = len(zones)
    words = np.zeros((n, 56), dtype=np.uint8)
    words[:, :REPEAT_BYTES] = zones[:, REACH:]
    order = np.lexsort(words.view(">u8").astype(np.uint64).T[::-1])
    reach = np.zeros((n, ZONE_BYTES), dtype=np.int16)
    for at in range(REACH, -1, -1):
        if at < REACH:  # a stable sort by the byte before turns one suffix order into the next
            order = order[np.argsort(zones[order, at], kind="stable")]
        array = order[(starts[order] <= at) & (ends[order] >= at + REPEAT_BYTES)]
        if len(array) < 2:
            continue
        alike = np.flatnonzero((zones[array[1:], at:at + REPEAT_BYTES] == zones[array[:-1], at:at + REPEAT_BYTES]).all(axis=1))
        if not len(alike):
            continue
        common = np.zeros(len(array) - 1, dtype=np.int64)
        differ = np.ones((len(alike), ZONE_BYTES - at + 1), dtype=bool)
        differ[:, :-1] = zones[array[alike + 1], at:] != zones[array[alike], at:]
        common[alike] = np.minimum(differ.argmax(axis=1), np.minimum(ends[array[alike]], ends[array[alike + 1]]) - at)
        members = np.unique(np.concatenate([alike, alike + 1]))
        array, common = array[members], np.append(common, 0)[members][:-1]
        length, first, last = np.array(prefix_intervals(common.tolist(), REPEAT_BYTES)).T
        before = np.where((starts[array] < at) & (at > 0), zones[array, at - 1].astype(np.int64), -1 - np.arange(len(array)))
        spans = np.ravel(np.column_stack([first, last + 1]))
        over = lambda f, values: f.reduceat(np.append(values, values[-1]), spans)[::2]
        smallest = over(np.minimum, docs[array])
        maximal = (over(np.minimum, before) != over(np.maximum, before)) & (smallest != over(np.maximum, docs[array]))
        length, first, last, smallest = length[maximal], first[maximal], last[maximal], smallest[maximal]
        sizes = last - first + 1
        member = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
        later = docs[array[member]] > np.repeat(smallest, sizes)
        np.maximum.at(reach[:, at], array[member[later]], (at + np.repeat(length, sizes)[later]).astype(np.int16))
    return np.maximum.accumulate(reach, axis=1) > np.arange(ZONE_BYTES)


def _compare_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered stretches of documents from the open zones that share anchors."""
    for table, edges in complete_runs(batches, "bucket"):
        for at, end in zip(edges[:-1], edges[1:]):
            zones = _joined(table, "zones", at, end, np.uint8).reshape(-1, ZONE_BYTES)
            docs, places, sizes = (_joined(table, c, at, end, np.int64) for c in ("docs", "places", "sizes"))
            covered = covered_bytes(zones, np.maximum(REACH - places, 0), np.minimum(sizes - places + REACH, ZONE_BYTES), docs)
            turns = np.diff(np.pad(covered, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, start), (_, stop) = np.nonzero(turns == 1), np.nonzero(turns == -1)
            yield pa.RecordBatch.from_arrays([pa.array(docs[row]), pa.array(places[row] - REACH + start), pa.array(places[row] - REACH + stop)],
                                             ["doc_id", "start", "stop"])


def cut_out(text: pa.Array, places: pa.Array, starts: pa.Array, stops: pa.Array, as_text: bool = False) -> pa.Array:
    """What is left of each text without its covered stretches, and the merged stretches."""
    rows = []
    for text, places, starts, stops in zip(text, places.to_pylist(), starts.to_pylist(), stops.to_pylist()):
        data = (text.as_py() or "").encode()
        spans = merged_spans(len(data), places or [], starts or [], stops or [])
        edges = [0, *spans.ravel().tolist(), len(data)]
        kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append({"kept": kept.decode("utf-8", "ignore") if as_text else kept, "starts": spans[:, 0].tolist(), "stops": spans[:, 1].tolist()})
    return pa.array(rows, pa.struct([("kept", pa.string() if as_text else pa.binary()), ("starts", pa.list_(pa.int64())), ("stops", pa.list_(pa.int64()))]))


def merged_spans(size: int, places: list[int], starts: list[int], stops: list[int]) -> np.ndarray:
    """Rows [start, stop) of the union of covered zones and stretches in a text of ``size`` bytes."""
    zones = np.array(places, dtype=np.int64)
    zones = zones[zones >= 0]
    start = np.concatenate([np.maximum(zones - REACH, 0), np.array(starts, dtype=np.int64)])
    stop = np.concatenate([np.minimum(zones + REPEAT_BYTES, size), np.array(stops, dtype=np.int64)])
    order = np.argsort(start)
    start, stop = start[order], np.maximum.accumulate(stop[order]) if len(order) else stop
    new = np.flatnonzero(start[1:] > stop[:-1]) + 1
    return np.column_stack([start[np.append(0, new)], stop[np.append(new - 1, len(stop) - 1)]]) if len(start) else np.zeros((0, 2), np.int64)


def remove_repeated_text(docs: DataFrame, into: str = "cut", as_text: bool = False) -> DataFrame:
    """Add ``cut``: struct of ``kept`` (the bytes left) and ``starts`` and ``stops`` of the stretches removed.

    ``docs`` has doc_id (an integer) and text; null texts count as empty.
    A byte is removed if a string of 50 bytes over it also occurs in a document
    with a smaller doc_id. Where different texts share a doc_id, the smallest
    counts and the others are left whole. ``into`` names the new column; one of that name is replaced.
    With ``as_text``, kept is a string without the characters of which only some bytes are left.
    """
    kind = "string" if as_text else "binary"
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    single = one_row_per_id(texts, "doc_id")
    if single is not texts:
        cut = remove_repeated_text(single, "_cut", as_text).select(F.col("doc_id").alias("_doc"), F.col("text").alias("_text"), "_cut")
        whole = F.struct(F.coalesce("text", F.lit("")).cast(kind).alias("kept"), *[F.array().cast("array<long>").alias(c) for c in ("starts", "stops")])
        cut = docs.join(cut, (F.col("doc_id") == F.col("_doc")) & F.col("text").eqNullSafe(F.col("_text")), "left")
        return cut.withColumn(into, F.coalesce("_cut", whole)).drop("_doc", "_text", "_cut")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    anchors = texts.mapInArrow(_send_anchors(buckets), "bucket int, anchors binary, zones binary, docs binary, places binary")
    marks = written(anchors.repartition("bucket").sortWithinPartitions("bucket")
                    .mapInArrow(_settle, "doc_id long, place int")
                    .groupBy("doc_id").agg(F.collect_list("place").alias("places")), "anchors")
    open_zones = texts.join(marks.where(F.array_min("places") < 0), "doc_id").mapInArrow(
        _send_zones(buckets), "bucket int, zones binary, docs binary, places binary, sizes binary")
    # Written, so that the zones have left the disks before texts are shuffled to be cut.
    stretches = written(open_zones.repartition("bucket").sortWithinPartitions("bucket")
                        .mapInArrow(_compare_zones, "doc_id long, start long, stop long")
                        .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")), "stretches")
    found = marks.join(stretches, "doc_id", "left").select(F.col("doc_id").alias("_doc"), "places", "starts", "stops")

    def cut_texts(text: pa.Array, places: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return cut_out(text, places, starts, stops, as_text)

    # Not deterministic in name only: else Spark cuts once more for every filter on the result.
    cut = F.arrow_udf(cut_texts, f"kept {kind}, starts array<long>, stops array<long>").asNondeterministic()
    joined = docs.join(found, F.col("doc_id") == F.col("_doc"), "left")
    return joined.select(*[docs[c] for c in docs.columns if c != into],
                         cut(docs["text"], found["places"], found["starts"], found["stops"]).alias(into))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, how much was cut out in how many stretches, and the hash of what is left."""
    docs = remove_repeated_text(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("cut.kept")).alias("n_removed"),
                       F.size("cut.starts").cast("long").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"))
