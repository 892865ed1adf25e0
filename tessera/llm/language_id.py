"""Language identification with string kernels.

Two texts are alike by the n-grams of one to four bytes that occur in both,
over the geometric mean of their numbers (a blended-spectrum presence kernel).
Pieces of a few labelled texts are the landmarks; the kernel against them,
by the Nyström method, stands in for the kernel against all texts. One ridge
regression per language learns to answer 1 for its texts and 0 for others. It
learns every language that has a labelled text, from a bounded sample of texts.

A long text holds nearly every n-gram, whatever its language. So texts are
compared in even pieces, none left out, both in learning and in prediction, and
the mean over its pieces counts for a text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.session import ship_package

LONGEST_GRAM = 4
SLOTS = 1 << 13
#: Labelled texts of each language that the regression learns from, and landmarks among them. Where languages
#: are many, they share a total, but each keeps a least number.
TEXTS_PER_LANGUAGE, ALL_TEXTS, LEAST_TEXTS = 300, 12_000, 20
LANDMARKS_PER_LANGUAGE, ALL_LANDMARKS, LEAST_LANDMARKS = 50, 2_000, 2
RIDGE = 0.1
BATCH_PIECES = 256
UNKNOWN = "und"

_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
PIECE_BYTES = 10_000


def piece_edges(size: int) -> list[int]:
    """Where a text of ``size`` bytes is cut into pieces of even length."""
    n = max(-(-size // PIECE_BYTES), 1)
    return [size * i // n for i in range(n + 1)]


def pieces(data: bytes) -> Iterator[bytes]:
    """The pieces of a text, each with the n-grams that begin in it."""
    edges = piece_edges(len(data))
    return (data[at:end + LONGEST_GRAM - 1] for at, end in zip(edges, edges[1:]))


def gram_slots(texts: list[bytes]) -> np.ndarray:
    """For each text or piece, which of ``SLOTS`` slots its n-grams fall into, as 0 and 1."""
    present = np.zeros((len(texts), SLOTS), dtype=np.float32)
    for row, text in zip(present, texts):
        piece = np.frombuffer(text.translate(_LOWER), dtype=np.uint8).astype(np.uint32)
        grams = piece
        for n in range(1, LONGEST_GRAM + 1):
            if n > 1:
                grams = (grams[:-1] << np.uint32(8)) | piece[n - 1:]
            row[((grams + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - 13)] = 1
    return present


def kernel(present: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(present.sum(axis=1), 1))
    return (present @ landmarks.T) / sizes[:, None] / np.sqrt(np.maximum(landmarks.sum(axis=1), 1))


def fit(likeness: np.ndarray, languages: list[str], landmarks: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Known languages, and the weights of each landmark's kernel value for each of them.

    ``likeness`` has the kernel values of each labelled text against the landmarks.
    """
    names, answer = np.unique(np.array(languages, dtype=object), return_inverse=True)
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    sound = values > 1e-6 * values[-1]
    to_features = vectors[:, sound] / np.sqrt(values[sound])
    features = likeness @ to_features
    answers = np.zeros((len(answer), len(names)))
    answers[np.arange(len(answer)), answer] = 1
    weight = np.sqrt(1 / answers.sum(axis=0))[answer, None]  # every language counts alike
    features_w = features * weight
    ridge = RIDGE / len(names) * np.eye(features.shape[1])
    weights = to_features @ np.linalg.solve(features_w.T @ features_w + ridge, features_w.T @ (answers * weight))
    return names.tolist(), weights.astype(np.float32)


@lru_cache(maxsize=2)
def _unpacked(landmarks: bytes) -> np.ndarray:
    packed = np.frombuffer(landmarks, dtype=np.uint8).reshape(-1, SLOTS // 8)
    return np.unpackbits(packed, axis=1).astype(np.float32)


def mean_likeness(texts: list[str], landmarks: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Kernel values of whole texts against the landmarks, or the answers they give with ``weights``: the mean over a text's pieces."""
    found, counts = np.zeros((len(texts), len(landmarks) if weights is None else weights.shape[1])), np.zeros(len(texts))
    for batch in batched(((i, piece) for i, text in enumerate(texts) for piece in pieces(text.encode())), BATCH_PIECES):
        owners, parts = zip(*batch)
        likeness = kernel(gram_slots(parts), landmarks)
        np.add.at(found, list(owners), likeness if weights is None else likeness @ weights)
        np.add.at(counts, list(owners), 1)
    return found / counts[:, None]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def labelled_sample(docs: DataFrame) -> DataFrame:
    """A hash sample of labelled texts, about ``TEXTS_PER_LANGUAGE`` of each language or fewer if they are many.

    ``landmark`` marks those whose pieces may be landmarks. Rare languages have all their texts in it.
    """
    docs = docs.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("doc_id", "text", "lang")
    counts = written(docs.groupBy("lang").count(), "languages")
    n = max(counts.count(), 1)
    texts = min(TEXTS_PER_LANGUAGE, max(ALL_TEXTS // n, LEAST_TEXTS))
    landmarks = min(LANDMARKS_PER_LANGUAGE, max(ALL_LANDMARKS // n, LEAST_LANDMARKS))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(8)), 11) * F.lit(2.0 ** -53)
    sample = docs.join(counts, "lang").where(chance < texts / F.col("count"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), F.xxhash64("text")))
    return written(sample.select("text", "lang", (place <= landmarks).alias("landmark")), "labelled-texts")


def learn(docs: DataFrame) -> tuple[list[str], bytes, np.ndarray | None]:
    """Known languages, packed landmarks and weights from all of the sampled texts of ``docs``."""
    def one_piece(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            data = text.as_py().encode()
            parts = list(pieces(data))
            found.append(np.packbits(gram_slots([parts[zlib.crc32(data) % len(parts)]]).astype(bool)).tobytes())
        return pa.array(found, pa.binary())

    sample = labelled_sample(docs)
    chosen = sample.where("landmark").select(F.arrow_udf(one_piece, "binary")("text").alias("slots"))
    packed = b"".join(sorted(bytes(row["slots"]) for row in chosen.collect()))
    if not packed:
        return [], b"", None

    def compare(texts: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float32).tobytes() for row in mean_likeness(texts.to_pylist(), _unpacked(packed))], pa.binary())

    rows = sample.select("lang", F.arrow_udf(compare, "binary")("text").alias("likeness")).collect()
    rows.sort()
    likeness = np.frombuffer(b"".join(bytes(row["likeness"]) for row in rows), dtype=np.float32).reshape(len(rows), -1)
    names, weights = fit(likeness, [row["lang"] for row in rows], _unpacked(packed))
    return names, packed, weights


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred``, the language of each whole text, and ``score``, the regression's answer cut to 0 to 1.

    ``labelled`` has doc_id, text and lang to learn from; ``docs`` needs text
    alone. A null text, one without a letter, and any text when nothing could
    be learned is ``und`` with score 0. Columns so named are replaced.
    """
    ship_package(docs.sparkSession)
    names, landmarks, weights = learn(labelled)

    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            answers = mean_likeness(batch.to_pylist(), _unpacked(landmarks), weights)
            found = [{"lang": names[a.argmax()], "score": float(min(max(a.max(), 0), 1))} for a in answers]
            yield pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    text = F.when(has_letter(F.col("text")), F.col("text"))
    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    # Not deterministic in name only: else Spark scores once more for every filter on the result.
    score = F.arrow_udf(identify, "lang string, score double").asNondeterministic()
    found = docs.withColumn("_found", score(F.coalesce(text, F.lit(""))))
    return found.withColumns({"lang_pred": F.when(text.isNotNull(), F.col("_found.lang")).otherwise(UNKNOWN),
                              "score": F.when(text.isNotNull(), F.col("_found.score")).otherwise(0.0)}).drop("_found")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; accuracy can be measured on the held-out ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
