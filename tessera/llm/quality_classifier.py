"""Quality classifier by co-training on text and on page metadata.

Two logistic regressions see different views of a document: what its text is
made of, and where it comes from (source, language, length). Starting from the
labelled documents, each round every classifier labels the unlabelled
documents it is surest of and hands them to the other one. In the end both are
calibrated on labelled documents kept aside, and their evidence is added up.

The classifiers learn from a bounded sample; all documents are scored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Labelled and unlabelled documents to learn from, at most about this many of each.
SAMPLE_DOCS = 5_000
ROUNDS = 5
#: Share of the unlabelled sample that each classifier hands over in a round.
HANDED_OVER = 0.05
TEXT_SLOTS = 1 << 10
METADATA_SLOTS = 1 << 8

_PIECE_BYTES = 1 << 20


def text_view(texts: list[str | None]) -> np.ndarray:
    """Root shares of hashed byte n-grams (one to three) of each whole text."""
    view = np.zeros((len(texts), TEXT_SLOTS), dtype=np.float32)
    for row, text in zip(view, texts):
        data = (text or "").encode()
        for at in range(0, len(data), _PIECE_BYTES):
            piece = np.frombuffer(data[at:at + _PIECE_BYTES], dtype=np.uint8).astype(np.uint32)
            grams = piece
            for n in (1, 2, 3):
                if n > 1:
                    grams = (grams[:-1] << np.uint32(8)) | piece[n - 1:]
                slots = ((grams + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(22)
                row += np.bincount(slots, minlength=TEXT_SLOTS)
        row /= max(row.sum(), 1)
    return np.sqrt(view)


def metadata_view(sources: list, langs: list, sizes: list) -> np.ndarray:
    """Hashed source, language and size class of each document; nulls are values of their own."""
    view = np.zeros((len(sources), METADATA_SLOTS), dtype=np.float32)
    for row, source, lang, size in zip(view, sources, langs, sizes):
        for value in (f"source {source}", f"lang {lang}", f"size {int(size or 0).bit_length()}"):
            row[zlib.crc32(value.encode()) % METADATA_SLOTS] = 1
    return view


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(view: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights, the constant last, by Newton's method."""
    x = np.column_stack([view, np.ones(len(view))]).astype(np.float64)
    weights, penalty = np.zeros(x.shape[1]), np.append(np.full(view.shape[1], ridge), 1e-3)
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (labels - p) - penalty * weights
        weights += np.linalg.solve((x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def decision(view: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return view @ weights[:-1] + weights[-1]


def co_train(labelled: tuple[np.ndarray, np.ndarray], labels: np.ndarray, unlabelled: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Calibrated weights of both views' classifiers, whose decisions are log odds."""
    aside = np.arange(len(labels)) % 4 == 0
    known = [[v[~aside]] for v in labelled]
    answers = [[labels[~aside]] for _ in labelled]
    free = np.ones(len(unlabelled[0]), dtype=bool)
    ridges = (0.05, 1.0)
    share = labels.mean()
    for _ in range(ROUNDS):
        weights = [fit_logistic(np.concatenate(v), np.concatenate(a), r) for v, a, r in zip(known, answers, ridges)]
        for i in (0, 1):
            left = np.flatnonzero(free)
            n = int(HANDED_OVER * len(free))
            if len(left) < 2 * n or n == 0:
                break
            order = left[np.argsort(decision(unlabelled[i][left], weights[i]), kind="stable")]
            low = max(int(round(n * (1 - share))), 1)
            sure = np.concatenate([order[:low], order[len(order) - (n - low):]])
            known[1 - i].append(unlabelled[1 - i][sure])
            answers[1 - i].append(np.repeat([0.0, 1.0], [low, n - low]))
            free[sure] = False
    calibrated = []
    for view, v, a, r in zip(labelled, known, answers, ridges):
        weights = fit_logistic(np.concatenate(v), np.concatenate(a), r)
        scale, shift = fit_logistic(decision(view[aside], weights)[:, None], labels[aside], 0.1)
        calibrated.append(np.append(weights[:-1] * scale, weights[-1] * scale + shift))
    return calibrated


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``text_score``, ``metadata_score`` and ``score``, the chances that a document is of good quality.

    ``docs`` has doc_id, text, source, lang and n_chars, any of them null but
    the first; ``labels`` has doc_id and quality, 0 or 1. With no labelled
    document of one kind all scores are 0.5. Columns so named are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("text_score", "metadata_score", "score")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) * F.lit(2.0 ** -53)
    views = F.arrow_udf(lambda texts: pa.array([v.tobytes() for v in text_view(texts.to_pylist())], pa.binary()), "binary")
    chosen = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    chosen = chosen.where(chance < SAMPLE_DOCS / max(chosen.count(), 1)).orderBy("doc_id").limit(2 * SAMPLE_DOCS)
    sampled = docs.where(chance > 1 - SAMPLE_DOCS / max(docs.select("doc_id").count(), 1))
    columns = ["doc_id", views("text").alias("view"), "source", "lang", "n_chars"]
    known = docs.join(F.broadcast(chosen), "doc_id").select(*columns, "quality").orderBy("doc_id").collect()
    ids = {row["doc_id"] for row in known}
    others = [row for row in sampled.select(*columns).orderBy("doc_id").limit(2 * SAMPLE_DOCS).collect() if row["doc_id"] not in ids]
    answers = np.array([row["quality"] for row in known], dtype=np.float64)
    if len(set(answers[::4])) < 2 or len(set(answers)) < 2:
        return docs.withColumns(dict.fromkeys(("text_score", "metadata_score", "score"), F.lit(0.5)))

    def both(rows: list) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer(b"".join(bytes(r["view"]) for r in rows), dtype=np.float32).reshape(-1, TEXT_SLOTS)
        return text, metadata_view(*([r[c] for r in rows] for c in ("source", "lang", "n_chars")))

    text_weights, metadata_weights = co_train(both(known), answers, both(others))
    prior = float(np.log(answers.mean() / (1 - answers.mean())))

    def score(texts: pa.Array, sources: pa.Array, langs: pa.Array, sizes: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 1000):
            part = [c.slice(at, 1000).to_pylist() for c in (texts, sources, langs, sizes)]
            by_text, by_metadata = decision(text_view(part[0]), text_weights), decision(metadata_view(*part[1:]), metadata_weights)
            found.append(_sigmoid(np.column_stack([by_text, by_metadata, by_text + by_metadata - prior])))
        table = np.concatenate(found) if found else np.zeros((0, 3))
        return pa.StructArray.from_arrays([pa.array(c.copy()) for c in table.T], ["text", "metadata", "both"])

    scores = F.arrow_udf(score, "text double, metadata double, both double")("text", "source", "lang", "n_chars")
    return (docs.withColumn("_scores", scores)
            .select(*docs.columns, F.col("_scores.text").alias("text_score"), F.col("_scores.metadata").alias("metadata_score"),
                    F.col("_scores.both").alias("score")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality scores of every document."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels).select("doc_id", "text_score", "metadata_score", "score")
