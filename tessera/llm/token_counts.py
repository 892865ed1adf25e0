"""Token counts per section of a document, from one encoding of the whole document.

Encoding each section alone would split tokens at section borders that the
model never sees. Here the whole text is encoded once, each token keeps the
characters it covers, and sections are joined to tokens by position.

A token that crosses a border counts for the section that holds its first
character; one that begins inside a character counts from that character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.byte_bpe import encoder_of, read_vocabulary
from tessera.session import ship_package

Sections = tuple[np.ndarray, np.ndarray]


def line_sections(text: str) -> Sections:
    """Start and end characters of every line, its line break included. Empty text has no line."""
    breaks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == 10) + 1
    edges = np.unique(np.concatenate([[0], breaks, [len(text)]]))
    return edges[:-1], edges[1:]


def token_starts(text: str, rank_file: bytes) -> np.ndarray:
    """The character in which each token of a text begins, in order."""
    encoder = encoder_of(rank_file)
    data = text.encode()
    lengths = encoder.token_lengths[np.frombuffer(encoder.encode(text), dtype="<u4")]
    first_bytes = np.cumsum(lengths) - lengths
    if len(data) == len(text):
        return first_bytes
    character = np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80) - 1
    return character[first_bytes]


def section_token_counts(docs: DataFrame, sections: Callable[[str], Sections] = line_sections,
                         vocabulary: str | None = None) -> DataFrame:
    """One row per section of each document with the tokens that begin in it.

    ``sections`` gives the start and end characters of a text's sections, which
    may nest or overlap. Null and empty texts have no sections and give no rows.
    """
    ship_package(docs.sparkSession)
    rank_file = read_vocabulary(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                parts = []
                for doc_id, text in zip(*(batch.slice(at, 500).column(c).to_pylist() for c in ("doc_id", "text"))):
                    if text:
                        starts, ends = sections(text)
                        begins = token_starts(text, rank_file)
                        tokens = np.searchsorted(begins, ends) - np.searchsorted(begins, starts)
                        parts.append((np.full(len(starts), doc_id), np.arange(len(starts)), starts, ends, tokens))
                if parts:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)],
                                                     ["doc_id", "section", "start", "end", "n_tokens"])
        encoder_of(rank_file).forget()

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, section long, start long, end long, n_tokens long")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, so that long lines and boilerplate can be priced."""
    return section_token_counts(spark.read.parquet(f"{folder}/documents.parquet"))
