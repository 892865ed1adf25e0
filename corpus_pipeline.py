"""From raw documents to training tokens: language, near duplicates, repeated passages, source mix, encoding.

Each stage takes the documents that the one before has kept and returns those
it keeps, with the same columns; the last adds their tokens. ``run`` writes
every stage's documents to the shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import encode_documents
from tessera.llm.language_id import UNKNOWN, identify_languages
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.repeated_text import remove_repeated_text
from tessera.llm.source_mix import mix_sources
from tessera.llm.tables import written


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; those without a language get the predicted one."""
    found = identify_languages(docs, docs).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that an earlier document holds too; documents with nothing left go.

    Characters of which a cut leaves only some bytes are dropped.
    """
    cut = "cut" + "_" * max(map(len, docs.columns))  # a name that no column has
    found = remove_repeated_text(docs, cut, as_text=True)
    text = F.when(F.size(f"{cut}.starts") > 0, F.col(f"{cut}.kept")).otherwise(F.col("text"))
    found = found.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
    return found.where(F.col("text").rlike(r"\S")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its share of the mix."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's tokens, their number, and whether they decode to the very same text."""
    docs = encode_documents(docs, check=True)
    return docs.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated-passage removal", without_repeated_text),
    ("source mixing", mixed_sources),
    ("token encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus of the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
