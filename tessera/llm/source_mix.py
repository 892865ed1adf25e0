"""Mixing sources to target weights by repeating or thinning their documents.

A source's size is the words it holds. Its target is its share by weight of
the whole mix, at most twice its size; what a full source cannot take goes to
the others by weight. Target over size gives the rate at which each of its
documents is repeated: every document is taken floor(rate) times, and once
more if a hash of its id falls below the fraction. So the mix is the same in
every run, no document waits for another, and a source of any size is dealt with row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import written

MIX_SHARE = 1.5
MOST_COPIES = 2
SEED = 2026


def word_count(text: Column) -> Column:
    """Runs of characters other than space and tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Add ``weight``: the given weights in turn, over the sources by code point, null last.

    The window holds one row per source, of which a mix has as many as someone lists.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def source_targets(sources: DataFrame, share: float = MIX_SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight), one per source.

    The targets add up to ``share`` of all sizes, in proportion to the weights,
    but none exceeds ``most`` times its size. Sources fill up in the order of
    size by weight; the first that need not fill up sets the level of the rest.
    """
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(full / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("level", F.struct(F.row_number().over(order).alias("place"), (left / weight_left).alias("level")))
    stays_open = full > F.col("level.level") * F.col("weight")
    level = F.min(F.when(stays_open, F.col("level"))).over(everything)["level"]
    return levels.withColumn("target", F.least(full, F.coalesce(level * F.col("weight"), full))).drop("level")


def plan_mix(docs: DataFrame, weigh=rotating_weights, share: float = MIX_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes a document.

    ``docs`` has doc_id, text and source; a null source is a source of its own.
    Texts without words count nothing towards a source; a source of them alone has no copies.
    """
    added = ("size", "source_size", "target", "copies")
    docs = docs.drop(*added).withColumn("size", word_count(F.col("text")))
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(weigh(sources), share, most), "mix").select(
        F.col("source").alias("_source"), "source_size", "target")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) * F.lit(2.0 ** -53)
    copies = F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")
    return (docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.least(copies, F.lit(most))).drop("_source"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: one row for each copy taken."""
    planned = plan_mix(docs, **options).where("copies > 0")
    return planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def planned_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    docs = plan_mix(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source"))
    return docs.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
