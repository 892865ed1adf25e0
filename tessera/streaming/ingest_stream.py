"""Keeping a layer's stored pyramid current as scanned files and their windows arrive.

File headers and pixel windows are read as one stream, so one checkpoint covers
both. Either may come first: what has arrived waits in two tables under the
store, one partition per micro-batch, until its counterpart is there. Each
micro-batch then takes in what the rows so far make possible and the rows
before it did not: only tiles under new windows are sampled again.

A restart neither loses nor repeats a row: a replayed batch overwrites its own
partitions and rebuilds the same tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.ingest import LEVEL_STATS, level_statistics, path_exists, take_in_windows
from tessera.session import run_folder
from tessera.sources.tables import RASTER_FILES, RASTER_WINDOWS

ARRIVALS = {"raster_files": RASTER_FILES, "raster_windows": RASTER_WINDOWS}


def arrivals(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """New rows of both tables; each has its values in the column of its table and null in the other."""
    streams = []
    for name, schema in ARRIVALS.items():
        reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}*.parquet")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        streams.append(reader.parquet(source).select(F.struct("*").alias(name)))
    return streams[0].unionByName(streams[1], allowMissingColumns=True)


def start_ingest(spark: SparkSession, layer: str, source: str, store: str, checkpoint: str, files_per_batch: int | None = None):
    """Start taking the rows under ``source`` into ``store``; the query ends when all there are have been read."""
    waiting = {name: f"{store}/_arrived/{name}" for name in ARRIVALS}

    def upsert(batch: DataFrame, batch_id: int) -> None:
        now, before = {}, {}
        for name, schema in ARRIVALS.items():
            rows = batch.where(F.col(name).isNotNull()).select(f"{name}.*").withColumn("batch_id", F.lit(batch_id))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(waiting[name]))
            arrived = spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(waiting[name])
            now[name], before[name] = (arrived.where(upto).drop("batch_id") for upto in (F.col("batch_id") <= batch_id, F.col("batch_id") < batch_id))
        files, files_before = (t["raster_files"].where(F.col("layer") == layer) for t in (now, before))
        take_in_windows(spark, store, layer, files, before["raster_windows"], now["raster_windows"], files_before)

    return (arrivals(spark, source, files_per_batch).writeStream.foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def ingest_files_stream(spark: SparkSession, folder: str, layer: str = "harbor_ortho", source: str | None = None,
                        store: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take in all files and windows that have arrived under ``source`` since the last run; one row per stored level."""
    store = store or run_folder(spark, "ingest-stream")
    start_ingest(spark, layer, source or folder, store, f"{store}/_checkpoint", files_per_batch).awaitTermination()
    if not path_exists(spark, f"{store}/tiles"):
        return spark.createDataFrame([], "layer string, zoom int, tiles bigint, min_col int, max_col int, "
                                         "min_row int, max_row int, data_cells bigint, value_sum bigint")
    return level_statistics(spark, store, layer).select(*LEVEL_STATS)
