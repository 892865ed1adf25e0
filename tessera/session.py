"""Session helpers: settings the engine relies on and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Settings that keep wide tile rows safe: small Arrow batches (one tile of
# doubles is 512 KiB) and adaptive execution for skewed keys.
ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the engine's operators are tuned for."""
    for key, value in ENGINE_CONF.items():
        spark.conf.set(key, value)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tessera`` importable in Python workers (once per application), and limit what they get at a time.

    Arrow UDFs and mapInPandas functions are pickled by reference, so the
    package is zipped and added with ``addPyFile``.
    """
    limit_batches(spark)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tessera-py-"), "tessera.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where levels, quarantines and
    streaming checkpoints go). Only a local session without one gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessera jobs")
    local = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(local)
    return sc._jsc.sc().getCheckpointDir().get()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one job's written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tessera-{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def plan_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame, without running it."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit_bytes: int = 64 << 20) -> DataFrame:
    """Hint a broadcast only when the optimizer's size estimate proves it small.

    Beyond the limit the plain DataFrame is returned and Spark picks a
    shuffle join, so the broadcast side never grows with the data unchecked.
    """
    from pyspark.sql import functions as F

    if plan_size_bytes(df) <= limit_bytes:
        return F.broadcast(df)
    return df


# Rows that a kernel sees at once. A tile row takes half a megabyte, several times while it is
# worked on, and tiles may be made from rows much smaller than they are.
KERNEL_ROWS = 4
# Rows travel to Python workers in batches, and each worker holds two of them. Spark's own limit of
# 64 MB would make every worker grow to that with the data.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Send Python workers a few megabytes at a time, unless the session has a limit of its own."""
    spark.conf.set(BATCH_BYTES, spark.conf.get(BATCH_BYTES, str(MOST_BATCH_BYTES)))


def few_rows_at_once(fn: Callable, rows: int = KERNEL_ROWS) -> Callable:
    """An iterator over Arrow batches that hands a kernel at most ``rows`` of their rows at a time."""
    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for at in range(0, len(columns[0]), rows):
                yield fn(*(c.slice(at, rows) for c in columns))
    return run


def lazy_arrow_udf(return_type):
    """Like ``functions.arrow_udf``, but created on first use and called on few rows at a time.

    Creating a UDF needs an active SparkContext, so module-level kernels are
    wrapped and built when a query first calls them. A worker's memory depends
    neither on the size of the data nor on the session's number of rows in a batch.
    """
    def wrap(fn):
        built = {}

        def call(*cols):
            limit_batches(SparkSession.active())
            if "udf" not in built:
                from pyspark.sql import functions as F

                built["udf"] = F.arrow_udf(few_rows_at_once(fn), return_type)
            return built["udf"](*cols)

        call.__name__ = fn.__name__
        call.__doc__ = fn.__doc__
        call.func = fn
        return call
    return wrap


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` as a table in the shared folder, for use by several steps.

    It outlives lost executors, and its true size tells Spark whether to broadcast it.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
