"""Writing rendered images as files from the executors, with a manifest.

Every task writes its own rows: each file goes to a temporary name beside
its target and is then moved over it, so a retried or repeated task leaves
complete files at the same paths and never a partial one. The manifest
(path and size) is the output of that same pass.
"""

from __future__ import annotations

import uuid
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import local_path, run_folder

MANIFEST = T.StructType([T.StructField("path", T.StringType()), T.StructField("bytes", T.LongType())])


def _filesystem(base: str):
    from pyarrow import fs

    if base.startswith("file:") or "://" not in base:
        return fs.LocalFileSystem(), local_path(base)
    filesystem, root = fs.FileSystem.from_uri(base)
    return filesystem, root


def _writer(base: str, keep: list[str]):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(base)
        made = set()
        for pdf in batches:
            sizes = []
            for rel, data in zip(pdf["path"], pdf["image"]):
                target = f"{root.rstrip('/')}/{rel}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    filesystem.create_dir(parent, recursive=True)
                    made.add(parent)
                tmp = f"{target}.part-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(data)
                filesystem.move(tmp, target)
                sizes.append(len(data))
            out = pdf[keep + ["path"]].copy()
            out["bytes"] = pd.Series(sizes, dtype="int64", index=pdf.index)
            yield out
    return write


def write_files(images: DataFrame, base: str, keep: list[str] | None = None) -> DataFrame:
    """Write each row's ``image`` bytes to ``base``/``path``.

    Returns ``keep`` columns, path and bytes per file. The DataFrame is lazy:
    the files are written when it is evaluated.
    """
    keep = keep or []
    schema = T.StructType([images.schema[c] for c in keep] + list(MANIFEST.fields))
    return images.select(*keep, "path", "image").mapInPandas(_writer(base, keep), schema)


def export_images(images: DataFrame, keep: list[str], base: str) -> DataFrame:
    """Write images under ``base``, over those of an earlier run; returns this run's manifest.

    Rows must carry ``path`` (relative to ``base``) and ``image``.
    """
    spark = images.sparkSession
    manifest_path = run_folder(spark, "manifest")
    write_files(images, base, keep).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def template_path(template: str) -> F.Column:
    """A path Column from a template with {layer}, {z}, {x} and {y} placeholders."""
    fmt = template.replace("{layer}", "%1$s").replace("{z}", "%2$d").replace("{x}", "%3$d").replace("{y}", "%4$d")
    return F.format_string(fmt, F.col("layer"), F.col("zoom"), F.col("tile_col"), F.col("tile_row"))
