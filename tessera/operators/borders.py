"""Borders of source windows, taken from their neighbours in the same file and band.

Which windows touch is found on offsets alone. Each window then sends every
neighbour just the strip it needs, and a padded window is put together from
those few strips, so cells are shuffled about once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, lazy_arrow_udf, ship_package

STRIP = "window_id long, sender long, x int, y int, width int, height int, cells array<double>"


def touching_windows(windows: DataFrame, pad: int) -> DataFrame:
    """Pairs (sender, window_id) where the sender covers part of the padded window, itself included.

    x0, y0, x1 and y1 bound that part in cells of the file. Windows meet in squares as
    wide as the file's widest window, so each lies in few.
    """
    w = windows.select("window_id", "file_id", "band", "col_off", "row_off", (F.col("col_off") + F.col("width")).alias("col_end"),
                       (F.col("row_off") + F.col("height")).alias("row_end"), F.greatest("width", "height").alias("_side"))
    w = w.join(broadcast_if_small(w.groupBy("file_id").agg(F.max("_side").alias("_square"))), "file_id").drop("_side")

    def in_squares(margin: int) -> DataFrame:
        def squares(first: str, end: str) -> F.Column:
            return F.explode(F.sequence(F.floor((F.col(first) - margin) / F.col("_square")), F.floor((F.col(end) + margin - 1) / F.col("_square"))))
        return w.withColumn("_x", squares("col_off", "col_end")).withColumn("_y", squares("row_off", "row_end"))

    ends = ["col_off", "row_off", "col_end", "row_end"]
    near = in_squares(pad).select("file_id", "band", "_x", "_y", "_square", "window_id", *[F.col(c).alias(f"to_{c}") for c in ends])
    near = near.join(in_squares(0).select("file_id", "band", "_x", "_y", F.col("window_id").alias("sender"), *ends), ["file_id", "band", "_x", "_y"])
    part = {"x0": F.greatest("col_off", F.col("to_col_off") - pad), "y0": F.greatest("row_off", F.col("to_row_off") - pad),
            "x1": F.least("col_end", F.col("to_col_end") + pad), "y1": F.least("row_end", F.col("to_row_end") + pad)}
    # Two windows may share several squares; the one with the part's first cell counts.
    here = (F.floor(F.col("x0") / F.col("_square")) == F.col("_x")) & (F.floor(F.col("y0") / F.col("_square")) == F.col("_y"))
    return near.withColumns(part).where((F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1")) & here)


def _cut_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strips of each window's cells that its neighbours asked for."""
    for batch in batches:
        for sender, col, row, width, asked, cells in zip(*(batch.column(n) for n in range(6))):
            cells = cells.values.to_numpy(zero_copy_only=False).reshape(-1, width.as_py())
            col, row = col.as_py(), row.as_py()
            strips = [(a["window_id"], sender.as_py(), a["x0"] - a["left"], a["y0"] - a["top"], a["x1"] - a["x0"], a["y1"] - a["y0"],
                       cells[a["y0"] - row:a["y1"] - row, a["x0"] - col:a["x1"] - col].ravel()) for a in asked.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*strips), (
                pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.float64())))],
                ["window_id", "sender", "x", "y", "width", "height", "cells"])


@lazy_arrow_udf("array<double>")
def _assembled(window_id: pa.Array, width: pa.Array, height: pa.Array, strips: pa.Array) -> pa.Array:
    """Padded windows from their strips: own cells first, then those of the smallest window."""
    out = []
    for own, wide, high, parts in zip(window_id.to_pylist(), width.to_pylist(), height.to_pylist(), strips):
        image = np.full((high, wide), np.nan)
        sender, x, y, w, h, cells = parts.values.flatten()
        places = list(zip(sender.to_pylist(), x.to_pylist(), y.to_pylist(), w.to_pylist(), h.to_pylist(), cells))
        for _, a, b, across, down, strip in sorted(places, key=lambda p: (p[0] == own, -p[0])):
            image[b:b + down, a:a + across] = strip.values.to_numpy(zero_copy_only=False).reshape(down, across)
        out.append(image.ravel())
    flat = np.concatenate(out) if out else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, out)]), pa.int32()), pa.array(flat, mask=np.isnan(flat)))


def buffer_windows(windows: DataFrame, pad: int = 1, wanted: DataFrame | None = None) -> DataFrame:
    """window_id, width, height and cells of each window with ``pad`` cells more on every side.

    ``windows`` are usable windows with NoData as null. A border cell, corners included, comes
    from the window of the same file and band that covers it, the smallest
    window_id if several do, and is null where none does. ``wanted`` limits the result to
    its window_ids; only their neighbours' cells are then moved.
    """
    if pad < 1:
        raise ValueError("pad must be 1 or more")
    ship_package(windows.sparkSession)
    asked = F.struct("window_id", "x0", "y0", "x1", "y1", (F.col("to_col_off") - pad).alias("left"), (F.col("to_row_off") - pad).alias("top"))
    touching = touching_windows(windows, pad)
    if wanted is not None:
        touching = touching.join(broadcast_if_small(wanted), "window_id", "left_semi")
    asked = touching.groupBy("sender").agg(F.collect_list(asked).alias("asked"))
    strips = (windows.join(asked, F.col("window_id") == F.col("sender"))
              .select("window_id", "col_off", "row_off", "width", "asked", "cells").mapInArrow(_cut_strips, STRIP))
    parts = strips.groupBy("window_id").agg(F.collect_list(F.struct("sender", "x", "y", "width", "height", "cells")).alias("_strips"))
    sizes = windows.select("window_id", (F.col("width") + 2 * pad).alias("width"), (F.col("height") + 2 * pad).alias("height"))
    return parts.join(sizes, "window_id").select("window_id", "width", "height", _assembled(
        F.col("window_id"), F.col("width"), F.col("height"), F.col("_strips")).alias("cells"))
