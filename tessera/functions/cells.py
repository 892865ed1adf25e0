"""Per-cell array expressions: NoData masking, cell-type conversion, mapping.

Each function takes and returns an ``array<double>`` Column and runs as a
Spark higher-order function, so cells never leave the JVM.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def is_nodata(v: Column, nodata) -> Column:
    """True for NaN and for the sentinel (a null sentinel matches nothing)."""
    return F.isnan(v) | F.coalesce(v == _c(nodata).cast("double"), F.lit(False))


def mask_nodata(cells: Column, nodata) -> Column:
    """Replace NaN and sentinel cells by null, keeping order and length."""
    return F.transform(cells, lambda v: F.when(v.isNull() | is_nodata(v, nodata), F.lit(None)).otherwise(v))


def count_masked(cells: Column, nodata) -> Column:
    """Number of non-null cells that ``mask_nodata`` turns into null."""
    return F.size(F.filter(cells, lambda v: v.isNotNull() & is_nodata(v, nodata))).cast("int")


def _truncated(v: Column) -> Column:
    """The value without its fraction, as a double of any size; NaN gives 0."""
    return F.nanvl(v - v % F.lit(1.0), F.lit(0.0))


def to_int8_wrap(v: Column) -> Column:
    """Signed 8-bit wrap: truncate, wrap into -128..127; -128 is NoData."""
    w = F.pmod(_truncated(v) + 128, F.lit(256.0)) - 128
    return F.when(w == -128, F.lit(None)).otherwise(w.cast("double"))


def to_int8_clamp(v: Column) -> Column:
    """Signed 8-bit clamp: truncate and limit to -127..127."""
    return _truncated(F.least(F.greatest(v, F.lit(-127.0)), F.lit(127.0)))


def convert_int8(cells: Column, overflow: str = "wrap") -> Column:
    fn = {"wrap": to_int8_wrap, "clamp": to_int8_clamp}[overflow]
    return F.transform(cells, lambda v: F.when(v.isNull(), F.lit(None)).otherwise(fn(v)))


def map_cells(cells: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to every non-null cell; nulls stay null."""
    return F.transform(cells, lambda v: F.when(v.isNull(), F.lit(None)).otherwise(fn(v).cast("double")))


def round_half_up(v: Column) -> Column:
    """floor(v + 0.5), the rounding used for integer cell types."""
    return F.floor(v + F.lit(0.5)).cast("double")


INTEGER_CELL_TYPES = ("int8", "uint8", "int16", "uint16", "int32", "uint32")


def is_integer_type(cell_type: Column) -> Column:
    return cell_type.isin(*INTEGER_CELL_TYPES)
