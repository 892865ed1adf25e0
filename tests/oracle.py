"""Helpers that compare a Spark DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["raster_files", "raster_windows", "palette_entries", "tile_requests", "layer_tiles", "layer_catalog"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=repr)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_rows), set(duck_rows)
    only_s = sorted(a - b, key=repr)[:limit]
    only_d = sorted(b - a, key=repr)[:limit]
    return f"spark={len(spark_rows)} duck={len(duck_rows)} only_spark={only_s} only_duck={only_d}"
