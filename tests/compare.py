"""Helpers for comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("profiles", "structures", "test_sequences", "model_outputs", "training_runs", "run_metrics")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return getattr(v, "item", lambda: v)() if not isinstance(v, str) else v


def rows_of_spark(df, digits: int = 15) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in row) for row in df.collect())


def rows_of_duck(con, sql: str, columns: list[str], digits: int = 15) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in order) for row in rel.fetchall())


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.3g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def same(spark_rows: Counter, duck_rows: Counter, rel: float = 1e-6) -> bool:
    """Equal as multisets, floats compared with a relative tolerance."""
    if spark_rows == duck_rows:
        return True
    a = sorted(spark_rows.elements(), key=lambda r: repr(_coarse(r)))
    b = sorted(duck_rows.elements(), key=lambda r: repr(_coarse(r)))
    return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 3) -> str:
    extra = list((spark_rows - duck_rows).elements())[:limit]
    missing = list((duck_rows - spark_rows).elements())[:limit]
    return f"spark-only {extra}; duckdb-only {missing}"
