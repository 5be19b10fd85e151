"""Comparison of a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["trade_messages", "trade_log", "trade_tickets", "order_events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    select = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            select.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            select.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            select.append(q)
    rows = con.sql(f"SELECT {', '.join(select)} FROM ({sql})").fetchall()
    return names, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{round(x, 6):.6g}"
    return str(x)


def _key(row):
    return tuple((x is None, _coarse(x)) for x in row)


def normalized(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b)
    )


def assert_same_rows(df: DataFrame, sql: str, data_dir: str) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(sql, data_dir)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    a, b = normalized(s_rows), normalized(d_rows)
    if not rows_match(a, b):
        sb, sa = set(b), set(a)
        extra = [r for r in a if r not in sb][:3]
        missing = [r for r in b if r not in sa][:3]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} reference rows; spark only: {extra}; reference only: {missing}"
        )
