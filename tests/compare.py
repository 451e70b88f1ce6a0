"""Compare a Spark DataFrame with a DuckDB statement, as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerlake.sources.tables import TABLES, table_path


def duck(base_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp")) if isinstance(field.dataType, T.TimestampType) else F.unix_micros(c.cast("timestamp"))
        elif isinstance(field.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(field.dataType, T.DecimalType):
            c = c.cast("double")
        cols.append(c.alias(field.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        elif t.startswith("DECIMAL") or t in ("FLOAT", "REAL"):
            exprs.append(f"CAST({q} AS DOUBLE) AS {q}")
        elif t == "HUGEINT":
            exprs.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return rel.columns, [tuple(r) for r in rows]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    return v


def assert_same_rows(df: DataFrame, con, sql: str, digits: int = 12, float_cols_loose: dict | None = None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row count {len(s_rows)} (spark) vs {len(d_rows)} (reference)"
    s_count = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    d_count = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(f"rows differ\nonly in spark: {only_s}\nonly in reference: {only_d}")


def assert_same_dataframes(left: DataFrame, right: DataFrame, digits: int = 12):
    """Two DataFrames hold the same rows, as multisets (same column order)."""
    l_cols, l_rows = spark_rows(left)
    r_cols, r_rows = spark_rows(right.select(*l_cols))
    assert len(l_rows) == len(r_rows), f"row count {len(l_rows)} vs {len(r_rows)}"
    l_count = Counter(tuple(_norm(v, digits) for v in r) for r in l_rows)
    r_count = Counter(tuple(_norm(v, digits) for v in r) for r in r_rows)
    if l_count != r_count:
        raise AssertionError(
            f"rows differ\nonly left: {list((l_count - r_count).elements())[:5]}\n"
            f"only right: {list((r_count - l_count).elements())[:5]}"
        )
