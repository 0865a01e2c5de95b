"""Comparison helpers for tests: DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("score_sheets", "exams", "students", "lineitem", "sentences", "corpus_files", "stop_lists", "documents")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def spark_rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        vals = []
        for c in cols:
            v = r[c]
            if hasattr(v, "asDict"):
                v = v.asDict()
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def sql_rows(con, sql, cols):
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    return sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)
