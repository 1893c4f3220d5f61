"""Result comparison for tests: multisets of rows, floats compared with a tolerance."""

from __future__ import annotations

import math
import os

import duckdb


def _norm(v):
    if v is None:
        return "<NULL>"
    if isinstance(v, float):
        return "<NULL>" if math.isnan(v) else f"{v:.6g}"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_norm(x)}" for k, x in sorted(v.items())) + "}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    return str(v)


def _key(row):
    return tuple(_norm(x) for x in row)


def same_rows(got, want) -> bool:
    """True when both are the same multiset of rows (floats to ~1e-9 relative)."""
    if len(got) != len(want):
        return False
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        if len(g) != len(w):
            return False
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        return False
                elif not math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif _norm(a) != _norm(b):
                return False
    return True


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    res = con.sql(sql)
    return res.columns, [tuple(r) for r in res.fetchall()]


def diff_message(got, want) -> str:
    g, w = {_key(r) for r in got}, {_key(r) for r in want}
    return f"spark {len(got)} rows, duckdb {len(want)}; only spark {sorted(g - w)[:3]}; only duckdb {sorted(w - g)[:3]}"
