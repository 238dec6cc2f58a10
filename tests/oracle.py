"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import glob
import math
import os

import datetime

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        t = pd.Timestamp(v)
        if pd.isna(t):
            return None
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _key(v):
    v = _norm(v)
    if isinstance(v, float) and v.is_integer():
        v = int(v)
    return str(v)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, tol) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches(spark_df, data_dir: str, sql: str, key: list[str], tol: float = 1e-9):
    """Rows of ``spark_df`` equal the rows of ``sql`` (matched by ``key``)."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)

    def keyed(frame):
        out = {}
        for rec in frame.to_dict("records"):
            k = tuple(_key(rec[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = {c: _norm(rec[c]) for c in cols}
        return out

    g, w = keyed(got), keyed(want)
    assert g.keys() == w.keys()
    bad = [(k, c, g[k][c], w[k][c]) for k in g for c in cols if not _close(g[k][c], w[k][c], tol)]
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
