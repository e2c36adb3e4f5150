"""Helpers shared by the tests: data folders, DuckDB reference runs, frame comparison."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["match_batches", "prior_match_batches", "match_ids", "league_entries", "request_failures", "label_responses",
          "champion_catalog", "item_catalog", "documents"]


def data_dir(name: str) -> str:
    """A folder of test tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    path = Path(root) / name
    assert path.is_dir(), f"missing test data folder {path}"
    return str(path)


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB with every input table registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def rows_of(df) -> list[dict]:
    """Rows of a Spark or pandas frame as plain dicts."""
    if isinstance(df, pd.DataFrame):
        return [{k: _norm(v) for k, v in r.items()} for r in df.to_dict("records")]
    return [{k: _norm(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, keys: list[str], tol: float = 1e-9,
                     columns: list[str] | None = None) -> None:
    """Same key set and, per key, the same values (floats within tol)."""
    act = rows_of(actual)
    exp = rows_of(expected)
    cols = columns or (list(act[0].keys()) if act else list(exp[0].keys()) if exp else [])
    a = {tuple(r[k] for k in keys): r for r in act}
    e = {tuple(r[k] for k in keys): r for r in exp}
    assert len(a) == len(act), "duplicate keys in actual rows"
    assert len(e) == len(exp), "duplicate keys in expected rows"
    assert set(a) == set(e), (f"key sets differ: only actual {list(set(a) - set(e))[:5]}, "
                              f"only expected {list(set(e) - set(a))[:5]}")
    for k in a:
        for c in cols:
            assert _close(a[k][c], e[k][c], tol), f"{k} column {c}: {a[k][c]!r} != {e[k][c]!r}"


def assert_same_multiset(actual, expected, tol: float = 1e-9) -> None:
    """Same rows with the same multiplicities, in any order (for tables without a key)."""
    def key(r):
        return tuple(str(v) if not isinstance(v, float) else round(v, 9) for v in r.values())
    act = sorted((key(r) for r in rows_of(actual)), key=str)
    exp = sorted((key(r) for r in rows_of(expected)), key=str)
    assert act == exp, f"{len(act)} rows vs {len(exp)} expected; first differences: " + str(
        [(a, e) for a, e in zip(act, exp) if a != e][:3])
