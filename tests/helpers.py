"""Test helpers: run reference SQL in DuckDB and compare frames."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["plays", "games", "teams", "team_aliases", "leagues", "matchup_requests"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo is not None else v
    return v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], tol: float = 1e-9, cols=None):
    """Same key set and the same values per key (doubles within ``tol``)."""
    cols = cols or list(want.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}"
    assert len(got) == len(want), f"row counts differ: got {len(got)} want {len(want)}"
    g = got[cols].copy()
    w = want[cols].copy()
    g["_k"] = [tuple(_norm(x) for x in r) for r in g[keys].itertuples(index=False)]
    w["_k"] = [tuple(_norm(x) for x in r) for r in w[keys].itertuples(index=False)]
    assert g["_k"].is_unique, "duplicate keys in result"
    gi = g.set_index("_k")
    wi = w.set_index("_k")
    assert set(gi.index) == set(wi.index), f"key sets differ: {list(set(gi.index) ^ set(wi.index))[:5]}"
    bad = []
    for c in cols:
        if c in keys:
            continue
        for k in wi.index:
            a, b = _norm(gi.at[k, c]), _norm(wi.at[k, c])
            if a is None or b is None:
                if not (a is None and b is None):
                    bad.append((k, c, a, b))
            elif isinstance(b, float) or isinstance(a, float):
                if not math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol):
                    bad.append((k, c, a, b))
            elif a != b:
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
