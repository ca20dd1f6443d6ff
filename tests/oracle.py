"""Helpers to compare a Spark result with a DuckDB run of reference SQL."""

import math

import duckdb
import pandas as pd

TABLES = ["mobile_txns", "model_scores", "borrowers", "launches", "payloads", "cores", "rockets",
          "launchpads", "launch_log", "launch_pages", "geo_features", "credit_lines"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _null(v):
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _key(v):
    if _null(v):
        return (0, "")
    if hasattr(v, "isoformat"):
        return (1, str(pd.Timestamp(v).tz_localize(None)))
    if isinstance(v, (int, float)):
        near = round(float(v), 6)  # ids need all their digits
        return (1, f"{near:.0f}" if near.is_integer() else f"{float(v):.6e}")
    return (1, str(v))


def assert_same(got: pd.DataFrame, exp: pd.DataFrame, tol: float = 1e-6):
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    gs = sorted(got.itertuples(index=False, name=None), key=lambda r: tuple(_key(v) for v in r))
    es = sorted(exp.itertuples(index=False, name=None), key=lambda r: tuple(_key(v) for v in r))
    for a, b in zip(gs, es):
        for x, y in zip(a, b):
            if _null(x) or _null(y):
                assert _null(x) and _null(y), (a, b)
            elif hasattr(x, "isoformat") or hasattr(y, "isoformat"):
                assert pd.Timestamp(x).tz_localize(None) == pd.Timestamp(y).tz_localize(None), (a, b)
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)):
                # Large sums of money have to match to the cent.
                assert abs(float(x) - float(y)) <= min(tol * max(1.0, abs(float(y))), 0.005), (a, b)
            else:
                assert x == y, (a, b)
