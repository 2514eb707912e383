"""Compares a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("taxi_trips", "taxi_zones", "demand_messages", "forecast_requests", "model_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sortable(pdf: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_float_dtype(s):
            out[c] = s.round(6).fillna(np.inf)
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("float64").fillna(np.inf)
        else:
            out[c] = s.astype(str)
    return pd.DataFrame(out)


def _canon(pdf: pd.DataFrame, cols: list[str], key) -> pd.DataFrame:
    pdf = pdf[cols].reset_index(drop=True)
    order_cols = list(key) if key else cols
    srt = _sortable(pdf[order_cols])
    idx = srt.sort_values(order_cols, kind="mergesort").index
    return pdf.loc[idx].reset_index(drop=True)


def _as_naive(s: pd.Series) -> pd.Series:
    s = pd.to_datetime(s)
    if s.dt.tz is not None:
        s = s.dt.tz_localize(None)
    return s


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6, key=None) -> int:
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = _canon(got, cols, key), _canon(want, cols, key)
    for c in cols:
        a, b = g[c], w[c]
        na, nb = a.isna().to_numpy(), b.isna().to_numpy()
        bad = na != nb
        if pd.api.types.is_numeric_dtype(a.dtype) and pd.api.types.is_numeric_dtype(b.dtype) \
                and not pd.api.types.is_bool_dtype(a.dtype):
            x = a.astype("float64").to_numpy()
            y = b.astype("float64").to_numpy()
            both = ~na & ~nb
            diff = np.zeros(len(x), dtype=bool)
            fin = both & np.isfinite(x) & np.isfinite(y)
            diff[fin] = np.abs(x[fin] - y[fin]) > tol * np.maximum(1.0, np.maximum(np.abs(x[fin]), np.abs(y[fin])))
            inf = both & ~(np.isfinite(x) & np.isfinite(y))
            diff[inf] = x[inf] != y[inf]
            bad |= diff
        else:
            both = ~na & ~nb
            if pd.api.types.is_datetime64_any_dtype(a.dtype) or pd.api.types.is_datetime64_any_dtype(b.dtype):
                x, y = _as_naive(a), _as_naive(b)
                bad |= both & (x.to_numpy() != y.to_numpy())
            else:
                xs = a.map(lambda v: v.item() if hasattr(v, "item") else v)
                ys = b.map(lambda v: v.item() if hasattr(v, "item") else v)
                neq = np.array([str(p) != str(q) for p, q in zip(xs, ys)], dtype=bool)
                bad |= both & neq
        if bad.any():
            i = int(np.argmax(bad))
            raise AssertionError(
                f"column {c} differs in {int(bad.sum())} rows; first at {i}:\n"
                f" got  {g.iloc[i].to_dict()}\n want {w.iloc[i].to_dict()}"
            )
    return len(g)


def assert_matches(spark_df, sql: str, data_dir: str, tol: float = 1e-6, key=None) -> int:
    """Asserts equal multisets of rows (floats within ``tol``); returns the row count.

    With ``key`` (columns that identify a row) the comparison runs inside
    DuckDB as a join on the key, which stays fast for panel-sized results.
    """
    if not key:
        got = spark_df.toPandas()
        want = duck(data_dir).execute(sql).fetchdf()
        return assert_frames_match(got, want, tol, key)
    con = duck(data_dir)
    got = spark_df.toArrow()
    con.register("got_rows", got)
    con.execute(f"CREATE TEMP TABLE want_rows AS {sql}")
    cols = [f.name for f in got.schema]
    want_cols = [r[0] for r in con.execute("DESCRIBE want_rows").fetchall()]
    assert sorted(cols) == sorted(want_cols), (cols, want_cols)
    n_got = con.execute("SELECT count(*) FROM got_rows").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want_rows").fetchone()[0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    dup = con.execute(f"SELECT count(*) - count(DISTINCT ({', '.join(key)})) FROM got_rows").fetchone()[0]
    assert dup == 0, f"{dup} repeated keys"
    types = dict(con.execute("SELECT column_name, column_type FROM (DESCRIBE want_rows)").fetchall())
    on = " AND ".join(f"g.{k} IS NOT DISTINCT FROM w.{k}" for k in key)
    checks = []
    for c in cols:
        if c in key:
            continue
        if types[c] in ("DOUBLE", "FLOAT") or types[c].startswith("DECIMAL"):
            checks.append(
                f"NOT coalesce((g.{c} IS NULL AND w.{c} IS NULL) OR (g.{c} = w.{c}) OR "
                f"abs(g.{c}::DOUBLE - w.{c}::DOUBLE) <= {tol} * greatest(1, abs(w.{c}::DOUBLE)), false)")
        else:
            checks.append(f"g.{c}::VARCHAR IS DISTINCT FROM w.{c}::VARCHAR")
    bad = " OR ".join(checks) if checks else "false"
    row = con.execute(
        f"SELECT count(*) FILTER (WHERE {bad}), any_value(g) FILTER (WHERE {bad}), any_value(w) FILTER (WHERE {bad}) "
        f"FROM got_rows g JOIN want_rows w ON {on}").fetchone()
    matched = con.execute(f"SELECT count(*) FROM got_rows g JOIN want_rows w ON {on}").fetchone()[0]
    assert matched == n_want, f"only {matched} of {n_want} keys match"
    assert row[0] == 0, f"{row[0]} rows differ, e.g. got {row[1]} want {row[2]}"
    return n_got
