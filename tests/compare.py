"""Result comparison between a Spark DataFrame and a DuckDB query over the same tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["person_records", "household_records", "estimates", "variable_dictionary", "code_values", "area_catalog",
          "job_records"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[list]:
    return [[_norm(v) for v in r] for r in pdf.itertuples(index=False, name=None)]


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, check_order: bool = False) -> int:
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns), f"columns differ: {list(got.columns)} vs {list(exp.columns)}"
    g, e = rows_of(got), rows_of(exp)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs sql {len(e)}"
    if not check_order:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(got.columns, a, b):
            assert _same(x, y), f"row {i} column {c}: spark {x!r} vs sql {y!r}\nspark row {a}\nsql row {b}"
    return len(g)
