"""Run reference SQL in DuckDB over Parquet tables and compare row multisets."""

import math
import os

import duckdb

TABLES = ["telemetry", "stored_profiles", "scenarios", "sensor_csv_lines", "events"]


def duck_rows(sf_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in map(_norm, row))


def diff(a, b, rel=1e-9):
    """None when the two row lists hold the same rows (doubles within rel)."""
    if len(a) != len(b):
        return f"{len(a)} rows != {len(b)} rows"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not (math.isclose(u, v, rel_tol=rel, abs_tol=1e-6) or math.isnan(u) and math.isnan(v)):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
