"""Comparing Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("tx_lines", "block_lines", "contract_lines")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", int(v)) if v == v.to_integral_value() else ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, float):
        return ("f", v)
    return ("o", v)


def _key(row):
    out = []
    for v in row:
        t, x = _norm(v)
        if x is None:
            out.append((0, ""))
        elif t == "f":
            out.append((1, round(x, 6) if math.isfinite(x) else str(x)))
        else:
            out.append((2, str(x)))
    return out


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, ordered=False):
    """Rows equal as multisets (or in order), doubles to a relative tolerance."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb), f"row {i}: width {len(ra)} != {len(rb)}"
        for j, (x, y) in enumerate(zip(ra, rb)):
            tx_, nx = _norm(x)
            ty, ny = _norm(y)
            if nx is None or ny is None:
                assert nx is None and ny is None, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{rb}"
            elif tx_ == "f" or ty == "f":
                fx, fy = float(nx), float(ny)
                assert math.isclose(fx, fy, rel_tol=rel, abs_tol=1e-12), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{rb}"
            else:
                assert nx == ny, f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{rb}"
