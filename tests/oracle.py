"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["shop_issues", "lost_estimates", "outlets", "pilot_shops", "cost_scenarios", "ticket_prices"]


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits=4):
    """Rows sorted on a coarsely rounded copy, so float noise cannot reorder them."""
    rows = [tuple(_norm(v, 12) for v in r) for r in rows]
    return sorted(rows, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str, rel: float = 1e-9):
    columns = df.columns
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(duckdb_rows(tables_dir, sql, columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want)
           if len(g) != len(w) or not all(_close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
