"""Comparison helpers: Spark results against independent DuckDB SQL or pandas brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["box_pages", "schedule_pages", "league_pages", "url_lines", "frontier", "team_games", "model_store"]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 4))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return ("v", v)


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if x and x[0] == "f" and y[0] == "f" and len(x) == 2:
            if x[1] == "nan" or y[1] == "nan":
                return x[1] == y[1]
            return math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-6)
        return all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(df, expected_cols, expected_rows, rel=1e-6):
    """Order-insensitive equality of a Spark DataFrame with expected rows (same columns)."""
    got = df.select(*expected_cols).collect()
    a = normalised([tuple(r) for r in got])
    b = normalised(expected_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
