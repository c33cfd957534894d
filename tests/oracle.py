"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(norm(row[i]) for i in idx) for row in rel.fetchall()]


def _split_floats(row: tuple) -> tuple[tuple, tuple]:
    """Separate a normalized row into its exact parts and its float parts."""
    exact, floats = [], []
    for x in row:
        if isinstance(x, float):
            exact.append("<float>")
            floats.append(x)
        elif isinstance(x, tuple) and any(isinstance(y, float) for y in x):
            exact.append(("<floats>", len(x), tuple(y for y in x if not isinstance(y, float))))
            floats.extend(y for y in x if isinstance(y, float))
        else:
            exact.append(x)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6) for x, y in zip(a, b))


def assert_same(df, con, sql: str) -> None:
    """Equal as multisets of rows; floats agree to about six decimal places."""
    cols, got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    buckets: dict = {}
    for row in want:
        exact, floats = _split_floats(row)
        buckets.setdefault(repr(exact), []).append((row, floats))
    unexpected = []
    for row in got:
        exact, floats = _split_floats(row)
        candidates = buckets.get(repr(exact), [])
        hit = next((i for i, (_, f) in enumerate(candidates) if _close(f, floats)), None)
        if hit is None:
            unexpected.append(row)
        else:
            candidates.pop(hit)
    missing = [row for rows in buckets.values() for row, _ in rows]
    if unexpected or missing:
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"unexpected {unexpected[:5]}; missing {missing[:5]}; columns {cols}")
