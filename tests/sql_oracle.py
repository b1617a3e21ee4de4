"""Compare a Spark query with its reference SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def normalize(value, places: int = 6):
    """Comparable form of a cell: floats rounded to ``places`` significant digits."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        return float(f"{value:.{places}g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    try:
        import decimal
        if isinstance(value, decimal.Decimal):
            return normalize(float(value), places)
    except ImportError:
        pass
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return value.isoformat()
    return value


def rows_of(df, places: int = 6):
    return [tuple(normalize(v, places) for v in r) for r in df.collect()]


def sorted_rows(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches_sql(df, sql: str, sf_dir: str, ordered: bool = False, places: int = 6):
    got = rows_of(df, places)
    con = duck(sf_dir)
    want = [tuple(normalize(v, places) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted_rows(got), sorted_rows(want)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
