"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["nyc_districts", "chicago_districts", "complaints", "arrests", "chicago_crimes", "district_pixels",
          "cameras", "landmarks", "buildings", "footprints", "pattern_lines", "map_images"]


def duck(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits + 3}g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    """The row with floats removed: rows are paired on everything that compares exactly."""
    return tuple("<f>" if isinstance(x, float) else x for x in row)


def _sort_key(row):
    return tuple((0, x) if isinstance(x, float) else (1, repr(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(spark_rows, duck_rows, digits: int = 9):
    """Equal as multisets; floats may differ by a relative 10**-digits (summation order)."""
    rel = 10.0 ** -digits
    a = [tuple(norm(x, 15) for x in r) for r in spark_rows]
    b = [tuple(norm(x, 15) for x in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    groups_a, groups_b = {}, {}
    for r in a:
        groups_a.setdefault(_key(r), []).append(r)
    for r in b:
        groups_b.setdefault(_key(r), []).append(r)
    if groups_a.keys() != groups_b.keys():
        only_a = [k for k in groups_a if k not in groups_b][:5]
        only_b = [k for k in groups_b if k not in groups_a][:5]
        raise AssertionError(f"rows differ: spark-only {only_a} ; duckdb-only {only_b}")
    for k, ra in groups_a.items():
        rb = groups_b[k]
        assert len(ra) == len(rb), f"multiplicity differs for {k}: {len(ra)} vs {len(rb)}"
        for x, y in zip(sorted(ra, key=_sort_key), sorted(rb, key=_sort_key)):
            assert all(_close(p, q, rel) for p, q in zip(x, y)), f"values differ: {x} vs {y}"
