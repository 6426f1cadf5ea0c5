"""Comparison of job results with their reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("study_manifest", "sumstat_lines", "dbsnp_sites", "rsid_subset", "cohort_variants",
          "cohort_samples", "genotype_packed", "ld_blocks", "chain_lines", "study_regions",
          "native_sumstats", "fitted_weights")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp(), 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        if isinstance(x, tuple):
            return (2, tuple(k(y) for y in x))
        return (3, str(x))
    return tuple(k(x) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Differences between a Spark result and the SQL result (empty when they agree)."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns {spark_df.columns} != {cols}")
    got = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=sort_key)
    want = sorted((tuple(norm(x) for x in r) for r in expected), key=sort_key)
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    for g, w in bad[:3]:
        problems.append(f"got {str(g)[:300]} want {str(w)[:300]}")
    if bad:
        problems.append(f"{len(bad)} differing rows")
    return problems
