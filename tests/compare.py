"""Multiset comparison of a Spark result with rows from DuckDB or hand-built expectations."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["quotes", "quote_lines", "feed_manifest", "bar_history", "bar_corrections", "summary_snapshots"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


#: Reference SQL computes these in double; all other decimals must be equal to the last place.
MEANS = {"AverageROI", "Volatility", "MarketOpening", "MarketClosing", "CloseStdDev", "MeanClose"}


def _norm(v, exact=False):
    if isinstance(v, decimal.Decimal) and not exact:
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_tol=1e-9, columns=None):
    """Equal as multisets; with ``columns`` named, decimals that aren't ``MEANS`` have no tolerance."""
    exact = [c not in MEANS for c in columns or []]

    def normal(row):
        return tuple(_norm(v, bool(exact) and exact[i]) for i, v in enumerate(row))

    a = sorted((normal(r) for r in actual), key=_key)
    e = sorted((normal(r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]
