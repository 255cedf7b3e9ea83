"""Row-level comparison of a Spark DataFrame with rows from DuckDB.

Values are normalised recursively (structs and maps to sorted tuples, arrays to tuples,
aware timestamps to naive UTC), both sides are sorted, and doubles are compared with a
relative tolerance, since the two engines may add in a different order.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("osm_boundaries", "osm_roads", "osm_places", "osm_nodes", "osm_ways", "osm_relations")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, Row):
        return norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, repr(v))


def same(a, b, rel: float = 1e-9, abs_: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff(spark_df: DataFrame, cols: list[str], rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the given rows, as messages (empty if equal)."""
    problems = []
    if list(spark_df.columns) != list(cols):
        problems.append(f"columns differ: spark {spark_df.columns} vs reference {cols}")
        return problems
    left = sorted((norm(tuple(r)) for r in spark_df.collect()), key=_sort_key)
    right = sorted((norm(tuple(r)) for r in rows), key=_sort_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs reference {len(right)}")
    for a, b in zip(left, right):
        if not same(a, b):
            problems.append(f"spark {str(a)[:400]}\n   reference {str(b)[:400]}")
            if len(problems) >= limit:
                break
    return problems
