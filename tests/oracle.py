"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pyarrow as pa

TABLES = ("products", "suppliers", "warehouses", "external_events", "sales_records", "inventory_snapshots",
          "purchase_orders", "supplier_quotes", "opening_stock")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*TABLES, "warehouse_shares"):
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() + 0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime())
    return v


def _rows(table: pa.Table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(c[r]) for c in cols) for r in range(table.num_rows)]


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ignore=(), rel: float = 1e-9,
            max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    got = spark_df.toArrow()
    want = con.sql(sql).to_arrow_table()
    problems = []
    if list(got.column_names) != list(want.column_names):
        return [f"columns differ: {got.column_names} vs {want.column_names}"]
    keep = [i for i, n in enumerate(got.column_names) if n not in ignore]
    g = sorted((tuple(r[i] for i in keep) for r in _rows(got)), key=_sort_key)
    w = sorted((tuple(r[i] for i in keep) for r in _rows(want)), key=_sort_key)
    if len(g) != len(w):
        problems.append(f"row counts differ: spark {len(g)} vs sql {len(w)}")
    for a, b in zip(g, w):
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= max_report:
                break
    return problems
