"""Compare a Spark result with the DuckDB SQL that states what it must return."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "linkrank" / "plans" / "sql"
TABLES = [
    "inlink_lines", "prior_ranks", "adjacency_rows", "text_lines", "number_lines",
    "book_days", "stock_counts", "shelf_names", "cell_puts", "customer",
]


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def rows_of(values, places: int) -> list:
    out = [tuple(_norm(v, places) for v in row) for row in values]
    return sorted(out, key=repr)


def compare(df, con, sql: str, places: int = 10) -> tuple[bool, str]:
    """Order-insensitive comparison of a DataFrame with a SQL result, floats rounded."""
    got = rows_of([tuple(r) for r in df.collect()], places)
    want = rows_of(con.execute(sql).fetchall(), places)
    if got == want:
        return True, f"{len(got)} rows"
    missing = [r for r in want if r not in set(got)][:3]
    extra = [r for r in got if r not in set(want)][:3]
    return False, f"spark {len(got)} rows, sql {len(want)} rows; missing {missing}; extra {extra}"
