"""DuckDB oracle helpers for the tests: table views, the fold function and
multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import collections
import decimal
import os
import unicodedata
from pathlib import Path

import duckdb

import ledgerflow

TABLES = (
    "ledger_entries", "account_chart", "cost_mappings", "group_overrides", "class_account_rules",
    "class_policies", "cost_center_registry", "predicted_accounts", "rule_sheet_rows", "landing_files",
)

PACKAGE_DIR = Path(ledgerflow.__file__).parent


def fold_text_py(value: str | None) -> str:
    if value is None:
        return ""
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    con.create_function("fold_text", fold_text_py, ["VARCHAR"], "VARCHAR", null_handling="special")
    return con


def sql_file(relative: str) -> str:
    return (PACKAGE_DIR / relative).read_text()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df, columns):
    return bag(df.select(*columns).collect())


def duck_bag(con, sql, columns):
    cols = ", ".join(f'"{c}"' for c in columns)
    return bag(con.execute(f"SELECT {cols} FROM ({sql})").fetchall())


def diff(a: collections.Counter, b: collections.Counter, n: int = 5) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"spark-only={only_a}\nduckdb-only={only_b}\n(sizes {sum(a.values())} vs {sum(b.values())})"
