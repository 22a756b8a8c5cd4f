"""Comparing Spark results with reference rows as multisets."""

from __future__ import annotations

from collections import Counter

import duckdb


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(tables_dir: str, sql: str, tables=("posts", "postmeta", "site_users", "invoice_uploads", "export_lines")) -> Counter:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(got: Counter, want: Counter) -> None:
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
