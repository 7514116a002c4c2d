"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["export_files", "expense_lines", "revenue_lines", "rate_responses"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("n", str(Decimal(v)))
    if isinstance(v, float):
        return ("f", round(v, 4))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str, float_columns: tuple[str, ...] = ()) -> None:
    names, expected = duckdb_rows(sql, data_dir)
    got = spark_df.collect()
    assert list(spark_df.columns) == names, f"columns differ: {spark_df.columns} vs {names}"
    left, right = as_multiset(got), as_multiset(expected)
    if left != right:
        missing = list((right - left).items())[:5]
        extra = list((left - right).items())[:5]
        raise AssertionError(
            f"{sum((right - left).values())} rows missing, {sum((left - right).values())} extra;\n"
            f"missing e.g. {missing}\nextra e.g. {extra}"
        )
