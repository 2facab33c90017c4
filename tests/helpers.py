"""Shared helpers: run DuckDB SQL over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, folder: str) -> None:
    names, expected = duck_rows(sql, folder)
    got_names, got = spark_rows(df)
    assert got_names == names, (got_names, names)
    exp_c, got_c = norm_rows(expected), norm_rows(got)
    if exp_c != got_c:
        missing = list((exp_c - got_c).items())[:5]
        extra = list((got_c - exp_c).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(exp_c.values())} expected, {sum(got_c.values())} got; "
            f"missing {missing}; extra {extra}"
        )
