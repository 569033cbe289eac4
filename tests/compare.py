"""Compare a Spark result with reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = [
    "order_events", "placements", "ratings", "rating_exceptions", "commission_rules", "exchange_rates",
    "partners", "product_hierarchy", "rule_product_map", "product_abbreviations",
]


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, limit: int = 10):
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    assert not only_a and not only_b, (
        f"{len(only_a)} rows only in Spark, e.g. {only_a[:limit]}; "
        f"{len(only_b)} rows only in SQL, e.g. {only_b[:limit]}"
    )
