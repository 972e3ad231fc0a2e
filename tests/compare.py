"""Row-multiset comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np

TABLES = [
    "text_files", "basket_lines", "edge_stream", "edge_list", "adjacency_lines",
    "partition_labels", "run_log", "embeddings", "itemset_lookups", "edge_csv_lines",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("set TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        # both sides in UTC: DuckDB returns aware values, Spark naive ones
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 9)
    return v


def rows(records, cols) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in cols) for r in records)


def assert_same(spark_df, con, sql: str):
    cols = spark_df.columns
    got = rows([r.asDict() for r in spark_df.collect()], cols)
    rel = con.sql(sql)
    names = rel.columns
    want = rows([dict(zip(names, r)) for r in rel.fetchall()], cols)
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"{sum(only_got.values())} rows only in Spark, e.g. {list(only_got)[:3]}; "
        f"{sum(only_want.values())} only in DuckDB, e.g. {list(only_want)[:3]}"
    )
    return sum(got.values())
