"""Order-insensitive comparison of Spark results with the same query in DuckDB SQL."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb

TABLES = ("visit_actions", "user_info", "product_info", "city_info", "ad_click_records",
          "ad_click_log", "ad_blacklist", "documents")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _value(x):
    if isinstance(x, list):
        return tuple(_value(v) for v in x)
    if isinstance(x, datetime.datetime) and x.tzinfo is not None:
        return x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 9)
    return x


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_value(v) for v in row) for row in rows)


def assert_same(spark_rows, duck_rows, label: str = "") -> None:
    got, want = bag(spark_rows), bag(duck_rows)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{label}: {sum(got.values())} rows vs {sum(want.values())}; "
        f"only in Spark {list(extra.items())[:3]}; only in DuckDB {list(missing.items())[:3]}")
