"""Order-insensitive comparison of a Spark result with DuckDB SQL over the
same tables, registered as views under their names."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from rivulet.sources.tables import CLICK_TABLES, table_path


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(folder: str, sql: str, tables=CLICK_TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = table_path(folder, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, folder: str, sql: str, min_rows: int = 1):
    """The Spark result equals the SQL result as a multiset of rows, with the same column names."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) >= min_rows, "empty result"
    cs, cd = Counter(srows), Counter(drows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; spark only {only_s}; sql only {only_d}")
