"""Row comparison shared by the tests: order-free, with tolerant numbers."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    # Only the order of the rows ignores the last digits; their comparison does not.
    shown = (round(x, 4) if isinstance(x, float) else x for x in row)
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in shown)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(root: str, sql: str, tables=("customers", "login_activity", "transactions", "feature_usage", "session_steps")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(spark_df, root: str, sql: str):
    names, expected = duckdb_rows(root, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-12, abs_tol=1e-12), (x, y)
            else:
                assert p == q, (x, y)
