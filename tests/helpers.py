import datetime as dt
import decimal
import math


def norm(v):
    """Comparable form of a value from Spark or DuckDB (floats rounded, UTC naive times)."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    a, b = spark_rows(df), duck_rows(con, sql)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"only spark: {list(sa - sb)[:3]} only duckdb: {list(sb - sa)[:3]}")
