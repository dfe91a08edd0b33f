"""Order-insensitive comparison of a Spark result with a DuckDB result, for the reference-SQL tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("wait_history", "poll_lines", "live_payloads", "archive_rows", "export_named", "export_api",
          "export_split", "operating_days", "venues", "attractions", "name_aliases")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (dt.date, dt.time)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> Counter:
    """Rows of a Spark result as a multiset; instants are read as UTC."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    out = Counter()
    for r in rows:
        vals = []
        for f, v in zip(df.schema.fields, r):
            if isinstance(v, dt.datetime) and v.tzinfo is None and f.dataType.typeName() == "timestamp":
                v = v.replace(tzinfo=dt.timezone.utc)
            vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def duck_connection(root: str):
    """DuckDB connection with every table of ``root`` as a view under its name, in UTC."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    return con


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
