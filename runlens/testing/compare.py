"""Order-insensitive comparison of result rows from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ["testresults", "export_lines", "statistics", "legacy_statistics", "lookup_requests", "events"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    """Rows of a DataFrame with instants as UTC epoch microseconds (session zone independent)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    rows = df.select(*cols).collect()
    ts_idx = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, TimestampType)}
    out = []
    for r in rows:
        out.append(tuple(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=v)
                         if i in ts_idx and v is not None else v for i, v in enumerate(r)))
    return out


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    import os

    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def diff(spark_side: list[tuple], sql_side: list[tuple], limit: int = 5) -> str | None:
    a, b = normalized(spark_side), normalized(sql_side)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"spark {len(a)} rows, sql {len(b)} rows; only spark: {sorted(sa - sb, key=repr)[:limit]}; "
            f"only sql: {sorted(sb - sa, key=repr)[:limit]}")
