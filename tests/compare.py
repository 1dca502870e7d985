"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "sensor_messages", "sensor_files", "word_lines", "tally_lines", "student_lines",
    "user_accounts", "order_events", "temperature_board",
]


def duck_rows(base_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(spark_df, base_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal as multisets of normalized rows, else a short report."""
    cols = spark_df.columns
    got = Counter(_norm(r) for r in spark_rows(spark_df))
    want = Counter(_norm(r) for r in duck_rows(base_dir, sql, cols))
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (f"spark rows {sum(got.values())}, reference rows {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in reference: {missing}")
