"""Compare a Spark job's rows with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["broker_records", "feed_frames", "batch_offsets", "batch_commits", "gold_host_history"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normal(v) for v in r) for r in records)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def compare(df, sql: str, folder: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against the reference SQL."""
    spark_names = df.columns
    spark_rows = rows_of(df.collect())
    names, ref = duckdb_rows(sql, folder)
    if names != spark_names:
        return False, f"columns differ: spark {spark_names} vs sql {names}"
    ref_rows = rows_of(ref)
    if spark_rows == ref_rows:
        return True, f"{sum(ref_rows.values())} rows equal"
    only_spark = list((spark_rows - ref_rows).elements())[:3]
    only_ref = list((ref_rows - spark_rows).elements())[:3]
    return False, (f"rows differ: spark {sum(spark_rows.values())} vs sql {sum(ref_rows.values())}; "
                   f"only in spark {only_spark}; only in sql {only_ref}")
