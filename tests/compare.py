"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("game_listings", "feed_files", "platform_codes", "publisher_groups", "platform_generations")
TEXT_TABLES = ("documents", "benchmark")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*INPUT_TABLES, *(t for t in TEXT_TABLES if t in sql)):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and the reference SQL's rows (empty when equal)."""
    problems = []
    ref_cols, ref_rows = duckdb_rows(folder, sql)
    if list(spark_df.columns) != ref_cols:
        problems.append(f"columns differ: {spark_df.columns} vs {ref_cols}")
        return problems
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(ref_rows)
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    got_counts, want_counts = Counter(got), Counter(want)
    missing = list((want_counts - got_counts).elements())
    extra = list((got_counts - want_counts).elements())
    if missing or extra:
        problems.append(f"{len(missing)} reference rows missing, e.g. {missing[:3]}; "
                        f"{len(extra)} unexpected rows, e.g. {extra[:3]}")
    return problems
