"""Helpers to compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["release_rows", "load_history", "claim_changes", "payer_claims", "query_history", "region_grants",
          "entity_grants"]


def duck_connection(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", float(f"{v:.10g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("n", None)
    return ("v", v)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, con, sql, float_tol=1e-9):
    """Return a list of differences (empty when the results agree)."""
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    duck_rows = rel.fetchall()
    spark_cols = spark_df.columns
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs sql {len(duck_rows)}")
    a, b = normalized(spark_rows), normalized(duck_rows)
    for x, y in zip(a, b):
        if x != y:
            close = all(
                (p == q) or (p[0] == q[0] == "f" and p[1] is not None and q[1] is not None
                             and abs(p[1] - q[1]) <= float_tol * max(1.0, abs(q[1])))
                for p, q in zip(x, y)
            )
            if not close:
                problems.append(f"first differing row: spark {x} vs sql {y}")
                break
    return problems
