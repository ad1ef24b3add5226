"""Row-set comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "unit_stays", "condition_occurrence", "measurement", "observation", "procedure_occurrence",
    "person", "death", "planned_visits",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows (doubles to 6 decimals), else a description."""
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra, rb = rows_of(a), rows_of(b)
    if ra == rb:
        return None
    sa, sb = set(ra), set(rb)
    return (
        f"rows {len(ra)} vs {len(rb)}; only spark: {sorted(sa - sb, key=repr)[:limit]}; "
        f"only duckdb: {sorted(sb - sa, key=repr)[:limit]}"
    )
