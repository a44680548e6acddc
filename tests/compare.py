"""Row-set comparison of a Spark DataFrame with the same result stated in SQL.

The SQL runs in DuckDB over views named after the raw tables of a source
folder. Rows are compared as multisets after normalising values: doubles to
9 significant digits, times and dates to ISO text, NaN to NULL.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

RAW_TABLES = (
    "users",
    "subscriptions",
    "usage_events",
    "billing_customers",
    "billing_charges",
    "billing_invoices",
    "track_events",
    "identify_calls",
    "subscription_extracts",
    "plan_catalog",
    "product_features",
    "utm_channels",
    "marketing_spend",
    "crm_accounts",
    "crm_opportunities",
    "supplier",
    "part",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if pd.isna(v):
            return None
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def compare(df, root: str, sql: str) -> tuple[bool, str]:
    """(equal, explanation) for a Spark DataFrame against the SQL result over ``root``."""
    expected = duckdb_result(root, sql)
    got = spark_rows(df)
    if list(expected.columns) != list(got.columns):
        return False, f"columns differ: expected {list(expected.columns)}, got {list(got.columns)}"
    e, g = rows_of(expected), rows_of(got)
    if e == g:
        return True, f"{sum(g.values())} rows equal"
    missing = list((e - g).items())[:3]
    extra = list((g - e).items())[:3]
    return False, (
        f"expected {sum(e.values())} rows, got {sum(g.values())}; "
        f"missing e.g. {missing}; unexpected e.g. {extra}"
    )
