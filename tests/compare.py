"""Compare a Spark job's rows with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("stg_customer", "stg_order", "stg_order_line", "stg_shipping", "stg_shipping_history", "customer_feed", "product_feed", "country_ref")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int):
        return str(v)
    return v


def spark_rows(df):
    return df.columns, sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    con.close()
    return cols, rows


def diff(spark_result, duck_result, limit: int = 5) -> str:
    (sc, sr), (dc, dr) = spark_result, duck_result
    msgs = []
    if list(sc) != list(dc):
        msgs.append(f"columns differ: spark={sc} duckdb={dc}")
    if sr != dr:
        from collections import Counter

        a, b = Counter(sr), Counter(dr)
        only_s, only_d = list((a - b).elements()), list((b - a).elements())
        msgs.append(
            f"rows differ: spark={len(sr)} duckdb={len(dr)}; only spark {only_s[:limit]}; only duckdb {only_d[:limit]}"
        )
    return "\n".join(msgs)
