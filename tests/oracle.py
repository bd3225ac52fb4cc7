"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "products", "product_changes", "shop_orders", "checkouts", "gateway_replies", "payment_polls", "payment_callbacks",
    "order_confirmations", "notifications", "api_requests", "image_uploads", "geocode_replies", "admin_users", "admin_logins", "stored_images",
]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else format(round(v, 6), ".6f")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return format(decimal.Decimal(v), "f")
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=key)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=key)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"spark {len(a)} rows, duckdb {len(b)}; only spark: {list(sa - sb)[:3]}; only duckdb: {list(sb - sa)[:3]}"
