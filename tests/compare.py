"""Helpers to compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "order_events", "click_log", "user_snapshots", "sensor_lines", "text_lines",
    "topic_messages", "product_orders", "word_freq",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, Decimal):
        return ("f", round(float(v), 9))
    if hasattr(v, "asDict"):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=repr)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=repr)
    return na == nb


def diff_summary(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    na = {repr(tuple(_norm(v) for v in r)) for r in a}
    nb = {repr(tuple(_norm(v) for v in r)) for r in b}
    only_a = sorted(na - nb)[:limit]
    only_b = sorted(nb - na)[:limit]
    return f"spark={len(a)} duck={len(b)}\nonly spark: {only_a}\nonly duck: {only_b}"
