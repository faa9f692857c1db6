"""Equi-joins of a large event side with a keyed dimension, safe against hot keys.

A key that holds a large share of the events (a third of them, say) would put all its rows in
one task of a shuffle join. The hot values of one key column are found with Spark's frequent-items
sketch (at most ``1 / support`` values, so the list is bounded) and counted. Events with a hot value
get a salt from a hash of their own columns, out of as many as the value's rows need; the (few)
dimension rows of hot values are copied once per salt. Cold values keep salt 0. Events without a
value match nothing and are spread like a hot one, without copies. The join on ``keys + salt`` gives
exactly the plain join's rows.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SALT = "_rv_salt"
#: Events of one key value that one task joins.
ROWS_PER_SALT = 1_000_000


def hot_values(df: DataFrame, column: str, support: float = 0.01) -> dict:
    """Row counts of the values of ``column`` that may occur in at least ``support`` of the rows (a
    superset of the true heavy hitters; never more than ``1 / support`` values), and under None the
    number of rows without a value."""
    items = df.select(column).stat.freqItems([column], support).first()[0]
    found = df.filter(F.col(column).isin([v for v in items if v is not None]) | F.col(column).isNull())
    return {r[column]: r["count"] for r in found.groupBy(column).count().collect()}


def salted_join(events: DataFrame, dim: DataFrame, keys: Sequence[str], hot_col: str, how: str = "left",
                support: float = 0.01, rows_per_salt: int = ROWS_PER_SALT, hot_source: DataFrame | None = None,
                dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """``events.join(dim, keys, how)`` with each hot value of ``hot_col`` (one of ``keys``) spread over one
    partition per ``rows_per_salt`` events. ``dim`` must hold at most one row per value of ``keys``.

    ``hot_source`` (a DataFrame with a ``hot_col`` column, typically a pruned scan of the raw
    table) is where the hot values are looked up; it defaults to ``events`` itself, which
    recomputes everything upstream of the join once more.

    With ``dedupe_on``, event rows equal in those columns are copies (equal in every column) and
    one of each is kept. Copies share keys and salt, so they meet in one partition of the join
    and are dropped there, without a separate shuffle of the events.
    """
    keys = list(keys)
    counts = hot_values(hot_source if hot_source is not None else events, hot_col, support)
    salts = {v: math.ceil(n / rows_per_salt) for v, n in counts.items() if n > rows_per_salt}
    without = salts.pop(None, 1)
    n_salts = F.lit(1)
    if salts:
        table = F.create_map(*[F.lit(x) for pair in salts.items() for x in pair])
        n_salts = F.coalesce(F.try_element_at(table, F.col(hot_col)), n_salts)
    own = F.when(F.col(hot_col).isNull(), F.lit(without)).otherwise(n_salts)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), own)
    copies = F.sequence(F.lit(0), n_salts - 1)
    salted_events = events.withColumn(_SALT, salt.cast("int"))
    salted_dim = dim.withColumn(_SALT, F.explode(copies))
    joined = salted_events.join(salted_dim, on=[*keys, _SALT], how=how)
    if dedupe_on:
        copy_rank = F.row_number().over(Window.partitionBy(*keys, _SALT, *dedupe_on).orderBy(*dedupe_on))
        joined = joined.withColumn("_rv_copy", copy_rank).filter(F.col("_rv_copy") == 1).drop("_rv_copy")
    return joined.drop(_SALT)
