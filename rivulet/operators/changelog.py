"""Retracting changelogs of a running aggregate.

A continuously updated aggregate is published as messages: on a key's first row an add of the
new value; on a later row a retract of the old value followed by an add of the new one, or
nothing when the value did not change (NULL equals NULL). Filtering the *messages* (not the
values) gives a HAVING clause that also retracts groups that stop matching.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET, Running, running_aggregates


def running_changelog(df: DataFrame, keys: Sequence[str], value_col: str, out_col: str,
                      order_col: str = "seq", dedupe: bool = True,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Messages ``(order_col, is_add, *keys, out_col)`` of the running SUM of ``value_col`` per key.

    The sum is NULL while the key has no non-NULL value. Rows equal in ``order_col`` are copies
    and count once when ``dedupe`` is set.
    """
    keys = list(keys)
    scanned = running_aggregates(
        df.select(order_col, *keys, value_col),
        keys,
        [order_col],
        [
            Running("_rv_old", "sum", value_col, include_current=False),
            Running("_rv_new", "sum", value_col, include_current=True),
            Running("_rv_prior", "count", None, include_current=False),
        ],
        dedupe_on=[order_col] if dedupe else None,
        rows_per_bucket=rows_per_bucket,
    )
    return changelog_messages(scanned, keys, order_col, out_col)


def changelog_messages(scanned: DataFrame, keys: Sequence[str], order_col: str, out_col: str) -> DataFrame:
    """Messages from rows carrying ``_rv_old`` (value before the row), ``_rv_new`` (value after
    it) and ``_rv_prior`` (the key's earlier rows): ``(order_col, is_add, *keys, out_col)``."""
    keys = list(keys)
    old, new = F.col("_rv_old").cast("bigint"), F.col("_rv_new").cast("bigint")
    empty = F.array().cast("array<struct<is_add:boolean,v:bigint>>")
    msgs = (
        F.when(F.col("_rv_prior") == 0, F.array(F.struct(F.lit(True).alias("is_add"), new.alias("v"))))
        .when(old.eqNullSafe(new), empty)
        .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), old.alias("v")),
                           F.struct(F.lit(True).alias("is_add"), new.alias("v"))))
    )
    exploded = scanned.select(order_col, *keys, F.explode(msgs).alias("m"))
    return exploded.select(order_col, F.col("m.is_add").alias("is_add"), *keys, F.col("m.v").alias(out_col))


def having_equal(messages: DataFrame, value_col: str, target: int) -> DataFrame:
    """Keep the messages whose value equals ``target``; folding them leaves exactly the keys
    whose current value equals it."""
    return messages.filter(F.col(value_col) == F.lit(target))
