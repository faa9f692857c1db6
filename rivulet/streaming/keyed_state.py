"""Keyed state of a stream whose cost follows the changes, not the number of keys.

Each micro-batch writes only the rows that it changed, as one part. Now and then parts are merged: after
every ``FAN`` batches their parts become one, after ``FAN`` of those again, and so on. So a row is
written again only as often as the logarithm of the number of batches, and the state is always the newest
row of each key in a handful of parts.

Which parts exist follows from the batch number alone. A batch that runs again after a crash writes the same
parts again, and no list of them has to be kept. Parts that were merged are not read any more; whoever runs the
stream may delete them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.streaming.ledger import BatchLedger

#: Parts of one size that are merged into the next.
FAN = 8


class KeyedState:
    """At most one row for each value of ``keys`` (NULLs included), stored under ``root/name``.

    With ``best``, an expression, the row with its greatest value stays instead of the newest. Batches may then write
    several rows of a key, and need not know the earlier ones.
    """

    def __init__(self, root: str, name: str, keys: Sequence[str], schema: str, best: str | None = None) -> None:
        self.ledger, self.name, self.keys, self.best = BatchLedger(root), name, list(keys), best
        self.schema = f"{schema}, changed_in bigint"

    def parts(self, batches: int) -> list[tuple[int, int]]:
        """The fewest parts that hold the first ``batches`` batches, as (size class, last batch)."""
        level = 0
        while FAN ** (level + 1) <= batches:
            level += 1
        found, end = [], 0
        for k in range(level, -1, -1):
            while end + FAN**k <= batches:
                end += FAN**k
                found.append((k, end - 1))
        return found

    def _read(self, spark: SparkSession, parts: list[tuple[int, int]]) -> DataFrame:
        paths = [self.ledger.path(f"{self.name}/size={k}", last) for k, last in parts]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _newest(self, rows: DataFrame, parts: int) -> DataFrame:
        if parts < 2 and self.best is None:  # a part holds each key once
            return rows
        others = [c for c in rows.columns if c not in self.keys]
        kept = F.max_by(F.struct(*others), F.expr(self.best or "changed_in")).alias("row")
        return rows.groupBy(F.struct(*self.keys).alias("key_")).agg(kept).select("key_.*", "row.*")

    def before(self, spark: SparkSession, batch_id: int, of: DataFrame | None = None) -> DataFrame:
        """The state that batch ``batch_id`` starts from; with ``of``, only the rows of keys that occur in it."""
        parts = self.parts(batch_id)
        rows = self._read(spark, parts)
        if of is not None:
            key = F.struct(*self.keys).alias("key_")
            rows = rows.withColumn("key_", key).join(of.select(key).distinct(), "key_", "left_semi").drop("key_")
        return self._newest(rows, len(parts)).drop("changed_in")

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the new rows of the keys that this batch changed, and merge the parts that it completes."""
        columns = [f.split()[0] for f in self.schema.split(", ")]
        new = changed.withColumn("changed_in", F.lit(batch_id).cast("bigint")).select(*columns)
        self.ledger.write(new, f"{self.name}/size=0", batch_id)
        k, spark = 1, changed.sparkSession
        while (batch_id + 1) % FAN**k == 0:
            smaller = [(k - 1, batch_id - i * FAN ** (k - 1)) for i in range(FAN)]
            self.ledger.write(self._newest(self._read(spark, smaller), FAN), f"{self.name}/size={k}", batch_id)
            k += 1

    def current(self, spark: SparkSession) -> DataFrame:
        """The state after the last batch that changed anything."""
        changes = self.ledger.read_all(spark, f"{self.name}/size=0", self.schema)
        last = changes.agg(F.max("batch_id")).first()[0]
        return self.before(spark, 0 if last is None else last + 1)
