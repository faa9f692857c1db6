"""Keyed running aggregates as a stream: one output row per input row, state kept per key.

Each micro-batch runs the skew-safe scan over its own rows, seeded with the earlier totals of the keys
in it (one extra row per key, ordered first, so a hot key is never joined to its state in one task). It
writes the output rows and the new totals of these keys under its batch id (overwrite). Aggregates may include the current row or stop before it; the state
of every aggregate is its total including the last row seen. Rows arrive in ascending ``seq``;
a ``seq`` not above the last one seen is a redelivered copy and is skipped.

:func:`changelog_batch` builds the retracting changelog of a running sum on top of it.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.changelog import changelog_messages
from rivulet.operators.scan import Running, running_aggregates
from rivulet.streaming.keyed_state import KeyedState
from rivulet.streaming.ledger import BatchLedger

_META = "last_seq bigint"

#: Order value of the rows carrying each key's earlier totals: before every real record.
SEED_ORDER = -(2**63)


class _Totals:
    """The per-key totals behind a list of running aggregates: one per distinct
    (function, column), named after an aggregate that includes the current row when there is one."""

    def __init__(self, specs: Sequence[Running]) -> None:
        self.of_spec: dict[str, str] = {}
        self.items: list[tuple[str, str, str | None]] = []
        bases: dict[tuple[str, str | None], str] = {}
        for spec in specs:
            func = "sum" if spec.func == "count" else spec.func
            base = (spec.func, spec.column)
            if base not in bases:
                named = next((s.name for s in specs if (s.func, s.column) == base and s.include_current), None)
                bases[base] = named or f"_rv_total{len(bases)}"
                self.items.append((bases[base], func, spec.column))
            self.of_spec[spec.name] = bases[base]
        self.count_bases = {bases[b] for b in bases if b[0] == "count"}

    def value(self, name: str, column: str | None):
        """The per-row value summed or compared by the total ``name``."""
        if name in self.count_bases:
            return F.when(F.col(column).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint") if column \
                else F.lit(1).cast("bigint")
        return F.col(column)


def keyed_running_batch(spark: SparkSession, root: str, keys: Sequence[str], specs: Sequence[Running],
                        out_cols: Sequence[str], order_col: str = "seq",
                        emit: Callable[[DataFrame], DataFrame] | None = None):
    """The ``foreachBatch`` function. ``out_cols`` are written for every row, or ``emit`` turns
    the scanned rows (input columns plus one column per spec) into the rows to write."""
    ledger = BatchLedger(root)
    keys = list(keys)
    totals = _Totals(specs)

    def process(batch: DataFrame, batch_id: int) -> None:
        meta = ledger.read(spark, "meta", batch_id - 1, _META).collect()
        last_seq = meta[0]["last_seq"] if meta else None
        rows = batch if last_seq is None else batch.filter(F.col(order_col) > F.lit(last_seq))

        types = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
        state_schema = ", ".join(
            [f"{k} {types[k]}" for k in keys]
            + [f"{name} {'bigint' if func == 'sum' else types[column]}" for name, func, column in totals.items]
        )
        state = KeyedState(root, "state", keys, state_schema)
        previous = state.before(spark, batch_id, rows)

        # Each key's totals enter the scan as one row ordered before every record, so the running
        # aggregates continue from them without joining hot keys to their state.
        data = rows.withColumn("_rv_seed", F.lit(False))
        for name, _, column in totals.items:
            data = data.withColumn(f"_rv_v_{name}", totals.value(name, column))
        seeds = previous.select(
            *keys, F.lit(SEED_ORDER).cast("bigint").alias(order_col), F.lit(True).alias("_rv_seed"),
            *[F.col(name).alias(f"_rv_v_{name}") for name, _, _ in totals.items],
        )
        merged = data.unionByName(seeds, allowMissingColumns=True)
        funcs = {name: func for name, func, _ in totals.items}
        scan_specs = [Running(s.name, funcs[totals.of_spec[s.name]], f"_rv_v_{totals.of_spec[s.name]}",
                              s.include_current) for s in specs]
        hidden = [Running(f"_rv_new_{name}", func, f"_rv_v_{name}", True) for name, func, _ in totals.items]
        scanned = running_aggregates(merged, keys, [order_col], [*scan_specs, *hidden], dedupe_on=[order_col])
        for spec in specs:
            if spec.func == "count":
                # A count runs as a sum of ones (so the seed can carry the earlier count); an empty
                # frame then gives NULL where a count is 0.
                scanned = scanned.withColumn(spec.name, F.coalesce(F.col(spec.name), F.lit(0)).cast("bigint"))

        # The scanned rows are written once and read back for the output and for the new state,
        # so nothing is cached.
        ledger.write(scanned.filter(~F.col("_rv_seed")).drop("_rv_seed"), "scan", batch_id)
        written = ledger.read_batch(spark, "scan", batch_id)
        out = emit(written) if emit else written.select(*out_cols)
        ledger.write(out, "rows", batch_id)
        state.write(written.groupBy(*keys).agg(
            *[F.max_by(F.col(f"_rv_new_{name}"), F.col(order_col)).alias(name) for name, _, _ in totals.items]
        ), batch_id)
        top = batch.agg(F.max(order_col)).first()[0]
        new_last = max([v for v in (last_seq, top) if v is not None], default=None)
        ledger.write(spark.createDataFrame([(new_last,)], _META), "meta", batch_id)

    return process


def changelog_batch(spark: SparkSession, root: str, keys: Sequence[str], value_col: str, out_col: str,
                    order_col: str = "seq", target: int | None = None):
    """The ``foreachBatch`` function of a retracting changelog of the running SUM of ``value_col``
    per key (an add on a key's first row, then a retract of the old and an add of the new value,
    nothing when unchanged); with ``target``, only the messages whose value equals it."""
    specs = [
        Running("_rv_old", "sum", value_col, include_current=False),
        Running("_rv_new", "sum", value_col, include_current=True),
        Running("_rv_prior", "count", None, include_current=False),
    ]

    def emit(scanned: DataFrame) -> DataFrame:
        messages = changelog_messages(scanned, list(keys), order_col, out_col)
        return messages if target is None else messages.filter(F.col(out_col) == F.lit(target))

    return keyed_running_batch(spark, root, keys, specs, [], order_col, emit=emit)


def run_keyed_running(spark: SparkSession, stream: DataFrame, fn, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def running_rows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return BatchLedger(root).read_all(spark, "rows", schema).drop("batch_id")


def running_state(spark: SparkSession, root: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The totals of every key after the last batch; ``schema`` has the columns ``keys`` and those totals."""
    return KeyedState(root, "state", keys, schema).current(spark)
