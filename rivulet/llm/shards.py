"""Deterministic range shards, and files written by tasks to the shared file system."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids sampled to find the limits of the shards.
SAMPLE = 50_000


def with_shard(rows: DataFrame, id_col: str, rows_per_shard: int, name: str = "shard") -> DataFrame:
    """Add ``name``: the number of the range of ``id_col`` a row lies in, ascending with the id.

    The limits come from a sample chosen by a hash of the id and of bounded size, so the same rows
    always give the same shards, however they are partitioned. Rows without an id go to shard 0.
    """
    n = rows.count()
    shards = math.ceil(n / rows_per_shard)
    cuts = []
    if shards > 1:
        share = min(1.0, SAMPLE / n)
        chosen = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < math.ceil(share * 1_000_000)
        ids = sorted(r[0] for r in rows.filter(chosen & F.col(id_col).isNotNull()).select(id_col).collect())
        cuts = sorted({float(ids[len(ids) * k // shards]) for k in range(1, shards)} if ids else set())
    value = F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf")))
    if not cuts:
        return rows.withColumn(name, F.when(value.isNotNull(), F.lit(0)))
    dealt = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol=name, outputCol=f"{name}_of")
    return dealt.transform(rows.withColumn(name, value)).withColumn(name, F.col(f"{name}_of").cast("int")).drop(f"{name}_of")


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


@contextmanager
def new_file(root: str, name: str) -> Iterator[pa.NativeFile]:
    """A file that appears under ``root/name`` only when it is complete. A task that runs again
    replaces it with the same bytes."""
    fs, folder = filesystem(root)
    fs.create_dir(folder)
    draft = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
    with fs.open_output_stream(draft, compression=None) as out:
        yield out
    fs.move(draft, posixpath.join(folder, name))
