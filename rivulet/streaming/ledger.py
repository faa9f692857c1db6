"""Per-batch output and state folders for idempotent ``foreachBatch`` jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLedger:
    """Folders ``<root>/<name>/batch_id=<n>`` written with overwrite, one per micro-batch.

    A retried batch id rewrites its own folders; the folders of batch ``n - 1`` are the state
    batch ``n`` starts from (Spark numbers micro-batches consecutively).
    """

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def read(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        """The table ``name`` of ``batch_id``; empty for a batch before the first."""
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path(name, batch_id))

    def read_batch(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame:
        """The table ``name`` as written by ``batch_id`` (its schema read from the files)."""
        return spark.read.parquet(self.path(name, batch_id))

    def read_all(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All batches of ``name`` with their ``batch_id`` (empty when none was written)."""
        try:
            return spark.read.schema(f"{schema}, batch_id bigint").parquet(self.path(name))
        except AnalysisException as err:
            # The folder does not exist before the first batch has written it.
            if err.getCondition() == "PATH_NOT_FOUND":
                return spark.createDataFrame([], f"{schema}, batch_id bigint")
            raise

    def latest(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """The table ``name`` as written by the highest batch id."""
        everything = self.read_all(spark, name, schema)
        top = everything.agg(F.max("batch_id").alias("batch_id"))
        return everything.join(F.broadcast(top), on="batch_id", how="left_semi").drop("batch_id")
