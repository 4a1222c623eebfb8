"""Tables that a stream changes batch by batch.

Each batch writes the rows it changed into a partition of its own, with ``overwrite``:
a batch replayed after a failure replaces its rows instead of adding them twice. When
a run ends, the batches are reduced to the current rows and written as a plain table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


class BatchTable:
    """The rows each batch changed, and the table they add up to.

    ``fold`` turns the rows of all batches, numbered in ``batch_id``, into the current ones.
    ``schema`` is that of a batch's rows. The table lies at ``path``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.schema, self.fold = spark, schema, fold
        self.batches = f"{root.rstrip('/')}/batches"
        self.path = f"{root.rstrip('/')}/table"

    def prepare(self) -> None:
        """Write a batch without rows, so that the table can be read before the first real one."""
        self.write(self.spark.createDataFrame([], self.schema), -1)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.batches}/{BATCH}={batch_id}")

    def rows(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before a batch, numbered in ``batch_id``."""
        stored = self.spark.read.parquet(self.batches)
        return stored if before is None else stored.where(F.col(BATCH) < before)

    def current(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that a batch found when it began."""
        return self.fold(self.rows(before)).drop(BATCH)

    def publish(self) -> None:
        """Write the current rows as the table. Streams that keep running leave the time to their owner."""
        self.current().write.mode("overwrite").parquet(self.path)


def newest_rows(key: str) -> Callable[[DataFrame], DataFrame]:
    """A fold that keeps, per key, the rows of the last batch that has any."""
    def fold(rows: DataFrame) -> DataFrame:
        newest = F.max(BATCH).over(Window.partitionBy(key))
        return rows.withColumn("newest", newest).where(F.col(BATCH) == F.col("newest")).drop("newest")
    return fold
