"""An append-only, replay-safe sink for ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure. Each run of a batch
writes a new folder under ``rows`` and, once that is complete, one record under ``done``.
Readers take one completed attempt per batch, so a replayed batch is never counted
twice, an unfinished one not at all, and no folder is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/rows/batch_id={int(batch_id)}/attempt={attempt}")
        done = self.spark.range(1).select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/done")

    def read(self) -> DataFrame:
        """Rows of every batch, one completed attempt per batch."""
        full = f"{self.schema}, batch_id bigint, attempt string"
        try:
            done = self.spark.read.schema("batch_id bigint, attempt string").parquet(f"{self.root}/done")
            rows = self.spark.read.schema(full).parquet(f"{self.root}/rows")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], full)
            raise
        return rows.join(done.groupBy("batch_id").agg(F.min("attempt").alias("attempt")), ["batch_id", "attempt"], "left_semi")

    def latest_per_key(self, keys: list[str]) -> DataFrame:
        """For update-mode output: the row of each key from its latest batch."""
        rows = self.read()
        w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
        return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
