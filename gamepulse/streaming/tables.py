"""Keyed tables that a stream keeps up to date: one row per key on disk, whatever the number of updates.

A table is a Parquet folder cut into hash buckets.  A micro-batch rewrites only the buckets that hold a key
it changes.  The new buckets are first written whole beside the table and marked with the number of the
micro-batch, then they replace the old ones.  A micro-batch that runs again after a failure finds its mark
and puts the same buckets in place, so nothing is applied twice and nothing is lost halfway.

One stream writes a table.  Others read it between its micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 32


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path`` with the columns of ``schema`` (DDL) and one row for each value of ``keys``.

    Keys are never null.  Rows are dealt out by ``bucket_by`` (by default the keys), so all rows of one of
    its values lie in one bucket.  Choose ``buckets`` once, so that a bucket suits a task.
    """

    path: str
    schema: str
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    buckets: int = BUCKETS

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*(self.bucket_by or self.keys)), F.lit(self.buckets)).cast("int")

    def _stored(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.schema(f"{self.schema}, bucket int")
        try:
            return rows.parquet(self.path)
        except AnalysisException:  # nothing written yet
            return spark.createDataFrame([], f"{self.schema}, bucket int")

    def read(self, spark: SparkSession) -> DataFrame:
        """All current rows."""
        return self._stored(spark).drop("bucket")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Current rows that share their ``bucket_by`` values with some row of ``rows``; reads only their buckets."""
        by = list(self.bucket_by or self.keys)
        wanted = rows.select(*by).distinct()
        held = [r.bucket for r in wanted.select(self._bucket().alias("bucket")).distinct().collect()]
        return self._stored(rows.sparkSession).where(F.col("bucket").isin(held)).drop("bucket").join(wanted, by, "left_semi")

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the changes of micro-batch ``batch_id`` are written whole, be they in place yet or not."""
        try:
            return spark.read.schema("batch_id long").parquet(f"{self.path}-mark").where(F.col("batch_id") == batch_id).count() > 0
        except AnalysisException:
            return False

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Replaces or adds the rows of ``changes``, one per key at most.

        If the micro-batch has already written its changes, those are put in place and ``changes`` is not used.
        """
        spark = changes.sparkSession
        if not self.has(spark, batch_id):
            new = changes.withColumn("bucket", self._bucket()).persist()
            held = [r.bucket for r in new.select("bucket").distinct().collect()]
            old = self._stored(spark).where(F.col("bucket").isin(held)).join(new.select(*self.keys), list(self.keys), "left_anti")
            old.unionByName(new).repartition(max(len(held), 1), "bucket").write.mode("overwrite").parquet(f"{self.path}-next")
            spark.range(batch_id, batch_id + 1, 1, 1).toDF("batch_id").write.mode("overwrite").parquet(f"{self.path}-mark")
            new.unpersist()
        self.settle(spark)

    def settle(self, spark: SparkSession) -> None:
        """Puts the buckets that were written last in place, again if they are already."""
        (spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.path}-next").repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path))
