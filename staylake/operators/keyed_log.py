"""A keyed table that micro-batches change by appending, with its newest rows merged at intervals.

Rows lie in hash buckets of their key. A batch appends its rows under its own number and
reads only the buckets of the keys it asks for. After every ``merge_every`` batches the
newest row of each key is written anew, so a reader takes the last merged rows and the
few batches after them. A batch that runs again overwrites its own rows and reads only
what came before it, so it ends with the same content.

Merged content is written next to the old one. Folders from before the last merge are
never read again and can be deleted by the storage's own retention.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators.latest import latest_per_key
from staylake.sources import tables

BUCKETS = 16


@dataclass(frozen=True)
class KeyedLog:
    """``schema`` is the DDL of the rows; ``order`` puts the newest row of a key first.

    Without an ``order`` the row of the latest batch is the newest.
    """

    spark: SparkSession
    path: str
    key: str
    schema: str
    order: tuple[Column, ...] = ()
    buckets: int = BUCKETS
    merge_every: int = 16

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, folder: str) -> None:
        tables.overwrite(rows.withColumn("bucket", self._bucket()), f"{self.path}/{folder}", ["bucket"])

    def _read(self, folder: str) -> DataFrame:
        """Stored rows with their ``batch`` and ``bucket``; a folder may hold none."""
        if not tables.exists(self.spark, f"{self.path}/{folder}"):
            return self.spark.createDataFrame([], f"{self.schema}, bucket int, batch bigint")
        return self.spark.read.schema(f"{self.schema}, bucket int, batch bigint") \
            .option("basePath", f"{self.path}/{folder.split('/')[0]}").parquet(f"{self.path}/{folder}")

    def append(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store the rows of a batch and return them as stored."""
        self._write(rows, f"changes/batch={batch}")
        return self.of_batch(batch)

    def of_batch(self, batch: int) -> DataFrame:
        return self._read(f"changes/batch={batch}").drop("bucket", "batch")

    def newest(self, batch: int, keys: DataFrame | None = None) -> DataFrame:
        """The newest row of each key after ``batch``, or of each of ``keys`` (a stored table of them)."""
        merged = batch // self.merge_every * self.merge_every - 1
        changes = self._read("changes").where(F.col("batch").between(merged + 1, batch))
        rows = changes.unionByName(self._read(f"merged/batch={merged}")) if merged >= 0 else changes
        if keys is not None:
            # At most ``buckets`` numbers.
            touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(touched)).join(keys, self.key, "left_semi")
        order = [*self.order, F.desc("batch")]
        return latest_per_key(rows, [self.key], order).drop("bucket", "batch")

    def merge(self, batch: int) -> None:
        """After the last batch of an interval, write the newest rows anew."""
        if (batch + 1) % self.merge_every == 0:
            self._write(self.newest(batch), f"merged/batch={batch}")

    def last_batch(self) -> int:
        """Number of the last batch that changed a row; -1 if none has."""
        last = self._read("changes").agg(F.max("batch")).first()[0]
        return -1 if last is None else last
