"""Dense sequence numbers within groups, computed without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_within(df: DataFrame, group: str, order: list[Column], out: str = "seq",
                  slices: int | None = None) -> DataFrame:
    """Add 0, 1, 2, ... within each ``group`` value, following ``order``.

    Rows are range-partitioned on (group, order) into ``slices`` tasks, so a large
    group spreads over many tasks. Each task numbers its own rows; a small table
    of row counts per (task, group) gives, by a running sum, the offset at which
    each task's part of a group starts. ``order`` must make rows distinct for the
    numbering to be reproducible. The sliced rows are checkpointed once (to
    ``spark.checkpoint.dir``), so the counts and the rows see the same slices.
    """
    n = slices or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, F.col(group), *order).withColumn("_slice", F.spark_partition_id())
    local = Window.partitionBy("_slice", group).orderBy(*order)
    ranged = ranged.withColumn("_local", F.row_number().over(local) - 1).checkpoint()
    counts = ranged.groupBy("_slice", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per (task, group): at most slices x groups rows, a bound fixed by
    # the arguments (slices tasks; groups are the topic's partitions), so it is broadcast.
    numbered = ranged.join(F.broadcast(starts), ["_slice", group])
    return numbered.withColumn(out, (F.col("_start") + F.col("_local")).cast("bigint")) \
        .drop("_slice", "_local", "_start")
