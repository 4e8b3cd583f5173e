"""Table storage at the edge: Parquet folders, optionally registered in the catalog.

Jobs take and return DataFrames; these helpers are the only places that write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def balanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Cluster rows by the table's partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the output: a partition
    value with many rows is split across tasks, small ones are merged, so each
    table partition gets a few well-sized files instead of one file per task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` (static overwrite of every partition)."""
    writer = balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` has rows for (dynamic overwrite)."""
    (balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:  # the path is absent or holds no Parquet files
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def create_table(spark: SparkSession, name: str, schema, partition_by: list[str] | None = None,
                 location: str | None = None, namespace: str | None = None) -> None:
    """Create a Snappy-compressed Parquet table in the catalog if it is absent.

    The namespace is created first when given. An existing table is left as it is.
    """
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
        name = f"`{namespace}`.`{name}`"
    else:
        name = f"`{name}`"
    struct = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        ddl += f" LOCATION '{location}'"
    ddl += " OPTIONS ('compression' = 'snappy')"
    spark.sql(ddl)
