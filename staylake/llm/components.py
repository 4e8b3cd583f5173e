"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Smallest key reachable from each linked key: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. Each step merges every node into its least
    neighbour in a hashed order and keeps the links that still join different nodes,
    so chains shorten by a factor in each step. Steps are cut with checkpoints.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = both.select(F.col("a").alias("node")).distinct().withColumn("at", F.xxhash64("node"))
    open_links = both.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")) \
        .where("a <> b").distinct().checkpoint()
    while not open_links.isEmpty():
        into = open_links.groupBy("a").agg(F.min("b").alias("least")) \
            .select(F.col("a").alias("at"), F.least("a", "least").alias("to")).checkpoint()
        nodes = nodes.join(into, "at", "left") \
            .select("node", F.coalesce("to", "at").alias("at")).checkpoint()
        ends = [into.select(F.col("at").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b")]
        open_links = open_links.join(ends[0], "a").join(ends[1], "b") \
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")) \
            .where("a <> b").distinct().checkpoint()
    least = nodes.groupBy("at").agg(F.min("node").alias("component"))
    return nodes.join(least, "at").select("node", "component")
