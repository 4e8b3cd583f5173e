"""Splits a table into shards under a byte limit by extendible hashing.

The directory is indexed by the leading bits of each key's hash. A bucket within the
limit is a shard; only larger buckets are split on the next bit.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEEPEST = 62
# Bits by which a level's cells are finer than an average shard.
FINER = 4
# Times the limit that the rows of one key are dealt out in.
CHUNK = 16


def _cell(place: Column, depth: int) -> Column:
    return F.shiftrightunsigned(place, 64 - depth) if depth else F.lit(0).cast("long")


def _directory(sums: DataFrame, top: int, depth: int, limit: int) -> DataFrame:
    """Shard of each cell of ``depth`` bits: its shortest prefix, from ``top`` bits on, within the limit.

    Cells that are too large themselves have no shard here.
    """
    prefixes = sums.select("cell", "bytes", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("bits")) \
        .withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {depth} - bits)"))
    fitting = prefixes.groupBy("bits", "prefix").agg(F.sum("bytes").alias("shard_bytes")) \
        .where(F.col("shard_bytes") <= limit)
    return prefixes.select("cell", "bits", "prefix").join(fitting, ["bits", "prefix"]) \
        .groupBy("cell").agg(F.min(F.struct("bits", "prefix")).alias("shard"))


def _parts(limit: int) -> Column:
    """Part of each row of a key that is too large for one shard.

    The rows lie in ``chunk``s at random. In a chunk, running sums cut them into runs:
    rows of up to half the limit that begin within the same half of it fit together, and
    larger ones stand alone.
    """
    large = 2 * F.col("n_bytes") > limit
    before = Window.partitionBy("cell", "chunk", large).orderBy("spread").rowsBetween(Window.unboundedPreceding, -1)
    run = F.when(large, F.count(F.lit(1)).over(before)) \
        .otherwise(F.floor(2 * F.coalesce(F.sum("n_bytes").over(before), F.lit(0)) / limit))
    return F.shiftleft((2 * F.col("chunk") + large.cast("int") + 1).cast("long"), 32) + run


def sharded(docs: DataFrame, key: str = "doc_id", size: Column | None = None, limit: int = 128 << 20) -> DataFrame:
    """Add ``n_bytes``, ``shard`` (its hash bits) and ``part`` to each row.

    ``size`` gives the bytes of a row, by default those of ``text``; nulls count as 0.
    Each (shard, part) holds at most ``limit`` bytes, unless one row alone is larger.
    ``part`` is 0 but for keys whose own rows exceed the limit: those rows are dealt out
    to several parts. Empty tables have no shard. Columns of these names are replaced.

    Only sums per cell are shuffled to build the directory; its size follows the number
    of shards, not of rows, and Spark picks the join by the size it finds.
    """
    size = F.octet_length("text") if size is None else size
    # The rows travel in a struct, so none of their columns can clash with one used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(size.cast("long"), F.lit(0)).cast("long").alias("n_bytes"),
                       F.xxhash64(key).alias("place"), F.lit(None).cast("struct<bits: int, prefix: long>").alias("found"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    top, depth = 0, min(DEEPEST, ceil(log2(max(1, total / limit))) + FINER)
    left, crowded = rows.select("place", "n_bytes"), 0
    while True:
        sums = left.groupBy(_cell(F.col("place"), depth).alias("cell")).agg(F.sum("n_bytes").alias("bytes")).checkpoint()
        directory = _directory(sums, top, depth, limit).checkpoint()
        rows = rows.withColumn("cell", _cell(F.col("place"), depth)).join(directory, "cell", "left") \
            .withColumn("found", F.coalesce("found", "shard")).drop("cell", "shard")
        crowded = sums.where(F.col("bytes") > limit)
        if depth == DEEPEST or crowded.isEmpty():
            break
        left = left.withColumn("cell", _cell(F.col("place"), depth)).join(crowded.select("cell"), "cell", "left_semi")
        top, depth = depth + 1, min(DEEPEST, depth + 2 * FINER)
    bits = F.lpad(F.bin(F.col("found.prefix")), F.col("found.bits"), F.lit("0"))
    whole = F.lpad(F.bin("cell"), F.lit(depth), F.lit("0"))
    rows = rows.withColumn("cell", _cell(F.col("place"), depth))
    out = rows.where("found is not null").select("row", "n_bytes", bits.alias("shard"), F.lit(0).cast("long").alias("part"))
    if not crowded.isEmpty():
        # What is still too large holds the rows of one key. They are stored with their places, which
        # another run of a lost task would draw anew.
        chunks = crowded.select("cell", F.ceil(F.col("bytes") / limit / CHUNK).alias("chunks"))
        heavy = rows.where("found is null").join(chunks, "cell").withColumn("spread", F.rand(7)) \
            .withColumn("chunk", F.floor(F.rand(8) * F.col("chunks"))).checkpoint()
        out = out.union(heavy.select("row", "n_bytes", whole.alias("shard"), _parts(limit).alias("part")))
    added = ("n_bytes", "shard", "part")
    return out.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)
