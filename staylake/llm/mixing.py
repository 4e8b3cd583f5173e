"""Mixes sources to target shares by entropy balancing.

Every document gets the rate that meets its source's target while it moves the mix as
little as possible from the corpus (least relative entropy). Such rates are
exponentials of the dual variables, which Newton's method finds. Rates are then
rounded into whole copies so that each source still meets its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylake import config
from staylake.sources import tables

BINS = 4096
NEWTON_STEPS = 60
FEW = 64


def targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share the
    total size by weight. No target exceeds ``most`` times its source; what is cut off
    is shared by the others, until none exceeds.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * level > F.col("cap")
        total, capped, free = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        before, level = level, (total - capped) / free if free else level
    return weighed.withColumn("target", F.least(F.col("weight") * F.lit(float(level)), "cap")).drop("weight", "cap")


def balanced_rate(size: Column, target: Column, most: float) -> Column:
    """exp(x) where x solves the dual of ``size * exp(x) = target`` by Newton's method.

    Constraints of different sources share no document, so each source's step needs
    its own sums alone and all sources are solved in parallel. From the upper bound
    the steps fall towards the solution without passing it.
    """
    step = lambda x, _: x - 1 + target / (size * F.exp(x))
    x = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.log(F.lit(float(most))), step)
    return F.when((size > 0) & (target > 0), F.exp(x)).otherwise(0.0)


def _filled(items: Column, room: Column, times: Column) -> Column:
    """Bins that get one more copy each time they are named, the largest first, while they fit ``room``.

    With few items the first fits can leave a gap, so each of them is tried as the largest.
    """
    none = F.struct(room.alias("room"), F.array().cast("array<int>").alias("bins"))
    put = lambda s, i: F.when(i["words"] <= s["room"], F.struct(
        (s["room"] - i["words"]).alias("room"), F.array_append(s["bins"], i["bin"]).alias("bins"))).otherwise(s)
    last = F.when(F.size(items) <= FEW, F.greatest(F.size(items) - 1, F.lit(0))).otherwise(0)
    return F.array_min(F.transform(F.sequence(F.lit(0), last), lambda first: F.aggregate(
        F.flatten(F.array_repeat(F.slice(items, first + 1, F.size(items)), times)), none, put)))["bins"]


def mixed(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source",
          weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``) to each row.

    ``size`` must not be null. Documents of a source fall into bins by a hash of their
    key. All get the whole part of the rate as copies. What is missing to the target is
    filled with further copies of bins, the largest first, so that small documents make
    up for a large one that does not fit. Equal tables give equal mixes; rows that share
    a key share a bin. A null source is a source of its own. Columns of these names are
    replaced.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BINS)).cast("int")
    # The rows travel in a struct, so none of their columns can clash with one used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("of"), place.alias("at"),
                       size.cast("long").alias("size"))
    bins = rows.groupBy(F.col("of").alias("source"), F.col("at").alias("bin")).agg(F.sum("size").alias("words")).checkpoint()
    # At most BINS items a source.
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"), F.sort_array(
        F.collect_list(F.when(F.col("words") > 0, F.struct("words", "bin"))), asc=False).alias("items"))
    whole = F.floor(balanced_rate(F.col("source_size"), F.col("target"), most) + 1e-9).cast("int")
    rated = targets(sizes, weights, most).withColumn("whole", whole)
    room = F.floor(F.col("target") - F.col("whole") * F.col("source_size") + 0.5).cast("long")
    filled = rated.withColumn("more", _filled(F.col("items"), room, most - F.col("whole"))).drop("items").checkpoint()
    more = filled.select(F.col("source").alias("filled"), F.explode("more").alias("bin")).groupBy("filled", "bin") \
        .agg(F.count(F.lit(1)).cast("int").alias("more"))
    # As a written table its size is known, so Spark sends it to the rows when it is small.
    more = tables.stage(more, config.new_run_dir(docs.sparkSession, "source_mix"))
    added = ("size", "source_size", "target", "copies")
    return rows.join(filled.drop("more"), F.col("of").eqNullSafe(F.col("source"))) \
        .join(more, F.col("of").eqNullSafe(F.col("filled")) & (F.col("at") == F.col("bin")), "left") \
        .withColumn("copies", (F.col("whole") + F.coalesce("more", F.lit(0))).cast("int")) \
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)
