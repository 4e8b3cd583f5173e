"""Document fingerprints: bottom-k sketches of shingle hashes, as column expressions.

A sketch is the sorted array of the ``k`` least distinct hashes of a text's word
shingles. Sketches of parts merge into the sketch of the whole, and two sketches
estimate how much their texts resemble or contain one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.text import word_array

K = 128


def with_sketch(docs: DataFrame, text: str = "text", out: str = "sketch", size: int = 5, k: int = K) -> DataFrame:
    """Add the sketch of ``text``; a column named ``out`` is replaced.

    A text with fewer than ``size`` words is one shingle. Null, empty and blank texts
    have an empty sketch.
    """
    words, hashes = f"_{out}_words", f"_{out}_hashes"
    coded = F.transform(word_array(F.col(text)), lambda w: F.xxhash64(w))
    last = F.greatest(F.size(words) - size + 1, F.least(F.size(words), F.lit(1)))
    # Places beyond a short text read as null, which the hash passes over.
    shingles = F.transform(F.slice(words, 1, last), lambda w, i: F.xxhash64(
        w, *[F.get(F.col(words), i + j) for j in range(1, size)]))
    return docs.withColumn(words, coded).withColumn(hashes, F.array_distinct(shingles)) \
        .withColumn(out, F.slice(F.sort_array(hashes), 1, k)).drop(words, hashes)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merged_by(parts: DataFrame, group: str, sketch: str = "sketch", k: int = K) -> DataFrame:
    """Sketch of all parts of each group; every task first reduces its own parts to ``k`` hashes."""
    from pyspark.sql.window import Window

    place = F.row_number().over(Window.partitionBy(group).orderBy("_hash"))
    hashes = parts.select(group, F.explode(sketch).alias("_hash")).distinct()
    return hashes.withColumn("_place", place).where(F.col("_place") <= k) \
        .groupBy(group).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(sketch, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1; two empty texts are alike."""
    both = merged(a, b, k)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has as well; 1 if ``a`` has none."""
    alike, n = resemblance(a, b, k), distinct_shingles(a, k)
    shared = alike * (n + distinct_shingles(b, k)) / (1 + alike)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / n))


def printed(sketch: Column) -> Column:
    """The sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, lambda h: F.hex(h)), " ")
