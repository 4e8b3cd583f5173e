"""Ordered-series operators (previous sample, breach episodes) that scale with series length.

A series is ordered by time; naive per-series windows put a whole series in one
task. Here each series is cut into time buckets: the window runs inside a bucket,
and what a bucket needs from its past (the last sample, the last non-breaching
time) comes from a per-bucket summary whose own window has one row per bucket.
So no task holds more than one bucket of one series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY = 86_400


def _bucket(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def with_previous(df: DataFrame, series: list[str], ts: str, value: str,
                  out: str = "prev_value", bucket_seconds: int = DAY) -> DataFrame:
    """Add the value of the previous sample of the same series (NULL for the first).

    ``(series, ts)`` must be unique.
    """
    b = df.withColumn("_b", _bucket(ts, bucket_seconds))
    inner = Window.partitionBy(*series, "_b").orderBy(ts)
    b = b.withColumn("_lag", F.lag(value).over(inner)).withColumn("_first", F.row_number().over(inner) == 1)
    last = b.groupBy(*series, "_b").agg(F.max_by(value, ts).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*series).orderBy("_b")))
    joined = b.join(carry.select(*series, "_b", "_carry"), [*series, "_b"], "left")
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))) \
        .drop("_b", "_lag", "_first", "_carry")


def breach_episodes(df: DataFrame, series: list[str], ts: str, value: str, breach: Column,
                    hold_seconds: float = 0, bucket_seconds: int = DAY) -> DataFrame:
    """Maximal runs of consecutive breaching samples per series.

    A non-breaching sample ends a run; gaps between samples do not. Returns one
    row per run: ``series..., breach_start, breach_end, peak, samples, fired_at``
    where ``fired_at`` is the first sample at least ``hold_seconds`` after the start
    (NULL when the run is shorter). ``(series, ts)`` must be unique.
    """
    b = df.withColumn("_b", _bucket(ts, bucket_seconds)).withColumn("_breach", F.coalesce(breach, F.lit(False)))
    calm_ts = F.when(~F.col("_breach"), F.col(ts))
    inner = (Window.partitionBy(*series, "_b").orderBy(ts)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_calm_local", F.max(calm_ts).over(inner))
    per_bucket = b.groupBy(*series, "_b").agg(F.max(calm_ts).alias("_calm_bucket"))
    before = (Window.partitionBy(*series).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.withColumn("_calm_carry", F.max("_calm_bucket").over(before))
    rows = b.filter(F.col("_breach")).join(
        carry.select(*series, "_b", "_calm_carry"), [*series, "_b"], "left")
    anchor = F.coalesce(F.greatest("_calm_local", "_calm_carry"), F.lit("0001-01-01").cast("timestamp"))
    rows = rows.withColumn("_episode", anchor)
    keys = [*series, "_episode"]
    runs = rows.groupBy(*keys).agg(
        F.min(ts).alias("breach_start"), F.max(ts).alias("breach_end"),
        F.max(value).alias("peak"), F.count(F.lit(1)).alias("samples"),
    )
    held = (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("breach_start"))) >= F.lit(
        int(round(hold_seconds * 1_000_000)))
    fired = rows.join(runs.select(*keys, "breach_start"), keys).groupBy(*keys).agg(
        F.min(F.when(held, F.col(ts))).alias("fired_at")
    )
    return runs.join(fired, keys).drop("_episode")
