"""Column helpers built from Spark built-ins only, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrival_desc(prefix: str = "") -> list[Column]:
    """Sort keys putting the latest-arrived message first: broker time, partition, offset."""
    return [
        F.col(f"{prefix}kafka_timestamp").desc_nulls_last(),
        F.col(f"{prefix}partition").desc_nulls_last(),
        F.col(f"{prefix}offset").desc_nulls_last(),
    ]


def arrival_asc() -> list[Column]:
    return [F.col("kafka_timestamp").asc(), F.col("partition").asc(), F.col("offset").asc()]


def round_half_up_ratio(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, computed exactly.

    Both sides are taken as exact decimals, so the result never suffers the double
    rounding of ``round(avg(x), s)``. NULL when ``den`` is 0 or NULL.
    """
    unit = 10 ** scale
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    scaled = F.abs(n) * F.lit(unit)
    # Whole-number division; a quotient cut to six places could pass the next half.
    q = F.call_function("div", scaled * 2 + d, F.nullif(d * 2, F.lit(0)))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d == 0, F.lit(None)).otherwise(
        (signed.cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal({precision},{scale})")
    )


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 × part ÷ whole rounded half up to 2 places, as an exact decimal."""
    return round_half_up_ratio(part * 100, whole, 2, 27)


def epoch_window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds ``ts``."""
    return F.window(ts, f"{seconds} seconds").start


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later − earlier`` in seconds with the microsecond fraction, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as not true."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def period(date_col: Column, grain: str = "day") -> Column:
    """First day of the ``grain`` period (day, month or year) holding ``date_col``."""
    return F.to_date(F.date_trunc(grain, F.to_timestamp(date_col)))
