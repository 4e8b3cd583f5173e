"""Dimension joins whose strategy follows a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; beyond it the
# join shuffles on the key and adaptive execution splits hot keys of the fact side.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return dim.limit(max_rows + 1).count() <= max_rows


def dimension_join(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left",
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact frame to a dimension, broadcasting the dimension only when it is small.

    The size is checked with a bounded count. A large dimension goes through a
    sort-merge join on the key; with adaptive skew-join handling on, partitions of
    the fact side that hold a hot key are split across tasks.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return facts.join(side, on, how)
