"""Streams over feeds split into several files equal the batch definitions."""

import datetime as dt
import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from staylake.plans import silver
from staylake.sources import feeds


def bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_root(tmp_path_factory, data_dir):
    """The sf0.001 feeds cut by arrival time into three files each (built for the test)."""
    root = tmp_path_factory.mktemp("split_feeds")
    for f in feeds.FEEDS:
        table = pq.read_table(f"{data_dir}/sf0.001/{f.messages}.parquet")
        table = table.take(pc.sort_indices(table, [("timestamp", "ascending")]))
        n = table.num_rows
        for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
            pq.write_table(table.slice(lo, hi - lo), root / f"{f.messages}-{i}.parquet")
    return str(root)


def test_medallion_second_run_adds_nothing(spark, data_dir, tmp_path):
    from staylake.plans import medallion

    root, base = f"{data_dir}/sf0.001", str(tmp_path / "flow")
    first = bag(medallion.run(spark, root, base, "month"), ["refreshed_at"])
    layers = {p: spark.read.parquet(f"{base}/{p}").count()
              for p in ("bronze/bookings", "bronze/events", "bronze/hotels", "silver/bookings")}
    second = bag(medallion.run(spark, root, base, "month"), ["refreshed_at"])
    assert first == second
    assert layers == {p: spark.read.parquet(f"{base}/{p}").count() for p in layers}
