"""Series operators and rule suites against brute-force versions on small built rows."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from staylake.operators import series

T0 = dt.datetime(2025, 12, 30, 22, 0)


def samples(spark, values, step_s=60, start=T0, key="a"):
    rows = [(key, start + dt.timedelta(seconds=i * step_s), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "s string, ts timestamp, value double")


def brute_episodes(values, times, limit, hold_s):
    out, start, peak, last = [], None, None, None
    for t, v in zip(times, values):
        hit = not math.isnan(v) and v > limit
        if hit:
            if start is None:
                start, peak = t, v
            peak, last = max(peak, v), t
        elif start is not None:
            out.append((start, last, peak))
            start = None
    if start is not None:
        out.append((start, last, peak))
    return [e for e in out if (e[1] - e[0]).total_seconds() >= hold_s]


def test_breach_episodes_match_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    values = [rnd.choice([10, 200, 300, float("nan")]) for _ in range(400)]
    df = samples(spark, values, step_s=37)
    # Buckets of 10 minutes force runs to cross bucket boundaries many times.
    got = series.breach_episodes(df, ["s"], "ts", "value", ~F.isnan("value") & (F.col("value") > 100),
                                 hold_seconds=120, bucket_seconds=600)
    got = sorted((r.breach_start, r.breach_end, r.peak) for r in got.filter("fired_at IS NOT NULL").collect())
    times = [T0 + dt.timedelta(seconds=i * 37) for i in range(len(values))]
    assert got == brute_episodes(values, times, 100, 120)


def test_fired_at_is_first_sample_after_hold(spark):
    df = samples(spark, [500, 500, 500, 500, 1], step_s=120)
    r = series.breach_episodes(df, ["s"], "ts", "value", F.col("value") > 100, hold_seconds=300).collect()[0]
    assert (r.breach_start, r.fired_at, r.breach_end) == (
        T0, T0 + dt.timedelta(seconds=360), T0 + dt.timedelta(seconds=360))


def test_previous_value_crosses_buckets(spark):
    values = list(range(50))
    df = samples(spark, values, step_s=500)
    got = series.with_previous(df, ["s"], "ts", "value", bucket_seconds=3600)
    pairs = sorted((r.value, r.prev_value) for r in got.collect())
    assert pairs == [(float(v), None if v == 0 else float(v - 1)) for v in values]


def test_master_drift_findings(spark):
    from staylake.plans import quality

    master = spark.createDataFrame(
        [("h1", "Velmora", 4), ("h2", "Quillon", 3), ("h2", "QUILLON", 3), ("h3", None, 5), ("h4", "Ostra", 2)],
        "hotel_id string, city string, star_rating int")
    feed = spark.createDataFrame(
        [("h1", "Velmora", 4), ("h2", "Quillon", 5), ("h3", "Lumeport", 5), ("h5", "Drevnik", 1)],
        "hotel_id string, city string, star_rating int")
    got = {r.hotel_id: r.findings for r in quality.master_drift(master, feed).collect()}
    assert got == {
        "h2": ["city", "duplicated_in_master", "star_rating"],
        "h3": ["city"],
        "h4": ["missing_in_feed"],
        "h5": ["missing_in_master"],
    }


def test_number_within_is_dense_and_ordered(spark):
    from staylake.operators.sequence import number_within

    rows = [(g, i) for g in ("a", "b", "c") for i in range(0, 300 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, t int")
    got = number_within(df, "g", [F.col("t")], slices=5).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.t, r.seq))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [s for _, s in pairs] == list(range(len(pairs))), g
