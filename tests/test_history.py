"""History and customer jobs on small hand-built rows."""

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from staylake.plans import customers, history, silver
from tests.rows import at, bookings, events, hotels


def test_periods_equal_a_replay_of_the_states(spark):
    draw = random.Random(3)
    pick = lambda: draw.choice(["created", "confirmed", "cancelled", "Confirmed", None])
    time = lambda: draw.choice([None, *[at(h) for h in range(8)]])
    versions = [{"booking_id": f"b{draw.randint(0, 30)}", "status": pick(), "updated_at": time()} for _ in range(150)]
    told = [{"booking_id": f"b{draw.randint(0, 40)}", "event_type": pick(), "event_ts": time()} for _ in range(150)]
    b, e = bookings(spark, versions), events(spark, told)
    got = {}
    for r in history.status_periods(b, e).orderBy("valid_from").collect():
        got.setdefault(r.booking_id, []).append((r.status, r.valid_from, r.valid_to))

    states = {v["booking_id"]: {} for v in versions}
    rows = [(0, i, t["booking_id"], t["event_ts"], t["event_type"]) for i, t in enumerate(told)]
    rows += [(1, i, v["booking_id"], v["updated_at"], v["status"]) for i, v in enumerate(versions)]
    for _, _, booking, when, status in sorted(rows, key=lambda r: r[:2]):
        if booking in states and when and status in ("created", "confirmed", "cancelled"):
            states[booking][when] = status
    want = {}
    for booking, known in states.items():
        periods = []
        for when, status in sorted(known.items()):
            if not periods or periods[-1][0] != status:
                periods = [*[(s, a, z or when) for s, a, z in periods], (status, when, None)]
        if periods:
            want[booking] = periods
    assert got == want


def test_late_versions(spark):
    day = dt.timedelta(days=1)
    rows = [("a", 5, 0), ("a", 3, 0), ("a", 5, 1), ("a", None, 1), ("a", 6, 1), ("b", None, 0), ("b", None, 0), ("b", 1, 1)]
    b = bookings(spark, [{"booking_id": i, "updated_at": h and at(h), "kafka_timestamp": at(12) + d * day} for i, h, d in rows])
    got = {r.arrival_date.day: tuple(r)[1:] for r in history.late_versions(b).collect()}
    assert got == {1: (4, 1, 1, 7200.0), 2: (4, 1, 1, None)}


def test_each_kind_of_disagreement(spark):
    def side(rows):
        return spark.createDataFrame(rows, "booking_id string, status string, city string, star_rating int")

    a = side([("same", "created", None, 3), ("status", "created", "X", 3), ("city", "created", "X", 3),
              ("null", "created", None, None), ("left", "created", "X", 3), ("twice", "created", "X", 3)])
    b = side([("same", "created", None, 3), ("status", "confirmed", "X", 3), ("city", "created", "x", 4),
              ("null", "created", "X", None), ("right", "cancelled", "X", 3), *[("twice", "created", c, 3) for c in "XY"]])
    got = {r.booking_id: (r.reconciled_status, r.snapshot_status, r.differences) for r in history.disagreements(a, b).collect()}
    assert got == {
        "status": ("created", "confirmed", ["status"]), "city": ("created", "created", ["city", "star_rating"]),
        "null": ("created", "created", ["city"]), "left": ("created", None, ["only_reconciled"]),
        "right": (None, "cancelled", ["only_snapshot"]), "twice": ("created", "created", ["city", "repeated"])}


def test_hotel_versions_count_by_their_start(spark):
    b = bookings(spark, [{"booking_id": f"b{h}", "created_at": at(h), "updated_at": at(h)} for h in (3, 5, 9)])
    h = hotels(spark, [{"city": "Late", "updated_at": at(8)}, {"city": "Early", "updated_at": at(4)},
                       {"city": "Other", "updated_at": at(4)}, {"city": "Untimed", "updated_at": None}])
    state = silver.reconcile(b, events(spark, []), h)
    got = {r.booking_id: (r.city_then, r.city_now) for r in history.as_booked(state, h).collect()}
    assert got == {"b3": (None, "Untimed"), "b5": ("Other", "Untimed"), "b9": ("Late", "Untimed")}


def test_nothing_is_restated_after_the_last_message(spark, data_dir):
    assert history.kpi_restatements(spark, f"{data_dir}/sf0.001", "2030-01-01 00:00:00").isEmpty()


def test_forecast_beats_a_flat_one_and_ignores_later_days(spark, data_dir):
    state = silver.silver_reconciled(spark, f"{data_dir}/sf0.01").select("city", "created_at")
    first = "2025-12-01"
    known = state.where(F.col("created_at") < first)
    got = {(r.city, r.booking_date): r.forecast for r in history.forecast(state, first).collect()}
    again = {(r.city, r.booking_date): r.forecast for r in history.forecast(known, first).collect()}
    assert got == again
    rows = [(r.city, r.day) for r in state.where("city is not null").select("city", F.to_date("created_at").alias("day")).collect()]
    start = dt.date.fromisoformat(first)
    past, real = Counter(c for c, d in rows if d < start), Counter(r for r in rows if r[1] >= start)
    span = (start - min(d for _, d in rows)).days
    assert set(got) == {(c, start + dt.timedelta(days=i)) for c in past for i in range(28)}
    error = lambda guess: sum((guess(k) - real[k]) ** 2 for k in got)
    assert min(got.values()) >= 0 and error(got.get) <= 1.25 * error(lambda k: past[k[0]] / span)


def test_erasure_leaves_other_rows_and_partitions(spark, data_dir, tmp_path):
    stored = customers.land_layers(spark, f"{data_dir}/sf0.001", str(tmp_path), "year")
    read = lambda t: Counter(map(str, spark.read.parquet(t.path).collect()))
    before = [read(t) for t in stored]
    # Part of an unusable message stands in for an id that holds special characters.
    text = next(r.raw_value for r in spark.read.parquet(stored[2].path).collect() if len(r.raw_value or "") > 60)
    ids = ["usr-guest", "nobody(.*", text[5:40]]
    report = {r.table_name: r for r in customers.erase(spark, stored[0].path, stored, ids, f"{tmp_path}/s1").collect()}
    for t, old in zip(stored, before):
        left, r = read(t), report[t.name]
        assert not left - old
        assert (r.rows_before, r.rows_left) == (old.total(), left.total()) and r.rows_before == r.rows_removed + r.rows_left
        assert not any("usr-guest" in row for row in left)
    assert report["bronze_bookings"].rows_removed > 0 and report["quarantine"].rows_removed > 0
    files = {t.name: sorted(os.listdir(next(os.scandir(t.path)).path)) for t in stored if os.listdir(t.path)}
    again = customers.erase(spark, stored[0].path, stored, ids, f"{tmp_path}/s2").collect()
    assert [r.rows_removed for r in again] == [0] * 4
    assert files == {t.name: sorted(os.listdir(next(os.scandir(t.path)).path)) for t in stored if os.listdir(t.path)}


def test_hotels_booked_by_the_same_customers(spark, monkeypatch):
    draw = random.Random(9)
    stays = [(f"u{draw.randint(0, 25)}", f"h{draw.randint(0, 30)}") for _ in range(260)]
    stays += [("usr-guest", f"h{i}") for i in range(31)] + [("u-all", f"h{i}") for i in range(31)] + [("u-one", "alone")]
    monkeypatch.setattr(customers, "HOTELS_A_SLICE", 7)
    found = customers.booked_together(spark.createDataFrame(stays, "user_id string, hotel_id string"))
    got = {(r.hotel_id, r["rank"]): (r.other_hotel_id, r.common_customers, r.similarity) for r in found.collect()}

    by_hotel = {}
    for user, hotel in stays:
        if user != "usr-guest":
            by_hotel.setdefault(hotel, set()).add(user)
    want = {}
    for hotel, own in by_hotel.items():
        others = [(-len(own & more) / len(own | more), -len(own & more), other) for other, more in by_hotel.items()
                  if other != hotel and own & more]
        want |= {(hotel, n): (other, -both, -alike) for n, (alike, both, other) in enumerate(sorted(others)[:10], 1)}
    assert got == want
