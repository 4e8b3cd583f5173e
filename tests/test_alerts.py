"""Alerts on unanswered bookings, on small hand-built rows."""

import datetime as dt
import random

from staylake.streaming import alerts
from tests import rows

HOUR = dt.timedelta(hours=1)


def test_any_split_ends_with_the_same_alerts(spark, tmp_path):
    draw = random.Random(5)
    told = []
    for i in range(160):
        kind = draw.choice(["booking", "booking", "event"])
        status = draw.choice(["created", "created", "confirmed", "cancelled", "Confirmed", None if kind == "booking" else "pending"])
        told.append((kind, f"b{draw.randint(0, 45)}", status, rows.at(0) + draw.randint(0, 90) * HOUR, i))

    first, answered = {}, {}
    for kind, booking, status, when, offset in told:
        if kind == "booking":
            first[booking] = min(first.get(booking, (when, offset)), (when, offset))
        if status in ("confirmed", "cancelled"):
            answered[booking] = min(answered.get(booking, when), when)
    latest = max(t[3] for t in told)
    want = {(b, f"h{n}", when, when + 24 * HOUR) for b, (when, n) in first.items()
            if when + 24 * HOUR <= latest and not (b in answered and answered[b] <= when + 24 * HOUR)}
    assert want

    def take(part, batch, state):
        common = lambda t: {"booking_id": t[1], "kafka_timestamp": t[3], "offset": t[4]}
        b = rows.bookings(spark, [{**common(t), "status": t[2], "hotel_id": f"h{t[4]}"} for t in part if t[0] == "booking"])
        e = rows.events(spark, [{**common(t), "event_type": t[2]} for t in part if t[0] == "event"])
        alerts.alert_batch(b, e, batch, state)

    for name, order in (("by time", sorted(told, key=lambda t: t[3])), ("shuffled", draw.sample(told, len(told)))):
        state = alerts.watch(spark, str(tmp_path / name), merge_every=2)
        for batch, part in enumerate([order[:50], [], order[50:110], order[110:]]):
            take(part, batch, state)
        take(order[110:], 3, state)  # a batch that runs again
        assert {tuple(r) for r in alerts.current_alerts(state).collect()} == want
        if name == "by time":
            changes = spark.read.parquet(f"{state.alerts.path}/changes")
            assert changes.count() == len(want) and changes.where("not raised").isEmpty()


def test_the_edges_of_the_wait(spark, tmp_path):
    start = rows.at(0)
    booked = [{"booking_id": b, "kafka_timestamp": start} for b in ("in time", "late", "never", "before")]
    booked.append({"booking_id": "still waiting", "kafka_timestamp": start + 2 * HOUR})
    told = [("in time", 24), ("late", 25), ("before", -3), ("no booking", 1)]
    state = alerts.watch(spark, str(tmp_path))
    alerts.alert_batch(rows.bookings(spark, booked),
                       rows.events(spark, [{"booking_id": b, "kafka_timestamp": start + h * HOUR} for b, h in told]), 0, state)
    assert {r.booking_id for r in alerts.current_alerts(state).collect()} == {"late", "never"}
