"""Builders for small bronze-shaped frames used by the unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from staylake.sources import feeds

DAY = dt.datetime(2025, 1, 1)


def at(hh: int, mm: int = 0, day: dt.datetime = DAY) -> dt.datetime:
    return day.replace(hour=hh, minute=mm)


def _frame(spark, feed, rows, defaults):
    schema = feeds.bronze_schema(feed)
    full = []
    for i, r in enumerate(rows):
        row = dict(defaults)
        row.update({"topic": feed.topic, "partition": 0, "offset": i,
                    "kafka_timestamp": at(12) + dt.timedelta(seconds=i), "processing_ts": at(12)})
        row.update(r)
        full.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def bookings(spark, rows):
    defaults = {"booking_id": "b1", "user_id": "u1", "hotel_id": "h1", "status": "created",
                "price": Decimal("120.00"), "created_at": at(10), "updated_at": at(10)}
    rows = [dict(r, key=r.get("booking_id", "b1")) for r in rows]
    return _frame(spark, feeds.BOOKINGS, rows, defaults)


def events(spark, rows):
    defaults = {"booking_id": "b1", "event_type": "confirmed", "event_ts": at(10)}
    return _frame(spark, feeds.EVENTS, rows, defaults)


def hotels(spark, rows):
    defaults = {"hotel_id": "h1", "city": "Velmora", "star_rating": 4}
    return _frame(spark, feeds.HOTELS, rows, defaults)
