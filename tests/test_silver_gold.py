"""Reconciliation and KPI semantics on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from staylake.functions import rules
from staylake.plans import gold, silver
from tests.rows import at, bookings, events, hotels


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_older_event_does_not_override(spark):
    b = bookings(spark, [{"status": "confirmed", "updated_at": at(10, 10)}])
    e = events(spark, [{"event_type": "cancelled", "event_ts": at(10, 5)}])
    r = one(silver.reconcile(b, e, hotels(spark, [{}])))
    assert (r.status, r.last_updated_ts, r.data_source) == ("confirmed", at(10, 10), "reconciled")


def test_newest_version_survives(spark):
    b = bookings(spark, [{"status": "created", "updated_at": at(10)},
                         {"status": "confirmed", "updated_at": at(10, 10)},
                         {"status": "cancelled", "updated_at": at(10, 20)}])
    r = one(silver.reconcile(b, events(spark, []), hotels(spark, [{}])))
    assert (r.status, r.data_source) == ("cancelled", "bookings_raw")


def test_rules_remove_bad_bookings(spark):
    b = bookings(spark, [
        {"booking_id": "b1", "status": "confirmed", "updated_at": at(10, 10)},
        {"booking_id": "b2", "user_id": "u2", "hotel_id": "h2", "price": Decimal("-50.00"),
         "created_at": at(11), "updated_at": at(11, 10), "status": "confirmed"},
        {"booking_id": "b3", "user_id": None, "hotel_id": "h3", "price": Decimal("150.00"),
         "created_at": at(12), "updated_at": at(12, 10), "status": "confirmed"},
    ]).filter(rules.passes(rules.booking_gate()))
    got = silver.reconcile(b, events(spark, []), hotels(spark, [{}]))
    assert [r.booking_id for r in got.collect()] == ["b1"]


def test_newer_event_overrides(spark):
    b = bookings(spark, [{"status": "created", "updated_at": at(10, 5)}])
    e = events(spark, [{"event_type": "confirmed", "event_ts": at(10, 10)}])
    r = one(silver.reconcile(b, e, hotels(spark, [{}])))
    assert (r.status, r.last_updated_ts, r.data_source) == ("confirmed", at(10, 10), "events_raw")


def test_event_at_same_time_loses_to_booking(spark):
    b = bookings(spark, [{"status": "created", "updated_at": at(10, 5)}])
    e = events(spark, [{"event_type": "cancelled", "event_ts": at(10, 5)}])
    r = one(silver.reconcile(b, e, hotels(spark, [{}])))
    assert (r.status, r.data_source) == ("created", "reconciled")


def test_event_without_booking_gives_nothing(spark):
    e = events(spark, [{"booking_id": "ghost"}])
    assert silver.reconcile(bookings(spark, []), e, hotels(spark, [{}])).count() == 0


def test_winning_unknown_event_type_rejects_booking(spark):
    b = bookings(spark, [{"status": "created"}])
    e = events(spark, [{"event_type": "refunded", "event_ts": at(11)}])
    assert silver.reconcile(b, e, hotels(spark, [{}])).count() == 0
    rej = one(silver.rule_rejects(b, e))
    assert (rej.status, rej.reasons) == ("refunded", ["unknown_status"])


def test_invalid_newest_version_is_not_replaced_by_older(spark):
    b = bookings(spark, [{"status": "created", "updated_at": at(10)},
                         {"status": "Confirmed", "updated_at": at(11)}])
    assert silver.reconcile(b, events(spark, []), hotels(spark, [{}])).count() == 0


def test_equal_update_time_goes_to_later_arrival(spark):
    b = bookings(spark, [
        {"status": "cancelled", "updated_at": at(11), "kafka_timestamp": at(13), "partition": 3, "offset": 9},
        {"status": "confirmed", "updated_at": at(11), "kafka_timestamp": at(14), "partition": 1, "offset": 1},
    ])
    assert one(silver.reconcile(b, events(spark, []), hotels(spark, [{}]))).status == "confirmed"


def test_hotel_version_that_arrived_last_wins(spark):
    h = hotels(spark, [
        {"city": "Old", "updated_at": at(9), "kafka_timestamp": at(20)},
        {"city": "New", "updated_at": at(15), "kafka_timestamp": at(19)},
    ])
    r = one(silver.reconcile(bookings(spark, [{}]), events(spark, []), h))
    assert r.city == "Old"


def test_unknown_hotel_gives_null_city(spark):
    r = one(silver.reconcile(bookings(spark, [{"hotel_id": "hx"}]), events(spark, []), hotels(spark, [{}])))
    assert r.city is None and r.star_rating is None


def three_bookings(spark):
    b = bookings(spark, [
        {"booking_id": "c1", "user_id": "u1", "hotel_id": "h1", "status": "confirmed",
         "price": Decimal("120.00")},
        {"booking_id": "c2", "user_id": "u2", "hotel_id": "h1", "status": "cancelled",
         "price": Decimal("80.00")},
        {"booking_id": "c3", "user_id": "u1", "hotel_id": "h2", "status": "created",
         "price": Decimal("100.50")},
    ])
    h = hotels(spark, [{"hotel_id": "h1", "star_rating": 4}, {"hotel_id": "h2", "star_rating": 5}])
    return silver.reconcile(b, events(spark, []), h)


def test_daily_kpis_v2_one_group(spark):
    r = one(gold.daily_kpis_v2(three_bookings(spark), one_row_per_booking=True))
    assert (r.total_bookings, r.confirmed_bookings, r.cancelled_bookings, r.pending_bookings) == (3, 1, 1, 1)
    assert r.cancellation_rate == 33.33
    assert r.total_revenue == Decimal("120.00")
    assert r.avg_booking_price == Decimal("100.17")
    assert (r.min_price, r.max_price) == (Decimal("80.00"), Decimal("120.00"))
    assert r.avg_star_rating == 4.33
    assert r.unique_customers == 2


def test_daily_kpis_v2_after_cancellation(spark):
    rows = three_bookings(spark).withColumn(
        "status", F.when(F.col("booking_id") == "c1", "cancelled").otherwise(F.col("status")))
    r = one(gold.daily_kpis_v2(rows, one_row_per_booking=True))
    assert (r.total_bookings, r.cancellation_rate, r.total_revenue, r.avg_confirmed_price) == (
        3, 66.67, Decimal("0.00"), None)


def test_fanout_counts_distinct_but_sums_rows(spark):
    b = bookings(spark, [{"status": "confirmed", "price": Decimal("10.00")}])
    master = spark.createDataFrame([("h1", "Velmora", 3), ("h1", "Velmora", 5)],
                                   "hotel_id string, city string, star_rating int")
    r = one(gold.daily_kpis_v2(silver.snapshot(b, master)))
    assert (r.total_bookings, r.confirmed_bookings, r.total_revenue, r.avg_star_rating) == (
        1, 1, Decimal("20.00"), 4.0)


def test_half_up_rounding_is_exact(spark):
    # 1/8 = 0.125 rounds to 0.13 and 1/3 of 100 to 33.33
    df = spark.createDataFrame([(1, 8), (100, 3), (2, 3)], "n long, d long")
    from staylake.functions.columns import round_half_up_ratio
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("33.33"), Decimal("0.67")]


def test_core_keeps_null_city_group(spark):
    b = bookings(spark, [{"booking_id": "k1", "hotel_id": "hx"}, {"booking_id": "k2"}])
    core = gold.daily_kpis_core(silver.reconcile(b, events(spark, []), hotels(spark, [{}])))
    assert sorted((r.city or "", r.total_bookings) for r in core.collect()) == [("", 1), ("Velmora", 1)]


def test_running_totals_and_yearly_reset(spark):
    rows = [{"booking_id": f"d{i}", "created_at": at(10, day=dt.datetime(2024, 12, 5)),
             "updated_at": at(10, day=dt.datetime(2024, 12, 5))} for i in range(2)]
    rows += [{"booking_id": f"j{i}", "created_at": at(10, day=dt.datetime(2025, 1, 7)),
              "updated_at": at(10, day=dt.datetime(2025, 1, 7))} for i in range(3)]
    s = silver.reconcile(bookings(spark, rows), events(spark, []), hotels(spark, [{}]))
    plain = [r.total_bookings_ytd for r in gold.city_monthly(s).orderBy("metric_date").collect()]
    yearly = [r.total_bookings_ytd for r in gold.city_monthly(s, True).orderBy("metric_date").collect()]
    assert plain == [2, 5] and yearly == [2, 3]
