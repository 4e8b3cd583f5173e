"""Laws of the jobs whose output has no single exact form."""

import pytest
from pyspark.sql import functions as F

from staylake import schemas
from staylake.plans import gold
from staylake.sources import feeds
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_customers_within_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    approx = gold.daily_unique_customers_approx(spark, root)
    exact = gold.kpis_v2_reconciled(spark, root).select("booking_date", "city", "unique_customers",
                                                          "total_bookings")
    joined = approx.join(exact, ["booking_date", "city"], "full_outer")
    assert joined.filter(F.col("approx_customers").isNull() | F.col("unique_customers").isNull()).count() == 0
    bad = joined.filter(
        (F.abs(F.col("approx_customers") - F.col("unique_customers")) > F.col("unique_customers") * 0.05 + 1)
        | (F.col("exact_bookings") != F.col("total_bookings")))
    assert bad.count() == 0


def test_message_handler_reports_failures_and_continues(spark):
    # Made-up messages for the test: one good, one without a price, one broken.
    envelope = spark.createDataFrame(
        [(b"k1", b'{"booking_id":"b1","price":12.5}', "bookings_raw", 0, 1, None),
         (b"k2", b'{"booking_id":"b2"}', "bookings_raw", 0, 2, None),
         (b"k3", b'{"booking_', "bookings_raw", 0, 3, None)],
        schemas.ENVELOPE)

    def cents(message):
        return int(message["price"] * 100)

    got = {r.offset: (r.result, r.error) for r in feeds.handle(envelope, cents, feeds.BOOKINGS).collect()}
    assert got[1] == ("1250", None)
    assert got[2][0] is None and got[2][1].startswith("TypeError")
    assert 3 not in got
