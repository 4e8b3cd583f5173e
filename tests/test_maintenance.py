"""Silver publishing, keyed upsert and schema guard on small tables."""

import pytest


def test_create_table_is_idempotent_and_partitioned(spark, tmp_path):
    from staylake.sources import tables

    schema = "booking_id string, price decimal(10,2), created_date date"
    for _ in range(2):
        tables.create_table(spark, "bookings_state", schema, ["created_date"],
                            location=str(tmp_path / "t"), namespace="lake_test")
    described = spark.sql("DESCRIBE TABLE lake_test.bookings_state").collect()
    names = [r.col_name for r in described]
    assert names[:3] == ["booking_id", "price", "created_date"]
    assert "# Partition Information" in names


def test_presentation_orders(spark):
    from staylake.plans import gold

    df = spark.createDataFrame([("2025-01-01", "B"), ("2025-01-02", "A"), ("2025-01-01", "A")],
                               "booking_date string, city string")
    assert [tuple(r) for r in gold.presented(df, "daily").collect()] == [
        ("2025-01-02", "A"), ("2025-01-01", "A"), ("2025-01-01", "B")]
