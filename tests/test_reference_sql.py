"""Each main booking query equals its reference SQL over the same tables (sf0.01)."""

import pytest

from staylake.plans import gold, quality, reference_sql as ref, silver
from tests.compare import assert_same, duck


def test_check_layers_runs_every_layer_when_bronze_passes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = quality.check_layers(spark, root)
    assert {r.layer for r in got.collect()} == {"bronze", "silver", "gold"}
    assert_same(got, duck(root), ref.CHECK_LAYERS_SQL)


def test_model_suites_cover_57_tests_consistently(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = quality.check_model_suites(spark, root).collect()
    assert len(rows) == 57
    assert len({(r.model, r.rule) for r in rows}) == 57
    by_key = {(r.model, r.rule): r for r in rows}
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(spark, root).collect()}
    assert by_key[("silver_booking_state", "not_null:city")].failing_rows == nulls["city"]
    orphans = sum(r.bookings for r in quality.check_relationship(spark, root).collect())
    assert by_key[("silver_booking_state", "relationships:hotel_id")].failing_rows == orphans
    assert {r.severity for r in rows} == {"error", "warn"}
