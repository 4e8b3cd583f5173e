"""The whole flow as one application: feeds → bronze → silver → gold → layer checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake import config, schemas
from staylake.operators import checks
from staylake.plans import maintenance, quality
from staylake.sources import feeds
from staylake.streaming import ingest


def run(spark: SparkSession, root: str, base: str, grain: str = "day") -> DataFrame:
    """Run every layer into tables under ``base``; return the gold table as written.

    Bronze comes from the three ingest streams (checkpointed, so a second run on the
    same input adds nothing); silver and gold are rebuilt by overwrite; the layer
    checks append their results. Each step reads what the previous one wrote.
    """
    config.prepare(spark)
    where = ingest.run_feeds(spark, root, base, grain=grain)
    bookings, events, hotels = (ingest.read_bronze(spark, where[f.name], f) for f in feeds.FEEDS)
    silver_path, gold_path = f"{base}/silver/bookings", f"{base}/gold/daily_kpis"
    maintenance.publish_reconciled(spark, bookings, events, hotels, silver_path,
                                   f"{base}/staging/silver", grain)
    current = maintenance.read_layer(spark, silver_path, maintenance.SILVER_PARTITION, schemas.RECONCILED)
    maintenance.build_gold(current, gold_path, grain, one_row_per_booking=True)
    written = maintenance.read_gold(spark, gold_path)
    master = feeds.read_table(spark, root, "hotel_master")
    suites = [
        ("bronze", [(bookings, [checks.not_null("booking_id", "bookings.not_null:booking_id"),
                                checks.not_null("price", "bookings.not_null:price")]),
                    (master, [checks.not_null("hotel_id", "hotel_master.not_null:hotel_id"),
                              checks.unique("hotel_id", name="hotel_master.unique:hotel_id"),
                              checks.not_null("city", "hotel_master.not_null:city")])]),
        ("silver", [(current, quality.silver_rules())]),
        ("gold", [(written, quality.kpi_rules())]),
    ]
    quality.validate_layers(spark, suites, f"{base}/quality_results")
    return written


def medallion_run(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """One run of the whole flow into a fresh folder under the shared folder.

    Month partitions suit the stored sample feeds; production runs call :func:`run`
    with day partitions.
    """
    return run(spark, root, config.new_run_dir(spark, "medallion"), grain)
