"""Silver layer: one current row per booking, reconciled from the bronze feeds.

Two definitions exist side by side:

* ``reconcile`` — newest booking version, overridden by a strictly newer status
  event, business rules applied, hotel attributes from the newest-arrived hotel
  version. One row per booking.
* ``snapshot`` — newest booking version only (events ignored), rules applied,
  enriched from the hotel master table as stored, so a hotel listed twice gives
  its bookings two rows.

Rules run after the reduction to the newest state: an invalid newest version
removes the booking and no older version takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import config
from staylake.functions import rules
from staylake.functions.columns import arrival_desc
from staylake.operators.joins import dimension_join
from staylake.operators.latest import latest_per_key
from staylake.schemas import RECONCILED_COLUMNS, SNAPSHOT_COLUMNS
from staylake.sources import feeds


def latest_bookings(bookings: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Newest version per booking_id by updated_at (NULL lowest), ties to the later arrival.

    ``by`` names columns that tell several states apart, here and below; each gets its own result.
    """
    return latest_per_key(bookings, ["booking_id", *by],
                          [F.col("updated_at").desc_nulls_last(), *arrival_desc()])


def latest_events(events: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Newest event per booking_id by event_ts, ties to the later arrival, then type a→z."""
    slim = events.select("booking_id", *by, "event_type", "event_ts",
                         "kafka_timestamp", "partition", "offset")
    return latest_per_key(slim, ["booking_id", *by],
                          [F.col("event_ts").desc_nulls_last(), *arrival_desc(),
                           F.col("event_type").asc_nulls_last()])


def hotel_current(hotels: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """The last-arrived accepted version of every hotel (arrival decides, not updated_at)."""
    latest = latest_per_key(hotels, ["hotel_id", *by], arrival_desc())
    return latest.select("hotel_id", *by, "city", "star_rating", "name", "updated_at", "kafka_timestamp")


def resolve(bookings: DataFrame, events: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Newest booking joined to its newest event, with status, time and provenance resolved.

    Keeps the booking's ``updated_at`` for the rules. Both sides are partitioned by
    booking_id by their dedup, so the join adds no shuffle.
    """
    b = latest_bookings(bookings, by)
    e = latest_events(events, by).select(
        "booking_id", *by, F.col("event_type").alias("_event_type"), F.col("event_ts").alias("_event_ts")
    )
    joined = b.join(e, ["booking_id", *by], "left")
    newer = F.coalesce(F.col("_event_ts") > F.col("updated_at"), F.lit(False))
    return joined.select(
        *by, "booking_id", "user_id", "hotel_id",
        F.when(newer, F.col("_event_type")).otherwise(F.col("status")).alias("status"),
        "price", "created_at", "updated_at",
        F.when(newer, F.col("_event_ts")).otherwise(F.col("updated_at")).alias("last_updated_ts"),
        F.when(newer, F.lit("events_raw"))
        .when(F.col("_event_ts").isNull(), F.lit("bookings_raw"))
        .otherwise(F.lit("reconciled")).alias("data_source"),
    )


def enrich(valid: DataFrame, hotels: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Attach city and rating of each booking's current hotel; NULL when there is none."""
    hotel = hotel_current(hotels, by).select("hotel_id", *by, "city", "star_rating")
    enriched = dimension_join(valid, hotel, ["hotel_id", *by], "left")
    return enriched.select(
        *by, *[F.current_timestamp().alias(c) if c == "processing_ts" else F.col(c)
          for c in RECONCILED_COLUMNS]
    )


def reconcile(bookings: DataFrame, events: DataFrame, hotels: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Reconciled silver: resolve → rules → enrich with the current hotel."""
    resolved = resolve(bookings, events, by)
    return enrich(resolved.filter(rules.passes(rules.silver_rules())), hotels, by)


def rule_rejects(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Bookings the silver rules remove, with every rule each one breaks."""
    resolved = resolve(bookings, events)
    found = rules.reasons(rules.silver_rules())
    return resolved.select(
        "booking_id", "status", "price", "created_at", "updated_at", found.alias("reasons")
    ).filter(F.size("reasons") > 0)


def snapshot(bookings: DataFrame, hotel_master: DataFrame) -> DataFrame:
    """Snapshot silver: newest version, rules, master-table enrichment (with fan-out)."""
    latest = latest_bookings(bookings)
    valid = latest.filter(rules.passes(rules.silver_rules()))
    master = hotel_master.select("hotel_id", "city", "star_rating")
    enriched = dimension_join(valid, master, "hotel_id", "left")
    return enriched.select(
        *[c for c in SNAPSHOT_COLUMNS if c not in ("bronze_processing_ts", "last_updated_ts")],
        F.col("kafka_timestamp").alias("bronze_processing_ts"),
        F.current_timestamp().alias("last_updated_ts"),
    )


def retain(bookings: DataFrame, cutoff) -> DataFrame:
    """Trim booking history: before ``cutoff`` keep only each booking's newest version.

    Every row that arrived at or after the cutoff is kept, so both silvers computed on
    the trimmed history equal those on the full history.
    """
    cut = F.lit(cutoff).cast("timestamp")
    old = bookings.filter(F.col("kafka_timestamp") < cut)
    recent = bookings.filter(F.col("kafka_timestamp") >= cut)
    return latest_bookings(old).unionByName(recent)


# ---------------------------------------------------------------- jobs over stored feeds


def _bronze_all(spark: SparkSession, root: str, upto=None):
    where = None if upto is None else F.col("timestamp") <= F.lit(upto).cast("timestamp")
    return tuple(feeds.bronze(spark, root, f, where, distinct=False) for f in feeds.FEEDS)


def silver_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every booking from booking versions, status events and hotels."""
    config.prepare(spark)
    return reconcile(*_bronze_all(spark, root))


def silver_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Booking snapshot from booking versions and the hotel master table."""
    config.prepare(spark)
    return snapshot(feeds.bronze(spark, root, feeds.BOOKINGS, distinct=False),
                    feeds.read_table(spark, root, "hotel_master"))


def hotel_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Current hotel dimension: the accepted version of each hotel that arrived last."""
    config.prepare(spark)
    return hotel_current(feeds.bronze(spark, root, feeds.HOTELS, distinct=False))


def business_rule_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Bookings removed by the silver rules, with the rules they break."""
    config.prepare(spark)
    return rule_rejects(feeds.bronze(spark, root, feeds.BOOKINGS, distinct=False),
                        feeds.bronze(spark, root, feeds.EVENTS, distinct=False))


def state_as_of(spark: SparkSession, root: str, as_of: str = "2025-06-30 23:59:59.999999") -> DataFrame:
    """Reconciled state as known at ``as_of``: only messages whose broker time is <= as_of."""
    config.prepare(spark)
    return reconcile(*_bronze_all(spark, root, upto=as_of))
