"""Jobs about customers: cohorts over time, hotels booked together, erasure on request."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylake import config
from staylake.functions.columns import percent_half_up, period
from staylake.operators import upsert as ups
from staylake.plans import maintenance, silver
from staylake.sources import feeds, tables


def cohorts(reconciled: DataFrame) -> DataFrame:
    """Customers by the month of their first booking: who books again in later months, and for how much.

    Every ``user_id`` is a customer, shared accounts included. Months in which nobody of a
    cohort booked have no row.
    """
    confirmed = F.when(F.col("status") == "confirmed", F.col("price"))
    # One row per customer and month, so an account with many bookings stays small from here on.
    monthly = reconciled.groupBy("user_id", period(F.col("created_at"), "month").alias("booking_month")) \
        .agg(F.coalesce(F.sum(confirmed), F.lit(0)).alias("revenue")) \
        .withColumn("cohort_month", F.min("booking_month").over(Window.partitionBy("user_id")))
    months = monthly.groupBy("cohort_month", "booking_month") \
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    # All customers of a cohort book in its first month.
    size = F.max(F.when(F.col("booking_month") == F.col("cohort_month"), F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return months.withColumn("cohort_size", size).select(
        "cohort_month", "booking_month",
        F.months_between("booking_month", "cohort_month").cast("int").alias("months_since"), "cohort_size", "active_customers",
        percent_half_up(F.col("active_customers"), F.col("cohort_size")).cast("decimal(5,2)").alias("retention_rate"), "revenue")


# Bookings under these ids belong to no single customer.
SHARED_IDS = ("usr-guest", "nan")
# A customer with more hotels than this has them paired by several tasks.
HOTELS_A_SLICE = 1000


def booked_together(reconciled: DataFrame, shared_ids: tuple[str, ...] = SHARED_IDS, most: int = 10) -> DataFrame:
    """For every hotel, the ``most`` hotels whose customers are most alike.

    Similarity is the number of customers of both hotels over that of either. Each pair of
    hotels is counted once and read in both directions. The work follows the number of
    hotels that single customers have booked, not the number of all hotels.
    """
    stays = reconciled.where(~F.col("user_id").isin(*shared_ids)).select("user_id", "hotel_id").distinct()
    sizes = stays.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("customers"))
    slices = stays.groupBy("user_id").agg(F.count(F.lit(1)).alias("hotels")).where("hotels > 1") \
        .select("user_id", F.ceil(F.col("hotels") / HOTELS_A_SLICE).cast("int").alias("slices"))
    several = stays.join(slices, "user_id")
    left = several.select("user_id", "hotel_id", F.pmod(F.xxhash64("hotel_id"), "slices").cast("int").alias("slice"))
    right = several.select("user_id", F.col("hotel_id").alias("other_hotel_id"),
                           F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    common = left.join(right, ["user_id", "slice"]).where("hotel_id < other_hotel_id") \
        .groupBy("hotel_id", "other_hotel_id").agg(F.count(F.lit(1)).alias("common_customers"))

    others = sizes.select(F.col("hotel_id").alias("other_hotel_id"), F.col("customers").alias("other_customers"))
    either = F.col("customers") + F.col("other_customers") - F.col("common_customers")
    alike = common.join(sizes, "hotel_id").join(others, "other_hotel_id") \
        .withColumn("similarity", F.col("common_customers") / either)
    way = lambda a, b: F.struct(F.col(a).alias("hotel_id"), F.col(b).alias("other_hotel_id"))
    both_ways = alike.select(F.inline(F.array(way("hotel_id", "other_hotel_id"), way("other_hotel_id", "hotel_id"))),
                             "common_customers", "similarity")
    best = Window.partitionBy("hotel_id").orderBy(F.desc("similarity"), F.desc("common_customers"), "other_hotel_id")
    return both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most) \
        .select("hotel_id", "rank", "other_hotel_id", "common_customers", "similarity")


class Stored(NamedTuple):
    """A stored table, the column it is partitioned by, and which of its rows are to go."""

    name: str
    path: str
    partition: str
    by_text: bool = False  # search raw_value for the ids; else rows go with their booking


def holds_any(text: Column, ids: list[str]) -> Column:
    """Whether a text contains one of ``ids``, case-sensitive; all are searched for in one pass."""
    pattern = "|".join(map(re.escape, sorted(set(ids)))) or r"[^\s\S]"

    @F.arrow_udf("boolean")
    def search(texts: pa.Array) -> pa.Array:
        return pc.fill_null(pc.match_substring_regex(texts, pattern), False)

    return search(text)


def erase_rows(spark: SparkSession, table: Stored, doomed: Column | None, bookings: DataFrame, staging_dir: str) -> DataFrame:
    """Delete rows of a stored table; only partitions that hold such rows are rewritten.

    Rows go where ``doomed`` is true or, without it, where their booking_id is in
    ``bookings``. Returns one row: table_name, rows_before, rows_removed, rows_left.
    """
    rows = spark.read.parquet(table.path)
    if doomed is None:
        marks = bookings.select(F.col("booking_id").alias("erased")).distinct()
        marked = rows.join(marks, F.col("booking_id") == F.col("erased"), "left") \
            .withColumn("erased", F.col("erased").isNotNull())
    else:
        marked = rows.withColumn("erased", doomed)
    counts = tables.stage(marked.groupBy(table.partition).agg(
        F.count(F.lit(1)).alias("before"), F.count_if("erased").alias("removed")), f"{staging_dir}/{table.name}-counts")
    hit = counts.where("removed > 0").select(table.partition)
    if not hit.isEmpty():
        left = ups.in_partitions(marked, hit, table.partition, "left_semi").where(~F.col("erased")).select(rows.columns)
        tables.overwrite(left, f"{staging_dir}/{table.name}", [table.partition])
        kept = spark.read.schema(rows.schema).parquet(f"{staging_dir}/{table.name}")
        ups.replace_partitions(kept, table.path, hit, table.partition)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return counts.agg(total("before").alias("rows_before"), total("removed").alias("rows_removed")) \
        .select(F.lit(table.name).alias("table_name"), "rows_before", "rows_removed",
                (F.col("rows_before") - F.col("rows_removed")).alias("rows_left"))


def erase(spark: SparkSession, bronze_bookings: str, stored: list[Stored], user_ids: list[str], staging_dir: str) -> DataFrame:
    """Erase customers from stored tables and report what was removed from each.

    Every booking that ever carried one of ``user_ids`` goes with all its rows, also
    versions that name someone else. Tables searched by text lose each row whose raw text
    holds one of the ids. The booking ids are stored first, so a run that broke off can
    be repeated with the same staging folder's list.
    """
    named = spark.read.parquet(bronze_bookings).where(F.col("user_id").isin(user_ids)).select("booking_id").distinct()
    bookings = tables.stage(named, f"{staging_dir}/bookings")
    found = [erase_rows(spark, t, holds_any(F.col("raw_value"), user_ids) if t.by_text else None, bookings, staging_dir)
             for t in stored]
    report = found[0]
    for more in found[1:]:
        report = report.unionByName(more)
    return report


# ---------------------------------------------------------------- jobs over stored feeds


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Retention and revenue of customers by the month of their first booking."""
    return cohorts(silver.silver_reconciled(spark, root))


def also_booked(spark: SparkSession, root: str) -> DataFrame:
    """The ten hotels most often booked by the customers of each hotel."""
    return booked_together(silver.silver_reconciled(spark, root))


def land_layers(spark: SparkSession, root: str, base: str, grain: str = "month") -> list[Stored]:
    """Store bronze bookings and events, the quarantine and silver under ``base``, by ``grain`` of their time."""
    config.prepare(spark)
    arrived = lambda df: df.withColumn("ingest_period", period(F.col("kafka_timestamp"), grain))
    quarantine = [feeds.quarantine(spark, root, f) for f in feeds.FEEDS]
    layers = {
        Stored("bronze_bookings", f"{base}/bronze_bookings", "ingest_period"): arrived(feeds.bronze(spark, root, feeds.BOOKINGS)),
        Stored("bronze_events", f"{base}/bronze_events", "ingest_period"): arrived(feeds.bronze(spark, root, feeds.EVENTS)),
        Stored("quarantine", f"{base}/quarantine", "ingest_period", True):
            arrived(quarantine[0].unionByName(quarantine[1]).unionByName(quarantine[2])),
        Stored("silver_bookings", f"{base}/silver_bookings", maintenance.SILVER_PARTITION):
            maintenance.with_created_date(silver.silver_reconciled(spark, root), grain),
    }
    for table, rows in layers.items():
        tables.overwrite(rows, table.path, [table.partition])
    return list(layers)


def erase_customers(spark: SparkSession, root: str, user_ids: list[str] | tuple = ("usr-guest",)) -> DataFrame:
    """Store the layers of the feeds, then erase customers from them; one report row per table."""
    base = config.new_run_dir(spark, "erase_customers")
    stored = land_layers(spark, root, base)
    return erase(spark, stored[0].path, stored, list(user_ids), f"{base}/staging")
