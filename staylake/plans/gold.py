"""Gold layer: daily KPIs per city and monthly city metrics.

Bookings count on the UTC day they were created, so a later cancellation restates
an old day. Three daily definitions coexist:

* ``daily_kpis_core`` — six measures, NULL city kept as its own group, day as a
  midnight timestamp, status counts over rows.
* ``daily_kpis_v1`` — adds pending count, unrounded means and star rating.
* ``daily_kpis_v2`` — adds price range and unique customers; means rounded.

Ratios are rounded half up from exact sums, never from a pre-rounded mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylake import config
from staylake.functions.columns import count_where, percent_half_up, round_half_up_ratio
from staylake.plans import silver
from staylake.sources import feeds

V2_COLUMNS = [
    "booking_date", "city", "total_bookings", "confirmed_bookings", "cancelled_bookings",
    "pending_bookings", "cancellation_rate", "total_revenue", "avg_confirmed_price",
    "avg_booking_price", "min_price", "max_price", "avg_star_rating", "unique_customers",
    "last_updated", "refreshed_at",
]


def _status(name: str):
    return F.col("status") == F.lit(name)


def daily_kpis_v2(silver_rows: DataFrame, one_row_per_booking: bool = False) -> DataFrame:
    """Daily KPIs per (booking_date, city) with price range and unique customers.

    Booking counts are distinct booking_ids; revenue, means and ranges run over rows,
    so a booking repeated by dimension fan-out counts again there. When the input
    may repeat a booking, rows are first collapsed to one per (day, city, booking)
    carrying row-level partial sums, which leaves a single distinct aggregate
    (customers) and no ``Expand`` in the plan.
    """
    rows = silver_rows.filter(F.col("city").isNotNull()).withColumn(
        "booking_date", F.to_date("created_at")
    )
    confirmed_price = F.when(_status("confirmed"), F.col("price"))
    if one_row_per_booking:
        per_booking = rows.select(
            "booking_date", "city", "booking_id", "user_id", "status", "last_updated_ts",
            F.col("price").alias("sum_price"), F.lit(1).cast("bigint").alias("n_rows"),
            F.col("price").alias("min_price"), F.col("price").alias("max_price"),
            confirmed_price.alias("sum_confirmed"),
            F.when(confirmed_price.isNotNull(), 1).otherwise(0).cast("bigint").alias("n_confirmed"),
            F.col("star_rating").cast("bigint").alias("sum_stars"),
            F.when(F.col("star_rating").isNotNull(), 1).otherwise(0).cast("bigint").alias("n_stars"),
        )
    else:
        # user_id and status are the booking's own, so grouping by them adds no
        # groups; it keeps the buffers fixed-width, which plans a hash aggregate.
        per_booking = rows.groupBy("booking_date", "city", "booking_id", "user_id", "status").agg(
            F.max("last_updated_ts").alias("last_updated_ts"),
            F.sum("price").alias("sum_price"),
            F.count(F.col("price")).alias("n_rows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sum(confirmed_price).alias("sum_confirmed"),
            F.count(confirmed_price).alias("n_confirmed"),
            F.sum(F.col("star_rating").cast("bigint")).alias("sum_stars"),
            F.count("star_rating").alias("n_stars"),
        )
    agg = per_booking.groupBy("booking_date", "city").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        count_where(_status("confirmed")).alias("confirmed_bookings"),
        count_where(_status("cancelled")).alias("cancelled_bookings"),
        count_where(_status("created")).alias("pending_bookings"),
        F.sum("sum_confirmed").alias("_rev"),
        F.sum("n_confirmed").alias("_n_conf"),
        F.sum("sum_price").alias("_sum_price"),
        F.sum("n_rows").alias("_n_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("sum_stars").alias("_stars"),
        F.sum("n_stars").alias("_n_stars"),
        F.countDistinct("user_id").alias("unique_customers"),
        F.max("last_updated_ts").alias("last_updated"),
    )
    return agg.select(
        "booking_date", "city", "total_bookings", "confirmed_bookings", "cancelled_bookings",
        "pending_bookings",
        percent_half_up(F.col("cancelled_bookings"), F.col("total_bookings"))
        .cast("double").alias("cancellation_rate"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        round_half_up_ratio(F.col("_rev"), F.col("_n_conf"), 2, 11).alias("avg_confirmed_price"),
        round_half_up_ratio(F.col("_sum_price"), F.col("_n_price"), 2, 11).alias("avg_booking_price"),
        F.col("min_price").cast("decimal(10,2)").alias("min_price"),
        F.col("max_price").cast("decimal(10,2)").alias("max_price"),
        round_half_up_ratio(F.col("_stars"), F.col("_n_stars"), 2).cast("double")
        .alias("avg_star_rating"),
        "unique_customers",
        "last_updated",
        F.current_timestamp().alias("refreshed_at"),
    )


def daily_kpis_v1(reconciled: DataFrame) -> DataFrame:
    """First daily KPI table over the reconciled state (one row per booking)."""
    rows = reconciled.filter(F.col("city").isNotNull()).withColumn(
        "booking_date", F.to_date("created_at")
    )
    confirmed_price = F.when(_status("confirmed"), F.col("price"))
    agg = rows.groupBy("booking_date", "city").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        count_where(_status("confirmed")).alias("confirmed_bookings"),
        count_where(_status("cancelled")).alias("cancelled_bookings"),
        count_where(_status("created")).alias("pending_bookings"),
        F.sum(confirmed_price).alias("_rev"),
        F.count(confirmed_price).alias("_n_conf"),
        F.sum("price").alias("_sum_price"),
        F.count("price").alias("_n_price"),
        F.avg(F.col("star_rating").cast("double")).alias("avg_star_rating"),
        F.max("processing_ts").alias("last_updated"),
    )
    return agg.select(
        "booking_date", "city", "total_bookings", "confirmed_bookings", "cancelled_bookings",
        "pending_bookings",
        percent_half_up(F.col("cancelled_bookings"), F.col("total_bookings")).alias("cancellation_rate"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        round_half_up_ratio(F.col("_sum_price"), F.col("_n_price"), 6, 14).alias("avg_booking_price"),
        round_half_up_ratio(F.col("_rev"), F.col("_n_conf"), 6, 14).alias("avg_confirmed_price"),
        "avg_star_rating",
        "last_updated",
        F.current_timestamp().alias("refreshed_at"),
    )


def daily_kpis_core(reconciled: DataFrame) -> DataFrame:
    """Core daily KPIs; NULL city is its own group and the day is a midnight timestamp."""
    rows = reconciled.withColumn("booking_date", F.date_trunc("day", "created_at"))
    agg = rows.groupBy("booking_date", "city").agg(
        F.count("booking_id").alias("total_bookings"),
        count_where(_status("confirmed")).alias("confirmed_bookings"),
        count_where(_status("cancelled")).alias("cancelled_bookings"),
        F.sum(F.when(_status("confirmed"), F.col("price"))).alias("_rev"),
        F.sum("price").alias("_sum_price"),
    )
    return agg.select(
        "booking_date", "city", "total_bookings", "confirmed_bookings", "cancelled_bookings",
        F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        percent_half_up(F.col("cancelled_bookings"), F.col("total_bookings"))
        .cast("double").alias("cancellation_rate"),
        round_half_up_ratio(F.col("_sum_price"), F.col("total_bookings"), 2, 21)
        .alias("avg_booking_price"),
    )


def city_monthly(reconciled: DataFrame, reset_yearly: bool = False) -> DataFrame:
    """Monthly bookings, revenue and star rating per city, with running totals.

    The running totals never reset at a year end unless ``reset_yearly`` is set.
    The window is partitioned by city; its input is one row per (city, month), so
    the partition size is bounded by the number of months, not by bookings.
    """
    rows = reconciled.filter(F.col("city").isNotNull()).withColumn(
        "metric_date", F.date_trunc("month", "created_at")
    )
    monthly = rows.groupBy("city", "metric_date").agg(
        F.count("booking_id").alias("total_bookings_month"),
        F.coalesce(F.sum(F.when(_status("confirmed"), F.col("price"))), F.lit(0))
        .cast("decimal(22,2)").alias("total_revenue_month"),
        F.avg(F.col("star_rating").cast("double")).alias("avg_star_rating"),
    )
    parts = ["city", F.year("metric_date")] if reset_yearly else ["city"]
    w = (Window.partitionBy(*parts).orderBy("metric_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "city", "metric_date", "total_bookings_month", "total_revenue_month", "avg_star_rating",
        F.sum("total_bookings_month").over(w).alias("total_bookings_ytd"),
        F.sum("total_revenue_month").over(w).cast("decimal(32,2)").alias("total_revenue_ytd"),
        F.current_timestamp().alias("last_updated"),
    )


def hotels_per_city(current_hotels: DataFrame) -> DataFrame:
    """Hotels currently located in each city (exact city text)."""
    return current_hotels.groupBy("city").agg(F.count_distinct("hotel_id").alias("total_hotels"))


def unique_customers_approx(reconciled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per (day, city) with a fixed-size HyperLogLog++ sketch per group."""
    rows = reconciled.filter(F.col("city").isNotNull()).withColumn(
        "booking_date", F.to_date("created_at")
    )
    return rows.groupBy("booking_date", "city").agg(
        F.count(F.lit(1)).alias("exact_bookings"),
        F.approx_count_distinct("user_id", rsd).alias("approx_customers"),
    )


def presented(df: DataFrame, kind: str) -> DataFrame:
    """Presentation order of a gold table; apply only when showing or exporting rows.

    ``core``: day, then city. ``daily``: newest day first, then city. ``monthly``:
    city, then newest month first. Tables are stored unordered.
    """
    orders = {
        "core": [F.col("booking_date").asc(), F.col("city").asc()],
        "daily": [F.col("booking_date").desc(), F.col("city").asc()],
        "monthly": [F.col("city").asc(), F.col("metric_date").desc()],
    }
    return df.orderBy(*orders[kind])


# ---------------------------------------------------------------- jobs over stored feeds


def kpis_v2_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs from the booking snapshot (master-table enrichment, fan-out counted)."""
    return daily_kpis_v2(silver.silver_snapshot(spark, root))


def kpis_v2_reconciled(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs from the reconciled state: bookings, cancellations and revenue per city and day."""
    return daily_kpis_v2(silver.silver_reconciled(spark, root), one_row_per_booking=True)


def kpis_v1(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpis_v1(silver.silver_reconciled(spark, root))


def kpis_core(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpis_core(silver.silver_reconciled(spark, root))


def city_monthly_metrics(spark: SparkSession, root: str) -> DataFrame:
    return city_monthly(silver.silver_reconciled(spark, root))


def city_monthly_metrics_yearly(spark: SparkSession, root: str) -> DataFrame:
    return city_monthly(silver.silver_reconciled(spark, root), reset_yearly=True)


def city_hotel_counts(spark: SparkSession, root: str) -> DataFrame:
    return hotels_per_city(silver.hotel_dimension(spark, root))


def daily_unique_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return unique_customers_approx(silver.silver_reconciled(spark, root))
