"""Jobs over the full history of bookings: status periods, late versions, restated figures.

Silver keeps only the newest state of a booking. These jobs answer what came before it,
when it was known, and where the two silver definitions disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylake import config
from staylake.functions import rules
from staylake.functions.columns import arrival_asc, arrival_desc, count_where, seconds_between
from staylake.operators.latest import latest_per_key
from staylake.plans import silver
from staylake.schemas import VALID_STATUSES
from staylake.sources import feeds


def status_periods(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """The periods in which each booking held a status, from its versions and status events.

    A version gives its status at ``updated_at``, an event its type at ``event_ts``. Of
    several at one time a version wins over events, then the later arrival. Rows without a
    time or with an unknown status are left out, and so are bookings known from events
    alone. ``valid_to`` is NULL for the last period.
    """
    def rows(df: DataFrame, status: str, at: str, version: bool) -> DataFrame:
        known = F.col(status).isin(*VALID_STATUSES)
        return df.select("booking_id", F.when(known, F.col(at)).alias("valid_from"), F.col(status).alias("status"),
                         F.lit(version).alias("version"), "kafka_timestamp", "partition", "offset")

    # A version without a usable status keeps its row, since it makes the booking known.
    seen = rows(bookings, "status", "updated_at", True) \
        .unionByName(rows(events, "event_type", "event_ts", False).where("valid_from is not null"))
    winners = latest_per_key(seen, ["booking_id", "valid_from"], [F.col("version").desc(), *arrival_desc()])
    booking = Window.partitionBy("booking_id")
    in_time = booking.orderBy("valid_from")
    # At a time that both sides name the version wins, so versions are never hidden.
    changes = winners.withColumn("booked", F.max("version").over(booking)).where("booked and valid_from is not null") \
        .withColumn("before", F.lag("status").over(in_time)).where("before is null or before <> status")
    return changes.select("booking_id", "status", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def late_versions(bookings: DataFrame) -> DataFrame:
    """Per arrival day: booking versions, and those that arrived after a newer one of their booking.

    ``bookings`` holds each message once. A NULL update time counts as the lowest.
    ``max_behind_seconds`` is the largest gap of the day between a late version and the
    newest one that had arrived before it.
    """
    earlier = Window.partitionBy("booking_id").orderBy(*arrival_asc()).rowsBetween(Window.unboundedPreceding, -1)
    newest, own = F.max("updated_at").over(earlier), F.col("updated_at")
    rows = bookings.select(F.to_date("kafka_timestamp").alias("arrival_date"), "booking_id", "updated_at", newest.alias("newest")) \
        .withColumn("late", F.col("newest").isNotNull() & (own.isNull() | (own < F.col("newest"))))
    # One row per day and booking first, so that a day does not gather all its ids in one task.
    behind = F.when(F.col("late"), seconds_between(F.col("newest"), own))
    per_booking = rows.groupBy("arrival_date", "booking_id").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if("late").alias("late"), F.max(behind).alias("behind"))
    return per_booking.groupBy("arrival_date").agg(
        F.sum("versions").alias("versions"), F.sum("late").alias("late_versions"),
        F.count_if(F.col("late") > 0).alias("late_bookings"), F.max("behind").alias("max_behind_seconds"))


def restated_days(bookings: DataFrame, events: DataFrame, hotels: DataFrame, as_of: str) -> DataFrame:
    """Daily city figures that have changed since ``as_of``, as known then and as known now.

    Each message counts for the state now, and for the state then if it had arrived, so
    both states come from one pass over the feeds. Days after ``as_of`` are left out.
    """
    then = F.lit(as_of).cast("timestamp")

    def both(df: DataFrame) -> DataFrame:
        states = F.array(F.lit("now"), F.when(F.col("kafka_timestamp") <= then, F.lit("then")))
        return df.withColumn("state", F.explode(F.array_compact(states)))

    rows = silver.reconcile(*map(both, (bookings, events, hotels)), by=["state"]) \
        .withColumn("booking_date", F.to_date("created_at")).where(F.col("booking_date") <= F.to_date(then))
    of = lambda state, more=F.lit(True): (F.col("state") == state) & more
    cancelled, confirmed = (F.col("status") == s for s in ("cancelled", "confirmed"))
    revenue = lambda state: F.coalesce(F.sum(F.when(of(state, confirmed), F.col("price"))), F.lit(0)).cast("decimal(22,2)")
    figures = {"bookings": lambda s: count_where(of(s)), "cancelled": lambda s: count_where(of(s, cancelled)), "revenue": revenue}
    differs = [F.col(f"{name}_then") != F.col(f"{name}_now") for name in figures]
    return rows.groupBy("booking_date", "city") \
        .agg(*[value(s).alias(f"{name}_{s}") for name, value in figures.items() for s in ("then", "now")]) \
        .where(differs[0] | differs[1] | differs[2])


def disagreements(reconciled: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Bookings on which the reconciled state and the snapshot differ, and in what.

    The snapshot can hold a booking several times. NULL equals only NULL.
    """
    compared = ("status", "city", "star_rating")
    side = lambda df, name: df.select("booking_id", F.struct(*compared).alias(name))
    both = side(reconciled, "a").join(side(snapshot, "b"), "booking_id", "full")
    has_a, has_b = F.col("a").isNotNull(), F.col("b").isNotNull()
    found = both.groupBy("booking_id").agg(
        F.max("a.status").alias("reconciled_status"), F.max("b.status").alias("snapshot_status"),
        *[F.max(value).alias(name) for name, value in {"only_reconciled": ~has_b, "only_snapshot": ~has_a}.items()],
        (count_where(has_b) > 1).alias("repeated"),
        *[F.max(has_a & has_b & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).alias(c) for c in compared])
    names = ("only_reconciled", "only_snapshot", "repeated", *compared)
    listed: Column = F.array_sort(F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in names])))
    return found.select("booking_id", "reconciled_status", "snapshot_status", listed.alias("differences")) \
        .where(F.size("differences") > 0)


def as_booked(reconciled: DataFrame, hotels: DataFrame) -> DataFrame:
    """Give each booking the city and rating that its hotel had when the booking was made.

    A hotel version starts at its update time, or on arrival if it has none. The latest
    start up to ``created_at`` counts; of equal starts the last arrival.
    """
    versions = hotels.select("hotel_id", F.coalesce("updated_at", "kafka_timestamp").alias("start"), "city",
                             "star_rating", "kafka_timestamp", "partition", "offset")
    newest = latest_per_key(versions, ["hotel_id", "start"], arrival_desc())
    ends = F.lead("start").over(Window.partitionBy("hotel_id").orderBy("start"))
    periods = newest.select(F.col("hotel_id").alias("of"), F.col("start").alias("version_start"), ends.alias("ends"),
                            F.col("city").alias("city_then"), F.col("star_rating").alias("star_rating_then"))
    made = F.col("created_at")
    in_force = (F.col("hotel_id") == F.col("of")) & (F.col("version_start") <= made) & (F.col("ends").isNull() | (made < F.col("ends")))
    return reconciled.join(periods, in_force, "left").select(
        "booking_id", "hotel_id", "status", "price", "created_at", "city_then", "star_rating_then", "version_start",
        F.col("city").alias("city_now"), F.col("star_rating").alias("star_rating_now"))


def cancellations(reconciled: DataFrame, periods: DataFrame, as_of: str) -> DataFrame:
    """Share of each city's bookings not yet cancelled by age in days (product-limit estimate).

    ``periods`` are those of :func:`status_periods`. A booking leaves the group at risk
    when it is cancelled or, if it is not, at its age on ``as_of``.
    """
    now = F.lit(as_of).cast("timestamp")
    last = periods.where(F.col("valid_to").isNull() & (F.col("status") == "cancelled") & (F.col("valid_from") <= now)) \
        .select("booking_id", F.col("valid_from").alias("ended"))
    rows = reconciled.where(F.col("created_at") <= now).join(last, "booking_id", "left")
    gone = (F.col("status") == "cancelled") & F.col("ended").isNotNull()
    end = F.when(gone, F.col("ended")).otherwise(now)
    age = F.greatest(F.lit(0), F.floor(seconds_between(end, F.col("created_at")) / 86_400)).cast("int")
    # One row per city and age: as many as there are days.
    ages = rows.groupBy("city", age.alias("day")).agg(F.count(F.lit(1)).alias("left"), count_where(gone).alias("cancelled"))
    older = Window.partitionBy("city").orderBy(F.desc("day"))
    upto = Window.partitionBy("city").orderBy("day")
    at_risk = ages.withColumn("at_risk", F.sum("left").over(older)).where("cancelled > 0")
    # A product as a sum of logarithms; where nobody is left it is 0 from then on.
    stays = F.col("at_risk") - F.col("cancelled")
    none_left = F.max(stays == 0).over(upto)
    log = F.sum(F.when(stays > 0, F.log(stays / F.col("at_risk"))).otherwise(0.0)).over(upto)
    return at_risk.select("city", "day", "at_risk", "cancelled", F.when(none_left, 0.0).otherwise(F.exp(log)).alias("surviving"))


def fates(bookings: DataFrame, events: DataFrame, reconciled: DataFrame, rejects: DataFrame) -> DataFrame:
    """What became of every booking id on the feeds, why it was lost, and its messages.

    ``bookings`` and ``events`` are decoded messages, each once, accepted or not. The
    first that holds: in_kpis, no_city, rule_rejected, gate_rejected, no_booking.
    """
    gate = rules.booking_gate()
    usable = F.col("decoded") & F.col("booking_id").isNotNull()
    # The reasons are a few fixed names, so their set stays small for any booking.
    sent = bookings.where(usable).groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("booking_messages"), F.max(rules.passes(gate)).alias("accepted"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(rules.reasons(gate))))).alias("gate_reasons"))
    told = events.where(usable).groupBy("booking_id").agg(F.count(F.lit(1)).alias("event_messages"))
    kept = reconciled.select("booking_id", F.col("city").isNotNull().alias("has_city"))
    lost = rejects.select("booking_id", F.col("reasons").alias("rule_reasons"))
    rows = sent.join(told, "booking_id", "full").join(kept, "booking_id", "left").join(lost, "booking_id", "left")
    fate = F.when(F.col("has_city"), "in_kpis").when(F.col("has_city").isNotNull(), "no_city") \
        .when(F.col("rule_reasons").isNotNull(), "rule_rejected") \
        .when(F.col("accepted").isNotNull(), "gate_rejected").otherwise("no_booking")
    why = F.when(fate == "rule_rejected", F.col("rule_reasons")).when(fate == "gate_rejected", F.col("gate_reasons")) \
        .otherwise(F.array().cast("array<string>"))
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rows.select("booking_id", fate.alias("fate"), why.alias("reasons"), number("booking_messages"), number("event_messages"))


def forecast(reconciled: DataFrame, first_day: str, days: int = 28) -> DataFrame:
    """Expected bookings per city for ``days`` days from ``first_day``, from bookings of earlier days alone.

    A city's mean per day, scaled by how busy each weekday is over all cities.
    """
    start = F.lit(first_day).cast("date")
    per_day = reconciled.where(F.col("city").isNotNull()).groupBy("city", F.to_date("created_at").alias("booking_date")) \
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("booking_date") < start)
    span = per_day.agg(F.min("booking_date").alias("since"), F.sum("n").alias("total")) \
        .withColumn("span", F.datediff(start, "since"))
    level = per_day.groupBy("city").agg(F.sum("n").alias("n"))
    # Seven rows, and the one row of the span.
    weekday = per_day.groupBy(F.weekday("booking_date").alias("weekday")).agg(F.sum("n").alias("on_weekday"))
    past = span.select("*", F.explode(F.sequence("since", F.date_sub(start, 1))).alias("day")) \
        .groupBy("since", "span", "total", F.weekday("day").alias("weekday")).agg(F.count(F.lit(1)).alias("times"))
    busy = past.join(weekday, "weekday", "left").select(
        "weekday", "span", (F.coalesce("on_weekday", F.lit(0)) / F.col("times") / (F.col("total") / F.col("span"))).alias("factor"))
    ahead = level.withColumn("booking_date", F.explode(F.sequence(start, F.date_add(start, days - 1)))) \
        .withColumn("weekday", F.weekday("booking_date"))
    # A weekday that has not come yet counts as an average one.
    mean = F.col("n") / F.first("span", True).over(Window.partitionBy("city"))
    return ahead.join(F.broadcast(busy), "weekday", "left") \
        .select("city", "booking_date", (mean * F.coalesce("factor", F.lit(1.0))).alias("forecast"))


# ---------------------------------------------------------------- jobs over stored feeds


def booking_history(spark: SparkSession, root: str) -> DataFrame:
    """Status periods of every booking, without gaps or overlap."""
    config.prepare(spark)
    return status_periods(feeds.bronze(spark, root, feeds.BOOKINGS, distinct=False),
                          feeds.bronze(spark, root, feeds.EVENTS, distinct=False))


def bronze_late_versions(spark: SparkSession, root: str) -> DataFrame:
    """Booking versions that arrived after a newer one, per arrival day."""
    config.prepare(spark)
    return late_versions(feeds.bronze(spark, root, feeds.BOOKINGS))


def kpi_restatements(spark: SparkSession, root: str, as_of: str = "2025-06-30 23:59:59.999999") -> DataFrame:
    """Daily city figures that have changed since ``as_of``."""
    config.prepare(spark)
    return restated_days(*(feeds.bronze(spark, root, f, distinct=False) for f in feeds.FEEDS), as_of)


def silver_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Bookings that differ between the reconciled state and the snapshot."""
    return disagreements(silver.silver_reconciled(spark, root), silver.silver_snapshot(spark, root))


def silver_as_booked(spark: SparkSession, root: str) -> DataFrame:
    """Current bookings with their hotel's city and rating at booking time."""
    return as_booked(silver.silver_reconciled(spark, root), feeds.bronze(spark, root, feeds.HOTELS, distinct=False))


def cancellation_curve(spark: SparkSession, root: str, as_of: str = "2026-01-10 00:00:00") -> DataFrame:
    """Per city, the share of bookings not yet cancelled by age in days."""
    return cancellations(silver.silver_reconciled(spark, root), booking_history(spark, root), as_of)


def booking_fate(spark: SparkSession, root: str) -> DataFrame:
    """Where every booking id seen on the feeds ended up, and why."""
    config.prepare(spark)
    decoded = [feeds.decode(feeds.read_messages(spark, root, f), f).dropDuplicates(["partition", "offset"])
               for f in (feeds.BOOKINGS, feeds.EVENTS)]
    return fates(*decoded, silver.silver_reconciled(spark, root), silver.business_rule_rejects(spark, root))


def demand_forecast(spark: SparkSession, root: str, first_day: str = "2025-12-01") -> DataFrame:
    """Expected bookings per city on each of the next 28 days."""
    return forecast(silver.silver_reconciled(spark, root), first_day)
