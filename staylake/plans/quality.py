"""Data quality checks on every layer, as Spark queries that return their findings.

A check returns the rows or counts that break it; an empty or all-passing report
means the data is fit. Severity 'warn' findings never fail a suite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import config
from staylake.functions.columns import count_where, seconds_between
from staylake.operators import checks
from staylake.plans import gold, silver
from staylake.schemas import VALID_STATUSES
from staylake.sources import feeds, tables

# Columns the booking snapshot declares required.
SNAPSHOT_REQUIRED = ["booking_id", "user_id", "hotel_id", "status", "price", "created_at",
                     "updated_at", "city", "last_updated_ts"]

# Row expressions declared on the daily KPI table, in their declared order and text.
KPI_EXPRESSIONS = [
    "total_bookings >= 0",
    "confirmed_bookings >= 0",
    "cancelled_bookings >= 0",
    "cancellation_rate BETWEEN 0 AND 100",
    "total_revenue >= 0",
    "avg_booking_price > 0",
    "avg_confirmed_price > 0",
    "confirmed_bookings + cancelled_bookings + pending_bookings = total_bookings",
    "confirmed_bookings <= total_bookings",
]


def _snapshot(spark, root):
    return silver.silver_snapshot(spark, root)


def _master(spark, root):
    return feeds.read_table(spark, root, "hotel_master")


def not_null_report(target: DataFrame, columns: list[str]) -> DataFrame:
    report = checks.evaluate(target, [checks.not_null(c, name=c) for c in columns])
    return report.select(
        F.col("rule").alias("column_name"), F.col("failing_rows").alias("null_rows"),
        F.col("element_count").alias("total_rows"), (F.col("failing_rows") == 0).alias("passed"),
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts in the snapshot's required columns; city is expected to fail."""
    return not_null_report(_snapshot(spark, root), SNAPSHOT_REQUIRED)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Values that must be unique but repeat: master hotel ids, snapshot booking ids."""
    config.prepare(spark)
    return checks.repeated_values(_master(spark, root), "hotel_id", "hotel_master.hotel_id") \
        .unionByName(checks.repeated_values(_snapshot(spark, root), "booking_id",
                                            "silver_snapshot.booking_id"))


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated composite keys in the daily KPI table and the snapshot."""
    config.prepare(spark)
    snap = _snapshot(spark, root).checkpoint()
    kpis = gold.daily_kpis_v2(snap)
    return checks.repeated_keys(kpis, [F.col("booking_date"), F.col("city")], "daily_kpis_v2") \
        .unionByName(checks.repeated_keys(snap, [F.col("booking_id")], "silver_snapshot"))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Bronze booking statuses outside the accepted set, with counts (NULL passes)."""
    config.prepare(spark)
    rows = feeds.bronze(spark, root, feeds.BOOKINGS)
    return (rows.filter(F.col("status").isNotNull() & ~F.col("status").isin(*VALID_STATUSES))
            .groupBy("status").agg(F.count(F.lit(1)).alias("rows")))


def _range_row(target: DataFrame, rule: str, failing) -> DataFrame:
    return target.agg(
        F.lit(rule).alias("rule"), count_where(failing).alias("failing_rows"),
        F.count(F.lit(1)).alias("checked_rows"),
    ).withColumn("passed", F.col("failing_rows") == 0)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Star ratings 1-5, positive prices, cancellation rates 0-100; NULL passes."""
    config.prepare(spark)
    stars = _range_row(_master(spark, root), "hotel_master.star_rating",
                       ~F.col("star_rating").between(1, 5))
    price = _range_row(_snapshot(spark, root), "silver_snapshot.price", ~(F.col("price") > 0))
    rate = _range_row(gold.kpis_v2_reconciled(spark, root),
                      "daily_kpis_v2_reconciled.cancellation_rate",
                      ~F.col("cancellation_rate").between(0, 100))
    return stars.unionByName(price).unionByName(rate)


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily KPI table where each declared expression is false."""
    config.prepare(spark)
    report = checks.evaluate(gold.kpis_v2_snapshot(spark, root),
                             [checks.expression(e) for e in KPI_EXPRESSIONS])
    return report.select(F.col("rule").alias("expression"), "failing_rows",
                         (F.col("failing_rows") == 0).alias("passed"))


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot hotel ids with no hotel master row, with their booking counts."""
    config.prepare(spark)
    return checks.orphans(_snapshot(spark, root), _master(spark, root), "hotel_id", "bookings")


def check_no_future(spark: SparkSession, root: str, as_of: str = "2025-12-01 00:00:00") -> DataFrame:
    """Warn on bookings created after ``as_of`` and KPI days after its date."""
    config.prepare(spark)
    clock = F.lit(as_of).cast("timestamp")
    created = _snapshot(spark, root).agg(
        F.lit("silver_snapshot.created_at").alias("target"),
        count_where(F.col("created_at") > clock).alias("failing_rows"))
    days = gold.kpis_v2_snapshot(spark, root).agg(
        F.lit("daily_kpis_v2.booking_date").alias("target"),
        count_where(F.col("booking_date") > F.to_date(clock)).alias("failing_rows"))
    return created.unionByName(days).withColumn("severity", F.lit("warn"))


def check_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPI rows with negative revenue; zero passes."""
    config.prepare(spark)
    return (gold.kpis_v2_snapshot(spark, root).filter(F.col("total_revenue") < 0)
            .select("booking_date", "city", "total_revenue"))


def date_gaps(kpis: DataFrame, start: str, end: str, as_of: str) -> DataFrame:
    """Days from ``start`` to min(end, as_of) with no KPI row in any city.

    The spine comes from the parameters (one row per day of the range), and the
    KPI days are reduced to their distinct values before the anti-join.
    """
    spark = kpis.sparkSession
    last = min(dt.date.fromisoformat(end), dt.date.fromisoformat(as_of[:10]))
    first = dt.date.fromisoformat(start)
    n_days = (last - first).days + 1
    spine = spark.range(max(n_days, 0)).select(
        F.date_add(F.lit(first.isoformat()).cast("date"), F.col("id").cast("int")).alias("expected_date")
    )
    present = kpis.select(F.col("booking_date").alias("expected_date")) \
        .filter(F.col("expected_date").isNotNull()).distinct()
    return spine.join(present, "expected_date", "left_anti")


def check_date_gaps(spark: SparkSession, root: str, start_date: str = "2025-01-01",
                    end_date: str = "2025-12-31", as_of: str = "2026-01-10") -> DataFrame:
    config.prepare(spark)
    return date_gaps(gold.kpis_v2_snapshot(spark, root), start_date, end_date, as_of)


def freshness(tables_by_name: dict[str, DataFrame], as_of: str,
              warn_after: float = 3600, error_after: float = 86400) -> DataFrame:
    clock = F.lit(as_of).cast("timestamp")
    parts = None
    for name, df in tables_by_name.items():
        row = df.agg(F.lit(name).alias("table_name"), F.max("kafka_timestamp").alias("newest"))
        parts = row if parts is None else parts.unionByName(row)
    age = seconds_between(clock, F.col("newest"))
    return parts.select(
        "table_name", "newest", age.alias("age_seconds"),
        F.when(F.col("newest").isNull() | (age > error_after), "error")
        .when(age > warn_after, "warn").otherwise("pass").alias("status"),
    )


def check_freshness(spark: SparkSession, root: str, as_of: str = "2026-01-10 12:00:00") -> DataFrame:
    """Age of each bronze table's newest row: warn after 1 hour, error after 24 hours."""
    config.prepare(spark)
    return freshness({f.name: feeds.bronze(spark, root, f, distinct=False) for f in feeds.FEEDS}, as_of)


def kpi_rules(as_of: str = "2026-01-10") -> list[checks.Rule]:
    return [
        checks.not_null("booking_date"),
        checks.not_null("city"),
        checks.not_null("total_bookings"),
        checks.unique("booking_date", "city"),
        *[checks.expression(e) for e in KPI_EXPRESSIONS],
        checks.Rule("booking_date <= as_of",
                    F.col("booking_date") > F.lit(as_of).cast("date"), severity="warn"),
    ]


def silver_rules() -> list[checks.Rule]:
    return [
        checks.not_null("booking_id"),
        checks.not_null("user_id"),
        checks.not_null("hotel_id"),
        checks.in_set("status", VALID_STATUSES),
        checks.greater_than("price", 0),
    ]


def check_suite(spark: SparkSession, root: str, as_of: str = "2026-01-10") -> DataFrame:
    """Named KPI rules with severities, each result and the suite's overall success."""
    config.prepare(spark)
    report = checks.with_success(checks.evaluate(gold.kpis_v2_snapshot(spark, root), kpi_rules(as_of)))
    return report.select("rule", "severity", "failing_rows", "success", "suite_success")


def check_silver_suite(spark: SparkSession, root: str) -> DataFrame:
    """The five-rule silver expectation suite over the snapshot."""
    config.prepare(spark)
    report = checks.with_success(checks.evaluate(_snapshot(spark, root), silver_rules()))
    return report.select("rule", F.col("failing_rows").alias("unexpected_count"),
                         "element_count", "success", "suite_success")


def layer_suites(spark: SparkSession, root: str, as_of: str = "2026-01-10"):
    """(layer, [(target, rules)]) in validation order: bronze, silver, gold."""
    bookings = feeds.bronze(spark, root, feeds.BOOKINGS)
    master = _master(spark, root)
    bronze = [
        (bookings, [checks.not_null("booking_id", "bookings.not_null:booking_id"),
                    checks.not_null("price", "bookings.not_null:price")]),
        (master, [checks.not_null("hotel_id", "hotel_master.not_null:hotel_id"),
                  checks.unique("hotel_id", name="hotel_master.unique:hotel_id"),
                  checks.not_null("city", "hotel_master.not_null:city")]),
    ]
    return [
        ("bronze", bronze),
        ("silver", [(_snapshot(spark, root), silver_rules())]),
        ("gold", [(gold.kpis_v2_snapshot(spark, root), kpi_rules(as_of))]),
    ]


def validate_layers(spark: SparkSession, suites, results_path: str | None = None) -> DataFrame:
    """Run layer suites in order, stop after the first failing layer, append results.

    Each layer's report is a handful of rows; it is materialised to decide whether
    the next layer runs, and appended with the run time to ``results_path``.
    """
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    collected = []
    for layer, parts in suites:
        report = None
        for target, rules in parts:
            r = checks.evaluate(target, rules)
            report = r if report is None else report.unionByName(r)
        report = report.select(
            F.lit(layer).alias("layer"), "rule", "severity", "failing_rows",
            (F.col("failing_rows") == 0).alias("success"),
        )
        rows = report.collect()
        collected.extend(rows)
        frame = spark.createDataFrame(rows, report.schema)
        if results_path:
            tables.append(frame.withColumn("run_at", F.lit(run_at).cast("timestamp")), results_path)
        if any(r["severity"] == "error" and not r["success"] for r in rows):
            break
    schema = "layer string, rule string, severity string, failing_rows bigint, success boolean"
    return spark.createDataFrame(collected, schema).select("layer", "rule", "failing_rows", "success")


def check_layers(spark: SparkSession, root: str) -> DataFrame:
    """Validate bronze, silver, gold in order; stop at the first failing layer."""
    config.prepare(spark)
    results = config.new_run_dir(spark, "quality_results")
    return validate_layers(spark, layer_suites(spark, root), results)


def model_suites(spark: SparkSession, root: str, as_of: str = "2026-01-10"):
    """The declared data tests of the source, silver and both gold models.

    Silver and gold are computed once and checkpointed to the shared folder, since
    several rules read them.
    """
    bookings = feeds.bronze(spark, root, feeds.BOOKINGS)
    master = _master(spark, root)
    snap = _snapshot(spark, root).checkpoint()
    reconciled = silver.silver_reconciled(spark, root).checkpoint()
    v1 = gold.daily_kpis_v1(reconciled).checkpoint()
    v2 = gold.daily_kpis_v2(snap).checkpoint()
    clock = F.lit(as_of).cast("timestamp")
    nn = checks.not_null
    ex = checks.expression
    return [
        ("source:bookings_raw", bookings, [nn("booking_id"), nn("price")]),
        ("source:hotels", master, [checks.unique("hotel_id"), nn("hotel_id"), nn("city")]),
        ("silver_booking_state", snap, [
            checks.unique("booking_id"), nn("booking_id"), nn("user_id"), nn("hotel_id"),
            nn("status"), checks.in_set("status", VALID_STATUSES, "accepted_values:status"),
            nn("price"), ex("price > 0"), nn("created_at"), nn("updated_at"), nn("city"),
            ex("star_rating BETWEEN 1 AND 5"), nn("last_updated_ts"),
            checks.unique("booking_id", name="unique_combination:booking_id"),
            ex("created_at <= updated_at"),
            checks.Rule("created_at <= as_of", F.col("created_at") > clock, severity="warn"),
        ]),
        ("source:silver_bookings", reconciled, [
            nn("booking_id"), checks.unique("booking_id"),
            checks.in_set("status", VALID_STATUSES, "accepted_values:status")]),
        ("gold_daily_kpis", v1, [
            nn("booking_date"), nn("city"), nn("total_bookings"), ex("total_bookings >= 0"),
            nn("confirmed_bookings"), ex("confirmed_bookings >= 0"), nn("cancelled_bookings"),
            ex("cancelled_bookings >= 0"),
            checks.between("cancellation_rate", 0, 100, "accepted_range:cancellation_rate"),
            nn("total_revenue"), ex("total_revenue >= 0"), ex("avg_booking_price > 0"),
            checks.between("avg_star_rating", 1, 5, "accepted_range:avg_star_rating"),
            checks.unique("booking_date", "city", name="unique_combination:booking_date,city"),
        ]),
        ("gold_daily_kpis_v2", v2, [
            nn("booking_date"), nn("city"), nn("total_bookings"), ex("total_bookings >= 0"),
            nn("confirmed_bookings"), ex("confirmed_bookings >= 0"), nn("cancelled_bookings"),
            ex("cancelled_bookings >= 0"),
            ex("cancellation_rate BETWEEN 0 AND 100", severity="warn"),
            nn("total_revenue"), ex("total_revenue >= 0"), ex("avg_booking_price > 0"),
            nn("unique_customers"), ex("unique_customers > 0"),
            checks.unique("booking_date", "city", name="unique_combination:booking_date,city"),
            ex("confirmed_bookings + cancelled_bookings + pending_bookings = total_bookings"),
            ex("confirmed_bookings <= total_bookings"),
            checks.Rule("booking_date <= as_of",
                        F.col("booking_date") > F.lit(as_of).cast("date"), severity="warn"),
        ]),
    ]


def check_model_suites(spark: SparkSession, root: str, as_of: str = "2026-01-10") -> DataFrame:
    """All 57 declared data tests on sources, silver and both gold models, with severities.

    Rules of one model share a single aggregate over it; the relationship test
    pre-aggregates child keys before its anti-join.
    """
    config.prepare(spark)
    report = None
    suites = model_suites(spark, root, as_of)
    for model, target, rules in suites:
        r = checks.evaluate(target, rules).select(F.lit(model).alias("model"), "rule", "severity",
                                                  "failing_rows")
        report = r if report is None else report.unionByName(r)
    snap = next(target for model, target, _ in suites if model == "silver_booking_state")
    orphans = checks.orphans(snap, _master(spark, root), "hotel_id", "bookings")
    relationship = orphans.agg(
        F.lit("silver_booking_state").alias("model"), F.lit("relationships:hotel_id").alias("rule"),
        F.lit("error").alias("severity"),
        F.coalesce(F.sum("bookings"), F.lit(0)).cast("bigint").alias("failing_rows"))
    return report.unionByName(relationship).withColumn("success", F.col("failing_rows") == 0)


def master_drift(master: DataFrame, current_hotels: DataFrame) -> DataFrame:
    """Hotels whose master rows disagree with the last-arrived feed version.

    One row per hotel_id present in either source with at least one finding:
    'missing_in_master', 'missing_in_feed', 'duplicated_in_master' (more than one
    master row), 'city' (a master city differs from the feed city, exact text) or
    'star_rating' (a master rating differs). Master values are reduced per hotel
    first, so the outer join sees one row per hotel on each side.
    """
    m = master.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("master_rows"),
        F.array_sort(F.collect_set("city")).alias("master_cities"),
        F.array_sort(F.collect_set("star_rating")).alias("master_ratings"),
        F.count_if(F.col("city").isNull()).alias("_null_cities"),
        F.count_if(F.col("star_rating").isNull()).alias("_null_ratings"),
    )
    f = current_hotels.select("hotel_id", F.col("city").alias("feed_city"),
                              F.col("star_rating").alias("feed_star_rating"), F.lit(True).alias("_in_feed"))
    j = m.join(f, "hotel_id", "full_outer")
    in_master = F.col("master_rows").isNotNull()
    in_feed = F.coalesce(F.col("_in_feed"), F.lit(False))
    city_differs = in_master & in_feed & (
        (F.size(F.array_remove("master_cities", F.col("feed_city"))) > 0) | (F.col("_null_cities") > 0))
    rating_differs = in_master & in_feed & (
        (F.size(F.array_remove("master_ratings", F.col("feed_star_rating"))) > 0)
        | (F.col("_null_ratings") > 0))
    findings = F.array_compact(F.array(
        F.when(~in_master, F.lit("missing_in_master")),
        F.when(~in_feed, F.lit("missing_in_feed")),
        F.when(F.col("master_rows") > 1, F.lit("duplicated_in_master")),
        F.when(city_differs, F.lit("city")),
        F.when(rating_differs, F.lit("star_rating")),
    ))
    return j.select(
        "hotel_id", F.coalesce("master_rows", F.lit(0)).cast("bigint").alias("master_rows"),
        "master_cities", "master_ratings", "feed_city", "feed_star_rating",
        F.array_sort(findings).alias("findings"),
    ).filter(F.size("findings") > 0)


def hotel_master_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where the hotel master table and the hotel feed disagree, per hotel."""
    config.prepare(spark)
    return master_drift(_master(spark, root), silver.hotel_dimension(spark, root))
