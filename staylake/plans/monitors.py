"""Data monitors: volume, rejection, duplication, lag and failure signals as Spark queries.

Each monitor reads the layer tables, the job-run log or the scraped metric
samples and returns the series an alert rule evaluates, with the breach flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import config
from staylake.functions.columns import epoch_window_start, seconds_between
from staylake.operators import series
from staylake.plans import gold, silver
from staylake.sources import feeds

# Upper bounds (seconds) of the job-duration histogram buckets.
DURATION_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                   float("inf")]


def classified(spark: SparkSession, root: str, feed: feeds.Feed) -> DataFrame:
    """Every distinct message of a feed with its broker time and whether bronze accepts it."""
    decoded = feeds.decode(feeds.read_messages(spark, root, feed), feed)
    return decoded.select(
        "topic", "partition", "offset", "kafka_timestamp",
        feeds.accept(feed).alias("accepted"),
    ).dropDuplicates(["partition", "offset"])


def _all_classified(spark, root) -> DataFrame:
    parts = [classified(spark, root, f) for f in feeds.FEEDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per layer and table: feed messages, bronze, silver and gold."""
    config.prepare(spark)
    out = None
    for f in feeds.FEEDS:
        c = classified(spark, root, f).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if("accepted").alias("accepted"))
        rows = c.select(F.inline(F.array(
            F.struct(F.lit("source").alias("layer"), F.lit(f.topic).alias("table_name"),
                     F.col("messages").alias("row_count")),
            F.struct(F.lit("bronze").alias("layer"), F.lit(f.name).alias("table_name"),
                     F.col("accepted").alias("row_count")),
        )))
        out = rows if out is None else out.unionByName(rows)
    # Gold has a row for each day and known city of silver, so one grouping counts both.
    groups = silver.silver_reconciled(spark, root).groupBy(F.to_date("created_at"), "city").count()
    counts = groups.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("bookings"),
                        F.count_if(F.col("city").isNotNull()).alias("kpis"))
    return out.unionByName(counts.select(F.inline(F.array(
        F.struct(F.lit("silver").alias("layer"), F.lit("bookings").alias("table_name"),
                 F.col("bookings").alias("row_count")),
        F.struct(F.lit("gold").alias("layer"), F.lit("daily_kpis").alias("table_name"),
                 F.col("kpis").alias("row_count")),
    ))))


def rejection_rate(spark: SparkSession, root: str, window_seconds: int = 300,
                   max_ratio: float = 0.05) -> DataFrame:
    """Rejected against accepted messages per feed in epoch-aligned 5-minute windows."""
    config.prepare(spark)
    msgs = _all_classified(spark, root)
    agg = msgs.groupBy("topic", epoch_window_start(F.col("kafka_timestamp"), window_seconds)
                       .alias("window_start")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    return agg.select(
        "topic", "window_start", "accepted", "rejected",
        F.try_divide(F.col("rejected").cast("double"), F.col("accepted")).alias("rejection_rate"),
        (F.col("rejected") > F.col("accepted") * F.lit(max_ratio)).alias("breach"),
    )


def _accepted(spark, root) -> DataFrame:
    return _all_classified(spark, root).filter("accepted")


def low_volume(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Accepted rows per feed and UTC hour, empty hours included, flagged below ``threshold``.

    The hour spine spans each feed's first to last accepted hour; its size grows
    with the time range, not with the number of rows.
    """
    config.prepare(spark)
    rows = _accepted(spark, root).withColumn("hour_start", F.date_trunc("hour", "kafka_timestamp"))
    counts = rows.groupBy("topic", "hour_start").agg(F.count(F.lit(1)).alias("accepted"))
    spine = counts.groupBy("topic").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")) \
        .select("topic", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return spine.join(counts, ["topic", "hour_start"], "left").select(
        "topic", "hour_start", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
    ).withColumn("low", F.col("accepted") < threshold)


def row_count_anomaly(spark: SparkSession, root: str, max_change: float = 0.5) -> DataFrame:
    """Daily accepted rows per feed against the previous calendar day (0 when absent)."""
    config.prepare(spark)
    daily = _accepted(spark, root).groupBy("topic", F.to_date("kafka_timestamp").alias("day")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    prev = daily.select("topic", F.date_add("day", 1).alias("day"), F.col("rows").alias("prev_rows"))
    joined = daily.join(prev, ["topic", "day"], "left").withColumn(
        "prev_rows", F.coalesce("prev_rows", F.lit(0)).cast("bigint"))
    ratio = F.abs(F.col("rows") - F.col("prev_rows")) / F.col("rows")
    return joined.select("topic", "day", "rows", "prev_rows", ratio.alias("change_ratio"),
                         (ratio > max_change).alias("anomaly"))


def duplicate_volume(spark: SparkSession, root: str, max_duplicates: int = 100) -> DataFrame:
    """Rows against distinct version keys per bronze table (NULLs compare equal)."""
    config.prepare(spark)
    out = None
    for f in feeds.FEEDS:
        per_key = feeds.bronze(spark, root, f).groupBy(*f.version_key).agg(F.count(F.lit(1)).alias("n"))
        row = per_key.agg(F.lit(f.name).alias("table_name"), F.sum("n").cast("bigint").alias("rows"),
                          F.count(F.lit(1)).alias("distinct_keys"))
        out = row if out is None else out.unionByName(row)
    out = out.withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    dup = F.col("rows") - F.col("distinct_keys")
    return out.select("table_name", "rows", "distinct_keys", dup.alias("duplicates"),
                      (dup > max_duplicates).alias("breach"))


def _samples(spark, root, *metrics) -> DataFrame:
    s = feeds.read_table(spark, root, "metric_samples")
    return s.filter(F.col("metric").isin(*metrics))


def _runs(spark, root) -> DataFrame:
    """Job runs, each run_id once (a run logged twice repeats its row exactly)."""
    return feeds.read_table(spark, root, "job_runs").dropDuplicates(["run_id"])


def lag_and_staleness(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00",
                      lag_limit: float = 3600, stale_limit: float = 7200,
                      success_limit: float = 3600) -> DataFrame:
    """Pipeline lag, data staleness and time since last success at ``as_of``, with thresholds."""
    config.prepare(spark)
    clock = F.lit(as_of).cast("timestamp")
    s = _samples(spark, root, "pipeline_lag_seconds", "data_last_updated_timestamp_seconds") \
        .filter((F.col("ts") <= clock) & ~F.isnan("value"))
    latest = s.groupBy("metric", F.col("labels.instance").alias("instance"),
                       F.when(F.col("metric") == "pipeline_lag_seconds", F.col("labels.layer"))
                       .otherwise(F.col("labels.table")).alias("subject")) \
        .agg(F.max_by("value", F.struct("ts", "value")).alias("value"))
    clock_s = F.unix_micros(clock) / F.lit(1_000_000.0)
    metric_rows = latest.select(
        "instance",
        F.when(F.col("metric") == "pipeline_lag_seconds", "pipeline_lag").otherwise("staleness").alias("signal"),
        "subject",
        F.when(F.col("metric") == "pipeline_lag_seconds", F.col("value"))
        .otherwise(clock_s - F.col("value")).alias("value"),
        F.when(F.col("metric") == "pipeline_lag_seconds", F.lit(float(lag_limit)))
        .otherwise(F.lit(float(stale_limit))).alias("threshold"),
    )
    runs = _runs(spark, root).filter((F.col("status") == "success") & (F.col("ended_at") <= clock))
    success = runs.groupBy(F.col("cluster").alias("instance"), F.col("job").alias("subject")).agg(
        F.max("ended_at").alias("last_ok")).select(
        "instance", F.lit("since_success").alias("signal"), "subject",
        seconds_between(clock, F.col("last_ok")).alias("value"), F.lit(float(success_limit)).alias("threshold"))
    both = metric_rows.unionByName(success)
    return both.withColumn("breach", F.col("value") > F.col("threshold"))


def _dedup_samples(s: DataFrame, keys: list[str]) -> DataFrame:
    """One sample per (series, ts); a repeated scrape keeps its largest value."""
    return s.groupBy(*keys, "ts").agg(F.max("value").alias("value"))


def offset_lag(spark: SparkSession, root: str, limit: float = 100_000, hold_seconds: float = 600) -> DataFrame:
    """Consumer backlog per topic partition and the sustained periods above ``limit``."""
    config.prepare(spark)
    keys = ["instance", "topic", "partition"]
    s = _samples(spark, root, "kafka_consumer_lag_records").select(
        "ts", "value", F.col("labels.instance").alias("instance"), F.col("labels.topic").alias("topic"),
        F.col("labels.partition").alias("partition"))
    s = _dedup_samples(s, keys)
    over = ~F.isnan("value") & (F.col("value") > limit)
    eps = series.breach_episodes(s, keys, "ts", "value", over, hold_seconds)
    fired = eps.filter(F.col("fired_at").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fired_episodes"))
    summary = s.groupBy(*keys).agg(
        F.max(F.when(~F.isnan("value"), F.col("value"))).alias("max_backlog"),
        F.max_by("value", "ts").alias("last_value"))
    return summary.join(fired, keys, "left").select(
        *keys, "max_backlog", F.coalesce("fired_episodes", F.lit(0)).cast("bigint").alias("fired_episodes"),
        "last_value")


def sustained_breach(spark: SparkSession, root: str, threshold: float = 3600,
                     hold_seconds: float = 300) -> DataFrame:
    """Alert episodes of pipeline lag that stay above ``threshold`` for the hold time."""
    config.prepare(spark)
    keys = ["instance", "layer"]
    s = _samples(spark, root, "pipeline_lag_seconds").select(
        "ts", "value", F.col("labels.instance").alias("instance"), F.col("labels.layer").alias("layer"))
    s = _dedup_samples(s, keys)
    over = ~F.isnan("value") & (F.col("value") > threshold)
    eps = series.breach_episodes(s, keys, "ts", "value", over, hold_seconds)
    return eps.filter(F.col("fired_at").isNotNull()).select(
        *keys, "breach_start", "breach_end", "fired_at", "peak")


def counter_increase(spark: SparkSession, root: str, window_seconds: int = 300) -> DataFrame:
    """Per-window increases of scraped counters; a drop means the process restarted from zero."""
    config.prepare(spark)
    s = _samples(spark, root, "pipeline_records_processed_total", "pipeline_records_rejected_total") \
        .filter(~F.isnan("value"))
    s = s.groupBy("metric", "labels", "ts").agg(F.max("value").alias("value"))
    s = series.with_previous(s, ["metric", "labels"], "ts", "value")
    delta = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")) \
        .otherwise(F.col("value"))
    d = s.filter(F.col("prev_value").isNotNull()).withColumn("delta", delta)
    out = d.groupBy(
        "metric", F.col("labels.instance").alias("instance"), F.col("labels.layer").alias("layer"),
        F.col("labels.table").alias("table_name"), F.col("labels.reason").alias("reason"),
        epoch_window_start(F.col("ts"), window_seconds).alias("window_start"),
    ).agg(F.sum("delta").alias("increase"))
    return out.withColumn("per_second", F.col("increase") / F.lit(float(window_seconds)))


def failure_rates(spark: SparkSession, root: str, window_seconds: int = 300) -> DataFrame:
    """Failed or timed-out runs per cluster, 5-minute window and error kind."""
    config.prepare(spark)
    runs = _runs(spark, root).filter(F.col("status").isin("failed", "timeout"))
    at = F.coalesce("ended_at", "started_at")
    return runs.groupBy("cluster", epoch_window_start(at, window_seconds).alias("window_start"),
                        "error_kind").agg(F.count(F.lit(1)).alias("failures"))


def run_durations(spark: SparkSession, root: str, bounds: list[float] | None = None) -> DataFrame:
    """Cumulative histogram of run durations per layer and job, with count and sum."""
    config.prepare(spark)
    bounds = bounds or DURATION_BOUNDS
    runs = _runs(spark, root).filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    d = seconds_between(F.col("ended_at"), F.col("started_at"))
    agg = runs.withColumn("d", d).groupBy("layer", "job").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("d").alias("sum_seconds"),
        *[F.count_if(F.col("d") <= F.lit(b)).alias(f"_le{i}") for i, b in enumerate(bounds)])
    buckets = F.array(*[F.struct(F.lit(b).alias("le"), F.col(f"_le{i}").alias("bucket_count"))
                        for i, b in enumerate(bounds)])
    return agg.select("layer", "job", F.inline(buckets), "runs", "sum_seconds") \
        .select("layer", "job", "le", "bucket_count", "runs", "sum_seconds")


def rejections_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per layer, source and reason: unusable messages and rule rejects."""
    config.prepare(spark)
    q = None
    for f in feeds.FEEDS:
        part = feeds.quarantine(spark, root, f)
        q = part if q is None else q.unionByName(part)
    bronze = q.select(F.lit("bronze").alias("layer"), F.col("topic").alias("source"),
                      F.explode("reasons").alias("reason"))
    rejects = silver.rule_rejects(feeds.bronze(spark, root, feeds.BOOKINGS),
                                  feeds.bronze(spark, root, feeds.EVENTS))
    silver_r = rejects.select(F.lit("silver").alias("layer"), F.lit("bookings").alias("source"),
                              F.explode("reasons").alias("reason"))
    return bronze.unionByName(silver_r).groupBy("layer", "source", "reason").agg(
        F.count(F.lit(1)).alias("rejected"))
