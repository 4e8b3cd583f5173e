"""Alerts for bookings that are neither confirmed nor cancelled in time, kept while the feeds stream in.

Only two messages decide about a booking: its own first row and the first answer to it.
Both are kept as keyed logs. The clock is the latest broker time read so far. When it
moves, the bookings whose deadline it passed are found by deadline, so a batch reads
neither the whole state nor the bookings that still have time.

Messages need not be read in the order of their broker times. An alert is taken back only
if an answer from before its deadline is read after it was raised, so any split into
batches ends with the same alerts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import config
from staylake.functions.columns import arrival_asc, period
from staylake.operators.keyed_log import KeyedLog
from staylake.sources import feeds, tables
from staylake.streaming import ingest

ANSWERS = ("confirmed", "cancelled")
ALERT = "booking_id string, hotel_id string, first_arrival timestamp, deadline timestamp"


class Watch(NamedTuple):
    """State of one alert stream; ``due`` is the folder of deadlines by period."""

    first: KeyedLog
    answers: KeyedLog
    clock: KeyedLog
    alerts: KeyedLog
    due: str
    staging: str
    wait_hours: int
    grain: str


def watch(spark: SparkSession, base: str, wait_hours: int = 24, grain: str = "day", merge_every: int = 16) -> Watch:
    log = lambda name, key, schema, *order, **more: KeyedLog(
        spark, f"{base}/{name}", key, schema, order, merge_every=merge_every, **more)
    arrival = "kafka_timestamp timestamp, partition int, offset bigint"
    return Watch(log("first", "booking_id", f"booking_id string, hotel_id string, {arrival}", *arrival_asc()),
                 log("answers", "booking_id", "booking_id string, kafka_timestamp timestamp", F.asc("kafka_timestamp")),
                 log("clock", "name", "name string, micros bigint", F.desc("micros"), buckets=1),
                 log("alerts", "booking_id", f"{ALERT}, raised boolean"),
                 f"{base}/due", f"{base}/staging", wait_hours, grain)


def _became_due(state: Watch, batch: int, since: int | None, now: int) -> DataFrame:
    """Bookings with a deadline after ``since`` and up to ``now``, in microseconds; reads only their periods."""
    spark = state.first.spark
    schema = "booking_id string, deadline timestamp, due_period date, batch bigint"
    if not tables.exists(spark, state.due):
        return spark.createDataFrame([], schema).select("booking_id")
    time = lambda micros: F.timestamp_micros(F.lit(micros))
    found = spark.read.schema(schema).parquet(state.due) \
        .where((F.col("batch") <= batch) & (F.col("deadline") <= time(now)) & (F.col("due_period") <= period(time(now), state.grain)))
    if since is not None:
        found = found.where((F.col("deadline") > time(since)) & (F.col("due_period") >= period(time(since), state.grain)))
    return found.select("booking_id")


def alert_batch(bookings: DataFrame, events: DataFrame, batch: int, state: Watch) -> None:
    """Take in accepted booking and event rows, and raise the alerts that are due by now.

    Only changes are written: a new alert, or one that a message read late corrects or
    takes back. A batch that runs again writes the same changes.
    """
    answer = lambda status: F.coalesce(F.col(status).isin(*ANSWERS), F.lit(False)).alias("answer")
    arrival = ["kafka_timestamp", "partition", "offset"]
    rows = tables.stage(
        bookings.select("booking_id", "hotel_id", F.lit(True).alias("booked"), answer("status"), *arrival).unionByName(
            events.select("booking_id", F.lit(None).cast("string").alias("hotel_id"), F.lit(False).alias("booked"),
                          answer("event_type"), *arrival)), f"{state.staging}/rows-{batch}")
    booked = state.first.append(rows.where("booked").select("booking_id", "hotel_id", *arrival), batch)
    state.answers.append(rows.where("answer").select("booking_id", "kafka_timestamp"), batch)
    state.clock.append(rows.agg(F.lit("latest").alias("name"), F.max(F.unix_micros("kafka_timestamp")).alias("micros"))
                       .where("micros is not null"), batch)
    since, now = (next((r.micros for r in state.clock.newest(b).collect()), None) for b in (batch - 1, batch))
    if now is None:
        return

    deadline = F.col("kafka_timestamp") + F.make_dt_interval(hours=F.lit(state.wait_hours))
    own = booked.groupBy("booking_id").agg(F.min(deadline).alias("deadline"))
    tables.overwrite(own.withColumn("due_period", period(F.col("deadline"), state.grain)), f"{state.due}/batch={batch}", ["due_period"])
    keys = tables.stage(rows.select("booking_id").union(_became_due(state, batch, since, now)).distinct(), f"{state.staging}/keys-{batch}")

    answered = state.answers.newest(batch, keys).select("booking_id", F.col("kafka_timestamp").alias("answered"))
    due = state.first.newest(batch, keys).withColumn("deadline", deadline) \
        .where(F.col("deadline") <= F.timestamp_micros(F.lit(now))).join(answered, "booking_id", "left") \
        .select("booking_id", "hotel_id", F.col("kafka_timestamp").alias("first_arrival"), "deadline",
                F.coalesce(F.col("answered") > F.col("deadline"), F.lit(True)).alias("raised"))
    known = state.alerts.newest(batch - 1, keys).select("booking_id", _content().alias("known"))
    changed = due.join(known, "booking_id", "left") \
        .where(F.when(F.col("known").isNull(), F.col("raised")).otherwise(F.col("known") != _content()))
    state.alerts.append(changed.drop("known"), batch)
    for log in state[:4]:
        log.merge(batch)


def _content() -> Column:
    return F.struct("hotel_id", "first_arrival", "deadline", "raised")


def current_alerts(state: Watch) -> DataFrame:
    """All alerts that stand after the last finished batch."""
    return state.alerts.newest(max(0, state.clock.last_batch())).where("raised").drop("raised")


def run_alerts(spark: SparkSession, root: str, base: str, trigger: dict | None = None, max_files_per_trigger: int | None = None,
               wait_hours: int = 24, grain: str = "day") -> DataFrame:
    """Watch stored booking and event feeds until the available files are done; returns the alerts."""
    state = watch(spark, f"{base}/state", wait_hours, grain)
    watched = (feeds.BOOKINGS, feeds.EVENTS)
    bookings, events = (feeds.read_messages_stream(spark, root, f, max_files_per_trigger) for f in watched)

    def take(envelope: DataFrame, batch: int) -> None:
        accepted = [feeds.gate(feeds.decode(envelope.where(F.col("topic") == f.topic), f), f) for f in watched]
        alert_batch(*accepted, batch, state)

    query = bookings.unionByName(events).writeStream.queryName("unconfirmed_alerts").foreachBatch(take) \
        .option("checkpointLocation", f"{base}/checkpoints/alerts").trigger(**(trigger or ingest.FINITE_TRIGGER)).start()
    ingest.await_all([query])
    return current_alerts(state)


def unconfirmed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for every booking without a confirmation or cancellation within a day of its arrival.

    The stored feeds span years in few rows, so their deadlines lie in month periods.
    """
    config.prepare(spark)
    return run_alerts(spark, root, config.new_run_dir(spark, "unconfirmed_alerts"), grain="month")
