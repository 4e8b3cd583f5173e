"""Keyed JSON feeds: decode, gate and quarantine broker messages, batch or stream.

A feed is a topic whose messages carry a UTF-8 entity id as key and a JSON object
as value. The same column expressions serve a batch read of stored messages, a
file stream of them, or a live broker subscription, so batch and stream agree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake import schemas
from staylake.functions import rules
from staylake.sources import tables
from staylake.operators.sequence import number_within


@dataclass(frozen=True)
class Feed:
    """One keyed feed: its topic, stored-message table, payload schema and bronze gate."""

    name: str  # bronze table name
    topic: str
    messages: str  # table of delivered messages
    payload: T.StructType
    gate: Callable[[], list[tuple[str, Column]]]
    version_key: tuple[str, ...]  # columns identifying one version of an entity


BOOKINGS = Feed("bookings", "bookings_raw", "booking_messages", schemas.BOOKING,
                rules.booking_gate, ("booking_id", "updated_at"))
EVENTS = Feed("events", "booking_events_raw", "booking_event_messages", schemas.EVENT,
              rules.event_gate, ("booking_id", "event_type", "event_ts"))
HOTELS = Feed("hotels", "hotels_raw", "hotel_messages", schemas.HOTEL,
              rules.hotel_gate, ("hotel_id", "updated_at"))
FEEDS = (BOOKINGS, EVENTS, HOTELS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one stored table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a scan on ``keys`` when it has far fewer splits than the cluster has cores.

    Large inputs already arrive in many splits and are left alone. A small input
    stored as one row group would otherwise be decoded by a single task; the hash
    on (partition, offset) also groups copies of a message, so the bronze dedup
    reuses this partitioning instead of shuffling again.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores, *keys)
    return df


def read_messages(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Batch scan of a feed's delivered messages (the broker envelope)."""
    scan = spark.read.schema(schemas.ENVELOPE).parquet(table_path(root, feed.messages))
    return spread(scan, ["partition", "offset"])


def read_messages_stream(spark: SparkSession, root: str, feed: Feed,
                         max_files_per_trigger: int | None = None,
                         max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stored messages as a file stream, the offline stand-in for a topic subscription.

    A micro-batch takes files up to ``max_bytes_per_trigger``, at least one, or a fixed
    number of files when ``max_files_per_trigger`` is given.

    The stream watches ``root`` for files and folders of part files named after the
    feed's message table (``booking_messages.parquet``, ``booking_messages-0001.parquet``, ...).
    """
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{feed.messages}*.parquet")


def subscribe(spark: SparkSession, bootstrap_servers: str, feed: Feed,
              max_offsets_per_trigger: int = 10_000) -> DataFrame:
    """Live subscription from the earliest offset, tolerating lost data.

    Needs the Kafka connector on the classpath; batches hold at most
    ``max_offsets_per_trigger`` offsets.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", feed.topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
        .select(*[f.name for f in schemas.ENVELOPE.fields])
    )


def value_text() -> Column:
    return F.col("value").cast("string")


def is_json(text: Column) -> Column:
    """True when ``text`` is one JSON value with nothing after it; False for NULL.

    Set in brackets, one value is an array of length 1, while text after it breaks the
    array. Repeated keys are allowed.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object; False for NULL, empty, broken or non-object JSON."""
    return is_json(text) & F.btrim(text, F.lit(" \t\r\n")).startswith("{")


def decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Envelope → key text, typed payload fields, lineage, and a ``decoded`` flag.

    Each payload field takes its declared type and is NULL when absent, null or not
    convertible; other fields of the same message are kept. Times without a zone
    are read as UTC.
    """
    text = value_text()
    payload = F.from_json(text, feed.payload)
    return messages.select(
        F.col("key").cast("string").alias("key"),
        *[payload[f.name].alias(f.name) for f in feed.payload.fields],
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.current_timestamp().alias("processing_ts"),
        is_json_object(text).alias("decoded"),
        text.alias("raw_value"),
    )


def bronze_columns(feed: Feed) -> list[str]:
    return ["key", *[f.name for f in feed.payload.fields], *schemas.LINEAGE]


def bronze_schema(feed: Feed) -> T.StructType:
    """Schema of a feed's bronze table: key, payload fields, lineage."""
    lineage = [
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("processing_ts", T.TimestampType()),
    ]
    return T.StructType([T.StructField("key", T.StringType()), *feed.payload.fields, *lineage])


def accept(feed: Feed) -> Column:
    """True for messages bronze keeps.

    The message must be one JSON object (``from_json`` alone would also take one that
    other text follows) and pass the feed's gate.
    """
    return F.col("decoded") & rules.passes(feed.gate())


def gate(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Rows of a decoded frame that pass the feed's gate, with the bronze columns."""
    return decoded.filter(accept(feed)).select(*bronze_columns(feed))


def bronze(spark: SparkSession, root: str, feed: Feed, where: Column | None = None,
           distinct: bool = True) -> DataFrame:
    """Batch equivalent of the feed's ingest stream: accepted rows, one per (partition, offset).

    ``where`` filters the envelope (for example on broker time) and reaches the
    Parquet scan. Copies of a message are identical, so the dedup keeps any one;
    the gate runs first so that only accepted rows are shuffled. Consumers that
    keep only the newest version per key pass ``distinct=False``: copies tie and
    collapse there anyway, which saves a full shuffle of the feed.
    """
    messages = read_messages(spark, root, feed)
    if where is not None:
        messages = messages.filter(where)
    accepted = gate(decode(messages, feed), feed)
    return accepted.dropDuplicates(["partition", "offset"]) if distinct else accepted


def quarantine_rows(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Messages bronze cannot use, with their raw text and sorted reasons."""
    reason_list = F.when(~F.col("decoded"), F.array(F.lit("unparseable"))).otherwise(
        rules.reasons(feed.gate())
    )
    return decoded.filter(~accept(feed)).select(
        "topic", "partition", "offset", "kafka_timestamp", "raw_value",
        reason_list.alias("reasons"),
    )


def quarantine(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    rows = quarantine_rows(decode(read_messages(spark, root, feed), feed), feed)
    return rows.dropDuplicates(["topic", "partition", "offset"])


def batch_scan(messages: DataFrame) -> DataFrame:
    """Consumer-style batch read: well-formed JSON messages of any shape, one per (partition, offset)."""
    text = value_text()
    return (
        messages.filter(is_json(text))
        .select(
            "topic", "partition", "offset",
            F.col("key").cast("string").alias("key"),
            text.alias("value"),
            "timestamp",
        )
        .dropDuplicates(["partition", "offset"])
    )


def head(scanned: DataFrame, n: int | None = 1000) -> DataFrame:
    """First ``n`` messages in arrival order; all of them when ``n`` is 0 or None."""
    ordered = scanned.orderBy("timestamp", "partition", "offset")
    return ordered if not n else ordered.limit(n)


# Timestamp text written into messages: ISO-8601 in UTC with all six fractional digits.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _json_field(name: str, col: Column, kind: str) -> Column:
    if kind == "time":
        return F.date_format(col, ISO_MICROS).alias(name)
    return col.alias(name)


def encode(rows: DataFrame, key: str, fields: list[tuple[str, str]],
           keep: list[str] | tuple = ()) -> DataFrame:
    """Rows → keyed JSON messages; NULL fields are written as JSON null, never omitted.

    ``keep`` carries extra columns along (for example the arrival order).
    """
    body = F.struct(*[_json_field(name, F.col(name), kind) for name, kind in fields])
    return rows.select(
        F.col(key).alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
        *keep,
    )


BOOKING_MESSAGE = [("booking_id", "text"), ("user_id", "text"), ("hotel_id", "text"),
                   ("status", "text"), ("price", "number"), ("created_at", "time"),
                   ("updated_at", "time")]
EVENT_MESSAGE = [("booking_id", "text"), ("event_type", "text"), ("event_ts", "time")]
HOTEL_MESSAGE = [("hotel_id", "text"), ("city", "text"), ("star_rating", "number")]


def encode_bookings(rows: DataFrame) -> DataFrame:
    return encode(rows, "booking_id", BOOKING_MESSAGE)


def encode_events(rows: DataFrame) -> DataFrame:
    return encode(rows, "booking_id", EVENT_MESSAGE)


def encode_hotels(rows: DataFrame) -> DataFrame:
    return encode(rows, "hotel_id", HOTEL_MESSAGE)


def publish(messages: DataFrame, topic: str, partitions: int, order: list[Column],
            path: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Write keyed messages to a topic.

    With ``bootstrap_servers`` the frame goes to the broker (Kafka connector needed),
    which assigns partitions and offsets. Offline, the envelope is appended as
    Parquet files under ``path``: messages of one key share a partition (hash of
    the key) and offsets grow in ``order`` within each partition, after the largest
    offset that the topic already has there. Returns the envelope that was written.
    """
    if bootstrap_servers:
        keyed = messages.select(F.col("key").cast("binary").alias("key"),
                                F.col("value").cast("binary").alias("value"))
        (keyed.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return keyed
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    numbered = number_within(messages.withColumn("_partition", part), "_partition", order, "_offset")
    if tables.exists(messages.sparkSession, path):
        # One row per partition of the topic.
        ends = messages.sparkSession.read.schema(schemas.ENVELOPE).parquet(path).where(F.col("topic") == topic) \
            .groupBy(F.col("partition").alias("_partition")).agg((F.max("offset") + 1).alias("_next")).checkpoint()
        numbered = numbered.join(F.broadcast(ends), "_partition", "left") \
            .withColumn("_offset", F.col("_offset") + F.coalesce("_next", F.lit(0)))
    envelope = numbered.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("_partition").alias("partition"),
        F.col("_offset").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    envelope.write.mode("append").parquet(path)
    return envelope


# CSV seed files: a header row, comma separators, quoting where needed, NULL as an
# empty unquoted field, times as ISO-8601 UTC text with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv_seed(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_seed(spark: SparkSession, path: str, schema: T.StructType = schemas.BOOKING) -> DataFrame:
    """Load a headed CSV seed file with a declared schema (no inference)."""
    opts = dict(CSV_OPTIONS, emptyValue="", mode="PERMISSIVE")
    return spark.read.schema(schema).options(**opts).csv(path)


def handle(messages: DataFrame, handler, feed: Feed) -> DataFrame:
    """Run ``handler(message_dict)`` on every decoded message of a feed.

    The handler runs in Arrow batches on the executors. A message whose handler
    raises is reported with the error text and the rest carry on. Returns one row
    per message: its coordinates, the handler's result as text, and the error.
    """
    decoded = decode(messages, feed).filter("decoded").select(
        "topic", "partition", "offset", *[f.name for f in feed.payload.fields])
    fields = [f.name for f in feed.payload.fields]

    def run(batches):
        import pandas as pd

        for pdf in batches:
            results, errors = [], []
            for rec in pdf[fields].to_dict("records"):
                try:
                    out = handler(rec)
                    results.append(None if out is None else str(out))
                    errors.append(None)
                except Exception as exc:  # a failing message is logged and skipped
                    results.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"topic": pdf["topic"], "partition": pdf["partition"],
                                "offset": pdf["offset"], "result": results, "error": errors})

    schema = "topic string, partition int, offset bigint, result string, error string"
    return decoded.mapInPandas(run, schema)
