"""Payload, envelope and layer schemas of the booking lakehouse."""

from pyspark.sql import types as T

# Message envelope as a broker source delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

PRICE = T.DecimalType(10, 2)

BOOKING = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("hotel_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

EVENT = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("metadata", T.StringType()),
    ]
)

HOTEL = T.StructType(
    [
        T.StructField("hotel_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# Status values the silver rules accept.
VALID_STATUSES = ("created", "confirmed", "cancelled")

# Partition column of bronze tables written by the ingest streams: the day (or
# month, year) of each row's broker arrival time.
INGEST_PARTITION = "ingest_period"

LINEAGE = ["topic", "partition", "offset", "kafka_timestamp", "processing_ts"]

RECONCILED_COLUMNS = [
    "booking_id", "user_id", "hotel_id", "status", "price", "created_at",
    "last_updated_ts", "processing_ts", "data_source", "city", "star_rating",
]

SNAPSHOT_COLUMNS = [
    "booking_id", "user_id", "hotel_id", "status", "price", "created_at", "updated_at",
    "city", "star_rating", "bronze_processing_ts", "last_updated_ts",
]

# Columns and types of the tables, to read them back even when they hold no rows yet.
RECONCILED = ("booking_id string, user_id string, hotel_id string, status string, price decimal(10,2), "
              "created_at timestamp, last_updated_ts timestamp, processing_ts timestamp, data_source string, "
              "city string, star_rating int")
SNAPSHOT = ("booking_id string, user_id string, hotel_id string, status string, price decimal(10,2), "
            "created_at timestamp, updated_at timestamp, city string, star_rating int, "
            "bronze_processing_ts timestamp, last_updated_ts timestamp")
DAILY_KPIS = ("booking_date date, city string, total_bookings bigint, confirmed_bookings bigint, "
              "cancelled_bookings bigint, pending_bookings bigint, cancellation_rate double, "
              "total_revenue decimal(22,2), avg_confirmed_price decimal(11,2), avg_booking_price decimal(11,2), "
              "min_price decimal(10,2), max_price decimal(10,2), avg_star_rating double, unique_customers bigint, "
              "last_updated timestamp, refreshed_at timestamp")
