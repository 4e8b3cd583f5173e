"""Folder feeds, NULL partitions, emptied partitions, repeated publishing and exact ratios."""

from decimal import Decimal

from pyspark.sql import functions as F

from staylake import config
from staylake.functions.columns import round_half_up_ratio
from staylake.sources import feeds
from tests import rows


def test_second_publish_continues_offsets(spark, tmp_path):
    sent = spark.range(20).select(F.col("id").cast("string").alias("key"), F.lit("{}").alias("value"))
    for _ in range(2):
        feeds.publish(sent, "made_up", 3, [F.col("key")], path=f"{tmp_path}/topic")
    stored = spark.read.parquet(f"{tmp_path}/topic")
    assert stored.count() == stored.select("partition", "offset").distinct().count() == 40


def test_only_a_lone_json_object_counts_as_decoded(spark):
    texts = {'{"a":1}': True, '\n{"a":1} ': True, '{"a":1,"a":2}': True, '{"a":1} xyz': False,
             '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False, "[1]": False, "": False, None: False, '{"a"': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("ok", feeds.is_json_object(F.col("t")))
    assert {r.t: r.ok for r in df.collect()} == texts


def test_ratio_is_exact_for_large_divisors(spark):
    num, den = F.lit(Decimal("7500.00")), F.lit(1_500_001)
    got = spark.range(1).select(round_half_up_ratio(num, den, 2).alias("a"), round_half_up_ratio(-num, F.lit(1_500_000), 2).alias("b"),
                                round_half_up_ratio(num, F.lit(0), 2).alias("c")).first()
    assert tuple(got) == (Decimal("0.00"), Decimal("-0.01"), None)


def test_jobs_leave_the_overwrite_mode_alone(spark):
    config.prepare(spark)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def _envelope(spark, data):
    sent = feeds.encode(rows.bookings(spark, data), "booking_id", feeds.BOOKING_MESSAGE,
                        ["topic", "partition", "offset", F.col("kafka_timestamp").alias("timestamp")])
    return sent.select(*[F.col(f.name).cast(f.dataType) for f in feeds.schemas.ENVELOPE.fields])
