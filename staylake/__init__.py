"""staylake: a Spark-native lakehouse for hotel-booking change feeds.

Feeds arrive as keyed JSON messages. The bronze layer decodes and gates them,
the silver layer reconciles versions and status events into one current row per
booking, and the gold layer aggregates daily and monthly KPIs per city. Quality
checks and monitors run as ordinary Spark queries over those layers.
"""

__all__ = ["schemas", "config"]
