"""Declared schemas of the raw warehouse inputs.

Readers use these instead of inference, so a malformed file fails or is
quarantined instead of silently changing a column's type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER_ID = DecimalType(38, 0)

WEB_EVENTS = StructType([
    StructField("url", StringType()),
    StructField("referrer", StringType()),
    StructField("user_id", USER_ID),
    StructField("device_id", StringType()),
    StructField("host", StringType()),
    StructField("event_time", StringType()),
])

WEB_EVENTS_TYPED = StructType([
    StructField("url", StringType()),
    StructField("referrer", StringType()),
    StructField("user_id", USER_ID),
    StructField("device_id", StringType()),
    StructField("host", StringType()),
    StructField("event_ts", TimestampType()),
    StructField("event_date", DateType()),
])

DEVICES = StructType([
    StructField("device_id", StringType()),
    StructField("browser_type", StringType()),
    StructField("browser_version_major", IntegerType()),
    StructField("browser_version_minor", IntegerType()),
    StructField("os_type", StringType()),
    StructField("os_version_major", IntegerType()),
    StructField("device_type", StringType()),
])

PRODUCT_EVENTS = StructType([
    StructField("product_id", LongType()),
    StructField("event_type", StringType()),
    StructField("event_timestamp_epoch", LongType()),
    StructField("event_location", StringType()),
])

PLAYER_SEASON_STATS = StructType([
    StructField("season", IntegerType()),
    StructField("gp", IntegerType()),
    StructField("pts", FloatType()),
    StructField("reb", FloatType()),
    StructField("ast", FloatType()),
])

FILM = StructType([
    StructField("film", StringType()),
    StructField("votes", IntegerType()),
    StructField("rating", FloatType()),
    StructField("filmid", StringType()),
])


def all_text(schema: StructType) -> StructType:
    """The same column names, every one typed as text (headered CSV input)."""
    return StructType([StructField(f.name, StringType()) for f in schema.fields])


__all__ = [
    "BooleanType", "DoubleType", "USER_ID", "WEB_EVENTS", "WEB_EVENTS_TYPED", "DEVICES",
    "PRODUCT_EVENTS", "PLAYER_SEASON_STATS", "FILM", "all_text",
]
