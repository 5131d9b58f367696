"""Readings to topic messages and back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.payload import decoded_columns, encode_reading
from frostline.schema import READING_COLUMNS


def decode_messages(messages: DataFrame) -> DataFrame:
    """One reading row per message, decoded from the payload alone (works on streams too)."""
    return messages.select(*decoded_columns(F.col("value")))


def encode_readings(readings: DataFrame) -> DataFrame:
    """One JSON payload per reading row, as the binary ``value`` of a message."""
    return readings.select(encode_reading(*READING_COLUMNS).alias("value"))
