"""Bringing off-spelled registry rows into canonical form."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.schema import HUMIDITY, SENSOR_COLUMNS, TEMPERATURE

REGISTRY_CLEANUP_SQL = r"""
WITH folded AS (
  SELECT sensor_id,
         translate(regexp_replace(trim(location, chars), '\p{Pd}', '-', 'g'), upper_case, lower_case) AS location,
         translate(regexp_replace(trim(sensor_type, chars), '\p{Pd}', '-', 'g'), upper_case, lower_case) AS sensor_type
  FROM sensors, (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS upper_case, 'abcdefghijklmnopqrstuvwxyz' AS lower_case,
         (SELECT string_agg(chr(c), '') FROM (SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194,
          8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) AS c)) AS chars)
)
SELECT DISTINCT sensor_id, 'warehouse-' || upper(right(location, 1)) AS location, sensor_type
FROM folded
WHERE regexp_full_match(location, 'warehouse-[a-z]') AND sensor_type IN ('temperature', 'humidity')
"""


def folded(text: Column) -> Column:
    """Text without outer white space, with every dash as ``-`` and A to Z in lower case."""
    bare = F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    dashed = F.regexp_replace(bare, r"\p{Pd}", "-")
    return F.translate(dashed, string.ascii_uppercase, string.ascii_lowercase)


def canonical_location(text: Column) -> Column:
    """``warehouse-`` and a capital letter, or null if the text names no warehouse."""
    name = folded(text)
    return F.when(name.rlike(r"\Awarehouse-[a-z]\z"), F.concat(F.lit("warehouse-"), F.upper(F.right(name, F.lit(1)))))


def canonical_type(text: Column) -> Column:
    """``temperature`` or ``humidity``, or null if the text is neither."""
    name = folded(text)
    return F.when(name.isin(TEMPERATURE, HUMIDITY), name)


def split_registry(sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct rows that can be cleaned, in canonical form, and the others as read."""
    checked = sensors.select(
        *SENSOR_COLUMNS, canonical_location(F.col("location")).alias("place"), canonical_type(F.col("sensor_type")).alias("kind")
    )
    readable = F.col("place").isNotNull() & F.col("kind").isNotNull()
    clean = checked.where(readable).select("sensor_id", F.col("place").alias("location"), F.col("kind").alias("sensor_type"))
    return clean.distinct(), checked.where(~readable).select(*SENSOR_COLUMNS)
