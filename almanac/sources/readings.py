"""Daily station readings: validation, typing and quarantine.

A raw reading carries its day as ``yyyyMMdd`` text and its value as integer
text. A row is *valid* when the day is eight digits forming a real date and
the value, trimmed of spaces, is an optional '-' followed by digits. Invalid
rows are never dropped silently: they go to a quarantine with the reason
(``bad_day`` is checked before ``bad_value``), so valid + quarantined rows
always equal the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.parsing import strict_day, strict_integer
from almanac.operators.filtering import keep_parsed
from almanac.operators.latest import keep_latest

RAW_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_day", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

VALID_COLUMNS = ["station_id", "day", "element", "value", "m_flag", "q_flag", "s_flag",
                 "obs_time", "received_at"]


def classify_readings(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``day``, ``value_num`` and ``reason`` (NULL when valid)."""
    day = strict_day("obs_day")
    num = strict_integer("value")
    return (raw.withColumn("day", day)
            .withColumn("value_num", num)
            .withColumn("reason", F.when(F.col("day").isNull(), F.lit("bad_day"))
                        .when(F.col("value_num").isNull(), F.lit("bad_value"))))


def valid_readings(raw: DataFrame) -> DataFrame:
    """One typed row per valid raw row; repeated rows stay repeated.

    Day and value are parsed once per row (``keep_parsed``), and filters on
    station, element or flags applied afterwards still reach the scan.
    """
    passthrough = ["station_id", "element", "m_flag", "q_flag", "s_flag", "obs_time",
                   "received_at"]
    typed = raw.select(*passthrough, strict_day("obs_day").alias("day"),
                       strict_integer("value").alias("value"))
    kept = keep_parsed(typed, passthrough, ["day", "value"],
                       F.col("day").isNotNull() & F.col("value").isNotNull())
    return kept.select(*VALID_COLUMNS)


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Every invalid raw row, unchanged, with its ``reason``."""
    c = classify_readings(raw).where(F.col("reason").isNotNull())
    return c.select(*RAW_COLUMNS, "reason")


def latest_readings(valid: DataFrame) -> DataFrame:
    """One current value per (station_id, day, element): the newest arrival wins.

    Among rows with the same latest ``received_at`` the larger value wins, so
    the result does not depend on input order or batching. Planned as one
    aggregate with a map-side partial step (sort-based, because the ordering
    key is a struct), so a hot station's re-sent rows collapse before the
    single shuffle.
    """
    return keep_latest(valid, ["station_id", "day", "element"], ["received_at", "value"],
                       ["value", "received_at"])


CSV_COLUMNS = RAW_COLUMNS[:-1]


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless daily-reading CSV files (id, yyyyMMdd day, element, value, flags, time).

    Every field is read as text (validation happens in ``classify_readings``),
    extra fields are ignored and missing ones are NULL. A file carries no
    arrival time, so ``received_at`` is the file's modification time: a
    corrected file dropped later wins over the earlier one.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    df = spark.read.csv(path, schema=schema, header=False, mode="PERMISSIVE")
    return (df.withColumn("received_at", F.col("_metadata.file_modification_time"))
            .to(RAW_SCHEMA))
