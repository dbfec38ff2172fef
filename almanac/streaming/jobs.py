"""Structured Streaming versions of the reading and word-count jobs.

Each job reads new files of a landing folder as a stream, keeps its progress
in a checkpoint folder, and writes to sinks that stay exactly-once across
restarts:

* the file sink (its own commit log) for append-only outputs;
* ``KeyedLog`` appends whose reduce rule is idempotent, for keyed results.

``trigger="available_now"`` processes everything present and stops, which is
how a scheduled job or a test drives a stream; any other value is passed
as a processing-time interval for a long-running query.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.sinks.keyed import KeyedLog
from almanac.sources.books import book_tokens
from almanac.sources.readings import RAW_COLUMNS, RAW_SCHEMA, classify_readings
from almanac.session import work_dir

BOOK_LINES_SCHEMA = "book string, line_no int, text string"
LATE_SPLIT_SCHEMA = "station_id string, day date, element string, value double, received_at timestamp, is_late boolean"
MICROS_PER_DAY = 86_400_000_000


def file_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    """The files of a stored table as a stream, whether it is one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.parquet")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return file_stream(spark, f"{base_dir.rstrip('/')}/{name}.parquet", schema)
    return file_stream(spark, base_dir, schema, f"{name}.parquet")


def _start(writer, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# ---------------------------------------------------------------------------
# Late split: main and late tables plus quarantine, keyed by batch id
# ---------------------------------------------------------------------------

def late_split_stream(spark: SparkSession, raw: DataFrame, out_dir: str, checkpoint: str,
                      late_days: int = 7, trigger: str = "available_now") -> list[StreamingQuery]:
    """Route valid readings to main or late (more than ``late_days`` after their day).

    Valid rows go to ``<out_dir>/valid`` partitioned by ``is_late`` (the main
    table is ``is_late=false``, the late table ``is_late=true``); invalid rows
    go to ``<out_dir>/quarantine``. Both are file sinks, committed per
    micro-batch in their own logs, so restarts neither lose nor repeat rows.
    """
    c = classify_readings(raw)
    delay = F.unix_micros("received_at") - F.unix_date("day").cast("bigint") * F.lit(MICROS_PER_DAY)
    valid = c.where(F.col("reason").isNull()).select(
        "station_id", "day", "element", F.col("value_num").alias("value"), "received_at",
        (delay > F.lit(late_days * MICROS_PER_DAY)).alias("is_late"))
    bad = c.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    return [
        _start(valid.writeStream.format("parquet").option("path", f"{out_dir}/valid")
               .partitionBy("is_late").outputMode("append"), f"{checkpoint}/valid", trigger),
        _start(bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
               .outputMode("append"), f"{checkpoint}/quarantine", trigger),
    ]


def read_late_split(spark: SparkSession, out_dir: str, late: bool | None = None) -> DataFrame:
    """The split readings; ``late=False`` is the main table, ``True`` the late table."""
    df = spark.read.schema(LATE_SPLIT_SCHEMA).parquet(f"{out_dir}/valid")
    if late is not None:
        df = df.where(F.col("is_late") == F.lit(late))
    return df.select("station_id", "day", "element", "value", "received_at", "is_late")


# ---------------------------------------------------------------------------
# Resumable ingest: valid rows by year and the quarantine, through file sinks
# ---------------------------------------------------------------------------

def ingest_readings_stream(spark: SparkSession, raw: DataFrame, out_dir: str, checkpoint: str,
                           trigger: str = "available_now") -> list[StreamingQuery]:
    """Valid readings to ``<out_dir>/valid`` partitioned by year; invalid ones to the quarantine.

    The file sink commits each micro-batch in its own log, and readers of the
    folder see only committed files, so a stopped run resumes from its
    checkpoint without losing or doubling a row.
    """
    c = classify_readings(raw)
    valid = (c.where(F.col("reason").isNull())
             .select("station_id", "day", "element", F.col("value_num").alias("value"),
                     "m_flag", "q_flag", "s_flag", "obs_time", "received_at",
                     F.year("day").alias("year")))
    bad = c.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    return [
        _start(valid.writeStream.format("parquet").option("path", f"{out_dir}/valid")
               .partitionBy("year").outputMode("append"), f"{checkpoint}/valid", trigger),
        _start(bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
               .outputMode("append"), f"{checkpoint}/quarantine", trigger),
    ]


# ---------------------------------------------------------------------------
# Exact-duplicate removal
# ---------------------------------------------------------------------------

def dedup_stream(spark: SparkSession, raw: DataFrame, out_dir: str, checkpoint: str,
                 watermark: str | None = None, trigger: str = "available_now") -> StreamingQuery:
    """Keep the first copy of every distinct raw reading (all nine columns, NULLs equal).

    Without ``watermark`` every distinct row stays in the state store so a
    copy re-sent at any later time is still caught; with one (for example
    ``"30 days"`` on ``received_at``) state older than the watermark is
    dropped, and so are copies arriving after it.
    """
    src = raw.withWatermark("received_at", watermark) if watermark else raw
    deduped = src.dropDuplicates(RAW_COLUMNS)
    writer = deduped.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------------------
# Keyed results: station daily midpoints and running word counts
# ---------------------------------------------------------------------------

def _latest_pair_reduce(df: DataFrame) -> DataFrame:
    return df.groupBy("station_id", "day").agg(F.max("tmax_s").alias("tmax_s"),
                                               F.max("tmin_s").alias("tmin_s"))


def midpoint_table(spark: SparkSession, out_dir: str) -> KeyedLog:
    return KeyedLog(spark, f"{out_dir}/current", ["station_id", "day"], _latest_pair_reduce)


def station_daily_midpoints_stream(spark: SparkSession, raw: DataFrame, out_dir: str,
                                   checkpoint: str, trigger: str = "available_now"
                                   ) -> list[StreamingQuery]:
    """Keep each station day's newest TMAX and TMIN; invalid rows go to a quarantine.

    Each micro-batch is reduced to the newest ``(received_at, value)`` of each
    element per station day and appended to a keyed log, which is read with the
    same max rule. So corrections replace older values, a replayed batch changes
    nothing, a batch costs its own size, and the stream keeps no state.
    """
    c = classify_readings(raw)
    quarantine = (c.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
                  .writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
                  .outputMode("append"))
    valid = c.where(F.col("reason").isNull() & F.col("element").isin("TMAX", "TMIN"))
    newest = F.struct(F.col("received_at"), F.col("value_num").alias("value"))
    pairs = valid.select("station_id", "day", F.when(F.col("element") == "TMAX", newest).alias("tmax_s"),
                         F.when(F.col("element") == "TMIN", newest).alias("tmin_s"))
    table = midpoint_table(spark, out_dir)
    merge = pairs.writeStream.foreachBatch(lambda batch, _: table.append(_latest_pair_reduce(batch)))
    return [_start(quarantine, f"{checkpoint}/quarantine", trigger),
            _start(merge, f"{checkpoint}/current", trigger)]


def read_station_daily_midpoints(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = midpoint_table(spark, out_dir).current()
    if cur is None:
        return spark.createDataFrame([], "station_id string, day date, tmax double, "
                                         "tmin double, midpoint_f double")
    both = cur.where(F.col("tmax_s").isNotNull() & F.col("tmin_s").isNotNull())
    return both.select("station_id", "day", F.col("tmax_s.value").alias("tmax"),
                       F.col("tmin_s.value").alias("tmin"),
                       ((F.col("tmax_s.value") + F.col("tmin_s.value")) / 20 * 1.8 + 32)
                       .alias("midpoint_f"))


def word_count_table(spark: SparkSession, out_dir: str) -> KeyedLog:
    return KeyedLog(spark, f"{out_dir}/counts", ["word"],
                    lambda df: df.groupBy("word").agg(F.max("n").alias("n")))


def word_counts_stream(spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str,
                       trigger: str = "available_now") -> StreamingQuery:
    """Running word counts: the state store holds totals, a keyed log receives updates.

    Totals only grow, so the table is the largest total appended per word.
    """
    counts = book_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    table = word_count_table(spark, out_dir)
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.append(batch))
    return _start(writer, checkpoint, trigger)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    cur = word_count_table(spark, out_dir).current()
    if cur is None:
        return spark.createDataFrame([], "word string, n bigint")
    return cur.select("word", "n")


# ---------------------------------------------------------------------------
# Whole-folder runs, each in a fresh folder under the shared work folder
# ---------------------------------------------------------------------------

def _fresh(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _await(queries) -> None:
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()


def stream_late_split_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _fresh(spark, "late-split")
    raw = table_stream(spark, base_dir, "readings", RAW_SCHEMA)
    _await(late_split_stream(spark, raw, f"{root}/out", f"{root}/checkpoint"))
    return read_late_split(spark, f"{root}/out")


def stream_readings_dedup_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _fresh(spark, "dedup")
    raw = table_stream(spark, base_dir, "readings", RAW_SCHEMA)
    _await(dedup_stream(spark, raw, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(RAW_SCHEMA).parquet(f"{root}/out")


def stream_station_daily_midpoints_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _fresh(spark, "midpoints")
    raw = table_stream(spark, base_dir, "readings", RAW_SCHEMA)
    _await(station_daily_midpoints_stream(spark, raw, f"{root}/out", f"{root}/checkpoint"))
    return read_station_daily_midpoints(spark, f"{root}/out")


def stream_word_counts_at(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _fresh(spark, "word-counts")
    lines = table_stream(spark, base_dir, "book_lines", BOOK_LINES_SCHEMA)
    _await(word_counts_stream(spark, lines, f"{root}/out", f"{root}/checkpoint"))
    return read_word_counts(spark, f"{root}/out")


# DuckDB statements of what each stream's tables hold once all input is processed.
STREAM_LATE_SPLIT_SQL = """
WITH typed AS (
  SELECT station_id, element, received_at,
         CASE WHEN regexp_full_match(obs_day, '[0-9]{8}')
              THEN CAST(try_strptime(obs_day, '%Y%m%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(trim(value), '-?[0-9]+')
              THEN CAST(trim(value) AS DOUBLE) END AS v
  FROM readings)
SELECT station_id, day, element, v AS value, received_at,
       epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', day) AS BIGINT) * 86400000000
         > 7 * 86400000000 AS is_late
FROM typed WHERE day IS NOT NULL AND v IS NOT NULL"""

STREAM_READINGS_DEDUP_SQL = "SELECT DISTINCT * FROM readings"

STREAM_STATION_DAILY_MIDPOINTS_SQL = """
WITH typed AS (
  SELECT station_id, element, received_at,
         CASE WHEN regexp_full_match(obs_day, '[0-9]{8}')
              THEN CAST(try_strptime(obs_day, '%Y%m%d') AS DATE) END AS day,
         CASE WHEN regexp_full_match(trim(value), '-?[0-9]+')
              THEN CAST(trim(value) AS DOUBLE) END AS v
  FROM readings),
latest AS (
  SELECT station_id, day, element, arg_max(v, (received_at, v)) AS value
  FROM typed WHERE day IS NOT NULL AND v IS NOT NULL AND element IN ('TMAX', 'TMIN')
  GROUP BY station_id, day, element),
pairs AS (
  SELECT station_id, day, max(value) FILTER (WHERE element = 'TMAX') AS tmax,
         max(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM latest GROUP BY station_id, day)
SELECT station_id, day, tmax, tmin, (tmax + tmin) / 20 * 1.8 + 32 AS midpoint_f
FROM pairs WHERE tmax IS NOT NULL AND tmin IS NOT NULL"""

STREAM_WORD_COUNTS_SQL = """
WITH w AS (SELECT unnest(list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'),
                                     lambda x: x <> '')) AS word FROM book_lines)
SELECT word, count(*) AS n FROM w GROUP BY word"""
